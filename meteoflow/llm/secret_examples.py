"""Labelled texts to train the secret scan on: made-up credentials, and harmless values in the same places.

No value here is real. Every credential is drawn at random in the form that its kind has.
"""

from __future__ import annotations

import random
import string

_NAMES = ["token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "access_key", "secret_key", "auth_token", "client_secret", "private_key", "db_password", "credentials"]
#: Where credentials stand: {n} is a name, {N} the same in capitals, {v} the value, {w} an ordinary word.
_ASSIGNED = ["{N}={v}\n", "export {N}={v}\nDEBUG=1", "{n} = {v}\n", "{n}={v}", "{w} {w}\n{n} = {v}\n{w}", "https://{w}.example/{w}?{n}={v}&page=2", "{N}={v}.", "{w} {w} {n} = {v}"]
_QUOTED = ['{n} = "{v}"', '"{n}": "{v}",', "{{'{n}': '{v}'}}", '{n}: "{v}"', "{w} {w} {n} = \"{v}\" {w} {w}.", "{n}='{v}'", 'set{n}="{v}";']
#: Random values are also told behind a colon, where ordinary words stand in prose.
_BEHIND_COLON = ["{n}: {v}\n", "{w} {w} {n}: {v} {w} {w}", "authorization: bearer {v}"]
#: Ordinary words and code behind the same names.
_HARMLESS = ["{w} {w} {n}: {w} {w} {w}.", "{n}: {w}", "{n}: {W}", "{W} {n}: {w} {w}", "the {n}: {w}, {w} {w}", "auth: {W}", "auth: {W} {W}\n", "secret: {w}\n", "if ({n} == {c}) return", "{n} == {c}", "{n} == {w}", "{n} = {c}", "{n}: {c},",
             "{n} = {c};\n", "{n}={c}", "{n} = get_{w}()", "{n} = self.{w}", "{n} = os.environ['{N}']", "{n}=${{{N}}}", "{n}: <{w}>", "{n}: ********", "{n}=xxxxxxxx", "{n}: {w}-{w}"]
_CONSTANTS = ["null", "None", "nil", "true", "false", "undefined", "string", "str", "0", "1", "NULL", "True", "False"]
#: Long strings with digits that are no credentials.
_ORDINARY = ["{w} https://{w}.example/{w}/{d}/{w}-{w}.html {w}", "{w} {i} {w}", "{w} +{i} {w}", "/{w}/{w}/{d}/{w}_{d}.png", "{w} {u} {w}", "{w}-{w}-{w}-{d}", "{w}_{w}_{w}_{d}", "commit {h}", "sha1 {h} {w}.tar", "{d}-{d}-{d}T{d}:{d}", "isbn {i}", "{w}{d}.{w}.example/{w}/{w}"]


def _random_value(draw: random.Random) -> str:
    letters = string.ascii_letters + string.digits
    text = lambda alphabet, low, high: "".join(draw.choices(alphabet, k=draw.randint(low, high)))
    return draw.choice([
        lambda: draw.randbytes(draw.choice([10, 16, 20, 20, 32])).hex(), lambda: text(letters, 16, 48), lambda: text(letters + "+/", 20, 60) + draw.choice(["", "=", "=="]),
        lambda: draw.choice(["a8", "b7", "x1", "9f"]) * draw.randint(8, 16), lambda: text(letters + "-_", 20, 44)])()


def _published(draw: random.Random) -> str:
    """A value in the published format of a well-known service."""
    upper, mixed = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
    opening, alphabet, size = draw.choice([("AKIA", upper, 16), ("ghp_", mixed, 36), ("gho_", mixed, 36), ("glpat-", mixed, 20), ("sk_live_", mixed, 24), ("xoxb-", mixed, 30), ("AIza", mixed, 35), ("eyJ", mixed, 60)])
    return opening + "".join(draw.choices(alphabet, k=size))


def _password(draw: random.Random, words: list[str]) -> str:
    word = draw.choice(words)
    return draw.choice([word, word + str(draw.randint(1, 9999)), word[:3] + draw.choice("@!$#%") + word[3:] + draw.choice("!?$7"), word.capitalize() + draw.choice("!@#") + str(draw.randint(1, 99)), "".join(draw.choices(string.ascii_lowercase, k=draw.randint(6, 26)))])


def examples(words: list[str], count: int, seed: int) -> list[tuple[str, str | None]]:
    """``count`` texts, half of them with a credential, which is given beside its text."""
    draw = random.Random(seed)
    words = [w for w in words if len(w) > 2] or ["word", "other", "never", "page"]

    def fill(form: str, value: str = "") -> str:
        name = draw.choice(_NAMES)
        name = draw.choice([name, name, name.replace("_", "-"), name.capitalize()])
        parts = {"n": lambda: name, "N": lambda: name.upper(), "v": lambda: value, "w": lambda: draw.choice(words), "W": lambda: draw.choice(words).capitalize(), "c": lambda: draw.choice(_CONSTANTS),
                 "d": lambda: str(draw.randint(1, 2030)), "i": lambda: str(draw.randint(10**15, 10**17)), "h": lambda: draw.randbytes(20).hex(),
                 "u": lambda: "-".join(draw.randbytes(n).hex() for n in (4, 2, 2, 2, 6))}
        return "".join(before + (str(parts[field]()) if field else "") for before, field, _, _ in string.Formatter().parse(form))

    made = []
    for i in range(count):
        kind = draw.random()
        if i % 2:
            made.append((fill(draw.choice(_HARMLESS if kind < 0.7 else _ORDINARY)), None))
        elif kind < 0.25:
            value = _published(draw)
            made.append((fill(draw.choice(["{w} {v} {w}", "KEY={v} end", "{v}", '{w}("{v}")', *_ASSIGNED, *_QUOTED]), value), value))
        elif kind < 0.6:
            value = _random_value(draw)
            made.append((fill(draw.choice(_ASSIGNED + _QUOTED + _BEHIND_COLON), value), value))
        else:
            value = _password(draw, words)
            if draw.random() < 0.3:
                value, forms = " ".join(draw.choices(words, k=draw.randint(2, 4))), _QUOTED
            else:
                forms = _ASSIGNED + _QUOTED
            made.append((fill(draw.choice(forms), value), value))
    return made
