import io
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflow.llm import packing, piece_paths, preferences, secrets, warc

ODD = [None, "", "  a \n\n\t b  ", "'s'S I'm ½²٣ x", "<|endoftext|> a", "a  <|endoftext|><|endoftext|>\n <|endoftext", "日本語 🙂🙂", "a" * 3000, "word " * 2000]


def test_packing_holds_every_token_once(documents, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + [prose(i, 5 + 13 * i % 400) for i in range(150)]
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    rows = packing.pack_documents(documents(texts), path).collect()
    got, sequences = {i: {} for i in want}, {}
    for r in rows:
        got[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["doc_tokens"] == len(want[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in got.items()} == want
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 1024
    assert len(sequences) <= sum(map(len, want.values())) / 1024 * 1.03 + 2
    assert packing.pack_documents(documents([]), path).count() == 0


def test_pieces_equal_the_library(documents, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    texts = ODD + [prose(1, 300)] + ["".join(draw.choice("  \n\tabcdeEXthinger.,$!0123é½日🙂") for _ in range(30)) for _ in range(300)]
    got = {r["doc_id"]: r for r in piece_paths.encode_documents(documents(texts), path).collect()}
    assert all(got[i]["ids"] == known.encode(t or "") and got[i]["round_trip"] for i, t in enumerate(texts))


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/ b", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "u", None, 1), (5, "u", "", 1), (4, "u", "x\r\n\r\n" * 300_000, 1)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(frame, str(tmp_path / "w"))).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    assert all(r["payload_bytes"] == len((h or "").encode()) for i, _, h, _ in pages for r in [got[i]])
    assert bytes(got[4]["payload"]).decode() == pages[4][2] and got[3]["payload"] is None
    assert warc.read_archives(warc.write_archives(frame.limit(0), str(tmp_path / "e"))).count() == 0
    with pytest.raises(Exception):
        list(warc.read_records(io.BytesIO(warc._record(1, "u", b"payload", None)[:-20])))


def test_preferences(spark):
    # Conversations made up for this test.
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 0, "user", "hi"),
             (1, "rejected", 1, "assistant", None), (2, "chosen", 0, "user", "a"), (None, "chosen", 0, "user", "a")]
    got = {r["pair_id"]: r for r in preferences.preference_examples(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    one = got[1]
    assert (one["prompt"], one["chosen"], one["rejected"]) == ("<|user|>\nhi<|end|>\n", "<|assistant|>\nhello<|end|>\n", "<|assistant|>\n<|end|>\n")
    assert [tuple(m) for m in one["chosen_mask"]] == [(14, False), (13, True)] and one["usable"]
    assert set(got) == {1, 2} and not got[2]["usable"]


def test_secrets_go_and_numbers_stay(documents, prose):
    # Credentials made up for this test.
    draw = random.Random(5)
    texts = [f'{prose(i, 10)} token = "{draw.randbytes(20).hex()}" {prose(i, 5)}' if i % 2 else f"{prose(i, 10)} {draw.randint(10**15, 10**16)} end" for i in range(80)]
    rows = documents([*texts, None, ""])
    forest = secrets.learn(rows)
    got = {r["doc_id"]: r for r in secrets.redact(rows, forest).collect()}
    assert all(('token = "[secret]"' in got[i]["text"]) if i % 2 else got[i]["text"] == t for i, t in enumerate(texts))
    assert got[80]["text"] is None and got[81]["text"] == "" and got[0]["sketch"] == "x"
    assert secrets.scan(secrets.findings(rows), forest).select(F.countDistinct("doc_id")).first()[0] == 40


def test_assigned_secrets_go_in_any_form(documents, prose):
    # Credentials made up for this test.
    draw = random.Random(6)
    hidden = {"API_TOKEN={}\nDEBUG=1": "a8" * 12, "see https://a.example/x?token={}&page=2": "b7" * 10, "KEY={} end": "AKIA" + "Z9" * 8, "TOKEN={}": "ghp_" + "a1B2" * 9,
              "password = {}\n": "hunter", 'password: "{}"': "open, sesame é", "DB_PASSWORD={}.": "p@ss!w", "{{'secret': '{}'}}": "abcdefghijklmnopqrstuvwxyz", "auth_token={}": "QUJDREVGR0hJSktMTU5PUA=="}
    plain = ["The secret: never give up.", "auth: Smith", "if (token == null) return", "Author: Smith", "max_tokens=100", "secretary: Jones", "a=b", "password", "token=", "é = ü: x", "token = \"[secret]\""]
    usual = [f'{prose(i, 10)} token = "{draw.randbytes(20).hex()}" {draw.randint(10**15, 10**16)}' for i in range(40)]
    rows = documents([*(k.format(v) for k, v in hidden.items()), *plain, *usual])
    forest = secrets.learn(rows)
    got = [r["text"] for r in secrets.redact(rows, forest).orderBy("doc_id").collect()]
    assert got[:len(hidden)] == [k.format("[secret]") for k in hidden]
    assert got[len(hidden):len(hidden) + len(plain)] == plain
    found = {r["doc_id"]: r["value"] for r in secrets.scan(secrets.findings(rows), forest).collect()}
    assert [found.get(i) for i in range(len(hidden) + len(plain))] == [*hidden.values(), *[None] * len(plain)]


def test_secret_forest_on_held_out_findings(documents, prose):
    """Labelled findings that training has not seen, made up for this test like those it has."""
    from meteoflow.llm.secret_examples import examples
    forest = secrets.learn(documents([prose(i, 200) for i in range(30)]))
    found, label = secrets.labelled(examples(prose(99, 500).split(), 3000, seed=2))
    p, label = forest.probability(found), np.array(label)
    assert label.sum() > 1000 and (~label).sum() > 700
    assert (p[label] < 0.5).mean() < 0.04 and (p[~label] >= 0.5).mean() < 0.04
