import random

import pytest

DOCUMENT = "doc_id long, text string, sketch string, component string"


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, words)`` gives lower-case sentences, the same for the same seed."""
    def make(seed: int, words: int, per_line: int = 12) -> str:
        random_ = random.Random(seed)
        text = ["".join(random_.choice("aeioustrnlmd") for _ in range(random_.randint(2, 8))) for _ in range(words)]
        return "\n".join(" ".join(text[i:i + per_line]) for i in range(0, words, per_line))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with two more columns whose names the operators use themselves."""
    return lambda texts: spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCUMENT)
