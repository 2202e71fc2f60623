import random

import pytest

#: Made-up words; no language has them.
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ra", "so", "tu") for b in ("n", "rt", "sk", "l", "mp", "st", "k", "")]


@pytest.fixture()
def prose():
    """Random made-up text with lines: prose(seed, words)."""
    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return "".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.1 else " ") for _ in range(words)).strip()
    return make


@pytest.fixture()
def documents(spark):
    """A documents table from (doc_id, text) pairs, with the usual further columns."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
