"""Small made-up documents for the tests of the training-data operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, copy string"


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "de", "ki", "lo", "mu", "ra", "si", "to")) for _ in range(rng.randint(1, 4))) for _ in range(words))


def docs(spark, texts, sources=("a", "b")):
    """A documents table of the given texts, with extra columns whose names clash with results."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "kept?", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_docs(spark, text: str):
    """Null, empty, blank and repeated rows, and rows without an id or a source."""
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, " \n\t"), (None, text), (None, None), (5, text)]
    return spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], DOCS)


def no_docs(spark):
    return spark.createDataFrame([], DOCS)
