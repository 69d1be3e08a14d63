"""Rows that the tests of text operators share."""

from __future__ import annotations

import random

import pytest

LONG_LINE = "This very line stands in many of the documents, word for word."


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: ordinary and odd ones, copies, and near copies of each other."""
    rng = random.Random(5)
    words = "the of and to in a river stone Apache license gnu general public mit cc by 12 é Über | ## x,".split()
    made = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    long = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(300))
    near = [long.replace(w, "changed", 1) for w in long.split()[:6]]
    odd = [None, "", " ", "\n\n", "one", "A\tB\x0bC\x1fD", "İ K ſ", "x" * 5000, "same words again and " * 400, long, long]
    lines = [f"{LONG_LINE.upper() if i % 2 else '  ' + LONG_LINE}\nown {i}\n\n{LONG_LINE}" for i in range(6)]
    return made + odd + near + lines


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with ids from 0, and a column whose name operators use themselves."""
    rows = [(i, t, ["en", "de", None, "xx"][i % 4], None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot string")
