"""Small document tables for the corpus operators, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone walks under bright morning light while old ships carry salt to quiet harbours".split()


def prose(seed: int, words: int) -> str:
    """Made-up text for tests: random words in short sentences."""
    pick = random.Random(seed)
    out = [pick.choice(WORDS) + str(pick.randrange(40)) * (pick.random() < 0.5) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(out))


@pytest.fixture(scope="session")
def documents(spark):
    """Prose, near and exact copies, nulls, empty, blank and long texts, and columns with clashing names."""
    base = prose(1, 300)
    near = [base.replace(" ", f" new{i} ", 1) for i in range(6)]
    texts = [
        *[prose(i, 20 * i) for i in range(2, 20)], base, base, *near, base.upper(), None, "", " \t\n", "word", "word",
        "two words", "é 漢字 😀 don't 123  \n\n x", "again and again " * 200, prose(99, 30_000),
    ]
    rows = [(i, t, ["a", "b", None][i % 3], i, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size long, score string, component_id int"
    ).repartition(3)


@pytest.fixture(scope="session")
def rows(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}
