"""Toxicity scores: the lexicon against plain edit distances, quotations, and held-out accuracy.

All insults and labels here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from rentscope.llm import toxicity

TERMS = ["dolt", "nitwit", "windbag", "fiddlehead", "grump*", "blockhead*", "windba"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def found(lexicon, words):
    letters = np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32)
    starts, ends = toxicity.word_bounds(letters)
    assert len(starts) == len(words)
    return list(zip(*(c.tolist() for c in lexicon.find(letters, starts, ends))))


def test_lexicon_matches_plain_edit_distances():
    pick, lexicon = random.Random(5), toxicity.Lexicon(TERMS)
    words = [t.rstrip("*") for t in TERMS] + ["grumpiest", "grmpy", "blokheads", "é", "x" * 50]
    for _ in range(3000):
        word = list(pick.choice(words[:7]) + pick.choice(["", "y", "ish"]))
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(word) + 1)
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "b", "d", "i", "é"])
        words.append("".join(word) or "a")
    hits = 0
    for word, (edits, term) in zip(words, found(lexicon, words)):
        near = {}
        for number, own in enumerate(TERMS):
            letters = own.rstrip("*")
            parts = [word[:k] for k in range(len(word) + 1)] if own.endswith("*") else [word]
            least = min(distance(part, letters) for part in parts)
            if least <= lexicon.edits(letters):
                near[number] = least
        assert (term >= 0) == bool(near), word
        if near:
            hits += 1
            assert edits == min(near.values()) == near[term], word
    assert 500 < hits < 3000


@pytest.mark.parametrize("text, quoted", [
    ('you are a nitwit and I mean it', False),
    ('he said "you are a nitwit" and was sent out', True),
    ('elle a dit « quel nitwit » hier', True),
    ('he said "hello", nitwit that he is, and "bye"', False),
    ('fine\n> what a nitwit\nplease stop', True),
    ("don't be a nitwit, it isn't nice", False),
])
def test_quotations(text, quoted):
    start = text.index("nitwit")
    assert toxicity.in_quotation(text, start, start + 6, 0, len(text)) is quoted


def test_terms_with_few_entries():
    counts = {"nit": 9, "nitw": 9, "nitwit": 9, "nitwi": 9, "nitwit.": 9, "gru": 8, "grum": 8, "grumpy.": 4, "grumly.": 4}
    assert sorted(toxicity.chosen_terms(list(counts.items()))) == ["grum*", "nitwit"]


@pytest.fixture(scope="module")
def labelled(spark):
    pick = random.Random(8)
    common = ["river", "stone", "the", "walks", "under", "light", "and", "old", "ships", "carry"]
    rows, labels = [], []
    for i in range(900):
        words = [pick.choice(common) + pick.choice(["", "s", "ing"]) for _ in range(pick.randint(5, 60))]
        toxic = i % 3 == 0
        for _ in range(toxic * pick.randint(1, 4)):
            words.insert(pick.randrange(len(words)), pick.choice(["nitwit", "windbag", "Nitwit!", "dolt"]))
        rows.append((i, " ".join(words), 0.5, "x"))
        labels.append((i, int(toxic)))
    rows += [(900, None, 0.5, "x"), (901, "", 0.5, "x"), (902, "old nitvit walks, windbagg", 0.5, "x"), (902, "the river", 0.5, "x"),
             (903, 'the old ships "carry the nitwit" and river light ' + "stone walks " * 40, 0.5, "x"), (904, "river " * 300_000 + "dolt", 0.5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, toxic string").repartition(3)
    return docs, spark.createDataFrame([*labels, (5, None), (7, 3), (5000, 1)], "doc_id long, toxic int")


def test_held_out_accuracy_and_odd_rows(labelled):
    docs, labels = labelled
    scorer = toxicity.trained(docs, labels.where(~toxicity.held_out()))
    assert set(scorer.terms) == {"nitwit", "windbag", "dolt"}
    rows = toxicity.scored(docs, scorer).collect()
    assert len(rows) == 906
    scores = {r["doc_id"]: r["score"] for r in rows if r["doc_id"] != 902}
    right = [(scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(900)]
    assert np.mean(right) > 0.99
    assert scores[900] == scores[901] < 0.3
    assert sorted(r["score"] >= toxicity.THRESHOLD for r in rows if r["doc_id"] == 902) == [False, True]
    assert scores[903] < 0.5  # quoted only


def test_without_labels_or_documents(labelled):
    docs, labels = labelled
    scorer = toxicity.trained(docs, labels.where("toxic = 1"))
    assert {r["score"] for r in toxicity.scored(docs.limit(5), scorer).collect()} == {0.5}
    empty = toxicity.trained(docs.where("false"), labels)
    assert toxicity.scored(docs.where("false"), empty).count() == 0
