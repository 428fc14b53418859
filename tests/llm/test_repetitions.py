"""Repeated stretches against a search through all periods."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from rentscope.llm import repetitions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Every longest stretch that equals itself shifted by its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((a, length, period) for (a, length), period in found.items())


def sequences():
    pick = random.Random(3)
    for _ in range(400):
        letters = pick.randint(1, 4)
        words = [pick.randrange(letters) for _ in range(pick.randint(0, 40))]
        for _ in range(pick.randint(0, 3)):
            part = [pick.randrange(letters) for _ in range(pick.randint(1, 7))]
            at = pick.randint(0, len(words))
            words[at:at] = (part * 8)[: pick.randint(1, 7 * len(part))]
        yield words


def test_runs_match_a_search_through_all_periods():
    several = 0
    for words in sequences():
        want = all_runs(words)
        several += len(want) > 1
        assert repetitions.runs_of(words) == want, words
        text = " ".join(f"w{w}" for w in words).encode()
        assert repetitions.text_runs(text) == (want, len(words))
    assert several > 50


@pytest.mark.parametrize("words", [[0] * 30_000, [0, 1, 2] * 10_000, list(range(5000)) * 4])
def test_long_runs(words):
    period = len(set(words))
    assert repetitions.runs_of(words) == [(0, len(words), period)]


def test_distinct_words_are_not_searched():
    words = np.arange(1000, dtype=np.uint64)
    assert repetitions.stretches(words) == []
    line = np.r_[words[:40], words[100:900], words[:40]]  # a line that comes again far away
    assert repetitions.stretches(line) == []


def test_reports(documents, rows):
    found = {r["doc_id"]: r for r in repetitions.run_reports(documents).collect()}
    assert found.keys() == rows.keys()
    for key, text in rows.items():
        words = WORD.findall(text or "")
        runs = all_runs(words) if len(words) < 5000 else []
        dropped = {i for a, length, period in runs for i in range(a + period, a + length)}
        row = found[key]
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        if runs:
            best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
            assert (row["start"], row["length"], row["period"]) == best
            assert row["exponent_milli"] == 1000 * best[1] // best[2]
        else:
            assert row["start"] is row["length"] is row["period"] is row["exponent_milli"] is None
    assert any(r["n_runs"] for r in found.values())
    assert repetitions.run_reports(documents.where("false")).count() == 0


def test_text_without_repetitions(spark):
    texts = ["so it goes " * 5 + "on", None, "", "one two"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    found = {r["n"]: r["text"] for r in repetitions.without_repetitions(docs).collect()}
    assert found == {0: "so it goes on", 1: None, 2: "", 3: "one two"}
