"""Runs of words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words that equals itself shifted by its period, at least
four periods and six words long, and can't be made longer on either side.

They are found with the suffix automaton of the words. Its links form a tree in
which the way from a word's state to the root holds all stretches that end with
the word. Each word in turn recolours that way with its own place. The way falls
into segments of one older colour, and a segment says where its stretches ended
last and how long the longest is. If that is at least as long as the distance
between both ends, the stretch repeats with this period up to here: a square,
which the next words extend to a run. A link-cut tree keeps the segments, so all
words together recolour few of them.

Only stretches in which every three words come again near enough are searched;
no run can have other words. Most texts have none.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from rentscope.llm.text import IS_SPACE, PIECE, encoded_texts, map_batches, shingle_hashes, word_hashes

PERIODS = 4
LEAST_WORDS = 6
WINDOW = 3

REPORT = (
    "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)
Run = tuple[int, int, int]  # start, length, period


class SuffixAutomaton:
    """The states of all stretches of a sequence of numbers, from 1 (the empty stretch); 0 is none.

    Most states go on with one number only, which is kept in two arrays; the
    others have a dictionary, too.
    """

    def __init__(self, words: list[int]):
        self.length, self.link = array("q", (0, 0)), array("q", (0, 0))
        self.ends = array("q")
        length, link = self.length, self.link
        number, following = array("q", (-1, -1)), array("q", (0, 0))
        others: dict[int, dict[int, int]] = {}
        last = 1
        for word in words:
            state = len(length)
            length.append(length[last] + 1)
            link.append(1)
            number.append(-1)
            following.append(0)
            at = last
            while at:
                if number[at] == word:
                    found = following[at]
                    break
                if number[at] < 0:
                    number[at], following[at] = word, state
                else:
                    more = others.setdefault(at, {})
                    if word in more:
                        found = more[word]
                        break
                    more[word] = state
                at = link[at]
            if at:
                if length[found] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[found])
                    number.append(number[found])
                    following.append(following[found])
                    if found in others:
                        others[copy] = dict(others[found])
                    link[found] = copy
                    while at:
                        if number[at] == word:
                            if following[at] != found:
                                break
                            following[at] = copy
                        elif others.get(at, {}).get(word) == found:
                            others[at][word] = copy
                        else:
                            break
                        at = link[at]
                    found = copy
                link[state] = found
            self.ends.append(state)
            last = state


class ColouredPaths:
    """A link-cut tree whose paths each have one colour, kept at the top of the path's splay tree."""

    def __init__(self, parents: array):
        self.up = list(parents)
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _splay(self, node: int) -> None:
        up, left, right, colour = self.up, self.left, self.right, self.colour
        while (parent := up[node]) and (left[parent] == node or right[parent] == node):
            above = up[parent]
            if not above or left[above] != parent and right[above] != parent:
                turns = (node,)
            elif (left[parent] == node) == (left[above] == parent):
                turns = (parent, node)
            else:
                turns = (node, node)
            for low in turns:
                high = up[low]
                if left[high] == low:
                    inner = left[high] = right[low]
                    right[low] = high
                else:
                    inner = right[high] = left[low]
                    left[low] = high
                if inner:
                    up[inner] = high
                above = up[low] = up[high]
                up[high] = low
                if left[above] == high and above:
                    left[above] = low
                elif right[above] == high and above:
                    right[above] = low
                else:
                    colour[low] = colour[high]

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the way from ``node`` to the root a colour; the lowest node and old colour of each segment."""
        up, left, right, colours = self.up, self.left, self.right, self.colour
        below, at, found = 0, node, []
        while at:
            above = up[at]
            if above and (left[above] == at or right[above] == at):
                self._splay(at)
            old = colours[at]
            found.append((at, old))
            if right[at]:
                colours[right[at]] = old
            right[at] = below
            below, at = at, up[at]
        colours[below] = colour
        if below != node:
            self._splay(node)
        return found


def runs_of(words: list[int]) -> list[Run]:
    """All runs of a sequence of numbers from 0, by start, then period."""
    automaton = SuffixAutomaton(words)
    paths, length = ColouredPaths(automaton.link), automaton.length
    last: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.ends):
        for node, before in paths.recolour(state, end):
            period = end - before
            if before >= 0 and length[node] >= (PERIODS - 1) * period and length[node] + period >= LEAST_WORDS:
                last[before - length[node] + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in last.items())


def stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Where runs can be: starts and ends of stretches whose windows all come again within a quarter of the stretch."""
    if len(words) < LEAST_WORDS:
        return []
    windows = shingle_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    distance = np.where(np.diff(windows[order]) == 0, np.diff(order), len(words))
    nearest = np.empty(len(windows), np.int64)
    nearest[order] = np.minimum(np.r_[distance, len(words)], np.r_[len(words), distance])
    again = nearest < len(words)
    while again.any():
        covered = np.zeros(len(words) + 2, np.int8)
        for i in range(WINDOW):
            covered[1 + i : 1 + i + len(again)] |= again
        edges = np.diff(covered)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        room = np.repeat((ends - starts) // PERIODS, ends - starts - WINDOW + 1)
        inside = np.concatenate([np.arange(a, b - WINDOW + 1) for a, b in zip(starts, ends)])
        near = np.zeros(len(again), bool)
        near[inside] = again[inside] & (nearest[inside] <= room)
        if (near == again).all():
            return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= LEAST_WORDS]
        again = near
    return []


def text_runs(text: bytes) -> tuple[list[Run], int]:
    """The runs of an encoded text, and its number of words."""
    words, found = word_hashes(text), []
    for start, end in stretches(words):
        numbers = np.unique(words[start:end], return_inverse=True)[1].tolist()
        found += [(start + a, length, period) for a, length, period in runs_of(numbers)]
    return sorted((a, length, period) for a, length, period in found), len(words)


def collapsed(text: bytes, runs: list[Run], n_words: int) -> Iterator[bytes]:
    """The words of a text without those that a run repeats, joined by one space, in pieces."""
    change = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    at = seen = 0
    first = True
    while at < len(text):
        end = min(at + PIECE, len(text))
        while end < len(text) and not IS_SPACE[text[end]]:
            end += 1
        words = text[at:end].split()
        own = kept[seen : seen + len(words)]
        seen, at = seen + len(words), end
        if not own.all():
            words = [word for word, keep in zip(words, own.tolist()) if keep]
        if words:
            yield b" ".join(words) if first else b" " + b" ".join(words)
            first = False


def _report(text: bytes | None) -> tuple:
    text = text or b""
    runs, n_words = text_runs(text)
    digest = hashlib.sha256()
    for piece in collapsed(text, runs, n_words):
        digest.update(piece)
    listed = hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
    strongest = (None,) * 4
    if runs:
        start, length, period = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
        strongest = start, length, period, 1000 * length // period
    return len(runs), *strongest, listed, digest.hexdigest()


def run_reports(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The repetitions in every row's whole text, with its ``key``.

    Returns the number of runs; ``start``, ``length`` and ``period`` in words of
    the run with most periods (of equal ones the first, then that with the
    shortest period) and its periods times 1000; a digest of all runs, each as
    ``start,length,period`` and a line feed; and a digest of the text without
    what the runs repeat. A null text counts as empty, which has no runs. One row
    per input row, repeated rows included; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [column.split()[0] for column in REPORT.split(", ")]

    def report(batch):
        rows = [_report(t) for t in encoded_texts(batch.column(1))]
        return {"key": batch.column(0), **dict(zip(names, map(list, zip(*rows))))}

    return map_batches(docs.select(key, text), report, f"key {kind}, {REPORT}").withColumnRenamed("key", key)


def without_repetitions(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with runs cut to their first period, other columns unchanged.

    The words that stay are joined by one space. A null text stays null.
    """
    at = docs.columns.index(text)

    def shorten(batches):
        import pyarrow as pa

        for batch in batches:
            column = batch.column(at)
            texts = [None if t is None else b"".join(collapsed(t, *text_runs(t))) for t in encoded_texts(column)]
            kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, kind).cast(column.type))

    return docs.mapInArrow(shorten, docs.schema)
