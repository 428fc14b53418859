"""Toxicity scores from a learnt lexicon that also catches misspelled and inflected terms.

The lexicon is learnt from labelled documents: words, and beginnings of words,
that toxic documents hold far more often than others. Its entries form a trie.
A Levenshtein automaton for each entry accepts what is within one or two edits
of it; intersected with the trie, all of them are run as one automaton, whose
states are built when a text first needs them. It steps through the letters
of many words at once.

Every hit is then judged in its context: the ten words on either side. A term
within quotation marks or a quoted line reports abuse rather than being it, and
terms that stand together weigh more than single ones. A logistic model over
these window scores gives the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.text import documents, encoded_texts, map_batches, shingle_hashes, word_hashes
from rentscope.session import shared_dir
from rentscope.sources.tables import read_table

THRESHOLD = 0.7
# Labelled documents that are learnt from, for each of the two labels.
SAMPLE_DOCUMENTS = 6000
SHORTEST_ENTRY, LONGEST_ENTRY = 3, 12
MOST_ENTRIES = 1000
MOST_CANDIDATES = 20_000
# Share of an entry's documents that must be toxic, if there were as many of both kinds.
LEAST_SHARE = 0.9
# Entry lengths from which one and two edits are allowed.
ONE_EDIT, TWO_EDITS = 5, 9
WINDOW = 10
PIECE = 1 << 20

IS_LETTER = np.zeros(0x110000, bool)
OPENING = re.compile(r"""(?:^|[\s(\[])["'“”„«»‘‚]\s?(?=\w)""")
CLOSING = re.compile(r"""[\w.,!?…]\s?["'”“»«’](?!\w)""")


def _letters() -> np.ndarray:
    """Which code points can stand in a word; filled on first use."""
    if not IS_LETTER[ord("a")]:
        IS_LETTER[:] = [chr(c).isalnum() for c in range(len(IS_LETTER))]
    return IS_LETTER


def word_bounds(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the words in a text given as code points."""
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = _letters()[letters]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def pieces(text: bytes | None) -> Iterator[str]:
    """An encoded text in lower case, long ones in pieces cut at a space."""
    text, at = text or b"", 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].decode("utf-8", "replace").lower()
        at = end


@dataclass
class Lexicon:
    """Terms by number; one that ends with ``*`` stands for all words that begin with it.

    ``find`` says which term each word is within the allowed edits of, if any.
    A state of the automaton is a set of trie nodes, each with the edits used to
    reach it, and the best term found so far.
    """

    terms: list[str]
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    room: list[int] = field(default_factory=lambda: [0])
    whole: dict[int, int] = field(default_factory=dict)
    start: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        for number, term in enumerate(self.terms):
            letters = term.rstrip("*")
            edits = self.edits(letters)
            node = 0
            self.room[0] = max(self.room[0], edits)
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.room.append(0)
                node = self.children[node][letter]
                self.room[node] = max(self.room[node], edits)
            (self.start if term.endswith("*") else self.whole)[node] = number
        alphabet = sorted({letter for term in self.terms for letter in term.rstrip("*")})
        self.alphabet = ["", *alphabet]
        self.classes = np.zeros(0x110000, np.uint8 if len(alphabet) < 255 else np.uint16)
        self.classes[[ord(letter) for letter in alphabet]] = np.arange(1, len(self.alphabet))
        self.states: dict[tuple, int] = {}
        self.contents: list[tuple] = []
        self.table = np.empty((0, len(self.alphabet)), np.int32)
        self.answers = np.empty((0, 2), np.int32)
        self._state((), None)
        self.first = self._state(self._reached({0: 0}), None)

    @staticmethod
    def edits(letters: str) -> int:
        """How many edits a term of these letters may be away."""
        return int(len(letters) >= ONE_EDIT) + int(len(letters) >= TWO_EDITS)

    def _reached(self, nodes: dict[int, int]) -> tuple:
        """Add the nodes that are reached by leaving out letters of a term."""
        waiting = list(nodes)
        while waiting:
            node = waiting.pop()
            for child in self.children[node].values():
                used = nodes[node] + 1
                if used <= self.room[child] and used < nodes.get(child, 9):
                    nodes[child] = used
                    waiting.append(child)
        return tuple(sorted(nodes.items()))

    def _state(self, nodes: tuple, best: tuple[int, int] | None) -> int:
        """The number of a state; ``best`` is the fewest edits to a beginning, and its term."""
        for node, used in nodes:
            number = self.start.get(node)
            if number is not None and used <= self.edits(self.terms[number][:-1]):
                best = min(best or (9, 0), (used, number))
        key = nodes, best
        if key not in self.states:
            self.states[key] = len(self.contents)
            self.contents.append(key)
            found = [(used, self.whole[node]) for node, used in nodes if node in self.whole]
            found = [(used, number) for used, number in found if used <= self.edits(self.terms[number])]
            answer = min([*found, *([best] if best else [])], default=(0, -1))
            if len(self.contents) > len(self.table):
                more = max(64, len(self.table))
                self.table = np.concatenate([self.table, np.full((more, len(self.alphabet)), -1, np.int32)])
                self.answers = np.concatenate([self.answers, np.zeros((more, 2), np.int32)])
            self.answers[self.states[key]] = answer
            if not nodes:
                self.table[self.states[key]] = self.states[key]
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        nodes, best = self.contents[state]
        after: dict[int, int] = {}

        def reach(node: int, used: int) -> None:
            if used <= self.room[node] and used < after.get(node, 9):
                after[node] = used

        for node, used in nodes:
            reach(node, used + 1)
            for own, child in self.children[node].items():
                reach(child, used + (own != letter))
        return self._state(self._reached(after), best)

    def find(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The edits to the nearest term of each word, and its number, or -1."""
        state = np.full(len(starts), self.first, np.int32)
        active, at = np.arange(len(starts)), starts.copy()
        while len(active):
            classes = self.classes[letters[at]]
            before = state[active]
            after = self.table[before, classes]
            for known in np.unique(before[after < 0].astype(np.int64) * len(self.alphabet) + classes[after < 0]).tolist():
                own, letter = divmod(known, len(self.alphabet))
                following = self._step(own, self.alphabet[letter])
                self.table[own, letter] = following
            after = self.table[before, classes]
            state[active] = after
            at += 1
            # States without nodes never change.
            more = (at < ends[active]) & (self.table[after, 0] != after)
            active, at = active[more], at[more]
        return self.answers[state, 0], self.answers[state, 1]


def in_quotation(text: str, start: int, end: int, low: int, high: int) -> bool:
    """Whether the term at ``start`` to ``end`` is quoted, as far as the window from ``low`` to ``high`` shows."""
    line = text.rfind("\n", low, start) + 1
    if line and text[line : line + 1] == ">" or low == 0 and text[:1] == ">" and not line:
        return True
    before, after = text[max(low, line) : start + 1], text[end - 1 : high]
    opened = [m.end() for m in OPENING.finditer(before)]
    closed = [m.end() for m in CLOSING.finditer(before[:-1])]
    if not opened or closed and closed[-1] > opened[-1]:
        return False
    closing, opening = CLOSING.search(after), OPENING.search(after)
    return bool(closing) and not (opening and opening.start() < closing.start())


@lru_cache(maxsize=2)
def lexicon_of(terms: tuple[str, ...]) -> Lexicon:
    """The automaton of these terms, kept with its states for the tasks of one Python worker."""
    return Lexicon(list(terms))


@dataclass
class Scorer:
    """Terms with the weight of each by edits, and a logistic model over the window scores."""

    terms: tuple[str, ...]
    weights: np.ndarray
    model: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def measures(self, text: bytes | None) -> np.ndarray:
        """The window scores of a whole text, after which comes a one.

        All terms that aren't quoted, all quoted ones, the strongest window, and
        the weight of the unquoted ones for each word of the text.
        """
        lexicon = lexicon_of(self.terms)
        open_weight = quoted_weight = strongest = 0.0
        words = 0
        for piece in pieces(text):
            letters = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
            starts, ends = word_bounds(letters)
            words += len(starts)
            edits, term = lexicon.find(letters, starts, ends)
            weight = np.where(term >= 0, self.weights[edits, term], 0.0)
            hits = np.flatnonzero(weight > 0)
            if not len(hits):
                continue
            low, high = starts[np.maximum(hits - WINDOW, 0)], ends[np.minimum(hits + WINDOW, len(ends) - 1)]
            quoted = np.array([
                in_quotation(piece, *bounds)
                for bounds in zip(starts[hits].tolist(), ends[hits].tolist(), low.tolist(), high.tolist())
            ])
            quoted_weight += weight[hits[quoted]].sum()
            hits = hits[~quoted]
            total = np.r_[0.0, np.cumsum(weight[hits])]
            open_weight += total[-1]
            near = total[np.searchsorted(hits, hits + WINDOW, "right")] - total[np.searchsorted(hits, hits - WINDOW)]
            strongest = max(strongest, near.max(initial=0.0))
        return np.array([
            np.log1p(open_weight), np.log1p(quoted_weight), np.log1p(strongest), np.log1p(100 * open_weight / max(1, words)), 1.0,
        ])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.model, -500, 500)))


def fitted(measures: np.ndarray, label: np.ndarray, rounds: int = 30, ridge: float = 0.5) -> np.ndarray:
    """A logistic model by Newton's method; with rows of one label only, it gives every text 0.5."""
    model = np.zeros(measures.shape[1])
    if len(np.unique(label)) < 2:
        return model
    penalty = ridge * np.eye(len(model))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(measures @ model, -30, 30)))
        slope = measures.T @ (label - chance) - penalty @ model
        curve = (measures.T * (chance * (1 - chance))) @ measures + penalty
        model += np.linalg.solve(curve, slope)
    return model


def sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``_text`` and ``_label`` of a bounded number of documents for each label, without near copies.

    Documents are taken by the hash of their key. Of those that agree in the
    smallest hash of their five-word runs, as near copies mostly do, one stays.
    """
    found = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    order = F.xxhash64("_key")
    chosen = [found.where(F.col("_label") == k).orderBy(order, "_key").limit(SAMPLE_DOCUMENTS) for k in range(2)]
    chosen = chosen[0].unionByName(chosen[1])
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_key")
    )

    def least(batch):
        found = [shingle_hashes(word_hashes(t or b""), 5) for t in encoded_texts(batch.column(1))]
        least = [int(h.min().view(np.int64)) if len(h) else 0 for h in found]
        return {"_id": batch.column(0), "_label": batch.column(2), "least": least}

    kind = docs.schema[key].dataType.simpleString()
    kept = (
        map_batches(rows.select("_id", "_text", "_label"), least, f"_id {kind}, _label int, least long")
        .groupBy("_label", "least").agg(F.min("_id").alias("_key")).select("_key", "_label").checkpoint()
    )
    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(kept), F.col("_id") == F.col("_key")
    ).select("_text", "_label")


def word_counts(rows: DataFrame) -> DataFrame:
    """How many ``toxic`` and other (``clean``) documents hold each ``word``."""
    def count(batch):
        found: dict[str, list[int]] = {}
        for text, label in zip(encoded_texts(batch.column(0)), batch.column(1).to_pylist()):
            words = set()
            for piece in pieces(text):
                starts, ends = word_bounds(np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32))
                words.update(piece[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
            for word in words:
                found.setdefault(word, [0, 0])[label] += 1
        return {"word": list(found), "toxic": [n[1] for n in found.values()], "clean": [n[0] for n in found.values()]}

    counted = map_batches(rows, count, "word string, toxic long, clean long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()


def chosen_terms(candidates: list[tuple[str, int]]) -> list[str]:
    """Of beginnings and whole words with their toxic documents, those that say most with fewest entries.

    A beginning stays only if no longer one has nearly all of its documents,
    and stands for everything that begins with it. A whole word ends with a dot.
    """
    counts = dict(candidates)
    longer: dict[str, int] = {}
    for term, toxic in counts.items():
        longer[term[:-1]] = max(longer.get(term[:-1], 0), toxic)
    terms: list[str] = []
    beginnings: set[str] = set()
    for term in sorted(counts, key=len):
        covered = any(term[:k] in beginnings for k in range(SHORTEST_ENTRY, len(term)))
        if covered or longer.get(term, 0) >= 0.8 * counts[term]:
            continue
        if term.endswith("."):
            terms.append(term[:-1])
        else:
            beginnings.add(term)
            terms.append(term + "*")
    return sorted(terms, key=lambda t: (-counts.get(t.rstrip("*") + "." * (t[-1] != "*"), 0), t))[:MOST_ENTRIES]


def learnt_lexicon(counts: DataFrame) -> Scorer:
    """The lexicon of counted words, with a weight for each term by edits."""
    toxic, clean, distinct = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not toxic or not clean:
        return Scorer((), np.zeros((3, 1)))
    starts = F.transform(
        F.sequence(F.lit(SHORTEST_ENTRY), F.least(F.length("word"), F.lit(LONGEST_ENTRY))), lambda n: F.substring("word", F.lit(1), n)
    )
    expected = toxic / (toxic + clean)
    share = (F.col("toxic") / toxic) / (F.col("toxic") / toxic + F.col("clean") / clean)
    # Log-likelihood ratio of the toxic share against that of all words.
    total = F.col("toxic") + F.col("clean")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / total / expected)
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - expected))).otherwise(0.0)
    )
    # So strict that chance alone would hardly give one entry among all candidates.
    least = 2 * np.log(max(1, distinct)) + 6
    found = (
        counts.where(F.length("word") >= SHORTEST_ENTRY)
        .select("toxic", "clean", F.explode(F.concat(starts, F.array(F.concat("word", F.lit("."))))).alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 0) & (share >= LEAST_SHARE) & (evidence >= least))
        .orderBy(evidence.desc(), "term").limit(MOST_CANDIDATES).select("term", "toxic").collect()
    )
    terms = tuple(chosen_terms([tuple(r) for r in found]))
    return Scorer(terms, term_weights(counts, terms, toxic, clean))


def term_weights(counts: DataFrame, terms: tuple[str, ...], toxic: int, clean: int) -> np.ndarray:
    """The log odds of toxic documents for each term by edits, zero where they speak against it.

    Forms with edits are counted on their own, so a term near to a common
    word isn't misread; where there are few, those with fewer edits count for them.
    """
    def match(batch):
        words = batch.column(0).to_pylist()
        letters = np.frombuffer(" ".join(words).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        edits, term = lexicon_of(terms).find(letters, np.r_[0, ends[:-1] + 1], ends)
        there = term >= 0
        return {
            "edits": edits[there], "term": term[there],
            "toxic": batch.column(1).to_numpy()[there], "clean": batch.column(2).to_numpy()[there],
        }

    counted = np.zeros((2, 3, max(1, len(terms))))
    if terms:
        found = map_batches(counts.where("word <> ''"), match, "edits int, term int, toxic long, clean long")
        for row in found.groupBy("edits", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect():
            counted[:, row["edits"], row["term"]] = row["toxic"] / toxic, row["clean"] / clean
    little = 3 / (toxic + clean)
    share = np.full(counted.shape[2], 0.5)
    weights = np.zeros(counted.shape[1:])
    for edits, (bad, good) in enumerate(zip(*counted)):
        share = (bad + little * share) / (bad + good + little)
        weights[edits] = np.log(share / (1 - share))
    return np.maximum(weights, 0.0)


def trained(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> Scorer:
    """Learn from a bounded sample of the documents that ``labels`` marks 0 or 1.

    Other labels, and labels without a document, are left out. Without
    documents of both kinds every text scores 0.5.
    """
    shared_dir(docs.sparkSession)
    rows = sample(docs, labels, key, text, label)
    scorer = learnt_lexicon(word_counts(rows))

    def measure(batch):
        return {"found": [scorer.measures(t) for t in encoded_texts(batch.column(0))], "label": batch.column(1)}

    found = map_batches(rows, measure, "found array<double>, label int").collect()
    if found:
        scorer.model = fitted(np.array([r["found"] for r in found]), np.array([r["label"] for r in found]))
    return scorer


def scored(docs: DataFrame, scorer: Scorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row, from 0 to 1, higher for toxic texts.

    A null text counts as empty. One row per input row, repeated rows
    included; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def score(batch):
        found = np.array([scorer.measures(t) for t in encoded_texts(batch.column(1))])
        return {"key": batch.column(0), "score": scorer.score(found)}

    return map_batches(docs.select(key, text), score, f"key {kind}, score double").withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.7."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    scorer = trained(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return scored(docs, scorer).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
