"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in segments of fixed length. One recurrent
network runs forwards and one backwards over each segment, and at every
position their states together give a probability for each language. A
document's probabilities are the means over all its letters.

The network is small and is trained here, in numpy, by backpropagation through
time on a bounded sample of labelled documents; every document is then read
whole, in batches of segments.
"""

from __future__ import annotations

import re

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.text import documents, encoded_texts, map_batches

SEGMENT = 48
STATES = 8
UNKNOWN = "und"
# Training sample: documents per language, and segments from each, spread over its text.
SAMPLE_DOCUMENTS = 600
SAMPLE_SEGMENTS = 6
SHARES = 64
STEPS = 300
BATCH = 128
RATE = 0.01
SEGMENTS_AT_ONCE = 512
GROUP_BYTES = 1 << 20

PAD = 256
LETTER = regex.compile(r"\p{L}")
LETTER_BYTES = np.zeros(257, bool)
LETTER_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def segments(text: bytes) -> np.ndarray:
    """The bytes of a text in rows of fixed length, the last one padded."""
    rows = -(-len(text) // SEGMENT)
    out = np.full(rows * SEGMENT, PAD, np.int16)
    out[: len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(rows, SEGMENT)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Through ``exp``, which numpy computes many values at a time for; ``x`` is overwritten."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def tanh(x: np.ndarray) -> np.ndarray:
    x *= 2
    x = sigmoid(x)
    x *= 2
    x -= 1
    return x


class Network:
    """The two recurrent networks and the layer that reads languages off their states.

    Arrays hold one column per segment, so each operation runs along many segments.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        n, k = STATES, len(languages)
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[side, "byte"] = random.normal(0, 0.3, (3 * n, 257)).astype(np.float32)
            self.weights[side, "state"] = random.normal(0, n**-0.5, (3 * n, n)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.1, (k, 2 * n)).astype(np.float32)
        self.weights["bias"] = np.zeros((k, 1), np.float32)

    def states(self, data: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """The state after each position; a pad resets it. ``trace`` gets what training needs."""
        n, columns = STATES, np.ascontiguousarray(data.T)
        inputs, recurrent = self.weights[side, "byte"], self.weights[side, "state"]
        out = np.empty((SEGMENT, n, len(data)), np.float32)
        state = np.zeros((n, len(data)), np.float32)
        for t in range(SEGMENT) if side == "forward" else range(SEGMENT - 1, -1, -1):
            given, own = inputs.take(columns[t], axis=1), recurrent @ state
            gates = sigmoid(given[: 2 * n] + own[: 2 * n])
            keep, reset = gates[:n], gates[n:]
            new = tanh(given[2 * n :] + reset * own[2 * n :])
            there = columns[t] != PAD
            if trace is not None:
                trace.append((t, state, own[2 * n :], keep, reset, new, there))
            state = new + keep * (state - new)
            if not there.all():
                state *= there
            out[t] = state
        return out

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """The probability of each language at each position: (position, language, segment)."""
        both = np.concatenate([self.states(data, "forward"), self.states(data, "backward")], axis=1)
        return self._softmax(both)

    def _softmax(self, both: np.ndarray) -> np.ndarray:
        raw = self.weights["out"] @ both + self.weights["bias"]
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def gradients(self, data: np.ndarray, language: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy over all letter positions, back through time."""
        n = STATES
        traces = {"forward": [], "backward": []}
        both = np.concatenate([self.states(data, side, traces[side]) for side in traces], axis=1)
        error = self._softmax(both)
        error[:, language, np.arange(len(data))] -= 1
        counted = LETTER_BYTES[data].T[:, None, :]
        error = error * counted / max(1, counted.sum())
        found = {
            "out": np.einsum("tkr,tir->ki", error, both, optimize=True),
            "bias": error.sum((0, 2))[:, None],
        }
        into = self.weights["out"].T @ error
        one_hot = np.eye(257, dtype=np.float32)
        for i, side in enumerate(traces):
            recurrent = self.weights[side, "state"]
            by_byte, by_state = np.zeros((3 * n, 257), np.float32), np.zeros_like(recurrent)
            carried = np.zeros((n, len(data)), np.float32)
            for t, before, own, keep, reset, new, there in reversed(traces[side]):
                change = (into[t, i * n : (i + 1) * n] + carried) * there
                raw_new = change * (1 - keep) * (1 - new**2)
                raw_keep = change * (before - new) * keep * (1 - keep)
                raw_reset = raw_new * own * reset * (1 - reset)
                by_byte += np.concatenate([raw_keep, raw_reset, raw_new]) @ one_hot[data[:, t]]
                inner = np.concatenate([raw_keep, raw_reset, raw_new * reset])
                by_state += inner @ before.T
                carried = change * keep + recurrent.T @ inner
            found[side, "byte"], found[side, "state"] = by_byte, by_state
        return found

    def train(self, data: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 6) -> Network:
        """Adam on random batches with every language equally often."""
        random = np.random.default_rng(seed)
        own = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            picked = np.concatenate([random.choice(rows, -(-BATCH // len(own))) for rows in own])
            rate = RATE * (1 - 0.9 * step / steps)
            for k, g in self.gradients(data[picked], language[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / size).astype(np.float32)
        return self

    def predict(self, texts: list[bytes | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; their segments share batches."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        waiting, size = [], 0
        for i, text in enumerate(texts):
            if self.languages and text and LETTER.search(text.decode("utf-8", "replace")):
                waiting.append(i)
                size += len(text)
            if waiting and (size >= GROUP_BYTES or i == len(texts) - 1):
                for k, result in zip(waiting, self._pooled([texts[k] for k in waiting])):
                    found[k] = result
                waiting, size = [], 0
        return found

    def _pooled(self, texts: list[bytes]) -> list[tuple[str, float]]:
        parts = [segments(t) for t in texts]
        data = np.concatenate(parts)
        sums = np.empty((len(data), len(self.languages)), np.float32)
        for at in range(0, len(data), SEGMENTS_AT_ONCE):
            block = data[at : at + SEGMENTS_AT_ONCE]
            letters = LETTER_BYTES[block].T[:, None, :]
            sums[at : at + len(block)] = (self.probabilities(block) * letters).sum(0).T
        starts = np.cumsum([0, *map(len, parts[:-1])])
        pooled = np.add.reduceat(sums, starts, axis=0, dtype=np.float64)
        pooled /= pooled.sum(1, keepdims=True)
        return [(self.languages[k], float(p[k])) for k, p in zip(pooled.argmax(1), pooled)]


def training_segments(docs: DataFrame, key: str, text: str, language: str) -> DataFrame:
    """Segments of a bounded sample of documents for each language.

    The documents with the smallest hashes of ``key`` are taken, so the sample
    doesn't depend on how the rows are partitioned. They are chosen in two rounds,
    so that no task gets candidates from all partitions. The ids chosen, at most
    ``SAMPLE_DOCUMENTS`` a language, are sent to the texts, which stay where they are read.
    """
    def smallest(rows: DataFrame, *group: str) -> DataFrame:
        ranked = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
        return rows.withColumn("_place", F.row_number().over(ranked)).where(F.col("_place") <= SAMPLE_DOCUMENTS)

    labelled = docs.where(F.col(language).isNotNull() & F.col(key).isNotNull() & (F.length(text) > 0))
    shares = labelled.select(key, language, (F.spark_partition_id() % SHARES).alias("_share"))
    chosen = smallest(smallest(shares, language, "_share"), language).select(F.col(key).alias("_key")).distinct()
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key"), "left_semi")
    sample = sample.where(F.col(language).isNotNull())

    def cut(batch):
        names, parts = [], []
        for name, data in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1))):
            rows = segments(data or b"")
            for i in np.unique(np.linspace(0, max(0, len(rows) - 1), SAMPLE_SEGMENTS).astype(int))[: len(rows)]:
                names.append(name)
                parts.append(data[i * SEGMENT : (i + 1) * SEGMENT])
        return {"language": names, "segment": parts}

    return map_batches(sample.select(language, text), cut, "language string, segment binary")


def trained(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> Network:
    """Learn the languages of the labelled rows of ``docs``; rows without a label are left out."""
    rows = sorted(
        (r["language"], bytes(r["segment"])) for r in training_segments(docs, key, text, language).collect()
    )
    network = Network(sorted({name for name, _ in rows}))
    if rows:
        place = {name: k for k, name in enumerate(network.languages)}
        network.train(
            np.concatenate([segments(part) for _, part in rows]), np.array([place[name] for name, _ in rows])
        )
    return network


def predicted(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every row's whole text, with its ``key``.

    A null text, or one without a letter, is of no known language: ``und``, score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)
    kind = docs.schema[key].dataType.simpleString()

    def predict(batch):
        found = sent.value.predict(list(encoded_texts(batch.column(1))))
        return {"key": batch.column(0), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    found = map_batches(docs.select(key, text), predict, f"key {kind}, lang_pred string, score double")
    return found.withColumnRenamed("key", key)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled ones not held out."""
    labelled = documents(spark, tables_dir, "doc_id", "text", "lang").where(~held_out())
    network = trained(labelled)
    found = predicted(documents(spark, tables_dir, "doc_id", "text"), network)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
