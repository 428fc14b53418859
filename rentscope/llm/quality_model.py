"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class (good, poor) is a Gaussian over a short vector of transformed
counts of the text. Class covariances are shrunk towards the pooled one and
towards its diagonal, so that statistics which hardly vary within a class
don't dominate. A score compares the two log densities, read from Mahalanobis
distances through Cholesky factors that are computed once.

The Gaussians need only counts, sums and products of the vectors, which tasks
add up, so every labelled training row counts and none is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.text import documents, encoded_texts, map_batches, shingle_hashes, word_hashes
from rentscope.session import shared_dir
from rentscope.sources.tables import read_table

STATISTICS = [
    "words", "word_length", "capitals", "symbols", "digits", "punctuation", "exclamations",
    "distinct_words", "stutter", "repeated_windows", "repeated_lines",
]
THRESHOLD = 0.7
# Labelled documents that a filter is learnt from; the scores of all documents use every label.
SAMPLE_DOCUMENTS = 50_000
SHRINK_TO_POOLED = 0.3
SHRINK_TO_DIAGONAL = 0.3
LEAST_VARIANCE = 0.05**2

CAPITALS = list(range(ord("A"), ord("Z") + 1))
DIGITS = list(b"0123456789")
SYMBOLS = list(b"#*$%&|<>{}[]=_~^\\/@+")
PUNCTUATION = list(b".,;:?'\"()-")


def statistics(text: bytes | None) -> np.ndarray:
    """The transformed statistics of one encoded text; null counts as empty.

    Counts go through a logarithm, shares through a square root, which evens
    out their spread near zero.
    """
    text = text or b""
    found = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = max(1, len(text) - int(found[0x80:0xC0].sum()))
    words = word_hashes(text)
    n = max(1, len(words))
    windows = shingle_hashes(words, 3)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = [
        found[CAPITALS].sum() / characters,
        found[SYMBOLS].sum() / characters,
        found[DIGITS].sum() / characters,
        found[PUNCTUATION].sum() / characters,
        found[ord("!")] / characters,
    ]
    return np.array([
        np.log1p(len(words)) / 4,
        np.log1p(characters / n) / 2,
        *np.sqrt(share),
        np.log1p(len(np.unique(words))) / np.log1p(n),
        np.sqrt(np.count_nonzero(words[1:] == words[:-1]) / n),
        np.sqrt(1 - len(np.unique(windows)) / max(1, len(windows))),
        np.sqrt(1 - len(set(lines)) / max(1, len(lines))),
    ])


@dataclass
class Discriminant:
    """The means and Cholesky factors of the two classes, poor and good, and their log weights."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """Fit from each class's row count, sum of vectors and sum of outer products.

        Without rows, or for a class without any, the other class's or a
        standard Gaussian stands in, so that every text still gets a score.
        """
        size = sums.shape[1]
        total = counts.sum()
        centre = sums.sum(0) / max(1, total)
        means = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], centre)
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / total if total else np.eye(size)
        factors = []
        for k in range(2):
            own = scatter[k] / counts[k] if counts[k] > 1 else pooled
            mixed = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
            mixed = (1 - SHRINK_TO_DIAGONAL) * mixed + SHRINK_TO_DIAGONAL * np.diag(np.diag(mixed))
            factors.append(np.linalg.cholesky(mixed + LEAST_VARIANCE * np.eye(size)))
        return cls(means, np.array(factors), np.log((counts + 1) / (total + 2)))

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of ``vectors``."""
        density = []
        for mean, factor, weight in zip(self.means, self.factors, self.weights):
            distance = np.linalg.solve(factor, (vectors - mean).T)
            density.append(weight - np.log(np.diag(factor)).sum() - (distance**2).sum(0) / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The statistics of every row's whole text as an array, with its ``key``."""
    kind = docs.schema[key].dataType.simpleString()

    def measure(batch):
        return {"key": batch.column(0), "found": [statistics(t) for t in encoded_texts(batch.column(1))]}

    measured = map_batches(docs.select(key, text), measure, f"key {kind}, found array<double>")
    return measured.withColumnRenamed("key", key)


def fitted(measured: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> Discriminant:
    """Learn from every measured row that ``labels`` marks 0 or 1; other labels are left out.

    A key with several labels counts once for each.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")
    )
    size = len(STATISTICS)

    def add(batch):
        vectors = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
        label = batch.column(1).to_numpy(zero_copy_only=False)
        own = [vectors[label == k] for k in range(2)]
        return {
            "label": [0, 1],
            "sums": [np.concatenate([[len(v)], v.sum(0), (v.T @ v).ravel()]) for v in own],
        }

    rows = measured.join(marked, F.col(key) == F.col("_key")).select("found", "_label")
    found = (
        map_batches(rows, add, "label int, sums array<double>")
        .select("label", F.posexplode("sums").alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.sum("value").alias("total"))
        .collect()
    )
    totals = np.zeros((2, 1 + size + size * size))
    for row in found:
        totals[row["label"], row["place"]] = row["total"]
    return Discriminant.from_sums(
        totals[:, 0], totals[:, 1 : 1 + size], totals[:, 1 + size :].reshape(2, size, size)
    )


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def trained(spark: SparkSession, docs: DataFrame, tables_dir: str) -> tuple[DataFrame, Discriminant]:
    """The statistics of all of ``docs``, stored, and the model learnt from the labelled ones."""
    shared_dir(spark)
    measured = text_statistics(docs).checkpoint()
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return measured, fitted(measured, labels)


def learnt(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> Discriminant:
    """Learn from the documents with a label alone, ``SAMPLE_DOCUMENTS`` of them at most, taken by the hash of the key."""
    marked = labels.where(F.col(label).isin(0, 1)).select(key, label).orderBy(F.xxhash64(key), key).limit(SAMPLE_DOCUMENTS)
    marked = marked.checkpoint()
    chosen = docs.select(key, "text").join(F.broadcast(marked.select(F.col(key).alias("_key")).distinct()), F.col(key) == F.col("_key"), "left_semi")
    return fitted(text_statistics(chosen), marked, label, key)


def passing(docs: DataFrame, model: Discriminant, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model scores at the threshold or higher, unchanged."""
    at = docs.columns.index(text)

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                found = np.stack([statistics(t) for t in encoded_texts(batch.column(at))])
                yield batch.filter((model.scores(found) >= THRESHOLD).tolist())

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; ``predicted`` is 1 from a score of 0.7."""
    measured, model = trained(spark, documents(spark, tables_dir, "doc_id", "text"), tables_dir)

    def score(batch):
        found = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
        return {"doc_id": batch.column(0), "score": model.scores(found)}

    return map_batches(measured, score, "doc_id long, score double").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
