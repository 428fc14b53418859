"""Quality rules: word and line counts, and zstandard compression bands.

Text that says the same thing over and over compresses far better than prose,
and random or encoded bytes compress far worse. A document stays when its
compression ratio (bytes in, bytes out) lies within the band for its length,
and so do the ratios of most of its fixed-size chunks, which finds long
documents that are repetitive or random only in parts.

The bands are wide around natural text, whose ratio grows with length as the
compressor finds more earlier text to refer to.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.text import documents, encoded_texts, map_batches, shingle_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
MAX_CHUNK_SHARE_OUTSIDE = 0.25
# Least text length in bytes, lowest and highest allowed compression ratio.
BANDS = [(0, 0.9, 3.0), (512, 1.1, 3.5), (2048, 1.2, 4.5), (8192, 1.25, 5.5), (65536, 1.3, 7.0)]

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, chunks_outside double, kept boolean"
)


def base_counts(text: bytes) -> dict[str, int]:
    """Word, symbol and repetition counts of one encoded text."""
    found = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(found[0x80:0xC0].sum())
    words = word_hashes(text)
    repeated = 0
    if len(words) > WINDOW:
        windows = shingle_hashes(words, WINDOW)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        if same.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            covered = np.zeros(len(words), bool)
            for i in range(WINDOW):
                covered[i : i + len(windows)] |= twice
            repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": characters - int(found[[0x20, *range(0x09, 0x0E)]].sum()),
        "n_symbols": int(found[list(SYMBOLS)].sum()),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
    }


def outside(size: int, ratio: float) -> bool:
    """Whether a text of ``size`` bytes has a compression ratio outside the band for its length."""
    low, high = [(low, high) for least, low, high in BANDS if size >= least][-1]
    return not low <= ratio <= high


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The compression ratio of the whole text, and the share of it in chunks outside their band."""
    if not text:
        return 0.0, 0.0
    whole = len(text) / len(compressor.compress(text))
    if len(text) <= CHUNK_BYTES:
        return whole, float(outside(len(text), whole))
    chunks = [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
    bad = [len(c) for c in chunks if outside(len(c), len(c) / len(compressor.compress(c)))]
    return whole, sum(bad) / len(text)


def judged(text: bytes | None, compressor: zstandard.ZstdCompressor) -> dict:
    """All columns of ``SCHEMA`` for one text; null counts as empty."""
    text = text or b""
    row = base_counts(text)
    row["base_failed"] = (
        row["n_words"] < MIN_WORDS or 100 * row["n_repeat_words"] > MAX_REPEATED_PERCENT * row["n_words"]
    )
    row["ratio"], row["chunks_outside"] = compression(text, compressor)
    row["kept"] = not (
        row["base_failed"]
        or outside(len(text), row["ratio"])
        or row["chunks_outside"] > MAX_CHUNK_SHARE_OUTSIDE
    )
    return row


def text_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts, ratios and verdict of every row's whole text, with its ``key``.

    One row per input row, repeated rows included; other columns are ignored.
    A null or empty text has no words, so it fails the word minimum.
    """
    kind = docs.schema[key].dataType.simpleString()

    def judge(batch):
        compressor = zstandard.ZstdCompressor(level=3)
        rows = [judged(t, compressor) for t in encoded_texts(batch.column(1))]
        return {"key": batch.column(0), **{name: [r[name] for r in rows] for name in rows[0]}}

    return map_batches(docs.select(key, text), judge, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, all their columns unchanged."""
    at = docs.columns.index(text)

    def keep(batches):
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield batch.filter([judged(t, compressor)["kept"] for t in encoded_texts(batch.column(at))])

    return docs.mapInArrow(keep, docs.schema)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return text_verdicts(documents(spark, tables_dir, "doc_id", "text"))
