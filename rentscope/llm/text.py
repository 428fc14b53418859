"""Shared text helpers: words, word hashes, and running Python over Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 those six are single bytes that occur
in no other character, so words can be cut on the encoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.sources.tables import read_table

U64 = np.uint64
PIECE = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240607)
BYTE_KEYS = _random.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
RADIX = 0x5851F42D4C957F2F
RADIX_INVERSE = pow(RADIX, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


POWERS = _powers(RADIX, 1 << 12)
INVERSE_POWERS = _powers(RADIX_INVERSE, 1 << 12)


def _grown(n: int) -> None:
    global POWERS, INVERSE_POWERS
    if n >= len(POWERS):
        size = 1 << int(n).bit_length()
        POWERS, INVERSE_POWERS = _powers(RADIX, size), _powers(RADIX_INVERSE, size)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _piece_hashes(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~IS_SPACE[data]
    edges = np.diff(word)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    _grown(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_KEYS[data] * POWERS[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * INVERSE_POWERS[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of an encoded text, in order.

    Long texts are hashed in pieces cut at white space, so memory stays at a
    small multiple of the piece unless a single word is longer.
    """
    if len(data) <= PIECE:
        return _piece_hashes(data)
    out, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            end += 1
        out.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = mixed(total + words[i : len(words) - n + 1 + i])
    return total


def encoded_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text, without decoding them; None for null."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py()


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict[str, Iterable]],
    schema: str,
    finish: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the columns of ``schema`` by name.

    ``finish`` is called at the end of each task. Python workers are used again by
    later tasks, so what a task has gathered in them must be given up there.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kinds = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = function(batch)
                columns = [
                    c if isinstance(c, pa.Array) else pa.array(c, f.type)
                    for f, c in ((f, found[f.name]) for f in kinds)
                ]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, kinds)], names=kinds.names
                )
        if finish:
            finish()

    return df.mapInArrow(run, schema)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The document table, with only the columns that a job needs."""
    return read_table(spark, tables_dir, "documents").select(*columns)
