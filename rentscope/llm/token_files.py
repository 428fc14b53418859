"""Token ids in compact binary files, coded with a range asymmetric numeral system.

A file holds the ids of consecutive documents. All its blocks share one table
of symbol frequencies and are coded independently: each keeps the final state
of its interleaved coders as a checkpoint from which it can be decoded by
itself, and a checksum of its ids.

File layout, little-endian: ``TIDS``, three uint32 (lengths of the two parts
that follow, and the number of blocks), the frequency table (uint32 per id,
deflated), the documents (int64 id, then int64 number of ids, deflated), and for
each block four uint32 (ids, coders, words, checksum), the coders' uint64
states, and the uint32 words. The table's frequencies add up to 2 ** 20.
"""

from __future__ import annotations

import codecs
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.bpe_codec import in_groups
from rentscope.llm.shared_files import new_folder, open_file, write_new
from rentscope.llm.text import U64, documents, encoded_texts
from rentscope.session import shared_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
MAGIC = b"TIDS"
BITS = 20
LOWEST_STATE = U64(1 << 31)
WORD_BITS = U64(32)
BLOCK_IDS = 1 << 20
# Coders of a block; each stores a state of 8 bytes, so short blocks have fewer.
CODERS = 2048
IDS_PER_CODER = 128
FILE_IDS = 1 << 22
ROWS_AT_ONCE = 200
# Words whose ids are remembered.
REMEMBERED = 800_000
# Characters that, after letters and before white space, are a piece of text by themselves. An apostrophe isn't one.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
MARKS_REMEMBERED = 10_000
# How byte-level vocabularies write each byte: printable Latin-1 characters as they are, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTE_LETTERS = "".join(chr(b if b in PRINTABLE else 0x100 + OTHERS.index(b)) for b in range(256))


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Counts of each id, scaled to add up to 2 ** 20, with at least 1 for every id that occurs."""
    counts = np.bincount(ids)
    total = 1 << BITS
    scaled = np.where(counts > 0, np.maximum(1, counts * total // max(1, counts.sum())), 0)
    excess = int(scaled.sum()) - total
    order = np.argsort(-scaled, kind="stable")
    for i in order:
        change = max(-excess, -(int(scaled[i]) // 2)) if excess > 0 else -excess
        scaled[i] += change
        excess += change
        if not excess:
            break
    return scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, table: np.ndarray) -> bytes:
    """One block; coder k codes ids k, k + coders, and so on."""
    coders = min(CODERS, len(ids) // IDS_PER_CODER + 1)
    steps = -(-len(ids) // coders)
    rows = np.full(steps * coders, ids[0] if len(ids) else 0, np.int64)
    rows[: len(ids)] = ids
    below = (np.cumsum(table, dtype=np.uint64) - table).astype(np.uint64)
    share = table.astype(np.uint64)
    state = np.full(coders, LOWEST_STATE)
    words = []
    for row in rows.reshape(steps, coders)[::-1]:
        own, start = share[row], below[row]
        full = state >= own << U64(31 - BITS + 32)
        words.append(state[full].astype(np.uint32))
        state[full] >>= WORD_BITS
        whole = state // own
        state = (whole << U64(BITS)) + (state - whole * own) + start
    stream = np.concatenate(words[::-1] or [np.empty(0, np.uint32)])
    head = np.array([len(ids), coders, len(stream), zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    return head.tobytes() + state.astype("<u8").tobytes() + stream.astype("<u4").tobytes()


def decode_block(data: memoryview, at: int, table: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """The ids of the block that starts at ``at``, and where the next one starts."""
    count, coders, length, checksum = np.frombuffer(data, "<u4", 4, at).tolist()
    state = np.frombuffer(data, "<u8", coders, at + 16).copy()
    words = np.frombuffer(data, "<u4", length, at + 16 + 8 * coders)
    below = (np.cumsum(table, dtype=np.uint64) - table).astype(np.uint64)
    share = table.astype(np.uint64)
    out = np.empty((-(-count // coders), coders), np.uint32)
    taken = 0
    for row in out:
        low = state & U64((1 << BITS) - 1)
        row[:] = symbols[low]
        state = share[row] * (state >> U64(BITS)) + low - below[row]
        empty = np.flatnonzero(state < LOWEST_STATE)
        state[empty] = state[empty] << WORD_BITS | words[taken : taken + len(empty)]
        taken += len(empty)
    ids = out.ravel()[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError(f"block at {at} is damaged")
    return ids, at + 16 + 8 * coders + 4 * length


def file_parts(names: list[int | None], texts: list[np.ndarray]) -> Iterator[bytes]:
    """The content of a file with these documents."""
    ids = np.concatenate(texts)
    table = frequencies(ids)
    packed = zlib.compress(table.tobytes())
    keys = np.array([-(2**63) if n is None else n for n in names], "<i8")
    index = zlib.compress(keys.tobytes() + np.array([len(t) for t in texts], "<i8").tobytes())
    blocks = range(0, len(ids), BLOCK_IDS)
    yield MAGIC + np.array([len(packed), len(index), len(blocks)], "<u4").tobytes() + packed + index
    for at in blocks:
        yield encode_block(ids[at : at + BLOCK_IDS], table)


def read_file(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    table_size, index_size, blocks = np.frombuffer(data, "<u4", 3, 4).tolist()
    at = 16 + table_size
    table = np.frombuffer(zlib.decompress(data[16:at]), "<u4")
    keys, sizes = np.frombuffer(zlib.decompress(data[at : at + index_size]), "<i8").reshape(2, -1)
    symbols = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    at += index_size
    parts = []
    for _ in range(blocks):
        ids, at = decode_block(data, at, table, symbols)
        parts.append(ids)
    ids = np.concatenate(parts)
    ends = np.cumsum(sizes)
    for key, end, size in zip(keys.tolist(), ends.tolist(), sizes.tolist()):
        yield None if key == -(2**63) else key, ids[end - size : end]


class WordIds(dict):
    """The packed ids of each word with a space before it, encoded when first asked for.

    ``""`` and words with white space at an end can't be encoded by themselves:
    they set ``unsafe`` and aren't kept.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.marks: dict[str, bytes] = {}
        self.unsafe = False

    def __missing__(self, word: str) -> bytes:
        before, line_end, after = word.partition("\n")
        letters = before.rstrip(MARKS)
        if letters.isalpha() and (not line_end or after.isalpha()):
            # Letters after a space are one piece of text to merge, and so are the marks after them, a line end, and
            # the letters that follow it.
            if letters == word:
                ids = self._merged(b" " + word.encode())
            else:
                ids = self[letters] + self._mark(before[len(letters) :]) + self._mark(line_end) + self._merged(after.encode())
        elif not word or word[0].isspace() or word[-1].isspace():
            self.unsafe = True
            return b""
        else:
            ids = array("I", self.tokenizer.encode(" " + word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _mark(self, marks: str) -> bytes:
        if marks not in self.marks:
            if len(self.marks) > MARKS_REMEMBERED:
                self.marks.clear()
            self.marks[marks] = self._merged(marks.encode())
        return self.marks[marks]

    def _merged(self, data: bytes) -> bytes:
        return array("I", [t.id for t in self.merge(codecs.charmap_decode(data, "strict", BYTE_LETTERS)[0])]).tobytes()


class TokenizerEncoder:
    """Encodes texts with a byte-level tokenizer; special tokens in a text are ordinary text.

    A piece of text to merge always starts at a single space between two other
    characters, so a text is cut there and the ids of each word are remembered.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known = WordIds(self.tokenizer)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        known = self.known
        for text in texts:
            if len(known) > REMEMBERED:
                known.clear()
            first, *words = text.split(" ")
            known.unsafe = first[-1:].isspace()
            packed = b"".join(map(known.__getitem__, words))
            if known.unsafe:
                first, packed = text, b""
            yield np.concatenate([
                np.array(self.tokenizer.encode(first, add_special_tokens=False).ids, np.uint32), np.frombuffer(packed, np.uint32)
            ])


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> TokenizerEncoder:
    """The encoder of a vocabulary, kept with its remembered chunks for the tasks of one Python worker."""
    return TokenizerEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row's whole text and write the ids in ascending order of ``key``, null first.

    ``vocabulary`` is the content of a tokenizers file. Each document ends with
    the id 0; a null text has only that. Returns a row per file with its
    ``path``, ``place`` in the order, number of ``ids`` and ``bytes``.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    sent = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(sent.value)
        names, ids, waiting, number = [], [], 0, 0

        def finished() -> pa.RecordBatch:
            path, size = write_new(folder, ".tids", file_parts(names, ids))
            place = TaskContext.get().partitionId() << 32 | number
            return pa.RecordBatch.from_pylist([{"path": path, "place": place, "ids": waiting, "bytes": size}])

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for group in in_groups(encoded_texts(batch.column(1))):
                for found in encoder.encode(group):
                    names.append(next(keys))
                    ids.append(np.append(found, np.uint32(END_ID)))
                    waiting += len(ids[-1])
                if waiting >= FILE_IDS:
                    yield finished()
                    names, ids, waiting, number = [], [], 0, number + 1
        if names:
            yield finished()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    return ordered.mapInArrow(write, "path string, place long, ids long, bytes long").checkpoint()


def from_token_files(files: DataFrame, schema: str, row: Callable[[int | None, int, np.ndarray], tuple]) -> DataFrame:
    """``row(doc_id, start, ids)`` of each document; ``start`` counts the ids of all documents before it."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    kinds = to_arrow_schema(_parse_datatype_string(schema))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], names=kinds.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    data = file.read()
                rows = []
                for name, ids in read_file(data):
                    rows.append(row(name, start, ids))
                    start += len(ids)
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` and its ``ids``."""
    return from_token_files(
        files, "doc_id long, start long, ids array<int>", lambda name, start, ids: (name, start, ids.astype(np.int32))
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to files and report what the files hold."""
    shared_dir(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)) as file:
        vocabulary = file.read()
    files = write_token_files(documents(spark, tables_dir, "doc_id", "text"), vocabulary)
    return from_token_files(
        files,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda name, start, ids: (name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
    )
