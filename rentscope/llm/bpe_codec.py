"""Byte-level BPE encoding and decoding through a sentencepiece model.

A byte-level vocabulary is a list of byte strings by rank; encoding merges the
neighbouring pair whose joined bytes have the lowest rank. A sentencepiece BPE
model merges the pair whose joined piece scores highest. So a model that holds
every byte string, with each byte written as one character, scored by negative
rank and without normalisation, merges in the same order. The model is
serialised here straight from the vocabulary; nothing is trained.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.text import documents, encoded_texts, map_batches

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Chunks of text whose ids are remembered, per task.
REMEMBERED = 800_000
GROUP_CHARACTERS = 1_000_000

# Each byte as one character from U+0100 on, none of which is white space.
AS_CHARACTER = "".join(chr(0x100 + b) for b in range(256))
BETWEEN = "\uE000"
MODEL_TYPE_BPE, PIECE_UNKNOWN = 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a message or string, an integer, or a float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def as_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", AS_CHARACTER)[0]


def serialised_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece model of the vocabulary; the id of a piece is its rank."""
    def piece(text: str, score: float, *kind: bytes) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + b"".join(kind))

    unknown = len(pieces)
    listed = [piece(as_characters(p), -float(rank)) for rank, p in enumerate(pieces)]
    listed.append(piece("<unk>", 0.0, _field(3, PIECE_UNKNOWN)))
    trainer = _field(3, MODEL_TYPE_BPE) + _field(4, unknown + 1) + _field(40, unknown)
    as_it_is = _field(1, b"identity") + b"".join(_field(option, 0) for option in (3, 4, 5))
    return b"".join(listed) + _field(2, trainer) + _field(3, as_it_is)


class ChunkEncoder:
    """Encodes texts by chunks whose ids are remembered.

    A pre-token always starts at a single space between two other characters,
    so a text is first cut there, and the ids of each such chunk, which holds
    one or a few pre-tokens, are remembered. Texts with other white space next
    to a space are encoded as one chunk.
    """

    def __init__(self):
        self.known: dict[str, bytes] = {}

    def packed_ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as packed 32-bit numbers."""
        raise NotImplementedError

    def packed_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; words hold no spaces and neither start nor end with white space."""
        return self.packed_ids([" " + w for w in words])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [t.split(" ") for t in texts]
        new = set().union(*(c[1:] for c in cut)).difference(self.known)
        if len(self.known) > REMEMBERED:
            self.known.clear()
            new = set().union(*(c[1:] for c in cut))
        unsafe = {c for c in new if not c or c[0].isspace() or c[-1].isspace()}
        new = list(new - unsafe)
        self.known.update(zip(new, self.packed_words(new)))
        for i, c in enumerate(cut):
            if unsafe and not unsafe.isdisjoint(c[1:]) or c[0][-1:].isspace():
                cut[i] = [texts[i]]
        first = self.packed_ids([c[0] for c in cut])
        return [
            np.frombuffer(ids + b"".join(map(self.known.__getitem__, c[1:])), np.uint32)
            for ids, c in zip(first, cut)
        ]


class Codec(ChunkEncoder):
    """Encodes texts to ids and decodes ids to bytes with the sentencepiece model of a vocabulary."""

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        self.pieces = pieces
        self.numbers = [str(i) for i in range(len(pieces))]
        self.split = regex.compile(SPLIT).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(pieces))

    def packed_ids(self, chunks: list[str]) -> list[bytes]:
        """Merge each chunk's pre-tokens; a character outside the model keeps them apart."""
        split, characters, unknown = self.split, codecs.charmap_decode, len(self.pieces)
        apart = [
            characters(c.encode(), "strict", AS_CHARACTER)[0]
            if c[1:].isalpha() and (c[0] == " " or c[0].isalpha())  # one pre-token
            else BETWEEN.join([as_characters(w.encode()) for w in split(c)])
            for c in chunks
        ]
        found = self.processor.encode(apart, num_threads=1)
        return [
            array("I", ids if unknown not in ids else [i for i in ids if i != unknown]).tobytes()
            for ids in found
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def in_groups(texts: Iterator[bytes | None]) -> Iterator[list[str]]:
    """Decoded texts in lists of about a million characters, which bounds what is cut at once."""
    group, size = [], 0
    for data in texts:
        group.append((data or b"").decode("utf-8", "replace"))
        size += len(group[-1])
        if size > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def codec(pieces: bytes) -> Codec:
    """The codec of a packed vocabulary, kept for the tasks of one Python worker."""
    return Codec([base64.b64decode(p) for p in pieces.split(b"\n")])


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The packed pieces of a rank file, read by the driver and sent along with the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return b"\n".join(map(base64.b64encode, pieces))


def encoded(
    docs: DataFrame, packed: bytes, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every row's whole text, then decode the ids.

    Returns ``key``, ``n_tokens``, the SHA-256 of the ids written in decimal
    with commas, the SHA-256 of the decoded bytes and, unless ``with_ids`` is
    false, the ids. A null text counts as empty, which has no ids. One row per
    input row; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(packed)
    kind = docs.schema[key].dataType.simpleString()

    def encode(batch: pa.RecordBatch) -> dict:
        own = codec(sent.value)
        counts, ids_digests, text_digests, kept = [], [], [], []
        for ids in chain.from_iterable(map(own.encode, in_groups(encoded_texts(batch.column(1))))):
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(",".join(map(own.numbers.__getitem__, ids.tolist())).encode()).hexdigest())
            text_digests.append(hashlib.sha256(own.decode(ids)).hexdigest())
            if with_ids:
                kept.append(ids)
        found = {
            "key": batch.column(0), "n_tokens": counts,
            "ids_sha256": ids_digests, "decoded_sha256": text_digests,
        }
        return found | ({"ids": kept} if with_ids else {})

    def forget() -> None:
        if codec.cache_info().currsize:
            codec(sent.value).known.clear()

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    found = map_batches(docs.select(key, text), encode, f"key {kind}, {columns}", forget)
    return found.withColumnRenamed("key", key)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encoded(documents(spark, tables_dir, "doc_id", "text"), vocabulary(), with_ids=False)
