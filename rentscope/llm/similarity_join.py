"""N-gram Jaccard join with token-combination prefixes.

Finds all texts whose sets of word n-grams (tokens) have a Jaccard similarity
of at least a given percentage, and returns the groups that these links form.

A set can miss only a few tokens of a similar one. So if its tokens stand in
one order for all sets, rarest first, two similar sets share a token among the
first few. Tokens that only one set has are never shared and use up what may be
missing, which leaves most texts without a single token to index. Where rare
tokens run out, as in large families of near copies, a longer prefix of the
frequent ones is taken, and pairs of neighbouring tokens are indexed instead of
single ones: every token that one of two sets lacks breaks at most two pairs.

Sets that share an index entry, directly or through others, form a family.
Small families are verified whole. Large ones are cut into blocks of bounded
size, and each set is compared with the blocks that hold one of its entries.
Comparisons are exact; they report how many links each set has and enough of
them to connect what is similar, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.components import components
from rentscope.llm.text import U64, documents, encoded_texts, map_batches, mixed, shingle_hashes, word_hashes
from rentscope.session import shared_dir

WORDS = 3
PERCENT = 90
# Sets that hold a token before it counts as frequent.
FREQUENT = 50
TOKENS_AT_ONCE = 1_000_000
# Sets and tokens of a block; a pairing of two blocks is compared at once.
BLOCK = 512
BLOCK_TOKENS = 500_000
COLUMNS_AT_ONCE = 4096


def token_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct hashes, cut to 48 bits, of a text's runs of words with A-Z in lower case."""
    return np.unique(shingle_hashes(word_hashes((text or b"").lower()), words) >> U64(16))


def set_key(tokens: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mixed(mixed(tokens).sum(keepdims=True) + U64(len(tokens))).view(np.int64)[0])


def may_miss(size: int, percent: int) -> int:
    """How many tokens of a set a similar one can lack."""
    return size - -(-percent * size // 100)


def may_differ(size: int, percent: int) -> int:
    """How many tokens only one of a set and a similar one can have."""
    return size * (100 - percent) // percent


def sets(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key``, the size of the row's token set, and the name of the set."""
    kind = docs.schema[key].dataType.simpleString()

    def measure(batch):
        found = [token_set(t, words) for t in encoded_texts(batch.column(1))]
        return {"id": batch.column(0), "size": [len(s) for s in found], "set": [set_key(s) for s in found]}

    return map_batches(docs.select(key, text), measure, f"id {kind}, size long, set long")


def shared_tokens(docs: DataFrame, text: str, words: int, ranges: int) -> DataFrame:
    """A row for each set and each of its tokens that another set has too, with the number of sets.

    Tokens travel packed, by range of their hash. Within a batch, equal sets
    are sent once.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[int, np.ndarray] = {}
            waiting = 0
            for text in encoded_texts(batch.column(0)):
                tokens = token_set(text, words)
                if len(tokens) and (name := set_key(tokens)) not in own:
                    own[name] = tokens
                    waiting += len(tokens)
                if waiting >= 4 * TOKENS_AT_ONCE:
                    yield packed(own)
                    own, waiting = {}, 0
            if own:
                yield packed(own)

    def packed(own: dict[int, np.ndarray]) -> pa.RecordBatch:
        names, sizes = np.array(list(own), np.int64), np.array([len(t) for t in own.values()], np.uint32)
        tokens, owner = np.concatenate(list(own.values())), np.repeat(np.arange(len(names), dtype=np.uint32), sizes)
        own.clear()
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        del order
        place = (tokens * U64(ranges)) >> U64(48) if ranges < 1 << 16 else tokens // U64(2**48 // ranges + 1)
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        places = place[starts].tolist()
        del place
        columns = ([], [], [], [], [])
        for number, start, end in zip(places, starts, np.r_[starts[1:], len(tokens)]):
            there, at = np.unique(owner[start:end], return_inverse=True)
            small = tokens[start:end].view(np.uint8).reshape(-1, 8)[:, :6]
            row = (
                number, np.ascontiguousarray(small.T).tobytes(), at.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
                names[there].tobytes(), sizes[there].tobytes(),
            )
            for column, value in zip(columns, row):
                column.append(value)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [pa.int64()] + [pa.binary()] * 4)],
            names=["place", "tokens", "owner", "names", "sizes"],
        )

    def count(table: pa.Table) -> pa.Table:
        tokens, names, sizes = [], [], []
        for row in table.to_pylist():
            planes = np.frombuffer(row["tokens"], np.uint8).reshape(6, -1)
            whole = np.zeros((planes.shape[1], 8), np.uint8)
            whole[:, :6] = planes.T
            tokens.append(whole.view(np.uint64).ravel())
            at = np.ascontiguousarray(np.frombuffer(row["owner"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
            names.append(np.frombuffer(row["names"], np.int64)[at])
            sizes.append(np.frombuffer(row["sizes"], np.uint32)[at])
        tokens, names, sizes = map(np.concatenate, (tokens, names, sizes))
        order = np.lexsort((names, tokens))
        tokens, names, sizes = tokens[order], names[order], sizes[order]
        new = np.r_[True, (tokens[1:] != tokens[:-1]) | (names[1:] != names[:-1])]
        tokens, names, sizes = tokens[new], names[new], sizes[new]
        first = np.r_[True, tokens[1:] != tokens[:-1]]
        held = np.diff(np.r_[np.flatnonzero(first), len(tokens)])[np.cumsum(first) - 1]
        more = held > 1
        return pa.table({
            "set": names[more], "size": sizes[more].astype(np.int64),
            "token": tokens[more].astype(np.int64), "held": held[more].astype(np.int64),
        })

    sent = docs.select(text).mapInArrow(
        send, "place long, tokens binary, owner binary, names binary, sizes binary"
    )
    return sent.groupBy("place").applyInArrow(count, "set long, size long, token long, held long")


def index_entries(size: int, tokens: np.ndarray, held: np.ndarray, percent: int) -> np.ndarray:
    """The entries under which a set is indexed.

    ``tokens`` are those that other sets have too, rarest first, and ``held``
    the number of sets that hold each. Of two similar sets at least one entry
    is the same, however the sets are dealt out.
    """
    alone = size - len(tokens)
    rare = int(np.searchsorted(held, FREQUENT, "right"))
    needed = may_miss(size, percent) + 1 - alone
    if rare >= needed:
        return mixed(tokens[: max(0, needed)])
    longer = 2 * (may_differ(size, percent) - alone - rare) + 2
    frequent = tokens[rare : rare + longer]
    return np.concatenate([mixed(tokens[:rare]), mixed(frequent[:-1] + mixed(frequent[1:]))])


def overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two of the sets share."""
    sizes = [len(r) for r in rows]
    columns = np.unique(np.concatenate(rows), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(rows)), sizes)
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    total = np.zeros((len(rows), len(rows)))
    for at in range(0, int(columns[-1]) + 1, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(columns, (at, at + COLUMNS_AT_ONCE))
        has = np.zeros((len(rows), COLUMNS_AT_ONCE), np.float32)
        has[owner[low:high], columns[low:high] - at] = 1
        total += has @ has.T
    return total


def similar(sizes: np.ndarray, tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar to which, each to itself, too."""
    both = overlaps(tokens)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def connecting_links(names: np.ndarray, linked: np.ndarray) -> list[tuple]:
    """Links that connect exactly the sets which are similar, directly or through others here."""
    links, left = [], np.ones(len(names), bool)
    for start in range(len(names)):
        if left[start]:
            waiting = [start]
            left[start] = False
            while waiting:
                near = np.flatnonzero(linked[waiting.pop()] & left)
                left[near] = False
                waiting.extend(near)
                links.extend((int(names[start]), int(names[k])) for k in near)
    return links


def pairings(near: DataFrame, lengths: DataFrame) -> DataFrame:
    """Which sets are compared together: a row for each set (``node``) and each ``pairing`` of blocks it takes part in.

    ``near`` has each ``set`` with its index entries (``entry``) and the ``hub``
    of each entry, one of its sets; ``lengths`` has the ``length`` of each set.
    Any two sets with a common entry meet in one pairing where they count: that
    of their two blocks (``across``), or of their one ``block`` with itself.

    A family too large for one block is cut by the smallest entry of each set,
    which most near copies have in common. A set then only meets blocks that
    hold one of its entries, so the work follows the shared entries and not the
    square of the family, however far it reaches through chains of them.
    """
    members = components(near.select("set", "hub"))
    families = members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
    homes = near.groupBy(F.col("set").alias("node")).agg(F.min("entry").alias("home"))
    room = F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_TOKENS)
    placed = (
        families.join(homes, "node").join(lengths.select(F.col("set").alias("node"), "length"), "node").checkpoint()
    )
    blocks = placed.groupBy("root").agg(F.ceil(room).cast("int").alias("blocks"))
    # A home that holds much of its family is dealt over as many blocks as it fills half.
    parts = placed.groupBy("root", "home").agg(F.ceil(2 * room).alias("parts"))
    own = F.pmod(F.xxhash64("home") + F.pmod(F.xxhash64("node"), F.col("parts")), F.col("blocks")).cast("int")
    placed = (
        placed.join(parts, ["root", "home"]).join(blocks, "root")
        .select("node", "root", (F.col("blocks") > 1).alias("large"), own.alias("block"))
        .checkpoint()
    )
    entries = near.join(placed.where("large"), F.col("set") == F.col("node")).select("node", "entry", "block")
    holding = entries.groupBy("entry").agg(F.array_sort(F.collect_set("block")).alias("holding"))
    met = entries.join(holding, "entry").groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_set("holding"))).alias("met")
    )
    return (
        placed.join(met, "node", "left")
        .withColumn("other", F.explode(F.coalesce("met", F.array("block"))))
        .select(
            "node", "block", "large", (F.col("block") != F.col("other")).alias("across"),
            F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("pairing"),
        )
    )


def similar_sets(shared: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets that are not equal, enough to connect each group of them.

    ``copies`` has the number of rows of each ``set``. Rows that link a set with
    itself hold in ``links`` how many rows of other sets it is similar to; the
    sum over them is the whole number.
    """
    missing = F.col("size") - F.ceil(F.lit(percent) * F.col("size") / 100)
    # A set too small to lack a token can still lie whole in a larger one.
    differs = F.col("size") * (100 - percent) >= percent
    candidates = (
        shared.groupBy("set", "size")
        .agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("shared"))
        .where((F.size("shared") >= F.col("size") - missing) & differs)
        .select("set", "size", F.col("shared.token").alias("tokens"), F.col("shared.held").alias("held"))
        .checkpoint()
    )

    def index(batch):
        names, entries = [], []
        for name, size, tokens, held in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)):
            own = np.unique(index_entries(int(size), tokens.view(np.uint64), held, percent))
            entries.append(own.view(np.int64))
            names.append(np.full(len(own), name))
        return {"set": np.concatenate(names), "entry": np.concatenate(entries)}

    entries = map_batches(candidates, index, "set long, entry long").checkpoint()
    hubs = entries.groupBy("entry").agg(F.min("set").alias("hub"), F.max("set").alias("_last")).where("hub <> _last")
    near = entries.join(hubs.select(F.col("entry").alias("_entry"), "hub"), F.col("entry") == F.col("_entry")).checkpoint()
    lengths = candidates.select("set", F.size("tokens").alias("length"))
    grouped = candidates.join(
        pairings(near.select("set", "entry", "hub"), lengths)
        .join(copies.select(F.col("set").alias("node"), "copies"), "node"),
        F.col("set") == F.col("node"),
    )
    total = candidates.agg(F.sum(F.size("tokens"))).first()[0] or 0
    tasks = 16 + total // TOKENS_AT_ONCE
    # Small families share a task; each pairing of blocks of a large one has its own.
    task = F.when(F.col("large"), F.col("pairing")).otherwise(F.pmod("pairing", F.lit(tasks)))

    def verify(table: pa.Table) -> pa.Table:
        columns = ["set", "size", "tokens", "pairing", "copies", "block", "across"]
        names, sizes, tokens, pairing, copies, block, across = (c.to_numpy() for c in table.select(columns).columns)
        order = np.argsort(pairing, kind="stable")
        links = []
        for part in np.split(order, np.flatnonzero(np.diff(pairing[order])) + 1):
            linked = similar(sizes[part], [tokens[i] for i in part], percent)
            links += [(a, b, 0) for a, b in connecting_links(names[part], linked)]
            # Pairs within a block count only where the block meets itself.
            if across[part[0]]:
                linked &= block[part][:, None] != block[part][None, :]
            else:
                np.fill_diagonal(linked, False)
            links += [(n, n, c) for n, c in zip(names[part].tolist(), (linked @ copies[part]).tolist()) if c]
        return pa.table({k: pa.array([row[i] for row in links], pa.int64()) for i, k in enumerate(("a", "b", "links"))})

    return grouped.withColumn("task", task).groupBy("task").applyInArrow(verify, "a long, b long, links long")


def linked_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``n_links`` of every row.

    Rows are linked if their token sets have at least ``percent`` of their union
    in common; ``component_id`` is the smallest key that a row reaches by links,
    and ``n_links`` the number of other rows that it is linked to directly.
    A text of fewer than ``words`` words has one token, the whole sequence; a
    null text or one without words has none and is linked with nothing. A null
    key is never the smallest unless a group has no other. Repeated rows are
    linked and all returned; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    members = sets(docs, key, text, words).checkpoint()
    distinct = members.where("size > 0").groupBy("set", "size").agg(
        F.min("id").alias("least"), F.count("*").alias("copies")
    ).checkpoint()
    total = distinct.agg(F.sum("size")).first()[0] or 0
    links = similar_sets(shared_tokens(docs, text, words, 16 + total // TOKENS_AT_ONCE), distinct, percent).checkpoint()
    roots = components(links.select("a", "b"))
    others = links.where("a = b").groupBy(F.col("a").alias("_of")).agg(F.sum("links").alias("others"))
    named = (
        distinct.join(roots, F.col("set") == F.col("node"), "left")
        .join(others, F.col("set") == F.col("_of"), "left")
        .select(
            "set", "least", F.coalesce("root", "set").alias("root"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
        .checkpoint()
    )
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    answer = named.join(groups, "root").select(F.col("set").alias("_set"), "component_id", "n_links")
    alone = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return members.join(answer, F.col("set") == F.col("_set"), "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), alone.alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``docs`` without those that are linked to one with a smaller ``doc_id``.

    Rows that agree in ``doc_id`` and text are one document. Rows without a
    ``doc_id`` can't be told apart, so all of them stay. Other columns may have any names.
    """
    found = linked_texts(docs.select("doc_id", "text"), "doc_id", "text", words, percent)
    first = found.where("doc_id = component_id or n_shingles = 0").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text"), F.struct("*").alias("row"))
    kept = rows.join(first, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(rows.where(F.col("doc_id").isNull())).select("row.*")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return linked_texts(documents(spark, tables_dir, "doc_id", "text"))
