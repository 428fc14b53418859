"""Merkle manifest of a document table, and audits of the table against it.

Every document is a leaf. The leaves of a source, by ascending ``doc_id``, are
joined in runs of 16 into a tree with one digest at its top; the tops of all
sources, in order of their names, form one more tree. Its root stands for the
whole table, and a document needs only its siblings on the way up to be checked.

Where a leaf stands among those of its source is not found by sorting. Each
source has bitmaps of its ids, which tasks merge, and a directory of the bits
set before each bitmap; the place of an id is the number of bits before its own.
A node knows its run and its slot there from its place, so every level of a
tree is one aggregation into arrays of 16 slots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.ordering import numbered
from rentscope.session import shared_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
BITMAP_BITS = 15  # Spark's bitmaps hold 2 ** 15 bits
# Directory rows of a tree that one task adds up; larger directories get a coarser one above them.
DIRECTORY_ROWS = 1 << 16
# The bitmap of a missing id, before all others.
NO_ID = -(1 << 62)


@dataclass
class Manifest:
    """Digests of a table: its ``root``, and what an audit looks up.

    ``bitmaps`` has the ids of each tree, ``runs`` the lowest nodes of each
    with their leaves and the siblings on their way to the root.
    """

    root: str | None
    bitmaps: DataFrame
    runs: DataFrame


def digest(*columns: Column) -> Column:
    """The SHA-256 of the joined texts in lower-case hex."""
    return F.sha2(F.concat(*columns), 256)


def leaves(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``tree``, ``doc_id`` and digest of each row.

    A field counts as its length in bytes, a colon and its text, or ``-`` if null.
    ``tree`` is never null and sorts as ``source`` does, null first.
    """
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), digest(*map(field, fields)).alias("leaf"))


def _bucket() -> Column:
    return F.coalesce(F.shiftright("doc_id", BITMAP_BITS), F.lit(NO_ID))


def _bit() -> Column:
    return F.coalesce(F.col("doc_id").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)), F.lit(0))


def directory(counts: DataFrame) -> DataFrame:
    """Add to ``tree``, ``bucket`` and ``ones`` how many ones the tree has ``before`` the bucket."""
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    most = counts.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    if most <= DIRECTORY_ROWS:
        return counts.withColumn("before", F.coalesce(F.sum("ones").over(earlier.partitionBy("tree")), F.lit(0)))
    part = F.shiftright("bucket", 12)
    coarse = counts.groupBy("tree", part.alias("bucket")).agg(F.sum("ones").alias("ones")).checkpoint()
    above = directory(coarse).select("tree", F.col("bucket").alias("_part"), F.col("before").alias("_above"))
    within = F.coalesce(F.sum("ones").over(earlier.partitionBy("tree", "_part")), F.lit(0))
    return (
        counts.withColumn("_part", part).join(above, ["tree", "_part"])
        .withColumn("before", F.col("_above") + within).drop("_part", "_above")
    )


def id_bitmaps(rows: DataFrame) -> DataFrame:
    """The bitmaps of the ids of each ``tree``, with the ids ``before`` each and the ``size`` of the tree."""
    merged = (
        rows.groupBy("tree", _bucket().alias("bucket")).agg(F.bitmap_construct_agg(_bit()).alias("bits"))
        .withColumn("ones", F.bitmap_count("bits")).checkpoint()
    )
    counts = merged.select("tree", "bucket", "ones")
    sizes = counts.groupBy("tree").agg(F.sum("ones").alias("size"))
    return merged.join(directory(counts).drop("ones"), ["tree", "bucket"]).join(sizes, "tree").checkpoint()


def placed(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the ``place`` of each row's id in its tree, null if it isn't there, and the tree's ``size``."""
    own = "conv(hex(substring(bits, _byte + 1, 1)), 16, 10)"
    rank = F.expr(
        "before + bitmap_count(substring(bits, 1, _byte))"
        f" + bit_count(cast({own} as int) & (shiftleft(1, _bit % 8) - 1))"
    )
    there = F.expr(f"shiftright(cast({own} as int), _bit % 8) & 1 = 1")
    return (
        rows.withColumn("bucket", _bucket()).withColumn("_bit", _bit().cast("int"))
        .withColumn("_byte", F.shiftright("_bit", 3))
        .join(bitmaps, ["tree", "bucket"], "left")
        .select(*rows.columns, F.when(there, rank).alias("place"), "size")
    )


def _joined(nodes: DataFrame) -> DataFrame:
    """The parents of nodes given as ``tree``, ``place``, ``size`` (nodes of that level) and ``digest``."""
    slots = [F.min(F.when(F.col("place") % FAN_OUT == k, F.col("digest"))) for k in range(FAN_OUT)]
    return (
        nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("_run"), "size")
        .agg(F.array_compact(F.array(*slots)).alias("children"))
        .select(
            "tree", F.col("_run").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"), "children",
            digest(F.array_join("children", "")).alias("digest"),
        )
    )


def climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the lowest ``nodes``, and the top digest of each tree."""
    levels, left = [], nodes.agg(F.max("size")).first()[0] or 0
    tops = nodes.where("size = 1").select("tree", "digest")
    while left > 1:
        nodes = _joined(nodes.where("size > 1")).checkpoint()
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        left = -(-left // FAN_OUT)
    return levels, tops.checkpoint()


def _others(slot: Column) -> tuple[Column, Column]:
    """The digests in ``children`` before and after a slot."""
    return (
        F.array_join(F.slice("children", F.lit(1), slot), ""),
        F.array_join(F.slice("children", slot + 2, F.lit(FAN_OUT)), ""),
    )


def _children(runs: DataFrame) -> DataFrame:
    """The ``tree`` and ``place`` of each child, with its siblings put before the ``path`` of its parent."""
    left, right = _others(F.col("_slot"))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return runs.select("*", F.posexplode("children").alias("_slot", "_child")).select(
        "tree", (F.col("place") * FAN_OUT + F.col("_slot")).alias("place"), "top", F.concat(step, "path").alias("path")
    )


def descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame | None:
    """The lowest of ``levels`` with the ``path`` from each node to the root; ``tops`` has that of each tree's top."""
    above = None
    for nodes in reversed(levels):
        nodes = nodes.select("tree", "place", "size", "children")
        found = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            found = found.unionByName(nodes.where("size > 1").join(_children(above), ["tree", "place"]).select(found.columns))
        above = found
    return above


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Build the manifest of a table with ``doc_id``, ``source`` and the other ``fields``.

    A null ``doc_id`` comes before all others. Rows of a source that share a
    ``doc_id`` have one leaf, that with the smallest digest, so an audit finds
    rows at fault that differ from it. An empty table has no root.
    """
    shared_dir(docs.sparkSession)
    rows = leaves(docs, fields).checkpoint()
    bitmaps = id_bitmaps(rows)
    nodes = placed(rows, bitmaps).select("tree", "place", "size", F.col("leaf").alias("digest"))
    levels, subroots = climbed(nodes)

    # The same once more over the tops of all sources.
    ordered = numbered(subroots, [F.col("tree").asc()], materialized=True, kind="bigint").checkpoint()
    upper = ordered.select(
        F.lit("").alias("tree"), (F.col("position") - 1).cast("long").alias("place"),
        F.lit(ordered.count()).cast("long").alias("size"), "digest",
    )
    upper_levels, root = climbed(upper)
    root = root.first()
    root = root and root["digest"]
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    at_root = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("top"), no_steps.alias("path"))
    ends = descended(upper_levels, at_root)
    paths = _children(ends).select("place", "path") if ends else upper.select("place", no_steps.alias("path"))
    tops = ordered.withColumn("place", (F.col("position") - 1).cast("long")).join(paths, "place").select(
        "tree", F.col("digest").alias("top"), "path"
    ).checkpoint()

    alone = nodes.where("size = 1").groupBy("tree").agg(F.min("digest").alias("digest")).join(tops, "tree").select(
        "tree", F.lit(0).cast("long").alias("run"), F.lit(True).alias("alone"), F.array("digest").alias("children"), "top", "path"
    )
    lowest = descended(levels, tops)
    if lowest:
        alone = alone.unionByName(
            lowest.select("tree", F.col("place").alias("run"), F.lit(False).alias("alone"), "children", "top", "path")
        )
    return Manifest(root, bitmaps, alone.checkpoint())


def audited(docs: DataFrame, known: Manifest, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check every row of ``docs`` against a manifest.

    Returns ``doc_id``, the ``leaf`` and ``subroot`` that the manifest has for
    it, its ``root``, ``proof_sha256`` over the siblings on the way up,
    ``folded_root`` as computed from the row as it is now, and ``verified``.
    A row that the manifest lacks has no leaf and isn't verified.
    """
    slot = (F.col("place") % FAN_OUT).cast("int")
    left, right = _others(slot)
    now = placed(leaves(docs, fields), known.bitmaps)
    runs = known.runs.withColumnRenamed("tree", "_tree")
    found = now.join(
        runs, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / FAN_OUT) == F.col("run")), "left"
    )
    folded = F.aggregate(
        "path",
        F.when(F.col("alone"), F.col("leaf")).otherwise(digest(left, F.col("leaf"), right)),
        lambda below, step: digest(step["left"], below, step["right"]),
    )
    above = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return found.select(
        "doc_id", F.element_at("children", slot + 1).alias("leaf"), F.col("top").alias("subroot"),
        F.lit(known.root).cast("string").alias("root"), digest(left, right, above).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
