"""Mixing sources to target weights by capped water-filling.

The words of the corpus are shared out among its sources in proportion to
their weights. A source stops at a maximum number of epochs, that is, times
its own size, and what it can't take goes to the others by weight, until no
source is above its maximum. Within a source every document is repeated whole
as often as the target allows; what is left of the target is filled with one
more repetition of documents in a seeded random order, the last of them in part.

Only DataFrame operations are used. The order is never built over a whole
source: a source's documents fall into many slots by a seeded hash, slot sizes
are added up, and only the slot in which the target is reached is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.text import documents
from rentscope.session import shared_dir

MAX_EPOCHS = 3
SEED = 17
MOST_SOURCES_SENT = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return sources.select(source, ((place - 1) % 3 + 1).cast("double").alias("weight"))


def _by_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source; null is a source too."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sources reach their maximum in the order of maximum over weight. Going
    through them in that order, the first one whose maximum isn't reached by
    its share of what the earlier ones leave fixes the words per unit of weight
    for itself and all later ones; any later one alone would come out lower. The
    table has a row per source, not per document.
    """
    fill = Window.orderBy((F.col("source_size") / F.col("weight")), "weight", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    most = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    words_per_weight = F.max(F.when(F.col("_level") * F.col("weight") <= most, F.col("_level"))).over(everything)
    share = F.coalesce(F.least(words_per_weight * F.col("weight"), most), most)
    return sizes.withColumn("_level", level).withColumn("target", share).drop("_level")


def _order(seed: int) -> Column:
    """A document's place in the random order; the upper bits are its slot."""
    return F.xxhash64(F.lit(seed), "doc_id", "size")


def _slot(seed: int) -> Column:
    return F.shiftrightunsigned(_order(seed), 48).cast("int")


def mix_plan(
    sized: DataFrame, weights: DataFrame | None = None, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """What the mix takes of each source of documents given as ``doc_id``, ``source`` and ``size`` in words.

    ``weights`` has a positive ``weight`` per ``source``; by default they cycle.
    A row per source: ``source_size``, ``target``, ``whole`` repetitions of
    every document, and the ``last`` slot that is repeated once more with the
    words left for it; slots before it are repeated, those after it aren't.
    """
    shared_dir(sized.sparkSession)
    slots = (
        sized.select("source", "size", _slot(seed).alias("slot"))
        .groupBy("source", "slot").agg(F.sum("size").alias("slot_size")).checkpoint()
    )
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    weights = cycling_weights(sizes) if weights is None else weights
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    plan = (
        targets(_by_source(sizes, weights), max_epochs)
        .withColumn("whole", F.floor(epochs + 1e-12).cast("int"))
        .withColumn("rest", rest)
        .checkpoint()
    )
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("slot_size").over(earlier), F.lit(0))
    last = (
        _by_source(slots, plan.select("source", "rest"))
        .withColumn("left", left)
        .where("left > 0")
        .groupBy("source")
        .agg(F.max(F.struct("slot", "left")).alias("last"))
    )
    return _by_source(plan, last, "left").drop("weight", "rest").checkpoint()


def shares(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add what the plan takes of each document to ``doc_id``, ``source``, ``size`` and other columns.

    Adds the columns of the plan, ``repeats`` (whole repetitions), ``part``
    (words of one further repetition, for at most one document of each source)
    and ``taken``, all words together. Each row counts by itself, repeated ones
    too. A null source is a source of its own.
    """
    # Sent to every task while it is small; a corpus with very many sources shuffles instead.
    placed = _by_source(sized, F.broadcast(plan) if plan.count() <= MOST_SOURCES_SENT else plan)
    placed = placed.withColumn("_order", _order(seed)).withColumn("_slot", _slot(seed))
    last = F.coalesce(F.col("last.slot"), F.lit(-1))
    before = (
        Window.partitionBy("source", "_slot").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    room = F.greatest(F.col("last.left") - F.coalesce(F.sum("size").over(before), F.lit(0)), F.lit(0))
    sorted_slot = placed.where(F.col("_slot") == last).withColumn("_more", F.least(room, F.col("size")))
    others = placed.where(F.col("_slot") != last).withColumn(
        "_more", F.when(F.col("_slot") < last, F.col("size")).otherwise(F.lit(0).cast("long"))
    )
    once_more = (F.col("_more") == F.col("size")) & (F.col("size") > 0)
    return (
        others.unionByName(sorted_slot)
        .withColumn("repeats", F.col("whole") + once_more.cast("int"))
        .withColumn("part", F.when(once_more, 0).otherwise(F.col("_more")).cast("int"))
        .withColumn("taken", F.col("whole") * F.col("size") + F.col("_more"))
        .drop("_order", "_slot", "_more", "whole", "last")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as it takes them, their columns unchanged.

    The one document of a source that is taken in part has its text cut after as many words.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    found = shares(sized, mix_plan(sized.select("doc_id", "source", "size")))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.col("row").withField("text", F.array_join(F.slice(words, F.lit(1), F.col("part")), ""))
    partly = F.when(F.col("part") > 0, F.array(cut)).otherwise(F.array_repeat("row", F.lit(0)))
    rows = F.concat(F.array_repeat("row", F.col("repeats")), partly)
    return found.select(F.explode(rows).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    shared_dir(spark)
    sized = documents(spark, tables_dir, "doc_id", "source", "text").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    ).checkpoint()
    return shares(sized, mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part"
    )
