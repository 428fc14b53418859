"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Which hashes a text keeps depends on the text alone, so a sketch grows with
its text, the sketch of two texts together is the union of theirs, and the
overlap of two sketches estimates how much of one text another contains, even
between a note and a book. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.source_mix import WORD
from rentscope.llm.text import documents

SHINGLE = 5
KEPT_ONE_IN = 2
LEAST_HASH = -(2**63)
HIGHEST_KEPT = LEAST_HASH + 2**64 // KEPT_ONE_IN


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """The hash of every run of five lower-cased words; of the whole sequence if it is shorter."""
    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        every = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(words) > 0, every).otherwise(F.array().cast("array<bigint>"))

    return once(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), hashed)


def kept(hashes: Column) -> Column:
    """The distinct hashes below the limit in order, or the smallest one if none is below it."""
    low = F.filter(hashes, lambda h: h < HIGHEST_KEPT)
    least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return once(F.array_sort(F.array_distinct(low)), lambda own: F.when(F.size(own) > 0, own).otherwise(least))


def sketch(text: Column) -> Column:
    """The kept hashes of a text in order, or its smallest hash if none is kept; empty without words."""
    return once(shingles(text), kept)


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal digits, eight for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of the two texts' shingles that both have; 1 for two empty sketches."""
    def share(both: Column) -> Column:
        every = F.size(a) + F.size(b) - both
        return F.when(every == 0, 1.0).otherwise(both / every)

    return once(F.size(F.array_intersect(a, b)), share)


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another has; 1 for an empty sketch."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def merged(sketches: Column) -> Column:
    """The sketch of all texts of a group together, as an aggregate."""
    return kept(F.flatten(F.collect_set(sketches)))


def slices(df: DataFrame, key: str, count: int) -> Column:
    """Which of about ``count`` even ranges of ``key`` a row falls in; null falls in the first.

    The limits are found once; a row looks its range up by halving.
    """
    limits = sorted(set(df.approxQuantile(key, [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []
    steps = len(limits).bit_length()
    padded = F.lit([int(x) for x in limits] + [2**63 - 1] * (2**steps - len(limits)))
    place = F.lit(0)
    if not limits:
        return place
    return F.aggregate(
        F.lit([2**k for k in reversed(range(steps))]),
        place,
        lambda at, step: F.when(F.get(padded, at + step - 1) < F.col(key), at + step).otherwise(at),
    )


def with_previous(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``previous_<column>`` from the row with the next smaller ``key``; the smallest gets the largest's.

    Rows are dealt out by ranges of ``key``, and the last row of each range is
    also sent to the next range, so that no task needs all rows. Rows that
    share a key follow each other in no fixed order.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_slice", slices(df.select(key), key, count))
    around = Window.orderBy("_slice")
    ends = keyed.groupBy("_slice").agg(F.max(key).alias("_end"))  # a row for each range
    following = F.coalesce(
        F.lead("_slice").over(around), F.min("_slice").over(Window.partitionBy())
    )
    ends = ends.select("_end", F.col("_slice").alias("_of"), following.alias("_next"))
    last_too = F.when(F.col("_next").isNull(), F.array(F.struct(F.col("_slice").alias("slice"), F.lit(1).alias("own"))))
    copies = last_too.otherwise(
        F.array(
            F.struct(F.col("_slice").alias("slice"), F.lit(1).alias("own")),
            F.struct(F.col("_next").alias("slice"), F.lit(0).alias("own")),
        )
    )
    dealt = keyed.join(
        F.broadcast(ends), (F.col("_slice") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_end")), "left"
    ).withColumn("_to", F.explode(copies))
    before = Window.partitionBy("_to.slice").orderBy("_to.own", F.col(key).asc_nulls_first())
    return (
        dealt.select(*df.columns, "_to", *[F.lag(c).over(before).alias(f"previous_{c}") for c in columns])
        .where("_to.own = 1")
        .drop("_to")
    )


def fingerprinted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every row's whole text, and the text with its second half taken from the next document.

    The next document is the one with the next smaller ``key``. Of a text of n
    characters the last n // 2 are replaced by the first as many of the next
    text, or by all of it if it is shorter. A null text counts as empty. Other
    columns are ignored.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_previous(own.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("previous_text"), F.lit(1), half)
    )
    rows = rows.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return rows.select(
        F.col("doc_id").alias(key),
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("previous_sketch")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprints of every document and of its edited text."""
    return fingerprinted(documents(spark, tables_dir, "doc_id", "text"))
