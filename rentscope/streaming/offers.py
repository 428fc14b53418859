"""Alerts for saved searches while listings arrive: a match cheaper than all before it.

Within a micro-batch only those offers to a search are looked up that are no dearer
than all before them, the cheapest of each arrival time. What is kept between
batches are two offers for each search: the cheapest of the last such time, and
the cheapest before that. So a time whose rows are split over two batches gives
the same alerts.

Alerts and kept offers are written under the number of the batch, so a batch
that runs again after a stop replaces what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators.clean import type_rows
from rentscope.operators.record_lows import record_lows
from rentscope.sources.store import path_exists
from rentscope.streaming.ingest import raw_stream

OFFER = ["unit_price", "snapshot_date", "row_seq", "id", "unit_no", "url"]
ALERT = ["search_id", "landed_at", "snapshot_date", "row_seq", "id", "unit_no", "url", "unit_price", "old_price"]


def cheapest_offers(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id``, ``landed_at`` and the cheapest ``offer`` of raw rows, since the search exists.

    Times at which a search got only dearer offers than before are left out.
    """
    priced = type_rows(rows).where("id IS NOT NULL AND unit_no IS NOT NULL AND unit_price IS NOT NULL")
    return record_lows(priced, searches)


def with_earlier_price(offers: DataFrame) -> DataFrame:
    """Add ``old_price``, the lowest of the search's offers with an earlier time; a row for each time."""
    earlier = Window.partitionBy("search_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return offers.withColumn("old_price", F.min("offer.unit_price").over(earlier))


def kept_offers(offers: DataFrame) -> DataFrame:
    """The cheapest offer of each search's last time, and the cheapest before that time."""
    last = F.max("landed_at").over(Window.partitionBy("search_id"))
    return (
        offers.withColumn("_now", F.col("landed_at") == last)
        .groupBy("search_id", "_now")
        .agg(F.min(F.struct("offer.unit_price", "landed_at", "offer")).alias("_kept"))
        .select("search_id", "_kept.landed_at", "_kept.offer")
    )


def take_batch(rows: DataFrame, batch_id: int, searches: DataFrame, folder: str) -> None:
    """Write the alerts of one micro-batch and what later ones need to know of it."""
    spark = rows.sparkSession
    offers = cheapest_offers(rows, searches)
    offers = offers.withColumn("known", F.lit(None).cast(offers.schema["offer"].dataType))
    if batch_id > 0 and path_exists(spark, f"{folder}/kept/batch_id={batch_id - 1}"):
        before = spark.read.parquet(f"{folder}/kept/batch_id={batch_id - 1}")
        offers = offers.unionByName(before.withColumn("known", F.col("offer")))
    offers = offers.groupBy("search_id", "landed_at").agg(F.min("offer").alias("offer"), F.min("known").alias("known"))
    offers = with_earlier_price(offers).checkpoint()
    kept_offers(offers).write.mode("overwrite").parquet(f"{folder}/kept/batch_id={batch_id}")
    new = ~F.col("offer").eqNullSafe(F.col("known"))
    found = offers.where((F.col("old_price").isNull() | (F.col("offer.unit_price") < F.col("old_price"))) & new)
    found.select("search_id", "landed_at", "offer.*", "old_price").select(ALERT).write.mode("overwrite").parquet(
        f"{folder}/alerts/batch_id={batch_id}"
    )


def watch_offers(
    spark: SparkSession, sources: list[tuple[str, T.StructType]], searches: DataFrame, folder: str, checkpoint: str
) -> None:
    """Process all raw rows landed since the last run, then stop."""
    query = (
        raw_stream(spark, sources)
        .writeStream.foreachBatch(lambda rows, batch_id: take_batch(rows, batch_id, searches, folder))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far, one for each search and arrival time.

    A time split over two batches may have got a cheaper offer in the second.
    """
    best = F.min(F.struct(*OFFER, "old_price")).alias("best")
    return spark.read.parquet(f"{folder}/alerts").groupBy("search_id", "landed_at").agg(best).select(
        "search_id", "landed_at", "best.*"
    ).select(ALERT)
