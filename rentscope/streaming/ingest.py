"""Incremental processing of raw snapshots and listing pages as files land.

Both jobs are Structured Streaming queries over a folder of landed files
with ``foreachBatch``. A micro-batch may hold several dates or part of one,
so it is used only to learn which dates changed: its rows are first kept in
the store (keyed by batch id, so a replayed batch overwrites itself instead
of adding copies), then each changed date is rebuilt whole from everything
landed so far, together with the next stored date, whose diff depends on it.
The streaming checkpoint plus these idempotent writes give restarts without
loss or duplicates.
"""

from __future__ import annotations

import bisect
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators import extract as X
from rentscope.operators.ordering import numbered
from rentscope.plans.pipeline import load_dates, stored_dates
from rentscope.plans.pages import parsed_listing_pages
from rentscope.schema import UNIT_COLUMNS
from rentscope.sources.store import ListingStore, path_exists
from rentscope.sources.tables import raw_rows_frame

LANDED = "landed_raw"
PARSED = "parsed_pages"


def _batch_dates(batch: DataFrame, column: str) -> list[dt.date]:
    rows = batch.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[column] for r in rows)


def dates_to_rebuild(changed: list[dt.date], all_dates: list[dt.date]) -> list[dt.date]:
    """Changed dates plus the stored date right after each (its diff depends on them)."""
    ordered = sorted(set(all_dates))
    out = set(changed)
    for d in changed:
        i = bisect.bisect_right(ordered, d)
        if i < len(ordered):
            out.add(ordered[i])
    return sorted(out)


def landed_raw(store: ListingStore) -> DataFrame:
    """Every raw row landed so far, across micro-batches."""
    return store.spark.read.parquet(store.path(LANDED)).drop("batch_id")


def ingest_raw_batch(store: ListingStore, batch: DataFrame, batch_id: int) -> list[dt.date]:
    """Keep one micro-batch of raw rows and rebuild every date it touches."""
    spark = store.spark
    rows = raw_rows_frame(batch).drop("landed_at")
    changed = _batch_dates(rows, "snapshot_date")
    if not changed:
        return []
    rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(
        f"{store.path(LANDED)}/batch_id={batch_id}"
    )
    history = landed_raw(store)
    all_dates = stored_dates(history)
    redo = dates_to_rebuild(changed, all_dates)
    load_dates(spark, store, history, redo, all_dates)
    return redo


def landed_files(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """The Parquet files of a landing folder as a stream; all new ones at once unless a number is given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def raw_stream(
    spark: SparkSession, sources: list[tuple[str, T.StructType]], files_per_batch: int | None = None
) -> DataFrame:
    """Raw rows of every layout as one stream, bound to the 21 unit columns by name.

    ``sources`` pairs a landing folder with the schema of the files landing there.
    """
    streams = [raw_rows_frame(landed_files(spark, path, schema, files_per_batch)) for path, schema in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def ingest_raw(
    spark: SparkSession,
    sources: list[tuple[str, T.StructType]],
    store: ListingStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every landed raw file once, then stop (``availableNow`` trigger).

    Rerunning with the same ``checkpoint`` resumes after the last committed
    micro-batch; files landed since then are picked up.
    """
    query = (
        raw_stream(spark, sources, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: ingest_raw_batch(store, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- listing pages ----------------------------------------------------------------------


def parsed_pages(store: ListingStore) -> DataFrame:
    return store.spark.read.parquet(store.path(PARSED)).drop("batch_id")


def extract_from_parsed(parsed: DataFrame, fetch_dates: list[dt.date]) -> DataFrame:
    """Raw unit rows of the given fetch dates from pages parsed earlier.

    Per date: each URL's latest fetch, rejected pages dropped whole, rows
    numbered from 0 in fetch, plan and unit order.
    """
    day = parsed.where(F.col("fetch_date").isin(fetch_dates))
    w_latest = X.latest_fetch_per_url(day, F.struct("fetch_date", "url"), ["fetched_us", "fetch_id"])
    kept = w_latest.where(F.col("reason").isNull())
    units = X.unit_rows(X.plan_rows(kept), F.col("fetch_date"))
    rows = units.select(*X.raw_text_columns(units), "fetch_date", "fetched_us", "fetch_id", "plan_pos", "unit_pos")
    order = [F.col(c).asc() for c in ("fetched_us", "fetch_id", "plan_pos", "unit_pos")]
    out = numbered(rows, order, group_cols=["fetch_date"], name="_pos", materialized=True, kind="bigint")
    return out.select(
        *UNIT_COLUMNS, (F.col("_pos") - 1).cast("bigint").alias("row_seq"),
        F.col("fetch_date").alias("snapshot_date"),
    )


def extract_pages_batch(store: ListingStore, batch: DataFrame, batch_id: int) -> list[dt.date]:
    """Parse one micro-batch of fetched pages once and re-extract every fetch date it touches."""
    parsed = parsed_listing_pages(batch)
    parsed.write.mode("overwrite").parquet(f"{store.path(PARSED)}/batch_id={batch_id}")
    mine = store.spark.read.parquet(f"{store.path(PARSED)}/batch_id={batch_id}")
    changed = _batch_dates(mine, "fetch_date")
    if not changed:
        return []
    everything = parsed_pages(store)
    store.write_raw(extract_from_parsed(everything, changed), changed)
    rejected = X.latest_fetch_per_url(
        everything.where(F.col("fetch_date").isin(changed)), F.struct("fetch_date", "url"), ["fetched_us", "fetch_id"]
    ).where(F.col("reason").isNotNull())
    store.write_rejected_pages(rejected.select("fetch_id", "url", "reason", "fetch_date"), changed)
    return changed


def extract_pages(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    store: ListingStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Extract unit rows from every landed page file once, then stop."""
    query = (
        landed_files(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: extract_pages_batch(store, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def extracted_rows(store: ListingStore) -> DataFrame:
    """Every extracted date's raw rows with ``snapshot_date`` (empty before any batch)."""
    if not path_exists(store.spark, store.path("raw")):
        return store.spark.createDataFrame([], "id string")
    return store.read_raw()
