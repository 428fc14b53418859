"""The daily job, replays and backfills: raw rows to cleaned snapshots, the unit
history, change reports and dated aggregates in a :class:`ListingStore`.

Work is done for a set of dates at a time: one pass cleans the dates (and
the previous date of each, for the diff), and each output table is written
for all of them with dynamic partition overwrite. Loading a date twice gives
the same tables as loading it once.
"""

from __future__ import annotations

import bisect
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import metrics
from rentscope.operators.clean import clean_rows, loaded_rows, null_key_rows
from rentscope.operators.history import NEW, UPDATED, label_history
from rentscope.plans.common import as_date, date_lit, with_load_columns
from rentscope.plans.pages import extract_units
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import shared_dir
from rentscope.sources.store import ListingStore
from rentscope.sources.tables import raw_rows_frame


@dataclass
class LoadResult:
    """What a load did: the dates loaded, those skipped as empty, and report paths."""

    loaded: list[dt.date]
    skipped: list[dt.date]
    reports: dict


def stored_dates(raw: DataFrame) -> list[dt.date]:
    """The distinct snapshot dates of raw rows, oldest first (one small aggregate)."""
    rows = raw.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct().collect()
    return sorted(r["snapshot_date"] for r in rows)


def previous_of(dates: list[dt.date], all_dates: list[dt.date]) -> dict[dt.date, dt.date | None]:
    """The greatest stored date strictly before each of ``dates``, or None."""
    ordered = sorted(set(all_dates))
    out = {}
    for d in dates:
        i = bisect.bisect_left(ordered, d)
        out[d] = ordered[i - 1] if i > 0 else None
    return out


def serving_rows(clean: DataFrame) -> dict[str, DataFrame]:
    """What each serving table holds of cleaned rows with their ``snapshot_date``."""
    loaded, day = loaded_rows(clean), ["snapshot_date"]
    management = metrics.management_ratings(metrics.property_ratings(loaded, by=day), by=day)
    neighborhood = metrics.neighborhood_price_per_sqft(loaded, by=day)
    return {
        "unit": with_load_columns(loaded, F.col("snapshot_date")),
        "top_management": management.withColumnRenamed("snapshot_date", "ingested_at"),
        "top_neighborhood": neighborhood.withColumnRenamed("snapshot_date", "ingested_at"),
    }


def load_dates(
    spark: SparkSession,
    store: ListingStore,
    raw: DataFrame,
    dates: list[dt.date],
    all_dates: list[dt.date] | None = None,
) -> LoadResult:
    """Clean, diff, load and aggregate ``dates`` from ``raw`` into ``store``.

    ``raw`` holds raw unit rows as text with ``snapshot_date`` and ``row_seq``.
    Each date is diffed against the greatest date before it in ``all_dates``
    (default: the dates of ``raw``). Dates without raw rows are skipped and
    their stored partitions left untouched.
    """
    all_dates = sorted(set(all_dates if all_dates is not None else stored_dates(raw)))
    todo = sorted(set(as_date(d) for d in dates) & set(all_dates))
    skipped = sorted(set(as_date(d) for d in dates) - set(todo))
    if not todo:
        return LoadResult([], skipped, {})
    prev = previous_of(todo, all_dates)
    needed = sorted(set(todo) | {p for p in prev.values() if p is not None})
    source = raw_rows_frame(raw).where(F.col("snapshot_date").isin(needed))
    shared_dir(spark)
    # Cleaned once and checkpointed: every table below reads the checkpoint
    # instead of re-reading and re-deduplicating the raw rows. Range
    # partitioning by (date, unit key, row) gives each task a contiguous slice
    # of one or two dates, so each date partition is written as a few large
    # files rather than one small file per task, and no single key can make a
    # task larger than its share.
    clean = (
        clean_rows(source.drop("landed_at"))
        .select(*UNIT_COLUMNS, "row_seq", "snapshot_date")
        .repartitionByRange("snapshot_date", "id", "unit_no", "row_seq")
        .checkpoint(eager=True)
    )
    in_batch = F.col("snapshot_date").isin(todo)
    day = clean.where(in_batch)
    store.write_clean(day, todo)

    served = serving_rows(day)
    store.write_units(served["unit"], todo)
    store.write_key_rejects(
        null_key_rows(day).select(*UNIT_COLUMNS, "row_seq", "reason", "snapshot_date"), todo
    )

    prev_map = spark.createDataFrame(
        [(d, prev[d]) for d in todo], "run_date date, prev_date date"
    )
    labelled = label_history(clean, prev_map).where(F.col("change").isin(NEW, UPDATED))
    reports = labelled.select(*UNIT_COLUMNS, "row_seq", "snapshot_date", F.col("change").alias("report"))
    store.write_reports(reports, todo)

    store.write_aggregates(served["top_management"], served["top_neighborhood"], todo)
    store.mark_finished(todo)
    return LoadResult(todo, skipped, {d: store.report_paths(d) for d in todo})


def replay_date(spark: SparkSession, store: ListingStore, raw: DataFrame, run_date) -> LoadResult:
    """Rebuild one stored date from its raw rows, without extraction; safe to repeat.

    Only that date's tables change; the next date's reports are left as they were.
    """
    return load_dates(spark, store, raw, [as_date(run_date)])


def backfill(
    spark: SparkSession,
    store: ListingStore,
    raw: DataFrame,
    dates_per_job: int = 64,
) -> list[dt.date]:
    """Load every stored date, oldest first, ``dates_per_job`` dates per job.

    Dates recorded as finished by an earlier run are skipped, so a restart
    after a stop resumes where it left off.
    """
    all_dates = stored_dates(raw)
    done = store.finished_dates()
    todo = [d for d in all_dates if d not in done]
    for i in range(0, len(todo), dates_per_job):
        load_dates(spark, store, raw, todo[i:i + dates_per_job], all_dates)
    return all_dates


@dataclass
class DailyResult:
    fetch_date: dt.date
    load: LoadResult
    raw_rows: int


def run_daily(
    spark: SparkSession,
    store: ListingStore,
    pages: DataFrame,
    history: DataFrame,
    fetch_date,
) -> DailyResult:
    """The daily job for one fetch date.

    Listing pages fetched on the date become raw unit rows (rejected pages are
    listed with their reason), landed as that date's raw snapshot, then
    cleaned, diffed against the newest earlier date in ``history`` or in
    earlier runs, loaded, aggregated and reported. An empty day writes
    nothing and leaves stored data alone.
    """
    d = as_date(fetch_date)
    extraction = extract_units(pages, d)
    extracted = extraction.units.checkpoint(eager=True)
    n = extracted.count()
    if n == 0:
        return DailyResult(d, LoadResult([], [d], {}), 0)
    store.write_rejected_pages(extraction.rejected.withColumn("fetch_date", date_lit(d)), [d])
    store.write_raw(extracted.withColumn("snapshot_date", date_lit(d)), [d])
    landed = store.read_raw().where(F.col("snapshot_date") == date_lit(d))
    others = raw_rows_frame(history).drop("landed_at").where(F.col("snapshot_date") != date_lit(d))
    earlier = store.read_raw().where(F.col("snapshot_date") != date_lit(d))
    source = others.unionByName(earlier).unionByName(landed)
    result = load_dates(spark, store, source, [d])
    return DailyResult(d, result, n)


def dashboard_from_store(store: ListingStore) -> dict[str, DataFrame]:
    """The newest loaded date's units with that date's stored top-five lists."""
    units = store.read_units()
    newest = F.lit(units.agg(F.max("ingested_at")).first()[0]).cast("date")
    return {
        "units": units.where(F.col("ingested_at") == newest).drop("unit_id"),
        "top_management": metrics.top_management(store.read_management().where(F.col("ingested_at") == newest)),
        "cheapest_neighborhoods": metrics.cheapest_neighborhoods(
            store.read_neighborhood().where(F.col("ingested_at") == newest)
        ),
    }
