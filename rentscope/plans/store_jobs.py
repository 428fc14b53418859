"""Jobs that write to a listing store and return what was stored.

Each job takes the session and the folder of input tables, creates a fresh
store under the session's shared folder (``spark.checkpoint.dir``), runs its
step, and returns the stored rows read back, so a caller sees exactly what a
downstream reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.history import NEW, UPDATED, label_changes, last_row_per_key
from rentscope.plans import pipeline
from rentscope.plans.changes import LATEST_UNITS_SQL
from rentscope.plans.cleaning_sql import CLEAN_COLS, CLEAN_CTE, LABELLED_CTE
from rentscope.plans.common import (
    DateLike,
    clean_history,
    clean_snapshot,
    date_lit,
    previous_date,
    run_date_or_newest,
)
from rentscope.plans.pages import extract_units, fetch_date_or_newest
from rentscope.schema import UNIT_COLUMNS, UNIT_TABLE_COLUMNS
from rentscope.session import new_store_root
from rentscope.sources import catalog
from rentscope.sources.store import ListingStore
from rentscope.sources.tables import listing_pages, raw_unit_rows
from rentscope.plans.rankings import (
    MANAGEMENT_RATINGS_HISTORY_SQL,
    MANAGEMENT_RATINGS_SQL,
    NEIGHBORHOOD_PRICE_HISTORY_SQL,
    NEIGHBORHOOD_PRICE_PER_SQFT_SQL,
)


def fresh_store(spark: SparkSession, name: str) -> ListingStore:
    return ListingStore(spark, new_store_root(spark, name))


def _units_of(store: ListingStore, d) -> DataFrame:
    return store.read_units().where(F.col("ingested_at") == date_lit(d)).select(*UNIT_TABLE_COLUMNS)


_UNIT_ID_SQL = "(CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) << 40) + row_seq"

LOAD_SNAPSHOT_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date AS ingested_at, {_UNIT_ID_SQL} AS unit_id
FROM loaded WHERE snapshot_date = (SELECT d FROM params)"""


def load_snapshot(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Load one date into the unit history (twice, to show a rerun changes nothing)."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    store = fresh_store(spark, "load")
    raw = raw_unit_rows(spark, tables_dir)
    pipeline.replay_date(spark, store, raw, d)
    pipeline.replay_date(spark, store, raw, d)
    return _units_of(store, d)


def replay_from_raw(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Rebuild one stored date from its raw rows without extraction."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    store = fresh_store(spark, "replay")
    pipeline.replay_date(spark, store, raw_unit_rows(spark, tables_dir), d)
    return _units_of(store, d)


REPLAY_FROM_RAW_SQL = LOAD_SNAPSHOT_SQL


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored raw date loaded into the unit history, with reports and aggregates."""
    store = fresh_store(spark, "backfill")
    pipeline.backfill(spark, store, raw_unit_rows(spark, tables_dir))
    return store.read_units().select(*UNIT_TABLE_COLUMNS)


BACKFILL_HISTORY_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date AS ingested_at, {_UNIT_ID_SQL} AS unit_id FROM loaded"""


def refresh_aggregates(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Both dated aggregate tables rewritten for one loaded date, read back as one set."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    store = fresh_store(spark, "aggregates")
    pipeline.replay_date(spark, store, raw_unit_rows(spark, tables_dir), d)
    m = store.read_management().where(F.col("ingested_at") == date_lit(d))
    n = store.read_neighborhood().where(F.col("ingested_at") == date_lit(d))
    return aggregate_rows(m, n)


def aggregate_rows(management: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Both aggregate tables as one set of (kind, group_name, value, group_count, ingested_at)."""
    m = management.select(
        F.lit("management").alias("kind"), F.col("management").alias("group_name"),
        F.col("avg_rating").cast("decimal(12,2)").alias("value"),
        F.col("rating_count").alias("group_count"), "ingested_at",
    )
    n = neighborhood.select(
        F.lit("neighborhood").alias("kind"), F.col("neighborhood").alias("group_name"),
        F.col("avg_price_per_sqft").alias("value"), F.col("unit_count").alias("group_count"), "ingested_at",
    )
    return m.unionByName(n)


REFRESH_AGGREGATES_SQL = f"""WITH m AS ({MANAGEMENT_RATINGS_SQL}), n AS ({NEIGHBORHOOD_PRICE_PER_SQFT_SQL})
SELECT 'management' AS kind, management AS group_name, CAST(avg_rating AS DECIMAL(12,2)) AS value,
  rating_count AS group_count, ingested_at FROM m
UNION ALL
SELECT 'neighborhood', neighborhood, avg_price_per_sqft, unit_count, ingested_at FROM n"""


AGGREGATES_HISTORY_SQL = f"""WITH m AS ({MANAGEMENT_RATINGS_HISTORY_SQL}), n AS ({NEIGHBORHOOD_PRICE_HISTORY_SQL})
SELECT 'management' AS kind, management AS group_name, CAST(avg_rating AS DECIMAL(12,2)) AS value,
  rating_count AS group_count, ingested_at FROM m
UNION ALL
SELECT 'neighborhood', neighborhood, avg_price_per_sqft, unit_count, ingested_at FROM n"""


def write_change_reports(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """A date's new and updated reports written as headered CSV, then read back."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    store = fresh_store(spark, "reports")
    today = clean_snapshot(spark, tables_dir, d)
    p = previous_date(spark, tables_dir, d)
    prev_last = None if p is None else last_row_per_key(clean_snapshot(spark, tables_dir, p))
    labelled = label_changes(today, prev_last).where(F.col("change").isin(NEW, UPDATED))
    reports = labelled.select(*UNIT_COLUMNS, "row_seq", date_lit(d).alias("snapshot_date"), F.col("change").alias("report"))
    store.write_reports(reports, [d])
    return read_reports(store, d)


def read_reports(store: ListingStore, d) -> DataFrame:
    back = store.read_reports().where(F.col("snapshot_date") == date_lit(d))
    return back.select(*UNIT_COLUMNS, "row_seq", "report")


WRITE_CHANGE_REPORTS_SQL = f"""WITH {LABELLED_CTE}
SELECT {CLEAN_COLS}, change AS report FROM labelled
WHERE snapshot_date = (SELECT d FROM params) AND change IN ('new', 'updated')"""


def write_clean_snapshot(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's cleaned rows stored as Parquet and CSV; the Parquet copy read back."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    store = fresh_store(spark, "cleaned")
    store.write_clean(clean_snapshot(spark, tables_dir, d).withColumn("snapshot_date", date_lit(d)), [d])
    return store.read_clean(d).drop("snapshot_date")


def read_clean_snapshot(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """A stored cleaned date read back with its declared types."""
    return write_clean_snapshot(spark, tables_dir, run_date)


WRITE_CLEAN_SNAPSHOT_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS} FROM clean WHERE snapshot_date = (SELECT d FROM params)"""
READ_CLEAN_SNAPSHOT_SQL = WRITE_CLEAN_SNAPSHOT_SQL


def write_raw_snapshot(spark: SparkSession, tables_dir: str, fetch_date: DateLike = None) -> DataFrame:
    """One fetch date's extracted rows landed as headered CSV, then read back by header."""
    d = fetch_date_or_newest(spark, tables_dir, fetch_date)
    store = fresh_store(spark, "raw")
    rows = extract_units(listing_pages(spark, tables_dir), d).units
    if rows.isEmpty():
        return rows.select(*UNIT_COLUMNS, "row_seq")
    store.write_raw(rows.withColumn("snapshot_date", date_lit(d)), [d])
    back = store.read_raw().where(F.col("snapshot_date") == date_lit(d))
    return back.select(*UNIT_COLUMNS, "row_seq")


def run_daily(spark: SparkSession, tables_dir: str, fetch_date: DateLike = None) -> DataFrame:
    """The daily job for one fetch date; returns the unit history rows it loaded."""
    d = fetch_date_or_newest(spark, tables_dir, fetch_date)
    store = fresh_store(spark, "daily")
    pipeline.run_daily(spark, store, listing_pages(spark, tables_dir), raw_unit_rows(spark, tables_dir), d)
    return _units_of(store, d)


def serve_dashboard(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> ListingStore:
    """Load a date, the newest by default, and store what the dashboard shows of it.

    The tables are ``units``, ``top_management`` and ``cheapest_neighborhoods``;
    both lists come from the aggregates stored for that date.
    """
    store = fresh_store(spark, "dashboard")
    d = run_date_or_newest(spark, tables_dir, run_date)
    pipeline.replay_date(spark, store, raw_unit_rows(spark, tables_dir), d)
    store.write_dashboard(pipeline.dashboard_from_store(store))
    return store


def dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units that the dashboard shows, served together with both top-five lists."""
    return serve_dashboard(spark, tables_dir).read_dashboard("units").select(*UNIT_COLUMNS, "row_seq", "ingested_at")


DASHBOARD_TABLES_SQL = LATEST_UNITS_SQL


def init_tables(spark: SparkSession, tables_dir: str, database: str = "listings") -> DataFrame:
    """Set up the serving tables in the catalog with every stored date; what they hold by date."""
    catalog.init_tables(spark, new_store_root(spark, "tables"), database)
    catalog.add_dates(pipeline.serving_rows(clean_history(spark, tables_dir, reused=True)), database)
    return catalog.row_counts(spark, database)


INIT_TABLES_SQL = f"""WITH {CLEAN_CTE}, m AS ({MANAGEMENT_RATINGS_HISTORY_SQL}), n AS ({NEIGHBORHOOD_PRICE_HISTORY_SQL})
SELECT 'unit' AS table_name, snapshot_date AS ingested_at, count(*) AS row_count FROM loaded GROUP BY snapshot_date
UNION ALL SELECT 'top_management', ingested_at, count(*) FROM m GROUP BY ingested_at
UNION ALL SELECT 'top_neighborhood', ingested_at, count(*) FROM n GROUP BY ingested_at"""
