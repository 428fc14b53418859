"""Jobs that read and clean raw daily snapshots.

Every job takes the session, the folder holding the input tables and, where
it works on one date, that date (default: the newest stored date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.clean import canonical_value, coerce, dedupe_rows, null_key_rows
from rentscope.operators.history import previous_dates
from rentscope.plans.cleaning_sql import (
    CLEAN_COLS,
    CLEAN_CTE,
    RAW_CTE,
    UNIT_COLS,
    canonical,
    decimal_half_even,
    eight_digit_date,
    whole_int,
)
from rentscope.plans.common import (
    DateLike,
    clean_history,
    clean_snapshot,
    date_lit,
    run_date_or_newest,
)
from rentscope.schema import UNIT_COLUMNS
from rentscope.sources.tables import present_dates, raw_unit_rows


def read_raw_snapshot(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's raw rows of either layout as text, bound by column name; repeats kept."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    return raw_unit_rows(spark, tables_dir, d).select(*UNIT_COLUMNS, "row_seq")


READ_RAW_SNAPSHOT_SQL = f"""WITH {RAW_CTE}
SELECT {UNIT_COLS}, row_seq FROM raw WHERE snapshot_date = (SELECT d FROM params)"""


def skip_empty_snapshot(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Whether a date's raw snapshot is empty, so that its downstream steps are skipped."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    counted = raw_unit_rows(spark, tables_dir, d).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        date_lit(d).alias("snapshot_date"), "row_count", (F.col("row_count") == 0).alias("skip")
    )


SKIP_EMPTY_SNAPSHOT_SQL = f"""WITH {RAW_CTE}
SELECT (SELECT d FROM params) AS snapshot_date, count(*) AS row_count, count(*) = 0 AS skip
FROM raw WHERE snapshot_date = (SELECT d FROM params)"""


def dedupe_snapshot_rows(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's raw rows without exact repeats; of each set the first row is kept."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    raw = raw_unit_rows(spark, tables_dir, d).drop("landed_at")
    return dedupe_rows(raw).select(*UNIT_COLUMNS, "row_seq")


DEDUPE_ROWS_SQL = f"""WITH {RAW_CTE}
SELECT {UNIT_COLS}, min(row_seq) AS row_seq FROM raw
WHERE snapshot_date = (SELECT d FROM params)
GROUP BY {UNIT_COLS}"""


def coerce_price(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Raw rent text of every row of a date and its number, rounded half to even."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    raw = raw_unit_rows(spark, tables_dir, d)
    return raw.select("row_seq", F.col("unit_price").alias("raw"), coerce("unit_price").alias("unit_price"))


COERCE_NUMERIC_SQL = f"""WITH {RAW_CTE}
SELECT row_seq, unit_price AS raw, {decimal_half_even("unit_price", 10, 2)} AS unit_price
FROM raw WHERE snapshot_date = (SELECT d FROM params)"""


def coerce_building_counts(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Year built, building units and stories of every row of a date as nullable integers."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    raw = raw_unit_rows(spark, tables_dir, d)
    return raw.select("row_seq", *[coerce(c).alias(c) for c in ("built", "units", "stories")])


COERCE_INTEGER_SQL = f"""WITH {RAW_CTE}
SELECT row_seq, {whole_int("built")} AS built, {whole_int("units")} AS units, {whole_int("stories")} AS stories
FROM raw WHERE snapshot_date = (SELECT d FROM params)"""


def coerce_availability(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Availability of every row of a date as a date, when it is a real ``yyyyMMdd``."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    raw = raw_unit_rows(spark, tables_dir, d)
    return raw.select("row_seq", coerce("unit_avail").alias("unit_avail"))


COERCE_DATE_SQL = f"""WITH {RAW_CTE}
SELECT row_seq, {eight_digit_date("unit_avail")} AS unit_avail
FROM raw WHERE snapshot_date = (SELECT d FROM params)"""


def clean_date(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's cleaned rows: repeats dropped, then every column typed."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    return clean_snapshot(spark, tables_dir, d)


CLEAN_SNAPSHOT_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS} FROM clean WHERE snapshot_date = (SELECT d FROM params)"""


def stamp_date(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's cleaned rows with the run date as ``ingested_at``, in serving order."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    return clean_snapshot(spark, tables_dir, d).select(*UNIT_COLUMNS, "row_seq", date_lit(d).alias("ingested_at"))


STAMP_SNAPSHOT_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date AS ingested_at FROM clean WHERE snapshot_date = (SELECT d FROM params)"""


def canonical_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw unit value with its comparison form in the legacy change log."""
    raw = raw_unit_rows(spark, tables_dir)
    values = raw.select(F.explode(F.array(*[F.col(c) for c in UNIT_COLUMNS])).alias("raw"))
    distinct = values.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", canonical_value("raw").alias("canon"))


CANONICALIZE_VALUES_SQL = f"""WITH {RAW_CTE},
vals AS (
  SELECT DISTINCT v AS raw FROM raw, unnest([{UNIT_COLS}]) AS t(v) WHERE v IS NOT NULL
)
SELECT raw, {canonical("raw")} AS canon FROM vals"""


def previous_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored date with the greatest stored date before it."""
    return previous_dates(present_dates(spark, tables_dir))


PREVIOUS_SNAPSHOT_SQL = f"""WITH {RAW_CTE}
SELECT snapshot_date AS run_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM dates"""


def merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw layouts as one typed history: every date's cleaned rows with ``snapshot_date``."""
    return clean_history(spark, tables_dir)


LEGACY_LAYOUT_MERGE_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date FROM clean"""


def null_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's cleaned rows lacking ``id`` or ``unit_no``, with the reason."""
    return null_key_rows(clean_history(spark, tables_dir)).select(
        *UNIT_COLUMNS, "row_seq", "snapshot_date", "reason"
    )


NULL_KEY_REJECTS_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date,
  CASE WHEN id IS NULL THEN 'null id' ELSE 'null unit_no' END AS reason
FROM clean WHERE id IS NULL OR unit_no IS NULL"""
