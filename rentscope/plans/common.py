"""Shared steps of the jobs: resolving the run date and reading cleaned rows.

A job's run date is either given or resolved once, as a literal, from the
stored dates. A literal date reaches the Parquet scan as a pushed filter, so
a one-date job reads only that date's row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.clean import clean_rows, loaded_rows
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import shared_dir
from rentscope.sources.tables import raw_dates, raw_unit_rows

DateLike = dt.date | str | None


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def newest_date(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """The greatest snapshot date with at least one raw row."""
    row = raw_dates(spark, tables_dir).agg(F.max("snapshot_date").alias("d")).first()
    return row["d"] if row else None


def run_date_or_newest(spark: SparkSession, tables_dir: str, run_date: DateLike) -> dt.date:
    if run_date is not None:
        return as_date(run_date)
    newest = newest_date(spark, tables_dir)
    if newest is None:
        raise ValueError(f"no raw snapshots under {tables_dir}")
    return newest


def previous_date(spark: SparkSession, tables_dir: str, run_date: dt.date) -> dt.date | None:
    """The greatest stored date strictly before ``run_date``, or None."""
    row = (
        raw_dates(spark, tables_dir)
        .where(F.col("snapshot_date") < F.lit(run_date))
        .agg(F.max("snapshot_date").alias("d"))
        .first()
    )
    return row["d"] if row else None


def clean_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date) -> DataFrame:
    """Cleaned rows of one date: repeats dropped, every column typed, ``row_seq`` kept."""
    raw = raw_unit_rows(spark, tables_dir, run_date).drop("landed_at")
    return clean_rows(raw).select(*UNIT_COLUMNS, "row_seq")


def clean_history(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Cleaned rows of every stored date, with ``snapshot_date``.

    With ``reused`` the rows are checkpointed into the shared folder first, for
    jobs that read them more than once: the deduplicating shuffle of the raw
    history then runs once instead of once per use.
    """
    raw = raw_unit_rows(spark, tables_dir).drop("landed_at")
    clean = clean_rows(raw).select(*UNIT_COLUMNS, "row_seq", "snapshot_date")
    if reused:
        shared_dir(spark)
        clean = clean.checkpoint(eager=True)
    return clean


def loaded_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date) -> DataFrame:
    """The rows of one date that enter the unit table."""
    return loaded_rows(clean_snapshot(spark, tables_dir, run_date))


def unit_id(ingested_at: F.Column, row_seq: F.Column) -> F.Column:
    """Stable 64-bit unit id: the day number in the high bits, ``row_seq`` in the low 40.

    Fixed by the row's date and position, so reloading a date reproduces it.
    A ``row_seq`` outside ``[0, 2**40)`` cannot be packed and fails the job.
    """
    packed = F.shiftleft(F.unix_date(ingested_at).cast("bigint"), 40) + row_seq
    fits = (row_seq >= 0) & (row_seq < F.lit(1 << 40))
    return F.when(fits, packed).otherwise(F.raise_error(F.lit("row_seq out of range for unit_id")).cast("bigint"))


def with_load_columns(rows: DataFrame, ingested_at: F.Column) -> DataFrame:
    """Stamp ``ingested_at`` and ``unit_id`` in unit-table column order."""
    return rows.select(
        *UNIT_COLUMNS, "row_seq",
        ingested_at.alias("ingested_at"),
        unit_id(ingested_at, F.col("row_seq")).alias("unit_id"),
    )


def date_lit(d: dt.date) -> F.Column:
    return F.lit(d).cast("date")
