"""Readers for the input tables in a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of parts).
Readers select columns by name so that Parquet scans read only what a job
needs, and so that the two raw layouts line up by header, never by position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.schema import UNIT_COLUMNS

RAW_TABLES = ("raw_units", "raw_units_legacy")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _aligned_raw(df: DataFrame) -> DataFrame:
    """Bind a raw layout to the 21 unit columns by name; absent ones become typed nulls."""
    present = set(df.columns)
    cols = [
        f"CAST(`{c}` AS STRING) AS `{c}`" if c in present else f"CAST(NULL AS STRING) AS `{c}`"
        for c in UNIT_COLUMNS
    ]
    extra = [f"`{c}`" for c in ("snapshot_date", "row_seq", "landed_at") if c in present]
    return df.selectExpr(*cols, *extra)


def raw_unit_rows(
    spark: SparkSession,
    tables_dir: str,
    snapshot_date: dt.date | str | Column | None = None,
) -> DataFrame:
    """All raw unit rows of both layouts as text, bound by column name.

    With ``snapshot_date`` the date filter is applied to each scan, so Parquet
    statistics can skip other dates' row groups.
    """
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, tables_dir, name)
        if snapshot_date is not None:
            df = df.where(F.col("snapshot_date") == _as_date(snapshot_date))
        parts.append(_aligned_raw(df))
    return parts[0].unionByName(parts[1])


def raw_rows_frame(df: DataFrame) -> DataFrame:
    """Align any frame of raw rows (a landed file, a stream batch) to the raw layout."""
    return _aligned_raw(df)


def raw_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``snapshot_date`` of every raw row of both layouts (nulls dropped)."""
    parts = [
        read_table(spark, tables_dir, name).select("snapshot_date").where(F.col("snapshot_date").isNotNull())
        for name in RAW_TABLES
    ]
    return parts[0].unionByName(parts[1])


def present_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot dates holding at least one raw row, as ``snapshot_date``."""
    return raw_dates(spark, tables_dir).distinct()


def _as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def unit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unit_state")


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_searches")
