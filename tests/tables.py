"""Small input tables built by the tests, written as Parquet into a fresh folder.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from rentscope.schema import LEGACY_MISSING_COLUMNS, STATE_SCHEMA, UNIT_COLUMNS

RAW_DDL = ", ".join(f"{c} string" for c in UNIT_COLUMNS) + ", snapshot_date date, row_seq bigint, landed_at timestamp"
LEGACY_DDL = ", ".join(f"{c} string" for c in UNIT_COLUMNS if c not in LEGACY_MISSING_COLUMNS) + (
    ", snapshot_date date, row_seq bigint, landed_at timestamp"
)
SEARCH_DDL = (
    "search_id bigint, beds string, baths string, rent_min int, rent_max int, "
    "sort_column string, sort_desc boolean, created_at timestamp"
)
PAGES_DDL = "fetch_id bigint, url string, html string, fetched_at timestamp"
SEARCH_PAGES_DDL = "url string, html string, fetched_at timestamp"


def unit(**fields) -> dict:
    """A raw unit row: every unit column as text, unset ones null."""
    row = {c: None for c in UNIT_COLUMNS}
    row.update({k: v for k, v in fields.items() if k in UNIT_COLUMNS})
    return row


def raw_row(snapshot_date: dt.date, row_seq: int, **fields) -> tuple:
    row = unit(**fields)
    landed = dt.datetime.combine(snapshot_date, dt.time(12))
    return tuple(row[c] for c in UNIT_COLUMNS) + (snapshot_date, row_seq, landed)


def write_tables(
    spark: SparkSession,
    raw: list[tuple] | None = None,
    legacy: list[tuple] | None = None,
    state: list[tuple] | None = None,
    searches: list[tuple] | None = None,
    pages: list[tuple] | None = None,
    search_pages: list[tuple] | None = None,
) -> str:
    """Write the given rows as a folder of tables; unspecified tables are empty."""
    folder = tempfile.mkdtemp(prefix="rentscope-tables-")
    specs = [
        ("raw_units", raw or [], RAW_DDL),
        ("raw_units_legacy", legacy or [], LEGACY_DDL),
        ("unit_state", state or [], STATE_SCHEMA),
        ("saved_searches", searches or [], SEARCH_DDL),
        ("listing_pages", pages or [], PAGES_DDL),
        ("search_pages", search_pages or [], SEARCH_PAGES_DDL),
    ]
    for name, rows, schema in specs:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
