"""Cleaning rules: repeats, number and date coercion, canonical forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.operators.clean import canonical_value, coerce
from rentscope.plans import snapshots
from support import assert_same_rows
from tables import raw_row, write_tables

D1 = dt.date(2025, 9, 20)


def values(spark, column, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(coerce(column, "v")).collect()]


def test_price_rounds_half_to_even(spark):
    got = values(spark, "unit_price", ["1499", "1450.0", "0.125", "0.135", "abc", "$1,450", "NaN", "", None, " 12 "])
    assert got == [Decimal("1499.00"), Decimal("1450.00"), Decimal("0.12"), Decimal("0.14"),
                   None, None, None, None, None, Decimal("12.00")]


def test_whole_numbers_in_float_form(spark):
    got = values(spark, "built", ["2024.0", "2024", "abc", "4.5", "", None, "99999999999", "-3"])
    assert got == [2024, 2024, None, None, None, None, None, -3]


def test_decimals_round_half_away_from_zero(spark):
    assert values(spark, "rating", ["4.555", "4.5", "x", "123.4"]) == [Decimal("4.56"), Decimal("4.50"), None, None]
    assert values(spark, "unit_baths", ["1.25", "2", "-1.25"]) == [Decimal("1.3"), Decimal("2.0"), Decimal("-1.3")]


def test_eight_digit_dates(spark):
    got = values(spark, "unit_avail", ["20250922.0", "20250922", "2025-09-22", "20251341", "nan", "", None, " 20250229 "])
    assert got == [dt.date(2025, 9, 22), dt.date(2025, 9, 22), None, None, None, None, None, None]


def test_canonical_forms(spark):
    df = spark.createDataFrame([(t,) for t in ["20250922", "2.0", " a ", "007", "1.499", "2.675", "x 1"]], "v string")
    got = [r[0] for r in df.select(canonical_value("v")).collect()]
    assert got == ["2025-09-22", "2", "a", "7", "1.5", "2.68", "x 1"]


@pytest.fixture(scope="module")
def repeats_folder(spark):
    # Made-up rows: an exact repeat, a repeated key with another price, a null key.
    rows = [
        raw_row(D1, 0, id="p1", url="u", unit_no="7", unit_beds="1", unit_price="1000"),
        raw_row(D1, 1, id="p1", url="u", unit_no="7", unit_beds="1", unit_price="1000"),
        raw_row(D1, 2, id="p1", url="u", unit_no="7", unit_beds="1", unit_price="1100"),
        raw_row(D1, 3, id="p1", url="u", unit_no=None, unit_beds="1", unit_price="900.0"),
        raw_row(D1, 4, id="p1", url="u", unit_no="8", unit_beds="1", unit_price=" 1000"),
    ]
    legacy = [raw_row(dt.date(2025, 5, 5), 0, id="p1", url="u", unit_no="7", unit_beds="1", built="2024.0")]
    legacy = [r[:13] + r[15:] for r in legacy]
    return write_tables(spark, raw=rows, legacy=legacy)


def test_repeats_keep_first_row(spark, repeats_folder):
    kept = snapshots.dedupe_snapshot_rows(spark, repeats_folder, D1)
    assert sorted(r["row_seq"] for r in kept.collect()) == [0, 2, 3, 4]


def test_clean_snapshot_keeps_null_keys(spark, repeats_folder):
    rows = {r["row_seq"]: r for r in snapshots.clean_date(spark, repeats_folder, D1).collect()}
    assert rows[3]["unit_no"] is None and rows[3]["unit_price"] == Decimal("900.00")
    assert rows[4]["unit_price"] == Decimal("1000.00")


def test_legacy_layout_binds_by_name(spark, repeats_folder):
    merged = snapshots.merged_history(spark, repeats_folder).where(F.col("snapshot_date") == dt.date(2025, 5, 5))
    (row,) = merged.collect()
    assert row["built"] == 2024 and row["rating"] is None and row["unit_no"] == "7"


def test_skip_empty_date(spark, repeats_folder):
    (row,) = snapshots.skip_empty_snapshot(spark, repeats_folder, dt.date(2025, 1, 1)).collect()
    assert row["row_count"] == 0 and row["skip"] is True


SQL_JOBS = [
    (snapshots.read_raw_snapshot, snapshots.READ_RAW_SNAPSHOT_SQL),
    (snapshots.skip_empty_snapshot, snapshots.SKIP_EMPTY_SNAPSHOT_SQL),
    (snapshots.dedupe_snapshot_rows, snapshots.DEDUPE_ROWS_SQL),
    (snapshots.coerce_price, snapshots.COERCE_NUMERIC_SQL),
    (snapshots.coerce_building_counts, snapshots.COERCE_INTEGER_SQL),
    (snapshots.coerce_availability, snapshots.COERCE_DATE_SQL),
    (snapshots.clean_date, snapshots.CLEAN_SNAPSHOT_SQL),
    (snapshots.stamp_date, snapshots.STAMP_SNAPSHOT_SQL),
    (snapshots.canonical_values, snapshots.CANONICALIZE_VALUES_SQL),
    (snapshots.previous_snapshots, snapshots.PREVIOUS_SNAPSHOT_SQL),
    (snapshots.merged_history, snapshots.LEGACY_LAYOUT_MERGE_SQL),
    (snapshots.null_key_rejects, snapshots.NULL_KEY_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_sql(spark, tables_small, tables_odd, job, sql):
    for folder in (tables_small, tables_odd):
        assert_same_rows(job(spark, folder), sql, folder)
