"""Diffs between snapshots, price changes and the current-state upsert."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.plans import changes
from support import assert_same_rows
from tables import raw_row, write_tables

P, T = dt.date(2025, 9, 18), dt.date(2025, 9, 20)  # a gap: 9-19 has no snapshot


@pytest.fixture(scope="module")
def diff_folder(spark):
    # Made-up units, one per case: (previous prices, today's price).
    def r(d, seq, unit_no, price):
        return raw_row(d, seq, id="p1", url="u", unit_no=unit_no, unit_beds="1", unit_price=price)

    rows = [
        r(T, 0, "new", "1000"),
        r(P, 0, "same", "1000"), r(T, 1, "same", "1000"),
        r(P, 1, "raised", "1000"), r(T, 2, "raised", "1100"),
        r(P, 2, "to_null", "1000"), r(T, 3, "to_null", None),
        r(P, 3, "nulls", None), r(T, 4, "nulls", None),
        r(P, 4, "gone", "1000"),
        r(P, 5, "last_wins", "900"), r(P, 6, "last_wins", "1000"), r(T, 5, "last_wins", "1000"),
        r(P, 7, None, "500"), r(T, 6, None, "600"),
    ]
    return write_tables(spark, raw=rows)


def labels(df):
    return sorted(r["unit_no"] or "<null>" for r in df.collect())


def test_new_units(spark, diff_folder):
    assert labels(changes.new_units(spark, diff_folder, T)) == ["new"]


def test_updated_units(spark, diff_folder):
    assert labels(changes.updated_units(spark, diff_folder, T)) == ["<null>", "raised", "to_null"]


def test_first_date_is_all_new(spark, diff_folder):
    assert len(changes.new_units(spark, diff_folder, P).collect()) == 8
    assert changes.updated_units(spark, diff_folder, P).collect() == []


def test_price_changes(spark, diff_folder):
    rows = {r["unit_no"]: r for r in changes.unit_price_changes(spark, diff_folder).collect()}
    assert set(rows) == {"raised", "to_null"}
    assert rows["raised"]["delta"] == Decimal("100.00") and rows["raised"]["prev_date"] == P
    assert rows["to_null"]["delta"] is None


def test_change_counts(spark, diff_folder):
    rows = {r["snapshot_date"]: r for r in changes.daily_change_counts(spark, diff_folder).collect()}
    assert (rows[T]["new_count"], rows[T]["updated_count"], rows[T]["unchanged_count"]) == (1, 3, 3)
    assert rows[P]["prev_date"] is None and rows[P]["new_count"] == 8


@pytest.fixture(scope="module")
def upsert_folder(spark):
    # Made-up batch: one key three times (900, 900, 950) over an empty state.
    rows = [raw_row(T, i, id="p1", url="u", unit_no="1", unit_beds="1", unit_price=p)
            for i, p in enumerate(["900", "900.0", "950"])]
    return write_tables(spark, raw=rows)


def test_upsert_last_row_wins(spark, upsert_folder):
    (row,) = changes.upsert_units(spark, upsert_folder, T).collect()
    assert row["unit_price"] == Decimal("950.00")
    assert row["updated_at"] == dt.datetime(2025, 9, 20)


def test_change_log_inserts_then_updates(spark, upsert_folder):
    log = sorted((r["row_seq"], r["action"]) for r in changes.upsert_change_log(spark, upsert_folder, T).collect())
    assert log == [(0, "inserted"), (2, "updated")]


SQL_JOBS = [
    (changes.new_units, changes.NEW_UNITS_SQL),
    (changes.updated_units, changes.UPDATED_UNITS_SQL),
    (changes.daily_change_counts, changes.DAILY_CHANGE_COUNTS_SQL),
    (changes.change_reports_history, changes.CHANGE_REPORTS_HISTORY_SQL),
    (changes.unit_price_changes, changes.UNIT_PRICE_CHANGES_SQL),
    (changes.latest_units, changes.LATEST_UNITS_SQL),
    (changes.upsert_units, changes.UPSERT_UNITS_SQL),
    (changes.upsert_change_log, changes.UPSERT_CHANGE_LOG_SQL),
    (changes.upsert_replay, changes.UPSERT_REPLAY_SQL),
    (changes.unit_listing_spans, changes.UNIT_LISTING_SPANS_SQL),
    (changes.unit_rent_history, changes.UNIT_RENT_HISTORY_SQL),
    (changes.price_drop_alerts, changes.PRICE_DROP_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_sql(spark, tables_small, tables_odd, job, sql):
    for folder in (tables_small, tables_odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_diff_with_itself_is_empty_for_unique_keys(spark, tables_small):
    from rentscope.operators.history import label_changes, last_row_per_key
    from rentscope.plans.common import clean_snapshot, run_date_or_newest

    d = run_date_or_newest(spark, tables_small, None)
    today = clean_snapshot(spark, tables_small, d)
    keys = today.groupBy("id", "unit_no").count().where(F.col("count") == 1).select("id", "unit_no")
    unique = today.join(keys, ["id", "unit_no"])
    labelled = label_changes(unique, last_row_per_key(unique))
    assert labelled.where(F.col("change") != "unchanged").count() == 0


def test_replay_change_log_judges_each_date_against_the_state_before_it(spark, diff_folder):
    log = {(r["snapshot_date"], r["unit_no"], r["row_seq"], r["action"])
           for r in changes.replay_change_log(spark, diff_folder).collect()}
    expected = {(P, k, i, "inserted") for i, k in enumerate(["same", "raised", "to_null", "nulls", "gone", "last_wins"])}
    expected |= {(P, "last_wins", 6, "updated"), (T, "new", 0, "inserted"),
                 (T, "raised", 2, "updated"), (T, "to_null", 3, "updated")}
    assert log == expected


def test_listing_spans(spark, diff_folder):
    spans = {r["unit_no"]: (r["first_date"], r["last_date"], r["dates_listed"])
             for r in changes.unit_listing_spans(spark, diff_folder).collect()}
    assert spans["gone"] == (P, P, 1) and spans["same"] == (P, T, 2) and spans["new"] == (T, T, 1)
    assert None not in spans


def test_results_ignore_partitioning(spark, tables_odd):
    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append((rows(changes.change_reports_history(spark, tables_odd)),
                            rows(changes.upsert_change_log(spark, tables_odd))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_price_drop_alerts(spark):
    # Made-up prices: a 10% drop (kept), a 5% drop (not), a rise and a vanished price.
    def r(d, seq, unit_no, price):
        return raw_row(d, seq, id="p1", url="u", unit_no=unit_no, unit_beds="1", unit_price=price)

    rows = [r(P, 0, "ten", "1000"), r(T, 0, "ten", "900"), r(P, 1, "five", "1000"), r(T, 1, "five", "950"),
            r(P, 2, "up", "1000"), r(T, 2, "up", "1200"), r(P, 3, "gone", "1000"), r(T, 3, "gone", None)]
    folder = write_tables(spark, raw=rows)
    got = [(x["unit_no"], x["price_drop"]) for x in changes.price_drop_alerts(spark, folder).collect()]
    assert got == [("ten", Decimal("100.00"))]
    assert [x["unit_no"] for x in changes.price_drop_alerts(spark, folder, "0.05").orderBy("unit_no").collect()] == [
        "five", "ten"]
