"""Saved-search filters, sorting, display text and JSON export."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.operators import search
from rentscope.operators.ordering import numbered
from rentscope.plans import dashboard
from rentscope.schema import clean_type
from support import assert_same_rows
from tables import raw_row, write_tables

D = dt.date(2025, 9, 20)


@pytest.fixture(scope="module")
def search_folder(spark):
    # Made-up units (beds, baths, price) and saved searches.
    units = [("1", "1.0", "1000"), ("1", "1.5", "1500"), ("5", "2.0", None), ("6", "3.5", "2000"),
             ("2", None, "1200"), ("0", "1.0", "999")]
    raw = [raw_row(D, i, id="p", url="u", name=f"n{i}", unit_no=str(i), unit_beds=b, unit_baths=ba, unit_price=p)
           for i, (b, ba, p) in enumerate(units)]
    ts = dt.datetime(2025, 9, 1)
    searches = [
        (1, "X", "1", None, None, "unit_price", False, ts),
        (2, "5+", "X", None, None, "unit_beds", True, ts),
        (3, "X", "X", 1000, 1500, "name", False, ts),
        (4, "X", "X", 1600, 1100, "unit_price", False, ts),
        (5, "4", "X", None, None, "name", False, ts),
        (6, "X", "3+", None, None, "unit_baths", False, ts),
    ]
    return write_tables(spark, raw=raw, searches=searches)


def matches(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["search_id"], set()).add(r["row_seq"])
    return out


def test_room_filters(spark, search_folder):
    got = matches(dashboard.filter_beds_baths(spark, search_folder))
    assert got[1] == {0, 1, 5}          # 1.5 baths matches "1"
    assert got[2] == {2, 3}             # at least five beds
    assert got[6] == {3}                # at least three baths; null baths fail
    assert 5 not in got


def test_rent_filter(spark, search_folder):
    got = matches(dashboard.filter_rent(spark, search_folder))
    assert got[3] == {0, 1, 2, 4}       # inclusive bounds; unpriced passes
    assert got[4] == {2}                # crossed bounds collapse to 1600


def test_counts_include_empty_searches(spark, search_folder):
    counts = {r["search_id"]: r["matched"] for r in dashboard.saved_search_counts(spark, search_folder).collect()}
    assert counts[5] == 0 and counts[3] == 4


def test_results_follow_each_search_sort(spark, search_folder):
    rows = dashboard.saved_search_results(spark, search_folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r["search_id"], []).append((r["position"], r["row_seq"]))
    assert [s for _, s in sorted(by[1])] == [5, 0, 1]
    assert [s for _, s in sorted(by[2])] == [3, 2]


def test_sort_nulls_last(spark, search_folder):
    rows = dashboard.sort_units(spark, search_folder).orderBy("position").collect()
    assert [r["row_seq"] for r in rows] == [5, 0, 4, 1, 3, 2]
    desc = dashboard.sort_units(spark, search_folder, "unit_price", True).orderBy("position").collect()
    assert [r["row_seq"] for r in desc] == [3, 1, 4, 0, 5, 2]


def test_json_round_trip(spark, search_folder):
    rows = {r["row_seq"]: json.loads(r["json"]) for r in dashboard.export_json(spark, search_folder).collect()}
    doc = rows[0]
    assert list(doc)[:3] == ["id", "url", "name"] and len(doc) == 23
    assert doc["unit_price"] == "1000.00" and doc["unit_baths"] == "1.0"
    assert doc["tel"] is None and doc["ingested_at"] == "2025-09-20"


def test_display_text(spark, search_folder):
    rows = dashboard.display_projection(spark, search_folder).collect()
    assert {r["avail_text"] for r in rows} == {""}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbering_matches_a_single_sort(spark, parts):
    df = spark.range(0, 500).select(
        (F.col("id") % 4).alias("g"), ((F.col("id") * 7919) % 101).alias("k"), F.col("id")
    ).repartition(parts)
    got = numbered(df, [F.col("k").asc(), F.col("id").asc()], group_cols=["g"]).collect()
    expect = {}
    for g in range(4):
        members = sorted(((r["k"], r["id"]) for r in df.collect() if r["g"] == g))
        for pos, (_, i) in enumerate(members, start=1):
            expect[i] = pos
    assert {r["id"]: r["position"] for r in got} == expect


SQL_JOBS = [
    (dashboard.filter_beds_baths, dashboard.FILTER_BEDS_BATHS_SQL),
    (dashboard.filter_rent, dashboard.FILTER_RENT_SQL),
    (dashboard.sort_units, dashboard.SORT_UNITS_SQL),
    (dashboard.display_projection, dashboard.DISPLAY_PROJECTION_SQL),
    (dashboard.saved_search_results, dashboard.SAVED_SEARCH_RESULTS_SQL),
    (dashboard.saved_search_counts, dashboard.SAVED_SEARCH_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_sql(spark, tables_small, tables_odd, job, sql):
    for folder in (tables_small, tables_odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_results_over_many_blocks_are_not_shuffled(spark, monkeypatch):
    # Made-up units and searches: rents repeat, so ties and rent bounds fall on both sides of block ends.
    monkeypatch.setattr(search, "BLOCK", 7)
    units = spark.range(100).select(
        F.format_string("p%02d", F.col("id") % 9).alias("id"), F.col("id").alias("row_seq"),
        *[F.lit(None).cast(clean_type(c)).alias(c) for c in search.LISTING_COLUMNS if c not in ("unit_no", "unit_beds", "unit_price")],
        F.col("id").cast("string").alias("unit_no"), (F.col("id") % 4).cast("decimal(3,1)").alias("unit_beds"),
        (F.col("id") % 13 * 100).cast("decimal(10,2)").alias("unit_price"),
    )
    searches = spark.createDataFrame(
        [(1, "X", "X", None, None, "unit_price", True), (2, "2", "X", 300, 900, "unit_price", False)],
        "search_id long, beds string, baths string, rent_min int, rent_max int, sort_column string, sort_desc boolean",
    )
    found = search.search_results(units, searches)
    rows = units.collect()
    want = [
        sorted(rows, key=lambda u: (-u.unit_price, u.id, u.unit_no)),
        sorted((u for u in rows if u.unit_beds == 2 and 300 <= u.unit_price <= 900), key=lambda u: (u.unit_price, u.id, u.unit_no)),
    ]
    assert sorted((r.search_id, r.position, r.row_seq) for r in found.collect()) == [
        (s, n, u.row_seq) for s, kept in enumerate(want, 1) for n, u in enumerate(kept, 1)
    ]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")] and "Join" not in plan[: plan.index("Generate")]
