"""Store writes: idempotent loads, replays, restarts and sink round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentscope.plans import pipeline, rankings, store_jobs
from rentscope.plans.common import clean_history
from rentscope.schema import CLEAN_SCHEMA
from rentscope.sources import catalog
from rentscope.sources.store import ListingStore
from rentscope.sources.tables import raw_unit_rows
from support import assert_same_rows
from tables import raw_row, write_tables


def snapshot(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def fresh(spark):
    return ListingStore(spark, tempfile.mkdtemp(prefix="rentscope-store-"))


def test_replay_twice_equals_once(spark, tables_small):
    raw = raw_unit_rows(spark, tables_small)
    dates = pipeline.stored_dates(raw)
    d = dates[len(dates) // 2]
    once, twice = fresh(spark), fresh(spark)
    pipeline.replay_date(spark, once, raw, d)
    pipeline.replay_date(spark, twice, raw, d)
    pipeline.replay_date(spark, twice, raw, d)
    for read in ("read_units", "read_reports", "read_management", "read_neighborhood"):
        assert snapshot(getattr(once, read)()) == snapshot(getattr(twice, read)())
    assert snapshot(once.read_clean()) == snapshot(twice.read_clean_csv())


def test_backfill_restart_skips_finished_dates(spark, tables_small):
    raw = raw_unit_rows(spark, tables_small)
    dates = pipeline.stored_dates(raw)
    whole, resumed = fresh(spark), fresh(spark)
    pipeline.backfill(spark, whole, raw, dates_per_job=64)
    pipeline.load_dates(spark, resumed, raw, dates[:5], dates)
    assert resumed.finished_dates() == set(dates[:5])
    pipeline.backfill(spark, resumed, raw, dates_per_job=7)
    assert snapshot(whole.read_units()) == snapshot(resumed.read_units())
    assert snapshot(whole.read_reports()) == snapshot(resumed.read_reports())


def test_empty_reports_are_written_with_a_header(spark, tables_small):
    raw = raw_unit_rows(spark, tables_small)
    first = pipeline.stored_dates(raw)[0]
    store = fresh(spark)
    result = pipeline.replay_date(spark, store, raw, first)
    path = result.reports[first]["updated"].replace("file:", "")
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert parts and open(os.path.join(path, parts[0])).readline().startswith("id,url,name")


def test_empty_day_writes_nothing(spark, tables_small):
    raw = raw_unit_rows(spark, tables_small)
    store = fresh(spark)
    result = pipeline.load_dates(spark, store, raw, [dt.date(2020, 1, 1)])
    assert result.loaded == [] and not os.path.exists(store.path("unit"))


def test_raw_csv_round_trip_keeps_text(spark):
    # Made-up values with quotes, commas, line breaks and Unicode.
    tricky = ['He said "hi", then left', "line one\nline two", "Café Ünïcode", " padded ", ""]
    rows = [raw_row(dt.date(2025, 9, 20), i, id="p", url="u", name=t, unit_no=str(i), unit_beds="1")
            for i, t in enumerate(tricky)]
    folder = write_tables(spark, raw=rows)
    store = fresh(spark)
    d = dt.date(2025, 9, 20)
    store.write_raw(raw_unit_rows(spark, folder, d), [d])
    back = {r["row_seq"]: r["name"] for r in store.read_raw().collect()}
    assert [back[i] for i in range(4)] == tricky[:4]
    assert back[4] is None


def test_daily_rerun_gives_the_same_tables(spark, tables_small):
    from rentscope.plans.pages import fetch_date_or_newest
    from rentscope.sources.tables import listing_pages

    d = fetch_date_or_newest(spark, tables_small, None)
    store = fresh(spark)
    args = (listing_pages(spark, tables_small), raw_unit_rows(spark, tables_small), d)
    first = pipeline.run_daily(spark, store, *args)
    units_once = snapshot(store.read_units())
    second = pipeline.run_daily(spark, store, *args)
    assert first.raw_rows == second.raw_rows > 0
    assert snapshot(store.read_units()) == units_once
    unit_dates = {r["ingested_at"] for r in store.read_units().select("ingested_at").distinct().collect()}
    assert unit_dates == {d}


SQL_JOBS = [
    (store_jobs.load_snapshot, store_jobs.LOAD_SNAPSHOT_SQL),
    (store_jobs.refresh_aggregates, store_jobs.REFRESH_AGGREGATES_SQL),
    (store_jobs.write_change_reports, store_jobs.WRITE_CHANGE_REPORTS_SQL),
    (store_jobs.write_clean_snapshot, store_jobs.WRITE_CLEAN_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_sql(spark, tables_small, job, sql):
    assert_same_rows(job(spark, tables_small), sql, tables_small)


def test_backfill_matches_sql(spark, tables_odd):
    assert_same_rows(store_jobs.backfill_history(spark, tables_odd), store_jobs.BACKFILL_HISTORY_SQL, tables_odd)


def test_dashboard_lists_come_from_the_aggregates_of_its_date(spark, tables_small, tables_odd):
    assert_same_rows(store_jobs.dashboard_tables(spark, tables_odd), store_jobs.DASHBOARD_TABLES_SQL, tables_odd)
    store = store_jobs.serve_dashboard(spark, tables_small)
    assert_same_rows(store.read_dashboard("units"), store_jobs.DASHBOARD_TABLES_SQL, tables_small)
    assert_same_rows(store.read_dashboard("top_management"), rankings.TOP_MANAGEMENT_SQL, tables_small)
    assert_same_rows(store.read_dashboard("cheapest_neighborhoods"), rankings.CHEAPEST_NEIGHBORHOODS_SQL, tables_small)


def test_reports_tell_empty_text_from_null(spark):
    row = dict.fromkeys(CLEAN_SCHEMA.fieldNames()) | {"id": "a", "name": "", "row_seq": 1}
    d, store = dt.date(2025, 9, 20), fresh(spark)
    rows = spark.createDataFrame([row], CLEAN_SCHEMA).withColumn("snapshot_date", F.lit(d)).withColumn("report", F.lit("new"))
    store.write_reports(rows, [d])
    store.write_clean(rows, [d])
    for back in (store.read_reports().first(), store.read_clean_csv().first()):
        assert (back["name"], back["tel"], back["id"]) == ("", None, "a")


def test_catalog_tables(spark, tables_odd):
    first = snapshot(store_jobs.init_tables(spark, tables_odd, "served_test"))
    assert_same_rows(store_jobs.init_tables(spark, tables_odd, "served_test"), store_jobs.INIT_TABLES_SQL, tables_odd)
    dates = sorted(r[1] for r in first)
    d = dt.date.fromisoformat(dates[len(dates) // 2])
    units = spark.table("served_test.unit")
    before = snapshot(units)
    catalog.replace_date(pipeline.serving_rows(clean_history(spark, tables_odd)), "served_test", d)
    assert snapshot(catalog.row_counts(spark, "served_test")) == first
    assert snapshot(spark.table("served_test.unit")) == before
    few = {"unit": units.where(F.col("ingested_at") == d).limit(1).checkpoint()}
    catalog.replace_date(few, "served_test", d)
    assert spark.table("served_test.unit").where(F.col("ingested_at") == d).count() == 1
    spark.sql("CREATE DATABASE IF NOT EXISTS owned_test")
    spark.sql("CREATE TABLE IF NOT EXISTS owned_test.unit (a INT) USING parquet")
    with pytest.raises(ValueError):
        store_jobs.init_tables(spark, tables_odd, "owned_test")


def test_daily_job_skips_a_day_without_pages(spark, tables_small):
    from rentscope.sources.tables import listing_pages

    store = fresh(spark)
    result = pipeline.run_daily(spark, store, listing_pages(spark, tables_small),
                                raw_unit_rows(spark, tables_small), dt.date(2020, 1, 1))
    assert result.raw_rows == 0 and result.load.loaded == []
    assert os.listdir(store.root) == []


def test_serving_tables_answer_sql(spark, tables_small):
    store = fresh(spark)
    store.init_tables()
    names = store.register_views("served_")
    assert spark.sql("SELECT count(*) AS n FROM served_unit").first()["n"] == 0
    raw = raw_unit_rows(spark, tables_small)
    newest = pipeline.stored_dates(raw)[-1]
    pipeline.replay_date(spark, store, raw, newest)
    store.register_views("served_")
    top = spark.sql(
        "SELECT neighborhood FROM served_top_neighborhood "
        "WHERE ingested_at = (SELECT max(ingested_at) FROM served_unit) "
        "ORDER BY avg_price_per_sqft, neighborhood LIMIT 5"
    ).collect()
    assert names == ["served_unit", "served_top_management", "served_top_neighborhood"]
    assert 0 < len(top) <= 5
