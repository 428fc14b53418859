"""Streaming jobs end equal to their batch counterparts."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from rentscope.operators.clean import type_rows
from rentscope.operators.record_lows import positions_of_lows
from rentscope.plans import changes, pages, store_jobs
from rentscope.sources.tables import raw_rows_frame, raw_unit_rows, saved_searches
from rentscope.streaming import jobs, offers
from support import assert_same_rows


def test_page_stream_equals_batch_extraction(spark, tables_small):
    streamed = jobs.stream_page_extraction(spark, tables_small)
    listing = spark.read.parquet(f"{tables_small}/listing_pages.parquet")
    days = sorted(r["d"] for r in listing.selectExpr("to_date(fetched_at) AS d").distinct().collect())
    batch = None
    for d in days:
        rows = pages.extract_listing_units(spark, tables_small, d).withColumn("snapshot_date", F.lit(d))
        batch = rows if batch is None else batch.unionByName(rows)
    got = sorted(tuple(str(v) for v in r) for r in streamed.collect())
    want = sorted(tuple(str(v) for v in r) for r in batch.select(*streamed.columns).collect())
    assert got == want


def test_raw_stream_in_several_runs_equals_a_backfill(spark, tables_odd):
    store = jobs.ingested(spark, tables_odd)
    assert_same_rows(store.read_units(), store_jobs.BACKFILL_HISTORY_SQL, tables_odd)
    reports = store.read_reports().select(*changes.change_reports_history(spark, tables_odd).columns)
    assert_same_rows(reports, changes.CHANGE_REPORTS_HISTORY_SQL, tables_odd)


def best_offers(rows, searches):
    """All alerts of typed rows, by going through them in order of arrival."""
    out = []
    for s in searches:
        def passes(u):
            beds = s.beds == "X" or u.unit_beds is not None and (u.unit_beds >= 5 if s.beds == "5+" else int(u.unit_beds) == int(s.beds))
            baths = s.baths == "X" or u.unit_baths is not None and (u.unit_baths >= 3 if s.baths == "3+" else int(u.unit_baths) == int(s.baths))
            low, high = s.rent_min, s.rent_max
            high = low if None not in (low, high) and low > high else high
            return beds and baths and (low is None or u.unit_price >= low) and (high is None or u.unit_price <= high)

        offered = [u for u in rows if u.landed_at >= s.created_at and passes(u)]
        lowest = None
        for time in sorted({u.landed_at for u in offered}):
            best = min((u for u in offered if u.landed_at == time), key=lambda u: (u.unit_price, u.snapshot_date, u.row_seq))
            if lowest is None or best.unit_price < lowest:
                out.append((s.search_id, time, best.snapshot_date, best.row_seq, best.id, best.unit_no, best.url, best.unit_price, lowest))
                lowest = best.unit_price
    return sorted(out)


def test_best_offer_alerts(spark, tables_small):
    rows = type_rows(raw_unit_rows(spark, tables_small)).where("id IS NOT NULL AND unit_no IS NOT NULL AND unit_price IS NOT NULL")
    want = best_offers(rows.collect(), saved_searches(spark, tables_small).collect())
    assert sorted(map(tuple, jobs.best_offer_alerts(spark, tables_small).collect())) == want
    assert any(row[-1] for row in want)


def test_dearer_offers_are_not_kept_for_each_search(spark):
    rows = spark.range(300).selectExpr(
        "'a' AS id", "CAST(id AS STRING) AS unit_no", "'u' AS url", "'1' AS unit_beds", "'1' AS unit_baths",
        "CAST(1000 + id - 500 * (id DIV 200) AS STRING) AS unit_price", "DATE '2025-02-01' AS snapshot_date", "id AS row_seq",
        "timestamp_seconds(1738400000 + 60 * id) AS landed_at",
    )
    searches = spark.range(20).selectExpr(
        "id AS search_id", "'X' AS beds", "'1' AS baths", "CAST(NULL AS INT) AS rent_min", "CAST(NULL AS INT) AS rent_max",
        "timestamp_seconds(1738400000) AS created_at",
    )
    found = offers.cheapest_offers(raw_rows_frame(rows), searches).select("search_id", "offer.row_seq").collect()
    assert sorted(map(tuple, found)) == [(s, r) for s in range(20) for r in (0, 200)]


def test_positions_of_lows_equal_a_search_one_by_one():
    draw = np.random.default_rng(7)
    prices = draw.integers(0, 400, 1000)
    first, low, high = draw.integers(0, 1001, 300), draw.integers(-50, 300, 300), draw.integers(0, 500, 300)
    want = []
    for s in range(300):
        lowest = high[s]
        for at in range(first[s], 1000):
            if low[s] <= prices[at] < lowest:
                lowest = prices[at]
                want.append((s, at))
    assert sorted(zip(*(part.tolist() for part in positions_of_lows(prices, first, low, high)))) == want


def test_an_arrival_time_split_over_batches(spark, tmp_path):
    schema = (
        "id string, unit_no string, url string, unit_beds string, unit_baths string, unit_price string, "
        "snapshot_date date, row_seq long, landed_at timestamp"
    )
    searches = spark.sql(
        "SELECT 1L AS search_id, 'X' AS beds, 'X' AS baths, NULL AS rent_min, NULL AS rent_max, 'name' AS sort_column, "
        "false AS sort_desc, TIMESTAMP '2025-01-01' AS created_at"
    )
    batches = [[("900", 1), ("950", 2)], [("880", 2), ("880", 3)], [("870", 4)]]
    for number, prices in enumerate(batches):
        rows = spark.createDataFrame([("a", "1", "u", "1", "1", p, None, day, None) for p, day in prices], schema)
        rows = rows.withColumn("landed_at", F.make_timestamp(F.lit(2025), F.lit(2), "row_seq", F.lit(0), F.lit(0), F.lit(0)))
        for _ in range(2):  # a batch that runs again replaces itself
            offers.take_batch(raw_rows_frame(rows), number, searches, str(tmp_path))
    found = offers.alerts(spark, str(tmp_path)).orderBy("landed_at").collect()
    assert [(r["row_seq"], r["unit_price"], r["old_price"]) for r in found] == [
        (1, Decimal(900), None), (2, Decimal(880), Decimal(900)), (4, Decimal(870), Decimal(880))
    ]
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 3
