"""Crawl coverage against counts of the single jobs, and expected rents by what they promise."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentscope.operators.rents import with_expected_rent
from rentscope.plans import pages, reports
from rentscope.sources.tables import listing_pages, search_pages

UNIT = (
    "id string, unit_no string, unit_price double, unit_sqft double, unit_beds double, unit_baths double, "
    "state string, city string, neighborhood string, row_seq long, snapshot_date date"
)


@pytest.mark.parametrize("tables", ["tables_tiny", "tables_odd"])
def test_crawl_coverage(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = {r["fetch_date"]: r.asDict() for r in pages.crawl_coverage(spark, folder).collect()}
    day = F.to_date("fetched_at").alias("fetch_date")
    searched = {(r[0], r[1].strip()) for r in search_pages(spark, folder).select(day, "url").collect()}
    fetches = listing_pages(spark, folder).select(day, "url", "fetched_at", "fetch_id").collect()
    latest = {}
    for r in sorted(fetches, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        latest[r["fetch_date"], r["url"].strip()] = r["fetch_id"]
    rejected = {r["fetch_id"] for r in pages.reject_bad_pages(spark, folder).collect()}
    units = Counter(r["fetch_id"] for r in pages.flatten_units(spark, folder).collect())
    results = pages.enumerate_search_pages(spark, folder).collect()
    links = pages.crawl_listing_links(spark, folder).collect()
    assert set(found) == {d for d, _ in searched} | {d for d, _ in latest}
    for d, row in found.items():
        own = [f for (day, _), f in latest.items() if day == d]
        kept = [f for f in own if f not in rejected]
        announced = [r["page_url"].strip() for r in results if r["fetch_date"] == d]
        linked = [r["link"] for r in links if r["fetch_date"] == d]
        assert row == {
            "fetch_date": d,
            "result_pages": len(announced),
            "result_pages_fetched": sum((d, u) in searched for u in announced),
            "links": len(linked),
            "links_fetched": sum((d, u) in latest for u in linked),
            "pages": len(own),
            "pages_rejected": len(own) - len(kept),
            "pages_empty": sum(not units[f] for f in kept),
            "unit_rows": sum(units[f] for f in kept),
        }


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_expected_rents_are_close(spark, tables, request):
    rows = reports.expected_rents(spark, request.getfixturevalue(tables)).collect()
    assert len({r["row_seq"] for r in rows}) == len(rows)
    priced = [r for r in rows if r["unit_price"] is not None]
    middle = sorted(r["unit_price"] for r in priced)[len(priced) // 2]
    assert all(r["expected_rent"] is not None for r in rows)
    assert float(sum(abs(r["gap"]) for r in priced)) <= 0.6 * float(sum(abs(r["unit_price"] - middle) for r in priced))


def units(spark, rents):
    """Made-up units whose rent follows their size, but for the given ones."""
    rows = [
        (f"p{i % 5}", str(i), rents.get(i, 500.0 + 2 * (400 + 30 * i)), 400.0 + 30 * i, float(i % 3), 1.0, "TX", "Austin", None, i, dt.date(2025, 6, 1))
        for i in range(20)
    ]
    return spark.createDataFrame(rows, UNIT)


def test_own_rent_does_not_count(spark):
    found = []
    for rent in (1000.0, 90000.0, None):
        rows = units(spark, {3: rent})
        found.append({r["unit_no"]: r["expected_rent"] for r in with_expected_rent(rows, rows).collect()})
    assert max(f["3"] for f in found) - min(f["3"] for f in found) < 0.01
    assert abs(found[2]["10"] - 1900) < 100


def test_only_unit_has_no_estimate(spark):
    rows = units(spark, {}).where("unit_no = '4'")
    assert [r["expected_rent"] for r in with_expected_rent(rows, rows).collect()] == [None]
    assert with_expected_rent(rows.limit(0), rows.limit(0)).count() == 0
