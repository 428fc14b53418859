"""Management ratings, rent per square foot, top-five lists and counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rentscope.plans import rankings
from support import assert_same_rows
from tables import raw_row, write_tables

D = dt.date(2025, 9, 20)


def facts_folder(spark, facts, prices=()):
    # Made-up properties: (name, management, rating, num_ratings), one unit each.
    rows = []
    for i, (name, mgmt, rating, n) in enumerate(facts):
        rows.append(raw_row(D, i, id=f"p{i}", url="u", name=name, management=mgmt, rating=rating,
                            num_ratings=n, unit_no=str(i), unit_beds="1"))
    for j, (hood, price, sqft) in enumerate(prices, start=len(rows)):
        rows.append(raw_row(D, j, id=f"q{j}", url="u", neighborhood=hood, unit_price=price,
                            unit_sqft=sqft, unit_no=str(j), unit_beds="1"))
    return write_tables(spark, raw=rows)


def ratings(spark, facts):
    folder = facts_folder(spark, facts)
    return {r["management"]: (r["avg_rating"], r["rating_count"])
            for r in rankings.management_ratings(spark, folder, D).collect()}


def test_weighted_rating(spark):
    base = [("A", "m1", "4.0", "10"), ("A", "m1", "4.0", "10"), ("B", "m1", "5.0", "30")]
    assert ratings(spark, base) == {"m1": (Decimal("4.75"), 40)}
    assert ratings(spark, base + [("C", "m1", None, "10")]) == {"m1": (Decimal("3.80"), 50)}
    assert ratings(spark, [("D", "m2", "3.0", "0")]) == {"m2": (None, 0)}


def test_mean_of_ratios(spark):
    folder = facts_folder(spark, [], [("h", "1000", "500"), ("h", "3000", "1000"), ("h", None, "800"), ("h", "900", "0")])
    (row,) = rankings.neighborhood_price_per_sqft(spark, folder, D).collect()
    assert (row["avg_price_per_sqft"], row["unit_count"]) == (Decimal("2.50"), 2)


def test_top_management_breaks_ties(spark):
    facts = [(f"N{i}", f"m{i}", "3.0", str(10 + (i % 2))) for i in range(7)]
    folder = facts_folder(spark, facts)
    top = [r["management"] for r in rankings.top_management(spark, folder, D).orderBy("rank").collect()]
    assert top == ["m1", "m3", "m5", "m0", "m2"]


SQL_JOBS = [
    (rankings.property_ratings, rankings.PROPERTY_RATINGS_SQL),
    (rankings.management_ratings, rankings.MANAGEMENT_RATINGS_SQL),
    (rankings.neighborhood_price_per_sqft, rankings.NEIGHBORHOOD_PRICE_PER_SQFT_SQL),
    (rankings.top_management, rankings.TOP_MANAGEMENT_SQL),
    (rankings.cheapest_neighborhoods, rankings.CHEAPEST_NEIGHBORHOODS_SQL),
    (rankings.management_ratings_history, rankings.MANAGEMENT_RATINGS_HISTORY_SQL),
    (rankings.neighborhood_price_history, rankings.NEIGHBORHOOD_PRICE_HISTORY_SQL),
    (rankings.top_management_by_date, rankings.TOP_MANAGEMENT_BY_DATE_SQL),
    (rankings.cheapest_neighborhoods_by_date, rankings.CHEAPEST_NEIGHBORHOODS_BY_DATE_SQL),
    (rankings.unit_counts, rankings.UNIT_COUNTS_SQL),
    (rankings.neighborhood_price_trend, rankings.NEIGHBORHOOD_PRICE_TREND_SQL),
    (rankings.management_rating_trend, rankings.MANAGEMENT_RATING_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_sql(spark, tables_small, tables_odd, job, sql):
    for folder in (tables_small, tables_odd):
        assert_same_rows(job(spark, folder), sql, folder)
