"""Management and neighborhood rankings over loaded unit rows.

All aggregates are plain ``groupBy`` aggregations: Spark combines partial
sums inside each task before the shuffle, so a company or neighborhood that
owns a large share of the rows still ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def property_ratings(loaded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct ``(name, management, rating, num_ratings)`` facts feeding the ranking.

    Distinct by name, not by id: two properties with one name and equal facts count once.
    """
    by = by or []
    return (
        loaded.where(F.col("management").isNotNull() & F.col("num_ratings").isNotNull())
        .select(*by, "name", "management", "rating", "num_ratings")
        .distinct()
    )


def half_up_ratio(numerator: str, denominator: str) -> Column:
    """Whole-number ratio of two integer columns, rounded half away from zero.

    Computed as ``(2|n| + |d|) div 2|d|`` with the sign restored, so the
    rounding is exact at any magnitude; a zero denominator gives null.
    """
    n, d = f"CAST({numerator} AS DECIMAL(38,0))", f"CAST({denominator} AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) div (2 * abs({d}))) END"
    )


def management_ratings(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Review-weighted average rating per management company.

    ``rating_count`` sums every row's review count, rated or not;
    ``avg_rating`` sums ``rating * num_ratings`` over rated rows and divides by
    ``rating_count``, rounded half away from zero to 2 places. It is null when
    ``rating_count`` is 0 or no row has a rating.
    """
    by = by or []
    # rating has 2 places, so rating * 100 is a whole number.
    weighted_cents = F.sum(
        F.when(F.col("rating").isNotNull(), (F.col("rating") * 100).cast("decimal(38,0)") * F.col("num_ratings"))
    )
    agg = ratings.groupBy(*by, "management").agg(
        weighted_cents.alias("_w"),
        F.sum("num_ratings").alias("_n"),
    )
    cents = half_up_ratio("_w", "_n")
    avg = F.when((F.col("_n") != 0) & F.col("_w").isNotNull(), (cents / 100).try_cast("decimal(4,2)"))
    return agg.select(
        *by, "management", avg.alias("avg_rating"), F.col("_n").try_cast("int").alias("rating_count")
    )


def neighborhood_price_per_sqft(loaded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean of ``unit_price / unit_sqft`` per neighborhood, rounded to 2 places, and rows used."""
    by = by or []
    used = loaded.where(
        F.col("neighborhood").isNotNull() & F.col("unit_price").isNotNull() & (F.col("unit_sqft") > 0)
    )
    return used.groupBy(*by, "neighborhood").agg(
        F.round(F.avg(F.col("unit_price") / F.col("unit_sqft")), 2).try_cast("decimal(12,2)").alias("avg_price_per_sqft"),
        F.count(F.lit(1)).cast("int").alias("unit_count"),
    )


def top_management(ratings: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """The ``k`` best-rated companies: rating desc (nulls last), reviews desc, name."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("rating_count").desc_nulls_last(), F.col("management").asc()]
    return _top(ratings, order, k, by, ["management", "avg_rating", "rating_count"])


def cheapest_neighborhoods(prices: DataFrame, k: int = 5, by: list[str] | None = None) -> DataFrame:
    """The ``k`` neighborhoods with the lowest rent per square foot; ties by name."""
    order = [F.col("avg_price_per_sqft").asc_nulls_last(), F.col("neighborhood").asc()]
    return _top(prices, order, k, by, ["neighborhood", "avg_price_per_sqft", "unit_count"])


def _top(groups: DataFrame, order: list[Column], k: int, by: list[str] | None, cols: list[str]) -> DataFrame:
    """Top ``k`` rows with ``rank``; per ``by`` group when given.

    The input is already one row per company or neighborhood, so each window
    partition holds one date's groups, not its unit rows.
    """
    if not by:
        top = groups.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = groups.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", *cols)
