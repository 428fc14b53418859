"""Jobs ranking management companies and neighborhoods, per date or for all dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import metrics
from rentscope.operators.clean import clean_rows, loaded_rows
from rentscope.plans.changes import labelled_date
from rentscope.plans.cleaning_sql import CLEAN_CTE, LABELLED_CTE
from rentscope.plans.common import (
    DateLike,
    clean_history,
    date_lit,
    loaded_snapshot,
    run_date_or_newest,
)
from rentscope.sources.tables import raw_unit_rows


def loaded_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows of every stored date, with ``snapshot_date``."""
    return loaded_rows(clean_history(spark, tables_dir))


def property_ratings(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Distinct property rating facts of one date that feed the management ranking."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    return metrics.property_ratings(loaded_snapshot(spark, tables_dir, d))


PROPERTY_RATINGS_SQL = f"""WITH {CLEAN_CTE}
SELECT DISTINCT name, management, rating, num_ratings FROM loaded
WHERE snapshot_date = (SELECT d FROM params) AND management IS NOT NULL AND num_ratings IS NOT NULL"""


def management_ratings(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Review-weighted average rating of every management company on one date."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    facts = metrics.property_ratings(loaded_snapshot(spark, tables_dir, d))
    return metrics.management_ratings(facts).withColumn("ingested_at", date_lit(d))


def _management_sql(where: str, by: str) -> str:
    group = f"{by}, " if by else ""
    return f"""WITH {CLEAN_CTE},
pr AS (
  SELECT DISTINCT {group}name, management, rating, num_ratings FROM loaded
  WHERE {where} AND management IS NOT NULL AND num_ratings IS NOT NULL
),
agg AS (
  SELECT {group}management,
    CAST(sum(CASE WHEN rating IS NOT NULL THEN CAST(rating * 100 AS DECIMAL(38,0)) * num_ratings END) AS HUGEINT) AS w,
    CAST(sum(num_ratings) AS HUGEINT) AS n
  FROM pr GROUP BY {group}management
),
rated AS (
  SELECT {group}management,
    CASE WHEN n <> 0 AND w IS NOT NULL THEN
      TRY_CAST(CAST(sign(w) * sign(n) * ((2 * abs(w) + abs(n)) // (2 * abs(n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(4,2))
    END AS avg_rating,
    TRY_CAST(n AS INTEGER) AS rating_count
  FROM agg
)"""


MANAGEMENT_RATINGS_SQL = _management_sql("snapshot_date = (SELECT d FROM params)", "") + """
SELECT management, avg_rating, rating_count, (SELECT d FROM params) AS ingested_at FROM rated"""


def neighborhood_price_per_sqft(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Average rent per square foot of every neighborhood on one date."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    return metrics.neighborhood_price_per_sqft(loaded_snapshot(spark, tables_dir, d)).withColumn(
        "ingested_at", date_lit(d)
    )


def _neighborhood_sql(where: str, by: str) -> str:
    group = f"{by}, " if by else ""
    return f"""WITH {CLEAN_CTE},
priced AS (
  SELECT {group}neighborhood,
    TRY_CAST(round(avg(unit_price / unit_sqft), 2) AS DECIMAL(12,2)) AS avg_price_per_sqft,
    CAST(count(*) AS INTEGER) AS unit_count
  FROM loaded
  WHERE {where} AND neighborhood IS NOT NULL AND unit_price IS NOT NULL AND unit_sqft > 0
  GROUP BY {group}neighborhood
)"""


NEIGHBORHOOD_PRICE_PER_SQFT_SQL = _neighborhood_sql("snapshot_date = (SELECT d FROM params)", "") + """
SELECT neighborhood, avg_price_per_sqft, unit_count, (SELECT d FROM params) AS ingested_at FROM priced"""


def top_management(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """The five best-rated management companies on one date."""
    return metrics.top_management(management_ratings(spark, tables_dir, run_date))


TOP_MANAGEMENT_SQL = MANAGEMENT_RATINGS_SQL.rsplit("SELECT management, avg_rating", 1)[0] + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, rating_count DESC NULLS LAST, management) AS INTEGER) AS rank,
  management, avg_rating, rating_count
FROM rated ORDER BY rank LIMIT 5"""


def cheapest_neighborhoods(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """The five neighborhoods with the lowest rent per square foot on one date."""
    return metrics.cheapest_neighborhoods(neighborhood_price_per_sqft(spark, tables_dir, run_date))


CHEAPEST_NEIGHBORHOODS_SQL = NEIGHBORHOOD_PRICE_PER_SQFT_SQL.rsplit("SELECT neighborhood, avg_price", 1)[0] + """
SELECT CAST(row_number() OVER (ORDER BY avg_price_per_sqft NULLS LAST, neighborhood) AS INTEGER) AS rank,
  neighborhood, avg_price_per_sqft, unit_count
FROM priced ORDER BY rank LIMIT 5"""


def management_ratings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management ratings of every stored date, one row per company and date."""
    facts = metrics.property_ratings(loaded_history(spark, tables_dir), by=["snapshot_date"])
    rated = metrics.management_ratings(facts, by=["snapshot_date"])
    return rated.select("management", "avg_rating", "rating_count", F.col("snapshot_date").alias("ingested_at"))


MANAGEMENT_RATINGS_HISTORY_SQL = _management_sql("TRUE", "snapshot_date") + """
SELECT management, avg_rating, rating_count, snapshot_date AS ingested_at FROM rated"""


def neighborhood_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood rent per square foot of every stored date."""
    priced = metrics.neighborhood_price_per_sqft(loaded_history(spark, tables_dir), by=["snapshot_date"])
    return priced.select("neighborhood", "avg_price_per_sqft", "unit_count", F.col("snapshot_date").alias("ingested_at"))


NEIGHBORHOOD_PRICE_HISTORY_SQL = _neighborhood_sql("TRUE", "snapshot_date") + """
SELECT neighborhood, avg_price_per_sqft, unit_count, snapshot_date AS ingested_at FROM priced"""


def top_management_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top five management companies of every stored date."""
    return metrics.top_management(management_ratings_history(spark, tables_dir), by=["ingested_at"])


TOP_MANAGEMENT_BY_DATE_SQL = _management_sql("TRUE", "snapshot_date") + """
SELECT * FROM (
  SELECT snapshot_date AS ingested_at,
    CAST(row_number() OVER (PARTITION BY snapshot_date
      ORDER BY avg_rating DESC NULLS LAST, rating_count DESC NULLS LAST, management) AS INTEGER) AS rank,
    management, avg_rating, rating_count
  FROM rated
) WHERE rank <= 5"""


def cheapest_neighborhoods_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cheapest neighborhoods per square foot of every stored date."""
    return metrics.cheapest_neighborhoods(neighborhood_price_history(spark, tables_dir), by=["ingested_at"])


CHEAPEST_NEIGHBORHOODS_BY_DATE_SQL = _neighborhood_sql("TRUE", "snapshot_date") + """
SELECT * FROM (
  SELECT snapshot_date AS ingested_at,
    CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY avg_price_per_sqft NULLS LAST, neighborhood) AS INTEGER) AS rank,
    neighborhood, avg_price_per_sqft, unit_count
  FROM priced
) WHERE rank <= 5"""


def unit_counts(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Stored, loaded, inserted and updated unit rows for one date.

    The date's own counts and the running table size are two one-row
    aggregates, stacked and summed, so no join is needed to put them side by side.
    """
    d = run_date_or_newest(spark, tables_dir, run_date)
    day = labelled_date(spark, tables_dir, d)
    day_counts = day.agg(
        F.count_if(F.col("id").isNotNull() & F.col("unit_no").isNotNull()).alias("loaded_rows"),
        F.count_if(F.col("change") == "new").alias("new_rows"),
        F.count_if(F.col("change") == "updated").alias("updated_rows"),
        F.lit(0).cast("bigint").alias("table_rows"),
    )
    upto = raw_unit_rows(spark, tables_dir).where(F.col("snapshot_date") <= date_lit(d)).drop("landed_at")
    table = loaded_rows(clean_rows(upto)).agg(
        F.lit(0).cast("bigint").alias("loaded_rows"),
        F.lit(0).cast("bigint").alias("new_rows"),
        F.lit(0).cast("bigint").alias("updated_rows"),
        F.count(F.lit(1)).alias("table_rows"),
    )
    both = day_counts.unionByName(table)
    return both.agg(
        date_lit(d).alias("snapshot_date"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("loaded_rows", "new_rows", "updated_rows", "table_rows")],
    )


UNIT_COUNTS_SQL = f"""WITH {LABELLED_CTE}
SELECT (SELECT d FROM params) AS snapshot_date,
  count(*) FILTER (WHERE snapshot_date = (SELECT d FROM params) AND id IS NOT NULL AND unit_no IS NOT NULL) AS loaded_rows,
  count(*) FILTER (WHERE snapshot_date = (SELECT d FROM params) AND change = 'new') AS new_rows,
  count(*) FILTER (WHERE snapshot_date = (SELECT d FROM params) AND change = 'updated') AS updated_rows,
  count(*) FILTER (WHERE snapshot_date <= (SELECT d FROM params) AND id IS NOT NULL AND unit_no IS NOT NULL) AS table_rows
FROM labelled"""



def neighborhood_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each neighborhood's rent per square foot from the previous stored date.

    Joins each date's neighborhood figures to those of the previous stored
    date (gaps allowed); neighborhoods missing on either date are left out.
    """
    from rentscope.operators.history import previous_dates

    history = neighborhood_price_history(spark, tables_dir)
    dates = previous_dates(history.select(F.col("ingested_at").alias("snapshot_date")).distinct())
    cur = history.join(dates.withColumnRenamed("run_date", "ingested_at"), "ingested_at")
    prev = history.select(
        F.col("ingested_at").alias("prev_date"), "neighborhood",
        F.col("avg_price_per_sqft").alias("prev_price_per_sqft"),
    )
    joined = cur.join(prev, ["prev_date", "neighborhood"])
    return joined.select(
        "neighborhood", F.col("ingested_at").alias("snapshot_date"), "prev_date",
        "prev_price_per_sqft", F.col("avg_price_per_sqft").alias("price_per_sqft"),
        (F.col("avg_price_per_sqft") - F.col("prev_price_per_sqft")).cast("decimal(13,2)").alias("change"),
    )


NEIGHBORHOOD_PRICE_TREND_SQL = _neighborhood_sql("TRUE", "snapshot_date") + """,
present AS (SELECT snapshot_date AS run_date,
  lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM (SELECT DISTINCT snapshot_date FROM priced))
SELECT c.neighborhood, c.snapshot_date, pr.prev_date, p.avg_price_per_sqft AS prev_price_per_sqft,
  c.avg_price_per_sqft AS price_per_sqft,
  CAST(c.avg_price_per_sqft - p.avg_price_per_sqft AS DECIMAL(13,2)) AS change
FROM priced c JOIN present pr ON pr.run_date = c.snapshot_date
JOIN priced p ON p.snapshot_date = pr.prev_date AND p.neighborhood = c.neighborhood"""


def management_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each management company's rating from the previous stored date.

    Companies rated on both a date and the stored date before it; a null
    rating on either side gives a null change.
    """
    from rentscope.operators.history import previous_dates

    history = management_ratings_history(spark, tables_dir)
    dates = previous_dates(history.select(F.col("ingested_at").alias("snapshot_date")).distinct())
    cur = history.join(dates.withColumnRenamed("run_date", "ingested_at"), "ingested_at")
    prev = history.select(
        F.col("ingested_at").alias("prev_date"), "management", F.col("avg_rating").alias("prev_rating"),
    )
    joined = cur.join(prev, ["prev_date", "management"])
    return joined.select(
        "management", F.col("ingested_at").alias("snapshot_date"), "prev_date", "prev_rating",
        F.col("avg_rating").alias("rating"),
        (F.col("avg_rating") - F.col("prev_rating")).cast("decimal(5,2)").alias("change"),
    )


MANAGEMENT_RATING_TREND_SQL = _management_sql("TRUE", "snapshot_date") + """,
present AS (SELECT snapshot_date AS run_date,
  lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM (SELECT DISTINCT snapshot_date FROM rated))
SELECT c.management, c.snapshot_date, pr.prev_date, p.avg_rating AS prev_rating, c.avg_rating AS rating,
  CAST(c.avg_rating - p.avg_rating AS DECIMAL(5,2)) AS change
FROM rated c JOIN present pr ON pr.run_date = c.snapshot_date
JOIN rated p ON p.snapshot_date = pr.prev_date AND p.management = c.management"""
