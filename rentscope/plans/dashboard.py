"""Jobs behind the dashboard: the newest date's units, saved searches, sorting,
display text and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import search
from rentscope.operators.ordering import numbered
from rentscope.plans.changes import latest_units
from rentscope.plans.cleaning_sql import CLEAN_CTE
from rentscope.sources.tables import saved_searches

_LATEST_CTE = f"""{CLEAN_CTE},
latest AS (SELECT * FROM loaded WHERE snapshot_date = (SELECT d FROM params))"""

_ROOMS = """(CASE s.beds WHEN 'X' THEN TRUE WHEN '5+' THEN u.unit_beds >= 5
       ELSE floor(u.unit_beds) = TRY_CAST(s.beds AS INTEGER) END)
  AND (CASE s.baths WHEN 'X' THEN TRUE WHEN '3+' THEN u.unit_baths >= 3
       ELSE floor(u.unit_baths) = TRY_CAST(s.baths AS INTEGER) END)"""

_RENT = """(u.unit_price IS NULL OR (
    (s.rent_min IS NULL OR u.unit_price >= s.rent_min) AND
    ((CASE WHEN s.rent_min IS NOT NULL AND s.rent_max IS NOT NULL AND s.rent_min > s.rent_max
           THEN s.rent_min ELSE s.rent_max END) IS NULL OR
     u.unit_price <= (CASE WHEN s.rent_min IS NOT NULL AND s.rent_max IS NOT NULL AND s.rent_min > s.rent_max
           THEN s.rent_min ELSE s.rent_max END))))"""


def filter_beds_baths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved search paired with the latest units matching its room choices."""
    pairs = search.match_rooms(latest_units(spark, tables_dir), saved_searches(spark, tables_dir))
    return pairs.select("search_id", "row_seq", "id", "unit_no")


FILTER_BEDS_BATHS_SQL = f"""WITH {_LATEST_CTE}
SELECT s.search_id, u.row_seq, u.id, u.unit_no FROM latest u, saved_searches s
WHERE COALESCE({_ROOMS}, FALSE)"""


def filter_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved search paired with the latest units matching its rooms and rent bounds."""
    pairs = search.match_searches(latest_units(spark, tables_dir), saved_searches(spark, tables_dir))
    return pairs.select("search_id", "row_seq", "id", "unit_no", "unit_price")


FILTER_RENT_SQL = f"""WITH {_LATEST_CTE}
SELECT s.search_id, u.row_seq, u.id, u.unit_no, u.unit_price FROM latest u, saved_searches s
WHERE COALESCE({_ROOMS}, FALSE) AND {_RENT}"""


def sort_units(
    spark: SparkSession, tables_dir: str, column: str = "unit_price", descending: bool = False
) -> DataFrame:
    """The latest units in the order of one listing column, numbered from 1."""
    latest = latest_units(spark, tables_dir).select("row_seq", "id", "unit_no", *search.LISTING_COLUMNS)
    ordered = numbered(latest, search.sort_order(column, descending))
    return ordered.select("position", "row_seq", "id", "unit_no")


SORT_UNITS_SQL = f"""WITH {_LATEST_CTE}
SELECT CAST(row_number() OVER (ORDER BY unit_price ASC NULLS LAST, id, unit_no, row_seq) AS INTEGER) AS position,
  row_seq, id, unit_no FROM latest"""


def display_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest units as dashboard listing columns with availability as display text."""
    return search.display_rows(latest_units(spark, tables_dir))


DISPLAY_PROJECTION_SQL = f"""WITH {_LATEST_CTE}
SELECT row_seq, url, name, address, built, units, stories, unit_no, unit_beds, unit_baths, unit_price, unit_sqft,
  COALESCE(strftime(unit_avail, '%Y/%m/%d'), '') AS avail_text FROM latest"""


def saved_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved search run on the latest units: rooms and rent, then its own sort."""
    return search.search_results(latest_units(spark, tables_dir), saved_searches(spark, tables_dir))


_SORT_KEY = """CASE s.sort_column
    WHEN 'name' THEN u.name_rank WHEN 'address' THEN u.address_rank WHEN 'unit_no' THEN u.unit_no_rank
    WHEN 'built' THEN u.built WHEN 'units' THEN u.units WHEN 'stories' THEN u.stories
    WHEN 'unit_beds' THEN u.unit_beds WHEN 'unit_baths' THEN u.unit_baths WHEN 'unit_price' THEN u.unit_price
    WHEN 'unit_sqft' THEN u.unit_sqft WHEN 'unit_avail' THEN date_diff('day', DATE '1970-01-01', u.unit_avail)
  END"""

SAVED_SEARCH_RESULTS_SQL = f"""WITH {_LATEST_CTE},
ranked AS (
  SELECT *,
    CASE WHEN name IS NOT NULL THEN dense_rank() OVER (ORDER BY name COLLATE en) END AS name_rank,
    CASE WHEN address IS NOT NULL THEN dense_rank() OVER (ORDER BY address COLLATE en) END AS address_rank,
    CASE WHEN unit_no IS NOT NULL THEN dense_rank() OVER (ORDER BY unit_no COLLATE en) END AS unit_no_rank
  FROM latest
),
kept AS (
  SELECT s.search_id, s.sort_desc, u.row_seq, u.id, u.unit_no, CAST({_SORT_KEY} AS DECIMAL(18,2)) AS k
  FROM ranked u, saved_searches s
  WHERE COALESCE({_ROOMS}, FALSE) AND {_RENT}
)
SELECT search_id,
  CAST(row_number() OVER (PARTITION BY search_id ORDER BY
    CASE WHEN NOT sort_desc THEN k END ASC NULLS LAST,
    CASE WHEN sort_desc THEN k END DESC NULLS LAST,
    id, unit_no, row_seq) AS INTEGER) AS position,
  row_seq, id, unit_no
FROM kept"""


def saved_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many latest units each saved search shows, zero included."""
    searches = saved_searches(spark, tables_dir)
    pairs = search.match_searches(latest_units(spark, tables_dir), searches)
    counts = pairs.groupBy("search_id").agg(F.count(F.lit(1)).alias("matched"))
    return searches.select("search_id").join(counts, "search_id", "left").select(
        "search_id", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched")
    )


SAVED_SEARCH_COUNTS_SQL = f"""WITH {_LATEST_CTE}
SELECT s.search_id, count(u.row_seq) AS matched
FROM saved_searches s LEFT JOIN latest u ON COALESCE({_ROOMS}, FALSE) AND {_RENT}
GROUP BY s.search_id"""


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest units as JSON records for a web view."""
    return search.json_records(latest_units(spark, tables_dir))
