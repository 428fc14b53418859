"""Jobs that report on the whole stored history: unit versions, typical and expected rents,
losses in cleaning, and the news for each saved search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators import search
from rentscope.operators.clean import COLUMN_RULES, coerce_sql, dedupe_rows
from rentscope.operators.history import last_row_per_key, previous_dates
from rentscope.operators.rents import with_expected_rent
from rentscope.plans.cleaning_sql import _TYPED, CLEAN_CTE, UNIT_COLS
from rentscope.plans.changes import latest_units
from rentscope.plans.common import clean_history, clean_snapshot, newest_date, previous_date, run_date_or_newest
from rentscope.plans.dashboard import _RENT, _ROOMS
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import shared_dir
from rentscope.sources.tables import present_dates, raw_unit_rows, saved_searches


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("id").isNotNull() & F.col("unit_no").isNotNull())


def unit_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a listing stayed unchanged; the rows of any stored date can be read off them.

    The windows are per unit and hold at most one row per stored date.
    """
    daily = last_row_per_key(_keyed(clean_history(spark, tables_dir)), ["snapshot_date"])
    dates = previous_dates(present_dates(spark, tables_dir)).withColumnRenamed("run_date", "snapshot_date")
    following = dates.select(F.col("prev_date").alias("_last"), F.col("snapshot_date").alias("valid_to"))
    before = Window.partitionBy("id", "unit_no").orderBy("snapshot_date")
    values = F.struct(*UNIT_COLUMNS)
    same = F.lag("snapshot_date").over(before).eqNullSafe(F.col("prev_date")) & F.lag(values).over(before).eqNullSafe(values)
    runs = daily.join(dates, "snapshot_date").withColumn("_new", (~same).cast("int"))
    runs = runs.withColumn("_run", F.sum("_new").over(before))
    versions = runs.groupBy("id", "unit_no", "_run").agg(
        F.first(values).alias("_values"),
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("_until"),
    )
    return versions.join(following, F.col("_until") == F.col("_last"), "left").select(
        "_values.*", "valid_from", "valid_to"
    )


_SAME_VALUES = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in UNIT_COLUMNS)

UNIT_VERSIONS_SQL = f"""WITH {CLEAN_CTE},
daily AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) = 1
),
starts AS (
  SELECT a.* FROM daily a JOIN prev p ON p.run_date = a.snapshot_date
  LEFT JOIN daily b ON b.snapshot_date = p.prev_date AND {_SAME_VALUES}
  WHERE b.id IS NULL
),
ends AS (
  SELECT a.id, a.unit_no, p.run_date AS ended FROM daily a JOIN prev p ON p.prev_date = a.snapshot_date
  LEFT JOIN daily b ON b.snapshot_date = p.run_date AND {_SAME_VALUES}
  WHERE b.id IS NULL
)
SELECT {UNIT_COLS}, snapshot_date AS valid_from,
  (SELECT min(ended) FROM ends e WHERE e.id = s.id AND e.unit_no = s.unit_no AND e.ended > s.snapshot_date) AS valid_to
FROM starts s"""


def typical_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and quartiles of the rent by bedrooms, for each neighborhood and city on every stored date."""
    priced = _keyed(clean_history(spark, tables_dir)).where(F.col("unit_price").isNotNull())
    place = F.when(
        F.col("neighborhood").isNotNull(),
        F.array(
            F.struct(F.lit("neighborhood").alias("level"), "neighborhood"),
            F.struct(F.lit("city").alias("level"), F.lit(None).cast("string").alias("neighborhood")),
        ),
    ).otherwise(F.array(F.struct(F.lit("city").alias("level"), "neighborhood")))
    rows = priced.select("snapshot_date", "city", "state", "unit_beds", "unit_price", F.explode(place).alias("place"))
    points = F.percentile(F.col("unit_price").cast("double"), F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    return (
        rows.groupBy(
            F.col("snapshot_date").alias("ingested_at"), F.col("place.level").alias("level"), "city", "state",
            F.col("place.neighborhood").alias("neighborhood"), "unit_beds",
        )
        .agg(F.count("*").alias("unit_count"), points.alias("_p"))
        .select(
            "ingested_at", "level", "city", "state", "neighborhood", "unit_beds", "unit_count",
            F.col("_p")[0].alias("median_rent"), F.col("_p")[1].alias("low_rent"), F.col("_p")[2].alias("high_rent"),
        )
    )


TYPICAL_RENTS_SQL = f"""WITH {CLEAN_CTE},
placed AS (
  SELECT 'neighborhood' AS level, * FROM loaded WHERE neighborhood IS NOT NULL
  UNION ALL SELECT 'city' AS level, * REPLACE (NULL AS neighborhood) FROM loaded
)
SELECT snapshot_date AS ingested_at, level, city, state, neighborhood, unit_beds, count(*) AS unit_count,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.5) AS median_rent,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.25) AS low_rent,
  quantile_cont(CAST(unit_price AS DOUBLE), 0.75) AS high_rent
FROM placed WHERE unit_price IS NOT NULL
GROUP BY snapshot_date, level, city, state, neighborhood, unit_beds"""


def expected_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each currently listed unit should rent for, judged by all other units, and how far its rent is from that."""
    shared_dir(spark)
    listed = latest_units(spark, tables_dir)
    found = with_expected_rent(listed, clean_history(spark, tables_dir))
    gap = F.col("unit_price").cast("double") - F.col("expected_rent")
    return found.select(
        "row_seq", "id", "unit_no", "unit_price",
        F.col("expected_rent").cast("decimal(10,2)").alias("expected_rent"),
        gap.cast("decimal(11,2)").alias("gap"),
    )


def cleaning_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored date and column: values filled, values that cleaning turned to null, the commonest of those."""
    raw = dedupe_rows(raw_unit_rows(spark, tables_dir).drop("landed_at"))
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).isNotNull().alias("filled"),
            (F.expr(f"CASE WHEN {coerce_sql(c)} IS NULL THEN `{c}` END") if c in COLUMN_RULES else F.lit(None))
            .cast("string").alias("lost_text"),
        )
        for c in UNIT_COLUMNS
    ])
    texts = (
        raw.select("snapshot_date", F.explode(cells).alias("cell"))
        .groupBy("snapshot_date", "cell.column_name", "cell.lost_text")
        .agg(F.count("*").alias("n"), F.count_if("cell.filled").alias("filled"))
    )
    is_lost = F.col("lost_text").isNotNull()
    return texts.groupBy("snapshot_date", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum("filled").alias("filled"),
        F.coalesce(F.sum(F.when(is_lost, F.col("n"))), F.lit(0)).alias("lost"),
        F.min(F.when(is_lost, F.struct(-F.col("n"), "lost_text")))["lost_text"].alias("lost_text"),
    )


_CELLS = " UNION ALL ".join(
    f"SELECT snapshot_date, '{c}' AS column_name, {c} AS raw_text, "
    f"{c} IS NOT NULL AND ({_TYPED.get(c, c)}) IS NULL AS is_lost FROM dedup"
    for c in UNIT_COLUMNS
)

CLEANING_LOSSES_SQL = f"""WITH {CLEAN_CTE},
cells AS ({_CELLS}),
texts AS (
  SELECT snapshot_date, column_name, raw_text,
    row_number() OVER (PARTITION BY snapshot_date, column_name ORDER BY count(*) DESC, raw_text) AS place
  FROM cells WHERE is_lost GROUP BY snapshot_date, column_name, raw_text
)
SELECT c.snapshot_date, c.column_name, count(*) AS row_count, count(c.raw_text) AS filled,
  count(*) FILTER (c.is_lost) AS lost, any_value(t.raw_text) AS lost_text
FROM cells c LEFT JOIN texts t
  ON t.snapshot_date = c.snapshot_date AND t.column_name = c.column_name AND t.place = 1
GROUP BY c.snapshot_date, c.column_name"""


def saved_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each saved search, the matching units that are new or cheaper on the newest stored date.

    Units without news are dropped before any search is matched.
    """
    newest = run_date_or_newest(spark, tables_dir, newest_date(spark, tables_dir))
    earlier = previous_date(spark, tables_dir, newest)
    today = last_row_per_key(_keyed(clean_snapshot(spark, tables_dir, newest)))
    # Without an earlier date no row has this one, and every unit is new.
    before = last_row_per_key(_keyed(clean_snapshot(spark, tables_dir, earlier or newest)))
    before = before.where(F.lit(earlier is not None)).select(
        F.col("id").alias("_id"), F.col("unit_no").alias("_unit_no"), F.col("unit_price").alias("old_price")
    )
    reason = F.when(F.col("_id").isNull(), "new").when(F.col("unit_price") < F.col("old_price"), "cheaper")
    news = (
        today.join(before, (F.col("id") == F.col("_id")) & (F.col("unit_no") == F.col("_unit_no")), "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .drop("_id", "_unit_no")
    )
    return search.match_searches(news, saved_searches(spark, tables_dir)).select(
        "search_id", "id", "unit_no", "reason", "url", "name", "unit_price", "old_price"
    )


SAVED_SEARCH_ALERTS_SQL = f"""WITH {CLEAN_CTE},
daily AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) = 1
)
SELECT s.search_id, u.id, u.unit_no, CASE WHEN b.id IS NULL THEN 'new' ELSE 'cheaper' END AS reason,
  u.url, u.name, u.unit_price, b.unit_price AS old_price
FROM daily u JOIN prev p ON p.run_date = u.snapshot_date
LEFT JOIN daily b ON b.snapshot_date = p.prev_date AND b.id = u.id AND b.unit_no = u.unit_no
JOIN saved_searches s ON COALESCE({_ROOMS}, FALSE) AND {_RENT}
WHERE u.snapshot_date = (SELECT d FROM params) AND (b.id IS NULL OR u.unit_price < b.unit_price)"""
