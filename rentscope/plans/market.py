"""Jobs that show how the rental market moves: vacancies, rent index, time on the market,
similar homes, properties that came back under another id, and dates on which rents shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators import extract as X
from rentscope.operators.clean import loaded_rows
from rentscope.operators.history import last_row_per_key
from rentscope.operators.nearest import nearest
from rentscope.operators.rent_index import rent_index as index_of
from rentscope.operators.shifts import level_shifts
from rentscope.plans.changes import latest_units
from rentscope.plans.cleaning_sql import CLEAN_CTE
from rentscope.plans.common import clean_history
from rentscope.plans.pages import all_listing_pages
from rentscope.plans.rankings import NEIGHBORHOOD_PRICE_HISTORY_SQL, neighborhood_price_history
from rentscope.session import shared_dir
from rentscope.sources.tables import present_dates, raw_unit_rows

SIMILAR = 5
# Stored dates compared on each side of a shift in rents, and the least change in percent.
SHIFT_DATES = 5
SHIFT_PERCENT = 2
# Shares of homes still listed within this of a half count as a half.
ROUNDING = 1e-9


def vacancy_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of homes on offer in every neighborhood on every stored date.

    Each property counts once a date, with its building total of that date.
    """
    place = ["city", "state", "neighborhood"]
    rows = loaded_rows(clean_history(spark, tables_dir)).where("units > 0")
    properties = (
        rows.groupBy("snapshot_date", "id", "unit_no")
        .agg(F.max(F.struct("row_seq", *place, "units")).alias("last"))
        .groupBy("snapshot_date", "id")
        .agg(F.max("last").alias("last"), F.count("*").alias("listed"))
    )
    return (
        properties.groupBy("snapshot_date", *[F.col(f"last.{c}").alias(c) for c in place])
        .agg(F.count("*").alias("properties"), F.sum("last.units").alias("homes"), F.sum("listed").alias("listed"))
        .withColumn("vacancy_rate", F.col("listed").cast("double") / F.col("homes"))
    )


VACANCY_RATES_SQL = f"""WITH {CLEAN_CTE},
properties AS (
  SELECT snapshot_date, id, arg_max(struct_pack(city := city, state := state, neighborhood := neighborhood, units := units), row_seq) AS p,
    count(DISTINCT unit_no) AS listed
  FROM loaded WHERE units > 0 GROUP BY snapshot_date, id
)
SELECT snapshot_date, p.city AS city, p.state AS state, p.neighborhood AS neighborhood, count(*) AS properties,
  CAST(sum(p.units) AS BIGINT) AS homes, CAST(sum(listed) AS BIGINT) AS listed,
  CAST(sum(listed) AS DOUBLE) / sum(p.units) AS vacancy_rate
FROM properties GROUP BY ALL"""


def rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How rents moved from month to month in every city, each home compared only with itself."""
    last = last_row_per_key(loaded_rows(clean_history(spark, tables_dir)), ["snapshot_date"]).where("unit_price > 0")
    rents = last.select(
        "city", "state", "id", "unit_no", F.trunc("snapshot_date", "month").alias("month"), F.col("unit_price").alias("rent")
    )
    return index_of(rents, ["city", "state"], ["id", "unit_no"]).select(
        "city", "state", "month", "unit_count", "base_month", "rent_index"
    )


def stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of stored dates on which a home was listed, but for those that began before the first date.

    ``days`` reach to the first date without it, or to the newest date for homes
    still listed, which have ``ended`` false. The place and bedrooms are those of the
    first date. Windows are per home and hold a row for each stored date.
    """
    calendar = Window.orderBy("snapshot_date")
    dates = present_dates(spark, tables_dir).select(
        "snapshot_date", F.row_number().over(calendar).alias("place"), F.lead("snapshot_date").over(calendar).alias("next")
    )
    daily = last_row_per_key(
        loaded_rows(clean_history(spark, tables_dir)).select("snapshot_date", "id", "unit_no", "row_seq", "city", "state", "unit_beds"),
        ["snapshot_date"],
    )
    rank = F.row_number().over(Window.partitionBy("id", "unit_no").orderBy("place"))
    first = F.min(F.struct("snapshot_date", "place", "city", "state", "unit_beds")).alias("first")
    runs = (
        daily.join(F.broadcast(dates), "snapshot_date")
        .withColumn("run", F.col("place") - rank)
        .groupBy("id", "unit_no", "run")
        .agg(first, F.max(F.struct("snapshot_date", "next")).alias("last"))
        .where("first.place > 1")
    )
    until = F.coalesce("last.next", "last.snapshot_date")
    return runs.select(
        "first.city", "first.state", "first.unit_beds",
        F.date_diff(until, F.col("first.snapshot_date")).alias("days"), F.col("last.next").isNotNull().alias("ended"),
    )


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long homes stay listed, by place and bedrooms, with those still listed counted for as long as they were seen.

    The share still listed after so many days is a product over the days on
    which stays ended, each with the share of the stays then left that went on.
    """
    group = ["city", "state", "unit_beds"]
    by_day = stays(spark, tables_dir).groupBy(*group, "days").agg(
        F.count("*").alias("n"), F.count_if("ended").alias("gone")
    )
    later = Window.partitionBy(*group).orderBy(F.desc("days"))
    so_far = Window.partitionBy(*group).orderBy("days")
    left = by_day.withColumn("_on", 1 - F.col("gone") / F.sum("n").over(later)).withColumn(
        "listed", F.product("_on").over(so_far)
    )
    return left.groupBy(*group).agg(
        F.sum("n").alias("stays"), F.sum("gone").alias("ended"),
        F.min(F.when(F.col("listed") <= 0.5 + ROUNDING, F.col("days"))).alias("median_days"),
        F.coalesce(F.min(F.when(F.col("days") <= 30, F.col("listed"))), F.lit(1.0)).alias("listed_after_30"),
    )


TIME_ON_MARKET_SQL = f"""WITH {CLEAN_CTE},
calendar AS (
  SELECT snapshot_date, row_number() OVER w AS place, lead(snapshot_date) OVER w AS following FROM dates WINDOW w AS (ORDER BY snapshot_date)
),
daily AS (
  SELECT l.*, place, following FROM loaded l JOIN calendar USING (snapshot_date)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) = 1
),
starts AS (
  SELECT d.* FROM daily d ANTI JOIN daily e ON e.id = d.id AND e.unit_no = d.unit_no AND e.place = d.place - 1 WHERE d.place > 1
),
ends AS (
  SELECT d.* FROM daily d ANTI JOIN daily e ON e.id = d.id AND e.unit_no = d.unit_no AND e.place = d.place + 1
),
stays AS (
  SELECT s.city, s.state, s.unit_beds, e.following IS NOT NULL AS ended,
    date_diff('day', s.snapshot_date, COALESCE(e.following, e.snapshot_date)) AS days
  FROM starts s ASOF JOIN ends e ON s.id = e.id AND s.unit_no = e.unit_no AND s.place <= e.place
),
times AS (
  SELECT a.city, a.state, a.unit_beds, a.days, count(*) FILTER (b.days = a.days AND b.ended) AS gone, count(*) AS n
  FROM (SELECT DISTINCT city, state, unit_beds, days FROM stays) a JOIN stays b
    ON a.city IS NOT DISTINCT FROM b.city AND a.state IS NOT DISTINCT FROM b.state
    AND a.unit_beds IS NOT DISTINCT FROM b.unit_beds AND b.days >= a.days
  GROUP BY ALL
),
curve AS (
  SELECT *, product(1 - gone / n) OVER (PARTITION BY city, state, unit_beds ORDER BY days) AS listed FROM times
)
SELECT s.city, s.state, s.unit_beds, s.stays, s.ended, c.median_days, c.listed_after_30
FROM (SELECT city, state, unit_beds, count(*) AS stays, count(*) FILTER (ended) AS ended FROM stays GROUP BY ALL) s
JOIN (
  SELECT city, state, unit_beds, min(days) FILTER (listed <= 0.5 + 1e-9) AS median_days,
    COALESCE(min(listed) FILTER (days <= 30), 1.0) AS listed_after_30
  FROM curve GROUP BY ALL
) c ON s.city IS NOT DISTINCT FROM c.city AND s.state IS NOT DISTINCT FROM c.state AND s.unit_beds IS NOT DISTINCT FROM c.unit_beds"""


def similar_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed home the five homes of other properties nearest in rent and area.

    They are in the same city and have as many bedrooms. A dollar of monthly
    rent weighs as much as a square foot.
    """
    group = ["city", "state", "unit_beds"]
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*group, "unit_price", "unit_sqft"])
    homes = last_row_per_key(latest_units(spark, tables_dir)).where(known).select(
        "id", "unit_no", *group, "unit_price", "unit_sqft"
    )
    near = nearest(homes, group, ("unit_price", "unit_sqft"), "id", ["id", "unit_no"], SIMILAR)
    return near.select("id", "unit_no", F.posexplode("near").alias("place", "other")).select(
        "id", "unit_no", (F.col("place") + 1).alias("position"), F.col("other.id").alias("similar_id"),
        F.col("other.unit_no").alias("similar_unit_no"), F.col("other.distance").cast("decimal(12,2)").alias("distance"),
    )


SIMILAR_UNITS_SQL = f"""WITH {CLEAN_CTE},
homes AS (
  SELECT * FROM (
    SELECT * FROM loaded WHERE snapshot_date = (SELECT d FROM params)
    QUALIFY row_number() OVER (PARTITION BY id, unit_no ORDER BY row_seq DESC) = 1
  ) WHERE city IS NOT NULL AND state IS NOT NULL AND unit_beds IS NOT NULL AND unit_price IS NOT NULL AND unit_sqft IS NOT NULL
),
pairs AS (
  SELECT a.id, a.unit_no, b.id AS similar_id, b.unit_no AS similar_unit_no,
    CAST(abs(a.unit_price - b.unit_price) + abs(a.unit_sqft - b.unit_sqft) AS DECIMAL(12,2)) AS distance
  FROM homes a JOIN homes b ON a.city = b.city AND a.state = b.state AND a.unit_beds = b.unit_beds AND a.id <> b.id
)
SELECT id, unit_no, CAST(row_number() OVER w AS INTEGER) AS position, similar_id, similar_unit_no, distance
FROM pairs WINDOW w AS (PARTITION BY id, unit_no ORDER BY distance, similar_id, similar_unit_no) QUALIFY position <= 5"""


def _plain(text: str) -> Column:
    """Text in lower case with one space for white space of any kind and length."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def listed_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id``, ``unit_no``, address and date of every stored row, and of every row that fetched pages give."""
    columns = ["id", "unit_no", "address", "city", "state", "zip"]
    stored = raw_unit_rows(spark, tables_dir).select(*columns, F.col("snapshot_date").alias("date"))
    fetched = X.latest_fetch_per_url(
        all_listing_pages(spark, tables_dir).checkpoint(), F.struct("fetch_date", "url"), ["fetched_us", "fetch_id"]
    ).where("reason IS NULL")
    units = X.unit_rows(X.plan_rows(fetched), F.col("fetch_date"))
    return stored.unionByName(units.select(*columns, F.col("fetch_date").alias("date")))


def replaced_properties(homes: DataFrame) -> DataFrame:
    """Ids that took over the address of one that was gone before, each with the latest such id.

    All ids of an address are put in order of time, so each finds the last one
    gone before it began without being compared with the others.
    """
    address = F.concat_ws("\n", *[_plain(c) for c in ("address", "city", "state", "zip")])
    whole = " AND ".join(f"{c} IS NOT NULL" for c in ("id", "date", "address", "city", "state", "zip"))
    spans = homes.where("id IS NOT NULL").groupBy("id").agg(F.min("date").alias("first_seen"), F.max("date").alias("last_seen"))
    places = homes.where(whole).select("id", address.alias("place")).distinct().join(spans, "id")
    gone = places.groupBy("place", F.col("last_seen").alias("at")).agg(F.min("id").alias("old_id")).withColumn("_asks", F.lit(1))
    begun = places.select("place", F.col("first_seen").alias("at"), F.col("id").alias("new_id")).withColumn("_asks", F.lit(0))
    before = Window.partitionBy("place").orderBy("at", "_asks").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("old_id").isNotNull(), F.struct(F.col("at").alias("last_seen"), "old_id")), True).over(before)
    return (
        gone.unionByName(begun, allowMissingColumns=True).withColumn("old", latest)
        .where("new_id IS NOT NULL AND old IS NOT NULL")
        .groupBy("new_id", F.col("at").alias("first_seen"))
        .agg(F.min(F.struct((-F.unix_date("old.last_seen")).alias("_order"), "old.old_id", "old.last_seen")).alias("old"))
        .select("new_id", "old.old_id", "old.last_seen", "first_seen")
    )


def relisted_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties that came back under another id, with the homes that both ids listed."""
    shared_dir(spark)
    homes = listed_homes(spark, tables_dir).distinct().checkpoint()
    found = replaced_properties(homes)
    units = homes.where("unit_no IS NOT NULL").select("id", "unit_no").distinct()
    new = units.select(F.col("id").alias("new_id"), "unit_no")
    old = units.select(F.col("id").alias("old_id"), "unit_no")
    shared = found.join(new, "new_id").join(old, ["old_id", "unit_no"]).groupBy("new_id").agg(F.count("*").alias("shared"))
    return found.join(shared, "new_id", "left").select(
        "new_id", "old_id", "last_seen", "first_seen", F.coalesce("shared", F.lit(0)).cast("long").alias("shared_units")
    )


def rent_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a neighborhood's rents per square foot moved to another level and stayed there.

    The day-to-day change says little, as single listings move it. Here every one
    of the stored dates before a shift was cheaper, or dearer, than all those after it.
    """
    history = neighborhood_price_history(spark, tables_dir).withColumnRenamed("ingested_at", "shifted_at")
    return level_shifts(history, ["neighborhood"], "shifted_at", "avg_price_per_sqft", SHIFT_DATES, SHIFT_PERCENT)


RENT_SHIFTS_SQL = f"""WITH numbered AS (
  SELECT neighborhood, ingested_at, avg_price_per_sqft AS price,
    row_number() OVER (PARTITION BY neighborhood ORDER BY ingested_at) AS n
  FROM ({NEIGHBORHOOD_PRICE_HISTORY_SQL}) WHERE avg_price_per_sqft IS NOT NULL),
sides AS (
  SELECT a.neighborhood, a.ingested_at, a.n,
    list(b.price) FILTER (b.n < a.n) AS before, list(b.price) FILTER (b.n >= a.n) AS after
  FROM numbered a JOIN numbered b
    ON a.neighborhood = b.neighborhood AND b.n BETWEEN a.n - {SHIFT_DATES} AND a.n + {SHIFT_DATES - 1}
  GROUP BY ALL HAVING count(*) = {2 * SHIFT_DATES}),
shifts AS (
  SELECT neighborhood, ingested_at, n, list_sum(before) AS b, list_sum(after) AS a, abs(a - b) AS size FROM sides
  WHERE (list_max(before) < list_min(after) OR list_min(before) > list_max(after))
    AND 100 * abs(list_sum(after) - list_sum(before)) >= {SHIFT_PERCENT} * list_sum(before))
SELECT neighborhood, ingested_at AS shifted_at, CAST(b AS DOUBLE) / {SHIFT_DATES} AS level_before,
  CAST(a AS DOUBLE) / {SHIFT_DATES} AS level_after
FROM shifts s WHERE NOT EXISTS (
  FROM shifts o WHERE o.neighborhood = s.neighborhood AND o.n <> s.n AND abs(o.n - s.n) < {SHIFT_DATES}
    AND (o.size > s.size OR o.size = s.size AND o.n < s.n))"""
