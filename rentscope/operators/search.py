"""Dashboard filters, sorts and projections over the latest units.

Saved searches are matched to units with an equi-join instead of testing
every search against every unit: each unit is expanded into the few room
choices it satisfies (``X``, its exact count, an at-least bucket), and joined
to the searches on ``(beds, baths)``. Rent bounds are then checked on the
matched pairs only.

Where the rows of each search are numbered in its own sort, the pairs are not
sorted: see :func:`search_results`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.ordering import numbered
from rentscope.schema import DATE_SORT_COLUMNS, LISTING_COLUMNS, TEXT_SORT_COLUMNS, UNIT_COLUMNS
from rentscope.session import shared_dir

ANY = "X"
# At-least choices of the dashboard: label and bound, for bedrooms and bathrooms.
BED_AT_LEAST = ("5+", 5)
BATH_AT_LEAST = ("3+", 3)
# Sorted units that are compared with a saved search at a time.
BLOCK = 4096
# Stands for a missing room count, and for the least count of a search for any.
NO_COUNT = -(1 << 31)


def room_choices(value: Column, at_least: tuple[str, int]) -> Column:
    """Every dashboard choice a room count satisfies.

    ``X`` always; the whole part as text (1.5 baths satisfies ``1``); the
    at-least label when the count reaches its bound. A null count satisfies
    only ``X``.
    """
    whole = F.floor(value).cast("bigint").cast("string")
    label, bound = at_least
    return F.filter(
        F.array(F.lit(ANY), whole, F.when(value >= bound, F.lit(label))),
        lambda x: x.isNotNull(),
    )


def by_room_choice(units: DataFrame) -> DataFrame:
    """A row of each unit for every choice of ``_bed`` and ``_bath`` that it satisfies."""
    return (
        units.withColumn("_bed", F.explode(room_choices(F.col("unit_beds"), BED_AT_LEAST)))
        .withColumn("_bath", F.explode(room_choices(F.col("unit_baths"), BATH_AT_LEAST)))
    )


def match_rooms(units: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of a saved search and a unit passing its bedroom and bathroom choices."""
    s = searches.select(
        "search_id", F.col("beds").alias("_bed"), F.col("baths").alias("_bath"),
        "rent_min", "rent_max", "sort_column", "sort_desc",
    )
    return by_room_choice(units).join(s, ["_bed", "_bath"]).drop("_bed", "_bath")


def highest_rent(lo: Column, hi: Column) -> Column:
    """The upper rent bound; crossed bounds raise it to the lower one."""
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo > hi), lo).otherwise(hi)


def rent_passes(price: Column, lo: Column, hi: Column) -> Column:
    """Inclusive optional bounds; crossed bounds raise ``hi`` to ``lo``; unpriced rows pass."""
    hi_eff = highest_rent(lo, hi)
    return price.isNull() | (
        (lo.isNull() | (price >= lo)) & (hi_eff.isNull() | (price <= hi_eff))
    )


def match_searches(units: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of a saved search and a unit passing its rooms and rent bounds."""
    pairs = match_rooms(units, searches)
    return pairs.where(rent_passes(F.col("unit_price"), F.col("rent_min"), F.col("rent_max")))


def text_sort_key(c: Column) -> Column:
    """Unicode root collation order for listing text."""
    return F.collate(c, "UNICODE")


def sort_order(column: str, descending: bool) -> list[Column]:
    """Order for one listing column, nulls last either way, ties by id, unit_no, row_seq."""
    if column not in LISTING_COLUMNS:
        raise ValueError(f"unknown listing column {column!r}")
    key = text_sort_key(F.col(column)) if column in TEXT_SORT_COLUMNS else F.col(column)
    first = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return [first, F.col("id").asc(), F.col("unit_no").asc(), F.col("row_seq").asc()]


def sort_values() -> list[Column]:
    """The value of the column named by ``sort_column``: as text, as a number or as a date."""
    numbers = set(LISTING_COLUMNS) - TEXT_SORT_COLUMNS - DATE_SORT_COLUMNS
    return [
        _pick(TEXT_SORT_COLUMNS, lambda c: F.col(c)).alias("_text"),
        _pick(numbers, lambda c: F.col(c).cast("decimal(12,2)")).alias("_number"),
        _pick(DATE_SORT_COLUMNS, lambda c: F.col(c)).alias("_date"),
    ]


def per_search_order() -> list[Column]:
    """Order of rows by the sort column and direction that each of them names.

    Of the :func:`sort_values` all but one are null; split by direction, one
    sort serves all sort orders at once.
    """
    desc = F.col("sort_desc")
    keys: list[Column] = []
    for key in (text_sort_key(F.col("_text")), F.col("_number"), F.col("_date")):
        keys.append(F.when(~desc, key).asc_nulls_last())
        keys.append(F.when(desc, key).desc_nulls_last())
    return keys + [F.col("id").asc(), F.col("unit_no").asc(), F.col("row_seq").asc()]


def _pick(columns: set[str], expr) -> Column:
    out = None
    for c in sorted(columns):
        branch = F.when(F.col("sort_column") == c, expr(c))
        out = branch if out is None else out.when(F.col("sort_column") == c, expr(c))
    return out


def room_count(value: Column) -> Column:
    """The whole part of a room count, ``NO_COUNT`` for a missing one."""
    return F.coalesce(F.floor(value).cast("int"), F.lit(NO_COUNT))


def room_range(choice: Column, at_least: tuple[str, int]) -> tuple[Column, Column]:
    """The least and the greatest :func:`room_count` that satisfy a dashboard choice."""
    label, bound = at_least
    whole = F.when(choice.try_cast("int").cast("string") == choice, choice.try_cast("int"))
    low = F.when(choice == ANY, F.lit(NO_COUNT)).when(choice == label, F.lit(bound)).otherwise(whole)
    return low, F.when(choice.isin(ANY, label), F.lit((1 << 31) - 1)).otherwise(whole)


def search_results(units: DataFrame, searches: DataFrame) -> DataFrame:
    """The units matching each saved search, with their ``position`` in its own sort.

    Searches share few sort orders, so the units are sorted once for each order
    and cut into blocks. A search's position of a unit is the number of its
    matches in the blocks before, plus those before the unit in its block. So
    matches are counted and then written; they are never shuffled or stored,
    however many units a search matches.
    """
    sort = ["sort_column", "sort_desc"]
    beds, baths = room_range(F.col("beds"), BED_AT_LEAST), room_range(F.col("baths"), BATH_AT_LEAST)
    known = F.col("sort_column").isin(LISTING_COLUMNS) & F.col("sort_desc").isNotNull()
    wanted = searches.select(
        "search_id", beds[0].alias("_beds_from"), beds[1].alias("_beds_to"),
        baths[0].alias("_baths_from"), baths[1].alias("_baths_to"),
        F.coalesce(F.ceil(F.col("rent_min") * 100).cast("long"), F.lit(-(1 << 62))).alias("_cents_from"),
        F.coalesce(F.floor(highest_rent(F.col("rent_min"), F.col("rent_max")) * 100).cast("long"), F.lit(1 << 62)).alias("_cents_to"),
        F.when(known, F.col("sort_column")).otherwise("").alias("sort_column"),
        (known & F.col("sort_desc")).alias("sort_desc"),
    )
    shared_dir(units.sparkSession)
    units = units.select("id", "row_seq", *LISTING_COLUMNS).checkpoint()
    facts = [
        room_count(F.col("unit_beds")).alias("beds"), room_count(F.col("unit_baths")).alias("baths"),
        (F.col("unit_price") * 100).cast("long").alias("cents"),
    ]
    by_sort = units.crossJoin(F.broadcast(wanted.select(*sort).distinct())).select(
        *sort, *sort_values(), "id", "unit_no", "row_seq", *facts
    )
    ordered = numbered(by_sort, per_search_order(), sort, materialized=True)
    block = F.floor((F.col("position") - 1) / BLOCK).cast("int").alias("_block")
    row = F.struct("position", "row_seq", "id", "unit_no", "beds", "baths", "cents")
    blocks = ordered.groupBy(*sort, block).agg(F.sort_array(F.collect_list(row)).alias("_units"))
    matches = F.filter("_units", lambda u: (
        u["beds"].between(F.col("_beds_from"), F.col("_beds_to"))
        & u["baths"].between(F.col("_baths_from"), F.col("_baths_to"))
        & (u["cents"].isNull() | u["cents"].between(F.col("_cents_from"), F.col("_cents_to")))
    ))
    last_block = max(units.count() - 1, 0) // BLOCK
    parts = wanted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(last_block))))
    # Little data gives much work here, so the number of tasks is fixed instead of following the data's size.
    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = parts.repartition(tasks, *sort, "_block").join(blocks, [*sort, "_block"]).select(*parts.columns, F.size(matches).alias("_n"))
    before = Window.partitionBy("search_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where("_n > 0")
    # No list is empty here; the outer form keeps Spark from testing that by matching once more.
    found = placed.repartition(tasks, *sort, "_block").join(blocks, [*sort, "_block"]).select(
        "search_id", "_before", F.posexplode_outer(matches).alias("_at", "_unit")
    )
    return found.select(
        "search_id", (F.col("_before") + F.col("_at") + 1).cast("int").alias("position"),
        "_unit.row_seq", "_unit.id", "_unit.unit_no",
    )


def display_rows(latest: DataFrame) -> DataFrame:
    """The dashboard's listing columns, with availability as ``yyyy/MM/dd`` or ``''``."""
    return latest.select(
        "row_seq", "url", "name", "address", "built", "units", "stories", "unit_no",
        "unit_beds", "unit_baths", "unit_price", "unit_sqft",
        F.coalesce(F.date_format("unit_avail", "yyyy/MM/dd"), F.lit("")).alias("avail_text"),
    )


def json_records(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as a JSON object: nulls kept, decimals as text at their scale, dates ISO."""
    columns = columns or UNIT_COLUMNS + ["row_seq", "ingested_at"]
    fields = []
    for c in columns:
        dtype = rows.schema[c].dataType.typeName()
        if dtype == "decimal":
            fields.append(F.col(c).cast("string").alias(c))
        elif dtype == "date":
            fields.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            fields.append(F.col(c))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select("row_seq", doc.alias("json"))
