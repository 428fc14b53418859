"""Cleaning a raw snapshot into typed unit rows.

Rows are grouped by snapshot date, so every operator here works on one date
or on the whole history in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.dates import eight_digit_date_sql
from rentscope.functions.numbers import (
    canonical_number_sql,
    decimal_half_even_sql,
    decimal_half_up_sql,
    raw_literal,
    strip_edges_sql,
    whole_int_sql,
)
from rentscope.schema import UNIT_COLUMNS

# Cleaning rule of each typed column: the coercion and its arguments.
COLUMN_RULES: dict[str, tuple[str, tuple]] = {
    "built": ("integer", ()),
    "units": ("integer", ()),
    "stories": ("integer", ()),
    "num_ratings": ("integer", ()),
    "rating": ("decimal_half_up", (4, 2)),
    "unit_beds": ("decimal_half_up", (3, 1)),
    "unit_baths": ("decimal_half_up", (3, 1)),
    "unit_sqft": ("decimal_half_up", (10, 2)),
    "unit_price": ("decimal_half_even", (10, 2)),
    "unit_avail": ("date", ()),
}


def coerce_sql(column: str, x: str | None = None) -> str:
    """Spark SQL of the cleaning rule of ``column`` applied to the text expression ``x``."""
    x = f"`{column}`" if x is None else x
    rule = COLUMN_RULES.get(column)
    if rule is None:
        return f"CAST({x} AS STRING)"
    kind, args = rule
    if kind == "integer":
        return whole_int_sql(x)
    if kind == "decimal_half_up":
        return decimal_half_up_sql(x, *args)
    if kind == "decimal_half_even":
        return decimal_half_even_sql(x, *args)
    return eight_digit_date_sql(x)


def coerce(column: str, x: str | None = None) -> Column:
    """The cleaning rule of ``column`` applied to a raw text expression (default: that column)."""
    return F.expr(coerce_sql(column, x))


def dedupe_rows(raw: DataFrame, by_date: bool = True) -> DataFrame:
    """Drop rows repeating another row of the same date in all 21 unit columns.

    Repeats compare raw text with null equal to null; the row with the smallest
    ``row_seq`` is kept. Grouping aggregates map-side first, so a large set of
    copies collapses before the shuffle instead of landing in one task.
    """
    keys = (["snapshot_date"] if by_date else []) + UNIT_COLUMNS
    extra = [c for c in raw.columns if c not in keys and c != "row_seq"]
    aggs = [F.min("row_seq").alias("row_seq")]
    if extra:
        # Other columns (landed_at) follow the kept row.
        first = F.min_by(F.struct(*[F.col(c) for c in extra]), F.col("row_seq")).alias("_kept")
        aggs.append(first)
    out = raw.groupBy(*keys).agg(*aggs)
    if extra:
        out = out.select(*keys, "row_seq", *[F.col(f"_kept.{c}").alias(c) for c in extra])
    return out


def type_rows(rows: DataFrame) -> DataFrame:
    """Type every unit column by its rule; text columns pass through unchanged."""
    typed = [f"{coerce_sql(c)} AS `{c}`" for c in UNIT_COLUMNS]
    others = [f"`{c}`" for c in rows.columns if c not in UNIT_COLUMNS]
    return rows.selectExpr(*typed, *others)


def clean_rows(raw: DataFrame, by_date: bool = True) -> DataFrame:
    """Repeats dropped, then every column typed: one row per kept raw row."""
    return type_rows(dedupe_rows(raw, by_date=by_date))


def has_key(c_id: Column | None = None, c_unit: Column | None = None) -> Column:
    c_id = F.col("id") if c_id is None else c_id
    c_unit = F.col("unit_no") if c_unit is None else c_unit
    return c_id.isNotNull() & c_unit.isNotNull()


def loaded_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows that can enter the unit table: both key parts present."""
    return clean.where(has_key())


def null_key_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows set aside for lacking a key part, with the reason."""
    reason = F.when(F.col("id").isNull(), F.lit("null id")).otherwise(F.lit("null unit_no"))
    return clean.where(~has_key()).withColumn("reason", reason)


def canonical_value_sql(x: str) -> str:
    """Comparison form of a text value for the legacy change log.

    Trimmed text; a valid 8-digit ``yyyyMMdd`` becomes its ISO date; a plain
    decimal becomes its shortest text rounded half to even at 2 places.
    """
    t = strip_edges_sql(x)
    iso = (f"CASE WHEN {t} RLIKE {raw_literal('^[0-9]{8}$')} "
           f"THEN date_format(try_to_date({t}, 'yyyyMMdd'), 'yyyy-MM-dd') END")
    return f"coalesce({iso}, {canonical_number_sql(t)}, {t})"


def canonical_value(x: str) -> Column:
    return F.expr(canonical_value_sql(x))
