"""Change detection between consecutive stored snapshots.

A unit is keyed by ``(id, unit_no)``, compared as exact text with a null
``unit_no`` equal to another null. Each snapshot date is diffed against the
greatest stored date before it (gaps allowed). The history-wide operators
diff every date in one pass: rows are joined to the previous date's rows on
``(previous date, id, unit_no)``, so the shuffle spreads over dates and units
instead of piling a large property into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.schema import UNIT_COLUMNS

NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"


def previous_dates(dates: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """``run_date`` and ``prev_date``: the greatest stored date strictly before it.

    The input holds one row per stored date, so its size is bounded by the
    calendar, not by the data; a single ordered window over it is cheap.
    """
    w = Window.orderBy(date_col)
    return dates.select(
        F.col(date_col).alias("run_date"),
        F.lag(date_col).over(w).alias("prev_date"),
    )


def unit_key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the unit key, usable as an equi-join key."""
    return (left["id"].eqNullSafe(right["id"])) & (left["unit_no"].eqNullSafe(right["unit_no"]))


def last_row_per_key(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The row with the largest ``row_seq`` per unit key (and per ``extra_keys``).

    ``max_by`` is a partial aggregate: each task reduces its rows per key before
    the shuffle, so a key repeated many times costs one row per task.
    """
    keys = (extra_keys or []) + ["id", "unit_no"]
    payload = [c for c in rows.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("row_seq")).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


def rows_differ(left: str, right: str, columns: list[str] | None = None) -> Column:
    """True when any listed column differs between two aliased sides, null-safe."""
    columns = columns or UNIT_COLUMNS
    a = ", ".join(f"{left}.`{c}`" for c in columns)
    b = ", ".join(f"{right}.`{c}`" for c in columns)
    return F.expr(f"NOT (struct({a}) <=> struct({b}))")


def label_changes(today: DataFrame, previous_last: DataFrame | None) -> DataFrame:
    """Label each of one date's rows ``new``, ``updated`` or ``unchanged``.

    ``previous_last`` holds one row per key of the previous date (see
    :func:`last_row_per_key`), or is None when there is no previous date.
    """
    if previous_last is None:
        return today.withColumn("change", F.lit(NEW))
    t = today.alias("t")
    p = previous_last.select(*UNIT_COLUMNS).withColumn("_seen", F.lit(True)).alias("p")
    joined = t.join(p, unit_key_match(t, p), "left")
    change = (
        F.when(F.col("p._seen").isNull(), F.lit(NEW))
        .when(rows_differ("t", "p"), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select("t.*", change.alias("change"))


def label_history(clean: DataFrame, prev_map: DataFrame | None = None) -> DataFrame:
    """Label every cleaned row of every date against its date's previous date.

    Adds ``prev_date`` and ``change``. Rows of the first date are all new.
    ``prev_map`` (``run_date``, ``prev_date``) fixes the previous dates when
    ``clean`` holds only some of the stored dates; by default they come from
    the dates present in ``clean``.
    """
    dates = prev_map if prev_map is not None else previous_dates(clean.select("snapshot_date").distinct())
    with_prev = clean.join(dates.withColumnRenamed("run_date", "snapshot_date"), "snapshot_date")
    last = last_row_per_key(clean, ["snapshot_date"])
    p = last.select(
        F.col("snapshot_date").alias("_p_date"), *UNIT_COLUMNS
    ).withColumn("_seen", F.lit(True)).alias("p")
    t = with_prev.alias("t")
    cond = (F.col("t.prev_date") == F.col("p._p_date")) & unit_key_match(t, p)
    joined = t.join(p, cond, "left")
    change = (
        F.when(F.col("p._seen").isNull(), F.lit(NEW))
        .when(rows_differ("t", "p"), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select("t.*", change.alias("change"))


def change_counts(labelled: DataFrame) -> DataFrame:
    """Per date: rows, new, updated and unchanged counts."""
    return (
        labelled.groupBy("snapshot_date", "prev_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("change") == NEW).alias("new_count"),
            F.count_if(F.col("change") == UPDATED).alias("updated_count"),
        )
        .withColumn("unchanged_count", F.col("row_count") - F.col("new_count") - F.col("updated_count"))
    )


def price_changes(clean: DataFrame) -> DataFrame:
    """Every change of a unit's price between consecutive stored dates.

    Compares the last row per key on each date with the last row per key on
    the previous date; keys need both parts and must be present on both dates.
    """
    dates = previous_dates(clean.select("snapshot_date").distinct())
    keyed = clean.where(F.col("id").isNotNull() & F.col("unit_no").isNotNull())
    last = last_row_per_key(keyed.select("snapshot_date", "id", "unit_no", "unit_price", "row_seq"),
                            ["snapshot_date"])
    cur = last.join(dates.withColumnRenamed("run_date", "snapshot_date"), "snapshot_date").alias("c")
    prev = last.select(
        F.col("snapshot_date").alias("prev_date"), "id", "unit_no", F.col("unit_price").alias("old_price")
    ).alias("p")
    joined = cur.join(prev, ["prev_date", "id", "unit_no"], "inner")
    return joined.where(~F.col("old_price").eqNullSafe(F.col("unit_price"))).select(
        "id", "unit_no", "snapshot_date", "prev_date", "old_price",
        F.col("unit_price").alias("new_price"),
        (F.col("unit_price") - F.col("old_price")).cast("decimal(11,2)").alias("delta"),
    )


def upsert(batch_last: DataFrame, target: DataFrame, updated_at: Column) -> DataFrame:
    """Merge one row per key into a current-state table by exact key.

    Keys in the batch take all 21 columns from it, nulls included, stamped with
    ``updated_at``; keys only in the target keep their row; none are deleted.
    """
    b = batch_last.select(*UNIT_COLUMNS, updated_at.alias("updated_at")).withColumn("_in_batch", F.lit(True))
    t = target.select(*UNIT_COLUMNS, "updated_at")
    joined = b.alias("b").join(t.alias("t"), ["id", "unit_no"], "full_outer")
    cols = []
    for c in UNIT_COLUMNS + ["updated_at"]:
        if c in ("id", "unit_no"):
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*cols)


def _canon_struct(columns: list[str], canon_sql) -> str:
    """SQL of a struct holding the canonical text of each given column expression."""
    fields = ", ".join(f"'{name}', {canon_sql(f'CAST({expr} AS STRING)')}" for name, expr in columns)
    return f"named_struct({fields})"


def change_log(batch: DataFrame, target: DataFrame, canon_sql, order_keys: list[str] | None = None) -> DataFrame:
    """Label batch rows ``inserted`` or ``updated`` against a current-state table.

    Rows are taken in ``order_keys`` order per key (default ``row_seq``). A row
    is compared with the key's previous batch row (found without putting a
    hot key into one task, see :func:`previous_in_order`), else with the target row;
    a row that changes nothing is dropped. ``canon_sql`` maps the SQL of a
    text value to the SQL of its comparison form.
    """
    from rentscope.operators.ordering import previous_in_order

    order_keys = order_keys or ["row_seq"]
    row = F.struct(*[F.col(c) for c in UNIT_COLUMNS])
    b = previous_in_order(batch, ["id", "unit_no"], order_keys, row, "_prev")
    t = target.select(*UNIT_COLUMNS).withColumn("_in_target", F.lit(True))
    joined = b.alias("b").join(t.alias("t"), ["id", "unit_no"], "left")
    keys = ("id", "unit_no")
    cur = _canon_struct([(c, f"`{c}`" if c in keys else f"b.`{c}`") for c in UNIT_COLUMNS], canon_sql)
    prev = _canon_struct([(c, f"b._prev.`{c}`") for c in UNIT_COLUMNS], canon_sql)
    state = _canon_struct([(c, f"t.`{c}`") for c in UNIT_COLUMNS], canon_sql)
    action = F.expr(
        f"CASE WHEN b._prev IS NULL AND t._in_target IS NULL THEN 'inserted' "
        f"WHEN b._prev IS NOT NULL AND NOT ({cur} <=> {prev}) THEN 'updated' "
        f"WHEN b._prev IS NULL AND NOT ({cur} <=> {state}) THEN 'updated' END"
    )
    batch_cols = [F.col(c) if c in keys else F.col(f"b.{c}") for c in batch.columns]
    return joined.select(*batch_cols, action.alias("action")).where(F.col("action").isNotNull())
