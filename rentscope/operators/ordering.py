"""Numbering rows 1..n in a sort order, per group, without one task per group.

``row_number()`` over a window puts every row of a group into one task, which
fails when one group (a saved search matching everything, or the whole table)
holds a large share of the rows. Here the rows are range-partitioned and
sorted by (group, order) across all tasks; each task numbers its own rows,
and a small table of per-task counts turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    name: str = "position",
    materialized: bool = False,
    kind: str = "int",
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group in ``order``, as type ``kind``.

    ``order`` must make the order total (end it with a unique column), so that
    positions do not depend on partitioning. The sorted rows are checkpointed
    once, so the counts and the numbering see the same partition layout even
    if a task is retried. The range sort samples its input in a job of its
    own, so an input that is costly to compute is checkpointed first; pass
    ``materialized=True`` when it is already cheap to read again.
    """
    group_cols = group_cols or []
    sort_cols = [F.col(g).asc_nulls_first() for g in group_cols] + order
    spark = df.sparkSession
    from rentscope.session import shared_dir

    shared_dir(spark)
    source = df if materialized else df.checkpoint(eager=True)
    sorted_rows = (
        source.orderBy(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    grp = [F.col(g) for g in group_cols]
    stats = sorted_rows.groupBy("_part", *grp).agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    join_keys = ["_part"] + group_cols
    renamed = offsets.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(join_keys)], "_first_mid", "_offset"
    )
    cond = None
    for i, k in enumerate(join_keys):
        c = F.col(k).eqNullSafe(F.col(f"_o{i}"))
        cond = c if cond is None else cond & c
    out = sorted_rows.join(renamed, on=cond)
    pos = (F.col("_mid") - F.col("_first_mid") + F.col("_offset") + 1).cast(kind)
    keep = [F.col(c) for c in df.columns]
    return out.select(*keep, pos.alias(name))



def previous_in_order(
    df: DataFrame,
    key_cols: list[str],
    order: list[str],
    value: Column,
    name: str = "_prev",
) -> DataFrame:
    """Add ``name`` = ``value`` of the row before each row of its key, in ``order``.

    The same result as ``lag(value)`` over a window partitioned by the key, but
    a key holding a large share of the rows is not put into one task: rows
    are range-partitioned by (key, order), so a hot key spans several tasks.
    Each task takes the previous row within its own slice; the first row of a
    slice takes the last row of the same key in the slice before, found in a
    small table with one row per (task, key). ``order`` must be unique within a key.
    """
    from rentscope.session import shared_dir

    shared_dir(df.sparkSession)
    keyed = (
        df.withColumn("_v", value)
        .repartitionByRange(*key_cols, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_keys = ["_part"] + key_cols
    w_local = Window.partitionBy(*slice_keys).orderBy(*order)
    local = keyed.withColumn("_local_prev", F.lag("_v").over(w_local)).withColumn(
        "_first", F.row_number().over(w_local) == 1
    )
    order_struct = F.struct(*[F.col(c) for c in order])
    ends = keyed.groupBy(*slice_keys).agg(F.max_by(F.col("_v"), order_struct).alias("_last_v"))
    w_slices = Window.partitionBy(*key_cols).orderBy("_part")
    carried = ends.withColumn("_carry", F.lag("_last_v").over(w_slices)).select(
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(slice_keys)], "_carry"
    )
    cond = None
    for i, c in enumerate(slice_keys):
        part = F.col(c).eqNullSafe(F.col(f"_c{i}"))
        cond = part if cond is None else cond & part
    joined = local.join(carried, cond, "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local_prev"))
    return joined.select(*[F.col(c) for c in df.columns], prev.alias(name))
