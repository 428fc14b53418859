"""Dates on which a series moved to another level and stayed there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_shifts(series: DataFrame, group: list[str], at: str, value: str, span: int, least_percent: int) -> DataFrame:
    """``group``, ``at``, and the mean ``level_before`` and ``level_after`` of every lasting shift.

    A series shifts at a row if all of the ``span`` values before it lie below, or
    all above, the ``span`` values from it on, and the two means are at least
    ``least_percent`` apart. Of shifts less than ``span`` rows apart the largest
    stays, the earliest of equal ones. Rows without a value are left out; ``at``
    must be unique within a group. All windows share one shuffle and sort.
    """
    order = Window.partitionBy(*group).orderBy(at)
    sides = {"before": order.rowsBetween(-span, -1), "after": order.rowsBetween(0, span - 1)}
    measured = series.where(F.col(value).isNotNull()).select(*group, at, *[
        use(value).over(side).alias(f"_{what}_{name}")
        for name, side in sides.items()
        for what, use in {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}.items()
    ])
    size = F.abs(F.col("_sum_after") - F.col("_sum_before"))
    shifted = (
        f"_count_before = {span} AND _count_after = {span} AND (_max_before < _min_after OR _min_before > _max_after)"
    )
    enough = 100 * size >= least_percent * F.abs(F.col("_sum_before"))
    sized = measured.withColumn("_size", F.when(F.expr(shifted) & enough, size))
    earlier = F.max("_size").over(order.rowsBetween(1 - span, -1))
    later = F.max("_size").over(order.rowsBetween(1, span - 1))
    return (
        sized.withColumns({"_earlier": earlier, "_later": later})
        .where("_size > coalesce(_earlier, 0) AND _size >= coalesce(_later, 0)")
        .select(*group, at, *[
            (F.col(f"_sum_{name}").cast("double") / span).alias(f"level_{name}") for name in sides
        ])
    )
