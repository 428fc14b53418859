"""The nearest other rows of the same group, by the sum of the differences in two numbers.

Rows are put into square cells; a row looks for neighbours in its own cell and
the eight around it. What is found there is complete up to one cell length, so
a row with enough neighbours within that is done, and only the others look
again in larger cells. The sum of two differences is the larger one of the
differences in sum and difference of the numbers, which makes cells square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import shared_dir

FIRST_CELL = 32
GROWTH = 4


def _points(rows: DataFrame, group: list[str], owner: str, order: list[str], wanted: int) -> DataFrame:
    """Rows of one place as one row, with as many ``members`` as any row could need.

    A row passes over those of its own owner. As many of each owner, and twice as
    many in all, leave it enough.
    """
    place = [*group, "_a", "_b"]
    by_owner, by_place = Window.partitionBy(*place, owner).orderBy(*order), Window.partitionBy(*place).orderBy(*order)
    few = rows.withColumn("_n", F.row_number().over(by_owner)).where(F.col("_n") <= wanted)
    few = few.withColumn("_n", F.row_number().over(by_place)).where(F.col("_n") <= 2 * wanted)
    return few.groupBy(*place).agg(F.collect_list(F.struct(*order)).alias("members"))


def nearest(
    rows: DataFrame, group: list[str], numbers: tuple[str, str], owner: str, order: list[str], wanted: int
) -> DataFrame:
    """Each row with its ``wanted`` nearest rows of the same group and another owner, as ``near``.

    ``order`` names the columns that identify a row, all not null; it breaks
    ties. ``near`` is an array of ``distance`` and these columns, nearest first,
    with fewer entries where the group has fewer rows.
    """
    shared_dir(rows.sparkSession)
    a, b = (F.col(n).cast("decimal(18,2)") for n in numbers)
    placed = rows.withColumn("_a", (a + b).cast("decimal(19,2)")).withColumn("_b", (a - b).cast("decimal(19,2)")).checkpoint()
    points = _points(placed, group, owner, order, wanted).checkpoint()
    bounds = points.agg(F.max("_a") - F.min("_a"), F.max("_b") - F.min("_b")).first()
    extent = max(bounds) if bounds[0] is not None else 0
    left, found, cell = placed, [], FIRST_CELL

    def at(column: str) -> Column:
        return F.floor(F.col(column) / cell).cast("long")

    while True:
        around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        there = points.select(
            *[F.col(c).alias(f"_{c}") for c in group], F.col("_a").alias("_pa"), F.col("_b").alias("_pb"), "members",
            at("_a").alias("_x"), at("_b").alias("_y"),
        )
        asking = left.select("*", F.explode(around).alias("_d")).select(
            *left.columns, (at("_a") + F.col("_d.i")).alias("_ax"), (at("_b") + F.col("_d.j")).alias("_ay")
        )
        same = (F.col("_ax") == F.col("_x")) & (F.col("_ay") == F.col("_y"))
        for c in group:
            same &= F.col(c) == F.col(f"_{c}")
        distance = F.greatest(F.abs(F.col("_a") - F.col("_pa")), F.abs(F.col("_b") - F.col("_pb"))).alias("distance")
        pairs = asking.join(there, same).select(*order, distance, F.explode("members").alias("_m"))
        pairs = pairs.where(F.col(f"_m.{owner}") != F.col(owner))
        rank = F.row_number().over(Window.partitionBy(*order).orderBy("distance", *[f"_m.{c}" for c in order]))
        best = (
            pairs.withColumn("_n", rank).where(F.col("_n") <= wanted)
            .groupBy(*order).agg(F.sort_array(F.collect_list(F.struct("distance", "_m.*"))).alias("near"))
        )
        last = cell > extent
        asked = left.join(best, order, "left").checkpoint()
        done = F.lit(True) if last else F.coalesce(
            (F.size("near") == wanted) & (F.element_at("near", -1)["distance"] <= cell), F.lit(False)
        )
        found.append(asked.where(done))
        if last:
            break
        left = asked.where(~done).drop("near")
        cell *= GROWTH
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.drop("_a", "_b")
