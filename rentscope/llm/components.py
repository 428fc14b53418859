"""Connected components of a graph given as a table of links.

Each round points every node at the smallest node that it or its neighbours
know of, first for the larger neighbours, then for the smaller ones, until all
nodes of a component hang on its smallest one. Rounds grow with the logarithm
of the longest chain; every round is written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pointed(links: DataFrame, larger: bool) -> DataFrame:
    """One half of a round over links (a, b) with a > b."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("_m")).select(
        F.col("a").alias("_a"), F.least("a", "_m").alias("_m")
    )
    joined = around.join(least, F.col("a") == F.col("_a"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("_m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for all nodes but the roots.

    ``links`` has two columns of one type. Repeated links, links in both
    directions and links of a node with itself are fine; one with a null is
    left out. The session needs a checkpoint folder.
    """
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        links = _pointed(_pointed(links, larger=True), larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
