"""Replay stored tables as arriving files: their rows land in the order in which they once came.

Rows go to landing folders a slice of arrivals at a time, each slice as many
files as Spark writes, and a stream runs after each. The same slices are cut for
all tables, so a row never lands before an earlier one of another table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 4


def _micros(column: str) -> Column:
    """Arrival time; rows without one come first."""
    return F.coalesce(F.unix_micros(F.col(column).cast("timestamp")), F.lit(-(1 << 62)))


def replay_arrivals(
    tables: dict[str, DataFrame], column: str, process: Callable[[], None], slices: int = SLICES
) -> None:
    """Land ``tables``, given by folder, in order of ``column``, and call ``process`` after each slice.

    Rows that arrived at the same time land together.
    """
    times = reduce(DataFrame.unionByName, [t.select(_micros(column).alias("t")) for t in tables.values()])
    bounds = times.approxQuantile("t", [i / slices for i in range(1, slices)], 0.01)
    lowest = None
    for highest in [*sorted(set(bounds)), None]:
        for folder, table in tables.items():
            if lowest is not None:
                table = table.where(_micros(column) > F.lit(int(lowest)))
            if highest is not None:
                table = table.where(_micros(column) <= F.lit(int(highest)))
            table.write.mode("append").parquet(folder)
        process()
        lowest = highest
