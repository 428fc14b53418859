"""A rent index from repeated listings: what the same homes cost from month to month.

Log rents are explained by an effect of each home and one of each month, fitted by
least squares. Homes are many and months few, so the homes' effects are taken out
first: what remains are equations between months, whose coefficients are sums over
homes that Spark adds up. Only these small systems, one a place, are solved in Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_effects(months: np.ndarray, others: np.ndarray, weights: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    """Solve one place's equations; each linked set of months starts at its earliest one.

    ``weights`` has the coefficient of each pair of ``months`` and ``others``, and
    ``sums`` the right side, which counts for the first of both.
    """
    names, at = np.unique(np.r_[months, others], return_inverse=True)
    first, second = np.split(at, 2)
    matrix, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    np.add.at(matrix, (first, second), weights)
    np.add.at(right, first, sums)
    linked = np.eye(len(names), dtype=bool)
    linked[first, second] = linked[second, first] = True
    base = np.arange(len(names))
    while True:
        lower = np.where(linked, base, len(names)).min(1)
        if (lower == base).all():
            break
        base = lower
    effect = np.zeros(len(names))
    free = np.flatnonzero(base != np.arange(len(names)))
    if len(free):
        effect[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return pd.DataFrame({"month": names, "base_month": names[base], "rent_index": 100 * np.exp(effect)})


def rent_index(rents: DataFrame, place: list[str], home: list[str]) -> DataFrame:
    """``unit_count``, ``base_month`` and ``rent_index`` of each ``place`` and ``month``.

    ``rents`` has a ``month`` and a positive ``rent`` for every time that a home
    was listed. Each counts once.
    """
    monthly = rents.groupBy(*place, *home, "month").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.log(F.col("rent").cast("double"))).alias("y")
    )
    # A home has one row a month, so its list is short however many rows its place has.
    homes = monthly.groupBy(*place, *home).agg(
        F.collect_list(F.struct("month", "n", "y")).alias("listed"), F.sum("n").alias("all_n"), F.sum("y").alias("all_y")
    )
    pairs = homes.select("*", F.explode("listed").alias("a")).select("*", F.explode("listed").alias("b"))
    same = F.col("a.month") == F.col("b.month")
    equations = pairs.groupBy(*place, F.col("a.month").alias("month"), F.col("b.month").alias("other")).agg(
        F.sum(F.when(same, F.col("a.n")).otherwise(0.0) - F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight"),
        F.sum(F.when(same, F.col("a.y") - F.col("a.n") * F.col("all_y") / F.col("all_n")).otherwise(0.0)).alias("right"),
        F.count("*").alias("homes"),
    )

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        found = month_effects(*(part[c].to_numpy() for c in ("month", "other", "weight", "right")))
        counts = part[part["month"] == part["other"]].set_index("month")["homes"]
        found["unit_count"] = counts.reindex(found["month"]).to_numpy()
        for c in place:
            found[c] = part[c].iloc[0]
        return found[[*place, "month", "unit_count", "base_month", "rent_index"]]

    kinds = ", ".join(f"`{c}` {rents.schema[c].dataType.simpleString()}" for c in place)
    return equations.groupBy(*place).applyInPandas(
        solve, f"{kinds}, month date, unit_count long, base_month date, rent_index double"
    )
