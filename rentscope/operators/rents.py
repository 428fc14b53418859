"""Expected rents: what a unit should cost, judged by all units but itself.

A linear model of the rent on area, bedrooms and bathrooms is fitted for the
whole market, and from it one for the unit's city, neighborhood and property,
each drawn towards the one before it where units are few. A model is solved from
sums over its units, so the unit's own share is taken out by subtraction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

ATTRIBUTES = ["unit_sqft", "unit_beds", "unit_baths"]
# Typical sizes, which bring the attributes to a like scale.
SCALES = [1000, 2, 2]
PLACES = ["market", "city", "neighborhood", "property"]
# How strongly a model is drawn towards the wider one, in units.
MARKET_PULL, PLACE_PULL = 0.01, 2.0
LARGEST_RENT = 99_999_999.99


def _features() -> Column:
    """1, then each attribute (0 if missing) and whether it is missing."""
    values = [F.lit(1.0)]
    for name, scale in zip(ATTRIBUTES, SCALES):
        values += [F.coalesce(F.col(name).cast("double") / scale, F.lit(0.0)), F.col(name).isNull().cast("double")]
    return F.array(*values)


def _places() -> Column:
    """The unit's market, city, neighborhood and property, as keys of their sums."""
    city = [F.coalesce(c, F.lit("")) for c in ("state", "city")]
    keys = [[], city, [*city, F.coalesce("neighborhood", F.lit(""))], [F.col("id")]]
    return F.array(*[F.array(F.lit(place), *key) for place, key in zip(PLACES, keys)])


SIZE = 1 + 2 * len(ATTRIBUTES)
PAIRS = [(i, j) for i in range(SIZE + 1) for j in range(i, SIZE + 1)]


def _solved(sums: np.ndarray, pull: float, towards: np.ndarray) -> np.ndarray:
    """Ridge regression for each row of sums, drawn towards given weights."""
    square = np.zeros((len(sums), SIZE + 1, SIZE + 1))
    for k, (i, j) in enumerate(PAIRS):
        square[:, i, j] = square[:, j, i] = sums[:, k]
    left = square[:, :SIZE, :SIZE] + pull * np.eye(SIZE)
    return np.linalg.solve(left, (square[:, :SIZE, SIZE] + pull * towards)[..., None])[..., 0]


@F.pandas_udf(DoubleType())
def _estimate(features: pd.Series, market: pd.Series, city: pd.Series, area: pd.Series, home: pd.Series) -> pd.Series:
    x, sums = np.stack(features), np.stack(market)
    units = np.round(sums[:, 0])
    weights = np.zeros((len(x), SIZE))
    weights[:, 0] = sums[:, SIZE] / np.maximum(units, 1)
    weights = _solved(sums, MARKET_PULL, weights)
    for place in (city, area, home):
        weights = _solved(np.stack(place), PLACE_PULL, weights)
    rent = np.clip((x * weights).sum(1), 0, LARGEST_RENT)
    return pd.Series(rent).where(units > 0, None)


def with_expected_rent(listed: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``expected_rent`` to ``listed``, learnt from each unit's last known rent in ``history``.

    No rent of the same unit (``id``, ``unit_no``) shapes its estimate. It is null
    only if no other unit has a rent; missing attributes are allowed.
    """
    told = F.struct("unit_price", *ATTRIBUTES, "state", "city", "neighborhood")
    known = (
        history.where("id IS NOT NULL AND unit_no IS NOT NULL AND unit_price IS NOT NULL")
        .groupBy("id", "unit_no")
        .agg(F.max_by(told, F.struct("snapshot_date", "row_seq")).alias("_told"))
        .select("id", "unit_no", "_told.*")
        .withColumn("_z", F.concat(_features(), F.array(F.col("unit_price").cast("double"))))
        .select(
            "id", "unit_no", _places().alias("_own_places"),
            F.array(*[F.col("_z")[i] * F.col("_z")[j] for i, j in PAIRS]).alias("_own"),
        )
        .checkpoint()
    )
    sums = known.select(F.explode("_own_places").alias("_place"), "_own").groupBy("_place").agg(
        F.array(*[F.sum(F.col("_own")[k]) for k in range(len(PAIRS))]).alias("_sums")
    ).checkpoint()
    nothing = F.array_repeat(F.lit(0.0), len(PAIRS))
    rows = listed.withColumn("_places", _places()).join(known, ["id", "unit_no"], "left")
    for k, place in enumerate(PLACES):
        of_place = sums.where(F.col("_place")[0] == place).select(F.col("_place").alias("_key"), "_sums")
        rows = rows.join(of_place, F.col("_places")[k] == F.col("_key"), "left")
        own = F.when(F.col("_own_places")[k] == F.col("_places")[k], F.col("_own"))
        others = F.zip_with(F.coalesce("_sums", nothing), F.coalesce(own, nothing), lambda a, b: a - b)
        rows = rows.withColumn(f"_{place}", others).drop("_key", "_sums")
    estimate = _estimate(_features(), *[f"_{place}" for place in PLACES])
    return rows.withColumn("expected_rent", estimate).select(*listed.columns, "expected_rent")
