"""Skew-safe ordering operators against plain window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.operators.ordering import previous_in_order


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_previous_row_matches_lag_with_a_hot_key(spark, parts):
    # Key 0 holds most rows, so its slice spans several tasks; one key is null.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).when(F.col("id") % 10 == 9, F.lit(None)).otherwise(F.col("id") % 5)
        .alias("k"),
        ((F.col("id") * 7919) % 3001).alias("seq"),
        (F.col("id") * 3).alias("v"),
    ).repartition(parts)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = previous_in_order(df, ["k"], ["seq"], F.col("v"), "prev")
        rows = {r["seq"]: r["prev"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("k").orderBy("seq")
    expect = {r["seq"]: r["prev"] for r in df.withColumn("prev", F.lag("v").over(w)).collect()}
    assert rows == expect
