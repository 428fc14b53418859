"""Publishing one loaded date to a relational serving table over JDBC.

The date's rows are deleted first, then appended in batches, so publishing a
date twice leaves one copy. Reading back pushes the date filter down to the
database as a ``WHERE`` clause.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentscope.schema import UNIT_TABLE_COLUMNS


def delete_date(spark: SparkSession, url: str, table: str, d: dt.date, properties: dict | None = None) -> int:
    """Delete the serving table's rows of one date; returns the number deleted."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE ingested_at = ?")
        stmt.setDate(1, jvm.java.sql.Date.valueOf(d.isoformat()))
        return int(stmt.executeUpdate())
    finally:
        conn.close()


def publish_date(
    units: DataFrame,
    url: str,
    table: str,
    d: dt.date,
    properties: dict | None = None,
    batch_size: int = 10000,
) -> DataFrame:
    """Replace one date's rows in the serving table and return them read back."""
    spark = units.sparkSession
    props = dict(properties or {})
    delete_date(spark, url, table, d, props)
    (
        units.select(*UNIT_TABLE_COLUMNS)
        .write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=props)
    )
    return spark.read.jdbc(url, table, predicates=[f"ingested_at = DATE '{d.isoformat()}'"], properties=props)
