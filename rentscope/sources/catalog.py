"""The serving tables in Spark's catalog, for analysts who query them by name.

``unit``, ``top_management`` and ``top_neighborhood`` are partitioned by
``ingested_at``. Their files lie in a folder that the caller names, and the
catalog only points there: setting the tables up afresh forgets earlier ones
without deleting their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.schema import MANAGEMENT_SCHEMA, NEIGHBORHOOD_SCHEMA, UNIT_TABLE_SCHEMA

SCHEMAS = {"unit": UNIT_TABLE_SCHEMA, "top_management": MANAGEMENT_SCHEMA, "top_neighborhood": NEIGHBORHOOD_SCHEMA}


def init_tables(spark: SparkSession, root: str, database: str) -> None:
    """Create the database if it is missing, and its three tables anew, with their files under ``root``.

    A table of the same name that owns its files is left alone, since dropping
    it would delete them; that is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, schema in SCHEMAS.items():
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "MANAGED":
                raise ValueError(f"{name} owns its files; drop it first if they can go")
            spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (ingested_at) LOCATION '{root}/{table}'"
        )


def add_dates(rows: dict[str, DataFrame], database: str) -> None:
    """Add dates that the tables don't hold yet, all in one pass for each table."""
    for table, found in rows.items():
        name = f"`{database}`.`{table}`"
        columns = found.sparkSession.table(name).columns
        found.select(columns).repartitionByRange("ingested_at", columns[0]).write.insertInto(name)


def replace_date(rows: dict[str, DataFrame], database: str, date: dt.date) -> None:
    """Put ``rows`` of one date in place of those that the tables hold for it."""
    for table, found in rows.items():
        name = f"`{database}`.`{table}`"
        columns = [f"`{c}`" for c in found.sparkSession.table(name).columns if c != "ingested_at"]
        found.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (ingested_at = DATE '{date.isoformat()}') "
            f"SELECT {', '.join(columns)} FROM {{rows}} WHERE ingested_at = DATE '{date.isoformat()}'",
            rows=found,
        )


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name``, ``ingested_at`` and ``row_count`` for every date that a table has rows of."""
    counts = [
        spark.table(f"`{database}`.`{table}`").groupBy("ingested_at").agg(F.count("*").alias("row_count"))
        .select(F.lit(table).alias("table_name"), "ingested_at", "row_count")
        for table in SCHEMAS
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
