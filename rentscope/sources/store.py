"""The listing store: dated snapshots, the unit history and derived tables.

Every table is a folder of Hive-style date partitions under one root in shared
storage, for example ``unit/ingested_at=2025-09-20/``. Jobs write a set of
dates in one distributed pass with dynamic partition overwrite, so rerunning
a date replaces exactly that date's partition and leaves other dates alone.
Partitions a rerun is about to replace are emptied first, so a date that now
has no rows never keeps an earlier run's rows.

Layout under the root:

* ``raw/snapshot_date=D/``: headered CSV of raw unit rows, all text
* ``cleaned_parquet/snapshot_date=D/`` and ``cleaned_csv/snapshot_date=D/``
* ``unit/ingested_at=D/``: the unit history (Parquet)
* ``top_management/ingested_at=D/`` and ``top_neighborhood/ingested_at=D/``
* ``diffs/snapshot_date=D/report=new/`` and ``.../report=updated/``: headered CSV
* ``rejects/snapshot_date=D/``: cleaned rows without a unit key, with the reason
* ``rejected_pages/fetch_date=D/``: listing pages dropped whole, with the reason
* ``dashboard/``: the newest date's units and both top-five lists
* ``change_log/snapshot_date=D/``: what each replayed batch changed in the current state
* ``progress/``: dates whose load finished, for restarts
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.schema import (
    CLEAN_SCHEMA,
    MANAGEMENT_SCHEMA,
    NEIGHBORHOOD_SCHEMA,
    UNIT_COLUMNS,
    UNIT_TABLE_SCHEMA,
)

# Options that make a CSV round trip keep every value: quotes doubled, white
# space kept, line breaks allowed inside quoted values.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}
# What an empty quoted cell is read as, so that it can be told from a null one.
EMPTY_TEXT = "\ue000empty"

RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in UNIT_COLUMNS] + [T.StructField("row_seq", T.StringType())]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _with_empty_text(rows: DataFrame) -> DataFrame:
    """Rows read with ``EMPTY_TEXT`` for empty cells, with empty text there again."""
    texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[
        F.when(F.col(c) != EMPTY_TEXT, F.col(c)).when(F.col(c) == EMPTY_TEXT, "").alias(c) if c in texts else F.col(c)
        for c in rows.columns
    ])


def _date_text(d: dt.date) -> str:
    return d.isoformat()


class ListingStore:
    """Dated tables under one root folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, column: str, d: dt.date) -> str:
        return f"{self.path(table)}/{column}={_date_text(d)}"

    # ---- generic partitioned writes -------------------------------------------------------

    def _write(self, df: DataFrame, table: str, column: str, fmt: str, extra_parts: list[str] | None = None):
        parts = [column] + (extra_parts or [])
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .format(fmt)
        )
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE)
        writer.save(self.path(table))

    def _write_empty(self, schema: T.StructType, target: str, fmt: str) -> None:
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE)
        writer.save(target)

    def _clear_existing(self, schema: T.StructType, table: str, column: str, dates, fmt: str, sub: str = ""):
        """Empty the stored partitions of ``dates`` before they are rewritten.

        Dynamic overwrite replaces only the partitions that receive rows; a
        date that now has none would otherwise keep an earlier run's rows.
        First loads find no partitions and write nothing here.
        """
        for d in dates:
            target = self.partition_path(table, column, d) + sub
            if path_exists(self.spark, target):
                self._write_empty(schema, target, fmt)

    def _fill_missing(self, schema: T.StructType, table: str, column: str, dates, fmt: str, sub: str = ""):
        """Write an empty partition for every date the last write left without one."""
        for d in dates:
            target = self.partition_path(table, column, d) + sub
            if not path_exists(self.spark, target):
                self._write_empty(schema, target, fmt)

    def write_dated(self, df: DataFrame, table: str, column: str, dates, fmt: str = "parquet"):
        """Replace the partitions of ``dates`` with the rows of ``df`` (partition column ``column``)."""
        payload = T.StructType([f for f in df.schema.fields if f.name != column])
        self._clear_existing(payload, table, column, dates, fmt)
        self._write(df, table, column, fmt)

    def read_dated(self, table: str, column: str, schema: T.StructType, fmt: str = "parquet", empty: str = "") -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField(column, T.DateType())])
        path = self.path(table)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        reader = self.spark.read.format(fmt).schema(full) if fmt == "parquet" else (
            self.spark.read.format(fmt).options(**CSV_READ, emptyValue=empty).schema(full)
        )
        return reader.load(path)

    # ---- raw snapshots --------------------------------------------------------------------

    def write_raw(self, rows: DataFrame, dates) -> None:
        """Raw unit rows (text, ``row_seq``, ``snapshot_date``) as headered CSV per date."""
        out = rows.select(*UNIT_COLUMNS, F.col("row_seq").cast("string").alias("row_seq"), "snapshot_date")
        self.write_dated(out, "raw", "snapshot_date", dates, fmt="csv")

    def read_raw(self) -> DataFrame:
        """Raw rows read back by header as text; an empty cell reads as null."""
        raw = self.read_dated("raw", "snapshot_date", RAW_TEXT_SCHEMA, fmt="csv")
        return raw.withColumn("row_seq", F.col("row_seq").cast("bigint"))

    # ---- cleaned snapshots ----------------------------------------------------------------

    def write_clean(self, clean: DataFrame, dates) -> None:
        """Cleaned rows of ``dates`` as Parquet and as headered CSV."""
        out = clean.select(*CLEAN_SCHEMA.fieldNames(), "snapshot_date")
        self.write_dated(out, "cleaned_parquet", "snapshot_date", dates)
        self.write_dated(out, "cleaned_csv", "snapshot_date", dates, fmt="csv")

    def read_clean(self, d: dt.date | None = None) -> DataFrame:
        """Cleaned rows with their declared types (identifiers stay text)."""
        df = self.read_dated("cleaned_parquet", "snapshot_date", CLEAN_SCHEMA)
        return df if d is None else df.where(F.col("snapshot_date") == F.lit(d))

    def read_clean_csv(self, d: dt.date | None = None) -> DataFrame:
        df = _with_empty_text(self.read_dated("cleaned_csv", "snapshot_date", CLEAN_SCHEMA, "csv", EMPTY_TEXT))
        return df if d is None else df.where(F.col("snapshot_date") == F.lit(d))

    # ---- unit history ---------------------------------------------------------------------

    def write_units(self, units: DataFrame, dates) -> None:
        self.write_dated(units.select(*UNIT_TABLE_SCHEMA.fieldNames()), "unit", "ingested_at", dates)

    def read_units(self) -> DataFrame:
        payload = T.StructType([f for f in UNIT_TABLE_SCHEMA.fields if f.name != "ingested_at"])
        df = self.read_dated("unit", "ingested_at", payload)
        return df.select(*UNIT_TABLE_SCHEMA.fieldNames())

    # ---- aggregates -----------------------------------------------------------------------

    def write_aggregates(self, management: DataFrame, neighborhood: DataFrame, dates) -> None:
        self.write_dated(management.select(*MANAGEMENT_SCHEMA.fieldNames()), "top_management", "ingested_at", dates)
        self.write_dated(neighborhood.select(*NEIGHBORHOOD_SCHEMA.fieldNames()), "top_neighborhood", "ingested_at", dates)

    def read_management(self) -> DataFrame:
        payload = T.StructType([f for f in MANAGEMENT_SCHEMA.fields if f.name != "ingested_at"])
        return self.read_dated("top_management", "ingested_at", payload)

    def read_neighborhood(self) -> DataFrame:
        payload = T.StructType([f for f in NEIGHBORHOOD_SCHEMA.fields if f.name != "ingested_at"])
        return self.read_dated("top_neighborhood", "ingested_at", payload)

    # ---- serving tables -------------------------------------------------------------------

    def init_tables(self) -> None:
        """Create the unit history and both aggregate tables, empty, where they do not exist.

        Existing tables are kept as they are: their dates are replaced one by
        one by the loads, never dropped wholesale.
        """
        for table, schema in (
            ("unit", UNIT_TABLE_SCHEMA),
            ("top_management", MANAGEMENT_SCHEMA),
            ("top_neighborhood", NEIGHBORHOOD_SCHEMA),
        ):
            if not path_exists(self.spark, self.path(table)):
                self._write(self.spark.createDataFrame([], schema), table, "ingested_at", "parquet")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the serving tables to SQL as temporary views; returns their names."""
        views = {
            "unit": self.read_units(),
            "top_management": self.read_management(),
            "top_neighborhood": self.read_neighborhood(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in views]

    # ---- change reports -------------------------------------------------------------------

    def write_reports(self, reports: DataFrame, dates) -> None:
        """New and updated reports per date; a report without rows is written header-only."""
        out = reports.select(*CLEAN_SCHEMA.fieldNames(), "snapshot_date", "report")
        for kind in ("new", "updated"):
            self._clear_existing(CLEAN_SCHEMA, "diffs", "snapshot_date", dates, "csv", sub=f"/report={kind}")
        self._write(out, "diffs", "snapshot_date", "csv", extra_parts=["report"])
        for kind in ("new", "updated"):
            self._fill_missing(CLEAN_SCHEMA, "diffs", "snapshot_date", dates, "csv", sub=f"/report={kind}")

    def report_paths(self, d: dt.date) -> dict:
        base = self.partition_path("diffs", "snapshot_date", d)
        return {"new": f"{base}/report=new", "updated": f"{base}/report=updated", "date": _date_text(d)}

    def read_reports(self) -> DataFrame:
        schema = T.StructType(
            list(CLEAN_SCHEMA.fields)
            + [T.StructField("snapshot_date", T.DateType()), T.StructField("report", T.StringType())]
        )
        path = self.path("diffs")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return _with_empty_text(self.spark.read.options(**CSV_READ, emptyValue=EMPTY_TEXT).schema(schema).csv(path))

    # ---- what is served -------------------------------------------------------------------

    def write_dashboard(self, served: dict[str, DataFrame]) -> None:
        """Replace the tables that the dashboard shows; all are of one date."""
        for name, rows in served.items():
            rows.write.mode("overwrite").parquet(self.path(f"dashboard/{name}"))

    def read_dashboard(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"dashboard/{name}"))

    def write_change_log(self, log: DataFrame) -> None:
        """The change log of a replay, by the date of each batch."""
        log.write.mode("overwrite").partitionBy("snapshot_date").parquet(self.path("change_log"))

    def read_change_log(self) -> DataFrame:
        return self.spark.read.parquet(self.path("change_log"))

    # ---- rejects and progress -------------------------------------------------------------

    def write_key_rejects(self, rejects: DataFrame, dates) -> None:
        self.write_dated(rejects, "rejects", "snapshot_date", dates)

    def write_rejected_pages(self, pages: DataFrame, dates) -> None:
        self.write_dated(pages, "rejected_pages", "fetch_date", dates)

    def finished_dates(self) -> set[dt.date]:
        path = self.path("progress")
        if not path_exists(self.spark, path):
            return set()
        rows = self.spark.read.schema("snapshot_date date").parquet(path).distinct().collect()
        return {r["snapshot_date"] for r in rows}

    def mark_finished(self, dates) -> None:
        rows = [(d,) for d in dates]
        self.spark.createDataFrame(rows, "snapshot_date date").coalesce(1).write.mode("append").parquet(
            self.path("progress")
        )
