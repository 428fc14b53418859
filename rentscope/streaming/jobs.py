"""Streaming jobs over the stored tables, replayed in the order in which their rows arrived.

Each job lands the rows slice by slice, runs its stream after each slice with one
checkpoint, as after a restart, and returns what the store holds in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.plans.store_jobs import aggregate_rows
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import new_store_root
from rentscope.sources.store import ListingStore
from rentscope.sources.tables import RAW_TABLES, listing_pages, read_table, saved_searches
from rentscope.streaming import ingest, offers
from rentscope.streaming.landing import replay_arrivals


def _landed_raw(spark: SparkSession, tables_dir: str, root: str) -> tuple[dict[str, DataFrame], list]:
    """The raw tables by landing folder, and the stream sources over these folders."""
    tables = {f"{root}/landing/{name}": read_table(spark, tables_dir, name) for name in RAW_TABLES}
    return tables, [(folder, table.schema) for folder, table in tables.items()]


def ingested(spark: SparkSession, tables_dir: str) -> ListingStore:
    """A store that took in all raw rows as they arrived."""
    root = new_store_root(spark, "stream")
    store = ListingStore(spark, f"{root}/store")
    tables, sources = _landed_raw(spark, tables_dir, root)
    replay_arrivals(tables, "landed_at", lambda: ingest.ingest_raw(spark, sources, store, f"{root}/checkpoint"))
    return store


def ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit history after all raw rows arrived."""
    return ingested(spark, tables_dir).read_units()


def stream_change_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's new and updated units after all raw rows arrived."""
    return ingested(spark, tables_dir).read_reports().select(*UNIT_COLUMNS, "row_seq", "report", "snapshot_date")


def stream_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's aggregates after all raw rows arrived."""
    store = ingested(spark, tables_dir)
    return aggregate_rows(store.read_management(), store.read_neighborhood())


def stream_page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw unit rows of every fetch date after all listing pages arrived."""
    root = new_store_root(spark, "pages-stream")
    store = ListingStore(spark, f"{root}/store")
    pages, folder = listing_pages(spark, tables_dir), f"{root}/landing"
    replay_arrivals(
        {folder: pages}, "fetched_at",
        lambda: ingest.extract_pages(spark, folder, pages.schema, store, f"{root}/checkpoint"),
    )
    return ingest.extracted_rows(store).select(*UNIT_COLUMNS, "row_seq", "snapshot_date")


def best_offer_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each saved search, every arrival of a home cheaper than all that it was offered before."""
    root = new_store_root(spark, "offers")
    tables, sources = _landed_raw(spark, tables_dir, root)
    searches = saved_searches(spark, tables_dir)
    replay_arrivals(
        tables, "landed_at",
        lambda: offers.watch_offers(spark, sources, searches, f"{root}/alerts", f"{root}/checkpoint"),
    )
    return offers.alerts(spark, f"{root}/alerts")
