"""Jobs over fetched pages: search pagination, listing links, and listing
fields, up to one fetch date's raw unit rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import extract as X
from rentscope.operators.ordering import numbered
from rentscope.plans.common import as_date, date_lit
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import shared_dir
from rentscope.sources.tables import listing_pages, search_pages

DateLike = dt.date | str | None


def _fetched_on(df: DataFrame, d: dt.date) -> DataFrame:
    """Rows fetched on date ``d``, as a range the Parquet scan can push down."""
    kind = df.schema["fetched_at"].dataType.simpleString()
    start = F.lit(f"{d.isoformat()} 00:00:00").cast(kind)
    end = F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(kind)
    return df.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))


def _micros(c: str) -> F.Column:
    """A fetch time as microseconds, read in the session time zone."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def newest_fetch_date(spark: SparkSession, tables_dir: str) -> dt.date:
    row = listing_pages(spark, tables_dir).agg(F.max("fetched_at").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError(f"no listing pages under {tables_dir}")
    return row["t"].date()


def fetch_date_or_newest(spark: SparkSession, tables_dir: str, fetch_date: DateLike) -> dt.date:
    return as_date(fetch_date) if fetch_date is not None else newest_fetch_date(spark, tables_dir)


# ---- search pages -------------------------------------------------------------------------


def parsed_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = search_pages(spark, tables_dir).select(
        "url", "html", _micros("fetched_at").alias("fetched_us"),
        F.to_date("fetched_at").alias("fetch_date"),
    )
    parsed = X.parse_pages(pages, X.SEARCH_PAGE_SPEC, ["url", "fetched_us", "fetch_date"])
    kind = search_pages(spark, tables_dir).schema["fetched_at"].dataType.simpleString()
    return X.search_page_fields(parsed).withColumn("fetched_at", F.timestamp_micros("fetched_us").cast(kind))


def enumerate_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered result page URLs announced by each fetched first search page."""
    return announced_pages(parsed_search_pages(spark, tables_dir))


def announced_pages(parsed: DataFrame) -> DataFrame:
    first = parsed.where(F.col("url").endswith("/1/"))
    per_day = first.groupBy(
        F.regexp_replace("url", "1/$", "").alias("search_url"), "fetch_date"
    ).agg(F.max("page_count").alias("n"))
    pages = per_day.select("search_url", "fetch_date", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page_no"))
    return pages.select(
        "search_url", "fetch_date", F.col("page_no").cast("int").alias("page_no"),
        F.concat(F.col("search_url"), F.col("page_no").cast("string"), F.lit("/")).alias("page_url"),
    )


def harvest_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing links of every search page: distinct within a page, repeated across pages."""
    parsed = parsed_search_pages(spark, tables_dir)
    return parsed.select(
        F.col("url").alias("page_url"), "fetched_at", F.explode("links").alias("link")
    )


def crawl_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's listing links from the enumerated search pages that were fetched."""
    return announced_links(parsed_search_pages(spark, tables_dir))


def announced_links(parsed: DataFrame) -> DataFrame:
    wanted = announced_pages(parsed).select("page_url", "fetch_date")
    links = parsed.select(
        F.col("url").alias("page_url"), "fetch_date", F.explode("links").alias("link")
    )
    counted = links.join(wanted.distinct(), ["page_url", "fetch_date"], "left_semi").distinct()
    return counted.groupBy("fetch_date", "link").agg(F.count(F.lit(1)).alias("occurrences"))


# ---- listing pages ------------------------------------------------------------------------


def parsed_listing_pages(pages: DataFrame) -> DataFrame:
    """Every listing page parsed once: property fields, plans and rejection reason."""
    keyed = pages.select(
        "fetch_id", "url", "html",
        F.to_date("fetched_at").alias("fetch_date"),
        _micros("fetched_at").alias("fetched_us"),
    )
    parsed = X.parse_pages(keyed, X.LISTING_PAGE_SPEC, ["fetch_id", "url", "fetch_date", "fetched_us"])
    return X.page_fields(parsed)


def all_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_listing_pages(listing_pages(spark, tables_dir))


def property_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property id and clean URL of every fetched page (no parse needed)."""
    url, pid = X.property_identity(F.col("url"))
    return listing_pages(spark, tables_dir).select("fetch_id", url.alias("url"), pid.alias("id"))


def property_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven descriptive property fields of every listing page."""
    return all_listing_pages(spark, tables_dir).select("fetch_id", *X.PROPERTY_TEXT_FIELDS)


def building_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year built, building unit count and stories of every listing page."""
    return all_listing_pages(spark, tables_dir).select("fetch_id", "built", "units", "stories")


def management_from_logo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Management company of every listing page, from its logo file name."""
    return all_listing_pages(spark, tables_dir).select("fetch_id", "management")


def review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and review count of every listing page."""
    return all_listing_pages(spark, tables_dir).select("fetch_id", "rating", "num_ratings")


def floor_plan_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedrooms and bathrooms of every active floor plan of every listing page."""
    plans = X.plan_rows(all_listing_pages(spark, tables_dir))
    return plans.select(
        "fetch_id", "plan_pos", F.col("unit_beds").alias("beds"),
        F.col("unit_baths").cast("decimal(3,1)").alias("baths"),
    )


def _units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.unit_rows(X.plan_rows(all_listing_pages(spark, tables_dir)), F.col("fetch_date"))


def unit_number_and_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit number and floor area of every unit of every listing page."""
    return _units(spark, tables_dir).select(
        "fetch_id", "plan_pos", "unit_pos", "unit_no", F.col("unit_sqft").alias("sqft")
    )


def parse_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent of every unit, from the rent estimate only when the price element is missing."""
    return _units(spark, tables_dir).select("fetch_id", "plan_pos", "unit_pos", F.col("unit_price").alias("price"))


def unit_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability date of every unit, relative to its page's fetch date."""
    return _units(spark, tables_dir).select("fetch_id", "plan_pos", "unit_pos", F.col("unit_avail").alias("avail"))


def flatten_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unit of every active floor plan of every listing page."""
    return _units(spark, tables_dir).select("fetch_id", "plan_pos", "unit_pos")


def reject_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages dropped whole by a failing field, with the first reason."""
    return all_listing_pages(spark, tables_dir).where(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")


@dataclass
class Extraction:
    """One fetch date's extraction: raw unit rows and the pages dropped whole."""

    units: DataFrame
    rejected: DataFrame


def extract_units(pages: DataFrame, fetch_date: dt.date) -> Extraction:
    """Raw unit rows of one date's pages: each URL's latest fetch, rejected pages dropped whole.

    ``row_seq`` numbers the rows from 0 in fetch, plan and unit order.
    """
    shared_dir(pages.sparkSession)
    # Checkpointed right after the parse: the latest-fetch choice, the reject
    # list and the numbering (whose range sampling is a job of its own) all read
    # the parsed fields, and each page body must be parsed a single time.
    parsed = parsed_listing_pages(_fetched_on(pages, fetch_date)).checkpoint(eager=True)
    latest = X.latest_fetch_per_url(parsed, F.col("url"), ["fetched_us", "fetch_id"])
    rejected = latest.where(F.col("reason").isNotNull()).select("fetch_id", "url", "reason")
    kept = latest.where(F.col("reason").isNull())
    units = X.unit_rows(X.plan_rows(kept), date_lit(fetch_date))
    order = [F.col(c).asc() for c in ("fetched_us", "fetch_id", "plan_pos", "unit_pos")]
    rows = units.select(*X.raw_text_columns(units), "fetched_us", "fetch_id", "plan_pos", "unit_pos")
    numbered_rows = numbered(rows, order, name="_pos", materialized=True, kind="bigint")
    out = numbered_rows.select(*UNIT_COLUMNS, (F.col("_pos") - 1).cast("bigint").alias("row_seq"))
    return Extraction(out, rejected)


def extract_listing_units(spark: SparkSession, tables_dir: str, fetch_date: DateLike = None) -> DataFrame:
    """One fetch date's listing pages as raw unit rows (text), rejected pages dropped whole."""
    d = fetch_date_or_newest(spark, tables_dir, fetch_date)
    return extract_units(listing_pages(spark, tables_dir), d).units


@dataclass
class PagedLinks:
    """Each link of a date paired with its fetched page, and the links without one."""

    pages: DataFrame
    missing: DataFrame


def pair_links_with_pages(links: DataFrame, pages: DataFrame, fetch_date: dt.date) -> PagedLinks:
    """Pair ``links`` (column ``link``) with the latest fetch of that exact URL on the date."""
    day = _fetched_on(pages, fetch_date).select(
        X.strip_unicode(F.col("url")).alias("url"), "fetch_id", _micros("fetched_at").alias("fetched_us")
    )
    latest = X.latest_fetch_per_url(day, F.col("url"), ["fetched_us", "fetch_id"])
    wanted = links.select(F.col("link").alias("url")).distinct()
    matched = wanted.join(latest, "url")
    html = _fetched_on(pages, fetch_date).select("fetch_id", "html")
    paired = matched.join(html, "fetch_id").select("url", "fetch_id", "html")
    missing = wanted.join(latest, "url", "left_anti").select(F.col("url").alias("link"))
    return PagedLinks(paired, missing)


def read_pages(spark: SparkSession, tables_dir: str, fetch_date: DateLike = None) -> DataFrame:
    """One date's listing links paired with the fetched page of each."""
    d = fetch_date_or_newest(spark, tables_dir, fetch_date)
    links = crawl_listing_links(spark, tables_dir).where(F.col("fetch_date") == date_lit(d))
    return pair_links_with_pages(links, listing_pages(spark, tables_dir), d).pages


# ---- coverage -----------------------------------------------------------------------------


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch date, how many announced pages and links were fetched and what became of the fetched pages.

    Every page is parsed once; only its URLs, reason and number of units are kept for the counts.
    """
    shared_dir(spark)
    searches = parsed_search_pages(spark, tables_dir).select("url", "fetch_date", "page_count", "links").checkpoint()
    unit_count = F.aggregate("plans", F.lit(0), lambda n, plan: n + F.coalesce(F.size(plan["units"]), F.lit(0)))
    fetches = all_listing_pages(spark, tables_dir).select(
        "url", "fetch_date",
        F.struct("fetched_us", "fetch_id").alias("at"),
        F.struct(F.col("reason").isNotNull().alias("rejected"), F.coalesce(unit_count, F.lit(0)).alias("units")).alias("page"),
    )
    latest = fetches.groupBy("fetch_date", "url").agg(F.max_by("page", "at").alias("page")).checkpoint()

    def marked(rows: DataFrame, url: str, fetched: DataFrame) -> DataFrame:
        """``rows`` with ``there``: whether their URL was fetched on their date."""
        found = fetched.select("fetch_date", F.col("url").alias(url), F.lit(True).alias("there"))
        return rows.join(found, ["fetch_date", url], "left")

    search_urls = searches.select("fetch_date", X.strip_unicode(F.col("url")).alias("url")).distinct()
    results = announced_pages(searches).withColumn("page_url", X.strip_unicode(F.col("page_url")))
    kept = ~F.col("page.rejected")
    by_date = [
        marked(results, "page_url", search_urls).groupBy("fetch_date").agg(
            F.count("*").alias("result_pages"), F.count("there").alias("result_pages_fetched")
        ),
        marked(announced_links(searches), "link", latest).groupBy("fetch_date").agg(
            F.count("*").alias("links"), F.count("there").alias("links_fetched")
        ),
        latest.groupBy("fetch_date").agg(
            F.count("*").alias("pages"),
            F.count_if(~kept).alias("pages_rejected"),
            F.count_if(kept & (F.col("page.units") == 0)).alias("pages_empty"),
            F.sum(F.when(kept, F.col("page.units"))).alias("unit_rows"),
        ),
    ]
    out = searches.select("fetch_date").union(latest.select("fetch_date")).distinct()
    for counts in by_date:
        out = out.join(counts, "fetch_date", "left")
    return out.select("fetch_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in out.columns[1:]])
