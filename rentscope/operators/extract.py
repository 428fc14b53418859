"""Turning fetched search and listing pages into links and raw unit rows.

Only the page parse runs in Python (:func:`parse_pages`, one ``mapInArrow``
pass, each page parsed once). It returns raw strings per selector; every
field rule below (regexes, numbers, dates, rejection) is a Spark expression
over those strings, so it is compiled with the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.dates import compact_date_text, month_day_label
from rentscope.functions.html import Spec, extract_page
from rentscope.functions.numbers import PLAIN_DECIMAL

# Selectors of a search result page: the pager and the listing anchors.
SEARCH_PAGE_SPEC = Spec(
    texts={"pager": "p.searchResults > span"},
    all_attrs={"links": ("a.property-link", "href")},
)

# Selectors of a listing page: property fields, then floor plans of the active
# tab and the units inside each plan.
UNIT_SPEC = Spec(
    texts={
        "unit_no": "div.unitColumn.column span:nth-child(2)",
        "price": "div.pricingColumn.column span:nth-child(2)",
        "estimate": "div.pricingColumn.column div.rent-estimate-button.js-view-rent-estimate > span",
        "sqft": "div.sqftColumn.column span:nth-child(2)",
        "avail": "div.availableColumn.column div.availableColumnInnerContainer span:nth-child(1)",
    }
)
PLAN_SPEC = Spec(
    texts={
        "beds": "span.detailsTextWrapper > span:nth-child(1)",
        "baths": "span.detailsTextWrapper > span:nth-child(2)",
    },
    groups={"units": ("li.unitContainer.js-unitContainerV3", UNIT_SPEC)},
)
LISTING_PAGE_SPEC = Spec(
    texts={
        "name": "h1.propertyName",
        "tel": "div.phoneNumber span",
        "address": "div.propertyAddressContainer span.delivery-address > span:nth-child(1)",
        "city": "div.propertyAddressContainer span:nth-child(2)",
        "state": "div.propertyAddressContainer span.stateZipContainer > span:nth-child(1)",
        "zip": "div.propertyAddressContainer span.stateZipContainer > span:nth-child(2)",
        "neighborhood": "div#breadcrumbs-container a[data-type='neighborhood']",
        "facts": "section.feesSection.feesSectionV2 div#profileV2FeesWrapper",
        "rating": "section#reviewsSection div.averageRating",
        "reviews": "section#reviewsSection div.ratingReviewsWrapper > p.renterReviewsLabel",
    },
    attrs={"logo_src": ("img.logo", "src")},
    groups={"plans": ("div.tab-section.active div.pricingGridItem.multiFamily.hasUnitGrid", PLAN_SPEC)},
)

PROPERTY_TEXT_FIELDS = ["name", "tel", "address", "city", "state", "zip", "neighborhood"]


def strip_unicode(c: Column) -> Column:
    """Surrounding white space removed, Unicode spaces (no-break space) included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# A page scan with fewer file splits than this is small enough to shuffle.
SMALL_SCAN_SPLITS = 64


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give the parse enough tasks without moving large amounts of HTML.

    Large page tables arrive in many file splits and are parsed where they are
    read: no shuffle of page bodies. Only a small scan (a few splits, fewer
    than the cluster's cores) is spread round-robin first, which moves little
    data and keeps every core parsing.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    splits = pages.rdd.getNumPartitions()
    if splits < min(cores, SMALL_SCAN_SPLITS):
        return pages.repartition(min(cores, SMALL_SCAN_SPLITS))
    return pages


# Pages whose fields are held in Python at a time.
PAGES_AT_ONCE = 32


def parsed_slices(batch, html_col: str, keep: list[str], compiled, schema):
    """The fields of a batch's pages, a few pages at a time; each body is decoded only while it is parsed."""
    import pyarrow as pa

    for start in range(0, batch.num_rows, PAGES_AT_ONCE):
        part = batch.slice(start, PAGES_AT_ONCE)
        fields = [extract_page(html.as_py(), compiled) for html in part.column(html_col)]
        cols = [part.column(k).cast(schema.field(k).type) for k in keep]
        yield pa.RecordBatch.from_arrays([*cols, pa.array(fields, type=schema.field("page").type)], schema=schema)


def parse_pages(pages: DataFrame, spec: Spec, keep: list[str], html_col: str = "html") -> DataFrame:
    """One parse per page: ``keep`` columns plus ``page``, the struct of ``spec`` fields.

    ``keep`` columns must be strings, integers or dates (they pass through
    Arrow unchanged). Arrow batches are capped in bytes by the session
    (``spark.sql.execution.arrow.maxBytesPerBatch``), so large pages do not
    inflate a batch.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    in_schema = pages.select(*keep).schema
    out_type = T.StructType(list(in_schema.fields) + [T.StructField("page", spec.spark_type())])

    def run(batches):
        compiled = spec.compiled()
        schema = to_arrow_schema(out_type)
        for batch in batches:
            yield from parsed_slices(batch, html_col, keep, compiled, schema)

    return spread_for_parsing(pages.select(*keep, html_col)).mapInArrow(run, out_type)


def text_of(nodes: Column) -> Column:
    """Text of a matched element: its stripped text nodes joined; null when absent or empty."""
    return F.nullif(F.array_join(nodes, ""), F.lit(""))


def property_identity(url: Column) -> tuple[Column, Column]:
    """Clean URL and property id: the second-last ``/`` segment, null if there is none."""
    clean = strip_unicode(url)
    return clean, F.try_element_at(F.split(clean, "/"), F.lit(-2))


def building_facts(facts: Column) -> dict[str, Column]:
    """Year built, building units and stories from the facts block's text nodes joined by ``|``."""
    text = F.array_join(facts, "|")

    def first_number(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("int")

    return {
        "built": first_number(r"(?U)Built in\s+([0-9]+)"),
        "units": first_number(r"(?U)([0-9]+)\s+units"),
        "stories": first_number(r"(?U)([0-9]+)\s+stories"),
    }


def management_from_logo(src: Column) -> Column:
    """Company name from the logo file name: ``/a/blue-door-homes-logo.png`` gives ``blue door homes``."""
    piece = F.try_element_at(F.split(src, "[/.]"), F.lit(-2))
    words = F.split(F.translate(piece, "-", " "), " ")
    kept = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.nullif(F.array_join(kept, " "), F.lit(""))


def rating_value(nodes: Column) -> Column:
    text = F.array_join(nodes, "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def rating_fails(nodes: Column) -> Column:
    """The rating element exists but its text is not a number."""
    return nodes.isNotNull() & ~F.coalesce(F.array_join(nodes, "").rlike(PLAIN_DECIMAL), F.lit(False))


def review_count(nodes: Column) -> Column:
    text = F.array_join(nodes, "")
    return F.nullif(F.regexp_extract(text, r"(?U)([0-9]+)\s+Renter Reviews", 1), F.lit("")).try_cast("int")


# ``(?U)`` lets white space be any kind, such as the no-break spaces that pages put before a word.
_BEDS = r"(?U)([0-9]+(\.[0-9]+)?)\s+Bed"
_BATHS = r"(?U)([0-9]+(\.[0-9]+)?)\s+Bath"


def beds_value(nodes: Column) -> Column:
    """Whole bedrooms before ``Bed``; 0 when absent or unmatched (studio); null for a fraction."""
    m = F.regexp_extract(F.array_join(nodes, ""), _BEDS, 1)
    return (
        F.when(nodes.isNull() | (m == ""), F.lit(0))
        .when(m.contains("."), F.lit(None).cast("int"))
        .otherwise(m.try_cast("int"))
    )


def beds_fail(nodes: Column) -> Column:
    return nodes.isNotNull() & F.regexp_extract(F.array_join(nodes, ""), _BEDS, 1).contains(".")


def baths_value(nodes: Column) -> Column:
    """Bathrooms before ``Bath``; null when unmatched (``Shared``); 0 when absent."""
    m = F.regexp_extract(F.array_join(nodes, ""), _BATHS, 1)
    return F.when(nodes.isNull(), F.lit(0.0)).when(m != "", m.try_cast("double"))


def whole_digits(text: Column, drop: str) -> Column:
    """Text with ``drop`` characters removed, as a whole number when only digits remain."""
    t = F.translate(text, drop, "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def unit_price(price_nodes: Column, estimate_nodes: Column) -> Column:
    """The main price if its element exists, else the rent estimate; ``$`` and ``,`` dropped."""
    raw = F.coalesce(F.array_join(price_nodes, ""), F.array_join(estimate_nodes, ""))
    return whole_digits(raw, "$,")


def unit_area(nodes: Column) -> Column:
    return whole_digits(F.array_join(nodes, ""), ",")


def availability(nodes: Column, as_of: Column) -> Column:
    """Availability date from the label's last text node, relative to the fetch date."""
    label = F.coalesce(F.try_element_at(nodes, F.lit(-1)), F.lit(""))
    return F.when(nodes.isNotNull(), month_day_label(label, as_of))


def rejection_reason(page: Column) -> Column:
    """Why a page is dropped whole, in extraction order; null for a good page.

    ``rating`` first, then each plan in order: its bed count before its units' areas.
    """
    per_plan = F.transform(
        page["plans"],
        lambda p: F.when(beds_fail(p["beds"]), F.lit("beds")).when(
            F.exists(p["units"], lambda u: u["sqft"].isNull()), F.lit("sqft")
        ),
    )
    first_plan = F.try_element_at(F.filter(per_plan, lambda r: r.isNotNull()), F.lit(1))
    return F.when(rating_fails(page["rating"]), F.lit("rating")).otherwise(
        F.when(F.size(per_plan) > 0, first_plan)
    )


def page_fields(parsed: DataFrame) -> DataFrame:
    """Property-level fields of every parsed listing page (one row per page)."""
    p = F.col("page")
    url, pid = property_identity(F.col("url"))
    facts = building_facts(p["facts"])
    cols = [F.col("fetch_id"), url.alias("url"), pid.alias("id")]
    cols += [text_of(p[f]).alias(f) for f in PROPERTY_TEXT_FIELDS]
    cols += [facts[k].alias(k) for k in ("built", "units", "stories")]
    cols += [
        management_from_logo(p["logo_src"]).alias("management"),
        rating_value(p["rating"]).alias("rating"),
        review_count(p["reviews"]).alias("num_ratings"),
        rejection_reason(p).alias("reason"),
    ]
    extra = [F.col(c) for c in parsed.columns if c not in ("fetch_id", "url", "page")]
    return parsed.select(*cols, *extra, F.col("page.plans").alias("plans"))


def plan_rows(pages: DataFrame) -> DataFrame:
    """One row per active floor plan with ``plan_pos`` from 1, beds and baths."""
    exploded = pages.select("*", F.posexplode("plans").alias("_pos", "_plan")).drop("plans")
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_pos", "_plan")],
        (F.col("_pos") + 1).cast("int").alias("plan_pos"),
        beds_value(F.col("_plan.beds")).alias("unit_beds"),
        baths_value(F.col("_plan.baths")).alias("unit_baths"),
        F.col("_plan.units").alias("_units"),
    )


def unit_rows(plans: DataFrame, as_of: Column) -> DataFrame:
    """One row per unit of every plan with ``unit_pos`` from 1 and its unit fields."""
    exploded = plans.select("*", F.posexplode("_units").alias("_upos", "_unit")).drop("_units")
    u = F.col("_unit")
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_upos", "_unit")],
        (F.col("_upos") + 1).cast("int").alias("unit_pos"),
        F.when(u["unit_no"].isNotNull(), F.array_join(u["unit_no"], "")).alias("unit_no"),
        unit_price(u["price"], u["estimate"]).alias("unit_price"),
        unit_area(u["sqft"]).alias("unit_sqft"),
        availability(u["avail"], as_of).alias("unit_avail"),
    )


def latest_fetch_per_url(pages: DataFrame, url: Column, order: list[str], fetch_id: str = "fetch_id") -> DataFrame:
    """Keep each URL's latest fetch by ``order`` (descending); the rest are dropped.

    The latest fetch id per URL is a ``max_by`` aggregate, combined inside each
    task first, so a URL fetched very often does not land in one task; rows
    are then kept by a semi-join on the unique fetch id.
    """
    ranked = F.struct(*[F.col(c) for c in order])
    keep = pages.groupBy(url.alias("_url")).agg(F.max_by(F.col(fetch_id), ranked).alias("_keep"))
    return pages.join(keep, pages[fetch_id] == keep["_keep"], "left_semi")


def raw_text_columns(units: DataFrame) -> list[Column]:
    """Unit fields as raw snapshot text, in raw column order."""
    def txt(c: str) -> Column:
        return F.col(c).cast("string").alias(c)

    return [
        txt("id"), txt("url"), *[txt(c) for c in PROPERTY_TEXT_FIELDS],
        txt("built"), txt("units"), txt("stories"), txt("management"),
        txt("rating"), txt("num_ratings"), txt("unit_no"), txt("unit_beds"), txt("unit_baths"),
        txt("unit_price"), txt("unit_sqft"),
        compact_date_text(F.col("unit_avail")).alias("unit_avail"),
    ]


def search_page_fields(parsed: DataFrame) -> DataFrame:
    """Pager count and distinct listing links of every parsed search page."""
    pager = F.array_join(F.col("page.pager"), "")
    last = F.element_at(F.split(pager, " "), -1)
    n = F.when(last.rlike(r"^[0-9]+$"), last.try_cast("int"))
    return parsed.select(
        *[c for c in parsed.columns if c != "page"],
        F.when(n >= 1, n).otherwise(F.lit(1)).alias("page_count"),
        F.array_distinct(F.col("page.links")).alias("links"),
    )
