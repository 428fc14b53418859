"""Page parsing and listing field rules, on pages rendered by the test.

All page content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gc

import pyarrow as pa
import pytest

from rentscope.functions.html import Element, Selector, extract_page, parse
from rentscope.operators import extract as X
from rentscope.plans import pages
from tables import write_tables

FETCHED = dt.datetime(2025, 9, 23, 10, 0)
URL = "https://listings.example.com/maple-court/p1/"

UNIT = """<li class="unitContainer js-unitContainerV3">
    <div class="unitColumn column"><span>Unit</span><span>{unit_no}</span></div>
    <div class="pricingColumn column">{price}</div>
    {sqft}
    <div class="availableColumn column"><div class="availableColumnInnerContainer">
      <span><span>availability</span> {avail}</span>
    </div></div>
  </li>"""

PRICE = "<span>price</span><span>{}</span>"
ESTIMATE = '<div class="rent-estimate-button js-view-rent-estimate"><span>{}</span></div>'
SQFT = '<div class="sqftColumn column"><span>square feet</span><span>{}</span></div>'


def unit_html(unit_no="007", price=PRICE.format("$1,450"), sqft="1,000", avail="Oct 3"):
    return UNIT.format(unit_no=unit_no, price=price, sqft="" if sqft is None else SQFT.format(sqft), avail=avail)


def plan_html(units, beds="2 Beds", baths="1.5 Baths", active=True):
    rooms = "".join(f"<span>{t}</span>" for t in (beds, baths) if t is not None)
    tab = "tab-section active" if active else "tab-section"
    return (f'<div class="{tab}"><div class="pricingGridItem multiFamily hasUnitGrid">'
            f'<span class="detailsTextWrapper">{rooms}</span><ul>{"".join(units)}</ul></div></div>')


def page_html(plans=None, rating="4.5", logo=' src="https://img.example.com/a/blue-door-homes-logo.png"',
              facts="<p>Built in 1998</p><p>120 units/4 stories</p>", name=" Maple Court "):
    plans = plans if plans is not None else [plan_html([unit_html()])]
    return f"""<html><head><script>var x = "<h1 class='propertyName'>no</h1>";</script></head><body>
<div id="breadcrumbs-container"><a data-type="neighborhood">Elm Park</a></div>
<h1 class="propertyName">{name}</h1>
<div class="propertyAddressContainer"><h2>
  <span class="delivery-address"><span>12 Oak St</span></span>
  <span>Springfield</span>
  <span class="stateZipContainer"><span>MA</span><span>01103</span></span>
</h2></div>
<div class="phoneNumber"><span>555-0100</span></div>
<img class="logo"{logo}>
<section class="feesSection feesSectionV2"><div id="profileV2FeesWrapper">{facts}</div></section>
<section id="reviewsSection">
  <div class="averageRating">{rating}</div>
  <div class="ratingReviewsWrapper"><p class="renterReviewsLabel">12 Renter Reviews</p></div>
</section>
{"".join(plans)}
</body></html>"""


def extract(spark, htmls):
    rows = [(i, URL.replace("p1", f"p{i + 1}"), h, FETCHED) for i, h in enumerate(htmls)]
    folder = write_tables(spark, pages=rows)
    return folder


def test_template_page_gives_the_known_row(spark):
    folder = extract(spark, [page_html()])
    (row,) = pages.extract_listing_units(spark, folder, FETCHED.date()).collect()
    got = [row[c] for c in row.__fields__]
    assert got == ["p1", URL, "Maple Court", "555-0100", "12 Oak St", "Springfield", "MA", "01103", "Elm Park",
                   "1998", "120", "4", "blue door homes", "4.5", "12", "007", "2", "1.5", "1450", "1000",
                   "20251003", 0]


def test_field_rules(spark):
    units = [
        unit_html(unit_no="a", price=ESTIMATE.format("$1,450"), avail="Now"),
        unit_html(unit_no="b", price=PRICE.format("Call for Rent") + ESTIMATE.format("$900"), avail="Jan 5"),
        unit_html(unit_no="c", price=PRICE.format("$1,499.50"), sqft="600 - 700", avail="Sept 22"),
        unit_html(unit_no="d", sqft="1,137", avail="Feb 29"),
        unit_html(unit_no="e", avail="Jan 5, 2026"),
    ]
    html = page_html(plans=[plan_html(units, beds="Studio", baths="Shared"),
                            plan_html([unit_html(unit_no="f")], beds=None, baths=None),
                            plan_html([unit_html(unit_no="g")], active=False)],
                     logo=' src="/a/logo.png"', facts="<p>1,200 units</p><p>1 story</p>")
    folder = extract(spark, [html])
    rows = {r["unit_no"]: r for r in pages.extract_listing_units(spark, folder, FETCHED.date()).collect()}
    assert set(rows) == {"a", "b", "c", "d", "e", "f"}
    assert [rows[k]["unit_price"] for k in "abcd"] == ["1450", None, None, "1450"]
    assert [rows[k]["unit_avail"] for k in "abcde"] == ["20250923", "20250105", None, None, None]
    assert [rows[k]["unit_sqft"] for k in "cd"] == [None, "1137"]
    assert (rows["a"]["unit_beds"], rows["a"]["unit_baths"]) == ("0", None)
    assert (rows["f"]["unit_beds"], rows["f"]["unit_baths"]) == ("0", "0.0")
    assert rows["a"]["management"] is None and rows["a"]["built"] is None
    assert (rows["a"]["units"], rows["a"]["stories"]) == ("200", None)
    assert sorted(r["row_seq"] for r in rows.values()) == list(range(6))


def test_no_break_spaces_before_words(spark):
    plans = [plan_html([unit_html()], beds="2&nbsp;Beds", baths="1.5&nbsp;Baths")]
    html = page_html(plans=plans, facts="<p>Built in&nbsp;2019</p><p>120&nbsp;units/4&nbsp;stories</p>")
    folder = extract(spark, [html.replace("12 Renter", "12&nbsp;Renter")])
    row = pages.extract_listing_units(spark, folder, FETCHED.date()).first()
    assert [row[c] for c in ("unit_beds", "unit_baths", "built", "units", "stories", "num_ratings")] == [
        "2", "1.5", "2019", "120", "4", "12"
    ]
    folder = extract(spark, [page_html(plans=[plan_html([unit_html()], beds="1.5&nbsp;Beds")])])
    assert [r["reason"] for r in pages.reject_bad_pages(spark, folder).collect()] == ["beds"]


def test_bad_pages_are_rejected_whole(spark):
    htmls = [
        page_html(rating="N/A"),
        page_html(plans=[plan_html([unit_html()], beds="1.5 Beds")]),
        page_html(plans=[plan_html([unit_html(), unit_html(sqft=None)])]),
        page_html(plans=[plan_html([unit_html(sqft=None)], beds="1.5 Beds")], rating="N/A"),
        page_html(plans=[plan_html([unit_html(sqft=None)]), plan_html([], beds="1.5 Beds")]),
        page_html(),
    ]
    folder = extract(spark, htmls)
    reasons = {r["fetch_id"]: r["reason"] for r in pages.reject_bad_pages(spark, folder).collect()}
    assert reasons == {0: "rating", 1: "beds", 2: "sqft", 3: "rating", 4: "sqft"}
    kept = pages.extract_listing_units(spark, folder, FETCHED.date()).collect()
    assert [r["id"] for r in kept] == ["p6"]


def test_latest_fetch_of_a_url_wins(spark):
    first = page_html(name="Old")
    second = page_html(name="New")
    rows = [(1, URL, first, FETCHED), (2, URL + "  ", second, FETCHED + dt.timedelta(hours=1))]
    folder = write_tables(spark, pages=rows)
    (row,) = pages.extract_listing_units(spark, folder, FETCHED.date()).collect()
    assert row["name"] == "New" and row["url"] == URL


def test_search_pages(spark):
    html = ('<p class="searchResults"><span>Page 1 of 3</span></p>'
            f'<a class="property-link" href="{URL}">photo</a><a class="property-link" href="{URL}">title</a>'
            '<a class="property-link">no href</a>')
    base = "https://listings.example.com/search/x/"
    rows = [(base + "1/", html, FETCHED), (base + "2/", html, FETCHED),
            (base + "1/", "<p>no pager</p>", FETCHED + dt.timedelta(days=1))]
    folder = write_tables(spark, search_pages=rows)
    enum = pages.enumerate_search_pages(spark, folder).collect()
    assert sorted((r["fetch_date"].day, r["page_no"], r["page_url"][-2:]) for r in enum) == [
        (23, 1, "1/"), (23, 2, "2/"), (23, 3, "3/"), (24, 1, "1/")]
    links = pages.harvest_listing_links(spark, folder).collect()
    assert len(links) == 2 and {r["link"] for r in links} == {URL}
    crawled = {(r["fetch_date"].day, r["link"]): r["occurrences"] for r in pages.crawl_listing_links(spark, folder).collect()}
    assert crawled == {(23, URL): 2}


def test_selector_engine():
    root = parse('<div class="a b"><p>x &amp; y</p><span>1</span><span id="s">2<br>3</span></div>'
                 "<!-- <span>no</span> --><script>'<span>no</span>'</script><p>z")
    assert Selector.compile("div.a.b > span:nth-child(3)").select_one(root).text_nodes() == ["2", "3"]
    assert Selector.compile("div span#s").select_one(root).attrs["id"] == "s"
    assert Selector.compile("div p").select_one(root).text_nodes() == ["x & y"]
    assert [e.text_nodes() for e in Selector.compile("p").select(root)] == [["x & y"], ["z"]]
    assert len(Selector.compile("span").select(root)) == 2
    with pytest.raises(ValueError):
        Selector.compile("div:hover")


def test_a_parsed_page_is_freed_at_once():
    spec = X.LISTING_PAGE_SPEC.compiled()
    gc.collect()
    gc.disable()
    try:
        assert extract_page(plan_html([unit_html()]), spec)["plans"]
        assert not any(isinstance(x, Element) for x in gc.get_objects())
    finally:
        gc.enable()


def test_fields_leave_a_batch_a_few_pages_at_a_time():
    page = pa.struct([("plans", pa.list_(pa.struct([("beds", pa.list_(pa.string()))])))])
    batch = pa.record_batch({"fetch_id": list(range(100)), "html": [plan_html([unit_html()])] * 99 + [None]})
    schema = pa.schema([("fetch_id", pa.int64()), ("page", page)])
    parts = list(X.parsed_slices(batch, "html", ["fetch_id"], X.LISTING_PAGE_SPEC.compiled(), schema))
    assert max(p.num_rows for p in parts) <= X.PAGES_AT_ONCE < 100
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["fetch_id"] for r in rows] == list(range(100))
    assert rows[0]["page"]["plans"] == [{"beds": ["2 Beds"]}] and rows[99]["page"] is None
