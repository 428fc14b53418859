"""Rendering random unit rows into listing pages and extracting them gives the rows back.

All rows and pages here are generated by the test.
"""

from __future__ import annotations

import datetime as dt
import html
import random

from rentscope.plans import pages
from tables import write_tables

FETCHED = dt.datetime(2025, 9, 23, 9, 0)
WORDS = ["Oak", "Café", "Pine & Pebble", "Ünïty", "North <Point>", "Elm", "Lakeside \"Lofts\"", "Quay"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def esc(text: str) -> str:
    return html.escape(text, quote=True)


def random_property(rng: random.Random, i: int):
    prop = {
        "id": f"p{i:04d}",
        "name": f"{rng.choice(WORDS)} {rng.choice(WORDS)} {i}",
        "tel": f"555-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}",
        "address": f"{rng.randint(1, 9999)} {rng.choice(WORDS)} St",
        "city": rng.choice(WORDS),
        "state": rng.choice(["NY", "TX", "WA"]),
        "zip": f"{rng.randint(0, 99999):05d}",
        "neighborhood": rng.choice(WORDS),
        "built": str(rng.randint(1900, 2024)),
        "units": str(rng.randint(10, 900)),
        "stories": str(rng.randint(2, 40)),
        "management": " ".join(rng.choice(["blue", "door", "north", "path", "homes"]) for _ in range(rng.randint(1, 3))),
        "rating": str(rng.randint(10, 50) / 10),
        "num_ratings": str(rng.randint(2, 999)),
    }
    plans = []
    for _ in range(rng.randint(1, 3)):
        beds, baths = rng.randint(0, 4), rng.randint(2, 8) / 2
        units = []
        for _ in range(rng.randint(1, 4)):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 364))
            units.append({
                "unit_no": f"{rng.choice(['A', 'B', ''])}{rng.randint(1, 9999)}",
                "unit_price": str(rng.randint(500, 9000)),
                "unit_sqft": str(rng.randint(200, 2500)),
                "unit_avail": day,
            })
        plans.append((beds, baths, units))
    return prop, plans


def render(prop, plans) -> str:
    logo = "-".join(prop["management"].split(" ")) + "-logo.png"
    plan_html = []
    for beds, baths, units in plans:
        bed_text = "Studio" if beds == 0 else f"{beds} Beds"
        unit_html = "".join(
            f'<li class="unitContainer js-unitContainerV3">'
            f'<div class="unitColumn column"><span>Unit</span><span>{esc(u["unit_no"])}</span></div>'
            f'<div class="pricingColumn column"><span>price</span><span>${int(u["unit_price"]):,}</span></div>'
            f'<div class="sqftColumn column"><span>sq ft</span><span>{int(u["unit_sqft"]):,}</span></div>'
            f'<div class="availableColumn column"><div class="availableColumnInnerContainer">'
            f'<span><span>availability</span> {MONTHS[u["unit_avail"].month - 1]} {u["unit_avail"].day}</span>'
            f"</div></div></li>"
            for u in units
        )
        plan_html.append(
            '<div class="tab-section active"><div class="pricingGridItem multiFamily hasUnitGrid">'
            f'<span class="detailsTextWrapper"><span>{bed_text}</span><span>{baths} Baths</span></span>'
            f"<ul>{unit_html}</ul></div></div>"
        )
    return (
        f'<html><body><div id="breadcrumbs-container"><a data-type="neighborhood">{esc(prop["neighborhood"])}</a></div>'
        f'<h1 class="propertyName">\n  {esc(prop["name"])} </h1>'
        f'<div class="propertyAddressContainer"><h2><span class="delivery-address"><span>{esc(prop["address"])}</span></span>'
        f'<span>{esc(prop["city"])}</span><span class="stateZipContainer"><span>{prop["state"]}</span>'
        f'<span>{prop["zip"]}</span></span></h2></div>'
        f'<div class="phoneNumber"><span>{prop["tel"]}</span></div>'
        f'<img class="logo" src="https://img.example.test/a/{logo}">'
        f'<section class="feesSection feesSectionV2"><div id="profileV2FeesWrapper"><p>Built in {prop["built"]}</p>'
        f'<p>{prop["units"]} units/{prop["stories"]} stories</p></div></section>'
        f'<section id="reviewsSection"><div class="averageRating">{prop["rating"]}</div>'
        f'<div class="ratingReviewsWrapper"><p class="renterReviewsLabel">{prop["num_ratings"]} Renter Reviews</p></div>'
        f"</section>{''.join(plan_html)}</body></html>"
    )


def test_render_then_extract_round_trip(spark):
    rng = random.Random(20250923)
    rows, expected = [], []
    for i in range(40):
        prop, plans = random_property(rng, i)
        url = f"https://listings.example.test/slug-{i}/{prop['id']}/"
        rows.append((i, url, render(prop, plans), FETCHED + dt.timedelta(minutes=i)))
        for beds, baths, units in plans:
            for u in units:
                expected.append((
                    prop["id"], url, prop["name"], prop["tel"], prop["address"], prop["city"], prop["state"],
                    prop["zip"], prop["neighborhood"], prop["built"], prop["units"], prop["stories"],
                    prop["management"], prop["rating"], prop["num_ratings"], u["unit_no"], str(beds), str(baths),
                    u["unit_price"], u["unit_sqft"], u["unit_avail"].strftime("%Y%m%d"),
                ))
    folder = write_tables(spark, pages=rows)
    got = pages.extract_listing_units(spark, folder, FETCHED.date()).orderBy("row_seq").collect()
    assert [tuple(r)[:-1] for r in got] == expected
    assert [r["row_seq"] for r in got] == list(range(len(expected)))
