"""The Spark extraction against a plain-Python reading of the same field rules.

Every listing page of a fetch date is parsed here with the same tree builder
and selectors, and the field rules are applied row by row in Python; the
result must equal the Spark job's rows exactly, dirty pages included.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from rentscope.functions.html import extract_page
from rentscope.operators.extract import LISTING_PAGE_SPEC
from rentscope.plans import pages

PLAIN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def text(nodes):
    if nodes is None:
        return None
    joined = "".join(nodes)
    return joined or None


def first_int(pattern, s):
    m = re.search(pattern, s)
    return str(int(m.group(1))) if m and int(m.group(1)) < 2**31 else None


def management(src):
    if src is None:
        return None
    parts = re.split(r"[/.]", src)
    if len(parts) < 2:
        return None
    words = parts[-2].replace("-", " ").split(" ")[:-1]
    return " ".join(words) or None


def beds(nodes):
    if nodes is None:
        return 0
    m = re.search(r"(\d+(\.\d+)?)\s+Bed", "".join(nodes))
    if not m:
        return 0
    return None if "." in m.group(1) else int(m.group(1))


def baths(nodes):
    if nodes is None:
        return 0.0
    m = re.search(r"(\d+(\.\d+)?)\s+Bath", "".join(nodes))
    return float(m.group(1)) if m else None


def digits(s, drop):
    for ch in drop:
        s = s.replace(ch, "")
    return str(int(s)) if re.fullmatch(r"[0-9]+", s) else None


def avail(nodes, fetch_day):
    if nodes is None:
        return None
    label = nodes[-1] if nodes else ""
    last = label.split(" ")[-1]
    if re.fullmatch(r"[0-9]+", last):
        m = re.fullmatch(r"([A-Za-z]{3})\s+([0-9]{1,2})", label)
        if not m:
            return None
        try:
            return dt.datetime.strptime(f"{fetch_day.year} {m.group(1)} {m.group(2)}", "%Y %b %d").strftime("%Y%m%d")
        except ValueError:
            return None
    if last == "Now":
        return fetch_day.strftime("%Y%m%d")
    return None


def reason(page):
    rating = page["rating"]
    if rating is not None and not PLAIN.fullmatch("".join(rating)):
        return "rating"
    for plan in page["plans"]:
        if beds(plan["beds"]) is None:
            return "beds"
        if any(u["sqft"] is None for u in plan["units"]):
            return "sqft"
    return None


def expected_rows(fetched: list[tuple], day: dt.date) -> list[tuple]:
    spec = LISTING_PAGE_SPEC.compiled()
    latest = {}
    for fetch_id, url, html, fetched_at in fetched:
        key = url.strip()
        if key not in latest or (fetched_at, fetch_id) > latest[key][0]:
            latest[key] = ((fetched_at, fetch_id), fetch_id, key, html)
    out = []
    for (order, fetch_id, url, html) in sorted(latest.values()):
        page = extract_page(html, spec)
        if reason(page) is not None:
            continue
        segs = url.split("/")
        pid = segs[-2] if len(segs) >= 2 else None
        facts = "|".join(page["facts"] or [])
        rating = text(page["rating"])
        prop = [
            pid, url, *[text(page[f]) for f in ("name", "tel", "address", "city", "state", "zip", "neighborhood")],
            first_int(r"Built in\s+(\d+)", facts), first_int(r"(\d+)\s+units", facts),
            first_int(r"(\d+)\s+stories", facts), management(page["logo_src"]),
            repr(float(rating)) if rating is not None else None,
            first_int(r"(\d+)\s+Renter Reviews", "".join(page["reviews"] or [])),
        ]
        for plan in page["plans"]:
            b, ba = beds(plan["beds"]), baths(plan["baths"])
            for u in plan["units"]:
                price_nodes = u["price"] if u["price"] is not None else u["estimate"]
                out.append(tuple(prop) + (
                    "".join(u["unit_no"]) if u["unit_no"] is not None else None,
                    str(b), None if ba is None else repr(ba),
                    digits("".join(price_nodes), "$,") if price_nodes is not None else None,
                    digits("".join(u["sqft"]), ","),
                    avail(u["avail"], day),
                ))
    return [row + (i,) for i, row in enumerate(out)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_extraction_matches_python_rules(spark, tables_small, tables_odd, which):
    folder = tables_small if which == "small" else tables_odd
    listing = spark.read.parquet(f"{folder}/listing_pages.parquet")
    days = sorted({r["d"] for r in listing.selectExpr("to_date(fetched_at) AS d").distinct().collect()})
    for day in days:
        fetched = [
            (r["fetch_id"], r["url"], r["html"], r["fetched_at"])
            for r in listing.where(f"to_date(fetched_at) = DATE '{day.isoformat()}'").collect()
        ]
        got = [tuple(r) for r in pages.extract_listing_units(spark, folder, day).collect()]
        want = expected_rows(fetched, day)
        assert sorted(got, key=lambda r: r[-1]) == want
