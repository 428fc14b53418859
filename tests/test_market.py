"""Market reports against their SQL, or against plain Python where SQL can't state them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from rentscope.operators import nearest, rent_index, shifts
from rentscope.plans import market
from support import assert_same_rows

JOBS = {
    "vacancies": (market.vacancy_rates, market.VACANCY_RATES_SQL),
    "time": (market.time_on_market, market.TIME_ON_MARKET_SQL),
    "similar": (market.similar_units, market.SIMILAR_UNITS_SQL),
    "shifts": (market.rent_shifts, market.RENT_SHIFTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_report(spark, tables_small, tables_odd, name):
    job, sql = JOBS[name]
    for folder in (tables_small, tables_odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_nearest_rows_match_all_pairs(spark):
    pick = random.Random(4)
    rows = []
    for i in range(700):
        far = 10 ** pick.randint(1, 5)
        place = (pick.randrange(far), Decimal(pick.randrange(8)) / 4) if i % 3 else (500, 1)
        rows.append((pick.choice("AAAB"), f"p{pick.choice([0, 0, 0, pick.randrange(60)])}", str(i), *map(Decimal, place)))
    frame = spark.createDataFrame(rows, "city string, id string, unit string, rent decimal(10,2), area decimal(10,2)")
    found = nearest.nearest(frame, ["city"], ("rent", "area"), "id", ["id", "unit"], 5).collect()
    assert len(found) == len(rows)
    for r in found:
        others = [
            (abs(r["rent"] - o[3]) + abs(r["area"] - o[4]), o[1], o[2]) for o in rows if o[0] == r["city"] and o[1] != r["id"]
        ]
        assert [tuple(n) for n in r["near"] or []] == sorted(others)[:5]


def test_rent_index_matches_a_fit_of_all_effects(spark):
    pick = random.Random(2)
    months = [dt.date(2025, m, 1) for m in range(1, 9)]
    rows = []
    for home in range(60):
        # Homes of the later half are never listed in the earlier one, so the months fall into two sets.
        own = months[:4] if home % 2 else months[4:7]
        for month in pick.sample(own, pick.randint(1, 3)):
            rows += [("A", None, str(home), month, Decimal(pick.randint(900, 2000)))] * pick.randint(1, 2)
    rows += [("A", None, "alone", months[7], Decimal(1000)), ("B", "x", "1", months[0], Decimal(1000)), ("B", "x", "1", months[1], Decimal(1100)), ("B", "x", "2", months[0], Decimal(900))]
    frame = spark.createDataFrame(rows, "city string, state string, home string, month date, rent decimal(10,2)")
    found = {(r["city"], r["month"]): r for r in rent_index.rent_index(frame, ["city", "state"], ["home"]).collect()}
    assert [round(found["B", m]["rent_index"], 9) for m in months[:2]] == [100, 110]
    own = [r for r in rows if r[0] == "A"]
    homes = sorted({r[2] for r in own})
    design = np.zeros((len(own), len(homes) + 8))
    for i, r in enumerate(own):
        design[i, homes.index(r[2])] = design[i, len(homes) + months.index(r[3])] = 1
    effects = np.linalg.lstsq(design, np.log([float(r[4]) for r in own]), rcond=None)[0][len(homes) :]
    for k, month in enumerate(months):
        base = 0 if k < 4 else 4 if k < 7 else 7
        row = found["A", month]
        assert row["base_month"] == months[base]
        assert row["rent_index"] == pytest.approx(100 * np.exp(effects[k] - effects[base]))
        assert row["unit_count"] == len({r[2] for r in own if r[3] == month})


def test_rent_index_and_relisted_on_tables(spark, tables_odd):
    assert market.rent_index(spark, tables_odd).where("rent_index <= 0").count() == 0
    rows = market.relisted_properties(spark, tables_odd).collect()
    assert len({r["new_id"] for r in rows}) == len(rows)
    assert all(r["last_seen"] < r["first_seen"] for r in rows)


def test_replaced_properties_match_all_pairs(spark):
    pick = random.Random(6)
    rows = []
    for i in range(60):
        start, street = pick.randrange(40), pick.choice(["1 Oak St", "1  OAK st ", "2 Elm St", None])
        rows += [(f"p{i}", "1", street, "Town", "MA", "01", dt.date(2025, 1, 1) + dt.timedelta(start + k)) for k in range(pick.randint(1, 9))]
    frame = spark.createDataFrame(rows, "id string, unit_no string, address string, city string, state string, zip string, date date")
    dates, places = defaultdict(list), defaultdict(set)
    for r in rows:
        dates[r[0]].append(r[6])
        if r[2]:
            places[r[0]].add(" ".join(r[2].lower().split()))
    want = set()
    for new in dates:
        gone = [(-max(dates[o]).toordinal(), o) for o in dates if places[o] & places[new] and max(dates[o]) < min(dates[new])]
        if gone:
            old = min(gone)[1]
            want.add((new, old, max(dates[old]), min(dates[new])))
    assert {tuple(r) for r in market.replaced_properties(frame).collect()} == want and len(want) > 10


def test_level_shifts(spark):
    series = {
        "up and down": [10, 11, 10, 11, 20, 21, 20, 21, 5, 6, 5, 6],
        "one odd day": [10, 11, 10, 11, 30, 10, 11, 10, 11, 10],
        "small change": [1000, 1001, 1000, 1005, 1006, 1005],
        "with gaps": [10, None, 10, 10, None, 8, 8, None, 8],
        "too short": [1, 1, 9, 9],
        None: [3, 3, 3, 4, 4, 4],
    }
    rows = [(name, i, v if v is None else Decimal(v)) for name, values in series.items() for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "name string, day int, price decimal(12,2)")
    found = shifts.level_shifts(frame, ["name"], "day", "price", 3, 2).collect()
    assert {(r["name"], r["day"]): (round(r["level_before"], 3), round(r["level_after"], 3)) for r in found} == {
        ("up and down", 4): (10.667, 20.333), ("up and down", 8): (20.667, 5.333), ("with gaps", 5): (10, 8), (None, 3): (3, 4),
    }
    assert shifts.level_shifts(frame.where("day < 0"), ["name"], "day", "price", 3, 2).count() == 0
