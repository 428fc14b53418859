"""Offers to saved searches that are cheaper than all earlier ones, without pairing every search with every offer.

An offer matters to a search only while none before it was as cheap, which few
of its offers are. Offers are dealt to a fixed number of parts, and each search
asks every part for its record lows. The record lows of all parts together hold
those of the whole, so only they are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators import search

PARTS = 16
# Offers in a row that are compared with a search one by one.
RUN = 64
# Searches of a part that are answered at a time.
SEARCHES_AT_ONCE = 16384
# Above every price, in cents.
NO_PRICE = 1 << 62


def positions_of_lows(prices, first, low, high):
    """Where ``prices`` fall below all earlier ones of a search, as arrays of search and position.

    A search counts the prices from position ``first`` on that are at least
    ``low`` and below ``high``. The prices are halved again and again; a half goes
    on only with the searches that have a new low in it.
    """
    import numpy as np

    high, found = high.copy(), [(np.empty(0, np.int64), np.empty(0, np.int64))]
    halves = [(0, len(prices), np.arange(len(first)))]
    while halves:
        start, end, asking = halves.pop()
        asking = asking[first[asking] < end]
        if end - start > RUN:
            ordered = np.append(np.sort(prices[start:end]), NO_PRICE)
            asking = asking[ordered[np.searchsorted(ordered, low[asking])] < high[asking]]
            if len(asking):
                middle = (start + end) // 2
                halves += [(middle, end, asking), (start, middle, asking)]  # the earlier half comes off first
            continue
        here, lowest = prices[start:end], high[asking, None]
        counts = (np.arange(start, end) >= first[asking, None]) & (here >= low[asking, None])
        lowest = np.minimum.accumulate(np.hstack([lowest, np.where(counts, here, NO_PRICE)]), axis=1)
        who, at = np.nonzero(lowest[:, 1:] < lowest[:, :-1])
        found.append((asking[who], start + at))
        high[asking] = lowest[:, -1]
    return tuple(np.concatenate(part) for part in zip(*found))


def lows_of_part(offers, searches):
    """The record lows of each search among the offers of one part, both as Arrow tables."""
    import numpy as np
    import pyarrow as pa

    offers = offers.sort_by([("landed_at", "ascending"), ("cents", "ascending")])
    times, prices = offers["landed_at"].cast("int64").to_numpy(), offers["cents"].to_numpy()
    found = []
    for start in range(0, max(searches.num_rows, 1), SEARCHES_AT_ONCE):
        some = searches.slice(start, SEARCHES_AT_ONCE)
        first = np.searchsorted(times, some["created_at"].cast("int64").to_numpy())
        who, at = positions_of_lows(prices, first, some["low"].to_numpy(), some["high"].to_numpy())
        asked, offered = some.select(["search_id", "_bed", "_bath"]).take(who), offers.select(["landed_at", "cents"]).take(at)
        found.append(pa.table([*asked.columns, *offered.columns], [*asked.column_names, *offered.column_names]))
    return pa.concat_tables(found)


def record_lows(units: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id``, ``landed_at`` and ``offer`` of each search's matches that are as cheap as all before them.

    ``units`` are priced units with their ``landed_at``; those that landed before the search was
    created don't count. ``offer`` is the first of a time's cheapest matches, by price, date and row.
    """
    units = units.withColumn("cents", (F.col("unit_price") * 100).cast("long"))
    part = F.pmod(F.hash("landed_at", "snapshot_date", "row_seq", "id", "unit_no"), F.lit(PARTS)).alias("_part")
    offers = search.by_room_choice(units.where("landed_at IS NOT NULL").select("unit_beds", "unit_baths", "landed_at", "cents", part))
    highest = search.highest_rent(F.col("rent_min"), F.col("rent_max"))
    created = F.min("created_at").over(Window.partitionBy("search_id")).cast(units.schema["landed_at"].dataType)
    wanted = searches.where("search_id IS NOT NULL").select(
        "search_id", F.col("beds").alias("_bed"), F.col("baths").alias("_bath"), created.alias("created_at"),
        F.coalesce(F.ceil(F.col("rent_min") * 100).cast("long"), F.lit(-NO_PRICE)).alias("low"),
        F.coalesce(F.floor(highest * 100).cast("long") + 1, F.lit(NO_PRICE)).alias("high"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"),
    ).where("created_at IS NOT NULL")
    place = ["_bed", "_bath", "landed_at", "cents"]
    types = {**dict(wanted.dtypes), **dict(offers.dtypes)}
    group = ["_bed", "_bath", "_part"]
    lows = offers.drop("unit_beds", "unit_baths").groupBy(*group).cogroup(wanted.groupBy(*group)).applyInArrow(
        lows_of_part, ", ".join(f"{c} {types[c]}" for c in ["search_id", *place])
    )
    earlier = Window.partitionBy("search_id").orderBy("landed_at", "cents").rowsBetween(Window.unboundedPreceding, -1)
    lows = lows.withColumn("_lowest", F.min("cents").over(earlier)).where("_lowest IS NULL OR cents <= _lowest")
    lows = lows.select("search_id", *place).distinct().checkpoint()
    fits = [
        F.array_contains(search.room_choices(F.col("unit_beds"), search.BED_AT_LEAST), F.col("_bed")),
        F.array_contains(search.room_choices(F.col("unit_baths"), search.BATH_AT_LEAST), F.col("_bath")),
    ]
    offer = F.min(F.struct("unit_price", "snapshot_date", "row_seq", "id", "unit_no", "url")).alias("offer")
    cheapest = units.join(lows.select(*place).distinct(), ["landed_at", "cents"]).where(fits[0] & fits[1]).groupBy(*place).agg(offer)
    return lows.join(cheapest, place).groupBy("search_id", "landed_at").agg(F.min("offer").alias("offer"))
