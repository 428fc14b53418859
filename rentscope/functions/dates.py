"""Column expressions for the dates found in raw rows and listing pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.numbers import raw_literal, strip_edges_sql


def eight_digit_date_sql(x: str) -> str:
    """Text cut at the first ``.``, kept only as a real ``yyyyMMdd`` date.

    ``20250922.0`` gives 2025-09-22; ``2025-09-22``, ``20251341`` and ``nan`` give null.
    """
    t = f"substring_index({strip_edges_sql(x)}, '.', 1)"
    return f"CASE WHEN {t} RLIKE {raw_literal('^[0-9]{8}$')} THEN try_to_date({t}, 'yyyyMMdd') END"


def eight_digit_date(x: str) -> Column:
    return F.expr(eight_digit_date_sql(x))


def month_day_label(label: Column, as_of: Column) -> Column:
    """Availability label to a date, relative to the date ``as_of``.

    A label ending in digits is read as ``<year of as_of> Mon D`` (English
    three-letter month, any case); a label ending in ``Now`` is ``as_of``; any
    other label gives null. Invalid days such as ``Feb 29`` in 2025 give null.
    """
    last_word = F.element_at(F.split(label, " "), -1)
    month_day = F.regexp_extract(label, r"^([A-Za-z]{3})\s+([0-9]{1,2})$", 0)
    parsed = F.try_to_date(
        F.concat(F.year(as_of).cast("string"), F.lit(" "),
                 F.regexp_replace(month_day, r"\s+", " ")),
        "yyyy MMM d",
    )
    return (
        F.when(last_word.rlike(r"^[0-9]+$"), F.when(month_day != "", parsed))
        .when(last_word == "Now", as_of)
    )


def compact_date_text(d: Column) -> Column:
    """A date as ``yyyyMMdd`` text, the raw snapshot form."""
    return F.date_format(d, "yyyyMMdd")
