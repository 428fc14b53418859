"""Expressions that turn raw text into numbers.

Each rule is written once as Spark SQL text over an input expression (a
column name or any SQL expression) and wrapped as a ``Column`` with
``F.expr``: a whole rule then costs one call to build, and it stays inside
Spark's expression engine (regex tests, ``try_cast``, ``bround``), compiled
into whole-stage code with the rest of a plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space removed before any number test.
EDGE_SPACE = r"^[ \t\n\r\f]+|[ \t\n\r\f]+$"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A plain decimal number whose fraction, if any, is all zeros.
WHOLE_NUMBER = r"^[+-]?[0-9]+([.]0*)?$"

# Wide enough to hold any value the serving types accept before rounding.
WIDE_DECIMAL = "decimal(38,18)"


def raw_literal(pattern: str) -> str:
    """A Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in pattern:
        raise ValueError("pattern may not contain a single quote")
    return f"r'{pattern}'"


def strip_edges_sql(x: str) -> str:
    return f"regexp_replace({x}, {raw_literal(EDGE_SPACE)}, '')"


def plain_decimal_sql(x: str) -> str:
    """The trimmed text when it is a plain decimal number, else null."""
    t = strip_edges_sql(x)
    return f"CASE WHEN {t} RLIKE {raw_literal(PLAIN_DECIMAL)} THEN {t} END"


def whole_int_sql(x: str) -> str:
    """Whole numbers (``2024`` or ``2024.0``) as INT; fractions, junk and overflow give null."""
    t = strip_edges_sql(x)
    return (f"CASE WHEN {t} RLIKE {raw_literal(WHOLE_NUMBER)} "
            f"THEN try_cast(regexp_extract({t}, {raw_literal('^([+-]?[0-9]+)')}, 1) AS INT) END")


def decimal_half_up_sql(x: str, precision: int, scale: int) -> str:
    """A plain decimal at the type's scale, rounded half away from zero; null outside the type."""
    return f"try_cast({plain_decimal_sql(x)} AS DECIMAL({precision},{scale}))"


def decimal_half_even_sql(x: str, precision: int, scale: int) -> str:
    """A plain decimal rounded half to even at ``scale`` places; null outside the type."""
    exact = f"try_cast({plain_decimal_sql(x)} AS {WIDE_DECIMAL})"
    return f"try_cast(bround({exact}, {scale}) AS DECIMAL({precision},{scale}))"


def canonical_number_sql(x: str) -> str:
    """Shortest text of a plain decimal rounded half to even at 2 places; null if not a number."""
    rounded = f"CAST(bround(try_cast({plain_decimal_sql(x)} AS {WIDE_DECIMAL}), 2) AS STRING)"
    no_zeros = f"regexp_replace({rounded}, {raw_literal('([.][0-9]*?)0+$')}, '$1')"
    return f"regexp_replace({no_zeros}, {raw_literal('[.]$')}, '')"


def strip_edges(x: str) -> Column:
    return F.expr(strip_edges_sql(x))


def to_whole_int(x: str) -> Column:
    return F.expr(whole_int_sql(x))


def to_decimal_half_up(x: str, precision: int, scale: int) -> Column:
    return F.expr(decimal_half_up_sql(x, precision, scale))


def to_decimal_half_even(x: str, precision: int, scale: int) -> Column:
    return F.expr(decimal_half_even_sql(x, precision, scale))


def canonical_number(x: str) -> Column:
    return F.expr(canonical_number_sql(x))
