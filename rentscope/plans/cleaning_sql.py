"""The cleaning rules written as plain SQL, for checking the jobs.

These strings state what the jobs compute in a second, independent form:
DuckDB runs them over the same Parquet tables registered as views, and the
tests compare the results with the Spark jobs. Queries that take a run date
use the newest stored date, as the jobs do by default.
"""

from __future__ import annotations

from rentscope.schema import LEGACY_MISSING_COLUMNS, UNIT_COLUMNS

UNIT_COLS = ", ".join(UNIT_COLUMNS)
_LEGACY_COLS = ", ".join(
    f"CAST(NULL AS VARCHAR) AS {c}" if c in LEGACY_MISSING_COLUMNS else c for c in UNIT_COLUMNS
)


def trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')"


PLAIN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def whole_int(x: str) -> str:
    t = trimmed(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.]0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def decimal_half_up(x: str, p: int, s: int) -> str:
    t = trimmed(x)
    return f"CASE WHEN regexp_full_match({t}, '{PLAIN}') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"


def decimal_half_even(x: str, p: int, s: int) -> str:
    t = trimmed(x)
    return (f"CASE WHEN regexp_full_match({t}, '{PLAIN}') "
            f"THEN TRY_CAST(round_even(TRY_CAST({t} AS DECIMAL(38,18)), {s}) AS DECIMAL({p},{s})) END")


def eight_digit_date(x: str) -> str:
    t = f"split_part({trimmed(x)}, '.', 1)"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"


_TYPED = {
    "built": whole_int("built"),
    "units": whole_int("units"),
    "stories": whole_int("stories"),
    "num_ratings": whole_int("num_ratings"),
    "rating": decimal_half_up("rating", 4, 2),
    "unit_beds": decimal_half_up("unit_beds", 3, 1),
    "unit_baths": decimal_half_up("unit_baths", 3, 1),
    "unit_sqft": decimal_half_up("unit_sqft", 10, 2),
    "unit_price": decimal_half_even("unit_price", 10, 2),
    "unit_avail": eight_digit_date("unit_avail"),
}

TYPED_COLS = ",\n    ".join(f"{_TYPED[c]} AS {c}" if c in _TYPED else c for c in UNIT_COLUMNS)

# Raw rows of both layouts bound by name; the dates holding them; the newest one.
RAW_CTE = f"""raw AS (
  SELECT {UNIT_COLS}, snapshot_date, row_seq, landed_at FROM raw_units
  UNION ALL
  SELECT {_LEGACY_COLS}, snapshot_date, row_seq, landed_at FROM raw_units_legacy
),
dates AS (SELECT DISTINCT snapshot_date FROM raw WHERE snapshot_date IS NOT NULL),
params AS (SELECT max(snapshot_date) AS d FROM dates)"""

# Repeats dropped per date, then typed: every stored date's cleaned rows.
CLEAN_CTE = f"""{RAW_CTE},
dedup AS (
  SELECT snapshot_date, {UNIT_COLS}, min(row_seq) AS row_seq
  FROM raw GROUP BY snapshot_date, {UNIT_COLS}
),
clean AS (
  SELECT
    {TYPED_COLS},
    row_seq, snapshot_date
  FROM dedup
),
prev AS (
  SELECT snapshot_date AS run_date,
         lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM dates
),
loaded AS (SELECT * FROM clean WHERE id IS NOT NULL AND unit_no IS NOT NULL)"""

SAME_UNIT_COLS = " AND ".join(f"c.{x} IS NOT DISTINCT FROM lp.{x}" for x in UNIT_COLUMNS)

# Each row labelled new / updated / unchanged against its date's previous date.
LABELLED_CTE = f"""{CLEAN_CTE},
last_prev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) AS rn
    FROM clean
  ) WHERE rn = 1
),
labelled AS (
  SELECT c.*, pr.prev_date,
    CASE
      WHEN lp.snapshot_date IS NULL THEN 'new'
      WHEN {SAME_UNIT_COLS} THEN 'unchanged'
      ELSE 'updated'
    END AS change
  FROM clean c
  JOIN prev pr ON pr.run_date = c.snapshot_date
  LEFT JOIN last_prev lp
    ON lp.snapshot_date = pr.prev_date
   AND lp.id IS NOT DISTINCT FROM c.id
   AND lp.unit_no IS NOT DISTINCT FROM c.unit_no
)"""

CLEAN_COLS = UNIT_COLS + ", row_seq"


def canonical(x: str) -> str:
    """Comparison form of a text value in the legacy change log."""
    t = trimmed(x)
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN strftime(try_strptime({t}, '%Y%m%d'), '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({t}, '{PLAIN}') THEN regexp_replace(regexp_replace("
        f"CAST(round_even(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS VARCHAR), '([.][0-9]*?)0+$', '\\1'), '[.]$', '') END, "
        f"{t})"
    )
