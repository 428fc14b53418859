"""Jobs reporting new, updated and removed-price units between snapshots,
and merging snapshots into the legacy current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.clean import canonical_value_sql
from rentscope.operators.history import (
    NEW,
    UPDATED,
    change_counts,
    change_log,
    label_changes,
    label_history,
    last_row_per_key,
    price_changes,
    upsert,
)
from rentscope.plans.cleaning_sql import CLEAN_COLS, CLEAN_CTE, LABELLED_CTE, canonical
from rentscope.plans.common import (
    DateLike,
    clean_history,
    clean_snapshot,
    date_lit,
    loaded_snapshot,
    previous_date,
    run_date_or_newest,
)
from rentscope.schema import UNIT_COLUMNS
from rentscope.session import new_store_root
from rentscope.sources.store import ListingStore
from rentscope.sources.tables import unit_state


def labelled_date(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's cleaned rows, each labelled against the previous stored date."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    today = clean_snapshot(spark, tables_dir, d)
    p = previous_date(spark, tables_dir, d)
    previous_last = None if p is None else last_row_per_key(clean_snapshot(spark, tables_dir, p))
    return label_changes(today, previous_last)


def new_units(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """A date's cleaned rows whose unit key was not in the previous stored snapshot."""
    rows = labelled_date(spark, tables_dir, run_date)
    return rows.where(F.col("change") == NEW).select(*UNIT_COLUMNS, "row_seq")


NEW_UNITS_SQL = f"""WITH {LABELLED_CTE}
SELECT {CLEAN_COLS} FROM labelled WHERE snapshot_date = (SELECT d FROM params) AND change = 'new'"""


def updated_units(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """A date's cleaned rows whose unit was in the previous snapshot and changed in any column."""
    rows = labelled_date(spark, tables_dir, run_date)
    return rows.where(F.col("change") == UPDATED).select(*UNIT_COLUMNS, "row_seq")


UPDATED_UNITS_SQL = f"""WITH {LABELLED_CTE}
SELECT {CLEAN_COLS} FROM labelled WHERE snapshot_date = (SELECT d FROM params) AND change = 'updated'"""


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, updated and unchanged row counts of every stored date."""
    counts = change_counts(label_history(clean_history(spark, tables_dir, reused=True)))
    return counts.select("snapshot_date", "prev_date", "row_count", "new_count", "updated_count", "unchanged_count")


DAILY_CHANGE_COUNTS_SQL = f"""WITH {LABELLED_CTE}
SELECT snapshot_date, prev_date, count(*) AS row_count,
  count(*) FILTER (WHERE change = 'new') AS new_count,
  count(*) FILTER (WHERE change = 'updated') AS updated_count,
  count(*) FILTER (WHERE change = 'unchanged') AS unchanged_count
FROM labelled GROUP BY snapshot_date, prev_date"""


def change_reports_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new and updated reports of every stored date, in one pass over the history."""
    rows = label_history(clean_history(spark, tables_dir, reused=True))
    return rows.where(F.col("change").isin(NEW, UPDATED)).select(
        *UNIT_COLUMNS, "row_seq", F.col("change").alias("report"), "snapshot_date"
    )


CHANGE_REPORTS_HISTORY_SQL = f"""WITH {LABELLED_CTE}
SELECT {CLEAN_COLS}, change AS report, snapshot_date FROM labelled WHERE change IN ('new', 'updated')"""


def unit_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a unit's price between consecutive stored dates."""
    return price_changes(clean_history(spark, tables_dir, reused=True))


UNIT_PRICE_CHANGES_SQL = f"""WITH {CLEAN_CTE},
last_rows AS (
  SELECT * FROM (
    SELECT snapshot_date, id, unit_no, unit_price,
      row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) AS rn
    FROM loaded
  ) WHERE rn = 1
)
SELECT c.id, c.unit_no, c.snapshot_date, pr.prev_date, p.unit_price AS old_price, c.unit_price AS new_price,
  CAST(c.unit_price - p.unit_price AS DECIMAL(11,2)) AS delta
FROM last_rows c
JOIN prev pr ON pr.run_date = c.snapshot_date
JOIN last_rows p ON p.snapshot_date = pr.prev_date AND p.id = c.id AND p.unit_no = c.unit_no
WHERE p.unit_price IS DISTINCT FROM c.unit_price"""


def latest_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded row of the globally newest stored date (not the newest row per unit)."""
    d = run_date_or_newest(spark, tables_dir, None)
    return loaded_snapshot(spark, tables_dir, d).withColumn("ingested_at", date_lit(d))


LATEST_UNITS_SQL = f"""WITH {CLEAN_CTE}
SELECT {CLEAN_COLS}, snapshot_date AS ingested_at FROM loaded WHERE snapshot_date = (SELECT d FROM params)"""


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_state(spark, tables_dir).select(*UNIT_COLUMNS, "updated_at")


def upsert_units(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """One date's loaded rows merged into the current-state table by unit key, last row winning."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    batch_last = last_row_per_key(loaded_snapshot(spark, tables_dir, d))
    return upsert(batch_last, _state(spark, tables_dir), date_lit(d).cast("timestamp"))


_STATE_COLS = ", ".join(f"COALESCE(b.{c}, s.{c}) AS {c}" if c in ("id", "unit_no") else
                        f"CASE WHEN b.id IS NOT NULL THEN b.{c} ELSE s.{c} END AS {c}" for c in UNIT_COLUMNS)

UPSERT_UNITS_SQL = f"""WITH {CLEAN_CTE},
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, unit_no ORDER BY row_seq DESC) AS rn
    FROM loaded WHERE snapshot_date = (SELECT d FROM params)
  ) WHERE rn = 1
)
SELECT {_STATE_COLS},
  CASE WHEN b.id IS NOT NULL THEN CAST(b.snapshot_date AS TIMESTAMP) ELSE s.updated_at END AS updated_at
FROM b FULL OUTER JOIN unit_state s ON b.id = s.id AND b.unit_no = s.unit_no"""


def upsert_change_log(spark: SparkSession, tables_dir: str, run_date: DateLike = None) -> DataFrame:
    """Each loaded row of a date labelled ``inserted`` or ``updated`` against the current state."""
    d = run_date_or_newest(spark, tables_dir, run_date)
    batch = loaded_snapshot(spark, tables_dir, d)
    return change_log(batch, _state(spark, tables_dir), canonical_value_sql)


def _canon_cols(prefix: str) -> str:
    return ", ".join(f"{canonical(f'CAST({prefix}.{c} AS VARCHAR)')} AS {c}" for c in UNIT_COLUMNS)


_SAME_AS_PREV = " AND ".join(f"b.c_{c} IS NOT DISTINCT FROM b.p_{c}" for c in UNIT_COLUMNS)
_SAME_AS_STATE = " AND ".join(f"b.c_{c} IS NOT DISTINCT FROM t.{c}" for c in UNIT_COLUMNS)

UPSERT_CHANGE_LOG_SQL = f"""WITH {CLEAN_CTE},
batch AS (SELECT * FROM loaded WHERE snapshot_date = (SELECT d FROM params)),
canon_batch AS (
  SELECT x.*, {", ".join(f"k.{c} AS c_{c}" for c in UNIT_COLUMNS)}
  FROM batch x, LATERAL (SELECT {_canon_cols("x")}) k
),
b AS (
  SELECT *, lag(row_seq) OVER w IS NOT NULL AS has_prev,
    {", ".join(f"lag(c_{c}) OVER w AS p_{c}" for c in UNIT_COLUMNS)}
  FROM canon_batch
  WINDOW w AS (PARTITION BY id, unit_no ORDER BY row_seq)
),
t AS (SELECT s.id AS k_id, s.unit_no AS k_unit_no, {_canon_cols("s")} FROM unit_state s)
SELECT {", ".join("b." + c for c in UNIT_COLUMNS)}, b.row_seq,
  CASE
    WHEN NOT b.has_prev AND t.k_id IS NULL THEN 'inserted'
    WHEN b.has_prev AND NOT ({_SAME_AS_PREV}) THEN 'updated'
    WHEN NOT b.has_prev AND NOT ({_SAME_AS_STATE}) THEN 'updated'
  END AS action
FROM b LEFT JOIN t ON t.k_id = b.id AND t.k_unit_no = b.unit_no
WHERE CASE
    WHEN NOT b.has_prev AND t.k_id IS NULL THEN TRUE
    WHEN b.has_prev THEN NOT ({_SAME_AS_PREV})
    ELSE NOT ({_SAME_AS_STATE})
  END"""


def replay_batches(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    """Every stored date's loaded rows, oldest date first within each key."""
    history = clean_history(spark, tables_dir, reused)
    return history.where(F.col("id").isNotNull() & F.col("unit_no").isNotNull())


def upsert_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final current state after applying every stored date, oldest first, as an upsert.

    Equivalent to upserting date by date: a key's final row comes from the
    latest date holding it (largest ``row_seq`` there), so one aggregation
    over the whole history replaces a chain of per-date merges. The change log
    of every batch is stored with it.
    """
    return replay_into(ListingStore(spark, new_store_root(spark, "state")), spark, tables_dir)


def replay_into(store: ListingStore, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all dates; the change log goes to ``store``, the final state is returned."""
    rows = replay_batches(spark, tables_dir, reused=True)
    store.write_change_log(
        change_log(rows, _state(spark, tables_dir), canonical_value_sql, ["snapshot_date", "row_seq"])
    )
    payload = UNIT_COLUMNS + ["snapshot_date"]
    order = F.struct(F.col("snapshot_date"), F.col("row_seq"))
    last = rows.groupBy("id", "unit_no").agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_last")
    ).select(*[F.col(f"_last.{c}").alias(c) for c in payload])
    return upsert(last, _state(spark, tables_dir), F.col("snapshot_date").cast("timestamp"))


UPSERT_REPLAY_SQL = f"""WITH {CLEAN_CTE},
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, unit_no ORDER BY snapshot_date DESC, row_seq DESC) AS rn
    FROM loaded
  ) WHERE rn = 1
)
SELECT {_STATE_COLS},
  CASE WHEN b.id IS NOT NULL THEN CAST(b.snapshot_date AS TIMESTAMP) ELSE s.updated_at END AS updated_at
FROM b FULL OUTER JOIN unit_state s ON b.id = s.id AND b.unit_no = s.unit_no"""


def replay_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of every replayed batch, each judged against the state before it."""
    rows = replay_batches(spark, tables_dir)
    return change_log(rows, _state(spark, tables_dir), canonical_value_sql, ["snapshot_date", "row_seq"])



def unit_listing_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each unit stays listed: first and last stored date and the dates it appears on.

    One aggregation over the loaded history; partial counts are combined inside
    each task, so a unit listed on every date costs one row per task.
    """
    loaded = clean_history(spark, tables_dir).where(F.col("id").isNotNull() & F.col("unit_no").isNotNull())
    return loaded.groupBy("id", "unit_no").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("dates_listed"),
    )


UNIT_LISTING_SPANS_SQL = f"""WITH {CLEAN_CTE}
SELECT id, unit_no, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
  count(DISTINCT snapshot_date) AS dates_listed
FROM loaded GROUP BY id, unit_no"""


def unit_rent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's cleaned rent on every stored date it is listed (its last row of the date)."""
    loaded = clean_history(spark, tables_dir).where(F.col("id").isNotNull() & F.col("unit_no").isNotNull())
    last = last_row_per_key(loaded.select("snapshot_date", "id", "unit_no", "unit_price", "row_seq"), ["snapshot_date"])
    return last.select("id", "unit_no", "snapshot_date", "unit_price")


UNIT_RENT_HISTORY_SQL = f"""WITH {CLEAN_CTE}
SELECT id, unit_no, snapshot_date, unit_price FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id, unit_no ORDER BY row_seq DESC) AS rn FROM loaded
) WHERE rn = 1"""


def price_drop_alerts(spark: SparkSession, tables_dir: str, share: str = "0.10") -> DataFrame:
    """Units whose rent fell by at least ``share`` of the previous stored date's rent.

    Built on the price changes of the whole history; both prices must be set.
    ``share`` is a decimal fraction given as text, so the test stays exact.
    """
    changed = price_changes(clean_history(spark, tables_dir, reused=True))
    keep = 1 - F.lit(share).cast("decimal(5,4)")
    dropped = changed.where(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
        & (F.col("new_price") <= F.col("old_price") * keep)
    )
    return dropped.select(
        "id", "unit_no", "snapshot_date", "prev_date", "old_price", "new_price",
        (F.col("old_price") - F.col("new_price")).cast("decimal(11,2)").alias("price_drop"),
    )


PRICE_DROP_ALERTS_SQL = UNIT_PRICE_CHANGES_SQL.replace(
    "WHERE p.unit_price IS DISTINCT FROM c.unit_price",
    "WHERE p.unit_price IS NOT NULL AND c.unit_price IS NOT NULL\n"
    "  AND c.unit_price <= p.unit_price * (1 - CAST('0.10' AS DECIMAL(5,4)))",
).replace(
    "CAST(c.unit_price - p.unit_price AS DECIMAL(11,2)) AS delta",
    "CAST(p.unit_price - c.unit_price AS DECIMAL(11,2)) AS price_drop",
)
