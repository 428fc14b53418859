"""Physical plan checks: pushed-down date filters, pruned columns, one Python node."""

from __future__ import annotations

from rentscope.plans import changes, pages, snapshots
from rentscope.plans.common import run_date_or_newest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_date_filter_reaches_the_scan(spark, tables_small):
    d = run_date_or_newest(spark, tables_small, None)
    text = plan_text(snapshots.clean_date(spark, tables_small, d))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in text
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_history_diff_has_no_cartesian_product(spark, tables_small):
    text = plan_text(changes.change_reports_history(spark, tables_small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_page_parse_is_the_only_python_step(spark, tables_small):
    text = plan_text(pages.extract_listing_units(spark, tables_small))
    python_nodes = [line for line in text.splitlines() if "Python" in line or "ArrowEval" in line]
    assert len(python_nodes) == 0 or all("MapInArrow" in line for line in python_nodes)
    parsed = plan_text(pages.all_listing_pages(spark, tables_small))
    assert sum(1 for line in parsed.splitlines() if "MapInArrow" in line) == 1


def test_page_scan_reads_only_needed_columns(spark, tables_small):
    text = plan_text(pages.property_identity(spark, tables_small))
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "html" not in read_schema
