"""Reports over the whole history against their SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from rentscope.plans import reports
from support import assert_same_rows

JOBS = {
    "versions": (reports.unit_versions, reports.UNIT_VERSIONS_SQL),
    "rents": (reports.typical_rents, reports.TYPICAL_RENTS_SQL),
    "losses": (reports.cleaning_losses, reports.CLEANING_LOSSES_SQL),
    "alerts": (reports.saved_search_alerts, reports.SAVED_SEARCH_ALERTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_report(spark, tables_small, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, tables_small), sql, tables_small)


@pytest.mark.parametrize("name", JOBS)
def test_report_on_odd_rows(spark, tables_odd, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, tables_odd), sql, tables_odd)
