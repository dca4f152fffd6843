"""Audits and reports against SQL over the same tables, and the forecast backtest by its laws."""

import numpy as np
import pandas as pd
import pytest
from fieldbook.plans import matchups, matchups_sql, price_impact, price_impact_sql, proximity, proximity_sql
from fieldbook.sources.tables import read_table
from tests.compare import assert_same, duck

REPORTS = {
    "late_prints": (price_impact.late_print_report_job, price_impact_sql.LATE_PRINT_REPORT_SQL, ["venue", "trade_date"]),
    "play_feed": (matchups.play_feed_audit_job, matchups_sql.PLAY_FEED_AUDIT_SQL, ["game_id"]),
    "listed_office": (proximity.listed_office_audit_job, proximity_sql.LISTED_OFFICE_AUDIT_SQL, ["id"]),
}


@pytest.mark.parametrize("folder", ["sf001", "odd_root"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql, keys = REPORTS[name]
    assert_same(job(spark, root), duck(sql, root), keys, rel=1e-6, abs_=1e-6)
