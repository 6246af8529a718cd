"""Analytics and delivery-log queries against their SQL statements."""

from __future__ import annotations

import pytest

from digestry.plans import analytics, dispatch

from .compare import assert_same

CASES = [
    (analytics.status_share, analytics.STATUS_SHARE_SQL),
    (analytics.monthly_due_counts, analytics.MONTHLY_DUE_COUNTS_SQL),
    (analytics.status_timeline, analytics.STATUS_TIMELINE_SQL),
    (analytics.quantity_stats, analytics.QUANTITY_STATS_SQL),
    (analytics.quantity_histogram, analytics.QUANTITY_HISTOGRAM_SQL),
    (analytics.requester_kpis, analytics.REQUESTER_KPIS_SQL),
    (analytics.top_materials, analytics.TOP_MATERIALS_SQL),
    (analytics.approx_distinct_materials, analytics.APPROX_DISTINCT_MATERIALS_SQL),
    (dispatch.dispatch_summary, dispatch.DISPATCH_SUMMARY_SQL),
    (dispatch.failed_deliveries, dispatch.FAILED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, which):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), base, sql)
