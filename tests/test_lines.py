"""Line queries against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from digestry.plans import lines

from .compare import assert_same

CASES = [
    (lines.filter_status, lines.FILTER_STATUS_SQL),
    (lines.filter_requester, lines.FILTER_REQUESTER_SQL),
    (lines.distinct_statuses, lines.DISTINCT_STATUSES_SQL),
    (lines.distinct_users, lines.DISTINCT_USERS_SQL),
    (lines.status_breakdown, lines.STATUS_BREAKDOWN_SQL),
    (lines.group_by_requester, lines.GROUP_BY_REQUESTER_SQL),
    (lines.requester_status_counts, lines.REQUESTER_STATUS_COUNTS_SQL),
    (lines.normalize_key, lines.NORMALIZE_KEY_SQL),
    (lines.coerce_number, lines.COERCE_NUMBER_SQL),
    (lines.coerce_date, lines.COERCE_DATE_SQL),
    (lines.address_predicates, lines.ADDRESS_PREDICATES_SQL),
    (lines.latest_line_state, lines.LATEST_LINE_STATE_SQL),
    (lines.largest_digests, lines.LARGEST_DIGESTS_SQL),
    (lines.row_colour, lines.ROW_COLOUR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, which):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), base, sql)
