"""Resolution and mapping queries against their SQL statements."""

from __future__ import annotations

import pytest

from digestry.plans import mapping, resolution

from .compare import assert_same

CASES = [
    (resolution.resolve_exact, resolution.RESOLVE_EXACT_SQL),
    (resolution.resolve_partial, resolution.RESOLVE_PARTIAL_SQL),
    (resolution.resolve_directory, resolution.RESOLVE_DIRECTORY_SQL),
    (resolution.resolve_cascade, resolution.RESOLVE_CASCADE_SQL),
    (resolution.unmapped_users, resolution.UNMAPPED_USERS_SQL),
    (resolution.resolve_cc, resolution.RESOLVE_CC_SQL),
    (resolution.resolve_attachments, resolution.RESOLVE_ATTACHMENTS_SQL),
    (resolution.partial_match_audit, resolution.PARTIAL_MATCH_AUDIT_SQL),
    (resolution.resolution_counts, resolution.RESOLUTION_COUNTS_SQL),
    (resolution.resolution_stats, resolution.RESOLUTION_STATS_SQL),
    (resolution.mapping_stats, resolution.MAPPING_STATS_SQL),
    (resolution.processing_summary, resolution.PROCESSING_SUMMARY_SQL),
    (resolution.sendable_messages, resolution.SENDABLE_MESSAGES_SQL),
    (resolution.head_with_remainder, resolution.HEAD_WITH_REMAINDER_SQL),
    (mapping.filter_mapping_rows, mapping.FILTER_MAPPING_ROWS_SQL),
    (mapping.build_mapping, mapping.BUILD_MAPPING_SQL),
    (mapping.mapping_conflicts, mapping.MAPPING_CONFLICTS_SQL),
    (mapping.upsert_mappings, mapping.UPSERT_MAPPINGS_SQL),
    (mapping.duplicate_aliases, mapping.DUPLICATE_ALIASES_SQL),
    (mapping.mapping_bootstrap, mapping.MAPPING_BOOTSTRAP_SQL),
    (mapping.mapping_simple, mapping.MAPPING_SIMPLE_SQL),
    (mapping.bootstrap_stats, mapping.BOOTSTRAP_STATS_SQL),
    (mapping.unmapped_report, mapping.UNMAPPED_REPORT_SQL),
    (mapping.unmapped_template, mapping.UNMAPPED_TEMPLATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, which):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), base, sql)
