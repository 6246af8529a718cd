"""Workbook scan, validation and sheet diagnostics against their SQL statements."""

from __future__ import annotations

import pytest

from digestry.plans import workbooks as wb

from .compare import assert_same

CASES = [
    (wb.workbook_scan, wb.WORKBOOK_SCAN_SQL),
    (wb.unreadable_sheets, wb.UNREADABLE_SHEETS_SQL),
    (wb.workbook_validate, wb.WORKBOOK_VALIDATE_SQL),
    (wb.sheet_profile, wb.SHEET_PROFILE_SQL),
    (wb.sheet_critical_columns, wb.SHEET_CRITICAL_COLUMNS_SQL),
    (wb.pivot_detect_strict, wb.PIVOT_DETECT_STRICT_SQL),
    (wb.pivot_detect_loose, wb.PIVOT_DETECT_LOOSE_SQL),
    (wb.sheet_score, wb.SHEET_SCORE_SQL),
    (wb.schema_check, wb.SCHEMA_CHECK_SQL),
    (wb.best_sheet, wb.BEST_SHEET_SQL),
    (wb.first_sheet_with_column, wb.FIRST_SHEET_WITH_COLUMN_SQL),
    (wb.sheet_keyword_candidates, wb.SHEET_KEYWORD_CANDIDATES_SQL),
    (wb.similar_columns, wb.SIMILAR_COLUMNS_SQL),
    (wb.sample_rows, wb.SAMPLE_ROWS_SQL),
    (wb.sample_values, wb.SAMPLE_VALUES_SQL),
    (wb.checker_samples, wb.CHECKER_SAMPLES_SQL),
    (wb.detect_email_column, wb.DETECT_EMAIL_COLUMN_SQL),
    (wb.mapping_scan, wb.MAPPING_SCAN_SQL),
    (wb.load_items, wb.LOAD_ITEMS_SQL),
    (wb.workbook_diagnosis, wb.WORKBOOK_DIAGNOSIS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, which):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), base, sql)
