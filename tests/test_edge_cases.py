"""Boundary cases on small rows built by the tests, including odd rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from digestry.functions.fmt import fixed, round_exact
from digestry.functions.parse import coerce_date, coerce_number
from digestry.functions.text import normalize_key, strip_ws, truncate_cell, truncate_preview
from digestry.operators import analytics, discovery, items, mapping, resolution
from digestry.plans.resolution import mapping_stats_of

LINE = ("workbook string, row_idx bigint, requester string, status string, qty string, "
        "material string, due_date string")


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE)


def test_status_and_requester_filters(spark):
    df = lines(spark, [
        ("w", 1, "abc", "On order", None, None, None), ("w", 2, "ABC ", "Received", None, None, None),
        ("w", 3, "abc", "on order", None, None, None), ("w", 4, "abc", "Received ", None, None, None),
        ("w", 5, None, "On order", None, None, None), ("w", 6, "\t", "On order", None, None, None),
        ("w", 7, "　 ", "Received", None, None, None), ("w", 8, "abc", None, None, None, None),
    ])
    got = sorted((r.requester, r.total) for r in items.requester_counts(items.digest_items(df)).collect())
    assert got == [("ABC ", 1), ("abc", 1)]
    assert items.status_breakdown(df).count() == 2
    with pytest.raises(items.NoItemsError):
        items.ensure_not_empty(items.digest_items(df.filter("row_idx > 2")))
    with pytest.raises(ValueError):
        items.digest_items(df.drop("status"))


def test_text_functions(spark):
    df = spark.createDataFrame([("  ab c　\t",), ("\x1cstraße\x1f",), ("x" * 151,), ("y" * 150,)], "s string")
    out = df.select(strip_ws("s").alias("t"), normalize_key("s").alias("k"),
                    normalize_key(normalize_key("s")).alias("kk"),
                    truncate_cell("s", 150).alias("c"), truncate_preview("s", 150).alias("p")).collect()
    assert out[0].t == "ab c" and out[0].k == "AB C" and out[0].kk == out[0].k
    assert out[1].k == "STRASSE"
    assert out[2].c == "x" * 147 + "..." and out[2].p == "x" * 150 + "..."
    assert out[3].c == "y" * 150 and out[3].p == "y" * 150


def test_lenient_parsing(spark):
    numbers = {"5": 5.0, "5.0": 5.0, "-2": -2.0, ".5": 0.5, "1e3": 1000.0, " 3 ": 3.0, "2.5": 2.5,
               "TBD": None, "1,000": None, "NaN": None, "inf": None, "": None, "1d": None}
    df = spark.createDataFrame([(k,) for k in numbers], "q string")
    assert {r.q: r.n for r in df.select("q", coerce_number("q").alias("n")).collect()} == numbers
    dates = {"2025-01-05": datetime(2025, 1, 5), "2025-01-05 00:00:00": datetime(2025, 1, 5),
             "2025-01-05 13:04:05": datetime(2025, 1, 5, 13, 4, 5), "02/29/2024": datetime(2024, 2, 29),
             " 12/31/2025 ": datetime(2025, 12, 31), "02/30/2024": None, "2025-13-45": None,
             "45123": None, "asap": None, "unknown": None, "2025-1-5": None}
    df = spark.createDataFrame([(k,) for k in dates], "d string")
    assert {r.d: r.t for r in df.select("d", coerce_date("d").alias("t")).collect()} == dates


def test_python_rounding(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.5,), (12.05,), (-0.45,)], "x double")
    got = df.select(fixed("x", 1).alias("f1"), fixed("x", 0).alias("f0"), round_exact("x", 1).alias("r")).collect()
    vals = [0.25, 0.35, 2.5, 12.05, -0.45]
    assert [r.f1 for r in got] == [f"{v:.1f}" for v in vals]
    assert [r.f0 for r in got] == [f"{v:.0f}" for v in vals]
    assert [r.r for r in got] == [round(v, 1) for v in vals]


MAP = "pos bigint, username string, email string"


def test_mapping_rows_and_last_wins(spark):
    um = spark.createDataFrame([
        (1, "eng", "x@example.com"), (2, " eng ", "y@example.com"), (3, "AB1", "x@example.com"),
        (4, "AB2", "y@example.com"), (5, "ab1 ", " z@example.com "), (6, "AB3", "unknown"),
        (7, None, "n@example.com"), (8, "  ", "b@example.com"), (9, "AB3", None)], MAP)
    valid = {r.pos: r.user_key for r in mapping.valid_mapping_rows(um).collect()}
    assert valid == {2: "ENG", 3: "AB1", 4: "AB2", 5: "AB1"}
    built = {r.user_key: (r.email, r.pos) for r in mapping.build_mapping(um).collect()}
    assert built["AB1"] == ("z@example.com", 3)
    names = spark.createDataFrame([("AB",), ("joanna",)], "name string")
    m2 = mapping.build_mapping(um.unionByName(spark.createDataFrame([(10, "ANN", "ann@example.com")], MAP)))
    part = {r.name: (r.matched_key, r.email, r.candidates) for r in resolution.resolve_partial(names, m2).collect()}
    assert part["AB"] == ("AB1", "z@example.com", 2)
    assert part["joanna"] == ("ANN", "ann@example.com", 1)


def test_cascade_rules(spark):
    mp = spark.createDataFrame([("KEY1", "k1@example.com", 1)], "user_key string, email string, pos bigint")
    directory = spark.createDataFrame([
        (1, "Doe, Jane (DIRONLY)", "DIRONLY", "jd@example.com", "jd@example.com"),
        (2, "Nobody, No (NOSMTP)", "NOSMTP", "/o=org/cn=x", None)],
        "pos bigint, display_name string, alias string, address string, smtp string")
    names = spark.createDataFrame([("a@b.c",), ("a@b",), ("   ",), ("key1 ",), ("dironly",), ("nosmtp",),
                                   ("ke",), ("zzz",)], "name string")
    got = {r.name: (r.method, r.email) for r in resolution.resolve_cascade(names, mp, directory).collect()}
    assert got["a@b.c"] == ("passthrough", "a@b.c")
    assert got["a@b"] == ("unresolved", None)
    assert got["   "] == ("unresolved", None)
    assert got["key1 "] == ("exact", "k1@example.com")
    assert got["ke"] == ("partial", "k1@example.com")
    assert got["dironly"] == ("directory", "jd@example.com")
    assert got["nosmtp"] == ("unresolved", None)
    assert got["zzz"] == ("unresolved", None)


def test_coverage_figures(spark):
    mp = spark.createDataFrame([(f"K{i}", "e@example.com", i) for i in range(3)],
                               "user_key string, email string, pos bigint")
    res_one = spark.createDataFrame([("a", "exact", "e@example.com", "K0"), ("b", "unresolved", None, None)],
                                    "name string, method string, email string, matched_key string")
    one = mapping_stats_of(mp, res_one).first()
    assert one.coverage_percentage == 75.0 and one.resolved_percentage == 50.0
    assert list(one.sample_keys) == ["K0", "K1", "K2"]
    none = mapping_stats_of(mp, res_one.filter("method = 'exact'")).first()
    assert none.coverage_percentage == 0.0


def test_histogram_edges(spark):
    df = lines(spark, [("w", i, "r", "On order", q, None, None) for i, q in enumerate(["1", "2", "3", "10", "TBD"])]
               + [("w", 10, "s", "On order", "5", None, None), ("w", 11, "s", "Received", " 5 ", None, None)])
    got = {(r.requester, r.bin): (r.bin_lo, r.bin_hi, r.n) for r in analytics.quantity_histogram(df).collect()}
    assert [got[("r", i)] for i in range(4)] == [(1.0, 3.25, 3), (3.25, 5.5, 0), (5.5, 7.75, 0), (7.75, 10.0, 1)]
    assert got[("s", 0)] == (4.5, 5.5, 2) and ("s", 1) not in got


def test_kpis_without_quantities(spark):
    df = lines(spark, [("w", 1, "r", "On order", "TBD", "M1", None), ("w", 2, "r", "Received", None, None, None)])
    got = {r.metric: r.value for r in analytics.requester_kpis(df).collect()}
    assert got == {"Total Items": "2", "On Order": "1", "Received": "1", "Total Quantity": "0",
                   "Unique Materials": "1", "Avg Quantity": "0.0"}


def cells_df(spark, sheet_cells: dict, workbook="wb", sheet_idx=0):
    rows = [(workbook, sheet_idx, r, c, "blank" if v is None else "str", v) for (r, c), v in sheet_cells.items()]
    return spark.createDataFrame(rows, "workbook string, sheet_idx int, row_idx bigint, col_idx int, "
                                       "kind string, value string")


def frame_of(spark, grid: list[list], name="S"):
    cells = {(r, c): v for r, row in enumerate(grid) for c, v in enumerate(row) if v is not None}
    cdf = cells_df(spark, cells)
    sheets = spark.createDataFrame([("wb", 0, name, None)], "workbook string, sheet_idx int, sheet_name string, "
                                                            "read_error string")
    return discovery.sheet_frames(sheets, cdf), cdf


def strict(spark, grid):
    frames, _ = frame_of(spark, grid)
    return discovery.pivot_strict(frames).first()


def test_strict_pivot_thresholds(spark):
    header7 = [None] * 7 + ["A", "B", "C"]
    header8 = [None] * 8 + ["A", "B"]
    full = ["v"] * 10
    # Data rows fill every column so only the header rule can fire.
    assert strict(spark, [header7, full, full, full]).is_pivot is False
    assert strict(spark, [header8, full, full, full]).rule == "unnamed"
    hdr = [f"h{i}" for i in range(10)]
    eight_null = ["v", "v"] + [None] * 8
    nine_null = ["v"] + [None] * 9
    assert strict(spark, [hdr, eight_null, full, full]).is_pivot is False
    assert strict(spark, [hdr, nine_null, full, full]).rule == "first_row_null"
    phrase = [hdr[:3], ["Sum", "of", "x"], ["a", "b", "c"], ["a", "b", "c"]]
    assert strict(spark, phrase).rule == "phrase"
    # Under three data rows nothing is a pivot, even with a pivot phrase.
    assert strict(spark, [hdr[:3], ["a", "b", "c"], ["Grand Total", "b", "c"]]).is_pivot is False
    assert strict(spark, [hdr[:3], ["a", "b", "c"], ["Grand Total", "b", "c"], ["x", "y", "z"]]).rule == "phrase"


def test_loose_pivot_fires_on_a_blank(spark):
    hdr = ["Entered by", "ERF Sched Line Status", "x"]
    grid = [hdr, ["a", "On order", "1"], ["b", None, "2"], ["c", "Received", "3"]]
    frames, _ = frame_of(spark, grid)
    assert discovery.pivot_loose(frames).first().is_pivot is True
    assert discovery.pivot_strict(frames).first().is_pivot is False


def test_trailing_space_header_scores_but_is_not_critical(spark):
    grid = [["Entered by ", "ERF Sched Line Status", "Plnt"], ["a", "On order", "p"]]
    frames, _ = frame_of(spark, grid)
    score = discovery.sheet_scores(frames).first()
    crit = discovery.critical_columns(frames).first()
    assert score.prod_score == 3 and crit.ok is False and list(crit.missing) == ["Entered by"]


def test_best_sheet_prefers_earlier_on_ties(spark):
    hdr = ["Entered by", "ERF Sched Line Status", "Plnt"]
    data = ["a", "On order", "p"]
    rows = []
    for s in range(3):
        for r, row in enumerate([hdr, data, data, data]):
            for c, v in enumerate(row):
                rows.append(("wb", s, r, c, "str", v))
    cdf = spark.createDataFrame(rows, "workbook string, sheet_idx int, row_idx bigint, col_idx int, kind string, "
                                      "value string")
    sheets = spark.createDataFrame([("wb", s, f"S{s}", None) for s in range(3)],
                                   "workbook string, sheet_idx int, sheet_name string, read_error string")
    best = discovery.best_sheets(discovery.sheet_frames(sheets, cdf)).first()
    assert best.sheet_idx == 0 and best.n_eligible == 3


def test_email_column_ignores_fourth_value(spark):
    grid = [["Eng", "Name", "Mail"], ["a", "x", "none"], ["b", "y", None], ["c", "z", "n/a2"],
            ["d", "w", "late"], ["e", "v", "e@example.com"]]
    frames, cdf = frame_of(spark, grid)
    assert discovery.detect_email_column(frames, cdf).first().email_col is None
    grid[3][2] = "c@example.com"
    frames, cdf = frame_of(spark, grid)
    got = discovery.detect_email_column(frames, cdf).first()
    assert got.email_col == 2 and got.tier == "data"


def test_upsert_is_idempotent(spark):
    mp = spark.createDataFrame([("A", "a@example.com", 5), ("B", "b@example.com", 9)],
                               "user_key string, email string, pos bigint")
    ov = spark.createDataFrame([
        (1, " b ", "b2@example.com"), (2, "c", "c@example.com"), (3, "nan", None), (4, None, "x@example.com"),
        (5, "d", "bad"), (6, "c", " c2@example.com")], "row_no bigint, username string, email string")
    once = mapping.upsert_mappings(mp, ov)
    got = {r.user_key: (r.email, r.pos) for r in once.collect()}
    assert got == {"A": ("a@example.com", 5), "B": ("b2@example.com", 9), "C": ("c2@example.com", 10)}
    twice = {r.user_key: (r.email, r.pos) for r in mapping.upsert_mappings(once, ov).collect()}
    assert twice == got


def test_workbook_verdicts(spark):
    from digestry.plans.workbooks import validate_manifest

    manifest = spark.createDataFrame(
        [("R", p) for p in ["a.xlsx", "gone.xlsx", "B.XLSX", "c.xls", "d.csv", "e.xlsx", "a.xlsx"]],
        "run_id string, path string")
    listing = spark.createDataFrame([(p, 1, None) for p in ["a.xlsx", "B.XLSX", "c.xls", "d.csv", "e.xlsx"]],
                                    "path string, size_bytes bigint, modified_at timestamp_ntz")
    sheets = spark.createDataFrame([("a.xlsx", 0, "S", None), ("B.XLSX", 0, "S", None),
                                    ("e.xlsx", 0, "S", "BadZipFile: broken"), ("e.xlsx", 1, "T", None)],
                                   "workbook string, sheet_idx int, sheet_name string, read_error string")
    got = {r.path: r.verdict for r in validate_manifest(manifest, listing, sheets).collect()}
    assert got == {"a.xlsx": "ok", "gone.xlsx": "missing", "B.XLSX": "ok", "c.xls": "unsupported",
                   "d.csv": "bad_extension", "e.xlsx": "unreadable"}


def test_mapping_sheet_without_addresses_gives_nothing(spark):
    from digestry.plans.workbooks import scan_mapping_sheets

    grid = [["Eng", "Name"], ["a", "x"], ["b", "y"]]
    _, cdf = frame_of(spark, grid)
    sheets = spark.createDataFrame([("wb", 0, "S", None)], "workbook string, sheet_idx int, sheet_name string, "
                                                           "read_error string")
    assert scan_mapping_sheets(sheets, cdf).count() == 0
    grid = [["Eng", "Mail@"], ["a", "a@example.com"], [None, None], ["c", "nan"]]
    _, cdf = frame_of(spark, grid)
    rows = sorted((r.row_idx, r.username, r.email) for r in scan_mapping_sheets(sheets, cdf).collect())
    assert rows == [(1, "a", "a@example.com"), (2, None, None), (3, "c", None)]


def test_second_sixty_is_no_time(spark):
    from digestry.functions.parse import coerce_date

    times = spark.createDataFrame([("2026-01-01 10:00:60",), ("2026-01-01 10:00:59",)], "t string")
    assert [r[0] is None for r in times.select(coerce_date("t")).collect()] == [True, False]


def test_empty_material_is_a_material(spark):
    from digestry.operators.analytics import approx_distinct_materials

    rows = spark.createDataFrame([("A", ""), ("A", "m1"), ("A", None)], "requester string, material string")
    assert approx_distinct_materials(rows).first()["est_materials"] == 2


def test_histogram_edges_fall_on_whole_numbers(spark):
    from digestry.operators.analytics import quantity_histogram

    rows = spark.createDataFrame([("A", str(q)) for q in [*range(0, 13), 58]], "requester string, qty string")
    found = {r["bin"]: (r["bin_lo"], r["n"]) for r in quantity_histogram(rows).collect()}
    assert [found[i][0] for i in range(14)] == [i * 58 / 14 for i in range(14)]
    assert sum(n for _, n in found.values()) == 14
