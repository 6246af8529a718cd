"""Sheet discovery over decoded workbook cells.

Input is the long ``cells`` table (one row per cell) and the ``sheets`` list.
A *sheet frame* is a readable sheet seen the way a spreadsheet reader sees
it: row 0 is the header row, blank headers are named ``Unnamed: N``,
repeated headers get ``.1``, ``.2`` suffixes, and null-marker texts are
missing values. Every test here (pivot rules, scores, critical headers,
samples) is an aggregation per sheet over the cells, so a corpus of many
workbooks is profiled in one distributed pass; only header rows and the
top-left corner of each sheet are ever gathered per sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    CHECKER_HEADERS, CRITICAL_HEADERS, LOOSE_PIVOT_MARKERS, LOOSE_UNNAMED_SHARE, NULL_MARKERS,
    PIVOT_MIN_ROWS, PIVOT_PROBE_COLS, PIVOT_PROBE_ROWS, PRODUCTION_HEADERS, REQUESTER_HEADER,
    SOURCE_HEADERS, STATUS_HEADER, STRICT_FIRST_ROW_NULL_SHARE, STRICT_PIVOT_PHRASES,
    STRICT_UNNAMED_SHARE,
)
from ..functions.text import strip_ws

SHEET = ["workbook", "sheet_idx"]
_KEY_STRIDE = 16  # map key of a top-left cell: row_idx * stride + col_idx


def cell_values(cells: DataFrame) -> DataFrame:
    """Cells with ``v``: the text, or null for blank cells and null markers."""
    missing = (F.col("kind") == "blank") | F.col("value").isNull() | F.col("value").isin(list(NULL_MARKERS))
    return cells.withColumn("v", F.when(~missing, F.col("value")))


def _literal_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _dedupe_headers(raw: Column) -> Column:
    """Suffix a header equal to an earlier one with .1, .2, ... in column order."""
    def rename(x, i):
        earlier = F.size(F.filter(F.slice(raw, 1, F.greatest(i, F.lit(1))), lambda y: y == x))
        seen = F.when(i == 0, F.lit(0)).otherwise(earlier)
        return F.when(seen == 0, x).otherwise(F.concat(x, F.lit("."), seen.cast("string")))
    return F.transform(raw, rename)


def sheet_frames(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Every readable sheet with its shape, headers and top-of-sheet facts.

    Sheet columns: workbook, sheet_idx, sheet_name, n_rows, n_cols,
    headers. Helper columns used by the pivot tests: row1_values (non-null
    cells of data row 1), top_values (non-null cells of data rows 1..5),
    top_marker (a loose pivot marker in those rows) and corner (lower-cased
    texts of data rows 1..5 x columns 0..4). All come from one aggregation
    per sheet over the cells; only the header row and the corner are gathered.
    """
    readable = (sheets.filter(F.col("read_error").isNull())
                .dropDuplicates(SHEET).select(*SHEET, "sheet_name"))
    vals = cell_values(cells)
    v = F.col("v")
    present = v.isNotNull()
    named = (F.col("kind") != "blank") & F.col("value").isNotNull() & (F.col("value") != "")
    top = present & (F.col("row_idx") >= 1) & (F.col("row_idx") <= PIVOT_PROBE_ROWS)
    corner = top & (F.col("col_idx") < PIVOT_PROBE_COLS)
    marker = "|".join(_regex_literal(m) for m in LOOSE_PIVOT_MARKERS)
    facts = vals.groupBy(*SHEET).agg(
        (F.max(F.when(present, F.col("col_idx"))) + 1).alias("n_cols"),
        F.max(F.when(present, F.col("row_idx"))).alias("n_rows"),
        F.map_from_entries(F.collect_list(F.when((F.col("row_idx") == 0) & named,
                                                 F.struct("col_idx", "value")))).alias("_h"),
        F.count_if(present & (F.col("row_idx") == 1)).alias("row1_values"),
        F.count_if(top).alias("top_values"),
        F.coalesce(F.bool_or(top & v.rlike(marker)), F.lit(False)).alias("top_marker"),
        F.map_from_entries(F.collect_list(F.when(corner, F.struct(
            (F.col("row_idx") * _KEY_STRIDE + F.col("col_idx")).cast("long").alias("k"),
            F.lower(v).alias("t"))))).alias("corner"))
    frames = (readable.join(facts, SHEET, "left")
              .withColumn("n_cols", F.coalesce("n_cols", F.lit(0)).cast("int"))
              .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
              .withColumn("row1_values", F.coalesce("row1_values", F.lit(0)))
              .withColumn("top_values", F.coalesce("top_values", F.lit(0)))
              .withColumn("top_marker", F.coalesce("top_marker", F.lit(False))))
    raw = F.when(F.col("n_cols") > 0, F.transform(
        F.sequence(F.lit(0), F.col("n_cols") - 1),
        lambda i: F.coalesce(F.col("_h")[i], F.concat(F.lit("Unnamed: "), i.cast("string")))
    )).otherwise(F.array().cast("array<string>"))
    return (frames.withColumn("_raw", raw)
            .select(*SHEET, "sheet_name", "n_rows", "n_cols", _dedupe_headers(F.col("_raw")).alias("headers"),
                    "row1_values", "top_values", "top_marker", "corner"))


FRAME_COLUMNS = ["workbook", "sheet_idx", "sheet_name", "n_rows", "n_cols", "headers"]


def data_cells(cells: DataFrame) -> DataFrame:
    """Non-null cells of data rows (row_idx >= 1): workbook, sheet_idx, row_idx, col_idx, v."""
    return (cell_values(cells).filter((F.col("row_idx") >= 1) & F.col("v").isNotNull())
            .select(*SHEET, "row_idx", "col_idx", "v"))


def sheet_profile(frames: DataFrame) -> DataFrame:
    """Shape, headers, first five headers and empty flag of each frame."""
    return frames.select(*SHEET, "sheet_name", "n_rows", "n_cols", "headers",
                         F.slice("headers", 1, 5).alias("first_headers"),
                         (F.col("n_rows") == 0).alias("is_empty"))


def critical_columns(frames: DataFrame) -> DataFrame:
    """has_status, has_requester, missing (in order) and ok, on exact headers."""
    has_status = F.array_contains("headers", STATUS_HEADER)
    has_req = F.array_contains("headers", REQUESTER_HEADER)
    missing = F.filter(_literal_array(CRITICAL_HEADERS), lambda h: ~F.array_contains(F.col("headers"), h))
    return frames.select(*SHEET, has_status.alias("has_status"), has_req.alias("has_requester"),
                         missing.alias("missing"), (has_status & has_req).alias("ok"))


def _unnamed_count() -> Column:
    return F.size(F.filter("headers", lambda h: h.contains("Unnamed:")))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def strict_pivot_rule() -> Column:
    """The production pivot rule as a column: the first rule that fired, or null."""
    n_cols = F.col("n_cols")
    unnamed = _unnamed_count() > F.lit(STRICT_UNNAMED_SHARE) * n_cols
    first_null = (n_cols - F.col("row1_values")) > F.lit(STRICT_FIRST_ROW_NULL_SHARE) * n_cols
    rows = F.least(F.col("n_rows"), F.lit(PIVOT_PROBE_ROWS)).cast("int")
    cols = F.least(n_cols, F.lit(PIVOT_PROBE_COLS))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(rows, F.lit(1))), lambda r: F.array_join(
        F.transform(F.sequence(F.lit(0), F.greatest(cols - 1, F.lit(0))),
                    lambda c: F.coalesce(F.col("corner")[(r * _KEY_STRIDE + c).cast("long")], F.lit("nan"))), " ")), " ")
    phrase = F.lit(False)
    for p in STRICT_PIVOT_PHRASES:
        phrase = phrase | text.contains(p)
    small = F.col("n_rows") < PIVOT_MIN_ROWS
    rule = (F.when(small, F.lit(None).cast("string"))
            .when(unnamed, F.lit("unnamed")).when(first_null, F.lit("first_row_null"))
            .when(phrase, F.lit("phrase")))
    return rule


def pivot_strict(frames: DataFrame) -> DataFrame:
    """Production pivot rule: (workbook, sheet_idx, is_pivot, rule)."""
    rule = strict_pivot_rule()
    return frames.select(*SHEET, rule.isNotNull().alias("is_pivot"), rule.alias("rule"))


def pivot_loose(frames: DataFrame) -> DataFrame:
    """Checker pivot rule: (workbook, sheet_idx, is_pivot); any blank near the top counts."""
    return frames.select(*SHEET, loose_pivot_flag().alias("is_pivot"))


def _count_present(names: Sequence[str], headers: Column) -> Column:
    return F.size(F.filter(_literal_array(names), lambda x: F.array_contains(headers, x))).cast("int")


def loose_pivot_flag() -> Column:
    """The checker pivot rule as a column over frame columns."""
    rows = F.least(F.col("n_rows"), F.lit(PIVOT_PROBE_ROWS))
    some_blank = F.col("top_values") < rows * F.col("n_cols")
    unnamed = _unnamed_count() > F.lit(LOOSE_UNNAMED_SHARE) * F.col("n_cols")
    return (F.col("n_rows") >= PIVOT_MIN_ROWS) & (
        F.col("top_marker") | some_blank | (F.col("row1_values") == 0) | unnamed)


def production_score() -> Column:
    """How many of the 15 production headers equal a trimmed header."""
    return _count_present(PRODUCTION_HEADERS, F.transform("headers", lambda h: strip_ws(h)))


def checker_score() -> Column:
    """The 17-name checker score; 0 for empty sheets and loose pivots."""
    zero = (F.col("n_rows") == 0) | loose_pivot_flag()
    return F.when(zero, F.lit(0)).otherwise(_count_present(CHECKER_HEADERS, F.col("headers"))).cast("int")


def sheet_scores(frames: DataFrame) -> DataFrame:
    """prod_score (15 names vs trimmed headers) and checker_score (17 names, untrimmed)."""
    return frames.select(*SHEET, production_score().alias("prod_score"), checker_score().alias("checker_score"))


def schema_check(frames: DataFrame) -> DataFrame:
    required = _literal_array(PRODUCTION_HEADERS)
    found = F.filter(required, lambda x: F.array_contains(F.col("headers"), x))
    missing = F.filter(required, lambda x: ~F.array_contains(F.col("headers"), x))
    extra = F.filter("headers", lambda h: ~F.array_contains(required, h))
    return frames.select(*SHEET, found.alias("found"), missing.alias("missing"), extra.alias("extra"),
                         (F.size(missing) == 0).alias("all_present"))


def best_sheets(frames: DataFrame) -> DataFrame:
    """Per workbook: the eligible sheet with the highest production score (earliest on ties).

    Eligible: non-empty, both critical headers exact, not a strict pivot.
    (workbook, sheet_idx, sheet_name, score, n_eligible); nulls when none qualifies.
    """
    ok = F.array_contains("headers", STATUS_HEADER) & F.array_contains("headers", REQUESTER_HEADER)
    scored = frames.withColumn("score", production_score()).withColumn(
        "_eligible", (F.col("n_rows") > 0) & ok & strict_pivot_rule().isNull())
    eligible = F.col("_eligible")
    pick = F.when(eligible & (F.col("score") > 0), F.struct((-F.col("score")).alias("s"), F.col("sheet_idx")))
    best = F.min_by(F.struct("sheet_idx", "sheet_name", "score"), pick)
    return (scored.groupBy("workbook")
            .agg(best.alias("_b"), F.count_if(eligible).cast("int").alias("n_eligible"))
            .select("workbook", F.col("_b.sheet_idx").alias("sheet_idx"), F.col("_b.sheet_name").alias("sheet_name"),
                    F.col("_b.score").alias("score"), "n_eligible"))


def first_sheet_with(frames: DataFrame, header: str = REQUESTER_HEADER) -> DataFrame:
    pick = F.when(F.array_contains("headers", header), F.col("sheet_idx"))
    first = F.min_by(F.struct("sheet_idx", "sheet_name"), pick)
    return (frames.groupBy("workbook").agg(first.alias("_f"))
            .select("workbook", F.col("_f.sheet_idx").alias("sheet_idx"), F.col("_f.sheet_name").alias("sheet_name")))


def keyword_candidates(frames: DataFrame) -> DataFrame:
    text = F.lower(F.array_join("headers", " "))
    status_terms = text.contains("erf") | text.contains("status")
    requester_terms = text.contains("entered") | text.contains("by")
    return frames.select(*SHEET, status_terms.alias("has_status_terms"),
                         requester_terms.alias("has_requester_terms"),
                         (status_terms & requester_terms).alias("candidate"))


def similar_columns(frames: DataFrame, targets: Sequence[str] = CRITICAL_HEADERS, k: int = 3) -> DataFrame:
    """Up to k headers per sheet and target sharing the most of the target's words."""
    per = frames.select(*SHEET, F.explode(_literal_array(targets)).alias("target"),
                        F.posexplode("headers").alias("col_idx", "header"))
    words = F.split(F.lower("target"), " ")
    matches = F.size(F.filter(words, lambda w: F.lower(F.col("header")).contains(w))).cast("int")
    scored = per.withColumn("matches", matches).filter(F.col("matches") > 0)
    order = Window.partitionBy(*SHEET, "target").orderBy(F.desc("matches"), "col_idx")
    return (scored.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select(*SHEET, "target", "rank", "header", F.col("col_idx").cast("int"), "matches"))


def sample_rows(frames: DataFrame, cells: DataFrame, n: int = 5) -> DataFrame:
    """Cell grid of data rows 1..min(n, n_rows) under their headers (nulls kept)."""
    grid = (frames.filter((F.col("n_rows") > 0) & (F.col("n_cols") > 0))
            .select(*SHEET, "headers",
                    F.explode(F.sequence(F.lit(1), F.least(F.col("n_rows"), F.lit(n)))).alias("row_idx"))
            .select(*SHEET, "row_idx", F.posexplode("headers").alias("col_idx", "header")))
    near_top = data_cells(cells).filter(F.col("row_idx") <= n)
    return (grid.join(near_top, SHEET + ["row_idx", "col_idx"], "left")
            .select(*SHEET, F.col("row_idx").cast("long"), F.col("col_idx").cast("int"), "header",
                    F.col("v").alias("value")))


def checker_samples(frames: DataFrame, cells: DataFrame, n: int = 3, min_score: int = 5) -> DataFrame:
    """First n data rows of the status, requester, request id and material
    columns of every suitable sheet whose checker score is above ``min_score``."""
    from ..config import CHECKER_SAMPLE_HEADERS

    ok = F.array_contains("headers", STATUS_HEADER) & F.array_contains("headers", REQUESTER_HEADER)
    suitable = (frames.filter((F.col("n_rows") > 0) & ~loose_pivot_flag() & ok & (checker_score() > min_score)))
    cols = header_columns(suitable, CHECKER_SAMPLE_HEADERS)
    grid = (suitable.select(*SHEET, F.explode(F.sequence(F.lit(1), F.least(F.col("n_rows"), F.lit(n))))
                            .alias("row_idx"))
            .join(cols, SHEET))
    near_top = data_cells(cells).filter(F.col("row_idx") <= n)
    return (grid.join(near_top, SHEET + ["row_idx", "col_idx"], "left")
            .select(*SHEET, F.col("row_idx").cast("long"), "header", F.col("v").alias("value")))


def header_columns(frames: DataFrame, names: Sequence[str]) -> DataFrame:
    """(workbook, sheet_idx, header, col_idx) for headers exactly in ``names``."""
    return (frames.select(*SHEET, F.posexplode("headers").alias("col_idx", "header"))
            .filter(F.col("header").isin(list(names))))


def sample_values(frames: DataFrame, cells: DataFrame, names: Sequence[str] = CRITICAL_HEADERS,
                  k: int = 5) -> DataFrame:
    """First k distinct non-null values of each named column, by first appearance."""
    cols = header_columns(frames, names)
    vals = (data_cells(cells).join(cols, SHEET + ["col_idx"])
            .groupBy(*SHEET, "header", "v").agg(F.min("row_idx").alias("first_row")))
    order = Window.partitionBy(*SHEET, "header").orderBy("first_row")
    return (vals.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select(*SHEET, "header", "rank", F.col("v").alias("value"), "first_row"))


def detect_email_column(frames: DataFrame, cells: DataFrame) -> DataFrame:
    """Address column of each first sheet: first header with '@', else the first
    column c >= 1 whose first three non-null values show an '@'."""
    first = frames.filter(F.col("sheet_idx") == 0)
    by_header = (first.select("workbook", F.posexplode("headers").alias("col_idx", "header"))
                 .filter(F.col("header").contains("@"))
                 .groupBy("workbook").agg(F.min("col_idx").alias("_hcol")))
    firsts = data_cells(cells).filter((F.col("sheet_idx") == 0) & (F.col("col_idx") >= 1))
    order = Window.partitionBy("workbook", "col_idx").orderBy("row_idx")
    by_data = (firsts.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= 3)
               .filter(F.col("v").contains("@"))
               .groupBy("workbook").agg(F.min("col_idx").alias("_dcol")))
    joined = first.join(by_header, "workbook", "left").join(by_data, "workbook", "left")
    col = F.coalesce("_hcol", "_dcol")
    tier = F.when(F.col("_hcol").isNotNull(), F.lit("header")).when(F.col("_dcol").isNotNull(), F.lit("data"))
    return joined.select("workbook", col.cast("int").alias("email_col"),
                         F.when(col.isNotNull(), F.col("headers")[col]).alias("email_header"),
                         tier.alias("tier"))


def sheet_rows(frames: DataFrame) -> DataFrame:
    """One row per data row index 1..n_rows of each frame: (workbook, sheet_idx, row_idx)."""
    return (frames.filter(F.col("n_rows") > 0)
            .select(*SHEET, F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row_idx")))


def sheet_items(frames: DataFrame, cells: DataFrame, fields=SOURCE_HEADERS) -> DataFrame:
    """Rows of the given frames as items: one column per (field, header) pair,
    taken from the column whose header equals it exactly; blank rows kept.

    Cells are joined to the header positions and pivoted with one aggregation
    per sheet row; the row skeleton keeps rows whose cells are all blank.
    """
    names = [h for _, h in fields]
    cols = header_columns(frames, names)
    picked = data_cells(cells).join(cols, SHEET + ["col_idx"])
    skeleton = sheet_rows(frames).withColumn("header", F.lit(None).cast("string")).withColumn(
        "v", F.lit(None).cast("string"))
    both = picked.select(*SHEET, "row_idx", "header", "v").unionByName(skeleton)
    aggs = [F.max(F.when(F.col("header") == h, F.col("v"))).alias(f) for f, h in fields]
    return both.groupBy(*SHEET, "row_idx").agg(*aggs)
