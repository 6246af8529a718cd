"""Workbook queries: scan, validate, profile and diagnose sheets, land items,
and run digests straight from the workbooks a run names."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_MAPPING_PREFIX, DEFAULT_RUN_TS, ITEM_FIELDS, NULL_MARKERS, SOURCE_HEADERS
from ..operators import discovery as ops
from ..operators import items as item_ops
from ..operators.mapping import build_mapping
from ..session import reliable_checkpoint
from ..sources.tables import Tables
from .digest import MESSAGE_COLUMNS, build_messages, write_messages
from .mapping import current_mapping


def frames_of(t: Tables) -> DataFrame:
    return ops.sheet_frames(t.workbook_sheets, t.sheet_cells)


def workbook_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable sheet with its size and ordered, de-duplicated headers."""
    return frames_of(Tables(spark, base_dir)).select(*ops.FRAME_COLUMNS)


_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)

FRAMES_SQL = f"""
WITH cv AS (SELECT *, CASE WHEN kind = 'blank' OR value IS NULL OR value IN ({_MARKERS}) THEN NULL
                           ELSE value END AS v FROM sheet_cells),
rd AS (SELECT workbook, sheet_idx, any_value(sheet_name) AS sheet_name FROM workbook_sheets
       WHERE read_error IS NULL GROUP BY 1, 2),
dims AS (SELECT workbook, sheet_idx, max(col_idx) + 1 AS n_cols, max(row_idx) AS n_rows
         FROM cv WHERE v IS NOT NULL GROUP BY 1, 2),
fr AS (SELECT rd.workbook, rd.sheet_idx, rd.sheet_name, CAST(coalesce(n_cols, 0) AS INTEGER) AS n_cols,
              CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows
       FROM rd LEFT JOIN dims USING (workbook, sheet_idx)),
hc AS (SELECT workbook, sheet_idx, unnest(range(0, n_cols)) AS col_idx FROM fr),
hv AS (SELECT workbook, sheet_idx, col_idx, any_value(value) AS value FROM sheet_cells
       WHERE row_idx = 0 AND kind <> 'blank' AND value IS NOT NULL AND value <> '' GROUP BY 1, 2, 3),
hr AS (SELECT hc.workbook, hc.sheet_idx, hc.col_idx,
              coalesce(hv.value, 'Unnamed: ' || hc.col_idx) AS raw
       FROM hc LEFT JOIN hv USING (workbook, sheet_idx, col_idx)),
hd AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet_idx, raw ORDER BY col_idx) - 1 AS k FROM hr),
hl AS (SELECT workbook, sheet_idx,
              list(CASE WHEN k = 0 THEN raw ELSE raw || '.' || k END ORDER BY col_idx) AS headers
       FROM hd GROUP BY 1, 2)
SELECT fr.workbook, fr.sheet_idx, fr.sheet_name, fr.n_rows, fr.n_cols,
       coalesce(hl.headers, []::VARCHAR[]) AS headers
FROM fr LEFT JOIN hl USING (workbook, sheet_idx)
"""

WORKBOOK_SCAN_SQL = FRAMES_SQL

_DATA_CELLS = f"""
SELECT workbook, sheet_idx, row_idx, col_idx, value AS v FROM sheet_cells
WHERE row_idx >= 1 AND kind <> 'blank' AND value IS NOT NULL AND value NOT IN ({_MARKERS})
"""


def unreadable_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets that could not be decoded, with their error; scans skip them."""
    sheets = Tables(spark, base_dir).workbook_sheets
    return (sheets.filter(F.col("read_error").isNotNull())
            .dropDuplicates(["workbook", "sheet_idx"])
            .select("workbook", "sheet_idx", "sheet_name", "read_error"))


UNREADABLE_SHEETS_SQL = """
SELECT workbook, sheet_idx, any_value(sheet_name) AS sheet_name, any_value(read_error) AS read_error
FROM workbook_sheets WHERE read_error IS NOT NULL GROUP BY workbook, sheet_idx
"""


def workbook_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A verdict for every requested (run_id, path) before a run."""
    t = Tables(spark, base_dir)
    return validate_manifest(t.run_manifest, t.file_listing, t.workbook_sheets)


def validate_manifest(manifest: DataFrame, listing: DataFrame, sheets: DataFrame) -> DataFrame:
    """missing / bad_extension / unsupported / unreadable / ok, first rule that fits."""
    requested = manifest.select("run_id", "path").distinct()
    present = listing.select("path").distinct().withColumn("_present", F.lit(True))
    readable = (sheets.filter((F.col("sheet_idx") == 0) & F.col("read_error").isNull())
                .select(F.col("workbook").alias("path")).distinct().withColumn("_readable", F.lit(True)))
    lower = F.lower("path")
    verdict = (F.when(F.col("_present").isNull(), F.lit("missing"))
               .when(~(lower.endswith(".xlsx") | lower.endswith(".xls")), F.lit("bad_extension"))
               .when(lower.endswith(".xls"), F.lit("unsupported"))
               .when(F.col("_readable").isNull(), F.lit("unreadable"))
               .otherwise(F.lit("ok")))
    return (requested.join(present, "path", "left").join(readable, "path", "left")
            .select("run_id", "path", verdict.alias("verdict")))


WORKBOOK_VALIDATE_SQL = """
SELECT run_id, path,
       CASE WHEN path NOT IN (SELECT path FROM file_listing) THEN 'missing'
            WHEN NOT (lower(path) LIKE '%.xlsx' OR lower(path) LIKE '%.xls') THEN 'bad_extension'
            WHEN lower(path) LIKE '%.xls' THEN 'unsupported'
            WHEN path NOT IN (SELECT workbook FROM workbook_sheets WHERE sheet_idx = 0 AND read_error IS NULL)
              THEN 'unreadable'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT run_id, path FROM run_manifest)
"""


def sheet_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, headers, first five headers and empty flag of each sheet."""
    return ops.sheet_profile(frames_of(Tables(spark, base_dir)))


SHEET_PROFILE_SQL = f"""
SELECT workbook, sheet_idx, sheet_name, n_rows, n_cols, headers, headers[1:5] AS first_headers,
       n_rows = 0 AS is_empty
FROM ({FRAMES_SQL})
"""


def sheet_critical_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each sheet has both critical headers exactly, and which are missing."""
    return ops.critical_columns(frames_of(Tables(spark, base_dir)))


SHEET_CRITICAL_COLUMNS_SQL = f"""
SELECT workbook, sheet_idx, list_contains(headers, 'ERF Sched Line Status') AS has_status,
       list_contains(headers, 'Entered by') AS has_requester,
       list_filter(['ERF Sched Line Status', 'Entered by'], lambda x: NOT list_contains(headers, x)) AS missing,
       list_contains(headers, 'ERF Sched Line Status') AND list_contains(headers, 'Entered by') AS ok
FROM ({FRAMES_SQL})
"""


def pivot_detect_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production pivot test of each sheet, with the rule that fired."""
    t = Tables(spark, base_dir)
    return ops.pivot_strict(frames_of(t))


PIVOT_DETECT_STRICT_SQL = f"""
WITH f AS ({FRAMES_SQL}), d AS ({_DATA_CELLS}),
r1 AS (SELECT workbook, sheet_idx, count(*) AS nn FROM d WHERE row_idx = 1 GROUP BY 1, 2),
g AS (SELECT f.workbook, f.sheet_idx, r.r, c.c FROM f,
        LATERAL (SELECT unnest(range(1, least(f.n_rows, 5) + 1)) AS r) r,
        LATERAL (SELECT unnest(range(0, least(f.n_cols, 5))) AS c) c),
t AS (SELECT g.workbook, g.sheet_idx,
             string_agg(coalesce(lower(d.v), 'nan'), ' ' ORDER BY g.r, g.c) AS txt
      FROM g LEFT JOIN d ON d.workbook = g.workbook AND d.sheet_idx = g.sheet_idx AND d.row_idx = g.r
                          AND d.col_idx = g.c
      GROUP BY 1, 2),
x AS (SELECT f.workbook, f.sheet_idx, f.n_rows,
             len(list_filter(f.headers, lambda h: contains(h, 'Unnamed:'))) > 0.7 * f.n_cols AS a,
             (f.n_cols - coalesce(r1.nn, 0)) > 0.8 * f.n_cols AS b,
             (contains(t.txt, 'column labels') OR contains(t.txt, 'row labels') OR contains(t.txt, 'count of')
              OR contains(t.txt, 'sum of') OR contains(t.txt, 'grand total')) AS c
      FROM f LEFT JOIN r1 USING (workbook, sheet_idx) LEFT JOIN t USING (workbook, sheet_idx))
SELECT workbook, sheet_idx,
       n_rows >= 3 AND (a OR b OR coalesce(c, false)) AS is_pivot,
       CASE WHEN n_rows < 3 THEN NULL WHEN a THEN 'unnamed' WHEN b THEN 'first_row_null'
            WHEN coalesce(c, false) THEN 'phrase' END AS rule
FROM x
"""


def pivot_detect_loose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checker pivot test of each sheet."""
    t = Tables(spark, base_dir)
    return ops.pivot_loose(frames_of(t))


_LOOSE_SQL = f"""
WITH f AS ({FRAMES_SQL}), d AS ({_DATA_CELLS}),
top AS (SELECT workbook, sheet_idx, count(*) FILTER (WHERE row_idx = 1) AS r1, count(*) AS nv,
               bool_or(contains(v, 'Column Labels') OR contains(v, 'Row Labels') OR contains(v, 'Count of')
                       OR contains(v, 'Sum of') OR contains(v, 'Grand Total') OR contains(v, 'Unnamed:')
                       OR contains(v, 'nan')) AS m
        FROM d WHERE row_idx <= 5 GROUP BY 1, 2)
SELECT f.workbook, f.sheet_idx, f.n_rows, f.headers,
       f.n_rows >= 3 AND (coalesce(top.m, false) OR coalesce(top.nv, 0) < least(f.n_rows, 5) * f.n_cols
                          OR coalesce(top.r1, 0) = 0
                          OR len(list_filter(f.headers, lambda h: contains(h, 'Unnamed:'))) > 0.5 * f.n_cols) AS is_pivot
FROM f LEFT JOIN top USING (workbook, sheet_idx)
"""

PIVOT_DETECT_LOOSE_SQL = f"SELECT workbook, sheet_idx, is_pivot FROM ({_LOOSE_SQL})"


def sheet_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production (trimmed) and checker (untrimmed) header scores of each sheet."""
    t = Tables(spark, base_dir)
    return ops.sheet_scores(frames_of(t))


def _sql_list(names) -> str:
    return "[" + ", ".join("'" + n + "'" for n in names) + "]"


def _prod_score(headers: str) -> str:
    from .sql import trim
    from ..config import PRODUCTION_HEADERS
    return (f"CAST(len(list_filter({_sql_list(PRODUCTION_HEADERS)}, "
            f"lambda x: list_contains(list_transform({headers}, lambda h: {trim('h')}), x))) AS INTEGER)")


def _checker_score(headers: str) -> str:
    from ..config import CHECKER_HEADERS
    return f"CAST(len(list_filter({_sql_list(CHECKER_HEADERS)}, lambda x: list_contains({headers}, x))) AS INTEGER)"


SHEET_SCORE_SQL = f"""
SELECT workbook, sheet_idx, {_prod_score('headers')} AS prod_score,
       CASE WHEN n_rows = 0 OR is_pivot THEN 0 ELSE {_checker_score('headers')} END AS checker_score
FROM ({_LOOSE_SQL})
"""


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Found, missing and extra headers against the 15 required columns."""
    return ops.schema_check(frames_of(Tables(spark, base_dir)))


def _schema_sql() -> str:
    from ..config import PRODUCTION_HEADERS
    req = _sql_list(PRODUCTION_HEADERS)
    return f"""
SELECT workbook, sheet_idx, list_filter({req}, lambda x: list_contains(headers, x)) AS found,
       list_filter({req}, lambda x: NOT list_contains(headers, x)) AS missing,
       coalesce(list_filter(headers, lambda h: NOT list_contains({req}, h)), []::VARCHAR[]) AS extra,
       len(list_filter({req}, lambda x: NOT list_contains(headers, x))) = 0 AS all_present
FROM ({FRAMES_SQL})
"""


SCHEMA_CHECK_SQL = _schema_sql()


def best_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workbook's data sheet: best eligible production score, earliest on ties."""
    t = Tables(spark, base_dir)
    return ops.best_sheets(frames_of(t))


BEST_SHEET_SQL = f"""
WITH f AS ({FRAMES_SQL}), p AS ({PIVOT_DETECT_STRICT_SQL}),
e AS (SELECT f.workbook, f.sheet_idx, f.sheet_name, {_prod_score('f.headers')} AS score,
             f.n_rows > 0 AND list_contains(f.headers, 'ERF Sched Line Status')
               AND list_contains(f.headers, 'Entered by') AND NOT p.is_pivot AS eligible
      FROM f JOIN p USING (workbook, sheet_idx))
SELECT workbook,
       arg_min(sheet_idx, (-score, sheet_idx)) FILTER (WHERE eligible AND score > 0) AS sheet_idx,
       arg_min(sheet_name, (-score, sheet_idx)) FILTER (WHERE eligible AND score > 0) AS sheet_name,
       max(score) FILTER (WHERE eligible AND score > 0) AS score,
       CAST(count(*) FILTER (WHERE eligible) AS INTEGER) AS n_eligible
FROM e GROUP BY workbook
"""


def first_sheet_with_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook, the earliest readable sheet whose headers hold 'Entered by'."""
    return ops.first_sheet_with(frames_of(Tables(spark, base_dir)))


FIRST_SHEET_WITH_COLUMN_SQL = f"""
SELECT workbook, min(sheet_idx) FILTER (WHERE list_contains(headers, 'Entered by')) AS sheet_idx,
       arg_min(sheet_name, sheet_idx) FILTER (WHERE list_contains(headers, 'Entered by')) AS sheet_name
FROM ({FRAMES_SQL}) GROUP BY workbook
"""


def sheet_keyword_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets whose headers mention status and requester keywords."""
    return ops.keyword_candidates(frames_of(Tables(spark, base_dir)))


SHEET_KEYWORD_CANDIDATES_SQL = f"""
SELECT workbook, sheet_idx,
       contains(lower(array_to_string(headers, ' ')), 'erf') OR contains(lower(array_to_string(headers, ' ')), 'status')
         AS has_status_terms,
       contains(lower(array_to_string(headers, ' ')), 'entered') OR contains(lower(array_to_string(headers, ' ')), 'by')
         AS has_requester_terms,
       (contains(lower(array_to_string(headers, ' ')), 'erf') OR contains(lower(array_to_string(headers, ' ')), 'status'))
       AND (contains(lower(array_to_string(headers, ' ')), 'entered')
            OR contains(lower(array_to_string(headers, ' ')), 'by')) AS candidate
FROM ({FRAMES_SQL})
"""


def similar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three headers per sheet sharing the most words with each critical name."""
    return ops.similar_columns(frames_of(Tables(spark, base_dir)))


SIMILAR_COLUMNS_SQL = f"""
WITH h AS (SELECT workbook, sheet_idx, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS col_idx
           FROM ({FRAMES_SQL})),
t AS (SELECT unnest(['ERF Sched Line Status', 'Entered by']) AS target),
m AS (SELECT workbook, sheet_idx, target, header, col_idx,
             len(list_filter(string_split(lower(target), ' '), lambda w: contains(lower(header), w))) AS matches
      FROM h, t),
r AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet_idx, target ORDER BY matches DESC, col_idx) AS rank
      FROM m WHERE matches > 0)
SELECT workbook, sheet_idx, target, CAST(rank AS INTEGER) AS rank, header, CAST(col_idx AS INTEGER) AS col_idx,
       CAST(matches AS INTEGER) AS matches
FROM r WHERE rank <= 3
"""


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five data rows of every sheet, cell by cell."""
    t = Tables(spark, base_dir)
    return ops.sample_rows(frames_of(t), t.sheet_cells)


SAMPLE_ROWS_SQL = f"""
WITH f AS ({FRAMES_SQL}), d AS ({_DATA_CELLS}),
g AS (SELECT workbook, sheet_idx, unnest(range(1, least(n_rows, 5) + 1)) AS row_idx, headers FROM f),
c AS (SELECT workbook, sheet_idx, row_idx, unnest(headers) AS header,
             generate_subscripts(headers, 1) - 1 AS col_idx FROM g)
SELECT c.workbook, c.sheet_idx, CAST(c.row_idx AS BIGINT) AS row_idx, CAST(c.col_idx AS INTEGER) AS col_idx,
       c.header, d.v AS value
FROM c LEFT JOIN d USING (workbook, sheet_idx, row_idx, col_idx)
"""


def checker_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """First three rows of status, requester, request id and material of every
    suitable sheet scoring above five on the checker's 17 headers."""
    t = Tables(spark, base_dir)
    return ops.checker_samples(frames_of(t), t.sheet_cells)


def sample_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five distinct values of each critical column, by first appearance."""
    t = Tables(spark, base_dir)
    return ops.sample_values(frames_of(t), t.sheet_cells)


SAMPLE_VALUES_SQL = f"""
WITH h AS (SELECT workbook, sheet_idx, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS col_idx
           FROM ({FRAMES_SQL})),
v AS (SELECT h.workbook, h.sheet_idx, h.header, d.v, min(d.row_idx) AS first_row
      FROM h JOIN ({_DATA_CELLS}) d ON d.workbook = h.workbook AND d.sheet_idx = h.sheet_idx AND d.col_idx = h.col_idx
      WHERE h.header IN ('ERF Sched Line Status', 'Entered by') GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet_idx, header ORDER BY first_row) AS rank FROM v)
SELECT workbook, sheet_idx, header, CAST(rank AS INTEGER) AS rank, v AS value, first_row FROM r WHERE rank <= 5
"""


def detect_email_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The address column of each workbook's first sheet."""
    t = Tables(spark, base_dir)
    return ops.detect_email_column(frames_of(t), t.sheet_cells)


DETECT_EMAIL_COLUMN_SQL = f"""
WITH f AS (SELECT * FROM ({FRAMES_SQL}) WHERE sheet_idx = 0),
h AS (SELECT workbook, min(col_idx) AS hcol FROM (
        SELECT workbook, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS col_idx FROM f)
      WHERE contains(header, '@') GROUP BY 1),
d AS (SELECT workbook, col_idx, v, row_number() OVER (PARTITION BY workbook, col_idx ORDER BY row_idx) AS n
      FROM ({_DATA_CELLS}) WHERE sheet_idx = 0 AND col_idx >= 1),
dc AS (SELECT workbook, min(col_idx) AS dcol FROM d WHERE n <= 3 AND contains(v, '@') GROUP BY 1)
SELECT f.workbook, CAST(coalesce(hcol, dcol) AS INTEGER) AS email_col,
       f.headers[coalesce(hcol, dcol) + 1] AS email_header,
       CASE WHEN hcol IS NOT NULL THEN 'header' WHEN dcol IS NOT NULL THEN 'data' END AS tier
FROM f LEFT JOIN h USING (workbook) LEFT JOIN dc USING (workbook)
"""


def mapping_scan(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_MAPPING_PREFIX) -> DataFrame:
    """Raw (id, address) rows of the first sheet of each address-map workbook."""
    t = Tables(spark, base_dir)
    return scan_mapping_sheets(t.workbook_sheets.filter(F.col("workbook").startswith(prefix)), t.sheet_cells)


def scan_mapping_sheets(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """(workbook, row_idx, username, email) from each workbook's first sheet:
    column 0 is the id, the address column is detected; unusable files give nothing."""
    first_cells = cells.filter(F.col("sheet_idx") == 0)
    frames = reliable_checkpoint(ops.sheet_frames(sheets.filter(F.col("sheet_idx") == 0), first_cells))
    found = ops.detect_email_column(frames, first_cells).filter(F.col("email_col").isNotNull())
    rows = ops.sheet_rows(frames.join(found.select("workbook"), "workbook", "left_semi"))
    picked = (ops.data_cells(first_cells).join(found.select("workbook", "email_col"), "workbook")
              .filter((F.col("col_idx") == 0) | (F.col("col_idx") == F.col("email_col")))
              .groupBy("workbook", "row_idx")
              .agg(F.max(F.when(F.col("col_idx") == 0, F.col("v"))).alias("username"),
                   F.max(F.when(F.col("col_idx") == F.col("email_col"), F.col("v"))).alias("email")))
    return (rows.join(picked, ["workbook", "row_idx"], "left")
            .select("workbook", F.col("row_idx").cast("long"), "username", "email"))


MAPPING_SCAN_SQL = f"""
WITH e AS (SELECT * FROM ({DETECT_EMAIL_COLUMN_SQL}) WHERE email_col IS NOT NULL AND starts_with(workbook, 'mapping/')),
f AS (SELECT * FROM ({FRAMES_SQL}) WHERE sheet_idx = 0 AND workbook IN (SELECT workbook FROM e)),
r AS (SELECT workbook, unnest(range(1, n_rows + 1)) AS row_idx FROM f),
d AS (SELECT * FROM ({_DATA_CELLS}) WHERE sheet_idx = 0)
SELECT r.workbook, CAST(r.row_idx AS BIGINT) AS row_idx,
       (SELECT max(v) FROM d WHERE d.workbook = r.workbook AND d.row_idx = r.row_idx AND d.col_idx = 0) AS username,
       (SELECT max(v) FROM d JOIN e ON e.workbook = d.workbook
        WHERE d.workbook = r.workbook AND d.row_idx = r.row_idx AND d.col_idx = e.email_col) AS email
FROM r
"""


def load_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each workbook's chosen data sheet as request lines (text kept as is)."""
    t = Tables(spark, base_dir)
    return land_items(t.workbook_sheets, t.sheet_cells)


def land_items(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """(workbook, sheet_name, row_idx, <18 item fields>) for every data row of each best sheet."""
    # One row per sheet, reused below: materialise it so the cells are scanned once for it.
    frames = reliable_checkpoint(ops.sheet_frames(sheets, cells))
    best = ops.best_sheets(frames).filter(F.col("sheet_idx").isNotNull())
    chosen = frames.join(best.select("workbook", "sheet_idx"), ["workbook", "sheet_idx"], "left_semi")
    rows = ops.sheet_items(chosen, cells.join(best.select("workbook", "sheet_idx"),
                                              ["workbook", "sheet_idx"], "left_semi"))
    return (rows.join(chosen.select("workbook", "sheet_idx", "sheet_name"), ["workbook", "sheet_idx"])
            .select("workbook", "sheet_name", (F.col("row_idx") - 1).cast("long").alias("row_idx"),
                    *ITEM_FIELDS))


def _load_items_sql() -> str:
    cols = ",\n       ".join(
        f"max(v) FILTER (WHERE header = '{h}') AS {f}" for f, h in SOURCE_HEADERS)
    return f"""
WITH f AS ({FRAMES_SQL}), b AS ({BEST_SHEET_SQL}),
c AS (SELECT f.* FROM f JOIN b ON b.workbook = f.workbook AND b.sheet_idx = f.sheet_idx),
r AS (SELECT workbook, sheet_idx, sheet_name, unnest(range(1, n_rows + 1)) AS row_idx FROM c),
h AS (SELECT workbook, sheet_idx, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS col_idx FROM c),
v AS (SELECT d.workbook, d.sheet_idx, d.row_idx, h.header, d.v
      FROM ({_DATA_CELLS}) d JOIN h USING (workbook, sheet_idx, col_idx)),
p AS (SELECT workbook, sheet_idx, row_idx,
       {cols}
      FROM v GROUP BY 1, 2, 3)
SELECT r.workbook, r.sheet_name, CAST(r.row_idx - 1 AS BIGINT) AS row_idx,
       {', '.join('p.' + f for f in ITEM_FIELDS)}
FROM r LEFT JOIN p USING (workbook, sheet_idx, row_idx)
"""


LOAD_ITEMS_SQL = _load_items_sql()


def workbook_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checker report: each readable sheet scored on 17 headers and labelled BEST, GOOD or SKIP."""
    t = Tables(spark, base_dir)
    return diagnose(frames_of(t))


def diagnose(frames: DataFrame) -> DataFrame:
    """Label each frame BEST, GOOD or SKIP by the 17-name checker score.

    The windows are per workbook over its sheets (a handful of rows each).
    """
    from pyspark.sql import Window

    from ..config import CHECKER_HEADERS, REQUESTER_HEADER, STATUS_HEADER

    ok = F.array_contains("headers", STATUS_HEADER) & F.array_contains("headers", REQUESTER_HEADER)
    f = (frames.withColumn("suitable", (F.col("n_rows") > 0) & ~ops.loose_pivot_flag() & ok)
         .withColumn("score", ops.checker_score()))
    best_key = F.when(F.col("suitable") & (F.col("score") > 0), F.struct((-F.col("score")).alias("s"), "sheet_idx"))
    best_idx = F.min_by(F.col("sheet_idx"), best_key).over(Window.partitionBy("workbook"))
    rank = F.row_number().over(Window.partitionBy("workbook").orderBy(F.desc("score"), "sheet_idx"))
    label = (F.when(F.col("sheet_idx") == best_idx, F.lit("BEST"))
             .when(F.col("suitable"), F.lit("GOOD")).otherwise(F.lit("SKIP")))
    return f.select("workbook", "sheet_idx", "sheet_name", F.col("score").cast("int"),
                    F.lit(len(CHECKER_HEADERS)).alias("max_score"), label.alias("label"),
                    rank.cast("int").alias("rank"), "n_rows", "suitable")


CHECKER_SAMPLES_SQL = f"""
WITH l AS ({_LOOSE_SQL}),
s AS (SELECT * FROM l WHERE n_rows > 0 AND NOT is_pivot AND list_contains(headers, 'ERF Sched Line Status')
        AND list_contains(headers, 'Entered by') AND {_checker_score('headers')} > 5),
h AS (SELECT workbook, sheet_idx, n_rows, unnest(headers) AS header, generate_subscripts(headers, 1) - 1 AS col_idx
      FROM s),
g AS (SELECT workbook, sheet_idx, header, col_idx, unnest(range(1, least(n_rows, 3) + 1)) AS row_idx
      FROM h WHERE header IN ('ERF Sched Line Status', 'Entered by', 'ERF Nr', 'Material'))
SELECT g.workbook, g.sheet_idx, CAST(g.row_idx AS BIGINT) AS row_idx, g.header, d.v AS value
FROM g LEFT JOIN ({_DATA_CELLS}) d USING (workbook, sheet_idx, row_idx, col_idx)
"""


WORKBOOK_DIAGNOSIS_SQL = f"""
WITH l AS ({_LOOSE_SQL}), f AS ({FRAMES_SQL}),
x AS (SELECT f.workbook, f.sheet_idx, f.sheet_name, f.n_rows,
             f.n_rows > 0 AND NOT l.is_pivot AND list_contains(f.headers, 'ERF Sched Line Status')
               AND list_contains(f.headers, 'Entered by') AS suitable,
             CASE WHEN f.n_rows = 0 OR l.is_pivot THEN 0 ELSE {_checker_score('f.headers')} END AS score
      FROM f JOIN l USING (workbook, sheet_idx)),
b AS (SELECT workbook, arg_min(sheet_idx, (-score, sheet_idx)) FILTER (WHERE suitable AND score > 0) AS best
      FROM x GROUP BY 1)
SELECT x.workbook, x.sheet_idx, x.sheet_name, CAST(x.score AS INTEGER) AS score, 17 AS max_score,
       CASE WHEN x.sheet_idx = b.best THEN 'BEST' WHEN x.suitable THEN 'GOOD' ELSE 'SKIP' END AS label,
       CAST(row_number() OVER (PARTITION BY x.workbook ORDER BY x.score DESC, x.sheet_idx) AS INTEGER) AS rank,
       x.n_rows, x.suitable
FROM x JOIN b USING (workbook)
"""


def workbook_items(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Items pooled from the valid workbooks of a run's manifest (every run when None)."""
    t = Tables(spark, base_dir)
    manifest = t.run_manifest if run_id is None else t.run_manifest.filter(F.col("run_id") == run_id)
    ok = (validate_manifest(manifest, t.file_listing, t.workbook_sheets)
          .filter(F.col("verdict") == "ok").select(F.col("path").alias("workbook")).distinct())
    sheets = t.workbook_sheets.join(ok, "workbook", "left_semi")
    cells = t.sheet_cells.join(ok, "workbook", "left_semi")
    return land_items(sheets, cells)


def workbook_digest_run(spark: SparkSession, base_dir: str, run_id: str | None = None, mode: str = "preview",
                        run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """A run's digest messages built straight from the workbooks its manifest names.

    With no run_id every run of the manifest is built, each from its own
    workbooks: pooled items are tagged with the runs that requested their
    workbook and grouped by (run_id, requester).
    """
    t = Tables(spark, base_dir)
    manifest = t.run_manifest if run_id is None else t.run_manifest.filter(F.col("run_id") == run_id)
    per_run = (validate_manifest(manifest, t.file_listing, t.workbook_sheets)
               .filter(F.col("verdict") == "ok").select("run_id", F.col("path").alias("workbook")).distinct())
    books = per_run.select("workbook").distinct()
    landed = land_items(t.workbook_sheets.join(books, "workbook", "left_semi"),
                        t.sheet_cells.join(books, "workbook", "left_semi"))
    # Landed items feed both the digests and the resolution: materialise them once.
    items = reliable_checkpoint(item_ops.digest_items(landed).join(per_run, "workbook"))
    msgs = build_messages(items, build_mapping(t.user_map), t.directory_entries, run_ts,
                          group=("run_id", "requester"))
    return msgs.select("run_id", F.lit(mode).alias("mode"), *MESSAGE_COLUMNS)


def workbook_digest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and requester: item counts of the run's workbooks (the digest totals)."""
    msgs = workbook_digest_run(spark, base_dir)
    return msgs.select("run_id", "requester", "item_count", "on_order", "received")


# ---------------------------------------------------------------- jobs with outputs


def run_load_items(spark: SparkSession, sheets: DataFrame, cells: DataFrame, lines_dir: str,
                   load_ts: datetime | None = None, report_dir: str | None = None) -> dict:
    """Land each workbook's chosen sheet into the lines table at ``lines_dir``.

    Rows get ``loaded_at``. Each load adds its lines and then the list of its
    workbooks; ``read_landed_lines`` takes every workbook from its latest listed
    load. So landing a workbook again replaces its earlier rows, even if it has
    none left, and a load that broke off changes nothing. Workbooks whose chosen sheet
    lacks optional headers are written as a warning report (under
    ``report_dir``, default next to the lines), never as failures.
    """
    from ..config import CRITICAL_HEADERS, PRODUCTION_HEADERS
    from ..sinks.outbox import write_report

    load_ts = load_ts or datetime.now().replace(microsecond=0)
    frames = reliable_checkpoint(ops.sheet_frames(sheets, cells))
    chosen = frames.join(ops.best_sheets(frames).filter(F.col("sheet_idx").isNotNull())
                         .select("workbook", "sheet_idx"), ["workbook", "sheet_idx"], "left_semi")
    optional = [h for h in PRODUCTION_HEADERS if h not in CRITICAL_HEADERS]
    warnings = (ops.schema_check(chosen)
                .select("workbook", "sheet_idx",
                        F.filter("missing", lambda h: h.isin(optional)).alias("missing_optional"))
                .filter(F.size("missing_optional") > 0))
    report = write_report(warnings, report_dir or f"{lines_dir.rstrip('/')}_reports", "missing_optional_headers",
                          load_ts)
    landed = land_items(sheets, cells).withColumn("loaded_at", F.lit(load_ts).cast("timestamp_ntz"))
    load = time.time_ns()
    landed.write.parquet(f"{lines_dir}/lines/load={load}")
    sheets.select("workbook").distinct().write.parquet(f"{lines_dir}/workbooks/load={load}")
    return {"lines": lines_dir, "warnings": report}


def read_landed_lines(spark: SparkSession, lines_dir: str) -> DataFrame:
    """The lines that ``run_load_items`` landed, each workbook's from its latest load."""
    latest = spark.read.parquet(f"{lines_dir}/workbooks").groupBy("workbook").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{lines_dir}/lines").join(latest, ["workbook", "load"], "left_semi").drop("load")


def run_workbook_diagnosis(spark: SparkSession, base_dir: str, out_dir: str, run_ts: datetime | None = None) -> dict:
    """Write the diagnosis report and its side reports: unreadable sheets with
    their errors, sheet profiles, similar-column hints and samples."""
    from ..sinks.outbox import write_report

    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t = Tables(spark, base_dir)
    frames = reliable_checkpoint(ops.sheet_frames(t.workbook_sheets, t.sheet_cells))
    reports = {
        "workbook_diagnosis": diagnose(frames),
        "unreadable_sheets": unreadable_sheets(spark, base_dir),
        "sheet_profiles": ops.sheet_profile(frames),
        "similar_columns": ops.similar_columns(frames),
        "sample_rows": ops.sample_rows(frames, t.sheet_cells),
        "checker_samples": ops.checker_samples(frames, t.sheet_cells),
    }
    return {name: write_report(df, out_dir, name, run_ts) for name, df in reports.items()}


def run_workbook_digest(spark: SparkSession, base_dir: str, out_dir: str, run_id: str, mode: str = "preview",
                        run_ts: datetime | None = None) -> dict:
    """Digest run straight from the workbooks of a run's manifest.

    Records a verdict for every manifest path, reports unreadable sheets,
    writes the outbox partition (run_id, mode) with the messages that have an
    address (a rerun replaces it) and the unmapped-user report.
    """
    from ..operators.mapping import unmapped_report
    from ..sinks.outbox import write_report
    from .resolution import resolve_items, stored_indexes, unmapped

    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t = Tables(spark, base_dir)
    manifest = t.run_manifest.filter(F.col("run_id") == run_id)
    verdicts = reliable_checkpoint(validate_manifest(manifest, t.file_listing, t.workbook_sheets))
    write_report(verdicts, out_dir, "workbook_verdicts", run_ts, run_id)
    books = verdicts.filter(F.col("verdict") == "ok").select(F.col("path").alias("workbook"))
    broken = unreadable_sheets(spark, base_dir).join(books, "workbook", "left_semi")
    write_report(broken, out_dir, "unreadable_sheets", run_ts, run_id)
    landed = land_items(t.workbook_sheets.join(books, "workbook", "left_semi"),
                        t.sheet_cells.join(books, "workbook", "left_semi"))
    items = reliable_checkpoint(item_ops.digest_items(landed))
    mapping = reliable_checkpoint(current_mapping(spark, base_dir, out_dir))
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = reliable_checkpoint(resolve_items(items, mapping, t.directory_entries, indexes))
    write_messages(items, resolved, out_dir, run_id, mode, run_ts)
    report = write_report(unmapped_report(unmapped(resolved), mode, run_ts), out_dir, "unmapped_users", run_ts, mode)
    return {"run_id": run_id, "mode": mode, "unmapped_report": report}
