"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("request_lines", "sheet_cells", "workbook_sheets", "file_listing", "run_manifest",
          "user_map", "directory_entries", "manual_overrides", "message_options", "dispatch_log", "outbox")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, sorted([tuple(_norm(r[c]) for c in range(len(cols))) for r in rows], key=repr)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    try:
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    finally:
        con.close()
    return cols, sorted(rows, key=repr)


def assert_same(df, base_dir: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(base_dir, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    for a, b in zip(srows, drows):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
