"""Declared schemas of the input tables and their readers.

Tables are read with a declared schema (no inference), so a missing column
fails at analysis time and a parquet scan prunes columns and pushes filters.
Paths are always arguments: ``read_table(spark, base_dir, name)`` reads
``{base_dir}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import ITEM_FIELDS

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REQUEST_LINES = _schema(
    ("workbook", _S), ("sheet_name", _S), ("row_idx", _L),
    *[(f, _S) for f in ITEM_FIELDS],
    ("changed_at", _TS), ("loaded_at", _TS),
)

SHEET_CELLS = _schema(
    ("workbook", _S), ("sheet_idx", _I), ("row_idx", _L), ("col_idx", _I),
    ("kind", _S), ("value", _S),
)

WORKBOOK_SHEETS = _schema(
    ("workbook", _S), ("sheet_idx", _I), ("sheet_name", _S), ("read_error", _S),
)

FILE_LISTING = _schema(("path", _S), ("size_bytes", _L), ("modified_at", _TS))

RUN_MANIFEST = _schema(("run_id", _S), ("path", _S), ("requested_at", _TS))

USER_MAP = _schema(
    ("pos", _L), ("username", _S), ("email", _S), ("status", _S), ("method", _S),
    ("stamped", _S), ("source", _S),
)

DIRECTORY_ENTRIES = _schema(
    ("pos", _L), ("display_name", _S), ("alias", _S), ("address", _S), ("smtp", _S),
)

MANUAL_OVERRIDES = _schema(
    ("row_no", _L), ("username", _S), ("email", _S), ("full_name", _S), ("status", _S),
    ("instructions", _S),
)

MESSAGE_OPTIONS = _schema(
    ("opt_id", _L), ("requester", _S), ("cc", T.ArrayType(_S)),
    ("attachments", T.ArrayType(_S)), ("updated_at", _TS),
)

DISPATCH_LOG = _schema(
    ("log_id", _L), ("run_id", _S), ("mode", _S), ("requester", _S), ("to_address", _S),
    ("item_count", _L), ("outcome", _S), ("error", _S), ("logged_at", _TS),
    ("received_at", _TS),
)

OUTBOX = _schema(
    ("message_id", _L), ("run_id", _S), ("mode", _S), ("requester", _S), ("to_address", _S),
    ("item_count", _L), ("written_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "request_lines": REQUEST_LINES,
    "sheet_cells": SHEET_CELLS,
    "workbook_sheets": WORKBOOK_SHEETS,
    "file_listing": FILE_LISTING,
    "run_manifest": RUN_MANIFEST,
    "user_map": USER_MAP,
    "directory_entries": DIRECTORY_ENTRIES,
    "manual_overrides": MANUAL_OVERRIDES,
    "message_options": MESSAGE_OPTIONS,
    "dispatch_log": DISPATCH_LOG,
    "outbox": OUTBOX,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The input tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
