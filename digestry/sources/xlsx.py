"""Decode .xlsx workbooks into the long ``sheets`` and ``cells`` tables.

Workbook files are read with Spark's ``binaryFile`` source (one row per
file) and decoded inside tasks by ``mapInPandas``: each task opens its files'
zip archives, walks the sheet XML and emits one row per cell. Workbooks are
not splittable, so parallelism is per file; everything after decoding (sheet
discovery, landing, digests) is ordinary DataFrame work.

Per sheet the decoder reports ``read_error`` instead of failing the job: a
broken sheet is listed with its error and contributes no cells. Cells leave a task
while the sheet is still being read, so its memory doesn't grow with the rows.

The usual and the strict dialect of the format differ only in their XML namespaces,
which are therefore ignored (``{*}``).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SHEET_CELLS, WORKBOOK_SHEETS

# Built-in number formats that display dates or times (ECMA-376 numFmtId values).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

DECODED_SCHEMA = (
    "workbook string, sheet_idx int, sheet_name string, read_error string, "
    "row_idx bigint, col_idx int, kind string, value string"
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(x: float) -> str:
    """Plain decimal text without exponent; whole numbers without a fraction."""
    if x == int(x) and abs(x) < 1e18:
        return str(int(x))
    return format(Decimal(repr(x)), "f")


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", stripped)) and "general" not in stripped


def _plain_text(item: ElementTree.Element) -> str:
    """The text of a string item without the phonetic hints that may stand beside it."""
    return "".join(t.text or "" for t in (*item.findall("{*}t"), *item.findall("{*}r/{*}t")))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_plain_text(si) for si in root.findall("{*}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("{*}numFmts/{*}numFmt")}
    dates = set()
    for i, xf in enumerate(root.findall("{*}cellXfs/{*}xf")):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
            dates.add(i)
    return dates


def _sheet_targets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """Ordered (sheet name, part path) pairs and whether the 1904 date system is used."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("{*}Relationship")}
    pr = book.find("{*}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheets = []
    for s in book.findall("{*}sheets/{*}sheet"):
        target = next((targets.get(value, "") for key, value in s.items() if key.endswith("}id")), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        sheets.append((s.get("name"), path))
    if not sheets:
        raise ValueError("the workbook lists no sheets")
    return sheets, date1904


def _serial_to_text(serial: float, date1904: bool) -> str:
    """Spreadsheet day serial -> 'yyyy-MM-dd HH:mm:ss', rounded to the second."""
    base = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    return (base + timedelta(seconds=round(serial * 86400))).strftime("%Y-%m-%d %H:%M:%S")


def _placed_cells(part: IO[bytes]):
    """(row_idx, col_idx, element) for every cell of a sheet part, read row by row.

    Rows and cells may leave out their position; they then follow the one before.
    """
    row_idx, rows = -1, None
    for event, row in ElementTree.iterparse(part, ("start", "end")):
        if event == "start" and row.tag.endswith("}sheetData"):
            rows = row
        if event == "start" or not row.tag.endswith("}row"):
            continue
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for c in row.findall("{*}c"):
            ref = c.get("r")
            col_idx = _column_index(ref) if ref else col_idx + 1
            yield row_idx, col_idx, c
        rows.clear()


def _sheet_cells(part: IO[bytes], strings: list[str], date_styles: set[int], date1904: bool):
    """(row_idx, col_idx, kind, value) for every cell element of one sheet part."""
    for row_idx, col_idx, c in _placed_cells(part):
        kind_attr = c.get("t", "n")
        v = c.find("{*}v")
        text = v.text if v is not None else None
        if kind_attr == "inlineStr":
            kind, value = "str", "".join(map(_plain_text, c.findall("{*}is")))
        elif text is None:
            kind, value = "blank", None
        elif kind_attr == "s":
            kind, value = "str", strings[int(text)]
        elif kind_attr in ("str", "e"):
            kind, value = "str", text
        elif kind_attr == "b":
            kind, value = "str", "True" if text == "1" else "False"
        elif int(c.get("s", "0")) in date_styles:
            kind, value = "date", _serial_to_text(float(text), date1904)
        else:
            kind, value = "num", _number_text(float(text))
        yield row_idx, col_idx, kind, value


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """The rows of one workbook in DECODED_SCHEMA order, as they are read.

    The cells of a sheet come first, then one marker row (row_idx null) with its name and
    read error. Cells of a sheet with an error are to be dropped. An unreadable archive
    gives one marker row with the error.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets, date1904 = _sheet_targets(zf)
        strings = _shared_strings(zf)
        date_styles = _date_styles(zf)
    except Exception as exc:  # the archive itself cannot be read
        yield path, 0, "", f"{type(exc).__name__}: {exc}", None, None, None, None
        return
    for idx, (name, part) in enumerate(sheets):
        error = None
        try:
            with zf.open(part) as xml:
                for cell in _sheet_cells(xml, strings, date_styles, date1904):
                    yield path, idx, name, None, *cell
        except Exception as exc:  # one broken sheet is reported, the others still decode
            error = f"{type(exc).__name__}: {exc}"
        yield path, idx, name, error, None, None, None, None


# Decoded rows that leave a task at a time.
BATCH_ROWS = 20_000


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.split()[0] for f in DECODED_SCHEMA.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = decode_workbook(path, bytes(content))
            while part := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(part, columns=columns).astype({"sheet_idx": "Int32", "row_idx": "Int64", "col_idx": "Int32"})


def relative_path(path: str, root: str) -> Column:
    """The file path in column ``path`` relative to ``root``, as manifests and listings name files."""
    prefix = root.removeprefix("file:").rstrip("/") + "/"
    return F.regexp_replace(path, "^(file:(//)?)?" + re.escape(prefix), "")


def workbook_files(spark: SparkSession, location: str | list[str], pattern: str = "*.xlsx") -> DataFrame:
    """The files under ``location``: path, modificationTime, length and content, which is read only if used."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(location))


def decode_files(files: DataFrame, root: str) -> DataFrame:
    """Decoded rows (DECODED_SCHEMA) of ``files``; ``workbook`` is the file's path relative to ``root``."""
    decoded = files.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)
    return decoded.withColumn("workbook", relative_path("workbook", root))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheets, cells) tables in their declared schemas from decoded rows."""
    sheets = decoded.filter(F.col("row_idx").isNull()).select(*[F.col(f.name).cast(f.dataType) for f in WORKBOOK_SHEETS.fields])
    broken = sheets.filter("read_error is not null").select("workbook", "sheet_idx")
    cells = decoded.filter(F.col("row_idx").isNotNull()).join(broken, ["workbook", "sheet_idx"], "left_anti").select(
        *[F.col(f.name).cast(f.dataType) for f in SHEET_CELLS.fields])
    return sheets, cells


def land_workbooks(spark: SparkSession, location: str, out_dir: str, pattern: str = "*.xlsx",
                   root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode every workbook once and write ``workbook_sheets`` and ``sheet_cells``
    parquet tables under ``out_dir``; returns readers of the written tables."""
    decoded = decode_files(workbook_files(spark, location, pattern), root or location)
    staged = f"{out_dir.rstrip('/')}/_decoded"
    decoded.write.mode("overwrite").parquet(staged)
    sheets, cells = split_decoded(spark.read.parquet(staged))
    sheets.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/workbook_sheets.parquet")
    cells.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/sheet_cells.parquet")
    return (spark.read.schema(WORKBOOK_SHEETS).parquet(f"{out_dir.rstrip('/')}/workbook_sheets.parquet"),
            spark.read.schema(SHEET_CELLS).parquet(f"{out_dir.rstrip('/')}/sheet_cells.parquet"))
