"""From a folder of workbooks to digests, with files written for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from digestry.config import SOURCE_HEADERS
from digestry.operators.items import NoItemsError, digest_items
from digestry.plans import folder, workbooks
from digestry.sources.tables import read_table

from .test_xlsx import _M, _xlsx


def sheet(rows: list[list]) -> str:
    cell = lambda v: "<c/>" if v is None else f'<c t="inlineStr"><is><t>{v}</t></is></c>'
    return f"<worksheet {_M}><sheetData>{''.join('<row>' + ''.join(map(cell, r)) + '</row>' for r in rows)}</sheetData></worksheet>"


def book(path: str, rows: list[list]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(_xlsx({"Data": sheet(rows)}, []))


def request_rows(*lines: tuple[str, str]) -> list[list]:
    headers = [h for _, h in SOURCE_HEADERS]
    fields = [f for f, _ in SOURCE_HEADERS]
    rows = [{"requester": r, "status": s, "request_id": str(i), "item_no": "10"} for i, (r, s) in enumerate(lines)]
    return [headers, *([row.get(f) for f in fields] for row in rows)]


def test_a_folder_is_enough_and_only_changed_files_are_decoded(spark):
    books, out = tempfile.mkdtemp(prefix="books-"), tempfile.mkdtemp(prefix="out-")
    # Made-up requesters and addresses.
    book(f"{books}/north/july [1].xlsx", request_rows(("ANN", "On order"), ("ANN", "Received"), ("BOB", "On order"), ("EVE", "Open")))
    book(f"{books}/mapping/a.xlsx", [["ENG", "Email"], ["ann", "old@example.com"]])
    book(f"{books}/mapping/b.xlsx", [["ENG", "Email"], ["ANN", "ann@example.com"]])
    with open(f"{books}/broken.xlsx", "wb") as f:
        f.write(b"not a workbook")
    first = folder.run_folder_digest(spark, books, out, "F1")
    assert (first["decoded_files"], first["total"], first["resolved"]) == (4, 2, 1)
    verdicts = {r.path: r.verdict for r in folder.folder_verdicts(
        *[folder.decode_changed(spark, books, f"{out}/workbooks")[0], folder.decoded_workbooks(spark, f"{out}/workbooks")[0]]).collect()}
    assert verdicts == {"north/july [1].xlsx": "ok", "mapping/a.xlsx": "ok", "mapping/b.xlsx": "ok", "broken.xlsx": "unreadable"}
    message, = spark.read.parquet(f"{out}/outbox").collect()
    assert (message["requester"], message["to_address"]) == ("ANN", "ann@example.com")
    assert [r.requester for r in spark.read.parquet(first["no_address"]).collect()] == ["BOB"]

    assert folder.run_folder_digest(spark, books, out, "F1")["decoded_files"] == 0
    os.remove(f"{books}/mapping/b.xlsx")
    book(f"{books}/north/july [1].xlsx", request_rows(("ANN", "On order"), ("DAN", "On order")))
    os.utime(f"{books}/north/july [1].xlsx", (2_000_000_000, 2_000_000_000))
    again = folder.run_folder_digest(spark, books, out, "F1")
    assert (again["decoded_files"], again["total"]) == (1, 2)
    message, = spark.read.parquet(f"{out}/outbox").collect()
    assert (message["requester"], message["to_address"]) == ("ANN", "old@example.com")


def test_no_item_left_is_an_error_that_names_the_statuses(spark):
    books, out = tempfile.mkdtemp(prefix="books-"), tempfile.mkdtemp(prefix="out-")
    book(f"{books}/a.xlsx", request_rows(("ANN", "Cancelled")))
    with pytest.raises(NoItemsError, match="Cancelled"):
        folder.run_folder_digest(spark, books, out, "F1")


def test_digests_cover_the_items_of_all_usable_books(spark, small_dir):
    found = folder.folder_digest_run(spark, small_dir)
    listed = read_table(spark, small_dir, "file_listing").select(F.col("path").alias("workbook"))
    items = digest_items(workbooks.load_items(spark, small_dir).join(listed, "workbook", "left_semi")
                         .filter("lower(workbook) LIKE '%.xlsx' AND workbook NOT LIKE 'mapping/%'"))
    assert {(r.requester, r.item_count) for r in found.collect()} == {(r["requester"], r["count"]) for r in items.groupBy("requester").count().collect()}
    assert found.filter("email_found").count() > 0
    without = folder.folder_digest_run(spark, small_dir, use_directory=False)
    assert 0 < without.filter("email_found").count() <= found.filter("email_found").count()
