"""Jobs that write tables: landing, diagnosis reports, workbook runs, state merges."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from digestry.plans import lines, workbooks
from digestry.sources.tables import read_table

from .compare import spark_rows


def test_load_items_relanding_replaces_workbook_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="landed-lines-")
    sheets = read_table(spark, small_dir, "workbook_sheets")
    cells = read_table(spark, small_dir, "sheet_cells")
    first = workbooks.run_load_items(spark, sheets, cells, out, datetime(2026, 1, 1))
    again = workbooks.run_load_items(spark, sheets, cells, out, datetime(2026, 1, 2))
    landed = workbooks.read_landed_lines(spark, out)
    expected = workbooks.load_items(spark, small_dir)
    assert landed.count() == expected.count()
    assert landed.select(F.max("loaded_at")).first()[0] == datetime(2026, 1, 2)
    assert landed.select(F.min("loaded_at")).first()[0] == datetime(2026, 1, 2)
    if first["warnings"]:
        warned = spark.read.parquet(first["warnings"])
        assert warned.count() == spark.read.parquet(again["warnings"]).count()
        assert all(len(r.missing_optional) > 0 for r in warned.collect())


def test_relanding_a_workbook_without_data_removes_its_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="landed-lines-")
    sheets = read_table(spark, small_dir, "workbook_sheets")
    cells = read_table(spark, small_dir, "sheet_cells")
    workbooks.run_load_items(spark, sheets, cells, out, datetime(2026, 1, 1))
    before = {r["workbook"]: r["count"] for r in workbooks.read_landed_lines(spark, out).groupBy("workbook").count().collect()}
    emptied = min(before)
    one = F.col("workbook") == emptied
    workbooks.run_load_items(spark, sheets.filter(one), cells.filter(one & (F.col("row_idx") == 0)), out, datetime(2026, 1, 2))
    after = {r["workbook"]: r["count"] for r in workbooks.read_landed_lines(spark, out).groupBy("workbook").count().collect()}
    assert after == {w: n for w, n in before.items() if w != emptied}


def test_diagnosis_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="diagnosis-")
    paths = workbooks.run_workbook_diagnosis(spark, small_dir, out, datetime(2026, 1, 1))
    assert paths["workbook_diagnosis"] and os.path.isdir(paths["workbook_diagnosis"])
    report = spark.read.parquet(paths["workbook_diagnosis"])
    assert report.count() == workbooks.workbook_diagnosis(spark, small_dir).count()


def test_workbook_digest_run_writes_its_partition(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wb-run-")
    run = read_table(spark, small_dir, "run_manifest").select("run_id").first()[0]
    workbooks.run_workbook_digest(spark, small_dir, out, run, "preview", datetime(2026, 1, 1))
    workbooks.run_workbook_digest(spark, small_dir, out, run, "preview", datetime(2026, 1, 1))
    box = spark.read.parquet(out + "/outbox")
    want = workbooks.workbook_digest_run(spark, small_dir, run_id=run).filter("email_found").count()
    assert box.count() == want


def test_line_state_merge_is_idempotent(spark, odd_dir):
    state = tempfile.mkdtemp(prefix="line-state-")
    all_lines = read_table(spark, odd_dir, "request_lines")
    early = all_lines.filter(F.col("loaded_at") < F.lit(datetime(2025, 1, 1)))
    lines.merge_line_state(spark, early, state)
    lines.merge_line_state(spark, all_lines, state)
    lines.merge_line_state(spark, all_lines, state)
    got = lines.read_line_state(spark, state)
    assert spark_rows(got) == spark_rows(lines.latest_line_state(spark, odd_dir))


def test_bootstrap_job_writes_both_mappings(spark, small_dir):
    from digestry.plans import digest, mapping

    out = tempfile.mkdtemp(prefix="bootstrap-")
    ts = datetime(2026, 2, 3, 4, 5, 6)
    stats = digest.run_mapping_bootstrap(spark, small_dir, out, ts)
    detailed = spark.read.parquet(f"{out}/reports/email_mapping_detailed_20260203_040506")
    assert detailed.count() == mapping.mapping_bootstrap(spark, small_dir).count()
    first = detailed.limit(1).first()
    assert stats["total"] == detailed.count() and stats["resolved"] + stats["failed"] == stats["total"]
    if stats["resolved"]:
        assert first.Status == "RESOLVED"
        simple = spark.read.parquet(f"{out}/reports/email_mapping_simple_20260203_040506")
        assert simple.columns == ["Eng", "Email"] and simple.count() == stats["resolved"]


def test_unmapped_outputs_and_upsert_round_trip(spark, small_dir):
    from digestry.plans import digest, resolution

    out = tempfile.mkdtemp(prefix="unmapped-")
    ts = datetime(2026, 2, 3, 4, 5, 6)
    paths = digest.write_unmapped_outputs(spark, small_dir, out, "preview", ts)
    unmapped = resolution.unmapped_users(spark, small_dir)
    if unmapped.count() == 0:
        assert paths["report"] is None and paths["template"] is None
        return
    template = spark.read.parquet(paths["template"])
    # Fill in made-up addresses for every unmapped user, then merge them.
    filled = template.withColumn("Email", F.concat(F.lit("filled."), F.col("Username"), F.lit("@example.com")))
    res = digest.run_mapping_upsert(spark, small_dir, out, filled, ts)
    merged = spark.read.parquet(res["mapping"])
    from digestry.operators import resolution as res_ops
    names = unmapped.select(F.col("username").alias("name"))
    after = res_ops.resolve_cascade(names, merged, read_table(spark, small_dir, "directory_entries"))
    assert after.filter("method IN ('exact', 'partial', 'passthrough')").count() == names.filter(
        F.col("name").rlike(r"\S")).count()


def test_demo_job_and_refresh(spark, small_dir):
    from digestry.plans import digest

    out = tempfile.mkdtemp(prefix="demo-")
    digest.run_demo(spark, small_dir, out, "D1", ["t1@example.com"], datetime(2026, 1, 1))
    box = spark.read.parquet(out + "/outbox")
    assert box.filter("mode = 'demo'").count() == 5
    first = digest.run_changed_refresh(spark, small_dir, out, "F1", datetime(2026, 1, 1))
    second = digest.run_changed_refresh(spark, small_dir, out, "F2", datetime(2026, 1, 2))
    assert first["since"] is None and second["since"] is not None
    assert spark.read.parquet(out + "/outbox").filter("run_id = 'F2'").count() == 0


def test_preview_command_reports_counts_and_missing_addresses(spark, small_dir, capsys):
    from digestry.__main__ import main
    from digestry.plans import digest, resolution

    assert main(["preview", "--tables", small_dir, "--limit", "1"]) == 0
    printed = capsys.readouterr().out.splitlines()
    counts = resolution.resolution_counts(spark, small_dir).first().asDict()
    assert json.loads(printed[-1]) == counts
    missing = digest.preview_run(spark, small_dir).filter("NOT email_found").collect()
    named = [line.removeprefix("no address: ") for line in printed if line.startswith("no address: ")]
    assert named == sorted(r.requester for r in missing) and len(named) == counts["unresolved"]
