"""Streaming jobs: final results equal the batch queries, across restarts and
however the arrival is split into files."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from digestry.operators import dispatch as dispatch_ops
from digestry.operators import items as item_ops
from digestry.sinks.merged import merge_batch, read_merged
from digestry.sources.tables import SCHEMAS, read_table
from digestry.streaming import jobs

from .compare import spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_requester_counts_stream_matches_batch(spark, small_dir):
    batch = item_ops.requester_counts(item_ops.digest_items(read_table(spark, small_dir, "request_lines")))
    _same(jobs.requester_counts_stream(spark, small_dir), batch)


def test_dispatch_log_stream_matches_batch(spark, odd_dir):
    batch = dispatch_ops.dispatch_summary(read_table(spark, odd_dir, "dispatch_log"))
    _same(jobs.dispatch_log_stream(spark, odd_dir), batch)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_requester_counts_survive_restart(spark, odd_dir):
    lines = read_table(spark, odd_dir, "request_lines")
    # Three arrival files in load order; the test table is small, a global window is fine here.
    ordered = lines.withColumn("_q", F.ntile(3).over(Window.orderBy("loaded_at", "workbook", "row_idx")))
    work = tempfile.mkdtemp(prefix="stream-src-")
    source = os.path.join(work, "lines")
    state = os.path.join(work, "state")
    _land(ordered.filter("_q = 1").drop("_q"), source, "part1")
    q = jobs.start_requester_counts(spark, source + "/*", state)
    q.awaitTermination()
    _land(ordered.filter("_q = 2").drop("_q"), source, "part2")
    _land(ordered.filter("_q = 3").drop("_q"), source, "part3")
    jobs.start_requester_counts(spark, source + "/*", state, max_files_per_trigger=1).awaitTermination()
    # A rerun with nothing new leaves the published result unchanged.
    jobs.start_requester_counts(spark, source + "/*", state).awaitTermination()
    _same(jobs.read_requester_counts(spark, state),
          item_ops.requester_counts(item_ops.digest_items(lines)))


def test_late_first_record_counts_once(spark):
    # Made-up deliveries: the last file holds a record three days behind and a copy of the first.
    def record(log_id, day):
        at = datetime(2026, 1, day)
        return (log_id, "R", "live", f"Q{log_id}", "a@example.com", 1, "sent", None, at, at)

    work = tempfile.mkdtemp(prefix="stream-late-")
    for i, rows in enumerate(([record(1, 5)], [record(2, 6)], [record(3, 2), record(1, 5)])):
        spark.createDataFrame(rows, SCHEMAS["dispatch_log"]).coalesce(1).write.parquet(f"{work}/log/part{i}")
        jobs.start_dispatch_counts(spark, f"{work}/log/*", f"{work}/state").awaitTermination()
    (row,) = jobs.read_dispatch_counts(spark, f"{work}/state").collect()
    assert (row.total, row.sent, row.requesters) == (3, 3, 3)


def test_known_ids_are_left_out(spark):
    ids = [None, None, -32769, -1, 0, 1, 2, 32768, 32769, 10**12, 10**12]
    old = spark.createDataFrame([(i,) for i in ids], "log_id long")
    new = spark.createDataFrame([(i,) for i in [*ids, -2, 3, 8, 9, 32767, 10**12 + 1, 3]], "log_id long")
    fresh = jobs.unseen_records(new, jobs.id_bitmaps(old)).collect()
    assert sorted(r.log_id for r in fresh) == [-2, 3, 8, 9, 32767, 10**12 + 1]
    nothing = jobs.id_bitmaps(old.limit(0))
    assert jobs.unseen_records(new, nothing).count() == new.distinct().count()


def test_merge_rewrites_touched_buckets_and_counts_a_batch_once(spark):
    folder = tempfile.mkdtemp(prefix="merged-")
    bucket = F.col("k") % 4

    def merge(rows, batch, combine=lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))):
        merge_batch(spark.createDataFrame(rows, "k long, n long"), folder, batch, bucket, combine)

    def broken(df):
        return df.select("k", F.raise_error(F.lit("lost")).cast("long").alias("n"))

    assert read_merged(spark, folder, "k long, n long").count() == 0
    merge([(k, 1) for k in range(8)], 0)
    with pytest.raises(Exception, match="lost"):
        merge([(5, 10)], 1, broken)
    merge([(5, 10)], 1)
    merge([(5, 10)], 1)
    merge([], 2)
    got = {r.k: r.n for r in read_merged(spark, folder, "k long, n long").collect()}
    assert got == {k: 11 if k == 5 else 1 for k in range(8)}
    marks = spark.read.parquet(f"{folder}/marks")
    assert [r.bucket for r in marks.filter("batch = 1").collect()] == [1]
