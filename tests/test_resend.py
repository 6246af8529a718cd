"""Sending again: which requesters are due, and that a repeated resend writes nothing new."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest

from digestry.operators.dispatch import last_attempts
from digestry.plans import resend

from .compare import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_due_messages_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(resend.resend_run(spark, base), base, resend.RESEND_RUN_SQL)


def test_last_attempts(spark):
    at = lambda hours: datetime(2026, 1, 1) + timedelta(hours=hours)
    outbox = spark.createDataFrame(
        [("r1", "live", "A", at(0)), ("r2", "live", "A", at(9)), ("r1", "live", "B", at(0)), ("r9", "demo", "B", at(99)),
         ("r1", "live", "C", at(5)), ("r2", "live", "C", at(5))],
        "run_id string, mode string, requester string, written_at timestamp_ntz")
    log = spark.createDataFrame(
        [(1, "r1", "live", "A", "sent", at(1)), (2, "r1", "live", "B", "sent", at(2)), (3, "r1", "live", "B", "bounced", at(2)),
         (3, "r1", "live", "B", "bounced", at(2)), (4, "r0", "live", "D", "failed", at(1)), (5, "r3", "live", "D", "sent", at(2))],
        "log_id long, run_id string, mode string, requester string, outcome string, logged_at timestamp_ntz")
    assert sorted(map(tuple, last_attempts(outbox, log).collect())) == [
        ("A", "r2", "none"), ("B", "r1", "bounced"), ("C", "r2", "none"), ("D", "r3", "sent")]


def test_a_second_resend_writes_nothing_new(spark, small_dir):
    out = tempfile.mkdtemp(prefix="resend-")
    with pytest.raises(PermissionError):
        resend.run_resend(spark, small_dir, out, "S1", "Desk", confirm=None)
    due = {r.requester for r in resend.resend_run(spark, small_dir).filter("email_found").collect()}
    runs = [resend.run_resend(spark, small_dir, out, run, "Desk", "SEND LIVE", datetime(2026, 1, 1)) for run in ("S1", "S2", "S1")]
    assert [r["messages"] for r in runs] == [len(due), 0, len(due)] and due
    sent = spark.read.parquet(f"{out}/outbox").select("run_id", "requester").collect()
    assert sorted(map(tuple, sent)) == sorted(("S1", name) for name in due)
