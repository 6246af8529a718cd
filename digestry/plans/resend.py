"""Sending again: fresh digests for requesters whose newest live message never arrived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LIVE_CONFIRMATION
from ..operators import items as item_ops
from ..operators import resolution as res
from ..operators.dispatch import SENT, last_attempts
from ..operators.render import digest_subject
from ..session import reliable_checkpoint
from ..sinks.outbox import write_report
from ..sinks.versions import read_written
from ..sources.tables import Tables
from .digest import live_extras, write_messages
from .mapping import current_mapping
from .resolution import item_names, stored_indexes
from .sql import CASCADE, ITEMS

# Which attempt a resent message answers.
LEDGER = "requester string, answered_run_id string, run_id string"


def undelivered(t: Tables) -> DataFrame:
    """Requesters whose latest live attempt was not delivered."""
    return last_attempts(t.outbox, t.dispatch_log).filter(F.col("last_outcome") != SENT)


def resend_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a resend would write now: each undelivered requester's present items and address.

    Only their own lines are counted, and nothing is rendered.
    """
    t = Tables(spark, base_dir)
    due = undelivered(t)
    counts = item_ops.requester_counts(item_ops.digest_items(t.request_lines).join(due, "requester", "left_semi"))
    names = reliable_checkpoint(counts)
    resolved = res.resolve_cascade(item_names(names), current_mapping(spark, base_dir), t.directory_entries)
    addresses = resolved.select(F.col("name").alias("requester"), F.col("email").alias("to_address"))
    return due.join(names, "requester").join(addresses, "requester", "left").select(
        "requester", "last_run_id", "last_outcome", "to_address", F.col("to_address").isNotNull().alias("email_found"),
        F.col("total").alias("item_count"), "on_order", "received", digest_subject(F.col("total")).alias("subject"))


RESEND_RUN_SQL = f"""
WITH r AS (SELECT requester, run_id, written_at AS seen, NULL AS logged_at, NULL AS log_id, NULL AS outcome
           FROM outbox WHERE mode = 'live'
           UNION ALL SELECT requester, run_id, logged_at, logged_at, log_id, outcome FROM dispatch_log WHERE mode = 'live'),
a AS (SELECT requester, run_id, max(seen) AS seen,
             coalesce(arg_max(outcome, (logged_at, log_id)) FILTER (WHERE log_id IS NOT NULL), 'none') AS outcome
      FROM r GROUP BY 1, 2),
l AS (SELECT DISTINCT ON (requester) requester, run_id AS last_run_id, outcome AS last_outcome
      FROM a ORDER BY requester, seen DESC, run_id COLLATE "binary" DESC),
i AS (SELECT requester, count(*) AS n, count(*) FILTER (WHERE status = 'On order') AS on_order,
             count(*) FILTER (WHERE status = 'Received') AS received FROM ({ITEMS}) GROUP BY 1),
c AS ({CASCADE})
SELECT l.requester, last_run_id, last_outcome, c.email AS to_address, c.email IS NOT NULL AS email_found,
       n AS item_count, on_order, received, 'ERF Status Update - ' || n || ' Items' AS subject
FROM l JOIN i ON i.requester = l.requester JOIN c ON c.name = l.requester WHERE last_outcome <> 'sent'
"""


def run_resend(spark: SparkSession, base_dir: str, out_dir: str, run_id: str, sender_name: str, confirm: str | None,
               run_ts: datetime | None = None) -> dict:
    """Write fresh live messages for all undelivered requesters to the outbox, as run ``run_id``.

    Refuses without the typed confirmation. A ledger records which attempt each message
    answers, so another resend leaves that requester alone until the message's own outcome is
    known; running the same ``run_id`` again replaces its messages. Requesters without an address are
    listed in a report.
    """
    if confirm != LIVE_CONFIRMATION:
        raise PermissionError(f"sending again needs confirm={LIVE_CONFIRMATION!r}")
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    t, ledger_path = Tables(spark, base_dir), f"{out_dir.rstrip('/')}/resends"
    ledger = read_written(spark, ledger_path, LEDGER).filter(F.col("run_id") != run_id)
    answered = ledger.select("requester", F.col("answered_run_id").alias("last_run_id"))
    waiting = ledger.select("requester", F.col("run_id").alias("last_run_id"), F.lit("none").alias("last_outcome"))
    due = reliable_checkpoint(undelivered(t).join(answered, ["requester", "last_run_id"], "left_anti")
                              .join(waiting, ["requester", "last_run_id", "last_outcome"], "left_anti"))
    items = item_ops.digest_items(t.request_lines).join(due, "requester", "left_semi")
    mapping = reliable_checkpoint(current_mapping(spark, base_dir, out_dir))
    indexes = stored_indexes(mapping, t.directory_entries, out_dir)
    resolved = reliable_checkpoint(res.resolve_cascade(item_names(items), mapping, t.directory_entries, indexes))
    extras = live_extras(t.message_options, t.file_listing, mapping, t.directory_entries, indexes)
    write_messages(items, resolved, out_dir, run_id, "live", run_ts, extras=extras, sender_name=sender_name)
    written = due.join(resolved.filter("email is not null").select(F.col("name").alias("requester")), "requester", "left_semi")
    written.select("requester", F.col("last_run_id").alias("answered_run_id"), F.lit(run_id).alias("run_id")).write.mode(
        "append").parquet(ledger_path)
    no_address = resolved.filter("email is null").select(F.col("name").alias("requester"))
    return {"run_id": run_id, "mode": "live", "messages": written.count(),
            "no_address": write_report(no_address, out_dir, "no_address", run_ts, "live")}
