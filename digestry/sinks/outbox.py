"""Sinks: the outbox of deliverable messages and the timestamped run reports.

The outbox is partitioned by (run_id, mode). Writing a run replaces exactly its
own partition, even when the run has no messages. Reports go under names carrying the mode and
the run time.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fmt import name_stamp

OUTBOX_COLUMNS = ("requester", "to_address", "cc", "attachments", "sender_name", "subject", "part_no", "body_part")


def outbox_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/outbox"


def write_outbox(records: DataFrame, out_dir: str, run_id: str, mode: str) -> None:
    """Make ``records`` the messages of (run_id, mode), replacing all earlier ones.

    Long messages come in parts: rows that differ in ``part_no`` and ``body_part`` alone, whose
    bodies are to be joined in order. Records with a ``body`` are messages of one part.
    """
    if "body" in records.columns:
        records = records.withColumn("part_no", F.lit(1).cast("long")).withColumnRenamed("body", "body_part")
    partition = f"run_id={quote(run_id, safe=' ')}/mode={quote(mode, safe=' ')}"
    records.drop("run_id", "mode").write.mode("overwrite").parquet(f"{outbox_path(out_dir)}/{partition}")


def report_path(out_dir: str, name: str, mode: str | None, run_ts: datetime) -> str:
    label = f"{name}_{mode}_{name_stamp(run_ts)}" if mode else f"{name}_{name_stamp(run_ts)}"
    return f"{out_dir.rstrip('/')}/reports/{label}"


def write_report(report: DataFrame, out_dir: str, name: str, run_ts: datetime,
                 mode: str | None = None) -> str | None:
    """Write a report table unless it is empty; returns its path, or None."""
    if report.isEmpty():
        return None
    path = report_path(out_dir, name, mode, run_ts)
    report.write.mode("overwrite").parquet(path)
    return path
