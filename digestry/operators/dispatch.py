"""Delivery-log operators: per-run outcome counts and re-send candidates.

The log is an append-only stream in which a record can arrive twice with the
same ``log_id``; every operator counts a record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "sent"
FAILED = "failed"
BOUNCED = "bounced"


def unique_records(log: DataFrame) -> DataFrame:
    """One row per log_id (copies of a record are identical)."""
    return log.dropDuplicates(["log_id"])


def summarize_outcomes(records: DataFrame) -> DataFrame:
    """Per (run_id, mode): sent, failed, bounced, total records and distinct requesters."""
    o = F.col("outcome")
    return records.groupBy("run_id", "mode").agg(
        F.count_if(o == SENT).alias("sent"), F.count_if(o == FAILED).alias("failed"),
        F.count_if(o == BOUNCED).alias("bounced"), F.count(F.lit(1)).alias("total"),
        F.count_distinct("requester").alias("requesters"))


def dispatch_summary(log: DataFrame) -> DataFrame:
    return summarize_outcomes(unique_records(log))


def failed_deliveries(log: DataFrame) -> DataFrame:
    """Per (run_id, requester) whose latest record failed or bounced."""
    latest = F.max_by(F.struct("outcome", "error", "logged_at"), F.struct("logged_at", "log_id"))
    return (unique_records(log).groupBy("run_id", "requester")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"))
            .filter(F.col("_l.outcome").isin(FAILED, BOUNCED))
            .select("run_id", "requester", F.col("_l.outcome").alias("last_outcome"),
                    F.col("_l.error").alias("last_error"), "attempts",
                    F.col("_l.logged_at").alias("last_logged_at")))


def last_attempts(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Per requester, the latest live run that wrote to them: (requester, last_run_id, last_outcome).

    A run is known from its message in ``outbox`` or from its records in ``log``. Its outcome is
    that of its latest record, or ``none`` without one. Requesters are told apart by exact text.
    """
    live = F.col("mode") == "live"
    record = F.struct("logged_at", "log_id", "outcome")
    rows = (outbox.filter(live).select("requester", "run_id", F.col("written_at").alias("at"))
            .unionByName(log.filter(live).select("requester", "run_id", F.col("logged_at").alias("at"), record.alias("record")),
                         allowMissingColumns=True))
    attempts = rows.groupBy("requester", "run_id").agg(F.max("at").alias("at"), F.max("record").alias("record"))
    outcome = F.coalesce(F.col("record.outcome"), F.lit("none")).alias("outcome")
    return (attempts.groupBy("requester").agg(F.max_by(F.struct("run_id", outcome), F.struct("at", "run_id")).alias("last"))
            .select("requester", F.col("last.run_id").alias("last_run_id"), F.col("last.outcome").alias("last_outcome")))
