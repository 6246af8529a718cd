"""Queries over the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dispatch as ops
from ..sources.tables import Tables


def dispatch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and mode: delivered, failed and bounced records, each counted once."""
    return ops.dispatch_summary(Tables(spark, base_dir).dispatch_log)


_RECORDS = "SELECT DISTINCT ON (log_id) * FROM dispatch_log"

DISPATCH_SUMMARY_SQL = f"""
SELECT run_id, mode, count(*) FILTER (WHERE outcome = 'sent') AS sent,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'bounced') AS bounced,
       count(*) AS total, count(DISTINCT requester) AS requesters
FROM ({_RECORDS}) GROUP BY run_id, mode
"""


def failed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, requesters whose latest delivery record failed or bounced."""
    return ops.failed_deliveries(Tables(spark, base_dir).dispatch_log)


FAILED_DELIVERIES_SQL = f"""
SELECT run_id, requester, arg_max_null(outcome, (logged_at, log_id)) AS last_outcome,
       arg_max_null(error, (logged_at, log_id)) AS last_error, count(*) AS attempts,
       max(logged_at) AS last_logged_at
FROM ({_RECORDS}) GROUP BY run_id, requester
HAVING arg_max_null(outcome, (logged_at, log_id)) IN ('failed', 'bounced')
"""
