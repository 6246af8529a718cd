"""Structured Streaming jobs that keep per-requester and per-run counts current.

Both jobs read their table as a file stream, count each micro-batch by itself and merge
the counts into a table, of which only the touched buckets are rewritten. A batch that is
delivered again after a restart is recognised and counts once. Nothing expires, so
lines arriving long after they changed still count.
The delivery log is de-duplicated on ``log_id`` over its whole history. Ids seen so far
are kept as bitmaps, one bit each, so a record counts once however late it or its copy arrives.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import TARGET_STATUSES
from ..operators import dispatch as dispatch_ops
from ..operators import items as item_ops
from ..session import checkpoint_root
from ..sinks.merged import buckets_of, merge_batch, read_merged, rows_before
from ..sources.tables import SCHEMAS

REQUESTER_COUNTS = "requester string, on_order bigint, received bigint, total bigint"
DELIVERY_COUNTS = "run_id string, mode string, requester string, sent bigint, failed bigint, bounced bigint, total bigint"
SEEN_IDS = "block bigint, bits binary"
# Buckets of the count tables. One holds the counts of all requesters that hash to it.
COUNT_BUCKETS = 16
# Bitmaps in one bucket of the seen ids: 4 MB before compression, for 33 million ids in a row.
BUCKET_BLOCKS = 1024


def table_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the parquet files of ``table`` at ``source``.

    ``source`` is a folder (or glob) that new files of the table land in.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_glob(base_dir: str, table: str) -> str:
    """Glob matching the table's parquet file or folder under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


# Layout version of the stream state; a change to an aggregation bumps it so
# a new layout never resumes from an incompatible checkpoint.
STATE_VERSION = 3


def job_state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where a long-running job over ``source`` keeps its state between runs."""
    tag = hashlib.sha1(f"{source}|v{STATE_VERSION}".encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{job}/{tag}"


def _fresh_state_dir(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{job}/{uuid.uuid4().hex}"


def _count_bucket(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(COUNT_BUCKETS))


def _summed(*key: str):
    """Adds up all columns outside ``key``."""
    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(*(F.sum(c).alias(c) for c in counts.columns if c not in key))
    return combine


def _start(stream: DataFrame, state_dir: str, merge, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_requester_counts(spark: SparkSession, source: str, state_dir: str,
                           targets=TARGET_STATUSES, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Start the per-requester counts stream; ``read_requester_counts`` gives its result."""
    lines = table_stream(spark, source, "request_lines", max_files_per_trigger)

    def merge(items: DataFrame, batch: int) -> None:
        merge_batch(item_ops.requester_counts(items), f"{state_dir}/counts", batch, _count_bucket("requester"), _summed("requester"))

    return _start(item_ops.digest_items(lines, targets), state_dir, merge, available_now)


def read_requester_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """On-order, received and total items per requester as of the last batch; empty before the first."""
    return read_merged(spark, f"{state_dir}/counts", REQUESTER_COUNTS)


def id_bitmaps(records: DataFrame) -> DataFrame:
    """The ids in ``log_id`` as bitmaps of 32,768 neighbouring ids; null is an id of its own."""
    return (records.groupBy(F.bitmap_bucket_number("log_id").alias("block"))
            .agg(F.bitmap_construct_agg(F.coalesce(F.bitmap_bit_position("log_id"), F.lit(0))).alias("bits")))


def unseen_records(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One record per ``log_id`` that the bitmaps ``seen`` don't hold."""
    position = F.coalesce(F.bitmap_bit_position("log_id"), F.lit(0)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, position % 8), F.lit(0)) == 1
    unique = dispatch_ops.unique_records(records)
    if seen is None:
        return unique
    return (unique.join(seen, F.bitmap_bucket_number("log_id").eqNullSafe(F.col("block")), "left")
            .filter(~known).select(*records.columns))


def start_dispatch_counts(spark: SparkSession, source: str, state_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the per-run delivery counts stream; ``read_dispatch_counts`` gives its result.

    Counts are kept per (run_id, mode, requester), so the number of distinct requesters
    per run is exact. A batch is counted before its ids are marked as seen, and both steps look
    only at what earlier batches left, so a batch that broke off between them is finished right.
    """
    log = table_stream(spark, source, "dispatch_log", max_files_per_trigger).select(
        "log_id", "run_id", "mode", "requester", "outcome")
    key = ("run_id", "mode", "requester")
    outcome = F.col("outcome")
    id_bucket = F.coalesce(F.floor(F.col("block") / BUCKET_BLOCKS), F.lit(0))

    def merge(records: DataFrame, batch: int) -> None:
        ids = id_bitmaps(records)
        seen = rows_before(spark, f"{state_dir}/ids", batch, buckets_of(ids, id_bucket), SEEN_IDS)
        counts = unseen_records(records, seen).groupBy(*key).agg(
            F.count_if(outcome == dispatch_ops.SENT).alias("sent"), F.count_if(outcome == dispatch_ops.FAILED).alias("failed"),
            F.count_if(outcome == dispatch_ops.BOUNCED).alias("bounced"), F.count(F.lit(1)).alias("total"))
        merge_batch(counts, f"{state_dir}/counts", batch, _count_bucket(*key), _summed(*key))
        merge_batch(ids, f"{state_dir}/ids", batch, id_bucket,
                    lambda maps: maps.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits")))

    return _start(log, state_dir, merge, available_now)


def read_dispatch_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Outcomes, records and distinct requesters per run and mode as of the last batch; empty before the first."""
    return (read_merged(spark, f"{state_dir}/counts", DELIVERY_COUNTS).groupBy("run_id", "mode")
            .agg(*(F.sum(c).alias(c) for c in ("sent", "failed", "bounced", "total")), F.count("requester").alias("requesters")))


def requester_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-requester on-order, received and total counts kept by a stream over request_lines.

    Reads the table as it is now from the start and returns the result;
    jobs that resume pass ``job_state_dir`` to ``start_requester_counts``.
    """
    source = table_glob(base_dir, "request_lines")
    state = _fresh_state_dir(spark, "requester_counts")
    start_requester_counts(spark, source, state).awaitTermination()
    return read_requester_counts(spark, state)


def dispatch_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run delivery counts kept by a de-duplicating stream over dispatch_log."""
    source = table_glob(base_dir, "dispatch_log")
    state = _fresh_state_dir(spark, "dispatch_counts")
    start_dispatch_counts(spark, source, state).awaitTermination()
    return read_dispatch_counts(spark, state)
