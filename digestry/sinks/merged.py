"""Tables that streams keep up by merging batches into them.

Rows lie in buckets. A batch rewrites only the buckets it touches, each in a new folder,
and then marks these folders as the buckets' newest. A batch that broke off has no mark
and is merged again in full; one that comes twice is recognised by its mark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "batch long, bucket long, path string"


def _marks(spark: SparkSession, folder: str) -> DataFrame | None:
    """The marks of all batches so far, or None before the first."""
    try:
        return spark.read.schema(MARK).parquet(f"{folder}/marks")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _newest_rows(marks: DataFrame | None, schema) -> DataFrame | None:
    """The rows of the newest folder of each bucket in ``marks``; None if there is none."""
    newest = marks.groupBy("bucket").agg(F.max_by("path", "batch").alias("path")).collect() if marks else []
    return marks.sparkSession.read.schema(schema).parquet(*(row["path"] for row in newest)) if newest else None


def buckets_of(changes: DataFrame, bucket: Column) -> list[int]:
    """The buckets that ``changes`` touch."""
    return [row[0] for row in changes.select(bucket).distinct().collect()]


def rows_before(spark: SparkSession, folder: str, batch: int, buckets: list[int], schema) -> DataFrame | None:
    """The rows that ``buckets`` held before ``batch``; None if nothing was written to them."""
    marks = _marks(spark, folder)
    return _newest_rows(marks and marks.filter((F.col("batch") < batch) & F.col("bucket").isin(buckets)), schema)


def merge_batch(changes: DataFrame, folder: str, batch: int, bucket: Column,
                combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``changes`` into the table in ``folder`` as batch number ``batch``.

    ``bucket`` gives a row's bucket, a number that is never null and the same for all rows that belong
    together. ``combine`` makes one row of each set of these and keeps the columns. Batches
    come in ascending order; one that is merged already changes nothing. Folders that no mark
    names as newest any more can be deleted once no reader uses them.
    """
    spark = changes.sparkSession
    marks = _marks(spark, folder)
    if marks and not marks.filter(F.col("batch") == batch).isEmpty():
        return
    changes = changes.persist()
    touched = buckets_of(changes, bucket)
    before = rows_before(spark, folder, batch, touched, changes.schema)
    merged = combine(changes.unionByName(before) if before else changes)
    path = f"{folder}/parts/{uuid.uuid4().hex}"
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = [(batch, b, f"{path}/bucket={b}") for b in touched]
    spark.createDataFrame(written, MARK).coalesce(1).write.mode("append").parquet(f"{folder}/marks")
    changes.unpersist()


def read_merged(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The table in ``folder`` after its last merged batch; empty before the first."""
    rows = _newest_rows(_marks(spark, folder), schema)
    return rows if rows else spark.createDataFrame([], schema)
