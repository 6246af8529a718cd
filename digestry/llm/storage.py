"""Intermediate tables in the cluster's shared folder.

A result that several later jobs read is written once as Parquet under
``spark.checkpoint.dir``. Reading it back cuts the lineage, so a lost executor
costs a re-read and not a recomputation, and every reader sees the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder; nothing else writes there."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written once as Parquet, under ``path`` or a fresh path, and read back."""
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)
