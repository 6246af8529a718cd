"""From raw documents to packed training sequences, in four stages.

Toxic documents go, then documents of low quality, then all but one of each group
of near duplicates; the rest is packed. Every stage works on all that the one
before it kept and is written as Parquet before the next one reads it.

Rows are judged and dropped one by one, by a key of their own: a doc_id may be null,
repeated, or shared by different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from digestry.llm import queries, simhash
from digestry.llm.storage import stored

ROW_KEY = "pipeline_row"
# Up to this many keys of dropped rows, eight bytes each, are sent to every task.
# More of them are joined by shuffling, and the documents' texts with them.
BROADCAST_KEYS = 4_000_000


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ROW_KEY per row, which rows from an earlier stage have already.

    New keys are stored with their rows, as they could differ if they were made again.
    """
    if ROW_KEY in docs.columns:
        return docs
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "pipeline-rows")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ROW_KEY is among those ``dropped``."""
    keys = dropped.select(ROW_KEY)
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return docs.join(F.broadcast(keys) if small else keys, ROW_KEY, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold.

    Each row is judged by its own text, also if its doc_id is null or repeated.
    """
    docs = keyed(docs)
    toxic = queries.toxicity_scores(spark, sf_dir, docs, keep=[ROW_KEY]).filter("predicted = 1")
    return without(docs, toxic)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold.

    Each row is judged by its own text, also if its doc_id is null or repeated.
    """
    docs = keyed(docs)
    poor = queries.quality_scores(spark, sf_dir, docs, keep=[ROW_KEY]).filter("predicted = 0")
    return without(docs, poor)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Repeated rows are duplicates like any other. A row without a doc_id is kept only
    if its whole group has none.
    """
    docs = keyed(docs)
    rows = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")
    groups = stored(simhash.simhash_groups(rows, shingle_words=3, radius=2)
                    .select(F.col("doc_id").alias(ROW_KEY), F.col("component_id").alias("group")), "document-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    first = (groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("group").agg(F.min(order).alias("first"))
             .select(f"first.{ROW_KEY}"))
    return without(docs, stored(groups.join(first, ROW_KEY, "left_anti"), "duplicate-rows"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents in sequences of 2048 ids."""
    return queries.packed_sequences(spark, sf_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
