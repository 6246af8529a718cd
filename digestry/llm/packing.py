"""Packing documents into fixed-length training sequences: concatenate and cut.

All documents form one long stream of ids, cut every ``length`` ids, so only
the last sequence can need padding. The stream is never built: a first pass
encodes the texts and leaves each document's position inside its partition, a
prefix sum over the partitions' totals turns it into a global position, and a
second pass cuts each document where windows begin.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .wordcodes import chunks
from .wordpieces import word_encoder

ENCODED = "doc_id long, part int, before long, doc_tokens long, ids binary"


def encode_partitions(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of each whole text and end_id, with the ids ``before`` it in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), struct.pack("<I", end_id)
        part, total = TaskContext.get().partitionId(), 0
        for rows in chunks(batches, "text"):
            ids = [i + end for i in encoder.encode_all(rows["text"].to_pylist())]
            sizes = [len(i) // 4 for i in ids]
            before = []
            for n in sizes:
                before.append(total)
                total += n
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].cast(pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into sequences of ``length`` ids, one row per piece.

    Returns doc_id, ``start`` (the document's ids before the piece), ``length``,
    ``ids`` (packed little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (position in the sequence), and the boundary marks
    ``begins`` and ``ends``: whether the document begins or ends in this piece.

    A null text is empty and still yields its end_id. Repeated rows are packed
    each time, null doc_ids are kept, other columns are ignored, and an empty
    table gives no pieces.
    """
    encoded = stored(encode_partitions(docs, tokenizer_path, end_id), "packing-ids")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two integers per partition of the first pass, so every task can hold them.
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    first, last = F.col("at"), F.col("at") + F.col("doc_tokens") - 1

    def piece(sequence):
        start = F.greatest(sequence * length - first, F.lit(0))
        end = F.least((sequence + 1) * length - first, F.col("doc_tokens"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (first + start - sequence * length).alias("offset"),
            (start == 0).alias("begins"), (end == F.col("doc_tokens")).alias("ends"))

    windows = F.sequence(F.floor(first / length), F.floor(last / length))
    placed = encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
    return (placed.select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("p"))
            .select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset",
                    "p.begins", "p.ends"))
