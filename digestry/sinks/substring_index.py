"""A stored index from substring to the first text that holds it.

Texts are dealt to segments by a hash. A refresh compares each segment's mark, a hash over its
texts in their order, with the stored one and cuts only the texts of segments that differ. An
unchanged collection is read once and nothing of it is cut or written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.substrings import INDEXED_CHARS, index_rows
from .versions import newest_version, write_version

SEGMENTS = 32
ROWS = "sub string, text string, n long"


def _marks(dealt: DataFrame) -> dict[int, int]:
    """The mark of each segment that has texts."""
    before = F.lag("text").over(Window.partitionBy("segment").orderBy("entry", "text"))
    pair = F.xxhash64("text", before, F.lit(INDEXED_CHARS))
    marks = dealt.select("segment", pair.alias("pair")).groupBy("segment").agg(F.bit_xor("pair"))
    return {segment: mark for segment, mark in marks.collect()}


def refreshed_index(texts: DataFrame, folder: str) -> DataFrame:
    """The index of ``texts`` (unique text, entry to order them by), kept in ``folder`` and brought up to date.

    Null and empty texts hold nothing. A refresh that breaks off leaves the stored index as it was.
    Folders under ``parts/`` that the newest version of ``segments`` doesn't name can be
    deleted once no reader uses them.
    """
    spark = texts.sparkSession
    dealt = texts.filter("text != ''").withColumn("segment", F.pmod(F.xxhash64("text"), F.lit(SEGMENTS)).cast("int"))
    marks = _marks(dealt)
    stored = newest_version(spark, f"{folder}/segments")
    kept = {} if stored is None else {row["segment"]: row for row in stored.collect()}
    paths = {s: kept[s]["path"] for s in marks if s in kept and kept[s]["mark"] == marks[s]}
    stale = [s for s in marks if s not in paths]
    if stale:
        part = f"{folder}/parts/{uuid.uuid4().hex}"
        (index_rows(dealt.filter(F.col("segment").isin(stale))).repartition("segment")
         .write.partitionBy("segment").parquet(part))
        paths |= {s: f"{part}/segment={s}" for s in stale}
    if stale or kept.keys() - marks.keys():
        rows = [(s, marks[s], path) for s, path in paths.items()]
        write_version(spark.createDataFrame(rows, "segment int, mark long, path string").coalesce(1), f"{folder}/segments")
    if not paths:
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).parquet(*paths.values())
