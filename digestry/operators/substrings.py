"""Finding the first text of a collection that holds a given string.

A nested-loop join would compare every string with every text. Here the texts are cut into
their substrings and joined on equality: either as they are needed, restricted to
the lengths asked for, or by a stored index, which ``sinks.substring_index`` keeps up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An index holds substrings up to this length, so it grows with the texts' length and not its square.
INDEXED_CHARS = 32
# Up to this many strings, none longer than INDEXED_CHARS, are sent to an index; more are joined by shuffling.
SENT_STRINGS = 200_000


def substrings_of_lengths(df: DataFrame, text: str, lengths: DataFrame, out: str = "sub") -> DataFrame:
    """Every distinct substring of each ``text`` whose length occurs in ``lengths`` (column ``len``).

    ``lengths`` holds distinct string lengths, so its size is bounded by the
    longest string on the other side; it is broadcast.
    """
    n = F.length(F.col(text))
    joined = df.join(F.broadcast(lengths), F.col("len") <= n)
    starts = F.sequence(F.lit(1), n - F.col("len") + F.lit(1))
    cut = F.transform(starts, lambda start: F.substring(F.col(text), start, F.col("len")))
    return joined.withColumn(out, F.explode(F.array_distinct(cut))).drop("len")


def distinct_lengths(df: DataFrame, text: str) -> DataFrame:
    return df.select(F.length(F.col(text)).alias("len")).filter(F.col("len") > 0).distinct()


def first_per_substring(texts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per substring ``sub`` of ``texts`` (text, entry): the least ``entry`` that holds it, and how many do, ``n``."""
    return (substrings_of_lengths(texts, "text", lengths, "sub")
            .groupBy("sub").agg(F.min("entry").alias("entry"), F.count(F.lit(1)).alias("n")))


def index_rows(texts: DataFrame) -> DataFrame:
    """What an index keeps of ``texts`` (segment, text, entry): the first ``text`` per segment and substring, and ``n``.

    Only the text is kept, not its entry, so a changed address leaves the index as it is.
    """
    lengths = texts.sparkSession.range(1, INDEXED_CHARS + 1).select(F.col("id").cast("int").alias("len"))
    return (substrings_of_lengths(texts, "text", lengths, "sub")
            .groupBy("segment", "sub").agg(F.min_by("text", "entry").alias("text"), F.count(F.lit(1)).alias("n")))


def narrowed(index: DataFrame, strings: DataFrame) -> DataFrame:
    """The rows of ``index`` for the distinct ``strings`` (sub)."""
    short = strings.filter(F.length("sub") <= INDEXED_CHARS)
    few = short.limit(SENT_STRINGS + 1).count() <= SENT_STRINGS
    return index.join(F.broadcast(short) if few else short, "sub", "left_semi")


def first_holders(wanted: DataFrame, texts: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """For each distinct ``sub`` of ``wanted`` that a text holds: the least ``entry`` of these texts, and their number ``n``.

    ``texts`` has unique ``text`` and its ``entry``. With an ``index`` of just these texts, they are
    cut only for strings longer than it keeps.
    """
    if index is None:
        return wanted.join(first_per_substring(texts, distinct_lengths(wanted, "sub")), "sub")
    long = wanted.filter(F.length("sub") > INDEXED_CHARS)
    cut = first_per_substring(texts, distinct_lengths(long, "sub"))
    kept = index.join(texts, "text").select("sub", "entry", "n")
    return (wanted.join(kept.unionByName(cut), "sub")
            .groupBy("sub").agg(F.min("entry").alias("entry"), F.sum("n").alias("n")))
