"""Benchmark passages in training texts, found by winnowed fingerprints.

Every run of ``window`` consecutive words keeps the smallest code of the
``gram``-word sequences in it. Equal runs keep equal codes, so a passage of at
least ``window`` words that a text shares with a benchmark item always shows up as
a shared fingerprint. Fingerprints of both sides are joined, hits are extended to
the runs that kept them, and the words of these runs are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .wordcodes import BitFilter, chunks, numbered, sequence_codes

# Words are letters and digits of ASCII and everything beyond it, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PASSAGES = pa.list_(pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("words", pa.binary())]))


def fingerprints(texts: DataFrame, window: int, gram: int, short: list[int] | None = None,
                 wanted: BitFilter | None = None) -> DataFrame:
    """``texts`` (id, text) with their number of words and the passages behind their fingerprints.

    A passage joins all neighbouring runs of ``size`` words that keep the same
    ``fingerprint``. ``short`` lists smaller sizes, whose runs are their own fingerprint;
    without it a text shorter than ``window`` is one run. Passages whose fingerprint is
    not in ``wanted`` are left out.
    """

    def passages(words: list[bytes], owner: np.ndarray, codes: np.ndarray, size: int) -> Iterator[tuple]:
        part = min(gram, size) if size == window else size
        kept = sequence_codes(codes, part)
        runs = max(len(codes) - size + 1, 0)
        kept = np.min([kept[i:i + runs] for i in range(size - part + 1)], axis=0) if runs else kept[:0]
        whole = owner[:runs] == owner[size - 1:size - 1 + runs]
        at = np.flatnonzero(whole & wanted.has(kept) if wanted else whole)
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) > 1) | (kept[at[1:]] != kept[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
        cuts = [*np.flatnonzero(first).tolist(), len(at)]
        for a, b in zip(cuts, cuts[1:]):
            start, end = int(at[a]), int(at[b - 1]) + size
            yield int(owner[start]), int(kept[start].astype(np.int64)), start, size, b" ".join(words[start:end])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            each = [WORD.findall((t or b"").lower()) for t in chunk["text"].to_pylist()]
            sizes = np.array([len(w) for w in each])
            begins = np.cumsum(sizes) - sizes
            words = [w for found in each for w in found]
            numbers, codes, _ = numbered(words)
            owner, codes = np.repeat(np.arange(len(each)), sizes), codes[numbers]
            found = [[] for _ in each]

            def keep(hits: Iterator[tuple], shift: int = 0) -> None:
                for text, code, start, size, run in hits:
                    found[text].append((code, start + shift - int(begins[text]), size, run))

            keep(passages(words, owner, codes, window))
            if short is None:
                for i in np.flatnonzero((sizes > 0) & (sizes < window)):
                    part = slice(begins[i], begins[i] + sizes[i])
                    keep(passages(words[part], owner[part], codes[part], int(sizes[i])), int(begins[i]))
            for size in short or ():
                keep(passages(words, owner, codes, size))
            yield pa.RecordBatch.from_arrays(
                [chunk["id"], pa.array(sizes, pa.int64()), pa.array(found, PASSAGES)], names=["id", "n_words", "passages"])

    schema = "n_words long, passages array<struct<fingerprint: long, start: int, size: int, words: binary>>"
    key = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(read, f"id {key}, {schema}")


def runs(passages: DataFrame) -> DataFrame:
    """Every run of ``size`` words in ``passages``: the other columns, ``start`` and ``words``."""
    words = F.split(F.col("words").cast("string"), " ")
    others = [c for c in passages.columns if c not in ("start", "words", "run")]
    each = passages.withColumn("words", words).withColumn("run", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
    return each.select(*others, (F.col("start") + F.col("run")).alias("start"),
                       F.array_join(F.slice("words", F.col("run") + 1, F.col("size")), " ").alias("words"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), what it shares with ``benchmark`` (item_id, text).

    A run is ``window`` consecutive words of an item, or all words of a shorter item.
    Returns doc_id, ``n_words``, ``n_hit`` (words inside any run that occurs in the text)
    and ``items`` (sorted ids, as strings, of the items with such runs). Words are compared
    with A-Z lower-cased.

    Rows with a null doc_id and repeated rows are judged like the rest. A null text has no
    words. Items without words match nothing; items with a null item_id mark words but
    are not listed; rows of one item_id are one item. Other columns are ignored.
    """
    items = stored(fingerprints(benchmark.select(F.col("item_id").cast("string").alias("id"), "text"), window, gram)
                   .select("id", F.inline("passages")), "benchmark-passages")
    # At most window - 1 different sizes.
    short = sorted(r["size"] for r in items.filter(F.col("size") < window).select("size").distinct().collect())
    wanted = BitFilter(items.select("fingerprint"))
    rows = stored(fingerprints(docs.select(F.col("doc_id").alias("id"), "text"), window, gram, short, wanted)
                  .withColumn("row", F.monotonically_increasing_id()), "text-passages")

    shared = (rows.select("row", F.inline("passages"))
              .join(items.select("fingerprint").distinct(), "fingerprint", "left_semi"))
    listed = runs(items).groupBy("fingerprint", "words").agg(F.collect_set("id").alias("items"))
    hits = runs(shared).join(listed, ["fingerprint", "words"]).select(
        "row", "start", (F.col("start") + F.col("size")).alias("end"), "items")
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(earlier), "start"))
    found = (hits.withColumn("fresh", F.greatest(F.col("end") - covered, F.lit(0))).groupBy("row")
             .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return rows.join(found, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
