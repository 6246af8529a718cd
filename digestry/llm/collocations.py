"""Collocations: phrases whose words occur together more often than their parts suggest.

Phrases are counted length by length, and only those whose parts are frequent. Their
counts then form two sorted streams: one in the order of the phrases' first words,
where a phrase lies beside its beginnings, and one in the order of their last words,
where it lies beside its endings. Merging a stream of phrases with each of them in step
gives the counts of both parts of every cut and of the phrases one word longer, without
a table of phrases in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .wordcodes import BitFilter, chunks, numbered, phrase_code, sequence_codes

# Signs and line breaks that no phrase goes across. Tasks write each of them as a word of its own, BREAK.
BREAKS, BREAK = b".,;:!?\n\x0b\x0c\r", b"."
LOWERED = bytes(BREAK[0] if c in BREAKS else c for c in bytes(range(256)).lower())
MOST_WORDS = 4
UNKNOWN_LANG = "und"


def phrase_counts(docs: DataFrame, lengths: Sequence[int], known: BitFilter | None = None, known_words: int = 0) -> DataFrame:
    """How often each phrase of ``lengths`` words occurs in ``docs`` (lang, text): lang, phrase, a.

    Phrases with a part of ``known_words`` words that is not ``known`` are left out. When
    single words are counted, a row with a null phrase has the number of all words.
    """

    def count(text: bytes) -> Iterator[tuple[pa.Array, np.ndarray]]:
        numbers, codes, words = numbered([BREAK, *text.translate(LOWERED).replace(BREAK, b" " + BREAK + b" ").split()])
        usable = word = numbers > 0
        if known:
            usable = known.has(sequence_codes(codes[numbers], known_words))
            for i in range(known_words):
                usable &= word[i:i + len(usable)]
        if 1 in lengths:
            yield pa.nulls(1, pa.binary()), np.array([word.sum()])
        words = pa.array(words, pa.binary())
        for length in lengths:
            parts = length - (known_words or 1) + 1
            n = max(len(usable) - parts + 1, 0)
            at = np.flatnonzero(np.all([usable[i:i + n] for i in range(parts)], axis=0))
            # Distinct phrases one word longer each time: the number of the phrase so far, then the new word.
            phrase, found = numbers[at], [np.arange(len(words))]
            for i in range(1, length):
                if i > 1:
                    longer, phrase = np.unique(phrase, return_inverse=True)
                    found = [*(f[longer >> 32] for f in found), longer & 0xFFFFFFFF]
                phrase = phrase << 32 | numbers[at + i]
            phrase, times = np.unique(phrase, return_counts=True)
            found = [*(f[phrase >> 32] for f in found), phrase & 0xFFFFFFFF] if length > 1 else [phrase]
            yield pc.binary_join_element_wise(*(words.take(pa.array(f)) for f in found), b" "), times

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
                texts.setdefault(lang, []).append(text or b"")
            for lang, found in texts.items():
                for phrases, times in count(BREAK.join(found)):
                    yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(times), int))), phrases, pa.array(times)],
                                                     names=["lang", "phrase", "a"])

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(read, "lang string, phrase binary, a long").filter("a > 0")
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("a").alias("a")))


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to MOST_WORDS words that occur ``least`` times (lang, phrase, size, a), and each lang's words (lang, n).

    A phrase is no more frequent than its parts, so pairs are counted for frequent words
    only, and longer phrases for frequent pairs only.
    """
    enough = F.col("a") >= least
    words = stored(phrase_counts(docs, [1]).filter(enough | F.col("phrase").isNull()), "frequent-words")
    single = words.filter("phrase is not null")
    pairs = stored(phrase_counts(docs, [2], BitFilter(single.select(phrase_code([F.col("phrase")]))), 1).filter(enough), "frequent-pairs")
    both = F.split("phrase", " ")
    known = BitFilter(pairs.select(phrase_code([both[0], both[1]])))
    longer = phrase_counts(docs, range(3, MOST_WORDS + 1), known, 2).filter(enough)
    phrases = single.unionByName(pairs).unionByName(longer).withColumn("size", F.size(F.split("phrase", " ")))
    return stored(phrases, "frequent-phrases"), words.filter("phrase is null").select("lang", F.col("a").alias("n"))


def part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of a phrase from the ``first`` on, which counts from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = 30, absorbed_percent: int = 80) -> DataFrame:
    """Phrases of two to four words in ``docs`` (lang, text) with their scores: lang, phrase, a, l, r, n, score.

    Words are compared with A-Z lower-cased; phrases don't go across ``.,;:!?`` or line
    breaks. ``a`` counts the phrase, ``n`` all words of its lang. Each way to cut a phrase in
    two scores 2000000 * a / (l + r), rounded down, where ``l`` and ``r`` count its parts; the
    lowest score holds, with the shorter first part on ties. A phrase is left out if it occurs
    fewer than ``least`` times, or if a longer one contains it and is at least
    ``absorbed_percent`` as frequent.

    A null lang is ``und``, a null text is empty, and repeated rows count each time. Other
    columns are ignored. Without frequent phrases the result is empty.
    """
    phrases, totals = frequent_phrases(docs, least)
    cuts = (phrases.filter("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("head", part(1, F.col("k"))).withColumn("tail", part(F.col("k") + 1, F.col("size") - F.col("k"))))
    # A longer phrase that contains a shorter one also contains one with a single word more,
    # which is at least as frequent. So only the neighbours in both streams have to be looked at.
    count = phrases.select("lang", "phrase", "a")
    heads, tails = (count.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)).hint("merge")
                    for side, name in (("head", "l"), ("tail", "r")))
    merged = stored(cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]), "phrase-cuts")
    longer = (merged.filter("k = size - 1").groupBy("lang", F.col("head").alias("phrase")).agg(F.max("a").alias("longer"))
              .unionByName(merged.filter("k = 1").groupBy("lang", F.col("tail").alias("phrase")).agg(F.max("a").alias("longer"))))
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    lowest = merged.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    absorbed = longer.join(count, ["lang", "phrase"]).filter(
        F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * absorbed_percent)
    return (lowest.join(absorbed, ["lang", "phrase"], "left_anti").join(totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_collocations(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each lang by score, then by frequency, then by the phrase, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
