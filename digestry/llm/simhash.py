"""SimHash near-duplicate groups by covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. To find all pairs of fingerprints within r differing bits,
every bit position gets a non-zero vector of r + 1 bits, and each non-zero
vector v of r + 1 bits gives one table, which keeps the bits whose vector has an
odd inner product with v. Any r positions leave a v orthogonal to all of their
vectors, so a pair differing only there agrees in that table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

BITS = 64
HASH_SEED = 42
# Buckets up to this size compare their members pairwise; larger ones go by neighbours.
PAIRWISE = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a whole text, as an unsigned integer.

    Words are split at ASCII white space and A-Z lower-cased; shingles count as
    often as they occur. A text with fewer words is one shingle, one without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = ends.tolist()[shingle_words - 1:] or ends[-1:].tolist()
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and ``fingerprint`` (the 64 bits as a signed long) of ``docs`` (doc_id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask, as a signed integer, per table for pairs within ``radius`` differing bits."""
    vectors = range(1, 1 << (radius + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all ``value``s (distinct longs) within ``radius`` differing bits.

    Every link is such a pair. Pairs in a small bucket are compared directly. In a
    crowded bucket, values are keyed by what they become when up to half of
    ``radius`` bits flip: two values within an even radius share such a key, and
    values sharing one are within the radius. A key has few possible values, so
    each links to the smallest one there and no group's pairs are listed.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("value").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = values.select("value", F.explode(tables).alias("k")).select("value", "k.t", "k.key")
    shared = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = keyed.join(shared, ["t", "key"])
    few = members.filter(F.col("n") <= PAIRWISE)
    other = few.select("t", "key", F.col("value").alias("b"))
    distance = F.bit_count(F.col("value").bitwiseXOR(F.col("b")))
    pairs = (few.join(other, ["t", "key"]).filter((F.col("value") < F.col("b")) & (distance <= radius))
             .select(F.col("value").alias("a"), "b"))

    crowded = members.filter(F.col("n") > PAIRWISE).select("value").distinct()
    flips = flip_masks(radius // 2)
    near = crowded.select("value", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda m: F.col("value").bitwiseXOR(m))).alias("key"))
    groups = near.groupBy("key").agg(F.collect_set("value").alias("found")).filter(F.size("found") > 1)
    stars = (groups.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).filter("a < b"))
    return pairs.unionAll(stars).distinct()


def flip_masks(most: int) -> list[int]:
    """All 64-bit masks with up to ``most`` bits set, as signed integers."""
    masks = {0}
    for _ in range(most):
        masks |= {m | (1 << i) for m in masks for i in range(BITS)}
    return sorted(m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, ``fingerprint`` (long) and ``component_id`` of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, an even number; component_id is the smallest doc_id reachable by links,
    the document's own included. Equal fingerprints are grouped first, so copies
    cost one row however many there are.

    Null and empty texts have fingerprint zero and link like any other. Rows with
    a null doc_id take part, and only a group of nothing else has a null
    component_id. Repeated rows stay repeated; other columns are ignored.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    signed = stored(fingerprints(docs, shingle_words), "simhash")
    values = signed.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_doc"))
    found = connected_components(near_links(values.select("value"), radius))
    rooted = values.join(found.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "root", F.coalesce("component", "value"))
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(firsts, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
