"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

The signs of a vector's products with random directions make its bucket in each
of several tables; close vectors rarely part in all of them. Vectors of one
bucket are compared by exact cosine in blocks of bounded size, so a crowded
bucket is spread over many tasks. A block reports counts and one edge per vector,
never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

# Vectors of one bucket that a task compares with as many others.
BLOCK_ROWS = 1024
# Vectors that share a bucket by chance, on average.
CROWD = 32


def has_direction() -> Column:
    """True if ``embedding`` is not null, empty or zero, and has no null or non-finite components; else false."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has a direction."""
    return vectors.select("vec_id", "embedding").filter(has_direction())


def table_plan(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits per table and number of tables, so that a pair at the cosine is missed with chance ``missed``.

    Bits follow the logarithm of the row count, which keeps chance company in a bucket constant.
    """
    bits = max(4, math.ceil(math.log2(max(rows, 1) / CROWD + 1)))
    alike = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - alike))


def sign_buckets(distinct: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``keys``: the bucket of each embedding in every table."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                planes = np.random.default_rng((seed, size)).normal(size=(size, tables * bits))
                positive = np.stack(rows["embedding"]).astype(float) @ planes > 0
                found = positive.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                keys[rows.index] = pd.Series(list(found), index=rows.index)
            yield batch.assign(keys=keys)

    return distinct.mapInPandas(sign, "vec_id long, copies long, embedding array<double>, keys array<long>")


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each row of ``b``, in double precision.

    Rows are first scaled by powers of two, which changes no digit and keeps squares finite.
    """
    a, b = (np.ldexp(x.astype(float), -np.frexp(np.abs(x).max(1, keepdims=True))[1]) for x in (a, b))
    return a @ b.T / np.sqrt((a * a).sum(1)[:, None] * (b * b).sum(1))


def compare_block(left: pd.DataFrame, right: pd.DataFrame, table: int, cosine: float, same: bool) -> pd.DataFrame:
    """Links between two blocks of a bucket that no earlier table has shown.

    Gives per vector the rows it links to, and the smallest vec_id it hangs
    together with inside this comparison.
    """
    near = cosines(np.stack(left["embedding"]), np.stack(right["embedding"])) >= cosine
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    if table and len(i):
        mine, other = (np.stack(block["keys"])[:, :table] for block in (left, right))
        fresh = np.concatenate([~(mine[i[s:s + 65536]] == other[j[s:s + 65536]]).any(1) for s in range(0, len(i), 65536)])
        i, j = i[fresh], j[fresh]
    both = left if same else pd.concat([left, right])
    ids, copies = both["vec_id"].to_numpy(), both["copies"].to_numpy()
    j = j + len(both) - len(right)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    lowest, before = ids.copy(), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, i, before[j])
        np.minimum.at(lowest, j, before[i])
    told = links > 0
    return pd.DataFrame({"vec_id": ids[told], "links": links[told].astype(int), "lowest": lowest[told]})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, missed: float = 0.005, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): ``n_links``, ``component_id`` and ``kept``.

    Two rows link if their cosine in double precision is at least ``cosine``;
    n_links counts the other rows a row links to directly, component_id is the
    smallest vec_id reachable by links, and the row that bears it is kept. No row
    links below the cosine; a pair exactly at it is overlooked with chance ``missed``,
    closer ones far more rarely.

    Equal vectors are grouped first and cost one comparison. Null, empty and zero
    vectors, and those with null or non-finite components, link with nothing, and
    neither do vectors of different lengths. Repeated rows link like other equal vectors and
    each come back; different vectors must not share a vec_id. Other columns are ignored.
    """
    good = usable_vectors(vectors).withColumn("embedding", F.col("embedding").cast("array<double>"))
    distinct = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                      .select("vec_id", "copies", "embedding"), "distinct-vectors")
    bits, tables = table_plan(distinct.count(), cosine, missed)
    signed = sign_buckets(distinct, bits, tables, seed)
    rows = stored(signed.withColumn("width", F.size("embedding")), "signed-vectors")

    keyed = rows.select("vec_id", "width", F.posexplode("keys").alias("t", "key"))
    crowds = keyed.groupBy("width", "t", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    # A row of block i meets each block j once: as the left side if i <= j, else as the right.
    placed = (keyed.join(crowds, ["width", "t", "key"])
              .withColumn("mine", F.pmod(F.xxhash64("vec_id"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select("vec_id", "width", "t", "key", F.least("mine", "other").alias("i"),
                      F.greatest("mine", "other").alias("j"), (F.col("mine") <= F.col("other")).alias("left")))
    unit = ["width", "t", "key", "i", "j"]
    dealt = (placed.join(rows.drop("width"), "vec_id")
             .repartition(*unit).sortWithinPartitions(*unit))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (_, table, _, i, j), block in runs(batches, unit):
            left, right = (block, block) if i == j else (block[block["left"]], block[~block["left"]])
            if len(left) and len(right):
                yield compare_block(left, right, table, cosine, i == j)

    found = stored(dealt.select(*unit, "left", "vec_id", "copies", "embedding", "keys")
                   .mapInPandas(compare, "vec_id long, links long, lowest long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    linked = (distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
              .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    named = good.join(linked, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~has_direction()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (named.unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Groups of equal ``keys`` from batches sorted by them, holding one group at a time."""
    open_parts: list[pd.DataFrame] = []
    open_key = None
    for batch in batches:
        for key, part in batch.groupby(keys, sort=False):
            if key != open_key and open_parts:
                yield open_key, pd.concat(open_parts, ignore_index=True)
                open_parts = []
            open_key = key
            open_parts.append(part)
    if open_parts:
        yield open_key, pd.concat(open_parts, ignore_index=True)
