"""A dataset's manifest: one root hash over all rows, and for each row a witness that proves it.

Rows are the leaves of one hash tree per group, and the roots of the groups the
leaves of a last tree. Nodes are appended in order. A subtree stays open until its
siblings have come; each time a run of siblings is complete, the witnesses of all
rows below are extended by it. Tasks grow aligned blocks of a tree side by side, and the
roots of the blocks are appended to the next tree in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# Nodes that have one parent.
FAN = 3
# Levels that one task grows at a time: blocks have 6561 nodes.
LEVELS = 8


def row_hash(values: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values, each as ``-`` if null, else as its length in bytes, a colon and itself."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that ``leaf`` leads to by its ``witness``: the manifest's root if nothing was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class OpenSubtrees:
    """A hash tree that grows by appending nodes, with a witness for each of them.

    ``waiting[h]`` holds the finished subtrees of height h that still lack siblings, each
    with the number of its first node. A witness lists, from the bottom up, the joined
    hashes of the siblings before and after.
    """

    def __init__(self) -> None:
        self.waiting: list[list[tuple[str, int]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._place(0, node, len(self.witnesses) - 1)

    def _place(self, height: int, node: str, first: int) -> None:
        if height == len(self.waiting):
            self.waiting.append([])
        self.waiting[height].append((node, first))
        if len(self.waiting[height]) == FAN:
            self._complete(height)

    def _complete(self, height: int) -> None:
        run, self.waiting[height] = self.waiting[height], []
        nodes, ends = [node for node, _ in run], [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            step = "".join(nodes[:i]), "".join(nodes[i + 1:])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._place(height + 1, hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1])

    def close(self, height: int) -> str:
        """Complete the runs below ``height`` as they are and return the one node there."""
        for h in range(height):
            if self.waiting[h]:
                self._complete(h)
        return self.waiting[height][0][0]


def grow_block(block: pa.Table, levels: int) -> pa.Table:
    """The nodes of one block in order, with their witnesses and the block's root, at most ``levels`` up."""
    block = block.sort_by("place")
    tree, height = OpenSubtrees(), 0
    for node in block["hash"].to_pylist():
        tree.append(node)
    while height < levels and FAN ** height < block["size"][0].as_py():
        height += 1
    root = tree.close(height)
    steps = [step for witness in tree.witnesses for step in witness]
    ends = [0]
    for witness in tree.witnesses:
        ends.append(ends[-1] + len(witness))
    sides = [pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)]
    witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
    return block.append_column("witness", witnesses).append_column("root", pa.array([root] * len(block), pa.string()))


def in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their ``tree`` by ``order``, and the ``size`` of the tree.

    Rows are dealt out by ranges, so that one tree can lie in many tasks; only counts are
    added up over the ranges. Nulls come first.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Row numbers and ranges are stored, as they could differ if they were made again.
    rows = stored(rows.withColumn("tie", F.monotonically_increasing_id()), "manifest-leaves")
    rows = stored(rows.repartitionByRange(parts, "tree", *order, "tie").sortWithinPartitions("tree", *order, "tie")
                  .withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    ranges = rows.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    ranges = ranges.select("tree", "range", "first", before.alias("before"), F.sum("n").over(tree).alias("size"))
    return (rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") - F.col("first") + F.col("before"))
            .drop("tie", "range", "row", "first", "before"))


def witnessed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, size, place, hash and others) with their ``witness`` and the ``root`` of their tree."""
    per_block = FAN ** levels
    nodes = nodes.withColumn("block", F.floor(F.col("place") / per_block).cast("long"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    grown = stored(nodes.groupBy("tree", "block").applyInArrow(
        lambda block: grow_block(block, levels), f"{fields}, witness array<struct<before: string, after: string>>, root string"), "manifest-blocks")
    if (grown.agg(F.max("size")).first()[0] or 0) <= per_block:
        return grown.drop("block")
    blocks = grown.groupBy("tree", F.col("block").alias("place")).agg(
        F.first("root").alias("hash"), F.ceil(F.first("size") / per_block).cast("long").alias("size"))
    above = witnessed(blocks, levels).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    return (grown.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "rest")).withColumn("root", F.col("top"))
            .drop("block", "rest", "top"))


def dataset_manifest(rows: DataFrame, fields: Sequence[str], group: str, order: str, keep: Sequence[str] = (),
                     levels: int = LEVELS) -> DataFrame:
    """The manifest of ``rows``: columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``witness`` for each.

    ``leaf`` hashes the values of ``fields``; ``subroot`` is the root over all rows of the
    same ``group``, ascending by ``order``; ``root`` is that of the whole dataset, over the
    subroots in the order of their groups. ``folded_root`` checks a row by its witness.

    Nulls are values of their own and come first, as a group and in order. Rows equal in
    ``order`` follow by their hash, so equal rows can stand in any order. A table without
    rows has an empty manifest. Columns that are not named are ignored; those to keep must
    not be called like the four others. ``levels`` of a tree are grown by one task at a time,
    over blocks of FAN ** levels rows.
    """
    # A group's name gets a first character, so that null and empty names stay apart.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), row_hash(fields).alias("hash"),
                         F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    leaves = witnessed(in_order(leaves, ["order", "hash"]), levels)
    groups = leaves.groupBy("tree").agg(F.first("root").alias("hash"))
    top = witnessed(in_order(groups.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["name"]), levels)
    top = top.select(F.col("name").alias("tree"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    return leaves.join(top, "tree").select(*(F.col(f"kept.{c}") for c in keep), F.col("hash").alias("leaf"), F.col("root").alias("subroot"),
                                           F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"))
