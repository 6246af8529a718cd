"""Connected components of a graph too large for one machine.

Alternating star contraction: each node's larger neighbours, then its smaller
ones, are re-attached to the smallest node it knows. Every round keeps the
components and shortens the paths, until all nodes hang on their component's
smallest node. Edges never leave the executors; the session only learns a count
and a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of ``edges`` (a, b).

    Nodes are longs. Edges may repeat or run either way; a node that has edges only
    to itself, or to null, is left out.
    """
    stars = reliable_checkpoint(_downward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    state = None
    while state != (state := _state(stars)) and state[0]:
        stars = reliable_checkpoint(_small_star(_large_star(stars)))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node u to the smaller v."""
    return (edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    # The larger neighbours of v are the u of its edges; v itself may hang lower.
    return _downward(edges.join(lowest.withColumnRenamed("u", "v"), "v", "left")
                     .select("u", F.coalesce("m", "v").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(lowest, "u")
    return _downward(joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
        lowest.select("u", F.col("m").alias("v"))))


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
    return row[0], row[1]
