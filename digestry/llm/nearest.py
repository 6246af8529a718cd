"""Approximate nearest neighbours: one navigable small-world graph per shard.

Distinct vectors are dealt to shards by hash. Each shard's graph is built in one
task and kept as flat arrays: vectors, then for every layer a table of neighbour
positions. Queries are compared with every shard in blocks, and the shards'
answers are merged by exact cosine.
"""

from __future__ import annotations

from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .embedding_dedup import cosines, usable_vectors
from .storage import stored

SHARD_ROWS = 4096
QUERY_BLOCK = 1024
# Links per node, kept after choosing; twice as many fit before a table row is thinned out.
LINKS = 16
BUILD_BREADTH, SEARCH_BREADTH = 48, 96


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    Nodes are numbered by falling level, so layer l holds the first
    ``len(layers[l])`` nodes and node 0 is where every search begins.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self.stamps, self.stamp = np.zeros(len(vectors), np.int64), 0

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int) -> tuple[SmallWorld, np.ndarray]:
        """The graph, and the order in which it numbers the given vectors."""
        levels = (-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        sizes = [int((levels >= layer).sum()) for layer in range(levels.max() + 1)]
        graph = cls(vectors[order], [np.full((n, 2 * LINKS), -1, np.int32) for n in sizes])
        graph.used = [np.zeros(n, np.int32) for n in sizes]
        for node, level in enumerate(levels[order]):
            if node:
                graph.insert(node, int(level))
        return graph, order

    def search_layer(self, query: np.ndarray, entry: list[tuple[float, int]], breadth: int, layer: int) -> list[tuple[float, int]]:
        """Up to ``breadth`` (closeness, node) pairs near ``query``, the closest first."""
        self.stamp += 1
        links, stamps, vectors = self.layers[layer], self.stamps, self.vectors
        best, ahead = [], []
        for close, node in entry:
            stamps[node] = self.stamp
            heappush(best, (close, node))
            heappush(ahead, (-close, node))
        while ahead:
            close, node = heappop(ahead)
            if len(best) >= breadth and -close < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[stamps[near] != self.stamp]
            stamps[near] = self.stamp
            found = vectors[near] @ query
            if len(best) >= breadth:
                better = found > best[0][0]
                near, found = near[better], found[better]
            for close, other in zip(found.tolist(), near.tolist()):
                if len(best) < breadth:
                    heappush(best, (close, other))
                elif close > best[0][0]:
                    heappushpop(best, (close, other))
                else:
                    continue
                heappush(ahead, (-close, other))
        return sorted(best, reverse=True)

    def choose(self, nodes: np.ndarray, close: np.ndarray) -> np.ndarray:
        """Up to LINKS of ``nodes``, the closest first: those closer to the centre than to a
        chosen one, so that links lead out of dense groups, then the closest others."""
        between = self.vectors[nodes] @ self.vectors[nodes].T
        kept, covered = [], np.full(len(nodes), -np.inf)
        for i, c in enumerate(close):
            if covered[i] <= c:
                kept.append(i)
                covered = np.maximum(covered, between[i])
                if len(kept) == LINKS:
                    break
        rest = [i for i in range(len(nodes)) if i not in set(kept)]
        return nodes[(kept + rest)[:LINKS]]

    def insert(self, node: int, level: int) -> None:
        query = self.vectors[node]
        found = [(float(self.vectors[0] @ query), 0)]
        for layer in range(len(self.layers) - 1, -1, -1):
            if layer > level:
                found = self.search_layer(query, found[:1], 1, layer)
                continue
            found = self.search_layer(query, found, BUILD_BREADTH, layer)
            links, used = self.layers[layer], self.used[layer]
            chosen = self.choose(np.array([n for _, n in found]), np.array([c for c, _ in found]))
            links[node, :len(chosen)], used[node] = chosen, len(chosen)
            for other in chosen.tolist():
                if used[other] == links.shape[1]:
                    all_near = np.append(links[other], node)
                    close = self.vectors[all_near] @ self.vectors[other]
                    ranked = np.argsort(-close, kind="stable")
                    kept = self.choose(all_near[ranked], close[ranked])
                    links[other] = -1
                    links[other, :len(kept)], used[other] = kept, len(kept)
                else:
                    links[other, used[other]] = node
                    used[other] += 1

    def search(self, query: np.ndarray, breadth: int) -> list[int]:
        """Nodes near a unit vector, the closest first."""
        found = [(float(self.vectors[0] @ query), 0)]
        for layer in range(len(self.layers) - 1, 0, -1):
            found = self.search_layer(query, found[:1], 1, layer)
        return [n for _, n in self.search_layer(query, found, breadth, 0)]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


INDEX = "width int, shard int, vectors binary, layer_sizes array<int>, links binary, ids array<array<long>>"


def build_index(vectors: DataFrame, neighbours: int, shard_rows: int = SHARD_ROWS, seed: int = 5) -> DataFrame:
    """One row per shard of ``vectors`` (vec_id, embedding): flat arrays of its graph.

    Equal vectors share a node, which lists their ``neighbours`` + 1 smallest ids: no
    query can need more of them. Vectors of different lengths get shards of their own.
    """
    good = usable_vectors(vectors).withColumn("embedding", F.col("embedding").cast("array<double>"))
    lowest = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = stored(good.withColumn("_rank", F.row_number().over(lowest)).filter(F.col("_rank") <= neighbours + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                   .withColumn("width", F.size("embedding")), "vector-nodes")
    shards = max(1, -(-nodes.count() // shard_rows))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        originals = np.stack(rows["embedding"]).astype("<f8")
        graph, order = SmallWorld.build(unit(originals), seed)
        return pd.DataFrame({
            "width": [key[0]], "shard": [key[1]], "vectors": [originals[order].tobytes()],
            "layer_sizes": [[len(layer) for layer in graph.layers]],
            "links": [b"".join(layer.astype("<i4").tobytes() for layer in graph.layers)],
            "ids": [[rows["ids"].iloc[i].tolist() for i in order]]})

    return stored(nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
                  .groupBy("width", "shard").applyInPandas(build, INDEX), "vector-index")


def open_shard(row: pd.Series) -> tuple[SmallWorld, np.ndarray]:
    """The graph of an index row, and its original vectors."""
    originals = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["width"])
    links = np.frombuffer(row["links"], "<i4").reshape(-1, 2 * LINKS)
    cuts = np.cumsum(row["layer_sizes"])[:-1]
    return SmallWorld(unit(originals), np.split(links, cuts)), originals


def nearest_neighbours(index: DataFrame, queries: DataFrame, neighbours: int = 5,
                       breadth: int = SEARCH_BREADTH) -> DataFrame:
    """The ``neighbours`` rows of ``index`` nearest to each row of ``queries`` (vec_id, embedding).

    Returns query_id, ``rank`` from 1, vec_id and ``score``, the cosine in double
    precision; ties go to the smaller vec_id, and a query's own vec_id is no answer.
    Queries without a usable vector have no answers; fewer candidates give fewer.
    Other columns are ignored.
    """
    asked = usable_vectors(queries).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("width"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    shards = index.select(F.col("width").alias("width"), F.col("shard").alias("shard"))
    unit_of_work = ["width", "shard", "block"]
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            graph, originals = open_shard(shard.iloc[0])
            ids = shard["ids"].iloc[0]
            vectors = np.stack(block["embedding"]).astype(float)
            for query_id, vector, line in zip(block["query_id"].tolist(), vectors, unit(vectors)):
                nodes = graph.search(line, max(breadth, neighbours + 1))[:2 * neighbours + 2]
                scores = cosines(vector[None], originals[nodes])[0].tolist()
                ranked = sorted((-s, i) for s, n in zip(scores, nodes) for i in ids[n].tolist() if i != query_id)
                found += [(query_id, i, -s) for s, i in ranked[:neighbours]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    answers = (index.select("*", every_block).groupBy(*unit_of_work)
               .cogroup(asked.join(shards, "width").groupBy(*unit_of_work))
               .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
