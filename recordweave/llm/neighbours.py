"""Approximate nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

With one more component that gives every vector the same length, the largest
inner product is the smallest Euclidean distance, so the triangle inequality
applies.  A subtree is skipped when its least possible distance, times
``relaxation``, exceeds the worst distance kept; 1 makes the search exact and
larger factors trade recall for work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.llm.tables import read
from recordweave.session import cut_lineage

SHARD_VECTORS, BLOCK_QUERIES, LEAF = 20_000, 5_000, 256
RELAXATION = 1.1


class Tree:
    """A vantage-point tree over ``vectors``, whose lengths are at most ``longest``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, longest: float, leaf: int = LEAF):
        self.vectors, self.ids, self.longest, self.leaf = vectors, ids, longest, leaf
        self.lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(7))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= self.leaf:
            return rows
        point = rng.choice(rows)
        inner = self.vectors[rows] @ self.vectors[point] + self.lift[rows] * self.lift[point]
        distance = np.sqrt(np.maximum(2 * self.longest ** 2 - 2 * inner, 0))
        radius = np.median(distance)
        near = distance <= radius
        if near.all():
            return rows
        return point, radius, self._build(rows[near], rng), self._build(rows[~near], rng)

    def search(self, queries: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows and scores of the ``k`` best vectors found for each query, best first, ties to smaller ids."""
        self.queries, self.k, self.relaxation = queries, k, relaxation
        self.squares = (queries ** 2).sum(axis=1) + self.longest ** 2
        self.best = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)
        self._visit(self.root, np.arange(len(queries)))
        return self.best, self.scores

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            scores = np.hstack([self.scores[active], self.queries[active] @ self.vectors[node].T])
            rows = np.hstack([self.best[active], np.broadcast_to(node, (len(active), len(node)))])
            order = np.lexsort((self.ids[rows], -scores))[:, :self.k]
            self.scores[active] = np.take_along_axis(scores, order, axis=1)
            self.best[active] = np.take_along_axis(rows, order, axis=1)
            return
        point, radius, near, far = node
        distance = np.sqrt(np.maximum(self.squares[active] - 2 * (self.queries[active] @ self.vectors[point]), 0))
        inside = distance <= radius
        self._visit(near, active[inside])
        self._visit(far, active[~inside])
        worst = np.sqrt(np.maximum(self.squares[active] - 2 * self.scores[active, -1], 0)) * (1 + 1e-9) + 1e-9
        open_ = np.abs(distance - radius) * self.relaxation <= worst
        self._visit(far, active[inside & open_])
        self._visit(near, active[~inside & open_])


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, relaxation: float = RELAXATION) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, its own row left out.

    Both tables need ``vec_id`` and ``embedding`` of one dimension.  Returns
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    ``vec_id``; all candidates if there are fewer.  Vectors that are null, zero
    or hold a null or non-finite component take no part.  Equal vectors are
    indexed once with their ``k + 1`` smallest ids, which is all that a result
    can hold of them.
    """
    index = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding"))).distinct()
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = cut_lineage(index.withColumn("place", place).filter(F.col("place") <= k + 1)
                        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = queries.select("vec_id", "embedding").filter(usable(F.col("embedding"))).distinct()
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = index.agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("square")).first()
    longest = float(np.sqrt(size.square or 0.0))
    shards, blocks = -(-size.n // SHARD_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1

    def spread(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("embedding"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        tree = Tree(np.stack(shard["embedding"]).astype(np.float64), np.array([x[0] for x in shard["ids"]]), longest)
        rows, scores = tree.search(np.stack(block["embedding"]).astype(np.float64), k + 1, relaxation)
        query, column = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": block["vec_id"].to_numpy()[query], "ids": shard["ids"].to_numpy()[rows[query, column]],
                             "score": scores[query, column]})

    # Every block of queries meets every shard in a task of its own.
    found = (spread(index, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(spread(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, ids array<long>, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return (found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose ``vec_id`` is divisible by 20."""
    vectors = read(spark, location, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
