"""Hard negatives for training embeddings: rows of another label that score close below a positive.

Rows are dealt into shards, each with an inverted multi-index: one codebook for
each half of a vector, so that a pair of codes names a cell.  By the
Cauchy-Schwarz inequality no row of a half's code scores above the score of its
centre plus the anchor's length times the code's radius.  A heap visits cells in
the order of the sum of both bounds, and a search ends as soon as the bound of
the next cell shows that no unseen row can enter its result.  So results are
exact, whatever the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordweave.session import cut_lineage

SHARD_ROWS = BLOCK_ANCHORS = 20_000
CODES, SAMPLE_ROWS = 16, 10_000
VISIT_ROWS = 2_000


def fit_codebook(rows: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``rows`` by Lloyd's algorithm; any centres give right results, good ones end searches sooner."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.random.default_rng(11).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        nearest = nearest_codes(rows, centres)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest_codes(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class Cells:
    """The rows of one shard, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.middle, self.codebooks = codebooks[0].shape[1], codebooks
        codes = [nearest_codes(half, book) for half, book in zip(self.halves(vectors), codebooks)]
        self.radii = [np.zeros(len(book)) for book in codebooks]
        for half, code, book, radius in zip(self.halves(vectors), codes, codebooks, self.radii):
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self.middle], vectors[..., self.middle:]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows by falling bound of their cells, some thousands at a time, each time with a bound for all later rows."""
        bounds = [book @ half + np.linalg.norm(half) * radius
                  for half, book, radius in zip(self.halves(anchor), self.codebooks, self.radii)]
        first, second = (np.argsort(-b) for b in bounds)
        most = [b[order] for b, order in zip(bounds, (first, second))]
        heap, found, size = [(-most[0][0] - most[1][0], 0, 0)], [], 0
        while heap:
            _, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-most[0][i] - most[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-most[0][i + 1] - most[1][0], i + 1, 0))
            cell = first[i] * len(second) + second[j]
            start, end = self.starts[cell:cell + 2]
            if start < end:
                found.append(np.arange(start, end))
                size += end - start
            if found and (size >= VISIT_ROWS or not heap):
                # The margin covers rounding; scores are whole numbers.
                yield np.concatenate(found), -heap[0][0] + 0.5 if heap else -np.inf
                found, size = [], 0

    def first_in_windows(self, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]], k: int,
                         without: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores its first ``k`` rows, as ids and scores, with ``label`` or with any other label.

        Higher scores come first, ties by smaller id; the id ``without`` takes no part.
        """
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in windows]
        open_ = [w for w, (low, high) in enumerate(windows) if low <= high]
        for rows, beyond in self.visit(anchor) if open_ else ():
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != without)]
            ids, scores = self.ids[rows], self.vectors[rows] @ anchor
            for w in list(open_):
                low, high = windows[w]
                fit = (scores >= low) & (scores <= high)
                kept, marks = np.concatenate([best[w][0], ids[fit]]), np.concatenate([best[w][1], scores[fit]])
                order = np.lexsort((kept, -marks))[:k]
                best[w] = kept[order], marks[order]
                if beyond < low or len(order) == k and best[w][1][-1] > beyond:
                    open_.remove(w)
            if not open_:
                break
        return best


def whole_components(vector: Column, scale: int) -> Column:
    """``scale`` times each component, rounded down; null if the vector is null or empty or a component is not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, scale: int = 256) -> DataFrame:
    """The hard negatives of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``) for which ``anchors`` holds.

    Scores are inner products of vectors with ``scale`` times each component,
    rounded down: whole numbers, exact below 2 ** 53.  Higher scores come first,
    ties by smaller ``vec_id``.  An anchor's positives are its first
    ``positives`` other rows of its label.  For each of them, its negatives are
    the first ``negatives`` rows of other labels that score from ``lowest`` to
    ``highest`` percent of the positive's score.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``; fewer or
    no rows where fewer exist.

    All vectors must have one length.  Rows with a null ``vec_id`` or label, or
    a vector that is null, empty or not finite, take no part.  Rows that share a
    ``vec_id`` count once, with the smallest label and vector.
    """
    rows = (vectors.select("vec_id", "label", whole_components(F.col("embedding"), scale).alias("vector"), anchors.alias("anchor"))
            .dropna(subset=["vec_id", "label", "vector"])
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    rows = cut_lineage(rows)
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    shards, blocks = -(-counts.rows // SHARD_ROWS) or 1, -(-counts.anchors // BLOCK_ANCHORS) or 1
    # A bounded sample fits the codebooks; every row is indexed.
    sample = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).collect()]
    sample = np.array(sample or [[0]], np.float64)
    middle = sample.shape[1] // 2
    codebooks = [fit_codebook(half, CODES) for half in (sample[:, :middle], sample[:, middle:])]

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # New names for the columns keep both sides of a cogroup apart.
        return (df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(asked: DataFrame, same: bool, k: int) -> DataFrame:
        """The first ``k`` rows of every shard for each window of each row of ``asked``."""
        def in_shard(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(shard) and len(block):
                cells = Cells(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), np.stack(shard["vector"]).astype(np.float64), codebooks)
                for row in block.itertuples():
                    windows = [(w["low"], w["high"]) for w in row.windows]
                    best = cells.first_in_windows(row.vector.astype(np.float64), row.label, same, windows, k, row.vec_id)
                    found += [(row.vec_id, w["positive_id"], w["positive_score"], other, int(score))
                              for w, (ids, scores) in zip(row.windows, best) for other, score in zip(ids, scores)]
            return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

        # Every block of anchors meets every shard in a task of its own.
        found = (dealt(rows.drop("anchor"), "shard", shards, "block", blocks).groupBy("shard", "block")
                 .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
                 .applyInPandas(in_shard, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"))
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    def window(positive_id: Column, positive_score: Column, low: Column, high: Column) -> Column:
        return F.struct(positive_id.alias("positive_id"), positive_score.alias("positive_score"),
                        low.cast("double").alias("low"), high.cast("double").alias("high"))

    asked = rows.filter("anchor").drop("anchor")
    anything = window(F.lit(-1).cast("long"), F.lit(0).cast("long"), F.lit(-float("inf")), F.lit(float("inf")))
    best = search(asked.withColumn("windows", F.array(anything)), True, positives)
    # Whole scores from lowest to highest percent of the positive's score.
    span = window(F.col("vec_id"), F.col("score"), F.ceil(F.col("score") * lowest / 100), F.floor(F.col("score") * highest / 100))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(span).alias("windows"))
    return (search(asked.join(windows, "vec_id"), False, negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
