"""Quality scores from gradient-boosted trees over statistics of whole texts.

Spark grows the trees on histograms of the statistics of all labelled documents.
They are then flattened into arrays, through which a batch of documents descends
level by level without a Python step per document or node.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.llm.language import held_out
from recordweave.llm.tables import read
from recordweave.session import cut_lineage

TREES, DEPTH, CUTOFF = 20, 4, 0.7

# Byte classes: lower-case letters, capitals, digits, blanks, line ends, sentence marks, other marks, non-ASCII.
_CLASS = np.array([7 if b > 127 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t"
                   else 4 if b in b"\r\n" else 5 if b in b".,;:?'\"" else 6 for b in range(256)])


def statistics(text: str | None) -> np.ndarray:
    """Shares of byte classes, and lengths and repetition of words and lines; all zero for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.split(b"\n")
    if not words:
        return np.zeros(16)
    shares = np.bincount(_CLASS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 8) / len(raw)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    same = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    return np.concatenate([shares, [np.log1p(len(words)), lengths.mean(), lengths.std(), len(set(words)) / len(words), same,
                                    len(set(lines)) / len(lines), len(words) / len(lines), words.count(b"|") / len(words)]])


class Forest(NamedTuple):
    """Trees as arrays by tree and node: node ``i`` sends a row to ``left`` or to ``left + 1``, a leaf to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        trees, rows = np.arange(len(self.left)), np.arange(len(x))[:, None]
        at = np.zeros((len(x), len(self.left)), np.int64)
        for _ in range(self.depth):
            left = self.left[trees, at]
            right = x[rows, self.feature[trees, at]] > self.threshold[trees, at]
            at = np.where(left > 0, left + right, at)
        return 1 / (1 + np.exp(-2 * self.value[trees, at].sum(axis=1)))


def flattened(model: GBTClassificationModel) -> Forest:
    """The trees of a fitted model as arrays, children next to each other."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        queue, rows = [tree._call_java("rootNode")], []
        for node in queue:
            if node.subtreeDepth():
                split = node.split()
                rows.append((split.featureIndex(), split.threshold(), len(queue), 0.0))
                queue += [node.leftChild(), node.rightChild()]
            else:
                rows.append((0, 0.0, 0, weight * node.prediction()))
        trees.append(rows)
    most = max(map(len, trees))
    table = np.array([rows + [(0, 0.0, 0, 0.0)] * (most - len(rows)) for rows in trees])
    return Forest(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3], model.getMaxDepth())


def quality_scores(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` gives ``quality`` (0 or 1) by ``doc_id``; null labels are left
    out, and rows that are held out never enter the fit.  A null text counts as
    empty.  With labels of one kind only, or none, every score is their mean, or 0.5.
    """
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    found = cut_lineage(docs.select("doc_id", held_out().alias("held_out"), measured("text").alias("x")))
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = found.filter(~F.col("held_out")).join(known, "doc_id").select("label", array_to_vector("x").alias("features"))
    rows = rows.repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    forest = None
    if len(kinds) == 2:
        forest = flattened(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5, maxBins=64).fit(rows))
    rows.unpersist()

    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.stack(x)))

    score = scored("x") if forest else F.lit(kinds[0] if kinds else 0.5)
    return found.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document, learned from labelled ones."""
    return quality_scores(read(spark, location, "documents"), read(spark, location, "labels"))
