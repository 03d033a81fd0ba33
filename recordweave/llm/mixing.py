"""Mixing sources to target weights: choose whole documents so that each source fills its word budget.

A source's budget is filled in three steps.  Whole passes over the source come
first.  The rest is a subset-sum problem over the exact lengths of its
documents: a histogram of lengths replaces the documents, short and long ones
give the same share, and a bounded-knapsack program closes the gap that is
left.  The chosen number of documents of each length is then
drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.llm.tables import read
from recordweave.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source and length are drawn from this many seeded cells, so that a length
# shared by a large part of all documents is ranked by many tasks.
CELLS = 1024


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, slack: int = 16384) -> np.ndarray:
    """How many documents of each length to take so that their words come near to ``budget``.

    ``lengths`` are distinct and positive, ``counts`` says how many documents
    have each.  Down from the longest, each length gives what keeps the words taken so
    far at an equal share, ``slack`` words short of the budget in all: what one length
    can't give in whole documents, the next shorter ones do.  A bounded knapsack over
    the documents left then finds the reachable sum nearest to the rest.
    """
    total = int((lengths * counts).sum())
    taken = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths)
    share, rest, due = max(0, budget - slack), budget, 0
    for i in order:
        length, count = int(lengths[i]), int(counts[i])
        due += share * length * count
        taken[i] = min(count, due // (total * length))
        due -= total * length * int(taken[i])
        rest -= length * int(taken[i])
    for i in order:
        if rest <= slack:
            break
        more = min(int(counts[i] - taken[i]), (rest - slack) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # reach: bit s is set when s words can be made of the documents left; sums beyond twice the rest are no nearer.
    # Lengths come in a shuffled order, so that neither short nor long documents are preferred.
    reach, mask, steps = 1, (1 << (2 * rest + 1)) - 1, []
    for i in np.random.default_rng(len(lengths)).permutation(len(lengths)):
        length, left, group = int(lengths[i]), int(counts[i] - taken[i]), 1
        if reach >> rest & 1:
            break
        left = min(left, 2 * rest // length)
        while left:
            group = min(group, left)
            steps.append((i, group, reach))
            reach = (reach | reach << (group * length)) & mask
            left -= group
            group *= 2
    below = (reach & ((1 << (rest + 1)) - 1)).bit_length() - 1
    above = reach >> rest
    gap = (above & -above).bit_length() - 1 if above else rest + 1
    goal = rest + gap if gap < rest - below else below
    for i, group, before in reversed(steps):
        if not before >> goal & 1:
            taken[i] += group
            goal -= group * int(lengths[i])
    return taken


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the words of all sources by weight, none above ``max_repeats`` times its own words.

    ``sources`` has one row per source: ``source``, ``weight`` (positive) and
    ``source_size``.  Words that a source can't take are shared again by weight
    among the others: with sources in order of the rate at which they fill up,
    the final rate is the largest of the rates left after each has filled up.
    The catalogue of sources has one row per source, so ordering it is cheap.
    """
    cap = max_repeats * F.col("source_size")
    by_rate = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rate = rest / F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("rate", rate).withColumn("rate", F.max("rate").over(Window.partitionBy()))
            .withColumn("target", F.least(cap.cast("double"), F.col("rate") * F.col("weight"))).drop("rate"))


def _passes(target: float, size: int, max_repeats: int) -> int:
    return min(max_repeats, int(target // size)) if size else 0


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` gives a
    positive ``weight`` per ``source``.  Without it, the sources in code-point
    order (null last) weigh 1, 2, 3, 1, 2, 3 and so on.  ``size`` is the number
    of words; null and blank texts have none and are taken as often as whole
    passes over their source say.  A null source is a source like any other.
    Repeated rows are documents of their own.  The same rows and seed give the
    same number of documents of each length, drawn by a hash of ``doc_id``.
    """
    sizes = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(CELLS))
    cells = sizes.groupBy("source", "size", cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        sources = sources.withColumn("weight", place % 3 + 1)
    else:
        named = weights.select(F.col("source").alias("named"), "weight")
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = source_targets(sources, max_repeats).select(F.col("source").alias("of"), "source_size", "target")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        passes = _passes(target, total, max_repeats)
        extra = np.zeros(len(rows), np.int64)
        words = (rows["size"] > 0).to_numpy()
        if passes < max_repeats and total:
            extra[words] = fit_budget(rows["size"].to_numpy()[words], rows["n"].to_numpy()[words],
                                      round(target - passes * total))
        return rows.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]

    # One row per distinct length of a source reaches its task, never the documents.
    plans = (lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source")
             .applyInPandas(plan, "source string, size long, source_size long, target double, passes long, extra long"))
    plans = plans.withColumnsRenamed({"source": "of", "size": "length"})
    earlier = F.coalesce(F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    draws = (cells.withColumn("earlier", earlier).join(plans, same)
             .select("of", "length", F.col("cell").alias("in_cell"), "source_size", "target", "passes",
                     (F.col("extra") - F.col("earlier")).alias("draw")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    ranked = sizes.withColumn("cell", cell).withColumn("rank", rank)
    return (ranked.join(draws, same & (F.col("cell") == F.col("in_cell")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") + (F.col("rank") <= F.col("draw")).cast("long")).alias("copies")))


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of all document sources, weighted 1, 2, 3 in turn, takes of each document."""
    mix = mix_sources(read(spark, location, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
