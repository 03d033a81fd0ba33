"""Grouping persons by shared values, and connected groups over shared values.

Neither operator emits pairs: a group is described by its smallest member and
its size, and links are stars around the smallest member, so a value shared
by a very large number of persons costs linear, not quadratic, work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.session import cut_lineage


def shared_value_groups(keyed: DataFrame, entity: str = "pidm", value: str = "value") -> DataFrame:
    """Entities whose ``value`` is shared with at least one other distinct entity.

    Returns ``entity``, ``group_pidm`` (smallest entity with that value) and
    ``group_size`` (distinct entities with it).  The distinct step and the
    per-value aggregate are both partial aggregations; the join back is on
    the value, where adaptive execution splits a skewed value's partition.
    """
    pairs = keyed.select(entity, value).filter(F.col(value).isNotNull()).distinct()
    groups = (pairs.groupBy(value).agg(F.min(entity).alias("group_pidm"),
                                       F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return pairs.join(groups, value).select(entity, "group_pidm", "group_size")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # For every node u: link each strictly larger neighbour to the smallest of u's closed neighbourhood.
    sym = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = sym.join(m, "src").filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    # For every node u with smaller neighbours: link u and those neighbours to the smallest of them.
    # ``e`` is oriented src > dst, so dst ranges over u's smaller neighbours.
    m = e.groupBy("src").agg(F.min("dst").alias("m"))
    j = e.join(m, "src")
    out = j.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("src"), F.col("m").alias("dst")))
    return _undirected(out)


def _differs(a: DataFrame, b: DataFrame) -> bool:
    """Whether two distinct edge sets differ, from one full outer join on the edge."""
    j = a.withColumn("__a", F.lit(True)).join(b.withColumn("__b", F.lit(True)), ["src", "dst"], "full_outer")
    return j.filter(F.col("__a").isNull() | F.col("__b").isNull()).limit(1).count() > 0


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``src``/``dst`` long columns.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    the edge set is a set of stars around each component's smallest node; the
    number of rounds grows with the logarithm of the component size, not with
    the length of the longest chain.  Each round is checkpointed to the shared
    folder, cutting the lineage so that lost executors recompute one round at
    most.  Returns ``node``, ``component`` (smallest node) for every node that
    has at least one edge.
    """
    e = cut_lineage(_undirected(edges))
    changed = True
    while changed:
        nxt = cut_lineage(_small_star(_large_star(e)))
        changed = _differs(e, nxt)
        e = nxt
    leaves = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = e.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return leaves.unionByName(roots)
