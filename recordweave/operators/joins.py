"""Joins: enrichment of a base by per-person parts, code lookups, pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_key: str,
           values: Mapping[str, str]) -> DataFrame:
    """Attach descriptions from a code table; unknown and NULL codes keep their row with NULLs.

    ``values`` maps dimension columns to output names.  The dimension is first
    reduced to one row per code (the smallest non-NULL value wins, so a code
    listed twice cannot multiply rows); adaptive execution broadcasts it if it is small.
    """
    d = (dim.groupBy(F.col(dim_key).alias("__code"))
         .agg(*[F.min(F.col(c)).alias(out) for c, out in values.items()]))
    return df.join(d, F.col(on) == F.col("__code"), "left").drop("__code")


def enrich(base: DataFrame, parts: Sequence[DataFrame], key: str = "pidm") -> DataFrame:
    """Left-join each part to ``base`` on ``key``; base rows without a match are kept.

    Every part must hold at most one row per key, so the joins cannot multiply
    rows.  All parts are keyed the same way, so after their own aggregation or
    window they are already hash-partitioned on the key and the chain of joins
    adds no further exchange.
    """
    out = base
    for p in parts:
        out = out.join(p, key, "left")
    return out


def crosswalk(df: DataFrame, mapping: DataFrame, key: str, mapping_key: str,
              mapping_value: str, out: str) -> DataFrame:
    """Map an internal key to an external identifier, NULL when unmapped (type kept as stored)."""
    m = mapping.select(F.col(mapping_key).alias(key), F.col(mapping_value).alias(out))
    return df.join(m, key, "left")


def flatten(df: DataFrame, key: str, code: str, categories: Mapping[str, str],
            value: Column | str) -> DataFrame:
    """One row per key with one column per category code, in a single aggregate.

    A column holds ``value`` of a row with that code (the largest if several
    differ) and NULL when the key has no such row.  Partial aggregation
    collapses each key map-side, so a hot key costs one row per task.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.max(F.when(F.col(code) == F.lit(c), v)).alias(name) for c, name in categories.items()]
    return df.groupBy(key).agg(*aggs)
