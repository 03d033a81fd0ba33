"""Set operations on keyed evidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of ``df`` over ``cols`` (all columns when omitted), so later joins
    cannot multiply rows.  Deduplication merges map-side before the shuffle."""
    return (df.select(*cols) if cols else df).distinct()


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name with duplicates removed, once, after the union."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def flag_any(base: DataFrame, key: str, evidence: Sequence[DataFrame], out: str) -> DataFrame:
    """1 if the key appears in any evidence table, else 0 (never NULL)."""
    keys = union_distinct([e.select(key) for e in evidence]).withColumn(out, F.lit(1))
    return base.join(keys, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))
