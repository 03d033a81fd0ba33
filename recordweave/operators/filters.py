"""Row filters: cohort restriction, current rows and code predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(df: DataFrame, change_col: str = "change_ind") -> DataFrame:
    """Keep the current version of each record: the rows whose change indicator is NULL."""
    return df.filter(F.col(change_col).isNull())


def restrict(df: DataFrame, members: DataFrame, key: str = "pidm",
             members_key: str | None = None) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``members`` (a semi join; no columns added)."""
    mk = members_key or key
    m = members.select(F.col(mk).alias(key))
    return df.join(m, key, "left_semi")


def where_code(df: DataFrame, col: str, codes: Iterable[str], keep_null: bool = False) -> DataFrame:
    """Keep rows whose code is one of ``codes``, compared exactly; NULL only with ``keep_null``."""
    cond = F.col(col).isin(list(codes))
    if keep_null:
        cond = F.col(col).isNull() | cond
    return df.filter(cond)


def where_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """Case-insensitive ends-with test, with no trimming, so a trailing space fails."""
    return df.filter(F.lower(F.col(col)).endswith(suffix.lower()))
