"""Fixed output layouts: ordered, typed columns with constants and placeholders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_layout(df: DataFrame, layout: Iterable[tuple[str, str]]) -> DataFrame:
    """Select, cast and order columns exactly as ``layout`` lists them ((name, type) pairs)."""
    return df.select(*[F.col(name).cast(typ).alias(name) for name, typ in layout])


def with_constants(df: DataFrame, values: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add columns holding one typed constant each: ``{name: (value, type)}``."""
    return df.select("*", *[F.lit(v).cast(t).alias(n) for n, (v, t) in values.items()])


def with_placeholders(df: DataFrame, fields: Iterable[str], value=None, typ: str = "string") -> DataFrame:
    """Add fields that have no source, all holding ``value`` (NULL text by default)."""
    return df.select("*", *[F.lit(value).cast(typ).alias(n) for n in fields])
