"""History tables: rank the versions of a record and take the latest one per key.

``latest`` is a ``row_number() == 1`` filter, which Catalyst turns into a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: each
map task keeps one row per key, so even a key that holds a large share of the
rows ships only one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def rank_history(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 name: str = "rn") -> DataFrame:
    """Number each key's rows from 1 in ``order`` (give descending orders explicitly)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
           where: Column | None = None) -> DataFrame:
    """The first row per key in ``order``, all columns taken from that one row.

    ``where`` filters before ranking, so a row that fails it can never win.
    Put enough tie-breaking columns in ``order`` to make the choice unique.
    """
    if where is not None:
        df = df.filter(where)
    return rank_history(df, keys, order, "__rn").filter(F.col("__rn") == 1).drop("__rn")


# Directions accepted by :func:`latest_by_kind`.
DIRECTIONS = ("asc_nulls_first", "asc_nulls_last", "desc_nulls_first", "desc_nulls_last")


def _sort_key(df: DataFrame, col: Column | str, direction: str) -> list[Column]:
    """Struct fields whose ascending order is ``direction`` on ``col``, NULL placement included."""
    from pyspark.sql.types import DateType, NumericType, TimestampNTZType

    from recordweave.functions.codes import epoch_micros
    c = F.col(col) if isinstance(col, str) else col
    if direction not in DIRECTIONS:
        raise ValueError(direction)
    if direction.startswith("desc"):
        typ = df.select(c).schema.fields[0].dataType
        if isinstance(typ, NumericType):
            value = -c
        elif isinstance(typ, TimestampNTZType):
            value = -epoch_micros(c)
        elif isinstance(typ, DateType):
            value = -F.datediff(c, F.lit("1970-01-01"))
        else:
            raise TypeError(f"descending order on {typ.simpleString()} is not supported")
    else:
        value = c
    null_rank = c.isNotNull() if direction.endswith("nulls_first") else c.isNull()
    return [null_rank, value]


def latest_by_kind(df: DataFrame, key: str, kinds: dict[str, Column],
                   order: Sequence[tuple[Column | str, str]], fields: dict[str, Column | str]) -> DataFrame:
    """For each key and each kind, the first row of that kind in ``order``, in one aggregate.

    ``kinds`` maps an output prefix to the condition a row must meet for that
    kind; ``fields`` maps output names to columns of the chosen row.  The
    result has ``key`` and ``<prefix>_<field>`` for every kind, NULL when the
    key has no row of a kind.  One scan and one shuffle serve every kind, and
    the aggregate merges map-side, so a key with a very long history ships one
    partial row per task.  Put enough columns in ``order`` to make the choice unique.
    """
    keys: list[Column] = []
    for col, direction in order:
        keys.extend(_sort_key(df, col, direction))
    ordering = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    value = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(n) for n, v in fields.items()])
    aggs = [F.min_by(value, F.when(cond, ordering)).alias(prefix) for prefix, cond in kinds.items()]
    picked = df.groupBy(key).agg(*aggs)
    return picked.select(key, *[F.col(f"{prefix}.{n}").alias(f"{prefix}_{n}")
                                for prefix in kinds for n in fields])
