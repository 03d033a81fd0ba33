"""Recoding and formatting expressions.

All of these build JVM-side expressions, so they stay inside whole-stage code
generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(col: Column | str, mapping: Mapping, default=None, numeric: bool = False) -> Column:
    """First equal key wins; no match gives ``default`` (NULL unless given).

    Keys compare exactly, so string codes are case-sensitive.  A ``None`` key
    matches NULL, as a decode does.  With ``numeric`` a text code is read as a
    number first (spaces ignored, malformed text NULL) and compared with
    numeric keys, so ' 2' and '2.0' both match 2.
    """
    c = as_number(col) if numeric else _col(col)
    expr = None
    for key, value in mapping.items():
        cond = c.isNull() if key is None else (c == F.lit(key))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def fill(col: Column | str, default) -> Column:
    """Replace NULL with ``default``."""
    return F.coalesce(_col(col), F.lit(default))


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered rules: the value of the first condition that is true; unknown counts as false."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if default is not None else expr


def present(col: Column | str, value=1) -> Column:
    """``value`` when the input is present, otherwise NULL (never 0)."""
    return F.when(_col(col).isNotNull(), F.lit(value))


def date_parts(col: Column | str, prefix: str) -> list[Column]:
    """Calendar month, day and year of a timestamp, as ints named ``<prefix>_month`` etc."""
    c = _col(col)
    return [
        F.month(c).cast("int").alias(f"{prefix}_month"),
        F.dayofmonth(c).cast("int").alias(f"{prefix}_day"),
        F.year(c).cast("int").alias(f"{prefix}_year"),
    ]


def after(col: Column | str, cutoff: dt.datetime) -> Column:
    """Strictly later than ``cutoff``; the time of day counts, so one second later is after."""
    return _col(col) > F.lit(cutoff).cast("timestamp_ntz")


def concat_present(*cols: Column | str, skip_empty: bool = False) -> Column:
    """Concatenate with no separator, skipping NULL parts; NULL when every part is missing.

    With ``skip_empty`` an empty string counts as missing too.
    """
    parts = [_col(c) for c in cols]
    if skip_empty:
        parts = [F.nullif(p, F.lit("")) for p in parts]
        return F.nullif(F.concat_ws("", *parts), F.lit(""))
    all_null = None
    for p in parts:
        all_null = p.isNull() if all_null is None else (all_null & p.isNull())
    return F.when(~all_null, F.concat_ws("", *parts))


def count_present(*cols: Column | str) -> Column:
    """Number of inputs that are not NULL."""
    total = F.lit(0)
    for c in cols:
        total = total + _col(c).isNotNull().cast("int")
    return total


def as_number(col: Column | str) -> Column:
    """Read a text code as a number, surrounding spaces ignored; malformed text gives NULL."""
    return F.trim(_col(col)).try_cast("decimal(38,10)")


def lower_text(col: Column | str) -> Column:
    """Lower-case by Unicode rules, without trimming."""
    return F.lower(_col(col))


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, from its calendar fields.

    No session time zone is involved, so the value orders timestamps exactly.
    """
    ts = _col(col)
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("long")
    return days * 86_400_000_000 + seconds * 1_000_000 + F.date_format(ts, "SSSSSS").cast("long")
