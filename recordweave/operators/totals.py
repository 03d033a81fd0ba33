"""Running totals over long histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, at: str, then: Sequence[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of a key up to each row, by ``at``, then ``then``.

    Rows are sorted within days of the timestamp ``at`` only, and the sums of
    earlier days are added, so that no task sorts the whole history of a key.
    """
    rows = df.withColumn("__day", F.to_date(at))
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "__day").agg(F.sum(value).alias("__sum"))
            .select(key, "__day", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")))
    within = Window.partitionBy(key, "__day").orderBy(at, *then).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("__within", F.sum(value).over(within)).join(days, [key, "__day"])
            .select(*df.columns, (F.col("__before") + F.col("__within")).alias(name)))
