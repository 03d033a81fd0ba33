"""Reading the tables that these operators work on, and joining them with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.session import cut_lineage

# A relation is broadcast only after counting at most this many rows of one or two longs (64 MB).
BROADCAST_ROWS = 4_000_000


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` of ``location``, a file or a folder of part files."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def checked(df: DataFrame) -> DataFrame:
    """``df`` (one or two longs a row) written once, with a broadcast hint if it is small enough; else joins shuffle."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
