"""Loading the source tables by logical name, with declared schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators.history import rank_history
from recordweave.sources.schemas import RECORDED_AT, SCHEMAS


def load(spark: SparkSession, name: str, location: str, fmt: str = "parquet", like: str | None = None) -> DataFrame:
    """Read one source table from ``location`` with its declared schema.

    ``location`` is a folder holding ``<name>.parquet`` (a file or a folder of
    part files); ``fmt='csv'`` reads ``<name>.csv`` with a header and the same
    schema, never inferring types.  ``like`` names the table whose schema a further copy has.
    """
    schema = SCHEMAS[like or name]
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", "true").option("escape", '"')
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return reader.format(fmt).load(path)


class SourceTables:
    """The source tables of one extract, found by logical name.

    Tables load lazily and are read once per instance.  ``frames`` overrides
    or supplies tables directly (for example curated or in-memory ones); a table
    that is neither on disk nor supplied is an error unless ``empty_missing``
    is set, in which case it is an empty table with the declared schema.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet",
                 empty_missing: bool = False):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.empty_missing = empty_missing
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "SourceTables":
        return cls(spark, None, frames, empty_missing=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is not None:
                self._frames[name] = load(self.spark, name, self.location, self.fmt)
            elif self.empty_missing:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                raise KeyError(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def as_of(self, instant: dt.datetime) -> "SourceTables":
        """The tables as they stood at ``instant``: rows recorded later are left out.

        The code book is a reference table and is kept whole.  The name recorded last by then is
        a person's current one, though a later change may have superseded it since.
        """
        cutoff = F.lit(instant).cast("timestamp_ntz")
        frames = {"code_book": self["code_book"]}
        for name, column in RECORDED_AT.items():
            if name != "code_book":
                frames[name] = self[name].filter(F.col(column) <= cutoff)
        newest = [F.col("activity_date").desc(), F.col("change_ind").asc_nulls_first(), "last_name", "first_name", "mi", "id"]
        names = rank_history(frames["person_names"], ["pidm"], newest, "age")
        superseded = F.when(F.col("age") > 1, F.coalesce("change_ind", F.lit("N")))
        frames["person_names"] = names.withColumn("change_ind", superseded).drop("age")
        return SourceTables(self.spark, None, frames)

    def with_table(self, name: str, rows: DataFrame) -> "SourceTables":
        """The same tables with ``rows`` in place of table ``name``."""
        return SourceTables(self.spark, self.location, self._frames | {name: rows}, self.fmt, self.empty_missing)

    def restricted(self, keys: DataFrame, names: tuple[str, ...]) -> "SourceTables":
        """The tables ``names`` kept to rows whose pidm is in ``keys``; others unchanged.

        The planner decides from their size whether the keys are broadcast.
        """
        frames = {n: self[n] for n in SCHEMAS if n not in names}
        for n in names:
            frames[n] = self[n].join(keys, "pidm", "left_semi")
        return SourceTables(self.spark, None, frames)


def tables(spark: SparkSession, location: str) -> SourceTables:
    return SourceTables(spark, location)
