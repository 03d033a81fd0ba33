"""Curated ingest: each raw export read with its declared schema, re-sent copies removed.

A curated table holds the distinct rows of its source -- every column,
list values included, compared as stored -- with the same names, types and
values.  Every run writes a table whole as a new version, and
:func:`curated_table` reads the newest, so a rerun after a stop replaces it
entirely without removing any file.  Counts of the written rows are read back from
what was written, not recomputed from the source.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from recordweave.session import job_folder
from recordweave.sources.schemas import SCHEMAS, SOURCE_TABLES
from recordweave.sources.tables import load


def curated_table(spark: SparkSession, name: str, target: str) -> DataFrame:
    """The newest version of a table that :func:`ingest` wrote to ``target``."""
    files = spark.read.schema(SCHEMAS[name]).parquet(f"{target.rstrip('/')}/{name}").inputFiles()
    newest = max(re.search(r"/version=(\d+)/", file)[1] for file in files)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{target.rstrip('/')}/{name}/version={newest}")


def ingest_table(spark: SparkSession, name: str, location: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Write the distinct rows of one source table as a new version in ``<target>/<name>``; return its counts row."""
    raw = load(spark, name, location, fmt)
    out = f"{target.rstrip('/')}/{name}/version={time.time_ns():020d}"
    raw.distinct().write.parquet(out)
    read = raw.count()
    written = spark.read.schema(SCHEMAS[name]).parquet(out).count()
    return spark.createDataFrame([(name, read, written, read - written)],
                                 "table_name string, rows_read bigint, rows_written bigint, repeated_rows bigint")


def ingest(spark: SparkSession, location: str, target: str,
           tables: Sequence[str] = SOURCE_TABLES, fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Ingest every source table into ``target``; one counts row per table."""
    # Tables are independent jobs; submitting several at once keeps the cluster busy while a
    # small table's job finishes.  Spark schedules concurrent jobs from different threads.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        rows = list(pool.map(lambda name: ingest_table(spark, name, location, target, fmt), tables))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def source_ingest(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Curate the twelve source tables (declared schemas, exact copies removed) and report counts.

    ``target`` defaults to a folder under the shared checkpoint folder that belongs to ``location``.
    """
    return ingest(spark, location, target or job_folder(spark, "curated", location))


def curated_counts_sql() -> str:
    """SQL (DuckDB dialect) stating the counts of :func:`source_ingest`."""
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
        for t in SOURCE_TABLES)


SOURCE_INGEST_SQL = curated_counts_sql()

__all__ = ["curated_table", "ingest", "ingest_table", "source_ingest", "SOURCE_INGEST_SQL"]
