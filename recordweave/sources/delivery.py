"""A delivery of the study from end to end: who is held back, the file, and a copy to compare the next one with."""

from __future__ import annotations

import datetime as dt
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.functions.codes import strip_space
from recordweave.plans.extract import STUDENT_EXTRACT_SQL, student_extract_of
from recordweave.plans.layout import LAYOUT
from recordweave.plans.links import STRIP_SQL
from recordweave.plans.members import cohort_members, cohort_scoped
from recordweave.session import job_folder
from recordweave.sources.export import read_extract, write_extract
from recordweave.sources.tables import SourceTables


def delivery_reasons(t: SourceTables) -> DataFrame:
    """Every member of ``study_cohort`` (``pidm``, ``study_id``) with the ``reason`` for holding it back; null for none."""
    members = t.study_cohort.select("pidm", "study_id", strip_space(F.col("study_id")).alias("stripped"))
    named = cohort_members(t).select("pidm", F.lit(True).alias("named"))
    shared = (members.filter("stripped <> ''").groupBy("stripped").agg(F.count_distinct("pidm").alias("holders")).filter("holders > 1"))
    reason = (F.when(F.col("named").isNull(), "no_name").when(F.coalesce("stripped", F.lit("")) == "", "no_study_id")
              .when(F.col("holders").isNotNull(), "shared_study_id"))
    return members.join(named, "pidm", "left").join(shared, "stripped", "left").select("pidm", "study_id", reason.alias("reason"))


def deliver(t: SourceTables, folder: str, delivered_on: dt.date) -> DataFrame:
    """Write the delivery of ``delivered_on`` under ``folder`` and account for every member.

    ``folder`` gets the comma-separated ``file``, a ``copy`` with column types
    and the members ``held`` with their reason, each in a folder of that date.
    Delivering again for the same date adds a newer run, which takes the place
    of the earlier one: see :func:`delivered`.
    """
    run = f"date={delivered_on.isoformat()}/run={time.time_ns():020d}"
    reasons = delivery_reasons(t)
    reasons.filter("reason IS NOT NULL").write.parquet(f"{folder}/held/{run}")
    held = t.spark.read.parquet(f"{folder}/held/{run}")
    cohort = t.study_cohort.join(held, "pidm", "left_anti")
    student_extract_of(cohort_scoped(t.with_table("study_cohort", cohort))).write.parquet(f"{folder}/copy/{run}")
    write_extract(t.spark.read.parquet(f"{folder}/copy/{run}"), f"{folder}/file/{run}")
    file = read_extract(t.spark, f"{folder}/file/{run}")
    filled = sum((F.col(c).isNotNull().cast("int") for c in file.columns), F.lit(0))
    counted = file.select(F.col("StudentID").alias("pidm"), filled.alias("filled_fields"))
    return (t.study_cohort.select("pidm", "study_id").join(held.select("pidm", "reason"), "pidm", "left").join(counted, "pidm", "left")
            .select(F.col("pidm").alias("StudentID"), F.col("study_id").alias("StudyID"),
                    F.when(F.col("reason").isNull(), "delivered").otherwise("held").alias("outcome"), "reason", "filled_fields"))


def delivered(spark: SparkSession, folder: str, delivered_on: dt.date | None = None) -> DataFrame:
    """The extract as delivered under ``folder`` on a date, by default the latest."""
    files = spark.read.parquet(f"{folder}/copy").inputFiles()
    runs = {re.search(r"/date=([0-9-]+)/run=\d+", f)[0] for f in files}
    if delivered_on:
        runs = {r for r in runs if r.startswith(f"/date={delivered_on.isoformat()}/")}
    if not runs:
        raise ValueError(f"no delivery of {delivered_on} in {folder}")
    return spark.read.parquet(f"{folder}/copy{max(runs)}")


def study_delivery(spark: SparkSession, location: str, folder: str | None = None, delivered_on: dt.date | None = None) -> DataFrame:
    """Deliver the study: one row per member, delivered or held back with the reason, and the fields filled in the file.

    Members without a current name, without a study ID or with one that others
    hold too are held back.  ``folder`` keeps all deliveries, by default one
    folder for each source location; the date is today's unless given.
    """
    return deliver(SourceTables(spark, location), folder or job_folder(spark, "deliveries", location), delivered_on or dt.date.today())


def _delivery_sql() -> str:
    filled = " + ".join(f"CASE WHEN CAST({name} AS VARCHAR) <> '' THEN 1 ELSE 0 END" for name, _ in LAYOUT)
    return f"""WITH x AS ({STUDENT_EXTRACT_SQL}), n AS (SELECT StudentID, CAST({filled} AS INTEGER) AS filled FROM x),
s AS (SELECT pidm, study_id, {STRIP_SQL.format('study_id')} AS stripped FROM study_cohort),
r AS (SELECT pidm, study_id, CASE WHEN pidm NOT IN (SELECT pidm FROM person_names WHERE change_ind IS NULL) THEN 'no_name'
    WHEN coalesce(stripped, '') = '' THEN 'no_study_id'
    WHEN stripped IN (SELECT stripped FROM s GROUP BY stripped HAVING count(*) > 1) THEN 'shared_study_id' END AS reason FROM s)
SELECT pidm AS StudentID, study_id AS StudyID, CASE WHEN reason IS NULL THEN 'delivered' ELSE 'held' END AS outcome, reason,
  CASE WHEN reason IS NULL THEN filled END AS filled_fields
FROM r LEFT JOIN n ON n.StudentID = r.pidm"""


# SQL (DuckDB dialect) stating how a delivery accounts for the members.
STUDY_DELIVERY_SQL = _delivery_sql()
