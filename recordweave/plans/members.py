"""The study cohort: who gets a row, and with which current name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG, ExtractConfig
from recordweave.operators.filters import current_rows, restrict
from recordweave.operators.history import latest
from recordweave.operators.joins import crosswalk
from recordweave.sources.tables import SourceTables


def current_names(t: SourceTables) -> DataFrame:
    """One current name row per pidm (change indicator NULL).

    A pidm is expected to have exactly one such row; if it has several, the
    most recently touched one wins, then the smallest name, so the choice is
    stable and the row count never multiplies.
    """
    names = current_rows(t.person_names)
    return latest(names, ["pidm"], [
        F.col("activity_date").desc_nulls_last(), F.col("last_name").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(), F.col("mi").asc_nulls_last(),
        F.col("id").asc_nulls_last(), F.col("entity_ind").asc_nulls_last(),
    ])


def cohort_members(t: SourceTables) -> DataFrame:
    """Current cohort members: study_cohort pidms that have a current name row.

    Returns ``pidm`` and ``study_id``.  The semi join leaves the result
    hash-partitioned on ``pidm``, which every later per-person join reuses.
    """
    current = current_rows(t.person_names).select("pidm")
    return restrict(t.study_cohort.select("pidm", "study_id"), current, "pidm")


def named_members(t: SourceTables) -> DataFrame:
    """Current cohort members with their current name: ``pidm``, ``study_id``, ``first_name``,
    ``mi`` and ``last_name``, from one scan of the name table."""
    names = current_names(t).select("pidm", "first_name", "mi", "last_name")
    return t.study_cohort.select("pidm", "study_id").join(names, "pidm")


def listed_cohort(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """A cohort from a list of ``pidm`` and a mapping of ``pidm`` to ``study_id``.

    The study ID is NULL where unmapped, and the smallest where a pidm is mapped to several.
    """
    ids = mapping.groupBy("pidm").agg(F.min("study_id").alias("study_id"))
    return crosswalk(members.select("pidm").distinct(), ids, "pidm", "pidm", "study_id", "study_id")


def cohort_scoped(t: SourceTables) -> SourceTables:
    """Keep only rows of study members in every person table, before rows are reduced per person.

    The semi joins carry no hint: adaptive execution broadcasts the members'
    keys when they turn out to be few and shuffles them on ``pidm`` otherwise,
    the partitioning that the per-person steps need anyway.
    """
    return t.restricted(t.study_cohort.select("pidm"), PERSON_HISTORY_TABLES)


# Tables whose rows are reduced per person before joining to the cohort.
PERSON_HISTORY_TABLES = ("person_names", "person_bio", "visa_history", "account_charges", "student_terms",
                         "school_history", "race_reports", "addresses", "phones", "emails")


def cohort_tables(spark: SparkSession, location: str, cfg: ExtractConfig = DEFAULT_CONFIG) -> SourceTables:
    """The source tables of ``location``, kept to the cohort."""
    return cohort_scoped(SourceTables(spark, location))


def attach(members: DataFrame, *parts: DataFrame) -> DataFrame:
    """Left-join per-person parts (one row per pidm each) to the members."""
    out = members
    for p in parts:
        out = out.join(p, "pidm", "left")
    return out
