"""Estimates that stay cheap over the whole history: sketches instead of exact distinct counts
and exact quantiles.

* distinct persons use HyperLogLog++ (``approx_count_distinct``), whose state
  per group is a few kilobytes whatever the group's size;
* quantiles use the Greenwald-Khanna summary of ``percentile_approx``, which
  returns values that occur in the data within a rank error of 1/accuracy.
Both merge map-side, so a group holding a large share of the rows is never
collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.operators.history import latest
from recordweave.plans import parts
from recordweave.plans.quality import email_domain
from recordweave.sources.tables import SourceTables

# Relative standard deviation of the distinct-person sketch (1%: estimates are
# within 5% with overwhelming probability).
PERSONS_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000
AGE_REFERENCE = dt.datetime(2017, 1, 1)
DAYS_PER_YEAR = 365.25
MICROS_PER_DAY = 86_400_000_000


def approx_headcount_by_term(spark: SparkSession, location: str) -> DataFrame:
    """Per term: exact distinct transactions and an estimate of distinct persons."""
    t = SourceTables(spark, location)
    tx = t.account_charges.select("term_code", "pidm", "tran_number").distinct()
    return tx.groupBy("term_code").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("pidm", PERSONS_RSD).cast("double").alias("persons"))


def age_in_years(birth: str = "bio_birth_date", reference: dt.datetime = AGE_REFERENCE):
    micros = F.timestamp_diff("MICROSECOND", F.col(birth), F.lit(reference).cast("timestamp_ntz"))
    return micros / F.lit(float(MICROS_PER_DAY)) / F.lit(DAYS_PER_YEAR)


def approx_age_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Age quartiles by student level (level of the latest term record), with exact person counts."""
    t = SourceTables(spark, location)
    level = latest(t.student_terms, ["pidm"], [F.col("term_code_eff").desc_nulls_last()]) \
        .select("pidm", "levl_code")
    bio = parts.bio_record(t).filter(F.col("bio_birth_date").isNotNull())
    ages = level.join(bio, "pidm").select("levl_code", age_in_years().alias("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return ages.groupBy("levl_code").agg(F.count(F.lit(1)).alias("n_persons"), q.alias("q")).select(
        "levl_code", "n_persons", F.col("q")[0].alias("age_p25"), F.col("q")[1].alias("age_p50"),
        F.col("q")[2].alias("age_p75"))


TOP_DOMAINS = 20


def approx_top_email_domains(spark: SparkSession, location: str, k: int = TOP_DOMAINS) -> DataFrame:
    """The ``k`` most frequent e-mail domains and their row counts.

    Counts are exact and cheap: the aggregate merges map-side into one row per
    domain and task, and only the top ``k`` rows reach the driver.
    """
    t = SourceTables(spark, location)
    counts = t.emails.select(email_domain().alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("domain").asc_nulls_last()).limit(k)


# SQL (DuckDB dialect) stating what approx_top_email_domains returns: exact counts, top 20.
APPROX_TOP_EMAIL_DOMAINS_SQL = r"""SELECT domain, CAST(count(*) AS DOUBLE) AS est_rows FROM (
  SELECT CASE WHEN position('@' IN email_address) > 0
    THEN lower(regexp_replace(string_split(email_address, '@')[-1], '^\s+|\s+$', '', 'g')) END AS domain
  FROM emails)
GROUP BY domain ORDER BY est_rows DESC, domain ASC NULLS LAST LIMIT 20"""
