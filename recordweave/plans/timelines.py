"""How members' student records and enrolment develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.operators.filters import restrict
from recordweave.plans import person, rules
from recordweave.plans.members import cohort_members, cohort_tables
from recordweave.sources.tables import SourceTables


def record_timeline_of(t: SourceTables) -> DataFrame:
    records = restrict(t.student_terms, cohort_members(t).select("pidm"), "pidm").dropDuplicates(["pidm", "term_code_eff"])
    known = records.select("pidm", F.col("term_code_eff").alias("from_term"), F.col("activity_date").alias("known_from"))
    later = known.toDF("pidm", "next_term", "next_known")
    # From the moment both are known, a record of a later term limits this one.  A person has at most one record a term.
    limits = (known.join(later, "pidm").filter(F.col("next_term") > F.col("from_term"))
              .select("pidm", "from_term", F.greatest("known_from", "next_known").alias("known_from"), "next_term"))
    moments = (known.withColumn("next_term", F.lit(None).cast("string")).unionByName(limits)
               .groupBy("pidm", "from_term", "known_from").agg(F.min("next_term").alias("next_term")))
    order = Window.partitionBy("pidm", "from_term").orderBy("known_from")
    before = F.min("next_term").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = moments.withColumn("before_term", before)
    starts = F.lag("known_from").over(order).isNull() | ~F.col("before_term").eqNullSafe(F.lag("before_term").over(order))
    spans = (spans.withColumn("starts", starts).filter("starts").withColumn("known_until", F.lead("known_from").over(order)))
    codes = records.select("pidm", F.col("term_code_eff").alias("from_term"), "resd_code", "levl_code", "styp_code")
    return spans.join(codes, ["pidm", "from_term"]).select(
        F.col("pidm").alias("StudentID"), "from_term", "before_term", "known_from", "known_until",
        rules.residency_class("resd_code").alias("ResidentofState"), "levl_code", "styp_code")


def record_timeline(spark: SparkSession, location: str) -> DataFrame:
    """For which terms each student record applied, as known at any moment.

    A record applies from its term until the next one known by then.  A record
    entered late therefore shortens an earlier one only from its own entry on,
    and what an earlier delivery said can be looked up.
    """
    return record_timeline_of(cohort_tables(spark, location))


def enrolment_survival_of(t: SourceTables) -> DataFrame:
    members = restrict(t.study_cohort.select("pidm", "selection"), cohort_members(t).select("pidm"), "pidm")
    code = F.col("term_code")
    terms = t.account_charges.filter(code.rlike("^[0-9]{6}$") & (F.length(code) == 6) & (code != "999999"))
    spans = terms.groupBy("pidm").agg(F.min(code.substr(1, 4)).cast("int").alias("first"), F.max(code.substr(1, 4)).cast("int").alias("last"))
    stays = members.join(spans, "pidm").groupBy("selection", "last", (F.col("last") - F.col("first") + 1).alias("years")).agg(
        F.count(F.lit(1)).alias("members"))
    # From here on there is a row for each selection, last year and length of stay, not for each member.
    ongoing = F.col("last") == F.max("last").over(Window.partitionBy())
    ends = stays.withColumn("ongoing", ongoing).groupBy("selection", "years").agg(
        F.coalesce(F.sum(F.when(~F.col("ongoing"), F.col("members"))), F.lit(0)).alias("left_study"),
        F.coalesce(F.sum(F.when(F.col("ongoing"), F.col("members"))), F.lit(0)).alias("still_enrolled"))
    every = ends.groupBy("selection").agg(F.max("years").alias("most")).select("selection", F.explode(F.sequence(F.lit(1), "most")).alias("years"))
    ends = every.join(ends.withColumnRenamed("selection", "its_selection").withColumnRenamed("years", "its_years"),
                      F.col("selection").eqNullSafe(F.col("its_selection")) & (F.col("years") == F.col("its_years")), "left").fillna(0, ["left_study", "still_enrolled"])
    year = Window.partitionBy("selection").orderBy("years")
    at_risk = F.sum(F.col("left_study") + F.col("still_enrolled")).over(year.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ends = ends.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("left_study") / F.col("at_risk")).over(year.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ends.select("selection", F.col("years").alias("year_of_study"), "at_risk", "left_study", "still_enrolled", survival.alias("survival"))


def enrolment_survival(spark: SparkSession, location: str) -> DataFrame:
    """The share of each entering group that stays enrolled for so many years.

    A Kaplan-Meier estimate: members still enrolled in the latest year count as
    long as they have been followed, not as having left.
    """
    return enrolment_survival_of(cohort_tables(spark, location))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what the jobs return.
# ---------------------------------------------------------------------------

RECORD_TIMELINE_SQL = f"""WITH members AS ({person.COHORT_MEMBERS_SQL}),
r AS (SELECT DISTINCT s.* FROM student_terms s JOIN members USING (pidm)),
moments AS (SELECT DISTINCT a.pidm, a.term_code_eff, b.activity_date AS moment
  FROM r a JOIN r b ON b.pidm = a.pidm AND b.activity_date >= a.activity_date),
bounds AS (SELECT m.*, (SELECT min(q.term_code_eff) FROM r q WHERE q.pidm = m.pidm AND q.term_code_eff > m.term_code_eff
    AND q.activity_date <= m.moment) AS before_term FROM moments m),
spans AS (SELECT pidm, term_code_eff, before_term, min(moment) AS known_from FROM bounds GROUP BY ALL)
SELECT pidm AS StudentID, term_code_eff AS from_term, before_term, known_from,
  lead(known_from) OVER (PARTITION BY pidm, term_code_eff ORDER BY known_from) AS known_until,
  {person.RESIDENCY_CASE_SQL} AS ResidentofState, levl_code, styp_code
FROM spans JOIN r USING (pidm, term_code_eff)"""

ENROLMENT_SURVIVAL_SQL = f"""WITH RECURSIVE members AS ({person.COHORT_MEMBERS_SQL}),
y AS (SELECT a.pidm, c.selection, max(CAST(substr(term_code, 1, 4) AS INTEGER)) AS last_year,
    max(CAST(substr(term_code, 1, 4) AS INTEGER)) - min(CAST(substr(term_code, 1, 4) AS INTEGER)) + 1 AS years
  FROM account_charges a JOIN members USING (pidm) JOIN study_cohort c USING (pidm)
  WHERE regexp_full_match(term_code, '[0-9]{{6}}') AND term_code <> '999999' GROUP BY a.pidm, c.selection),
k AS (SELECT selection, CAST(unnest(range(1, max(years) + 1)) AS INTEGER) AS year_of_study FROM y GROUP BY selection),
n AS (SELECT k.selection, k.year_of_study, count(*) FILTER (WHERE years >= year_of_study) AS at_risk,
    count(*) FILTER (WHERE years = year_of_study AND last_year < (SELECT max(last_year) FROM y)) AS left_study,
    count(*) FILTER (WHERE years = year_of_study AND last_year = (SELECT max(last_year) FROM y)) AS still_enrolled
  FROM k JOIN y ON y.selection = k.selection GROUP BY ALL),
s AS (SELECT *, 1 - left_study / at_risk AS survival FROM n WHERE year_of_study = 1
  UNION ALL SELECT n.*, s.survival * (1 - n.left_study / n.at_risk) FROM s JOIN n ON n.selection = s.selection AND n.year_of_study = s.year_of_study + 1)
SELECT selection, year_of_study, at_risk, left_study, still_enrolled, survival FROM s"""
