"""Tables derived from the extract for analysis: a panel of terms, and counts that are safe to share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.operators.filters import restrict
from recordweave.plans import parts, person, rules
from recordweave.plans.members import attach, cohort_members, cohort_tables
from recordweave.session import cut_lineage
from recordweave.sources.tables import SourceTables

# Fewest members that one row of a research release may stand for.
SMALLEST_GROUP = 10

UNKNOWN_YEAR = -1

MONEY = "decimal(22,2)"


def member_term_panel_of(t: SourceTables) -> DataFrame:
    members = cohort_members(t).select("pidm")
    # Re-sent transactions go first; their key also spreads an account with very many of them.  Members are
    # picked from the totals, since a join on pidm would gather such an account in one task.
    charges = t.account_charges.select("pidm", "tran_number", "term_code", "amount").dropDuplicates(["pidm", "tran_number"])
    amount, none = F.col("amount"), F.lit(0).cast(MONEY)
    totals = charges.groupBy("pidm", "term_code").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), none).cast(MONEY).alias("charges"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), none).cast(MONEY).alias("credits"))
    terms = restrict(totals, members, "pidm")
    # Records and terms of a person in one sequence: the last record met is the one in force.
    record = F.struct(F.col("term_code_eff").alias("record_term"), "levl_code", "styp_code", "resd_code")
    records = restrict(t.student_terms, members, "pidm").select(
        "pidm", F.col("term_code_eff").alias("term_code"), record.alias("record"))
    sequence = records.unionByName(terms, allowMissingColumns=True)
    so_far = (Window.partitionBy("pidm").orderBy("term_code", F.col("record").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sequence.withColumn("in_force", F.last("record", ignorenulls=True).over(so_far))
            .filter(F.col("transactions").isNotNull())
            .select(F.col("pidm").alias("StudentID"), "term_code", "in_force.record_term", "in_force.levl_code",
                    "in_force.styp_code", rules.residency_class(F.col("in_force.resd_code")).alias("ResidentofState"),
                    "transactions", "charges", "credits"))


def member_term_panel(spark: SparkSession, location: str) -> DataFrame:
    """Each member's terms with account activity: the student record in force and the term's charges.

    A record is in force from its effective term until the next one, so it may be terms old; a
    member without any by then has NULL record fields and residency -1.
    """
    return member_term_panel_of(SourceTables(spark, location))


def coded_answers(t: SourceTables) -> DataFrame:
    """Per member, the answers that a release may show: birth and graduation year and six codes."""
    answers = attach(cohort_members(t), parts.bio_record(t), parts.latest_visa_record(t), parts.veteran_evidence(t),
                     parts.latest_school(t), parts.race_summary(t), parts.latest_term(t))
    return answers.select(
        F.year("bio_birth_date").alias("DOB_year"), rules.graduation_year().alias("GraduationYear"), rules.sex_code().alias("Sex"),
        rules.race_category().alias("category_code"), rules.citizen_status().alias("CitizenStatus"),
        rules.veteran_status().alias("VeteranStatus"), rules.high_school_type().alias("HighSchoolType"),
        rules.residency_class("term_resd_code").alias("ResidentofState"))


def research_release_of(t: SourceTables, smallest: int = SMALLEST_GROUP) -> DataFrame:
    coded = coded_answers(t).drop("GraduationYear")
    counts = coded.groupBy(coded.columns).agg(F.count(F.lit(1)).alias("members"))
    widened = counts.withColumn("DOB_year", F.when(F.col("members") >= smallest, F.col("DOB_year")))
    return (widened.groupBy(coded.columns).agg(F.sum("members").alias("members"))
            .filter(F.col("members") >= smallest))


def research_release(spark: SparkSession, location: str) -> DataFrame:
    """Members per combination of coded answers, without identifiers and without rare combinations.

    Members whose combination is rare lose their birth year first; those whose combination is
    still held by fewer than ``SMALLEST_GROUP`` members are left out.
    """
    return research_release_of(cohort_tables(spark, location))


def pooled_codes(counts: DataFrame, codes: list[str], smallest: int) -> DataFrame:
    """The combinations of ``codes`` in ``counts`` with a label per code, such that no combination of labels is rare.

    Codes are taken in turn.  Within the labels so far, the values held by fewer than
    ``smallest`` members are pooled; should the pool be rare itself, the rarest other value
    joins it.  A label names its values, as in ``1/4``.  ``counts`` has one row per
    combination with its ``members``, and no null codes.
    """
    labels = []
    for code in codes:
        parent = Window.partitionBy(*labels)
        held = F.sum("members").over(Window.partitionBy(*labels, code))
        counts = counts.withColumn("held", held).withColumn("rare", F.col("held") < smallest)
        pool = F.coalesce(F.sum(F.when(F.col("rare"), F.col("members"))).over(parent), F.lit(0))
        next_rarest = F.min(F.when(~F.col("rare"), F.struct("held", code))).over(parent)[code]
        joins = pool.between(1, smallest - 1) & F.coalesce(F.col(code) == next_rarest, F.lit(False))
        counts = counts.withColumn("pooled", F.col("rare") | joins)
        together = F.array_join(F.array_sort(F.collect_set(F.when(F.col("pooled"), F.col(code))).over(parent)), "/")
        labels.append(f"{code}_label")
        counts = counts.withColumn(labels[-1], F.when(F.col("pooled"), together).otherwise(F.col(code))).drop("held", "rare", "pooled")
    return counts.select(*codes, *labels)


def year_ranges(cells: pd.DataFrame, years: list[str], smallest: int) -> list[pd.DataFrame]:
    """``cells`` (members per combination of ``years``) halved again and again while both halves keep ``smallest`` members.

    The column with more different years is cut first, where its halves differ least.
    """
    total = cells["members"].sum()
    for year in sorted(years, key=lambda y: -cells[y].nunique()):
        below = cells.groupby(year)["members"].sum().cumsum()
        below = below[(below >= smallest) & (total - below >= smallest)]
        if len(below):
            low = cells[year] <= (below - total / 2).abs().idxmin()
            return year_ranges(cells[low], years, smallest) + year_ranges(cells[~low], years, smallest)
    return [cells]


def generalised_release_of(t: SourceTables, smallest: int = SMALLEST_GROUP) -> DataFrame:
    answers, years = coded_answers(t), ["DOB_year", "GraduationYear"]
    codes = [c for c in answers.columns if c not in years]
    # From here on the work depends on the number of different answers, not of members.
    counts = cut_lineage(
        answers.select(*[F.coalesce(y, F.lit(UNKNOWN_YEAR)).alias(y) for y in years],
                       *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in codes])
        .groupBy(*years, *codes).agg(F.count(F.lit(1)).alias("members")))
    labelled = pooled_codes(counts.groupBy(codes).agg(F.sum("members").alias("members")), codes, smallest)
    labels = [f"{c}_label" for c in codes]

    def cut(cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*part[labels].iloc[0], part["members"].sum(), *(f(part[y]) for y in years for f in (min, max))]
                             for part in year_ranges(cells, years, smallest)])

    bounds = [f"{y}_{end}" for y in years for end in ("from", "to")]
    schema = ", ".join([*(f"{c} string" for c in codes), "members long", *(f"{b} int" for b in bounds)])
    released = (counts.join(labelled, codes).groupBy(*labels, *years).agg(F.sum("members").alias("members"))
                .groupBy(labels).applyInPandas(cut, schema))
    known = [F.when(F.col(b) != UNKNOWN_YEAR, F.col(b)).alias(b) for b in bounds]
    return released.filter(F.col("members") >= smallest).select(*known, *codes, "members")


def generalised_release(spark: SparkSession, location: str) -> DataFrame:
    """Members per group of similar coded answers: every member counts, and no group has fewer than ten.

    Where ``research_release`` leaves rare combinations out, this one widens them: rare codes are
    pooled (``1/4`` means either), and birth and graduation years become ranges, as narrow as ten
    members allow.  An unknown year sorts before all others, so a range from NULL holds members
    without one, and a range from NULL to NULL holds no others.  A cohort of fewer than ten gives no rows.
    """
    return generalised_release_of(cohort_tables(spark, location))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what the jobs return.
# ---------------------------------------------------------------------------

MEMBER_TERM_PANEL_SQL = f"""WITH members AS ({person.COHORT_MEMBERS_SQL}),
c AS (SELECT DISTINCT pidm, tran_number, term_code, amount FROM account_charges WHERE pidm IN (SELECT pidm FROM members)),
p AS (SELECT pidm, term_code, count(*) AS transactions,
        CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS charges,
        CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS credits
      FROM c GROUP BY pidm, term_code),
f AS (SELECT p.pidm, p.term_code, max(s.term_code_eff) AS record_term
      FROM p LEFT JOIN student_terms s ON s.pidm = p.pidm AND s.term_code_eff <= p.term_code GROUP BY p.pidm, p.term_code)
SELECT p.pidm AS StudentID, p.term_code, f.record_term, s.levl_code, s.styp_code,
  {person.RESIDENCY_CASE_SQL} AS ResidentofState, p.transactions, p.charges, p.credits
FROM p JOIN f ON f.pidm = p.pidm AND f.term_code = p.term_code
LEFT JOIN student_terms s ON s.pidm = f.pidm AND s.term_code_eff = f.record_term"""


def _research_release_sql() -> str:
    from recordweave.plans.extract import STUDENT_EXTRACT_SQL
    rest = "Sex, category_code, CitizenStatus, VeteranStatus, HighSchoolType, ResidentofState"
    return f"""WITH x AS ({STUDENT_EXTRACT_SQL}), k AS ({person.RACE_ETHNICITY_CATEGORY_SQL}),
m AS (SELECT DOB_year, {rest} FROM x JOIN k ON k.StudentID = x.StudentID),
n AS (SELECT *, count(*) OVER (PARTITION BY DOB_year, {rest}) AS holders FROM m),
w AS (SELECT CASE WHEN holders >= {SMALLEST_GROUP} THEN DOB_year END AS birth_year, {rest} FROM n)
SELECT CAST(birth_year AS INTEGER) AS DOB_year, {rest}, count(*) AS members FROM w
GROUP BY birth_year, {rest} HAVING count(*) >= {SMALLEST_GROUP}"""


RESEARCH_RELEASE_SQL = _research_release_sql()
