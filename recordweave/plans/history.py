"""Jobs over single history tables, with no cohort restriction.

They expose the per-person choices the extract makes (latest visa, term,
school record, address versions) and summaries of the term-effective records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG
from recordweave.operators.history import latest
from recordweave.operators.joins import flatten, lookup
from recordweave.plans import parts, rules
from recordweave.sources.tables import SourceTables

OPEN_TERM = "999999"


def latest_visa(spark: SparkSession, location: str) -> DataFrame:
    """Each person's visa row with the highest sequence number."""
    t = SourceTables(spark, location)
    row = latest(t.visa_history, ["pidm"], [F.col("seq_no").desc_nulls_last(),
                                            F.col("activity_date").desc_nulls_last()])
    return row.select("pidm", "seq_no", "vtyp_code", "visa_start_date", "visa_expire_date")


def _with_record_count(row: DataFrame, table: DataFrame) -> DataFrame:
    # The count is a separate partial aggregate on the same key: both sides come out
    # hash-partitioned on pidm, so the join adds no exchange.
    counts = table.groupBy("pidm").agg(F.count(F.lit(1)).alias("n_records"))
    return row.join(counts, "pidm")


def latest_term_record(spark: SparkSession, location: str) -> DataFrame:
    """Each person's term-effective record with the greatest term code, and the record count."""
    t = SourceTables(spark, location)
    terms = t.student_terms
    row = latest(terms, ["pidm"], [F.col("term_code_eff").desc_nulls_last()])
    row = row.select("pidm", "term_code_eff", "levl_code", "styp_code", "resd_code", "vetc_code")
    return _with_record_count(row, terms)


def latest_school_record(spark: SparkSession, location: str) -> DataFrame:
    """Each person's latest high-school record with its description, and the record count."""
    t = SourceTables(spark, location)
    school = t.school_history
    row = latest(school, ["pidm"], parts.school_order())
    row = lookup(row, parts.school_descriptions(t), "sbgi_code", "code", {"description": "description"})
    row = row.select("pidm", "sbgi_code", "admr_code", "graduation_date", "activity_date", "description")
    return _with_record_count(row, school)


def school_history_described(spark: SparkSession, location: str) -> DataFrame:
    """Every high-school record with its school description; unknown codes keep their row."""
    t = SourceTables(spark, location)
    rows = t.school_history.select("pidm", "sbgi_code", "admr_code", "graduation_date", "activity_date")
    return lookup(rows, parts.school_descriptions(t), "sbgi_code", "code", {"description": "description"})


def ranked_address_history(spark: SparkSession, location: str) -> DataFrame:
    """Each address row numbered newest first within its person and type, with the version count."""
    t = SourceTables(spark, location)
    rows = t.addresses.select("pidm", "atyp_code", "seqno")
    versions = Window.partitionBy("pidm", "atyp_code")
    rn = F.row_number().over(versions.orderBy(F.col("seqno").desc_nulls_last()))
    return rows.select("pidm", "atyp_code", "seqno", rn.alias("rn"), (rn == 1).alias("is_current"),
                       F.count(F.lit(1)).over(versions).cast("int").alias("versions"))


def race_pivot(spark: SparkSession, location: str) -> DataFrame:
    """Reported races turned into one described column per race code, and the number of codes."""
    t = SourceTables(spark, location)
    r = parts.described_races(t)
    cats = {c: f"race_{c}" for c in parts.RACE_CODES}
    wide = flatten(r, "pidm", "race_cde", cats, "race_description")
    n = r.groupBy("pidm").agg(F.count_distinct("race_cde").cast("int").alias("n_codes"))
    return wide.join(n, "pidm").select("pidm", *cats.values(), "n_codes")


def term_span_per_person(spark: SparkSession, location: str) -> DataFrame:
    """First and last effective term, whether an open-ended record exists, and the record count."""
    t = SourceTables(spark, location)
    term = F.col("term_code_eff")
    return t.student_terms.groupBy("pidm").agg(
        F.min(term).alias("first_term"),
        F.max(F.when(term != OPEN_TERM, term)).alias("last_term"),
        F.coalesce(F.bool_or(term == OPEN_TERM), F.lit(False)).alias("open_ended"),
        F.count(F.lit(1)).alias("n_records"))


def residency_changes(spark: SparkSession, location: str) -> DataFrame:
    """Each change of residency class between a person's consecutive term-effective records."""
    t = SourceTables(spark, location)
    classed = t.student_terms.select("pidm", "term_code_eff", rules.residency_class("resd_code").alias("cls"))
    terms = Window.partitionBy("pidm").orderBy(F.col("term_code_eff").asc_nulls_last())
    seq = classed.select("*", F.lag(F.struct("term_code_eff", "cls")).over(terms).alias("prev"))
    return (seq.filter(F.col("prev").isNotNull() & (F.col("cls") != F.col("prev.cls")))
            .select("pidm", "term_code_eff", F.col("prev.term_code_eff").alias("prev_term_code_eff"),
                    F.col("prev.cls").cast("int").alias("prev_class"), F.col("cls").cast("int").alias("new_class")))


def term_residency_mix(spark: SparkSession, location: str) -> DataFrame:
    """Term-effective records per term by residency class."""
    t = SourceTables(spark, location)
    cls = rules.residency_class("resd_code")
    return (t.student_terms.select("term_code_eff", cls.alias("cls")).groupBy("term_code_eff").agg(
        F.count_if(F.col("cls") == 1).alias("in_state"),
        F.count_if(F.col("cls") == 0).alias("out_of_state"),
        F.count_if(F.col("cls") == -1).alias("missing"),
        F.count_if(F.col("cls") == -99).alias("unexpected"),
        F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what each job above returns.
# ---------------------------------------------------------------------------

LATEST_VISA_SQL = """SELECT pidm, seq_no, vtyp_code, visa_start_date, visa_expire_date
FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY seq_no DESC) AS rn FROM visa_history)
WHERE rn = 1"""

LATEST_TERM_RECORD_SQL = """SELECT pidm, term_code_eff, levl_code, styp_code, resd_code, vetc_code, n_records
FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY term_code_eff DESC) AS rn,
             count(*) OVER (PARTITION BY pidm) AS n_records FROM student_terms)
WHERE rn = 1"""

LATEST_SCHOOL_RECORD_WITH_COUNT_SQL = """SELECT s.pidm, s.sbgi_code, s.admr_code, s.graduation_date, s.activity_date,
  (SELECT min(c.description) FROM code_book c WHERE c.code_type = 'SBGI' AND c.code = s.sbgi_code) AS description,
  s.n_records
FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC NULLS FIRST,
        sbgi_code ASC NULLS LAST, admr_code ASC NULLS LAST, graduation_date ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY pidm) AS n_records
      FROM school_history) s
WHERE s.rn = 1"""

SCHOOL_HISTORY_DESCRIBED_SQL = """SELECT s.pidm, s.sbgi_code, s.admr_code, s.graduation_date, s.activity_date,
  (SELECT min(c.description) FROM code_book c WHERE c.code_type = 'SBGI' AND c.code = s.sbgi_code) AS description
FROM school_history s"""

RANKED_ADDRESS_HISTORY_SQL = """SELECT pidm, atyp_code, seqno,
  CAST(row_number() OVER (PARTITION BY pidm, atyp_code ORDER BY seqno DESC) AS INTEGER) AS rn,
  row_number() OVER (PARTITION BY pidm, atyp_code ORDER BY seqno DESC) = 1 AS is_current,
  CAST(count(*) OVER (PARTITION BY pidm, atyp_code) AS INTEGER) AS versions
FROM addresses"""

RACE_PIVOT_SQL = """WITH d AS (SELECT code, min(description) AS description FROM code_book WHERE code_type = 'RACE'
                GROUP BY code),
r AS (SELECT DISTINCT pidm, race_cde FROM race_reports)
SELECT r.pidm,
  max(CASE WHEN r.race_cde = '0' THEN d.description END) AS race_0,
  max(CASE WHEN r.race_cde = '1' THEN d.description END) AS race_1,
  max(CASE WHEN r.race_cde = '2' THEN d.description END) AS race_2,
  max(CASE WHEN r.race_cde = '3' THEN d.description END) AS race_3,
  max(CASE WHEN r.race_cde = '4' THEN d.description END) AS race_4,
  max(CASE WHEN r.race_cde = '5' THEN d.description END) AS race_5,
  max(CASE WHEN r.race_cde = '6' THEN d.description END) AS race_6,
  CAST(count(DISTINCT r.race_cde) AS INTEGER) AS n_codes
FROM r LEFT JOIN d ON d.code = r.race_cde GROUP BY r.pidm"""

TERM_SPAN_PER_PERSON_SQL = """SELECT pidm, min(term_code_eff) AS first_term,
  max(term_code_eff) FILTER (WHERE term_code_eff <> '999999') AS last_term,
  bool_or(term_code_eff = '999999') AS open_ended, count(*) AS n_records
FROM student_terms GROUP BY pidm"""

RESIDENCY_CLASS_SQL = """CAST(CASE WHEN resd_code IN ('1', 'B') THEN 1 WHEN resd_code IN ('6', 'M', '2') THEN 0
  WHEN resd_code IS NULL THEN -1 ELSE -99 END AS INTEGER)"""

RESIDENCY_CHANGES_SQL = f"""WITH c AS (SELECT pidm, term_code_eff, {RESIDENCY_CLASS_SQL} AS cls FROM student_terms),
s AS (SELECT pidm, term_code_eff, cls,
        lag(term_code_eff) OVER (PARTITION BY pidm ORDER BY term_code_eff) AS prev_term_code_eff,
        lag(cls) OVER (PARTITION BY pidm ORDER BY term_code_eff) AS prev_class
      FROM c)
SELECT pidm, term_code_eff, prev_term_code_eff, prev_class, cls AS new_class
FROM s WHERE prev_term_code_eff IS NOT NULL AND cls <> prev_class"""

TERM_RESIDENCY_MIX_SQL = f"""WITH c AS (SELECT term_code_eff, {RESIDENCY_CLASS_SQL} AS cls FROM student_terms)
SELECT term_code_eff, count(*) FILTER (WHERE cls = 1) AS in_state, count(*) FILTER (WHERE cls = 0) AS out_of_state,
  count(*) FILTER (WHERE cls = -1) AS missing, count(*) FILTER (WHERE cls = -99) AS unexpected,
  count(*) AS records
FROM c GROUP BY term_code_eff"""
