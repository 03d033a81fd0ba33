"""Data-quality jobs: source codes the rules do not name, code-book gaps, key preconditions,
orphan rows, malformed contact values and transaction checks.

None restricts to the cohort; they describe the sources as a whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG
from recordweave.functions.codes import as_number, strip_space
from recordweave.operators.sets import distinct_rows
from recordweave.plans import parts
from recordweave.session import cut_lineage, run_folder
from recordweave.sources.schemas import PERSON_TABLES, SCHEMAS
from recordweave.sources.tables import SourceTables

CFG = DEFAULT_CONFIG


def unexpected_source_codes(spark: SparkSession, location: str) -> DataFrame:
    """Raw code values that the extract rules do not name, with row and person counts."""
    t = SourceTables(spark, location)

    def unnamed(rows: DataFrame, table: str, named: dict[str, Column]) -> DataFrame:
        codes = [F.when(~F.coalesce(ok, F.lit(False)), F.struct(F.lit(f"{table}.{c}").alias("source_column"), F.col(c).alias("raw_value")))
                 for c, ok in named.items()]
        return rows.select("pidm", F.explode(F.array_compact(F.array(*codes))).alias("code")).select("pidm", "code.*")

    bio = unnamed(distinct_rows(t.person_bio), "person_bio", {
        "sex": F.col("sex").isin("M", "F"), "mrtl_code": F.col("mrtl_code").isin("S", "M"),
        "citz_code": F.col("citz_code").isin("Y", "N", "U"), "ethn_cde": as_number("ethn_cde").isin(1, 2)})
    terms = unnamed(t.student_terms, "student_terms", {
        "resd_code": F.col("resd_code").isin(*(CFG.in_state_codes + CFG.out_of_state_codes))})
    return bio.unionByName(terms).groupBy("source_column", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pidm").alias("persons"))


def _unknown_codes(rows: DataFrame, code: str, dim: DataFrame) -> DataFrame:
    d = dim.groupBy(F.col("code").alias(code)).agg(
        F.count(F.lit(1)).alias("entries"), F.count("description").alias("described"))
    per_code = rows.filter(F.col(code).isNotNull()).groupBy(code).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pidm").alias("persons"))
    j = per_code.join(d, code, "left")
    reason = F.when(F.col("entries").isNull(), "no_entry").when(F.col("described") == 0, "no_description")
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(code, "reason", "rows", "persons"))


def unknown_school_codes(spark: SparkSession, location: str) -> DataFrame:
    """School codes of high-school records that the code book cannot describe."""
    t = SourceTables(spark, location)
    return _unknown_codes(t.school_history, "sbgi_code", parts.school_descriptions(t))


def unknown_race_codes(spark: SparkSession, location: str) -> DataFrame:
    """Reported race codes that the code book cannot describe (they never raise a flag)."""
    t = SourceTables(spark, location)
    return _unknown_codes(t.race_reports, "race_cde", parts.race_descriptions(t))


def _violations(name: str, grouped: DataFrame, count_col: str, rows_col: str) -> DataFrame:
    v = grouped.filter(F.col(count_col) >= 2)
    return v.agg(F.lit(name).alias("check_name"),
                 F.count(F.lit(1)).alias("violating_keys"),
                 F.coalesce(F.sum(rows_col), F.lit(0)).cast("bigint").alias("rows_involved"))


def source_key_check(spark: SparkSession, location: str) -> DataFrame:
    """The six uniqueness preconditions of the extract, one row each, present even when clean."""
    t = SourceTables(spark, location)
    one = F.count(F.lit(1))
    checks = [
        _violations("current_name", t.person_names.filter(F.col("change_ind").isNull())
                    .groupBy("pidm").agg(one.alias("n")), "n", "n"),
        _violations("bio", distinct_rows(t.person_bio).groupBy("pidm").agg(one.alias("n")), "n", "n"),
        _violations("race_code", t.code_book.filter(F.col("code_type") == CFG.race_code_type)
                    .groupBy("code").agg(one.alias("n")), "n", "n"),
        _violations("school_code", t.code_book.filter(F.col("code_type") == CFG.school_code_type)
                    .groupBy("code").agg(one.alias("n")), "n", "n"),
        _violations("cohort_member", t.study_cohort.groupBy("pidm").agg(one.alias("n")), "n", "n"),
        _violations("study_id", t.study_cohort.filter(F.col("study_id").isNotNull()).groupBy("study_id")
                    .agg(F.count_distinct("pidm").alias("p"), one.alias("n")), "p", "n"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose pidm is not in ``known``.

    Distinct pidms are looked up first, so a person with very many rows is one
    key there, and only the few orphans go back to the rows.
    """
    orphans = rows.select("pidm").distinct().join(known, "pidm", "left_anti").withColumnRenamed("pidm", "orphan")
    return rows.join(orphans, F.col("pidm").eqNullSafe(F.col("orphan")), "left_semi")


def orphan_history_rows(spark: SparkSession, location: str, quarantine: str | None = None,
                        parallel: int = 4) -> DataFrame:
    """Set aside rows whose pidm has no name record, and count them per table.

    The orphan rows of each table are written unchanged to
    ``<quarantine>/<table>`` (by default a new folder under the shared
    checkpoint folder), several tables at once; the counts are read back from
    what was written.
    """
    t = SourceTables(spark, location)
    target = quarantine or run_folder(spark, "quarantine")
    known = cut_lineage(t.person_names.select("pidm").distinct())

    def quarantine_table(table: str) -> DataFrame:
        path = f"{target}/{table}"
        orphan_rows(t[table], known).write.parquet(path)
        return spark.read.schema(SCHEMAS[table]).parquet(path).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("orphan_rows"),
            F.count_distinct("pidm").alias("orphan_pidms"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(quarantine_table, PERSON_TABLES))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


DIGITS_3 = r"^[0-9]{3}\z"
DIGITS_7 = r"^[0-9]{7}\z"
ZIP_FORM = r"^[0-9]{5}(-[0-9]{4})?\z"


def malformed_emails(spark: SparkSession, location: str) -> DataFrame:
    """Stored addresses that are not of the simple form local@domain."""
    t = SourceTables(spark, location)
    e = F.col("email_address")
    at_count = F.length(e) - F.length(F.replace(e, F.lit("@"), F.lit("")))
    local = F.substring_index(e, "@", 1)
    domain = F.substring_index(e, "@", -1)
    ok = ((at_count == 1) & (F.length(local) > 0) & ~e.rlike(r"\s")
          & domain.rlike(r"^.+\..+\z"))
    return (t.emails.filter(~F.coalesce(ok, F.lit(False)))
            .select("pidm", "emal_code", "email_address").distinct())


def phone_format_issues(spark: SparkSession, location: str) -> DataFrame:
    """Phone rows whose area code or number is not plain digits of the right length."""
    t = SourceTables(spark, location)
    area_ok = F.col("phone_area").isNull() | F.col("phone_area").rlike(DIGITS_3)
    number_ok = F.coalesce(F.col("phone_number").rlike(DIGITS_7), F.lit(False))
    return (t.phones.select("pidm", "tele_code", "seqno", area_ok.alias("area_ok"), number_ok.alias("number_ok"))
            .filter(~F.col("area_ok") | ~F.col("number_ok")))


def zip_format_issues(spark: SparkSession, location: str) -> DataFrame:
    """Domestic addresses whose ZIP code is missing or neither 5 digits nor ZIP+4."""
    t = SourceTables(spark, location)
    good = F.coalesce(F.col("zip").rlike(ZIP_FORM), F.lit(False))
    return (t.addresses.filter(F.col("natn_code").isNull() & ~good)
            .select("pidm", "atyp_code", "seqno", "zip"))


def email_domain(col: str = "email_address"):
    """Text after the last '@', white space stripped and lower-cased; NULL without '@'."""
    e = F.col(col)
    return F.when(F.instr(e, "@") > 0, F.lower(strip_space(F.substring_index(e, "@", -1))))


def email_domain_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows, active rows and persons per e-mail domain, to spot look-alike and mistyped domains."""
    t = SourceTables(spark, location)
    return t.emails.select(email_domain().alias("domain"), "status_ind", "pidm").groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("status_ind") == CFG.active_email_status).alias("active_rows"),
        F.count_distinct("pidm").alias("persons"))


LATE_POSTING_MICROS = 720 * 3600 * 1_000_000


def late_posted_charges(spark: SparkSession, location: str) -> DataFrame:
    """Transactions posted more than 30 days (720 hours) after their effective date."""
    t = SourceTables(spark, location)
    lag = F.timestamp_diff("MICROSECOND", F.col("effective_date"), F.col("entry_date"))
    late = (t.account_charges.filter(lag > LATE_POSTING_MICROS)
            .select("pidm", "tran_number", "term_code", "detail_code", "amount", "effective_date",
                    "entry_date", F.floor(lag / F.lit(86_400_000_000)).cast("int").alias("lag_days")))
    return late.dropDuplicates(["pidm", "tran_number"])


def veteran_benefit_net(spark: SparkSession, location: str) -> DataFrame:
    """Per person: veteran exemption rows above, at and below zero, the net, and the flag they give."""
    t = SourceTables(spark, location)
    ex = (t.account_charges.filter(F.col("detail_code") == CFG.veteran_detail_code)
          .select("pidm", "tran_number", "amount").dropDuplicates(["pidm", "tran_number"]))
    amt = F.col("amount")
    return ex.groupBy("pidm").agg(
        F.count_if(amt > 0).alias("positive_rows"), F.count_if(amt == 0).alias("zero_rows"),
        F.count_if(amt < 0).alias("negative_rows"), F.sum(amt).cast("decimal(22,2)").alias("net_amount"),
    ).withColumn("counts_as_veteran", F.col("positive_rows") > 0)


def veteran_evidence_sources(spark: SparkSession, location: str) -> DataFrame:
    """Which of the three kinds of veteran evidence each person has."""
    t = SourceTables(spark, location)
    ev = parts.veteran_evidence(t)
    n = sum(F.col(c).cast("int") for c in ("has_benefit_charge", "has_vet_code", "has_vfor"))
    return ev.withColumn("n_sources", n.cast("int"))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what each job above returns.
# ---------------------------------------------------------------------------

UNEXPECTED_SOURCE_CODES_SQL = """WITH b AS (SELECT DISTINCT * FROM person_bio),
v AS (
  SELECT 'person_bio.sex' AS source_column, sex AS raw_value, pidm FROM b
    WHERE sex IS NULL OR sex NOT IN ('M', 'F')
  UNION ALL SELECT 'person_bio.mrtl_code', mrtl_code, pidm FROM b
    WHERE mrtl_code IS NULL OR mrtl_code NOT IN ('S', 'M')
  UNION ALL SELECT 'person_bio.citz_code', citz_code, pidm FROM b
    WHERE citz_code IS NULL OR citz_code NOT IN ('Y', 'N', 'U')
  UNION ALL SELECT 'person_bio.ethn_cde', ethn_cde, pidm FROM b
    WHERE coalesce(TRY_CAST(trim(ethn_cde) AS DECIMAL(38, 10)) NOT IN (1, 2), true)
  UNION ALL SELECT 'student_terms.resd_code', resd_code, pidm FROM student_terms
    WHERE resd_code IS NULL OR resd_code NOT IN ('1', 'B', '6', 'M', '2'))
SELECT source_column, raw_value, count(*) AS rows, count(DISTINCT pidm) AS persons
FROM v GROUP BY source_column, raw_value"""


def _unknown_codes_sql(table: str, column: str, code_type: str) -> str:
    return f"""WITH d AS (SELECT code, count(description) AS described FROM code_book
           WHERE code_type = '{code_type}' GROUP BY code)
SELECT s.{column}, CASE WHEN d.code IS NULL THEN 'no_entry' ELSE 'no_description' END AS reason,
       count(*) AS rows, count(DISTINCT s.pidm) AS persons
FROM {table} s LEFT JOIN d ON d.code = s.{column}
WHERE s.{column} IS NOT NULL AND (d.code IS NULL OR d.described = 0)
GROUP BY s.{column}, reason"""


UNKNOWN_SCHOOL_CODES_SQL = _unknown_codes_sql("school_history", "sbgi_code", "SBGI")
UNKNOWN_RACE_CODES_SQL = _unknown_codes_sql("race_reports", "race_cde", "RACE")

SOURCE_KEY_CHECK_SQL = """WITH
cn AS (SELECT pidm, count(*) AS n FROM person_names WHERE change_ind IS NULL GROUP BY pidm HAVING count(*) >= 2),
bi AS (SELECT pidm, count(*) AS n FROM (SELECT DISTINCT * FROM person_bio) GROUP BY pidm HAVING count(*) >= 2),
rc AS (SELECT code, count(*) AS n FROM code_book WHERE code_type = 'RACE' GROUP BY code HAVING count(*) >= 2),
sc AS (SELECT code, count(*) AS n FROM code_book WHERE code_type = 'SBGI' GROUP BY code HAVING count(*) >= 2),
cm AS (SELECT pidm, count(*) AS n FROM study_cohort GROUP BY pidm HAVING count(*) >= 2),
si AS (SELECT study_id, count(*) AS n FROM study_cohort WHERE study_id IS NOT NULL GROUP BY study_id
       HAVING count(DISTINCT pidm) >= 2)
SELECT 'current_name' AS check_name, count(*) AS violating_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_involved FROM cn
UNION ALL SELECT 'bio', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM bi
UNION ALL SELECT 'race_code', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM rc
UNION ALL SELECT 'school_code', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM sc
UNION ALL SELECT 'cohort_member', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM cm
UNION ALL SELECT 'study_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT) FROM si"""

ORPHAN_HISTORY_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT pidm) AS orphan_pidms FROM {t} "
    f"WHERE pidm NOT IN (SELECT pidm FROM person_names)" for t in PERSON_TABLES)

MALFORMED_EMAILS_SQL = r"""SELECT DISTINCT pidm, emal_code, email_address FROM emails
WHERE NOT coalesce(
  length(email_address) - length(replace(email_address, '@', '')) = 1
  AND position('@' IN email_address) > 1
  AND NOT regexp_matches(email_address, '\s')
  AND regexp_full_match(string_split(email_address, '@')[2], '.+\..+'), false)"""

PHONE_FORMAT_ISSUES_SQL = """SELECT * FROM (
  SELECT pidm, tele_code, seqno,
    phone_area IS NULL OR regexp_full_match(phone_area, '[0-9]{3}') AS area_ok,
    coalesce(regexp_full_match(phone_number, '[0-9]{7}'), false) AS number_ok
  FROM phones) WHERE NOT area_ok OR NOT number_ok"""

ZIP_FORMAT_ISSUES_SQL = """SELECT pidm, atyp_code, seqno, zip FROM addresses
WHERE natn_code IS NULL AND NOT coalesce(regexp_full_match(zip, '[0-9]{5}(-[0-9]{4})?'), false)"""

EMAIL_DOMAIN_SQL = r"""CASE WHEN position('@' IN email_address) > 0
  THEN lower(regexp_replace(string_split(email_address, '@')[-1], '^\s+|\s+$', '', 'g')) END"""

EMAIL_DOMAIN_COUNTS_SQL = f"""SELECT {EMAIL_DOMAIN_SQL} AS domain, count(*) AS rows,
  count(*) FILTER (WHERE status_ind = 'A') AS active_rows, count(DISTINCT pidm) AS persons
FROM emails GROUP BY domain"""

LATE_POSTED_CHARGES_SQL = """SELECT DISTINCT pidm, tran_number, term_code, detail_code, amount, effective_date, entry_date,
  CAST(floor((epoch_us(entry_date) - epoch_us(effective_date)) / 86400000000) AS INTEGER) AS lag_days
FROM account_charges
WHERE epoch_us(entry_date) - epoch_us(effective_date) > CAST(720 AS BIGINT) * 3600 * 1000000"""

VETERAN_BENEFIT_NET_SQL = """SELECT pidm, count(*) FILTER (WHERE amount > 0) AS positive_rows,
  count(*) FILTER (WHERE amount = 0) AS zero_rows, count(*) FILTER (WHERE amount < 0) AS negative_rows,
  CAST(sum(amount) AS DECIMAL(22, 2)) AS net_amount, count(*) FILTER (WHERE amount > 0) > 0 AS counts_as_veteran
FROM (SELECT DISTINCT pidm, tran_number, amount FROM account_charges WHERE detail_code = 'EX21')
GROUP BY pidm"""

VETERAN_EVIDENCE_SOURCES_SQL = """SELECT pidm, has_benefit_charge, has_vet_code, has_vfor,
  CAST(has_benefit_charge::INT + has_vet_code::INT + has_vfor::INT AS INTEGER) AS n_sources
FROM (SELECT pidm, bool_or(k = 1) AS has_benefit_charge, bool_or(k = 2) AS has_vet_code, bool_or(k = 3) AS has_vfor
      FROM (SELECT pidm, 1 AS k FROM account_charges WHERE detail_code = 'EX21' AND amount > 0
            UNION ALL SELECT pidm, 2 FROM student_terms WHERE vetc_code IN ('0', '1', '2', '4', '6', '7', '9', 'P')
            UNION ALL SELECT pidm, 3 FROM student_terms WHERE list_contains(atts_codes, 'VFOR'))
      GROUP BY pidm)"""
