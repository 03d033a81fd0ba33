"""Jobs that code one group of study-record fields for every current cohort member.

Each returns one row per current cohort member (a study_cohort pidm with a
current name row), keyed by ``StudentID``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG, ExtractConfig
from recordweave.operators.history import latest
from recordweave.plans import parts, rules
from recordweave.plans.members import attach, cohort_members, cohort_tables, current_names, named_members
from recordweave.sources.tables import SourceTables


def student_identity_of(t: SourceTables) -> DataFrame:
    wide = attach(named_members(t), parts.bio_record(t))
    return wide.select(
        F.col("pidm").alias("StudentID"), F.col("study_id").alias("StudyID"),
        F.col("first_name").alias("Firstname"), F.col("mi").alias("Middlename"),
        F.col("last_name").alias("Lastname"), F.col("bio_name_suffix").alias("Suffix_"),
        F.col("bio_ssn").alias("SSN"))


def student_identity(spark: SparkSession, location: str) -> DataFrame:
    """Study ID (as stored, leading zeros kept), internal ID, current name, suffix and SSN."""
    return student_identity_of(cohort_tables(spark, location))


def demographics_of(t: SourceTables) -> DataFrame:
    wide = attach(cohort_members(t), parts.bio_record(t))
    return wide.select(
        F.col("pidm").alias("StudentID"),
        F.month("bio_birth_date").cast("int").alias("DOB_month"),
        F.dayofmonth("bio_birth_date").cast("int").alias("DOB_day"),
        F.year("bio_birth_date").cast("int").alias("DOB_year"),
        rules.sex_code().alias("Sex"), rules.marital_code().alias("MaritialStatus"))


def demographics(spark: SparkSession, location: str) -> DataFrame:
    """Birth month, day and year; sex and marital status in the study's codes (-1 when unknown)."""
    return demographics_of(cohort_tables(spark, location))


def citizenship_status_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.bio_record(t), parts.latest_visa_record(t))
    return wide.select(F.col("pidm").alias("StudentID"),
                       rules.citizen_status(cfg).alias("CitizenStatus"))


def citizenship_status(spark: SparkSession, location: str) -> DataFrame:
    """Citizenship code, overridden by a valid permanent-resident visa on the latest visa row."""
    return citizenship_status_of(cohort_tables(spark, location))


def veteran_status_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.veteran_evidence(t, cfg))
    return wide.select(F.col("pidm").alias("StudentID"), rules.veteran_status().alias("VeteranStatus"))


def veteran_status(spark: SparkSession, location: str) -> DataFrame:
    """1 with any of: a positive exemption charge, a veteran certification code, the veteran attribute."""
    return veteran_status_of(cohort_tables(spark, location))


def high_school_type_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.latest_school(t, cfg))
    return wide.select(F.col("pidm").alias("StudentID"),
                       rules.high_school_type(cfg).alias("HighSchoolType"),
                       rules.graduation_year().alias("GraduationYear"))


def high_school_type(spark: SparkSession, location: str) -> DataFrame:
    """High-school completion code and graduation year from the latest high-school record."""
    return high_school_type_of(cohort_tables(spark, location))


def ethnicity_code_of(t: SourceTables) -> DataFrame:
    wide = attach(cohort_members(t), parts.bio_record(t))
    return wide.select(F.col("pidm").alias("StudentID"), rules.ethnicity().alias("Ethnicity"))


def ethnicity_code(spark: SparkSession, location: str) -> DataFrame:
    """Hispanic ethnicity: 1 Hispanic, 0 not, NULL when unknown."""
    return ethnicity_code_of(cohort_tables(spark, location))


def race_flags_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.bio_record(t), parts.race_summary(t, cfg))
    return wide.select(F.col("pidm").alias("StudentID"),
                       *[rules.race_flag(code).alias(name) for name, code in rules.RACE_FLAG_CODES.items()])


def race_flags(spark: SparkSession, location: str) -> DataFrame:
    """Five race flags, 1 for a reported and described race of a member with demographics, else NULL."""
    return race_flags_of(cohort_tables(spark, location))


def race_ethnicity_category_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.bio_record(t), parts.race_summary(t, cfg))
    coded = wide.select(F.col("pidm").alias("StudentID"), rules.race_category().alias("category_code"),
                        rules.gender_label().alias("gender_label"))
    return coded.select("StudentID", "category_code",
                        rules.category_label().alias("category_label"), "gender_label")


def race_ethnicity_category(spark: SparkSession, location: str) -> DataFrame:
    """One federal race/ethnicity reporting category and a gender label per member."""
    return race_ethnicity_category_of(cohort_tables(spark, location))


def race_ethnicity_headcount(spark: SparkSession, location: str) -> DataFrame:
    """Members per reporting category and gender label (NULL a value of its own)."""
    cat = race_ethnicity_category_of(cohort_tables(spark, location))
    counts = cat.groupBy("category_code", "gender_label").agg(F.count(F.lit(1)).alias("members"))
    return counts.select("category_code", "gender_label",
                         rules.category_label().alias("category_label"), "members")


def _address_job(t: SourceTables, kind: str, names: dict[str, str]) -> DataFrame:
    wide = attach(cohort_members(t), parts.latest_address(t, kind, "a"))
    return wide.select(F.col("pidm").alias("StudentID"),
                       *[F.col(f"a_{src}").alias(out) for src, out in names.items()])


PERMANENT_ADDRESS_FIELDS = {"line1": "PermLine1", "line2": "PermLine2", "city": "PermCity",
                            "state": "PermState", "zip": "SPRADDR_ZIP", "natn_code": "SPRADDR_NATN_CODE"}
MAILING_ADDRESS_FIELDS = {"line1": "MailLine1", "line2": "MailLine2", "city": "MailCity",
                          "state": "MailState", "zip": "MailZip"}


def permanent_address(spark: SparkSession, location: str) -> DataFrame:
    """Latest permanent address (highest sequence), lines 2 and 3 joined, values as stored."""
    return _address_job(cohort_tables(spark, location), DEFAULT_CONFIG.permanent_address_kind,
                        PERMANENT_ADDRESS_FIELDS)


def mailing_address(spark: SparkSession, location: str) -> DataFrame:
    """Latest mailing address (highest sequence), lines 2 and 3 joined, values as stored."""
    return _address_job(cohort_tables(spark, location), DEFAULT_CONFIG.mailing_address_kind,
                        MAILING_ADDRESS_FIELDS)


def state_residency_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = attach(cohort_members(t), parts.latest_term(t))
    return wide.select(F.col("pidm").alias("StudentID"),
                       rules.residency_class("term_resd_code", cfg).alias("ResidentofState"))


def state_residency(spark: SparkSession, location: str) -> DataFrame:
    """Residency from the latest term-effective record: 1 in-state, 0 out, -1 missing, -99 unexpected."""
    return state_residency_of(cohort_tables(spark, location))


def _phone_job(t: SourceTables, kind: str, number: str, typ: str) -> DataFrame:
    wide = attach(cohort_members(t), parts.latest_listed_phone(t, kind, "phone"))
    return wide.select(F.col("pidm").alias("StudentID"), F.col("phone").alias(number),
                       F.lit(1).cast("int").alias(typ))


def local_phone(spark: SparkSession, location: str) -> DataFrame:
    """Latest listed local phone, area and number joined as stored; type always 1."""
    return _phone_job(cohort_tables(spark, location), DEFAULT_CONFIG.local_phone_kind,
                      "Phone1Number", "Phone1Type")


def permanent_phone(spark: SparkSession, location: str) -> DataFrame:
    """Latest listed permanent phone, area and number joined as stored; type always 1."""
    return _phone_job(cohort_tables(spark, location), DEFAULT_CONFIG.permanent_phone_kind,
                      "Phone2Number", "Phone2Type")


def campus_email(spark: SparkSession, location: str) -> DataFrame:
    """Latest active campus-domain address, lower-cased and untrimmed."""
    t = cohort_tables(spark, location)
    wide = attach(cohort_members(t), parts.campus_email_part(t))
    return wide.select(F.col("pidm").alias("StudentID"), F.col("campus_email").alias("CAMPUSEMAILADDRESS"))


def preferred_email(spark: SparkSession, location: str) -> DataFrame:
    """Latest active preferred address, lower-cased; NULL without one, with no fallback."""
    t = cohort_tables(spark, location)
    wide = attach(cohort_members(t), parts.preferred_email_part(t))
    return wide.select(F.col("pidm").alias("StudentID"),
                       F.col("preferred_email").alias("PreferredEmailAddress"))


def contact_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Which of the six contact fields each member lacks, and how many."""
    t = cohort_tables(spark, location)
    cfg = DEFAULT_CONFIG
    wide = attach(cohort_members(t), *parts.contact_parts(t, cfg))
    flags = {
        "has_permanent_address": F.col("perm_line1").isNotNull(),
        "has_mailing_address": F.col("mail_line1").isNotNull(),
        "has_local_phone": F.col("phone1").isNotNull(),
        "has_permanent_phone": F.col("phone2").isNotNull(),
        "has_campus_email": F.col("campus_email").isNotNull(),
        "has_preferred_email": F.col("preferred_email").isNotNull(),
    }
    missing = sum((~c).cast("int") for c in flags.values())
    return wide.select(F.col("pidm").alias("StudentID"),
                       *[c.alias(n) for n, c in flags.items()], missing.cast("int").alias("n_missing"))


def previous_last_name(spark: SparkSession, location: str) -> DataFrame:
    """Most recent earlier last name from name-change rows that differs from the current one.

    A source for the maiden-name field, which the extract leaves blank.
    """
    t = cohort_tables(spark, location)
    key = lambda c: F.lower(F.trim(c))
    current = current_names(t).select("pidm", key(F.col("last_name")).alias("current_key"))
    members = cohort_members(t).select("pidm").join(current, "pidm")
    changes = t.person_names.filter(F.col("change_ind") == "N").select("pidm", "last_name", "activity_date")
    cand = changes.join(members, "pidm").filter(key(F.col("last_name")) != F.col("current_key"))
    row = latest(cand, ["pidm"], [F.col("activity_date").desc_nulls_last(), F.col("last_name").asc_nulls_last()])
    return row.select(F.col("pidm").alias("StudentID"), F.col("last_name").alias("previous_last_name"),
                      F.col("activity_date").alias("changed_at"))


def missing_graduation_year(spark: SparkSession, location: str) -> DataFrame:
    """Members whose latest high-school record exists but has no graduation date."""
    t = cohort_tables(spark, location)
    wide = cohort_members(t).join(parts.latest_school(t), "pidm")
    return (wide.filter(F.col("hs_graduation_date").isNull())
            .select(F.col("pidm").alias("StudentID"), F.col("hs_sbgi_code").alias("sbgi_code"),
                    F.col("hs_admr_code").alias("admr_code"),
                    rules.high_school_type().alias("HighSchoolType")))


def cohort_coverage(spark: SparkSession, location: str) -> DataFrame:
    """For each study cohort row: is there a current name, a demographics row and a study ID."""
    t = cohort_tables(spark, location)
    named = (t.person_names.filter(F.col("change_ind").isNull()).select("pidm").distinct()
             .withColumn("has_current_name", F.lit(True)))
    bio = t.person_bio.select("pidm").distinct().withColumn("has_bio", F.lit(True))
    out = t.study_cohort.join(named, "pidm", "left").join(bio, "pidm", "left")
    return out.select("pidm", "study_id", "selection",
                      F.coalesce("has_current_name", F.lit(False)).alias("has_current_name"),
                      F.coalesce("has_bio", F.lit(False)).alias("has_bio"),
                      F.col("study_id").isNotNull().alias("has_study_id"))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what each job above returns, over views named
# after the source tables.  Tests compare the jobs with these statements.
# ---------------------------------------------------------------------------

COHORT_MEMBERS_SQL = """SELECT c.pidm, c.study_id FROM study_cohort c
WHERE c.pidm IN (SELECT pidm FROM person_names WHERE change_ind IS NULL)"""

DESCRIBED_RACES_SQL = """SELECT DISTINCT r.pidm, r.race_cde FROM race_reports r
WHERE EXISTS (SELECT 1 FROM code_book c WHERE c.code_type = 'RACE' AND c.code = r.race_cde
              AND c.description IS NOT NULL)"""

LATEST_SCHOOL_RECORD_SQL = """SELECT s.pidm, s.sbgi_code, s.admr_code, s.graduation_date, s.activity_date,
  (SELECT min(c.description) FROM code_book c WHERE c.code_type = 'SBGI' AND c.code = s.sbgi_code) AS description
FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC NULLS FIRST,
        sbgi_code ASC NULLS LAST, admr_code ASC NULLS LAST, graduation_date ASC NULLS LAST) AS rn
      FROM school_history) s
WHERE s.rn = 1"""

HIGH_SCHOOL_TYPE_CASE_SQL = """CAST(CASE
  WHEN s.admr_code IN ('GRAD', '6SEM') AND s.sbgi_code <> 'H77777' THEN 1
  WHEN s.admr_code = 'GED' THEN 2
  WHEN s.sbgi_code = 'H77777' THEN 4
  WHEN s.description = 'Unknown' OR s.description IS NULL THEN -1
  ELSE 1 END AS INTEGER)"""

# A pidm should have one current name row; when it has several, the most recently touched wins.
CURRENT_NAME_SQL = """SELECT pidm, first_name, mi, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC NULLS LAST,
    last_name ASC NULLS LAST, first_name ASC NULLS LAST, mi ASC NULLS LAST, id ASC NULLS LAST,
    entity_ind ASC NULLS LAST) AS rn
  FROM person_names WHERE change_ind IS NULL) WHERE rn = 1"""

STUDENT_IDENTITY_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
n AS ({CURRENT_NAME_SQL}),
b AS (SELECT DISTINCT pidm, name_suffix, ssn FROM person_bio)
SELECT m.pidm AS StudentID, m.study_id AS StudyID, n.first_name AS Firstname, n.mi AS Middlename,
       n.last_name AS Lastname, b.name_suffix AS Suffix_, b.ssn AS SSN
FROM members m JOIN n ON n.pidm = m.pidm LEFT JOIN b ON b.pidm = m.pidm"""

DEMOGRAPHICS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
b AS (SELECT DISTINCT pidm, birth_date, sex, mrtl_code FROM person_bio)
SELECT m.pidm AS StudentID, CAST(month(b.birth_date) AS INTEGER) AS DOB_month,
       CAST(day(b.birth_date) AS INTEGER) AS DOB_day, CAST(year(b.birth_date) AS INTEGER) AS DOB_year,
       CAST(CASE b.sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END AS INTEGER) AS Sex,
       CAST(CASE b.mrtl_code WHEN 'S' THEN 0 WHEN 'M' THEN 1 ELSE -1 END AS INTEGER) AS MaritialStatus
FROM members m LEFT JOIN b ON b.pidm = m.pidm"""

CITIZENSHIP_STATUS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
b AS (SELECT DISTINCT pidm, citz_code FROM person_bio),
v AS (SELECT * FROM (SELECT pidm, vtyp_code, visa_expire_date,
        row_number() OVER (PARTITION BY pidm ORDER BY seq_no DESC) AS rn FROM visa_history) WHERE rn = 1)
SELECT m.pidm AS StudentID, CAST(CASE
    WHEN v.vtyp_code = 'PR' AND v.visa_expire_date > TIMESTAMP '2017-01-01 00:00:00' THEN 2
    WHEN b.citz_code = 'Y' THEN 1 WHEN b.citz_code = 'N' THEN 3 WHEN b.citz_code = 'U' THEN -1
  END AS INTEGER) AS CitizenStatus
FROM members m LEFT JOIN b ON b.pidm = m.pidm LEFT JOIN v ON v.pidm = m.pidm"""

VETERAN_EVIDENCE_SQL = """SELECT pidm, bool_or(k = 1) AS has_benefit_charge, bool_or(k = 2) AS has_vet_code,
       bool_or(k = 3) AS has_vfor
FROM (SELECT pidm, 1 AS k FROM account_charges WHERE detail_code = 'EX21' AND amount > 0
      UNION ALL SELECT pidm, 2 FROM student_terms WHERE vetc_code IN ('0', '1', '2', '4', '6', '7', '9', 'P')
      UNION ALL SELECT pidm, 3 FROM student_terms WHERE list_contains(atts_codes, 'VFOR'))
GROUP BY pidm"""

VETERAN_STATUS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), ev AS ({VETERAN_EVIDENCE_SQL})
SELECT m.pidm AS StudentID, CAST(CASE WHEN ev.pidm IS NULL THEN 0 ELSE 1 END AS INTEGER) AS VeteranStatus
FROM members m LEFT JOIN ev ON ev.pidm = m.pidm"""

HIGH_SCHOOL_TYPE_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), s AS ({LATEST_SCHOOL_RECORD_SQL})
SELECT m.pidm AS StudentID, {HIGH_SCHOOL_TYPE_CASE_SQL} AS HighSchoolType,
       CAST(year(s.graduation_date) AS INTEGER) AS GraduationYear
FROM members m LEFT JOIN s ON s.pidm = m.pidm"""

ETHNICITY_CODE_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
b AS (SELECT DISTINCT pidm, ethn_cde FROM person_bio)
SELECT m.pidm AS StudentID,
       CAST(CASE TRY_CAST(trim(b.ethn_cde) AS DECIMAL(38, 10)) WHEN 2 THEN 1 WHEN 1 THEN 0 END AS INTEGER)
         AS Ethnicity
FROM members m LEFT JOIN b ON b.pidm = m.pidm"""

RACE_FLAGS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
b AS (SELECT DISTINCT pidm FROM person_bio),
rd AS ({DESCRIBED_RACES_SQL}),
f AS (SELECT pidm, max(CASE WHEN race_cde = '5' THEN 1 END) AS white,
             max(CASE WHEN race_cde = '3' THEN 1 END) AS black,
             max(CASE WHEN race_cde = '2' THEN 1 END) AS asian,
             max(CASE WHEN race_cde = '1' THEN 1 END) AS americanindian,
             max(CASE WHEN race_cde = '4' THEN 1 END) AS nativehaw
      FROM rd GROUP BY pidm)
SELECT m.pidm AS StudentID,
  CAST(CASE WHEN b.pidm IS NOT NULL THEN f.white END AS INTEGER) AS white,
  CAST(CASE WHEN b.pidm IS NOT NULL THEN f.black END AS INTEGER) AS black,
  CAST(CASE WHEN b.pidm IS NOT NULL THEN f.asian END AS INTEGER) AS asian,
  CAST(CASE WHEN b.pidm IS NOT NULL THEN f.americanindian END AS INTEGER) AS americanindian,
  CAST(CASE WHEN b.pidm IS NOT NULL THEN f.nativehaw END AS INTEGER) AS nativehaw
FROM members m LEFT JOIN b ON b.pidm = m.pidm LEFT JOIN f ON f.pidm = m.pidm"""

CATEGORY_LABEL_CASE_SQL = """CASE category_code WHEN 6 THEN 'International' WHEN 3 THEN 'Hispanic or Latino'
  WHEN 9 THEN 'Two or More Races' WHEN 1 THEN 'White' WHEN 2 THEN 'Black or African-American '
  WHEN 4 THEN 'Asian' WHEN 5 THEN 'American Indian or Alaskan Native'
  WHEN 8 THEN 'Native Hawaiian or Other Pacific Islander Only' WHEN 7 THEN 'Unknown or Not Reported' END"""

RACE_ETHNICITY_CATEGORY_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
b AS (SELECT DISTINCT pidm, ethn_cde, sex FROM person_bio),
rd AS ({DESCRIBED_RACES_SQL}),
d AS (SELECT pidm, bool_or(race_cde = '6') AS d6, bool_or(race_cde = '5') AS d5, bool_or(race_cde = '3') AS d3,
             bool_or(race_cde = '2') AS d2, bool_or(race_cde = '1') AS d1, bool_or(race_cde = '4') AS d4
      FROM rd GROUP BY pidm),
n AS (SELECT pidm, count(DISTINCT race_cde) FILTER (WHERE race_cde IN ('1', '2', '3', '4', '5')) AS n15
      FROM race_reports GROUP BY pidm),
c AS (SELECT m.pidm AS StudentID,
        CAST(CASE WHEN b.pidm IS NULL THEN NULL
          WHEN d.d6 THEN 6 WHEN b.ethn_cde = '2' THEN 3 WHEN coalesce(n.n15, 0) >= 2 THEN 9
          WHEN d.d5 THEN 1 WHEN d.d3 THEN 2 WHEN d.d2 THEN 4 WHEN d.d1 THEN 5 WHEN d.d4 THEN 8
          ELSE 7 END AS INTEGER) AS category_code,
        CASE WHEN b.pidm IS NOT NULL THEN CASE b.sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END END
          AS gender_label
      FROM members m LEFT JOIN b ON b.pidm = m.pidm LEFT JOIN d ON d.pidm = m.pidm
           LEFT JOIN n ON n.pidm = m.pidm)
SELECT StudentID, category_code, {CATEGORY_LABEL_CASE_SQL} AS category_label, gender_label FROM c"""

RACE_ETHNICITY_HEADCOUNT_SQL = f"""WITH cat AS ({RACE_ETHNICITY_CATEGORY_SQL})
SELECT category_code, gender_label, any_value(category_label) AS category_label, count(*) AS members
FROM cat GROUP BY category_code, gender_label"""


def _latest_address_sql(kind: str) -> str:
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY seqno DESC) AS rn
  FROM addresses WHERE atyp_code = '{kind}') WHERE rn = 1"""


LATEST_PERMANENT_ADDRESS_SQL = _latest_address_sql("PR")
LATEST_MAILING_ADDRESS_SQL = _latest_address_sql("MA")
JOINED_LINES_SQL = "NULLIF(concat(NULLIF(a.street_line2, ''), NULLIF(a.street_line3, '')), '')"

PERMANENT_ADDRESS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), a AS ({LATEST_PERMANENT_ADDRESS_SQL})
SELECT m.pidm AS StudentID, a.street_line1 AS PermLine1, {JOINED_LINES_SQL} AS PermLine2,
       a.city AS PermCity, a.stat_code AS PermState, a.zip AS SPRADDR_ZIP, a.natn_code AS SPRADDR_NATN_CODE
FROM members m LEFT JOIN a ON a.pidm = m.pidm"""

MAILING_ADDRESS_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), a AS ({LATEST_MAILING_ADDRESS_SQL})
SELECT m.pidm AS StudentID, a.street_line1 AS MailLine1, {JOINED_LINES_SQL} AS MailLine2,
       a.city AS MailCity, a.stat_code AS MailState, a.zip AS MailZip
FROM members m LEFT JOIN a ON a.pidm = m.pidm"""

LATEST_TERM_SQL = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY term_code_eff DESC) AS rn
  FROM student_terms) WHERE rn = 1"""

RESIDENCY_CASE_SQL = """CAST(CASE WHEN resd_code IN ('1', 'B') THEN 1 WHEN resd_code IN ('6', 'M', '2') THEN 0
  WHEN resd_code IS NULL THEN -1 ELSE -99 END AS INTEGER)"""

STATE_RESIDENCY_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), s AS ({LATEST_TERM_SQL})
SELECT m.pidm AS StudentID, {RESIDENCY_CASE_SQL} AS ResidentofState
FROM members m LEFT JOIN s ON s.pidm = m.pidm"""


def _listed_phone_sql(kind: str) -> str:
    return f"""SELECT pidm, CASE WHEN phone_area IS NULL AND phone_number IS NULL THEN NULL
    ELSE concat(phone_area, phone_number) END AS phone
  FROM (SELECT *, row_number() OVER (PARTITION BY pidm ORDER BY seqno DESC) AS rn FROM phones
        WHERE tele_code = '{kind}' AND (unlist_ind IS NULL OR unlist_ind = 'N')) WHERE rn = 1"""


LOCAL_PHONE_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), p AS ({_listed_phone_sql('MA')})
SELECT m.pidm AS StudentID, p.phone AS Phone1Number, CAST(1 AS INTEGER) AS Phone1Type
FROM members m LEFT JOIN p ON p.pidm = m.pidm"""

PERMANENT_PHONE_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), p AS ({_listed_phone_sql('PR')})
SELECT m.pidm AS StudentID, p.phone AS Phone2Number, CAST(1 AS INTEGER) AS Phone2Type
FROM members m LEFT JOIN p ON p.pidm = m.pidm"""


def _latest_email_sql(condition: str) -> str:
    return f"""SELECT pidm, low FROM (SELECT pidm, lower(email_address) AS low,
    row_number() OVER (PARTITION BY pidm ORDER BY activity_date DESC, lower(email_address) ASC) AS rn
  FROM emails WHERE {condition}) WHERE rn = 1"""


CAMPUS_EMAIL_PICK_SQL = _latest_email_sql("status_ind = 'A' AND ends_with(lower(email_address), '@my.example.edu')")
PREFERRED_EMAIL_PICK_SQL = _latest_email_sql("status_ind = 'A' AND preferred_ind = 'Y'")

CAMPUS_EMAIL_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), e AS ({CAMPUS_EMAIL_PICK_SQL})
SELECT m.pidm AS StudentID, e.low AS CAMPUSEMAILADDRESS FROM members m LEFT JOIN e ON e.pidm = m.pidm"""

PREFERRED_EMAIL_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), e AS ({PREFERRED_EMAIL_PICK_SQL})
SELECT m.pidm AS StudentID, e.low AS PreferredEmailAddress FROM members m LEFT JOIN e ON e.pidm = m.pidm"""

CONTACT_COMPLETENESS_SQL = f"""WITH pa AS ({PERMANENT_ADDRESS_SQL}), ma AS ({MAILING_ADDRESS_SQL}),
lp AS ({LOCAL_PHONE_SQL}), pp AS ({PERMANENT_PHONE_SQL}), ce AS ({CAMPUS_EMAIL_SQL}),
pe AS ({PREFERRED_EMAIL_SQL}),
f AS (SELECT pa.StudentID, pa.PermLine1 IS NOT NULL AS has_permanent_address,
        ma.MailLine1 IS NOT NULL AS has_mailing_address, lp.Phone1Number IS NOT NULL AS has_local_phone,
        pp.Phone2Number IS NOT NULL AS has_permanent_phone, ce.CAMPUSEMAILADDRESS IS NOT NULL AS has_campus_email,
        pe.PreferredEmailAddress IS NOT NULL AS has_preferred_email
      FROM pa JOIN ma USING (StudentID) JOIN lp USING (StudentID) JOIN pp USING (StudentID)
           JOIN ce USING (StudentID) JOIN pe USING (StudentID))
SELECT *, CAST((NOT has_permanent_address)::INT + (NOT has_mailing_address)::INT + (NOT has_local_phone)::INT
  + (NOT has_permanent_phone)::INT + (NOT has_campus_email)::INT + (NOT has_preferred_email)::INT AS INTEGER)
  AS n_missing
FROM f"""

PREVIOUS_LAST_NAME_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}),
cur AS ({CURRENT_NAME_SQL}),
c AS (SELECT n.pidm, n.last_name, n.activity_date,
        row_number() OVER (PARTITION BY n.pidm ORDER BY n.activity_date DESC, n.last_name ASC) AS rn
      FROM person_names n JOIN cur ON cur.pidm = n.pidm JOIN members m ON m.pidm = n.pidm
      WHERE n.change_ind = 'N' AND lower(trim(n.last_name)) <> lower(trim(cur.last_name)))
SELECT pidm AS StudentID, last_name AS previous_last_name, activity_date AS changed_at FROM c WHERE rn = 1"""

MISSING_GRADUATION_YEAR_SQL = f"""WITH members AS ({COHORT_MEMBERS_SQL}), s AS ({LATEST_SCHOOL_RECORD_SQL})
SELECT m.pidm AS StudentID, s.sbgi_code, s.admr_code, {HIGH_SCHOOL_TYPE_CASE_SQL} AS HighSchoolType
FROM members m JOIN s ON s.pidm = m.pidm WHERE s.graduation_date IS NULL"""

COHORT_COVERAGE_SQL = """SELECT c.pidm, c.study_id, c.selection,
  EXISTS (SELECT 1 FROM person_names n WHERE n.pidm = c.pidm AND n.change_ind IS NULL) AS has_current_name,
  EXISTS (SELECT 1 FROM person_bio b WHERE b.pidm = c.pidm) AS has_bio,
  c.study_id IS NOT NULL AS has_study_id
FROM study_cohort c"""
