"""The full student extract and the reports built on it.

The extract attaches twelve per-person parts to the cohort base.  Every part
is reduced to one row per pidm by its own aggregate or window, so each is
hash-partitioned on pidm and the left joins line up without re-shuffling the
wide row; code-book lookups are broadcast behind a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG, ExtractConfig
from recordweave.operators.layout import apply_layout, with_constants, with_placeholders
from recordweave.plans import parts, rules
from recordweave.plans.layout import BLANK_FIELDS, CODED_FIELDS, DATA_FIELDS, FIELD_TYPES, LAYOUT, MINUS_ONE_FIELDS
from recordweave.plans.members import attach, cohort_scoped, cohort_tables, named_members
from recordweave.sources.tables import SourceTables, load


def person_row(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide row of raw inputs: cohort base joined with every per-person part."""
    return attach(
        named_members(t),
        parts.bio_record(t),
        parts.latest_visa_record(t),
        parts.veteran_evidence(t, cfg),
        parts.latest_school(t, cfg),
        parts.race_summary(t, cfg),
        parts.latest_term(t),
        *parts.contact_parts(t, cfg),
    )


def layout_columns(cfg: ExtractConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Expression of every output field over :func:`person_row`."""
    cols: dict[str, Column] = {
        "FileSpecVers": F.lit(cfg.file_spec_version),
        "InstituteID": F.lit(cfg.institution_id),
        "StudyID": F.col("study_id"),
        "StudentID": F.col("pidm"),
        "Firstname": F.col("first_name"),
        "Middlename": F.col("mi"),
        "Lastname": F.col("last_name"),
        "Suffix_": F.col("bio_name_suffix"),
        "SSN": F.col("bio_ssn"),
        "DOB_month": F.month("bio_birth_date"),
        "DOB_day": F.dayofmonth("bio_birth_date"),
        "DOB_year": F.year("bio_birth_date"),
        "Sex": rules.sex_code(),
        "MaritialStatus": rules.marital_code(),
        "CitizenStatus": rules.citizen_status(cfg),
        "VeteranStatus": rules.veteran_status(),
        "HighSchoolType": rules.high_school_type(cfg),
        "GraduationYear": rules.graduation_year(),
        "Ethnicity": rules.ethnicity(),
        "PermLine1": F.col("perm_line1"), "PermLine2": F.col("perm_line2"),
        "PermCity": F.col("perm_city"), "PermState": F.col("perm_state"),
        "SPRADDR_ZIP": F.col("perm_zip"), "SPRADDR_NATN_CODE": F.col("perm_natn_code"),
        "ResidentofState": rules.residency_class("term_resd_code", cfg),
        "MailLine1": F.col("mail_line1"), "MailLine2": F.col("mail_line2"),
        "MailCity": F.col("mail_city"), "MailState": F.col("mail_state"), "MailZip": F.col("mail_zip"),
        "Phone1Number": F.col("phone1"), "Phone1Type": F.lit(1),
        "Phone2Number": F.col("phone2"), "Phone2Type": F.lit(1),
        "CAMPUSEMAILADDRESS": F.col("campus_email"),
        "PreferredEmailAddress": F.col("preferred_email"),
    }
    for name, code in rules.RACE_FLAG_CODES.items():
        cols[name] = rules.race_flag(code)
    for name in BLANK_FIELDS:
        cols[name] = F.lit(None)
    for name in MINUS_ONE_FIELDS:
        cols[name] = F.lit(-1)
    return cols


def student_extract_of(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    cols = layout_columns(cfg)
    data = {n: c for n, c in cols.items() if n not in BLANK_FIELDS and n not in MINUS_ONE_FIELDS
            and n not in ("FileSpecVers", "InstituteID", "Phone1Type", "Phone2Type")}
    coded = person_row(t, cfg).select(*[c.alias(n) for n, c in data.items()])
    coded = with_constants(coded, {"FileSpecVers": (cfg.file_spec_version, "int"),
                                   "InstituteID": (cfg.institution_id, "int"),
                                   "Phone1Type": (1, "int"), "Phone2Type": (1, "int")})
    coded = with_placeholders(coded, BLANK_FIELDS)
    coded = with_placeholders(coded, MINUS_ONE_FIELDS, -1, "int")
    return apply_layout(coded, LAYOUT)


def student_extract(spark: SparkSession, location: str, cfg: ExtractConfig = DEFAULT_CONFIG,
                    cohort: DataFrame | None = None) -> DataFrame:
    """The 80-column study record: one coded row per current cohort member.

    ``cohort`` (``pidm``, ``study_id``; see :func:`listed_cohort`) replaces the table ``study_cohort``.
    """
    if cohort is None:
        return student_extract_of(cohort_tables(spark, location), cfg)
    return student_extract_of(cohort_scoped(SourceTables(spark, location, {"study_cohort": cohort})), cfg)


def _problems(extract: DataFrame) -> DataFrame:
    """Long form of the data fields: (StudentID, field, problem) for NULL, -1 and -99 values."""
    entries = []
    for f in DATA_FIELDS:
        c = F.col(f)
        if FIELD_TYPES[f] in ("int", "bigint"):
            problem = F.when(c.isNull(), "null").when(c == -1, "-1").when(c == -99, "-99")
        else:
            problem = F.when(c.isNull(), "null")
        entries.append(F.struct(F.lit(f).alias("field"), problem.alias("problem")))
    return (extract.select("StudentID", F.explode(F.array(*entries)).alias("e"))
            .select(F.col("e.field").alias("field"), "StudentID", F.col("e.problem").alias("problem")))


def extract_audit_of(extract: DataFrame) -> DataFrame:
    """Per data field: members, NULLs, -1s and -99s (text fields count 0 sentinels).

    One global aggregate of conditional counts -- each task contributes a
    single partial row -- and then the one result row is turned into one row
    per field.
    """
    aggs = [F.count(F.lit(1)).alias("members")]
    for i, f in enumerate(DATA_FIELDS):
        c = F.col(f)
        numeric = FIELD_TYPES[f] in ("int", "bigint")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                 (F.count_if(c == -1) if numeric else F.lit(0).cast("bigint")).alias(f"m{i}"),
                 (F.count_if(c == -99) if numeric else F.lit(0).cast("bigint")).alias(f"s{i}")]
    totals = extract.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("nulls"),
                              F.col(f"m{i}").alias("minus_one"), F.col(f"s{i}").alias("minus_99"))
                     for i, f in enumerate(DATA_FIELDS)])
    return (totals.select("members", F.explode(rows).alias("r"))
            .select("r.field", "members", "r.nulls", "r.minus_one", "r.minus_99"))


def extract_audit(spark: SparkSession, location: str) -> DataFrame:
    """Counts of missing and sentinel values per field of the student extract; no values shown."""
    return extract_audit_of(student_extract(spark, location))


def extract_audit_people(spark: SparkSession, location: str) -> DataFrame:
    """Field and StudentID of every missing or sentinel value, for follow-up; no values shown."""
    return _problems(student_extract(spark, location)).filter(F.col("problem").isNotNull())


def extract_code_distribution_of(extract: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(f).alias("field"), F.col(f).cast("int").alias("value")) for f in CODED_FIELDS]
    long = extract.select(F.explode(F.array(*entries)).alias("e")).select("e.field", "e.value")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("members"))


def extract_code_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Members per value of each coded field (NULL a value of its own), to compare submissions."""
    return extract_code_distribution_of(student_extract(spark, location))


def change_feed(previous: DataFrame, current: DataFrame, key: str = "StudentID") -> DataFrame:
    """Rows of ``current`` that differ from ``previous``, keyed by ``key``.

    ``change`` is 'insert' (new key), 'update' (any field differs, NULL-safe) or
    'delete' (key gone; the previous row is published).  Rows are compared by
    a hash of all fields first and then field by field, in one full outer
    join on the key.
    """
    fields = [c for c in current.columns if c != key]

    def digest(df: DataFrame) -> Column:
        return F.xxhash64(*[F.col(c) for c in fields])

    prev = previous.select(key, F.struct(*fields).alias("p"), digest(previous).alias("ph"))
    cur = current.select(key, F.struct(*fields).alias("c"), digest(current).alias("ch"))
    j = prev.join(cur, key, "full_outer")
    change = (F.when(F.col("p").isNull(), "insert").when(F.col("c").isNull(), "delete")
              .when((F.col("ph") != F.col("ch")) | ~F.col("p").eqNullSafe(F.col("c")), "update"))
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    row = F.when(F.col("change") == "delete", F.col("p")).otherwise(F.col("c"))
    return out.select("change", key, row.alias("r")).select("change", key, *[F.col(f"r.{c}").alias(c) for c in fields])


# When the study's members were last delivered.
PREVIOUS_DELIVERY = dt.datetime(2016, 9, 1)


def delivered_extract(spark: SparkSession, location: str, delivered_at: dt.datetime = PREVIOUS_DELIVERY) -> DataFrame:
    """The extract as delivered at ``delivered_at``: the members listed in ``delivered_cohort``, coded
    from the rows recorded by then."""
    members = load(spark, "delivered_cohort", location, like="study_cohort")
    t = SourceTables(spark, location, {"study_cohort": members})
    return student_extract_of(cohort_scoped(t).as_of(delivered_at))


def extract_change_feed(spark: SparkSession, location: str, last_delivery: str | None = None) -> DataFrame:
    """Inserts, updates and deletes of the extract since the last delivery.

    ``last_delivery`` is the Parquet folder in which the last delivered
    extract was stored.  Without one, that extract is rebuilt from its member
    list and the tables as they stood then.
    """
    previous = spark.read.parquet(last_delivery) if last_delivery else delivered_extract(spark, location)
    return change_feed(previous, student_extract(spark, location))


# ---------------------------------------------------------------------------
# SQL (DuckDB dialect) stating what the extract and its reports return.
# ---------------------------------------------------------------------------

def _extract_sql() -> str:
    from recordweave.plans import person as p
    parts_sql = {
        "i": p.STUDENT_IDENTITY_SQL, "d": p.DEMOGRAPHICS_SQL, "cz": p.CITIZENSHIP_STATUS_SQL,
        "v": p.VETERAN_STATUS_SQL, "h": p.HIGH_SCHOOL_TYPE_SQL, "e": p.ETHNICITY_CODE_SQL,
        "r": p.RACE_FLAGS_SQL, "pa": p.PERMANENT_ADDRESS_SQL, "sr": p.STATE_RESIDENCY_SQL,
        "ma": p.MAILING_ADDRESS_SQL, "lp": p.LOCAL_PHONE_SQL, "pp": p.PERMANENT_PHONE_SQL,
        "ce": p.CAMPUS_EMAIL_SQL, "pe": p.PREFERRED_EMAIL_SQL,
    }
    ctes = ",\n".join(f"{k} AS ({v})" for k, v in parts_sql.items())
    select = []
    for name, typ in LAYOUT:
        if name == "FileSpecVers":
            select.append("CAST(1 AS INTEGER) AS FileSpecVers")
        elif name == "InstituteID":
            select.append("CAST(111111 AS INTEGER) AS InstituteID")
        elif name in BLANK_FIELDS:
            select.append(f"CAST(NULL AS VARCHAR) AS {name}")
        elif name in MINUS_ONE_FIELDS:
            select.append(f"CAST(-1 AS INTEGER) AS {name}")
        else:
            select.append(name)
    joins = " ".join(f"JOIN {k} USING (StudentID)" for k in list(parts_sql)[1:])
    return f"WITH {ctes}\nSELECT {', '.join(select)}\nFROM i {joins}"


STUDENT_EXTRACT_SQL = _extract_sql()


def _audit_sql() -> str:
    arms = []
    for f in DATA_FIELDS:
        numeric = FIELD_TYPES[f] in ("int", "bigint")
        m1 = f"count(*) FILTER (WHERE {f} = -1)" if numeric else "CAST(0 AS BIGINT)"
        m99 = f"count(*) FILTER (WHERE {f} = -99)" if numeric else "CAST(0 AS BIGINT)"
        arms.append(f"SELECT '{f}' AS field, count(*) AS members, count(*) FILTER (WHERE {f} IS NULL) AS nulls, "
                    f"{m1} AS minus_one, {m99} AS minus_99 FROM x")
    return f"WITH x AS ({STUDENT_EXTRACT_SQL})\n" + "\nUNION ALL ".join(arms)


def _audit_people_sql() -> str:
    arms = []
    for f in DATA_FIELDS:
        if FIELD_TYPES[f] in ("int", "bigint"):
            problem = f"CASE WHEN {f} IS NULL THEN 'null' WHEN {f} = -1 THEN '-1' WHEN {f} = -99 THEN '-99' END"
            cond = f"{f} IS NULL OR {f} IN (-1, -99)"
        else:
            problem, cond = "'null'", f"{f} IS NULL"
        arms.append(f"SELECT '{f}' AS field, StudentID, {problem} AS problem FROM x WHERE {cond}")
    return f"WITH x AS ({STUDENT_EXTRACT_SQL})\n" + "\nUNION ALL ".join(arms)


def _code_distribution_sql() -> str:
    arms = [f"SELECT '{f}' AS field, CAST({f} AS INTEGER) AS value, count(*) AS members FROM x GROUP BY {f}"
            for f in CODED_FIELDS]
    return f"WITH x AS ({STUDENT_EXTRACT_SQL})\n" + "\nUNION ALL ".join(arms)


EXTRACT_AUDIT_SQL = _audit_sql()
EXTRACT_AUDIT_PEOPLE_SQL = _audit_people_sql()
EXTRACT_CODE_DISTRIBUTION_SQL = _code_distribution_sql()
