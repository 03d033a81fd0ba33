"""Declared schemas of the raw student-record tables.

Types are declared, never inferred: codes and ZIP codes look numeric but are
text, and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
TS = TimestampNTZType()
MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


SCHEMAS: dict[str, StructType] = {
    "person_names": _schema(
        ("pidm", L), ("id", S), ("last_name", S), ("first_name", S), ("mi", S),
        ("change_ind", S), ("entity_ind", S), ("activity_date", TS),
    ),
    "person_bio": _schema(
        ("pidm", L), ("ssn", S), ("birth_date", TS), ("sex", S), ("mrtl_code", S),
        ("citz_code", S), ("ethn_cde", S), ("name_suffix", S), ("citz_ind", S),
        ("activity_date", TS),
    ),
    "visa_history": _schema(
        ("pidm", L), ("seq_no", L), ("vtyp_code", S), ("visa_number", S),
        ("natn_code_issue", S), ("visa_start_date", TS), ("visa_expire_date", TS),
        ("activity_date", TS),
    ),
    "account_charges": _schema(
        ("pidm", L), ("tran_number", L), ("term_code", S), ("detail_code", S),
        ("amount", MONEY), ("balance", MONEY), ("effective_date", TS), ("entry_date", TS),
        ("srce_code", S), ("description", S),
    ),
    "student_terms": _schema(
        ("pidm", L), ("term_code_eff", S), ("levl_code", S), ("styp_code", S),
        ("stst_code", S), ("resd_code", S), ("vetc_code", S), ("atts_codes", ArrayType(S, True)),
        ("activity_date", TS),
    ),
    "school_history": _schema(
        ("pidm", L), ("sbgi_code", S), ("admr_code", S), ("dplm_code", S),
        ("graduation_date", TS), ("activity_date", TS), ("gpa", S),
    ),
    "code_book": _schema(
        ("code_type", S), ("code", S), ("description", S), ("activity_date", TS),
    ),
    "race_reports": _schema(
        ("pidm", L), ("race_cde", S), ("data_origin", S), ("activity_date", TS),
    ),
    "addresses": _schema(
        ("pidm", L), ("atyp_code", S), ("seqno", L), ("from_date", TS), ("to_date", TS),
        ("street_line1", S), ("street_line2", S), ("street_line3", S), ("city", S),
        ("stat_code", S), ("zip", S), ("cnty_code", S), ("natn_code", S), ("status_ind", S),
        ("activity_date", TS),
    ),
    "phones": _schema(
        ("pidm", L), ("tele_code", S), ("seqno", L), ("phone_area", S), ("phone_number", S),
        ("phone_ext", S), ("unlist_ind", S), ("ctry_code_phone", S), ("status_ind", S),
        ("primary_ind", S), ("activity_date", TS),
    ),
    "emails": _schema(
        ("pidm", L), ("emal_code", S), ("email_address", S), ("status_ind", S),
        ("preferred_ind", S), ("activity_date", TS),
    ),
    "study_cohort": _schema(
        ("pidm", L), ("study_id", S), ("selection", S), ("added_at", TS),
    ),
}

# Tables keyed by the person key, in the order reports list them.
PERSON_TABLES: tuple[str, ...] = (
    "person_bio", "visa_history", "account_charges", "student_terms", "school_history",
    "race_reports", "addresses", "phones", "emails", "study_cohort",
)

SOURCE_TABLES: tuple[str, ...] = ("person_names",) + PERSON_TABLES[:6] + ("code_book",) + PERSON_TABLES[6:]

# The timestamp that records when a row was last touched, per table; used for as-of snapshots.
RECORDED_AT: dict[str, str] = {
    "person_names": "activity_date",
    "person_bio": "activity_date",
    "visa_history": "activity_date",
    "account_charges": "entry_date",
    "student_terms": "activity_date",
    "school_history": "activity_date",
    "code_book": "activity_date",
    "race_reports": "activity_date",
    "addresses": "activity_date",
    "phones": "activity_date",
    "emails": "activity_date",
    "study_cohort": "added_at",
}
