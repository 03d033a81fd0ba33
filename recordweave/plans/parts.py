"""Per-person parts: each reduces one history table to at most one row per pidm.

Parts carry no cohort restriction; jobs attach them to the cohort base with
left joins.  Output columns are prefixed so that any set of parts can be
joined side by side into the wide extract row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG, ExtractConfig
from recordweave.functions.codes import concat_present
from recordweave.operators.history import latest, latest_by_kind
from recordweave.operators.joins import lookup
from recordweave.sources.tables import SourceTables

RACE_CODES = ("0", "1", "2", "3", "4", "5", "6")


def bio_record(t: SourceTables) -> DataFrame:
    """The demographics row of each pidm.

    Repeated rows are exact copies; should two rows differ, the most recently
    touched wins and then the smallest values, so one row is always chosen.
    """
    bio = t.person_bio
    order = [F.col("activity_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in
        ("ssn", "birth_date", "sex", "mrtl_code", "citz_code", "ethn_cde", "name_suffix", "citz_ind")]
    row = latest(bio, ["pidm"], order)
    return row.select(
        "pidm",
        F.col("ssn").alias("bio_ssn"), F.col("birth_date").alias("bio_birth_date"),
        F.col("sex").alias("bio_sex"), F.col("mrtl_code").alias("bio_mrtl_code"),
        F.col("citz_code").alias("bio_citz_code"), F.col("ethn_cde").alias("bio_ethn_cde"),
        F.col("name_suffix").alias("bio_name_suffix"), F.lit(True).alias("has_bio"),
    )


def latest_visa_record(t: SourceTables) -> DataFrame:
    """The visa row with the highest sequence number of each pidm."""
    row = latest(t.visa_history, ["pidm"], [
        F.col("seq_no").desc_nulls_last(), F.col("activity_date").desc_nulls_last(),
        F.col("vtyp_code").asc_nulls_last()])
    return row.select("pidm", F.col("vtyp_code").alias("visa_type"),
                      F.col("visa_expire_date").alias("visa_expire_date"))


def veteran_evidence(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which kinds of veteran evidence each pidm has; pidms without any get no row.

    Exemption charges are judged one row at a time (a later reversal does not
    cancel a positive charge).  The charge filter reaches the Parquet scan, each
    table is scanned once, and the final aggregate is partial, so the large
    transaction table ships at most one row per pidm and task.
    """
    charges = (t.account_charges
               .filter((F.col("detail_code") == cfg.veteran_detail_code) & (F.col("amount") > 0))
               .select("pidm", F.lit(True).alias("b"), F.lit(False).alias("v"), F.lit(False).alias("f")))
    vet_code = F.coalesce(F.col("vetc_code").isin(list(cfg.veteran_cert_codes)), F.lit(False))
    vfor = F.coalesce(F.array_contains("atts_codes", cfg.veteran_attribute), F.lit(False))
    terms = (t.student_terms.select("pidm", F.lit(False).alias("b"), vet_code.alias("v"), vfor.alias("f"))
             .filter(F.col("v") | F.col("f")))
    return charges.unionByName(terms).groupBy("pidm").agg(
        F.bool_or("b").alias("has_benefit_charge"),
        F.bool_or("v").alias("has_vet_code"),
        F.bool_or("f").alias("has_vfor"),
    )


def school_order():
    """Latest high-school record first: undated counts as newest, then stable tie-breaks."""
    return [F.col("activity_date").desc_nulls_first(), F.col("sbgi_code").asc_nulls_last(),
            F.col("admr_code").asc_nulls_last(), F.col("graduation_date").asc_nulls_last()]


def school_descriptions(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    return t.code_book.filter(F.col("code_type") == cfg.school_code_type)


def latest_school(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each pidm's latest high-school record with its school description."""
    row = latest(t.school_history, ["pidm"], school_order())
    row = lookup(row, school_descriptions(t, cfg), "sbgi_code", "code",
                 {"description": "hs_description"})
    return row.select(
        "pidm", F.col("sbgi_code").alias("hs_sbgi_code"), F.col("admr_code").alias("hs_admr_code"),
        F.col("graduation_date").alias("hs_graduation_date"),
        F.col("activity_date").alias("hs_activity_date"), "hs_description",
        F.lit(True).alias("has_school"))


def race_descriptions(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    return t.code_book.filter(F.col("code_type") == cfg.race_code_type)


def described_races(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Race reports with the code-book description attached (NULL when none)."""
    return lookup(t.race_reports.select("pidm", "race_cde"), race_descriptions(t, cfg),
                  "race_cde", "code", {"description": "race_description"})


def race_summary(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per pidm: which race codes are reported with a description, and how many of 1-5 are reported.

    One scan of the reports, one broadcast lookup and one aggregate replace a
    join per race code.
    """
    r = described_races(t, cfg)
    aggs = [F.max((F.col("race_cde") == c) & F.col("race_description").isNotNull())
            .alias(f"race_described_{c}") for c in RACE_CODES]
    aggs.append(F.count_distinct(F.when(F.col("race_cde").isin("1", "2", "3", "4", "5"),
                                        F.col("race_cde"))).cast("int").alias("races_reported_1_5"))
    return r.groupBy("pidm").agg(*aggs)


ADDRESS_ORDER = [("seqno", "desc_nulls_last"), ("activity_date", "desc_nulls_last"),
                 ("street_line1", "asc_nulls_last")]


def latest_addresses(t: SourceTables, kinds: dict[str, str]) -> DataFrame:
    """The highest-sequence address of each kind per pidm, all kinds from one scan and one shuffle.

    ``kinds`` maps an output prefix to an address type.  Line 2 is lines 2 and
    3 joined with no separator, skipping NULL or empty parts.  Status and
    validity dates are not checked; values are kept as stored.
    """
    a = t.addresses.filter(F.col("atyp_code").isin(list(kinds.values())))
    fields = {
        "line1": "street_line1",
        "line2": concat_present("street_line2", "street_line3", skip_empty=True),
        "city": "city", "state": "stat_code", "zip": "zip", "natn_code": "natn_code",
    }
    conds = {prefix: F.col("atyp_code") == kind for prefix, kind in kinds.items()}
    return latest_by_kind(a, "pidm", conds, ADDRESS_ORDER, fields)


def latest_address(t: SourceTables, kind: str, prefix: str) -> DataFrame:
    """The highest-sequence address of one kind per pidm (see :func:`latest_addresses`)."""
    return latest_addresses(t, {prefix: kind})


def latest_term(t: SourceTables) -> DataFrame:
    """Each pidm's term-effective record with the greatest term code as text ('999999' is latest)."""
    row = latest(t.student_terms, ["pidm"], [F.col("term_code_eff").desc_nulls_last()])
    return row.select("pidm", F.col("term_code_eff").alias("term_code_eff"),
                      F.col("levl_code").alias("term_levl_code"),
                      F.col("resd_code").alias("term_resd_code"),
                      F.lit(True).alias("has_term"))


PHONE_ORDER = [("seqno", "desc_nulls_last"), ("activity_date", "desc_nulls_last"),
               ("phone_area", "asc_nulls_last"), ("phone_number", "asc_nulls_last")]


def latest_listed_phones(t: SourceTables, kinds: dict[str, str], cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """The highest-sequence listed phone of each kind per pidm; area and number joined as stored.

    ``kinds`` maps an output column to a phone type.  A NULL unlisted flag means
    listed, so an older listed number beats a newer unlisted one.
    """
    listed = F.col("unlist_ind").isNull() | F.col("unlist_ind").isin(list(cfg.listed_values))
    p = t.phones.filter(listed & F.col("tele_code").isin(list(kinds.values())))
    conds = {out: F.col("tele_code") == kind for out, kind in kinds.items()}
    picked = latest_by_kind(p, "pidm", conds, PHONE_ORDER,
                            {"number": concat_present("phone_area", "phone_number")})
    return picked.select("pidm", *[F.col(f"{out}_number").alias(out) for out in kinds])


def latest_listed_phone(t: SourceTables, kind: str, out: str,
                        cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """The highest-sequence listed phone of one kind (see :func:`latest_listed_phones`)."""
    return latest_listed_phones(t, {out: kind}, cfg)


def latest_emails(t: SourceTables, kinds: dict[str, object]) -> DataFrame:
    """The most recent e-mail row meeting each condition, lower-cased; ties to the smallest address.

    ``kinds`` maps an output column to a row condition.  One scan and one
    shuffle serve every condition.
    """
    e = t.emails.withColumn("__low", F.lower(F.col("email_address")))
    picked = latest_by_kind(e, "pidm", kinds, [("activity_date", "desc_nulls_last"), ("__low", "asc_nulls_last")],
                            {"address": "__low"})
    return picked.select("pidm", *[F.col(f"{out}_address").alias(out) for out in kinds])


def campus_email_condition(cfg: ExtractConfig = DEFAULT_CONFIG):
    """Active, and in the campus domain (case-insensitive, untrimmed, so a trailing space fails)."""
    return ((F.col("status_ind") == cfg.active_email_status)
            & F.lower(F.col("email_address")).endswith(cfg.campus_domain.lower()))


def preferred_email_condition(cfg: ExtractConfig = DEFAULT_CONFIG):
    """Active and preferred, any domain."""
    return ((F.col("status_ind") == cfg.active_email_status) & (F.col("preferred_ind") == cfg.preferred_flag))


def campus_email_part(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Most recent active address in the campus domain."""
    return latest_emails(t, {"campus_email": campus_email_condition(cfg)})


def preferred_email_part(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> DataFrame:
    """Most recent active preferred address in any domain; no fallback."""
    return latest_emails(t, {"preferred_email": preferred_email_condition(cfg)})


def contact_parts(t: SourceTables, cfg: ExtractConfig = DEFAULT_CONFIG) -> list[DataFrame]:
    """Both addresses, both phones and both e-mails: one scan and one shuffle per table."""
    return [
        latest_addresses(t, {"perm": cfg.permanent_address_kind, "mail": cfg.mailing_address_kind}),
        latest_listed_phones(t, {"phone1": cfg.local_phone_kind, "phone2": cfg.permanent_phone_kind}, cfg),
        latest_emails(t, {"campus_email": campus_email_condition(cfg),
                          "preferred_email": preferred_email_condition(cfg)}),
    ]
