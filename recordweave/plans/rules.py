"""Coding rules of the study record, as column expressions over the wide person row.

Each rule reads the prefixed columns that :mod:`recordweave.plans.parts`
produces, so the same expression serves a single-field job and the full extract.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordweave.config import DEFAULT_CONFIG, ExtractConfig
from recordweave.functions.codes import after, classify, fill, present, recode

# Race/ethnicity reporting categories: code and label, in the study's wording
# (the Black label ends in a space in the original file layout).
CATEGORY_LABELS: dict[int, str] = {
    6: "International",
    3: "Hispanic or Latino",
    9: "Two or More Races",
    1: "White",
    2: "Black or African-American ",
    4: "Asian",
    5: "American Indian or Alaskan Native",
    8: "Native Hawaiian or Other Pacific Islander Only",
    7: "Unknown or Not Reported",
}

# Race flag columns of the extract and the race code each stands for.
RACE_FLAG_CODES: dict[str, str] = {
    "white": "5", "black": "3", "asian": "2", "americanindian": "1", "nativehaw": "4",
}


def sex_code(sex: Column | str = "bio_sex") -> Column:
    """'M' 0, 'F' 1, anything else or missing -1."""
    return fill(recode(sex, {"M": 0, "F": 1}), -1).cast("int")


def marital_code(mrtl: Column | str = "bio_mrtl_code") -> Column:
    """'S' 0, 'M' 1, anything else or missing -1."""
    return fill(recode(mrtl, {"S": 0, "M": 1}), -1).cast("int")


def citizen_status(cfg: ExtractConfig = DEFAULT_CONFIG) -> Column:
    """2 for a valid permanent-resident latest visa, else the citizenship code: Y 1, N 3, U -1, else NULL."""
    valid_pr = (F.col("visa_type") == cfg.permanent_resident_visa) & after("visa_expire_date", cfg.visa_cutoff)
    by_code = recode("bio_citz_code", {"Y": 1, "N": 3, "U": -1})
    return classify([(valid_pr, 2)], default=by_code).cast("int")


def veteran_status() -> Column:
    """1 with any veteran evidence, else 0."""
    return F.when(F.col("has_benefit_charge") | F.col("has_vet_code") | F.col("has_vfor"), 1) \
        .otherwise(0).cast("int")


def high_school_type(cfg: ExtractConfig = DEFAULT_CONFIG) -> Column:
    """Completion code of the latest high-school record; first matching rule wins."""
    admr, sbgi, desc = F.col("hs_admr_code"), F.col("hs_sbgi_code"), F.col("hs_description")
    return classify([
        (admr.isin(list(cfg.diploma_admission_codes)) & (sbgi != cfg.home_school_code), 1),
        (admr == cfg.ged_admission_code, 2),
        (sbgi == cfg.home_school_code, 4),
        ((desc == cfg.unknown_school_description) | desc.isNull(), -1),
        (desc.isNotNull(), 1),
    ], default=-99).cast("int")


def graduation_year() -> Column:
    return F.year("hs_graduation_date").cast("int")


def ethnicity(ethn: Column | str = "bio_ethn_cde") -> Column:
    """The ethnicity code read as a number: 2 gives 1 (Hispanic), 1 gives 0; else NULL."""
    return recode(ethn, {2: 1, 1: 0}, numeric=True).cast("int")


def race_flag(code: str) -> Column:
    """1 when a demographics row exists and the race is reported with a description; else NULL."""
    return present(F.when(F.col("has_bio") & F.col(f"race_described_{code}"), F.lit(True))).cast("int")


def residency_class(resd: Column | str = "term_resd_code",
                    cfg: ExtractConfig = DEFAULT_CONFIG) -> Column:
    """In-state 1, out-of-state 0, missing -1, unexpected -99."""
    c = F.col(resd) if isinstance(resd, str) else resd
    return classify([
        (c.isin(list(cfg.in_state_codes)), 1),
        (c.isin(list(cfg.out_of_state_codes)), 0),
        (c.isNull(), -1),
    ], default=-99).cast("int")


def race_category() -> Column:
    """Federal race/ethnicity reporting category by precedence; NULL without a demographics row."""
    d = {c: F.coalesce(F.col(f"race_described_{c}"), F.lit(False)) for c in "0123456"}
    code = classify([
        (d["6"], 6),
        (F.col("bio_ethn_cde") == "2", 3),
        (F.coalesce(F.col("races_reported_1_5"), F.lit(0)) >= 2, 9),
        (d["5"], 1), (d["3"], 2), (d["2"], 4), (d["1"], 5), (d["4"], 8),
    ], default=7)
    return F.when(F.col("has_bio"), code).cast("int")


def category_label(code: Column | str = "category_code") -> Column:
    return recode(code, CATEGORY_LABELS)


def gender_label() -> Column:
    return F.when(F.col("has_bio"), recode("bio_sex", {"M": "Male", "F": "Female"}))
