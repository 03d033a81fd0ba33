"""Configuration of the student extract: the literals a submission is tuned with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ExtractConfig:
    """Values that an institution edits before a submission.

    The defaults are those of the study's 2017 file specification.
    """

    file_spec_version: int = 1
    # Institution identifier stamped on every row; replace with your own.
    institution_id: int = 111111
    # A permanent-resident visa counts only when it expires strictly after this instant.
    visa_cutoff: dt.datetime = dt.datetime(2017, 1, 1, 0, 0, 0)
    permanent_resident_visa: str = "PR"
    # School code that stands for home schooling.
    home_school_code: str = "H77777"
    # Admission codes that mean a regular high-school diploma.
    diploma_admission_codes: tuple[str, ...] = ("GRAD", "6SEM")
    ged_admission_code: str = "GED"
    unknown_school_description: str = "Unknown"
    # Residency codes of the term-effective student record.
    in_state_codes: tuple[str, ...] = ("1", "B")
    out_of_state_codes: tuple[str, ...] = ("6", "M", "2")
    # Veteran evidence: exemption detail code, certification codes and student attribute.
    veteran_detail_code: str = "EX21"
    veteran_cert_codes: tuple[str, ...] = ("0", "1", "2", "4", "6", "7", "9", "P")
    veteran_attribute: str = "VFOR"
    # E-mail rules.
    campus_domain: str = "@my.example.edu"
    active_email_status: str = "A"
    preferred_flag: str = "Y"
    # Phone rules: which kinds feed the two phone fields, and the "listed" values.
    local_phone_kind: str = "MA"
    permanent_phone_kind: str = "PR"
    listed_values: tuple[str, ...] = ("N",)
    # Address kinds.
    permanent_address_kind: str = "PR"
    mailing_address_kind: str = "MA"
    # Code-book types.
    school_code_type: str = "SBGI"
    race_code_type: str = "RACE"


DEFAULT_CONFIG = ExtractConfig()
