"""The 80-column layout of the study's student record file.

Names and order are part of the file specification and are kept exactly,
including its spellings (``MaritialStatus``, ``Suffix_``) and the two columns
named after their source (``SPRADDR_ZIP``, ``SPRADDR_NATN_CODE``).
"""

from __future__ import annotations

# (column, Spark type) in file order.  "blank" columns have no source in the
# record system and are written as empty text; two of them are fixed at -1.
LAYOUT: list[tuple[str, str]] = [
    ("FileSpecVers", "int"), ("InstituteID", "int"), ("StudyID", "string"), ("StudentID", "bigint"),
    ("Firstname", "string"), ("Middlename", "string"), ("Lastname", "string"), ("Suffix_", "string"),
    ("SSN", "string"), ("DOB_month", "int"), ("DOB_day", "int"), ("DOB_year", "int"), ("Sex", "int"),
    ("MaritialStatus", "int"), ("MaidenName", "string"), ("SpouseFname", "string"),
    ("SpouseMname", "string"), ("SpouseLname", "string"), ("CitizenStatus", "int"),
    ("VeteranStatus", "int"), ("HighSchoolType", "int"), ("GraduationYear", "int"), ("Ethnicity", "int"),
    ("white", "int"), ("black", "int"), ("asian", "int"), ("americanindian", "int"), ("nativehaw", "int"),
    ("PermLine1", "string"), ("PermLine2", "string"), ("PermCity", "string"), ("PermState", "string"),
    ("SPRADDR_ZIP", "string"), ("SPRADDR_NATN_CODE", "string"), ("ResidentofState", "int"),
    ("MailLine1", "string"), ("MailLine2", "string"), ("MailCity", "string"), ("MailState", "string"),
    ("MailZip", "string"), ("Phone1Number", "string"), ("Phone1Type", "int"), ("Phone2Number", "string"),
    ("Phone2Type", "int"), ("CAMPUSEMAILADDRESS", "string"), ("PreferredEmailAddress", "string"),
    ("ParentFirstName", "string"), ("ParentMiddleName", "string"), ("ParentLastName", "string"),
    ("ParentSuffix", "string"), ("ParentAddressLine1", "string"), ("ParentAddressLine2", "string"),
    ("ParentAddressCity", "string"), ("ParentAddressStateorProvince", "string"),
    ("ParentAddressZip", "string"), ("ParentCountry_ifnotUSA", "string"), ("ParentEmail", "string"),
    ("ParentPhone", "string"), ("ParentCellPhone", "string"), ("ParentInternationalPhone", "string"),
    ("OtherContactFirstName", "string"), ("OtherContactMiddleName", "string"),
    ("OtherContactLastName", "string"), ("OtherContactSuffix", "string"),
    ("RelOtherContacttoStudent", "int"), ("OtherContactAddressLine1", "string"),
    ("OtherContactAddressLine2", "string"), ("OtherContactAddressCity", "string"),
    ("OthContAddrStateorProvince", "string"), ("OtherContactAddressZip", "string"),
    ("OthConCountryifnotUSA", "string"), ("OtherContactEmail", "string"), ("OtherPhone", "string"),
    ("OtherCellPhone", "string"), ("AdditionalContactFirstName", "string"),
    ("AdditionalContactMiddleName", "string"), ("AdditionalContactLastName", "string"),
    ("AdditionalContactSuffix", "string"), ("AdditionalPhone", "string"), ("RelAddlContacttoStudent", "int"),
]

# Fields with no source in the record system: blank text, except the two relationship codes.
BLANK_FIELDS: tuple[str, ...] = (
    "MaidenName", "SpouseFname", "SpouseMname", "SpouseLname",
    "ParentFirstName", "ParentMiddleName", "ParentLastName", "ParentSuffix", "ParentAddressLine1",
    "ParentAddressLine2", "ParentAddressCity", "ParentAddressStateorProvince", "ParentAddressZip",
    "ParentCountry_ifnotUSA", "ParentEmail", "ParentPhone", "ParentCellPhone",
    "ParentInternationalPhone", "OtherContactFirstName", "OtherContactMiddleName",
    "OtherContactLastName", "OtherContactSuffix", "OtherContactAddressLine1",
    "OtherContactAddressLine2", "OtherContactAddressCity", "OthContAddrStateorProvince",
    "OtherContactAddressZip", "OthConCountryifnotUSA", "OtherContactEmail", "OtherPhone",
    "OtherCellPhone", "AdditionalContactFirstName", "AdditionalContactMiddleName",
    "AdditionalContactLastName", "AdditionalContactSuffix", "AdditionalPhone",
)
MINUS_ONE_FIELDS: tuple[str, ...] = ("RelOtherContacttoStudent", "RelAddlContacttoStudent")

# The 38 fields that come from data, in file order; audits report on these.
DATA_FIELDS: list[str] = [
    name for name, _ in LAYOUT
    if name not in BLANK_FIELDS and name not in MINUS_ONE_FIELDS
    and name not in ("FileSpecVers", "InstituteID", "Phone1Type", "Phone2Type")
]

# Coded integer fields whose value distribution is compared between submissions.
CODED_FIELDS: list[str] = [
    "Sex", "MaritialStatus", "CitizenStatus", "VeteranStatus", "HighSchoolType", "Ethnicity",
    "white", "black", "asian", "americanindian", "nativehaw", "ResidentofState",
]

FIELD_TYPES: dict[str, str] = dict(LAYOUT)
