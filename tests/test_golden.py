"""Rule boundaries of the student extract, one hand-built person per case."""
# All people, addresses, phones and e-mail addresses below are made up for these tests.

import datetime as dt
from decimal import Decimal

import pytest

from recordweave.plans.extract import student_extract_of
from recordweave.plans.person import race_ethnicity_category_of
from tests.builders import T0, People, race_code_book


def extract_rows(spark, people):
    df = student_extract_of(people.tables(spark))
    return {r["StudentID"]: r for r in df.collect()}


def test_name_only_member_gets_defaults(spark):
    r = extract_rows(spark, People().person(1))[1]
    assert (r["Sex"], r["MaritialStatus"], r["HighSchoolType"], r["ResidentofState"]) == (-1, -1, -1, -1)
    assert r["VeteranStatus"] == 0
    assert r["CitizenStatus"] is None and r["Ethnicity"] is None
    assert all(r[c] is None for c in ("white", "black", "asian", "americanindian", "nativehaw"))
    assert (r["Phone1Type"], r["Phone2Type"]) == (1, 1)
    assert (r["FileSpecVers"], r["InstituteID"]) == (1, 111111)
    assert (r["RelOtherContacttoStudent"], r["RelAddlContacttoStudent"]) == (-1, -1)
    assert r["MaidenName"] is None and r["AdditionalPhone"] is None


def test_superseded_names_and_cohort(spark):
    p = People().person(1).person(2, in_cohort=False).person(3, study_id=None).person(4, study_id="00012345")
    p.add("person_names", pidm=1, id="@1", last_name="Older", first_name="Name", change_ind="N",
          entity_ind="P", activity_date=dt.datetime(2010, 1, 1))
    rows = extract_rows(spark, p)
    assert set(rows) == {1, 3, 4}
    assert rows[1]["Lastname"] == "Last1"
    assert rows[3]["StudyID"] is None
    assert rows[4]["StudyID"] == "00012345"


def test_member_without_current_name_is_left_out(spark):
    p = People()
    p.add("study_cohort", pidm=9, study_id="1", selection="S", added_at=T0)
    p.add("person_names", pidm=9, id="@9", last_name="Old", change_ind="N", entity_ind="P", activity_date=T0)
    assert extract_rows(spark, p) == {}


@pytest.mark.parametrize("citz,visas,expected", [
    ("Y", [(1, "PR", dt.datetime(2020, 1, 1))], 2),
    ("N", [(1, "PR", dt.datetime(2017, 1, 1))], 3),
    ("N", [(1, "PR", None)], 3),
    ("N", [(1, "PR", dt.datetime(2017, 1, 1, 0, 0, 1))], 2),
    ("N", [(1, "PR", dt.datetime(2020, 1, 1)), (2, "F1", dt.datetime(2020, 1, 1))], 3),
    ("U", [], -1),
    ("R", [], None),
])
def test_citizen_status(spark, citz, visas, expected):
    p = People().person(1, citz_code=citz)
    for seq, typ, exp in visas:
        p.add("visa_history", pidm=1, seq_no=seq, vtyp_code=typ, visa_expire_date=exp, natn_code_issue="X",
              visa_start_date=T0, activity_date=T0)
    assert extract_rows(spark, p)[1]["CitizenStatus"] == expected


def _charge(p, pidm, tran, code, amount):
    p.add("account_charges", pidm=pidm, tran_number=tran, term_code="201610", detail_code=code,
          amount=Decimal(amount), balance=Decimal("0"), effective_date=T0, entry_date=T0, srce_code="T",
          description="made-up")


def test_veteran_status(spark):
    p = People().person(1).person(2).person(3).person(4)
    _charge(p, 1, 1, "EX21", "100")
    _charge(p, 1, 2, "EX21", "-100")
    _charge(p, 2, 1, "EX21", "0")
    p.add("student_terms", pidm=2, term_code_eff="201610", levl_code="UG", vetc_code="3", activity_date=T0)
    _charge(p, 3, 1, "EX21", "5")
    p.add("student_terms", pidm=3, term_code_eff="201610", levl_code="UG", vetc_code="P", atts_codes=["HONR", "VFOR"],
          activity_date=T0)
    p.add("student_terms", pidm=4, term_code_eff="201610", levl_code="UG", atts_codes=["VFOR"], activity_date=T0)
    rows = extract_rows(spark, p)
    assert len(rows) == 4
    assert {k: r["VeteranStatus"] for k, r in rows.items()} == {1: 1, 2: 0, 3: 1, 4: 1}


@pytest.mark.parametrize("records,expected_type,expected_year", [
    ([("GRAD", "H77777", T0)], 4, None),
    ([("GED", "H77777", T0)], 2, None),
    ([("GRAD", None, T0)], -1, None),
    ([(None, "H00001", T0)], 1, None),
    ([(None, "H00002", T0)], -1, None),
    ([(None, "H00009", T0)], -1, None),
    ([("GED", "H00001", None), ("GRAD", "H00001", T0)], 2, None),
    ([("6SEM", "H00001", T0), ("GRAD", "H00001", dt.datetime(2010, 1, 1))], 1, 2012),
])
def test_high_school_type(spark, records, expected_type, expected_year):
    p = People().person(1)
    p.add("code_book", code_type="SBGI", code="H00001", description="Central High", activity_date=T0)
    p.add("code_book", code_type="SBGI", code="H00002", description="Unknown", activity_date=T0)
    p.add("code_book", code_type="SBGI", code="H77777", description="Home School", activity_date=T0)
    for admr, sbgi, act in records:
        p.add("school_history", pidm=1, sbgi_code=sbgi, admr_code=admr, activity_date=act,
              graduation_date=dt.datetime(2012, 5, 30) if admr == "6SEM" else None)
    r = extract_rows(spark, p)[1]
    assert r["HighSchoolType"] == expected_type
    assert r["GraduationYear"] == expected_year


def _races(p, pidm, codes):
    for c in codes:
        p.add("race_reports", pidm=pidm, race_cde=c, data_origin="X", activity_date=T0)


def test_races_flags_and_categories(spark):
    p = race_code_book(People(), described=("0", "1", "3", "4", "5", "6"))
    p.person(1, ethn_cde="1").person(2, ethn_cde="2").person(3, ethn_cde="1").person(4)
    _races(p, 1, ["2", "5"])          # 2 has no description here
    _races(p, 2, ["5", "6"])
    _races(p, 3, ["0", "3", "3"])
    _races(p, 4, ["5"])               # no demographics row
    rows = extract_rows(spark, p)
    flags = ("white", "black", "asian", "americanindian", "nativehaw")
    assert [rows[1][f] for f in flags] == [1, None, None, None, None]
    assert rows[1]["Ethnicity"] == 0
    assert [rows[2][f] for f in flags] == [1, None, None, None, None]
    assert rows[2]["Ethnicity"] == 1
    assert [rows[3][f] for f in flags] == [None, 1, None, None, None]
    assert [rows[4][f] for f in flags] == [None] * 5
    cat = {r["StudentID"]: r for r in race_ethnicity_category_of(p.tables(spark)).collect()}
    assert cat[1]["category_label"] == "Two or More Races"
    assert cat[2]["category_label"] == "International"
    assert cat[3]["category_label"] == "Black or African-American "
    assert cat[4]["category_code"] is None and cat[4]["gender_label"] is None


def test_two_described_races(spark):
    p = race_code_book(People()).person(1, ethn_cde="1", sex="F")
    _races(p, 1, ["2", "5"])
    r = extract_rows(spark, p)[1]
    assert (r["asian"], r["white"], r["black"]) == (1, 1, None)
    cat = race_ethnicity_category_of(p.tables(spark)).collect()[0]
    assert (cat["category_code"], cat["gender_label"]) == (9, "Female")


def test_ethnicity_reads_numbers(spark):
    p = People().person(1, ethn_cde=" 2 ").person(2, ethn_cde="1.0").person(3, ethn_cde="U").person(4, ethn_cde="3")
    rows = extract_rows(spark, p)
    assert [rows[k]["Ethnicity"] for k in (1, 2, 3, 4)] == [1, 0, None, None]


def test_address_lines_joined(spark):
    p = People().person(1).person(2).person(3).person(4)
    for pidm, l2, l3 in [(1, "Apt 4", "Rear"), (2, None, "Rear"), (3, None, None), (4, "", "")]:
        p.add("addresses", pidm=pidm, atyp_code="PR", seqno=1, street_line1="1 Main St", street_line2=l2,
              street_line3=l3, from_date=T0, activity_date=T0)
    p.add("addresses", pidm=1, atyp_code="PR", seqno=0, street_line1="old", from_date=T0, activity_date=T0)
    p.add("addresses", pidm=1, atyp_code="MA", seqno=7, street_line1="mail", from_date=T0, activity_date=T0)
    rows = extract_rows(spark, p)
    assert [rows[k]["PermLine2"] for k in (1, 2, 3, 4)] == ["Apt 4Rear", "Rear", None, None]
    assert rows[1]["PermLine1"] == "1 Main St"
    assert rows[1]["MailLine1"] == "mail" and rows[2]["MailLine1"] is None


def test_residency_takes_latest_term(spark):
    p = People().person(1).person(2).person(3)
    for pidm, term, code in [(1, "201610", "1"), (1, "201710", "X"), (2, "201710", "6"), (2, "999999", "B"),
                             (3, "201610", None)]:
        p.add("student_terms", pidm=pidm, term_code_eff=term, levl_code="UG", resd_code=code, activity_date=T0)
    rows = extract_rows(spark, p)
    assert [rows[k]["ResidentofState"] for k in (1, 2, 3)] == [-99, 1, -1]


def test_listed_phone_beats_newer_unlisted(spark):
    p = People().person(1).person(2)
    p.add("phones", pidm=1, tele_code="MA", seqno=1, phone_area="210", phone_number="5550101", activity_date=T0)
    p.add("phones", pidm=1, tele_code="MA", seqno=2, phone_area="210", phone_number="5550102", unlist_ind="Y",
          activity_date=T0)
    p.add("phones", pidm=1, tele_code="PR", seqno=3, phone_number="555-0103", unlist_ind="N", activity_date=T0)
    p.add("phones", pidm=2, tele_code="MA", seqno=1, phone_area="210", unlist_ind="y", activity_date=T0)
    rows = extract_rows(spark, p)
    assert rows[1]["Phone1Number"] == "2105550101"
    assert rows[1]["Phone2Number"] == "555-0103"
    assert rows[2]["Phone1Number"] is None


def test_emails(spark):
    p = People().person(1).person(2)
    p.add("emails", pidm=1, emal_code="UNIV", email_address="A@My.Example.EDU", status_ind="A", preferred_ind="N",
          activity_date=dt.datetime(2015, 1, 1))
    p.add("emails", pidm=1, emal_code="UNIV", email_address="b@my.example.edu", status_ind="I", preferred_ind="Y",
          activity_date=dt.datetime(2016, 1, 1))
    p.add("emails", pidm=1, emal_code="UNIV", email_address="c@my.example.edu ", status_ind="A",
          activity_date=dt.datetime(2017, 1, 1))
    p.add("emails", pidm=1, emal_code="UNIV", email_address="d@my.example.edu.example.org", status_ind="A",
          activity_date=dt.datetime(2017, 1, 1))
    for addr in ("b@example.com", "a@example.com"):
        p.add("emails", pidm=2, emal_code="PERS", email_address=addr, status_ind="A", preferred_ind="Y",
              activity_date=T0)
    rows = extract_rows(spark, p)
    assert rows[1]["CAMPUSEMAILADDRESS"] == "a@my.example.edu"
    assert rows[1]["PreferredEmailAddress"] is None
    assert rows[2]["PreferredEmailAddress"] == "a@example.com"


def test_repeated_demographics_do_not_multiply(spark):
    p = People().person(1, sex="M", mrtl_code="M", birth_date=dt.datetime(1995, 2, 3, 14, 5))
    p.add("person_bio", pidm=1, sex="M", mrtl_code="M", birth_date=dt.datetime(1995, 2, 3, 14, 5), activity_date=T0)
    rows = student_extract_of(p.tables(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["DOB_month"], r["DOB_day"], r["DOB_year"], r["Sex"], r["MaritialStatus"]) == (2, 3, 1995, 0, 1)


def test_layout_is_80_columns_in_order(spark):
    from recordweave.plans.layout import LAYOUT
    df = student_extract_of(People().person(1).tables(spark))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == LAYOUT
    assert len(df.columns) == 80
