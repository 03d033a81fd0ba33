"""Merging of records entered twice, on made-up persons."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from recordweave.plans.extract import student_extract_of
from recordweave.plans.members import cohort_scoped
from recordweave.plans.merging import merged_person_records_of, merged_tables, same_persons, without_contradictions
from tests.builders import T0, People

DAY, LATER = dt.datetime(1992, 7, 3), dt.datetime(2016, 1, 1)


def named(p, pidm, last, first="Ann", **values):
    p.person(pidm, bio=True, **values)
    p.rows["person_names"][-1] = (pidm, f"@{pidm}", last, first, None, None, "P", T0)


def test_a_person_entered_twice_is_submitted_once(spark):
    p = People()
    named(p, 7, "Meyer", ssn="111-11-1111", birth_date=DAY, sex="F")
    named(p, 3, "Meyer", in_cohort=False, ssn="111111111", birth_date=DAY, citz_code="Y")
    named(p, 5, "Other", ssn="222222222", birth_date=DAY)
    p.rows["person_names"][1] = (3, "@3", "Meyer-Lang", "Ann", None, None, "P", LATER)
    for pidm, seqno, street, at in [(7, 1, "Old", T0), (7, 2, "Newest", LATER), (3, 1, "Newer", dt.datetime(2015, 6, 1))]:
        p.add("addresses", pidm=pidm, atyp_code="PR", seqno=seqno, street_line1=street, activity_date=at)
    for pidm, number in [(7, 1), (7, 1), (7, 2), (3, 1), (5, 1)]:  # one row sent twice
        p.add("account_charges", pidm=pidm, tran_number=number, detail_code="EX21", amount=Decimal(5), entry_date=T0)
    for pidm, resd, at in [(7, "6", T0), (3, "1", LATER)]:
        p.add("student_terms", pidm=pidm, term_code_eff="201510", resd_code=resd, activity_date=at)
    t = p.tables(spark)
    merged = merged_tables(t, same_persons(t))
    rows = {r.StudentID: r for r in student_extract_of(cohort_scoped(merged)).collect()}
    assert set(rows) == {5, 7}
    assert (rows[7].Lastname, rows[7].Sex, rows[7].CitizenStatus, rows[7].ResidentofState, rows[7].PermLine1) == ("Meyer-Lang", 1, 1, 1, "Newest")
    assert sorted((r.seqno, r.street_line1) for r in merged.addresses.collect()) == [(1, "Old"), (2, "Newer"), (3, "Newest")]
    assert sorted((r.pidm, r.tran_number) for r in merged.account_charges.collect()) == [(5, 1), (7, 1), (7, 2), (7, 2), (7, 3)]
    held = {r.pidm: r for r in merged_person_records_of(t).collect()}
    assert {k: r.merged_pidms for k, r in held.items()} == {5: [5], 7: [3, 7]}
    assert (held[7].account_charges_rows, held[7].person_names_rows, held[7].student_terms_rows) == (4, 2, 1)


def test_a_chain_with_two_ssns_stays_apart(spark):
    p = People()
    named(p, 1, "Meyer", ssn="111111111", birth_date=DAY)
    named(p, 2, "Meyer", birth_date=DAY)
    named(p, 3, "Meyer", ssn="333333333", birth_date=DAY)
    named(p, 4, "Meyer", ssn="333-33-3333", birth_date=DAY)
    assert {(r.pidm, r.kept_pidm) for r in same_persons(p.tables(spark)).collect()} == {(3, 3), (4, 3)}


def test_no_person_has_two_ssns_or_birth_days(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(30), rng.choice([None, "1", "2"]), rng.choice([None, dt.date(1990, 1, 1), dt.date(1990, 1, 2)])) for i in range(150)]
    found = {r.pidm: str(r.person) for r in without_contradictions(
        spark.createDataFrame(rows, "pidm long, component long, ssn string, birth_day date")).collect()}
    assert len(found) == len(rows)
    for a, b in itertools.combinations(rows, 2):
        if found[a[0]] == found[b[0]]:
            assert a[1] == b[1] and all(x == y or x is None or y is None for x, y in zip(a[2:], b[2:]))
        else:  # equal full records are never separated
            assert a[1:] != b[1:] or None in a


def test_nobody_to_merge(spark):
    p = People()
    named(p, 1, "Meyer", ssn="111111111", birth_date=DAY)
    assert [(r.pidm, r.merged_pidms) for r in merged_person_records_of(p.tables(spark)).collect()] == [(1, [1])]
