"""Payments, record timelines and enrolment on hand-built accounts and members (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from recordweave.plans import accounts
from recordweave.plans.timelines import enrolment_survival_of, record_timeline_of
from tests.builders import People


def on(day, month=1):
    return dt.datetime(2015, month, day)


@pytest.mark.parametrize("stretch_rows", [20_000, 2])
def test_the_first_credit_pays_the_first_charge(spark, monkeypatch, stretch_rows):
    monkeypatch.setattr(accounts, "STRETCH_ROWS", stretch_rows)
    p = People()
    rows = [(1, 1, "TUIT", "100.00", on(3)), (1, 2, "FEES", "20.50", on(2)), (1, 2, "FEES", "20.50", on(2)), (1, 3, "PAYC", "-30.00", on(1)),
            (1, 4, "FAID", "-40.00", on(9)), (1, 5, "ADJS", "0.00", on(1)), (2, 1, "PAYW", "-5.00", on(1)), (2, 2, "TUIT", "2.00", on(1)),
            (3, 1, "TUIT", "7.00", on(1))]
    for pidm, number, code, amount, day in rows:
        p.add("account_charges", pidm=pidm, tran_number=number, detail_code=code, amount=Decimal(amount), effective_date=day)
    found = {tuple(r) for r in accounts.payment_allocation_of(p.tables(spark)).collect()}
    assert found == {
        (1, 2, 3, "FEES", "PAYC", Decimal("20.50")), (1, 1, 3, "TUIT", "PAYC", Decimal("9.50")), (1, 1, 4, "TUIT", "FAID", Decimal("40.00")),
        (1, 1, None, "TUIT", None, Decimal("50.50")), (2, 2, 1, "TUIT", "PAYW", Decimal("2.00")), (2, None, 1, None, "PAYW", Decimal("3.00")),
        (3, 1, None, "TUIT", None, Decimal("7.00"))}


def test_a_late_record_shortens_an_earlier_one_from_its_entry_on(spark):
    p = People().person(1).person(2, in_cohort=False)
    for pidm, term, known, resd in [(1, "201410", on(1), "1"), (1, "201610", on(1, 3), "6"), (1, "201510", on(1, 6), None), (1, "201420", on(1, 1), "1"),
                                    (2, "201410", on(1), "1")]:
        p.add("student_terms", pidm=pidm, term_code_eff=term, activity_date=known, resd_code=resd, levl_code="UG")
    found = {tuple(r)[1:6] for r in record_timeline_of(p.tables(spark)).collect()}
    assert found == {("201410", "201420", on(1), None, 1), ("201420", None, on(1), on(1, 3), 1), ("201420", "201610", on(1, 3), on(1, 6), 1),
                     ("201420", "201510", on(1, 6), None, 1), ("201510", "201610", on(1, 6), None, -1), ("201610", None, on(1, 3), None, 0)}


def test_members_still_enrolled_have_not_left(spark):
    p = People()
    for pidm, terms in enumerate([["201010"], ["201010", "201130"], ["201010", "201230"], ["201110", "201220", "201110"], ["999999", "2012X0"], ["201210"]]):
        p.person(pidm)
        for number, term in enumerate(terms):
            p.add("account_charges", pidm=pidm, tran_number=number, term_code=term, amount=Decimal(1))
    rows = sorted(tuple(r) for r in enrolment_survival_of(p.tables(spark)).collect())
    assert [r[:5] for r in rows] == [("S", 1, 5, 1, 1), ("S", 2, 3, 1, 1), ("S", 3, 1, 0, 1)]
    assert [r[5] for r in rows] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3])
