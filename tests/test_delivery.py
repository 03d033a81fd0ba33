"""Deliveries on made-up members: who is held back, the file, and comparing with the last delivery."""

import datetime as dt
import uuid

import pytest

from recordweave.plans.extract import change_feed, student_extract_of
from recordweave.plans.members import cohort_scoped
from recordweave.session import shared_folder
from recordweave.sources.delivery import deliver, delivered
from recordweave.sources.export import read_extract
from tests.builders import T0, People

DAY = dt.date(2017, 3, 22)


@pytest.fixture
def folder(spark):
    return f"{shared_folder(spark)}/tests/delivery-{uuid.uuid4().hex}"


def people(line="x"):
    p = People()
    for pidm, study_id in enumerate(["00000001", None, " \t", "00000002", "00000002 ", "00000003"], 1):
        p.person(pidm, study_id=study_id)
    p.add("study_cohort", pidm=7, study_id="00000003", selection="S", added_at=T0)
    p.add("addresses", pidm=1, atyp_code="PR", seqno=1, street_line1=line, street_line2="", city=" ", activity_date=T0)
    return p


def test_each_member_is_delivered_or_held_for_the_first_reason(spark, folder):
    rows = {r.StudentID: r for r in deliver(people().tables(spark), folder, DAY).collect()}
    assert {k: (r.StudyID, r.outcome, r.reason) for k, r in rows.items()} == {
        1: ("00000001", "delivered", None), 2: (None, "held", "no_study_id"), 3: (" \t", "held", "no_study_id"),
        4: ("00000002", "held", "shared_study_id"), 5: ("00000002 ", "held", "shared_study_id"), 6: ("00000003", "held", "shared_study_id"),
        7: ("00000003", "held", "no_name")}
    copy = delivered(spark, folder).collect()
    assert len(copy) == 1 and rows[1].filled_fields == sum(x not in (None, "") for x in copy[0]) and rows[2].filled_fields is None


def test_text_comes_back_from_the_file_unchanged(spark, folder):
    lines = ["a\rb", "a\r\nb", "\n", 'say "x", y', '"', "\\", '\\"', " x ", "a,b", "#no", "'"]
    p = People()
    for pidm, line in enumerate(lines):
        p.person(pidm, study_id=f"{pidm:08d}")
        p.add("addresses", pidm=pidm, atyp_code="PR", seqno=1, street_line1=line, street_line2="", city=" ", activity_date=T0)
    deliver(p.tables(spark), folder, DAY)
    rows = read_extract(spark, f"{folder}/file/date={DAY}/*").collect()
    assert sorted((r.StudentID, r.PermLine1, r.PermLine2, r.PermCity) for r in rows) == [(i, line, None, " ") for i, line in enumerate(lines)]


def test_the_next_delivery_is_compared_with_the_last(spark, folder):
    first = people().tables(spark)
    deliver(first, folder, DAY)
    same = sorted(map(tuple, deliver(first, folder, DAY).collect()), key=str)
    assert same == sorted(map(tuple, deliver(first, folder, DAY).collect()), key=str) and delivered(spark, folder, DAY).count() == 1
    t = people("moved").tables(spark)
    now = student_extract_of(cohort_scoped(t.with_table("study_cohort", t.study_cohort.filter("pidm = 1"))))
    assert [(r.change, r.StudentID, r.PermLine1) for r in change_feed(delivered(spark, folder), now).collect()] == [("update", 1, "moved")]
    with pytest.raises(ValueError):
        delivered(spark, folder, dt.date(2001, 1, 1))
