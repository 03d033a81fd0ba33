"""The term panel, the research release and the change feed on hand-built persons (all made up)."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from recordweave.plans.extract import extract_change_feed, student_extract
from recordweave.plans.release import coded_answers, generalised_release_of, member_term_panel_of, research_release_of
from recordweave.sources.schemas import SCHEMAS
from recordweave.session import run_folder
from tests.builders import People, T0


def test_panel_takes_the_record_in_force(spark):
    p = People().person(1).person(2, in_cohort=False)
    for number, term, amount in [(1, "201410", "5.00"), (1, "201410", "5.00"), (2, "201510", "7.25"), (3, "201510", "-2.00"),
                                 (4, "201620", "0.00")]:
        p.add("account_charges", pidm=1, tran_number=number, term_code=term, amount=Decimal(amount))
    p.add("account_charges", pidm=2, tran_number=1, term_code="201510", amount=Decimal("1.00"))
    for term, resd in [("201510", "1"), ("201610", "6"), ("999999", "B")]:
        p.add("student_terms", pidm=1, term_code_eff=term, levl_code="UG", styp_code="N", resd_code=resd)
    rows = sorted(tuple(r) for r in member_term_panel_of(p.tables(spark)).collect())
    assert rows == [
        (1, "201410", None, None, None, -1, 1, Decimal("5.00"), Decimal("0.00")),
        (1, "201510", "201510", "UG", "N", 1, 2, Decimal("7.25"), Decimal("-2.00")),
        (1, "201620", "201610", "UG", "N", 0, 1, Decimal("0.00"), Decimal("0.00")),
    ]


def test_release_widens_and_then_drops_rare_combinations(spark):
    p = People()
    years = [1990] * 10 + [1991] * 6 + [1992] * 3 + [None]
    for i, year in enumerate(years):
        p.person(i, sex="F", birth_date=year and dt.datetime(year, 5, 1))
    for i in range(100, 109):
        p.person(i, sex="M", birth_date=dt.datetime(1990, 5, 1))
    rows = {(r.DOB_year, r.Sex, r.members) for r in research_release_of(p.tables(spark)).collect()}
    assert rows == {(1990, 1, 10), (None, 1, 10)}


def released(spark, people):
    rows = generalised_release_of(people.tables(spark)).collect()
    return {(r.Sex, r.DOB_year_from, r.DOB_year_to, r.members) for r in rows}


def test_release_widens_years_and_pools_rare_codes(spark):
    p = People()
    for i, year in enumerate([1990] * 10 + [1991] * 6 + [1992] * 3 + [None] * 2):
        p.person(i, sex="F", birth_date=year and dt.datetime(year, 5, 1))
    assert released(spark, p) == {("1", None, 1992, 21)}
    p.person(50, sex="F", birth_date=dt.datetime(1993, 5, 1))
    assert released(spark, p) == {("1", None, 1990, 12), ("1", 1991, 1993, 10)}
    # Nine men are too few to stand alone, so the women join them.
    for i in range(100, 109):
        p.person(i, sex="M", birth_date=dt.datetime(1995, 5, 1))
    assert released(spark, p) == {("0/1", None, 1991, 18), ("0/1", 1992, 1995, 13)}


def test_every_member_is_in_one_group_that_cannot_be_cut(spark):
    rng, p = random.Random(4), People()
    for i in range(400):
        p.person(i, sex=rng.choice("FFFMMMN"), birth_date=rng.choice([None, dt.datetime(rng.randint(1960, 1999), 5, 1)]))
        if rng.random() < 0.7:
            p.add("student_terms", pidm=i, term_code_eff="201510", resd_code=rng.choice("1116X"))
        if rng.random() < 0.5:
            p.add("school_history", pidm=i, sbgi_code="H00001", admr_code=rng.choice(["GRAD", "GED"]),
                  graduation_date=dt.datetime(rng.randint(1980, 2015), 6, 1), activity_date=T0)
    t = p.tables(spark)
    members, groups = coded_answers(t).collect(), generalised_release_of(t).collect()
    years = ("DOB_year", "GraduationYear")
    codes = [c for c in members[0].asDict() if c not in years]

    def holds(group, member):
        return (all(("none" if member[c] is None else str(member[c])) in group[c].split("/") for c in codes)
                and all((group[f"{y}_from"] or 0) <= (member[y] or 0) <= (group[f"{y}_to"] or 0) for y in years))

    inside = [[m for m in members if holds(g, m)] for g in groups]
    assert sum(len(x) for x in inside) == len(members) == 400
    for group, held in zip(groups, inside):
        assert len(held) == group.members >= 10
        for y in years:
            for cut in {m[y] or 0 for m in held}:
                low = sum((m[y] or 0) <= cut for m in held)
                assert min(low, len(held) - low) < 10
    assert len(groups) > 10 and Counter(len(g.Sex) for g in groups)[1] > 5


def test_change_feed_since_a_delivery(spark):
    later = dt.datetime(2016, 12, 1)
    p = People().person(1).person(2, in_cohort=False).person(3, in_cohort=False).person(4)
    # Person 3 changed their name after the delivery, person 2 left the study and person 4 joined it.
    p.rows["person_names"] = [r for r in p.rows["person_names"] if r[0] != 3]
    p.add("study_cohort", pidm=3, study_id="00000001", selection="S", added_at=T0)
    p.add("person_names", pidm=3, id="@3", last_name="Old", change_ind="N", entity_ind="P", activity_date=T0)
    p.add("person_names", pidm=3, id="@3", last_name="New", entity_ind="P", activity_date=later)
    folder, t = run_folder(spark, "tests"), p.tables(spark)
    for name in SCHEMAS:
        t[name].write.parquet(f"{folder}/{name}.parquet")
    delivered = [(i, "00000001", "S", T0) for i in (1, 2, 3)]
    spark.createDataFrame(delivered, SCHEMAS["study_cohort"]).write.parquet(f"{folder}/delivered_cohort.parquet")
    found = {(r.change, r.StudentID, r.Lastname) for r in extract_change_feed(spark, folder).collect()}
    assert found == {("delete", 2, "Last2"), ("update", 3, "New"), ("insert", 4, "Last4")}
    student_extract(spark, folder).write.parquet(f"{folder}/delivery")
    assert extract_change_feed(spark, folder, f"{folder}/delivery").count() == 0
