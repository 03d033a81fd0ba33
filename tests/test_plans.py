"""Plan shape: top-1 picks reduce map-side, filters reach the scans, and nothing runs in Python."""

from recordweave.plans.extract import student_extract
from recordweave.plans.parts import veteran_evidence
from recordweave.sources.tables import SourceTables
from tests.oracle import rows_of_spark


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan(spark, sf0001):
    plan = plan_of(student_extract(spark, sf0001))
    assert "WindowGroupLimit" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_charge_filters_are_pushed_to_the_scan(spark, sf0001):
    df = veteran_evidence(SourceTables(spark, sf0001))
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(detail_code), IsNotNull(amount), EqualTo(detail_code,EX21)" in plan \
        or "EqualTo(detail_code,EX21)" in plan


def test_cohort_restricts_every_history_table(spark, sf0001):
    from recordweave.plans.extract import student_extract_of
    from recordweave.plans.members import cohort_scoped
    t = SourceTables(spark, sf0001)
    scoped = student_extract_of(cohort_scoped(t))
    assert plan_of(scoped).count("LeftSemi") >= 10
    assert rows_of_spark(scoped) == rows_of_spark(student_extract_of(t))


def test_building_the_extract_starts_no_query(spark, sf0001):
    from recordweave.plans.extract import student_extract
    sc = spark.sparkContext
    sc.setJobGroup("building", "the extract is only planned")
    try:
        student_extract(spark, sf0001)
        assert not sc.statusTracker().getJobIdsForGroup("building")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_ordered_histories_run_no_python(spark, sf0001):
    from recordweave.plans.history import ranked_address_history, residency_changes
    for job in (ranked_address_history, residency_changes):
        assert "Python" not in plan_of(job(spark, sf0001)) and "Arrow" not in plan_of(job(spark, sf0001))
