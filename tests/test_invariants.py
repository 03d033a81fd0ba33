"""Invariants: results do not depend on input partitioning, and the one-aggregate race pivot
equals the join-per-code form."""

from pyspark.sql import functions as F

from recordweave.plans.extract import student_extract_of
from recordweave.plans.parts import RACE_CODES, described_races
from recordweave.sources.schemas import SCHEMAS
from recordweave.sources.tables import SourceTables
from tests.oracle import rows_of_spark


def test_extract_ignores_input_partitioning(spark, odd):
    t = SourceTables(spark, odd)
    shuffled = SourceTables.from_frames(spark, {
        name: t[name].repartition(7, F.rand(seed=3)) if name != "code_book" else t[name].repartition(2)
        for name in SCHEMAS})
    extract = student_extract_of(t)
    assert extract.count() == extract.select("StudentID").distinct().count()
    assert rows_of_spark(student_extract_of(shuffled)) == rows_of_spark(extract)


def test_race_pivot_equals_join_per_code(spark, sf001):
    from recordweave.plans.history import race_pivot
    got = race_pivot(spark, sf001)
    t = SourceTables(spark, sf001)
    r = described_races(t)
    base = t.race_reports.select("pidm").distinct()
    for c in RACE_CODES:
        one = (r.filter(F.col("race_cde") == c).groupBy("pidm")
               .agg(F.max("race_description").alias(f"race_{c}")))
        base = base.join(one, "pidm", "left")
    n = t.race_reports.groupBy("pidm").agg(F.count_distinct("race_cde").cast("int").alias("n_codes"))
    want = base.join(n, "pidm")
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
