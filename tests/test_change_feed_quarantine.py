"""Change feed between two deliveries, and the orphan quarantine."""

import uuid

from recordweave.plans.extract import change_feed
from recordweave.plans.quality import orphan_history_rows
from recordweave.session import shared_folder
from recordweave.sources.schemas import PERSON_TABLES, SCHEMAS


def test_change_feed_kinds(spark):
    schema = "StudentID long, Sex int, Lastname string"
    previous = spark.createDataFrame([(1, 0, "A"), (2, 1, "B"), (3, None, "C"), (4, 1, None)], schema)
    current = spark.createDataFrame([(1, 0, "A"), (2, 0, "B"), (3, None, "C"), (4, 1, "D"), (5, 1, "E")], schema)
    got = sorted(tuple(r) for r in change_feed(previous, current).collect())
    assert got == [("insert", 5, 1, "E"), ("update", 2, 0, "B"), ("update", 4, 1, "D")]
    gone = spark.createDataFrame([(1, 0, "A")], schema)
    got = sorted(tuple(r) for r in change_feed(previous, gone).collect())
    assert got == [("delete", 2, 1, "B"), ("delete", 3, None, "C"), ("delete", 4, 1, None)]


def test_quarantine_holds_orphan_rows_unchanged(spark, odd):
    target = f"{shared_folder(spark)}/tests/quarantine-{uuid.uuid4().hex}"
    counts = {r.table_name: r for r in orphan_history_rows(spark, odd, quarantine=target).collect()}
    assert set(counts) == set(PERSON_TABLES)
    names = spark.read.parquet(f"{odd}/person_names.parquet").select("pidm").distinct()
    for table in ("addresses", "emails", "study_cohort"):
        src = spark.read.schema(SCHEMAS[table]).parquet(f"{odd}/{table}.parquet")
        want = src.join(names, "pidm", "left_anti")
        written = spark.read.schema(SCHEMAS[table]).parquet(f"{target}/{table}")
        assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
        assert counts[table].orphan_rows == want.count()
