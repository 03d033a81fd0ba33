"""The keyed streaming table and as-of snapshots of the source tables."""

import datetime as dt
import uuid

from recordweave.session import shared_folder
from recordweave.sources.tables import SourceTables
from recordweave.streaming.keyed_table import KeyedTable
from tests.builders import People


def test_keyed_table_upserts_and_replays_idempotently(spark):
    schema = spark.createDataFrame([], "pidm long, email string").schema
    table = KeyedTable(f"{shared_folder(spark)}/tests/keyed-{uuid.uuid4().hex}", ["pidm"], schema)
    assert table.read(spark).count() == 0
    first = spark.createDataFrame([(1, "a@x.org"), (2, "b@x.org")], schema)
    table.upsert(first, 0)
    table.upsert(first, 0)  # a replayed batch rewrites its own folder
    table.upsert(spark.createDataFrame([(2, "c@x.org"), (3, "d@x.org")], schema), 1)
    table.upsert(spark.createDataFrame([], schema), 2)  # an empty batch writes nothing
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a@x.org"), (2, "c@x.org"), (3, "d@x.org")]


def test_as_of_leaves_out_later_rows_and_keeps_code_book(spark):
    p = People().person(1).person(2)
    p.add("emails", pidm=1, emal_code="PERS", email_address="old@x.org", status_ind="A",
          activity_date=dt.datetime(2015, 1, 1))
    p.add("emails", pidm=1, emal_code="PERS", email_address="new@x.org", status_ind="A",
          activity_date=dt.datetime(2017, 1, 1))
    p.add("code_book", code_type="RACE", code="5", description="White", activity_date=dt.datetime(2017, 3, 1))
    p.rows["study_cohort"][-1] = (2, "00000002", "S", dt.datetime(2016, 12, 1))
    t = p.tables(spark)
    before = t.as_of(dt.datetime(2016, 1, 1))
    assert [r.email_address for r in before.emails.collect()] == ["old@x.org"]
    assert before.code_book.count() == 1
    assert [r.pidm for r in before.study_cohort.collect()] == [1]
    assert isinstance(before, SourceTables)
