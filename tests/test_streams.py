"""Streaming jobs: the final table is the same for any batch split, and a restart neither
loses nor repeats rows."""

import os
import random
import uuid

import pyarrow.parquet as pq
import pytest

from recordweave.catalog import JOBS
from recordweave.session import shared_folder
from recordweave.streaming import alerts, jobs
from recordweave.streaming.keyed_table import KeyedTable
from tests.oracle import compare, duck_connection

CASES = [
    ("current_name_stream", ["person_names"], jobs.CURRENT_NAME_STREAM_SQL),
    ("preferred_email_stream", ["emails"], jobs.PREFERRED_EMAIL_STREAM_SQL),
    ("bio_upsert_stream", ["person_bio"], jobs.BIO_UPSERT_STREAM_SQL),
    ("veteran_flag_stream", ["account_charges", "student_terms"], jobs.VETERAN_FLAG_STREAM_SQL),
    ("daily_charge_totals_stream", ["account_charges"], jobs.DAILY_CHARGE_TOTALS_STREAM_SQL),
    ("unpaid_charge_alerts", ["account_charges"], alerts.UNPAID_CHARGE_ALERTS_SQL),
]


def split_table(src, dst_dir, table, parts, seed):
    """Write a table's rows, shuffled, as ``parts`` files under ``<dst_dir>/<table>.parquet/``."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    out = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    chunks = [idx[i::parts] for i in range(parts)]
    return [(os.path.join(out, f"part-{i:03d}.parquet"), t.take(c)) for i, c in enumerate(chunks)]


@pytest.mark.parametrize("name,tables,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_and_split(spark, odd, name, tables, sql):
    base = f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"
    source = f"{base}/source"
    pending = []
    for i, table in enumerate(tables):
        pending += split_table(odd, source, table, parts=4, seed=i)
    random.Random(3).shuffle(pending)
    first, second = pending[: len(pending) // 2], pending[len(pending) // 2:]
    for path, chunk in first:
        pq.write_table(chunk, path)
    job = JOBS[name]
    job(spark, source, files_per_batch=1)
    # Stop, then more rows arrive and the job restarts from its checkpoint.
    for path, chunk in second:
        pq.write_table(chunk, path)
    job(spark, source, files_per_batch=1)
    # A rerun with nothing new changes nothing.
    final = job(spark, source, files_per_batch=1)
    compare(final, duck_connection(odd), sql)


@pytest.mark.parametrize("name,tables,sql", CASES, ids=[c[0] for c in CASES])
def test_replaced_file_is_read_whole(spark, odd, sf0001, name, tables, sql):
    source = f"{shared_folder(spark)}/tests/{name}-{uuid.uuid4().hex}"
    os.makedirs(source)
    for export in (sf0001, odd):
        for table in tables:
            pq.write_table(pq.read_table(os.path.join(export, f"{table}.parquet")), os.path.join(source, f"{table}.parquet"))
        for _ in range(2):
            final = JOBS[name](spark, source)
        compare(final, duck_connection(export), sql)


def test_replayed_batch_changes_nothing(spark):
    path = f"{shared_folder(spark)}/tests/replay-{uuid.uuid4().hex}"
    rows = [spark.createDataFrame(r, "pidm long, value string") for r in ([(1, "a"), (2, "b")], [(2, "c")])]
    table = KeyedTable(path, ["pidm"], rows[0].schema)
    for number, batch in ((0, rows[0]), (0, rows[0]), (1, rows[1]), (1, rows[1])):
        table.upsert(batch, number)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (2, "c")]
