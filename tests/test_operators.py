"""Column helpers and DataFrame operators on small made-up rows, NULLs included."""

import datetime as dt

from pyspark.sql import functions as F

from recordweave.functions.codes import (after, as_number, classify, concat_present, count_present, epoch_micros,
                                         fill, present, recode, strip_space)
from recordweave.operators.filters import current_rows, restrict, where_code, where_suffix
from recordweave.operators.history import latest, latest_by_kind
from recordweave.operators.joins import flatten, lookup
from recordweave.operators.sets import distinct_rows, flag_any, union_distinct


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_recode_fill_classify(spark):
    df = one_col(spark, ["M", "F", "m", None])
    got = [tuple(r) for r in df.select(recode("c", {"M": 0, "F": 1}), fill(recode("c", {"M": 0, "F": 1}), -1),
                                       classify([(F.col("c") == "m", 5)], default=9)).collect()]
    assert got == [(0, 0, 9), (1, 1, 9), (None, -1, 5), (None, -1, 9)]


def test_present_and_counts(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("", "b")], "x string, y string")
    got = [tuple(r) for r in df.select(present("x"), count_present("x", "y"), concat_present("x", "y"),
                                       concat_present("x", "y", skip_empty=True)).collect()]
    assert got == [(1, 1, "a", "a"), (None, 0, None, None), (1, 2, "b", "b")]


def test_as_number_and_strip(spark):
    df = one_col(spark, [" 2 ", "1.0", "U", None, "2x"])
    assert [r[0] for r in df.select(as_number("c").cast("double")).collect()] == [2.0, 1.0, None, None, None]
    df = one_col(spark, ["\t a b \n", "x", None])
    assert [r[0] for r in df.select(strip_space("c")).collect()] == ["a b", "x", None]


def test_after_and_micros(spark):
    ts = [dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 1, 0, 0, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 500000)]
    df = spark.createDataFrame([(t,) for t in ts], "c timestamp_ntz")
    got = [tuple(r) for r in df.select(after("c", dt.datetime(2017, 1, 1)), epoch_micros("c")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(False, int((ts[0] - epoch).total_seconds()) * 10**6),
                   (True, int((ts[1] - epoch).total_seconds()) * 10**6), (False, -500000)]


def test_filters(spark):
    df = spark.createDataFrame([(1, None, "A@X.ORG"), (1, "N", "b@x.org "), (2, None, None), (3, "Y", "c@x.org")],
                               "pidm long, flag string, e string")
    assert current_rows(df, "flag").count() == 2
    assert sorted(r.pidm for r in where_code(df, "flag", ["N"], keep_null=True).collect()) == [1, 1, 2]
    assert [r.pidm for r in where_suffix(df, "e", "@x.org").collect()] == [1, 3]
    members = spark.createDataFrame([(1,), (1,), (3,)], "pidm long")
    assert sorted(r.pidm for r in restrict(df, members).collect()) == [1, 1, 3]


def test_latest_and_latest_by_kind_agree(spark):
    rows = [(1, "PR", 1, dt.datetime(2015, 1, 1)), (1, "PR", 3, None), (1, "MA", 2, dt.datetime(2016, 1, 1)),
            (2, "MA", None, dt.datetime(2014, 1, 1)), (2, "MA", 5, dt.datetime(2013, 1, 1)), (3, "BI", 1, None)]
    df = spark.createDataFrame(rows, "pidm long, k string, s long, t timestamp_ntz")
    order = [("s", "desc_nulls_last"), ("t", "desc_nulls_first")]
    by_kind = latest_by_kind(df, "pidm", {"pr": F.col("k") == "PR", "ma": F.col("k") == "MA"}, order,
                             {"s": "s", "t": "t"})
    got = {r.pidm: (r.pr_s, r.ma_s) for r in by_kind.collect()}
    assert got == {1: (3, 2), 2: (None, 5), 3: (None, None)}
    win = latest(df.filter("k = 'MA'"), ["pidm"], [F.col("s").desc_nulls_last(), F.col("t").desc_nulls_first()])
    assert {r.pidm: r.s for r in win.collect()} == {1: 2, 2: 5}


def test_lookup_keeps_unknown_and_null_codes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "pidm long, code string")
    dim = spark.createDataFrame([("a", "Alpha"), ("a", "Alpha"), ("b", None)], "code string, description string")
    out = lookup(df, dim, "code", "code", {"description": "d"})
    assert sorted(tuple(r) for r in out.select("pidm", "d").collect()) == [(1, "Alpha"), (2, None), (3, None)]


def test_flatten_union_flag(spark):
    df = spark.createDataFrame([(1, "2", "x"), (1, "5", "y"), (2, "5", None)], "pidm long, c string, v string")
    wide = {r.pidm: (r.two, r.five) for r in flatten(df, "pidm", "c", {"2": "two", "5": "five"}, "v").collect()}
    assert wide == {1: ("x", "y"), 2: (None, None)}
    a = spark.createDataFrame([(1,), (1,)], "pidm long")
    b = spark.createDataFrame([(2,)], "pidm long")
    assert union_distinct([a, b]).count() == 2
    assert distinct_rows(a).count() == 1 and distinct_rows(df, ["pidm"]).count() == 2
    base = spark.createDataFrame([(1,), (3,)], "pidm long")
    assert sorted(tuple(r) for r in flag_any(base, "pidm", [a, b], "f").collect()) == [(1, 1), (3, 0)]


def test_a_pidm_mapped_twice_always_gets_the_same_study_id(spark):
    from recordweave.plans.members import listed_cohort
    members = spark.createDataFrame([(1,), (1,), (2,), (3,)], "pidm long")
    ids = [(1, "00000009"), (1, None), (1, "00000004"), (2, "00000007"), (4, "00000001")]
    for order in (ids, ids[::-1]):
        found = listed_cohort(members, spark.createDataFrame(order, "pidm long, study_id string").repartition(3))
        assert sorted(map(tuple, found.collect())) == [(1, "00000004"), (2, "00000007"), (3, None)]


def test_every_statement_states_a_job():
    from recordweave.catalog import JOBS
    from recordweave.plans.statements import STATEMENTS
    assert set(STATEMENTS) <= set(JOBS)
    assert all(name == fn.__name__ for name, fn in JOBS.items())
