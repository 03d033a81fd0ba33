"""Estimates stay within their stated error of the exact answers."""

import pytest

from recordweave.plans import estimates
from tests.oracle import duck_connection

AGE = ("(epoch_us(TIMESTAMP '2017-01-01') - epoch_us(b.birth_date)) / 86400000000.0 / 365.25")


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_headcount_by_term(spark, tables_dir):
    got = {r["term_code"]: r for r in estimates.approx_headcount_by_term(spark, tables_dir).collect()}
    con = duck_connection(tables_dir)
    want = con.execute("SELECT term_code, count(DISTINCT (pidm, tran_number)), count(DISTINCT pidm) "
                       "FROM account_charges GROUP BY 1").fetchall()
    assert set(got) == {w[0] for w in want}
    for term, tx, persons in want:
        assert got[term]["transactions"] == tx
        assert abs(got[term]["persons"] - persons) <= 0.05 * persons


def test_age_quantiles(spark, tables_dir):
    got = {r["levl_code"]: r for r in estimates.approx_age_quantiles(spark, tables_dir).collect()}
    con = duck_connection(tables_dir)
    ages = con.execute(f"""
      WITH lvl AS (SELECT pidm, levl_code FROM (SELECT *, row_number() OVER (PARTITION BY pidm
                     ORDER BY term_code_eff DESC) rn FROM student_terms) WHERE rn = 1),
           b AS (SELECT DISTINCT pidm, birth_date FROM person_bio WHERE birth_date IS NOT NULL)
      SELECT levl_code, list(({AGE}) ORDER BY ({AGE})) FROM lvl JOIN b USING (pidm) GROUP BY 1""").fetchall()
    assert set(got) == {a[0] for a in ages}
    for level, values in ages:
        n = len(values)
        assert got[level]["n_persons"] == n
        for q, col in ((0.25, "age_p25"), (0.5, "age_p50"), (0.75, "age_p75")):
            est = got[level][col]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks, (level, col, est)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_top_email_domains(spark, tables_dir):
    got = {r["domain"]: r["est_rows"] for r in estimates.approx_top_email_domains(spark, tables_dir).collect()}
    con = duck_connection(tables_dir)
    from recordweave.plans.quality import EMAIL_DOMAIN_SQL
    counts = dict(con.execute(f"SELECT {EMAIL_DOMAIN_SQL} AS d, count(*) FROM emails GROUP BY d").fetchall())
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else ranked[-1]
    assert len(got) <= 25
    for d, c in counts.items():
        if c >= 1.05 * c20:
            assert d in got
        if c < 0.95 * c20:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.02 * counts[d]
