"""Every exactly specified job equals its SQL statement, run by DuckDB on the same files."""

import pytest

from recordweave.catalog import JOBS
from recordweave.plans.statements import STATEMENTS
from tests.oracle import compare, duck_connection

NAMES = sorted(STATEMENTS)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_sf001(spark, sf001, duck_sf001, name):
    compare(JOBS[name](spark, sf001), duck_sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_odd_rows(spark, odd, duck_odd, name):
    compare(JOBS[name](spark, odd), duck_odd, STATEMENTS[name])
