"""Sampling and weighting of the cohort, on the given tables and on made-up members."""

from collections import defaultdict
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pytest

from recordweave.plans import sampling
from recordweave.plans.person import demographics, high_school_type, race_ethnicity_category, state_residency


@pytest.mark.parametrize("id_run", [100_000, 7])
def test_each_stratum_gives_members_at_equal_steps(spark, odd, monkeypatch, id_run):
    monkeypatch.setattr(sampling, "ID_RUN", id_run)
    category = {r.StudentID: r.category_code for r in race_ethnicity_category(spark, odd).collect()}
    rows, strata = sampling.study_sample(spark, odd).collect(), defaultdict(list)
    assert {r.StudentID: r.category_code for r in rows} == category and len(rows) == len(category)
    for r in rows:
        strata[r.selection, r.category_code].append(r)
    for members in strata.values():
        members.sort(key=lambda r: r.StudentID)
        size = len(members)
        n = max(ceil(size / 10), min(size, 30))
        assert [r.position for r in members] == list(range(1, size + 1))
        assert {(r.stratum_size, r.probability) for r in members} == {(size, n / size)}
        drawn = [r.position for r in members if r.weight is not None]
        # Some start below the step gives exactly these positions.
        assert any(drawn == [floor(Fraction(k, n) + Fraction(i * size, n)) + 1 for i in range(n)] for k in range(size))
        assert sum(r.weight or 0 for r in members) == pytest.approx(size)


def test_another_seed_draws_others(spark, odd):
    draw = lambda seed: {r.StudentID for r in sampling.study_sample(spark, odd, seed).filter("weight is not null").collect()}
    assert draw(1) == draw(1) != draw(2)


def test_weights_meet_every_total(spark, sf001):
    traits, rows = defaultdict(dict), {r.StudentID: r.weight for r in sampling.raked_weights(spark, sf001).collect()}
    selection = {r.pidm: r.selection for r in spark.read.parquet(f"{sf001}/study_cohort.parquet").collect()}
    for job, name in ((demographics, "Sex"), (race_ethnicity_category, "category_code"), (state_residency, "ResidentofState"), (high_school_type, "GraduationYear")):
        for r in job(spark, sf001).collect():
            traits[r.StudentID][name] = r[name]
    respondents = {s for s, held in traits.items() if held["GraduationYear"] is not None}
    kinds = [lambda s: selection[s], *(lambda s, n=n: traits[s][n] for n in ("Sex", "category_code", "ResidentofState"))]
    known = [{kind(s) for s in respondents} for kind in kinds]
    members = [s for s in traits if all(kind(s) in values for kind, values in zip(kinds, known))]
    assert set(rows) == respondents and min(rows.values()) > 0
    for kind, values in zip(kinds, known):
        for value in values:
            assert sum(w for s, w in rows.items() if kind(s) == value) == pytest.approx(sum(kind(s) == value for s in members), rel=1e-6)


def test_weights_are_a_product_of_factors():
    rng = np.random.default_rng(1)
    values = [np.repeat(range(3), 8), np.tile(np.repeat(range(4), 2), 3), np.tile(range(2), 12)]
    respondents, factors = rng.integers(1, 9, 24), [rng.uniform(1, 3, n) for n in (3, 4, 2)]
    true = np.prod([f[v] for f, v in zip(factors, values)], axis=0)
    found, difference = sampling.fit_margins(respondents, values, [np.bincount(v, true * respondents) for v in values])
    assert np.allclose(found, true) and difference < 1e-9


def test_impossible_totals_leave_a_difference():
    values = [np.array([0, 1]), np.array([0, 1])]
    _, difference = sampling.fit_margins(np.array([1, 1]), values, [np.array([3, 1]), np.array([2, 2])])
    assert difference > 0.1
