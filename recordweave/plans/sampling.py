"""Follow-up samples and weights, so that some members can stand for the whole cohort."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordweave.plans import parts, rules
from recordweave.plans.members import attach, cohort_members, cohort_tables
from recordweave.sources.tables import SourceTables

log = logging.getLogger(__name__)

# A stratum gives a tenth of its members, but at least so many.
SMALLEST_SAMPLE = 30

# Positions are counted within runs of so many possible StudentIDs, which bounds what one task sorts.
ID_RUN = 100_000


def positions(rows: DataFrame, groups: list[str], key: str) -> DataFrame:
    """``rows`` with their ``position`` by ``key`` in their group, from 1, and the ``stratum_size``.

    ``key`` is a unique whole number.  Groups are cut into runs of its values:
    only the runs' sizes are added up along a whole group.
    """
    runs = rows.withColumn("run", F.floor(F.col(key) / ID_RUN))
    sizes = runs.groupBy(*groups, "run").agg(F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*[F.col(c).alias(f"its_{c}") for c in (*groups, "run")], F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
                         F.sum("size").over(whole).alias("stratum_size"))
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in (*groups, "run")]
    within = F.row_number().over(Window.partitionBy(*groups, "run").orderBy(key))
    return (runs.withColumn("within", within).join(sizes, same)
            .select(*rows.columns, "stratum_size", (F.col("before") + F.col("within")).alias("position")))


def study_sample_of(t: SourceTables, seed: int = 2017) -> DataFrame:
    members = attach(cohort_members(t), t.study_cohort.select("pidm", "selection"), parts.bio_record(t), parts.race_summary(t))
    strata = members.select(F.col("pidm").alias("StudentID"), "selection", rules.race_category().alias("category_code"))
    placed = positions(strata, ["selection", "category_code"], "StudentID")
    size = F.col("stratum_size")
    drawn = F.greatest(F.ceil(size / 10), F.least(size, F.lit(SMALLEST_SAMPLE))).cast("long")
    # In units of 1/n of a position the step is the stratum's size and the start one of the whole numbers below it,
    # so that every member has exactly the same chance and no rounding can move a draw.
    start = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("selection", F.lit("")), F.coalesce("category_code", F.lit(-1))), size)
    chosen = F.pmod(start - F.col("n") * (F.col("position") - 1), size) < F.col("n")
    return (placed.withColumn("n", drawn).withColumn("probability", F.col("n") / size)
            .select("StudentID", "selection", "category_code", "stratum_size", "position", "probability",
                    F.when(chosen, 1 / F.col("probability")).alias("weight")))


def study_sample(spark: SparkSession, location: str, seed: int = 2017) -> DataFrame:
    """Every member with the chance of being drawn for a follow-up and, if drawn, a weight.

    A stratum is a selection and a reporting category.  Each gives a tenth of
    its members, at least ``SMALLEST_SAMPLE`` or all, at equal steps through its
    StudentIDs from a random start.  The weights of a stratum sum to its size.
    """
    return study_sample_of(cohort_tables(spark, location), seed)


TRAITS = ["selection", "Sex", "category_code", "ResidentofState"]
TOLERANCE, ROUNDS = 1e-6, 20_000


def fit_margins(respondents: np.ndarray, values: list[np.ndarray], totals: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """A weight for each cell of ``respondents`` so that their weighted numbers meet ``totals`` for every trait.

    ``values`` gives each cell's value of each trait.  Iterative proportional
    fitting: the weights are scaled to one trait after another, so each stays a
    product of one factor per trait.  Also returns the largest remaining
    difference, as a share of its total.
    """
    weights, difference = np.ones(len(respondents)), np.inf
    for _ in range(ROUNDS):
        for value, total in zip(values, totals):
            weights *= (total / np.bincount(value, weights * respondents, len(total)))[value]
        sums = [np.bincount(v, weights * respondents, len(t)) for v, t in zip(values, totals)]
        difference = max(np.abs(s / t - 1).max() for s, t in zip(sums, totals))
        if difference < TOLERANCE / 1e5:
            break
    return weights, difference


def raked_weights_of(t: SourceTables) -> DataFrame:
    members = attach(cohort_members(t), t.study_cohort.select("pidm", "selection"), parts.bio_record(t), parts.race_summary(t),
                     parts.latest_term(t), parts.latest_school(t))
    traits = members.select(F.col("pidm").alias("StudentID"), "selection", rules.sex_code().alias("Sex"), rules.race_category().alias("category_code"),
                            rules.residency_class("term_resd_code").alias("ResidentofState"), rules.graduation_year().isNotNull().alias("responds"))
    # At most about a hundred combinations of codes for each selection, however many members there are.
    cells = traits.groupBy(TRAITS).agg(F.count(F.lit(1)).alias("members"), F.count_if("responds").alias("respondents")).toPandas()
    for trait in TRAITS:
        cells[f"{trait}_value"] = pd.factorize(cells[trait], use_na_sentinel=False)[0]
    known = [cells.groupby(f"{trait}_value")["respondents"].transform("sum") > 0 for trait in TRAITS]
    cells = cells[np.logical_and.reduce(known)].copy()
    rows = []
    if len(cells):
        values = [pd.factorize(cells[f"{trait}_value"])[0] for trait in TRAITS]
        weights, difference = fit_margins(cells["respondents"].to_numpy(float), values, [np.bincount(v, cells["members"]) for v in values])
        log.info("largest remaining difference from a total: %.3g %%", 100 * difference)
        if difference <= TOLERANCE:
            rows = [(*[None if pd.isna(x) else x if isinstance(x, str) else int(x) for x in cell], float(w))
                    for cell, w in zip(cells[TRAITS].itertuples(index=False), weights)]
        else:
            log.warning("no weights meet all totals; the nearest miss one by %.3g %%", 100 * difference)
    fitted = t.spark.createDataFrame(rows, "its_selection string, its_Sex int, its_category_code int, its_ResidentofState int, weight double")
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in TRAITS]
    return traits.filter("responds").join(fitted, same).filter(F.col("weight") > 0).select("StudentID", "weight")


def raked_weights(spark: SparkSession, location: str) -> DataFrame:
    """Weights for members with a graduation year, so that they represent the cohort.

    For every selection, sex, reporting category and residency the weights sum
    to the number of members with that value; members with a value that nobody
    with a graduation year has are left out.  The largest remaining difference
    is logged.  No rows, and a warning, if no such weights exist.
    """
    return raked_weights_of(cohort_tables(spark, location))
