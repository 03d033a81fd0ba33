"""Hard negatives against a search through all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordweave.llm import hard_negatives


def through_all_scores(ids, labels, vectors, anchors, positives, negatives):
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    found = set()
    for a in np.flatnonzero(anchors):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("shard_rows", [20_000, 150])
def test_equal_to_a_search_through_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", shard_rows // 15)
    monkeypatch.setattr(hard_negatives, "VISIT_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 7))
    vectors = (centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 7)) / 4).astype(np.float32)
    vectors[50:120] = vectors[0]          # ties
    vectors[130:140] = 0
    ids, labels = rng.permutation(5_000)[:700], rng.integers(0, 3, 700)
    labels[:3] = [7, 8, 8]                # one label without positives, one with a single one
    ids[:3] = [9_000, 9_010, 9_001]
    rows = [(int(i), v.tolist(), int(k), "x") for i, v, k in zip(ids, vectors, labels)]
    nan, inf = float("nan"), float("inf")
    rows += rows[:30] + [(10_000, None, 1, "x"), (10_010, [1.0] * 7, None, "x"), (10_020, [nan] * 7, 1, "x"), (10_030, [inf] * 7, 1, "x"),
                         (10_040, [None] * 7, 1, "x"), (10_050, [], 1, "x"), (None, [9.0] * 7, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, anchor_id string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == through_all_scores(ids, labels, vectors, ids % 10 == 0, 4, 6)


def test_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0


def test_a_search_ends_before_it_has_seen_every_row():
    rng = np.random.default_rng(2)
    centres = np.sign(rng.normal(size=(20, 16))) * 100
    vectors = np.floor(centres[rng.integers(0, 20, 20_000)] + rng.normal(size=(20_000, 16)))
    books = [hard_negatives.fit_codebook(half, 16) for half in (vectors[:, :8], vectors[:, 8:])]
    cells = hard_negatives.Cells(np.arange(20_000), np.zeros(20_000), vectors, books)
    seen, visit = [], cells.visit
    cells.visit = lambda anchor: ((seen.append(len(rows)), (rows, beyond))[1] for rows, beyond in visit(anchor))
    (ids, scores), = cells.first_in_windows(vectors[5], 0, True, [(-np.inf, np.inf)], 10, 5)
    exact = np.delete(vectors @ vectors[5], 5)
    assert scores.tolist() == sorted(exact, reverse=True)[:10] and sum(seen) < 10_000
