"""Connected groups equal a brute-force union-find, long chains included."""

import random

import pytest

from recordweave.operators.groups import connected_groups, shared_value_groups


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    chain = list(range(1000, 1060))
    rnd.shuffle(chain)
    edges += list(zip(chain, chain[1:]))
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_groups(df).collect()}
    assert got == union_find(edges)


def test_shared_value_groups(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (6, "c"), (7, "c")]
    df = spark.createDataFrame(rows, "pidm long, value string")
    got = sorted(tuple(r) for r in shared_value_groups(df).collect())
    assert got == [(1, 1, 2), (2, 1, 2), (5, 5, 3), (6, 5, 3), (7, 5, 3)]
