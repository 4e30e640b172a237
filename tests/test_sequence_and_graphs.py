"""Bucketed order operators and connected components against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curata.operators.components import connected_components
from curata.operators.sequence import with_previous, with_running_sum


def test_previous_and_running_sum_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ("a", "b", "c"):
        for pos in rng.sample(range(1000), 120):
            rows.append((g, pos, rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    # A tiny bucket width forces many buckets, so the stitching is exercised.
    got = with_running_sum(with_previous(df, ["g"], "pos", ["v"], width=7), ["g"], "pos", "v", "total", width=7)
    result = {(r.g, r.pos): (r.prev_v, r.total) for r in got.collect()}
    for g in ("a", "b", "c"):
        seq = sorted((p, v) for gg, p, v in rows if gg == g)
        running, prev = 0, None
        for p, v in seq:
            running += v
            assert result[(g, p)] == (prev, running)
            prev = v


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    ids = [f"id{i:03d}" for i in range(200)]
    members = [(i, f"k{rng.randint(0, 150)}") for i in ids for _ in range(rng.randint(0, 2))]
    members += [(i, None) for i in ids[:10]]
    df = spark.createDataFrame(members, "id string, key string")
    got = {r.id: r.component for r in connected_components(df).collect()}
    by_key = {}
    for i, k in members:
        if k is not None:
            by_key.setdefault(k, []).append(i)
    pairs = [(i, i) for i, _ in members]
    for group in by_key.values():
        pairs += [(group[0], x) for x in group[1:]]
    want = _union_find(pairs)
    assert got == {i: want[i] for i in got}
    assert set(got) == {i for i, _ in members}


def test_chain_needs_several_rounds(spark):
    # A path a0-a1-...-a9 linked through consecutive keys.
    members = [(f"a{i}", f"k{i}") for i in range(10)] + [(f"a{i + 1}", f"k{i}") for i in range(9)]
    got = connected_components(spark.createDataFrame(members, "id string, key string"))
    assert {r.component for r in got.collect()} == {"a0"}
    assert got.filter(F.col("component") != "a0").count() == 0
