"""Operators without a SQL statement, checked against brute force in Python
on rows the tests build (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from rollkeeper.operators import sketches
from rollkeeper.operators.graph import connected_components, with_component_size
from rollkeeper.operators.scd2 import payload_fingerprint


def test_connected_components_match_union_find(spark, work_dir):
    rng = random.Random(3)
    voters = list(range(1, 301))
    memberships = [(v, f"A{rng.randrange(120)}") for v in voters if rng.random() < 0.7]
    memberships += [(v, "HOT") for v in voters[:90]]          # one group holding a third of the voters
    memberships += [(v, None) for v in voters[-5:]]           # odd rows: no group
    parent = {v: v for v in voters}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_group: dict = {}
    for v, g in memberships:
        if g is not None:
            by_group.setdefault(g, []).append(v)
    for members in by_group.values():
        for v in members[1:]:
            a, b = find(members[0]), find(v)
            parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in voters}
    expected_min = {}
    for v, root in comp.items():
        expected_min[root] = min(expected_min.get(root, v), v)
    size = Counter(comp.values())
    m = spark.createDataFrame(memberships, "VOTER_ID bigint, group_key string")
    nodes = spark.createDataFrame([(v,) for v in voters], "VOTER_ID bigint")
    got = {r.VOTER_ID: (r.component_id, r.component_size)
           for r in with_component_size(connected_components(m, nodes, work_dir)).collect()}
    assert got == {v: (expected_min[comp[v]], size[comp[v]]) for v in voters}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    names = [f"N{i}" for i in range(3000)]
    rows = ([("HOT",)] * 3000 + [("WARM",)] * 120 + [("COOL",)] * 70
            + [(rng.choice(names),) for _ in range(16000)] + [(None,)] * 50)
    df = spark.createDataFrame(rows, "LAST_NAME string").repartition(6)
    n = sum(1 for (v,) in rows if v is not None)
    truth = Counter(v for (v,) in rows if v is not None)
    got = {r.LAST_NAME: r.approx_rows for r in sketches.heavy_hitters(df, "LAST_NAME", 0.005).collect()}
    for v, c in truth.items():
        if c >= 0.005 * n:
            assert v in got
        if c < 0.004 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - truth[v]) <= 0.001 * n


def test_quartiles_within_rank_error(spark):
    rng = random.Random(9)
    rows = [(g, rng.randint(1920, 2005)) for g in (1, 2, None) for _ in range(2000)] + [(3, None)]
    df = spark.createDataFrame(rows, "COUNTY_CODE bigint, BIRTH_YEAR bigint")
    got = {r.COUNTY_CODE: (r.p25, r.p50, r.p75) for r in sketches.quartiles(df, "COUNTY_CODE", "BIRTH_YEAR").collect()}
    assert set(got) == {1, 2, None}
    for g, qs in got.items():
        values = sorted(y for k, y in rows if k == g and y is not None)
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), qs):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_bernoulli_sample_is_reproducible_and_near_rate(spark):
    rows = [(f"a{i % 7}", f"m{i % 3}", i, i % 5) for i in range(40000)]
    df = spark.createDataFrame(rows, "archive_name string, member_name string, line_no bigint, COUNTY_CODE bigint")
    s1 = sketches.bernoulli_sample(df, 0.01, 42, ["archive_name", "member_name", "line_no"])
    s2 = sketches.bernoulli_sample(df.repartition(11), 0.01, 42, ["archive_name", "member_name", "line_no"])
    a = sorted(tuple(r) for r in s1.collect())
    assert a == sorted(tuple(r) for r in s2.collect())
    for county, n in Counter(r[3] for r in rows).items():
        kept = sum(1 for r in a if r[3] == county)
        assert abs(kept - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1


def test_fingerprints_tell_payloads_apart(spark):
    cells = [None, "", "-", ",", ":", "1", "11", "1,1:", "a", "é"]
    rows = [(n, a, b) for n in (None, 1, 11) for a in cells for b in cells]
    found = spark.createDataFrame(rows * 2, "n long, a string, b string").groupBy(payload_fingerprint(["n", "a", "b"]).alias("fp")).count()
    assert [r["count"] for r in found.collect()] == [2] * len(rows)
    assert "json" not in str(payload_fingerprint(["n", "a", "b"])).lower()  # writing JSON is slower
