"""Operators without a SQL statement, checked against brute-force Python on small made rows."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from civicflow.operators import components
from civicflow.operators.components import connected_components, star_edges
from civicflow.operators.ids import assign_ids
from civicflow.operators.relational import latest_by, replace_where, row_audit, union_all


def test_assign_ids_global_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(13)
    got = assign_ids(df, ["k", "s"], start=101).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(101, 601))
    by_id = [(r.k, r.s) for r in sorted(got, key=lambda r: r.id)]
    key = [(k, (s is None, s or "")) for k, s in by_id]
    assert key == sorted(key)


def test_assign_ids_per_group_restarts(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "g int, v string")
    got = {(r.g, r.v): r.id for r in assign_ids(df, ["v"], partition_by=["g"]).collect()}
    assert got == {(1, "x"): 1, (1, "y"): 2, (2, "z"): 1}


def _union_find(edges):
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
    return {n: find(n) for n in list(parent)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(260)]
    edges += [(i, i + 1) for i in range(400, 460)]  # one long chain
    edges += [(1000, 1000)]  # a self loop alone makes no component
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_connected_components_split_the_edges_of_busy_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "BUSY", 10)
    edges = [(7, i) for i in range(100, 160)] + [(i, i + 1000) for i in range(100, 130)] + [(1, 2), (2, 3), (150, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == _union_find(edges)


def test_star_edges_link_a_hot_key_with_one_edge_per_member(spark):
    rows = [(i, "hot") for i in range(1, 101)] + [(200, "cold"), (201, "cold"), (300, "alone")]
    df = spark.createDataFrame(rows, "node bigint, key string")
    edges = star_edges(df, ["key"], "node").collect()
    assert len(edges) == 99 + 1
    assert {r.dst for r in edges} == {1, 200}


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_latest_by_picks_the_largest_order(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, None, "c"), (2, 1, "d"), (3, None, "e")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_by(df, ["k"], ["t"]).collect()}
    assert got == {1: (7, "b"), 2: (1, "d"), 3: (None, "e")}


def test_replace_where_union_and_audit(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    scope = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    rows = spark.createDataFrame([("B", 2)], "v string, k int")
    got = sorted(tuple(r) for r in replace_where(target, scope, rows, "k").collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]
    u = union_all(target, spark.createDataFrame([(4,)], "k int"))
    assert sorted((r.k, r.v) for r in u.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    dup = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    audit = row_audit(dup).collect()[0]
    assert (audit.rows, audit.distinct_rows) == (3, 2)
