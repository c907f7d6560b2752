"""Exact two-step queries against brute force, with and without hubs in play."""

from __future__ import annotations

from collections import defaultdict

import pytest
from friendgraph.plans import graph as q
from friendgraph.sources.friend_lists import FRIEND_EDGES_SQL
from tests.conftest import duck_for, sf_dir

# None uses the default split; small thresholds turn many users into hubs.
CASES = [("sf0.001", None), ("sf0.001", 3), ("odd", None), ("odd", 8), ("sf0.01", 20)]


@pytest.fixture(scope="module", params=CASES, ids=[f"{a}-{b}" for a, b in CASES])
def case(request):
    name, threshold = request.param
    con = duck_for(sf_dir(name))
    edges = set(con.sql(FRIEND_EDGES_SQL + "SELECT user_id, friend_id FROM edges").fetchall())
    adj = defaultdict(set)
    for u, f in edges:
        if u != f and (f, u) in edges:
            adj[u].add(f)
    return name, threshold, edges, adj


def test_friends_of_friends_reach(spark, case):
    name, threshold, _, adj = case
    want = sorted((u, len(vs), len(set().union(*(adj[w] for w in vs)) - vs - {u})) for u, vs in adj.items())
    got = sorted(tuple(r) for r in q.friends_of_friends_reach(spark, sf_dir(name), threshold).collect())
    assert got == want


def test_top_recommendations_per_user(spark, case):
    name, threshold, edges, adj = case
    listed = defaultdict(set)
    for u, f in edges:
        listed[u].add(f)
        listed[f].add(u)
    want = []
    for u, vs in adj.items():
        scores = defaultdict(int)
        for w in vs:
            for v in adj[w]:
                if v != u and v not in listed[u]:
                    scores[v] += 1
        best = sorted(scores.items(), key=lambda t: (-t[1], t[0]))[:5]
        want += [(u, v, s, i + 1) for i, (v, s) in enumerate(best)]
    got = sorted(tuple(r) for r in q.top_recommendations_per_user(spark, sf_dir(name), 5, threshold).collect())
    assert got == sorted(want)
