"""Random small friend lists, made up by the test, against plain Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from friendgraph.plans import graph, mutual
from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA, PAIR_REQUESTS_SCHEMA, PROFILES_SCHEMA
from friendgraph.sources.tables import FRIEND_LISTS, PAIR_REQUESTS, PROFILES, table_path

T0 = dt.datetime(2022, 6, 1)

# One token of a friends text: an id, possibly padded, or some dirt.
token = st.one_of(
    st.integers(1, 12).map(str),
    st.integers(1, 12).map(lambda i: f" {i}\t"),
    st.just(""),
    st.just("x9"),
)
line = st.tuples(st.integers(1, 12), st.one_of(st.none(), st.lists(token, max_size=8).map(",".join)))
tables = st.lists(line, min_size=1, max_size=30)


def friend_sets(rows):
    sets, owners = defaultdict(set), set()
    for user, text in rows:
        toks = [t.strip(" \t\r") for t in (text or "").split(",")]
        toks = [t for t in toks if t]
        if all(t.isdigit() and len(t) <= 19 for t in toks):
            owners.add(user)
            sets[user].update(int(t) for t in toks)
    return {u: sets[u] for u in owners}


def write(spark, rows):
    folder = tempfile.mkdtemp(prefix="friendgraph-prop-")
    data = [(u, text, "f.txt", i + 1, T0, T0) for i, (u, text) in enumerate(rows)]
    spark.createDataFrame(data, FRIEND_LISTS_SCHEMA).write.parquet(table_path(folder, FRIEND_LISTS))
    spark.createDataFrame([], PROFILES_SCHEMA).write.parquet(table_path(folder, PROFILES))
    spark.createDataFrame([], PAIR_REQUESTS_SCHEMA).write.parquet(table_path(folder, PAIR_REQUESTS))
    return folder


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_mutual_friends_and_triangles_match_python(spark, rows):
    sets = friend_sets(rows)
    pairs = {(a, b) for a in sets for b in sets.get(a, ()) if a < b and b in sets and a in sets[b]}
    want = sorted((min(a, b, key=str), max(a, b, key=str), tuple(sorted(sets[a] & sets[b])))
                  for a, b in pairs if sets[a] & sets[b])
    folder = write(spark, rows)
    got = sorted((r.user_a, r.user_b, tuple(r.mutual_friends)) for r in mutual.mutual_friends(spark, folder).collect())
    assert got == want

    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    triangles = sum(1 for a, b in pairs for c in adj[a] & adj[b] if c > b)
    per_user = {r.user_id: r.triangles for r in graph.triangles_per_user(spark, folder).collect()}
    assert sum(per_user.values()) == 3 * triangles
    assert sorted(per_user) == sorted(adj)
    assert graph.triangle_total(spark, folder).first().triangles == triangles
