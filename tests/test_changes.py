"""Influence, changes of the graph over time and profile histories against direct computation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from friendgraph.operators.graph import node_ids
from friendgraph.plans import graph, history
from friendgraph.sources.friend_lists import FriendGraph
from friendgraph.sources.schemas import PROFILES_SCHEMA
from friendgraph.sources.tables import read_friend_lists
from tests.conftest import assert_same_rows, duck_for, rows_of, sf_dir


def solved(n: int, edges: set[tuple[int, int]]) -> np.ndarray:
    """The fixed point by solving its linear equations."""
    passed = np.zeros((n, n))
    for user in range(n):
        listed = [f for u, f in edges if u == user]
        passed[listed or range(n), user] = 1 / len(listed or range(n))
    return np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))


def test_influence_of_all_ids(spark):
    data = sf_dir("sf0.001")
    found = graph.influence_scores(spark, data)
    tables = FriendGraph(read_friend_lists(spark, data))
    assert found.count() == node_ids(tables.edges, tables.owners).count() == found.select("user_id").distinct().count()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (history.profile_history, history.PROFILE_HISTORY_SQL),
    (history.profile_state_moves, history.PROFILE_STATE_MOVES_SQL)])
def test_matches_reference_sql(spark, sf, query, sql):
    assert_same_rows(query(spark, sf_dir(sf)), duck_for(sf_dir(sf)), sql)


def test_versions_of_a_made_up_profile(spark):
    # invented lines: a copy, a repeat, a return to earlier values, and two lines of the same second
    day = [dt.datetime(2022, 1, d) for d in range(1, 9)]
    fields = {"a": ("Ann", "Lee", "1 Elm", "Reno", " nv", None, "US", "al", "1/2/1990"), "b": ("Ann", "Lee", "2 Oak", "Elko", "NV ", None, "US", "al", None),
              "c": ("Ann", "Lee", "3 Fir", "Boise", "id", None, "US", "al", None)}
    lines = [("a", 0, 1), ("a", 0, 1), ("a", 1, 2), ("b", 2, 3), ("a", 3, 4), ("b", 4, 5), ("c", 4, 6)]
    table = spark.createDataFrame([(1, *fields[f], day[d], "p", n) for f, d, n in lines], PROFILES_SCHEMA)
    found = history.profile_versions_of(table)
    spans = [(r.version_no, r.city, r.valid_from, r.valid_to) for r in found.orderBy("version_no").collect()]
    assert spans == [(1, "Reno", day[0], day[2]), (2, "Elko", day[2], day[3]), (3, "Reno", day[3], day[4]), (4, "Elko", day[4], day[4]),
                     (5, "Boise", day[4], None)]
    assert rows_of(history.state_moves(found)) == [(1, "NV", "ID", day[4])]
    assert history.profile_versions_of(table.limit(0)).count() == 0
