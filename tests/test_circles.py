"""Circles of friends against all groups of small random graphs, and against the triangles of the tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from friendgraph.operators.circles import friend_circles_of, maximal_groups


def all_circles(pairs: set[tuple[int, int]]) -> set[tuple[int, ...]]:
    """Every group of users, largest first, that is complete and lies in no larger one."""
    users, found = sorted({u for pair in pairs for u in pair}), []
    for size in range(len(users), 2, -1):
        for group in combinations(users, size):
            if all(pair in pairs for pair in combinations(group, 2)) and not any(set(group) < set(circle) for circle in found):
                found.append(group)
    return set(found)


def circles(spark, pairs) -> list[tuple[int, ...]]:
    found = friend_circles_of(spark.createDataFrame(sorted(pairs), "lo bigint, hi bigint")).collect()
    assert all(r.n_members == len(r.members) for r in found)
    return sorted(tuple(r.members) for r in found)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_circles_of_random_graphs(spark, share):
    # several graphs side by side, with ids apart
    pairs, expected = set(), set()
    for seed in range(12):
        rng = random.Random(f"{share} {seed}")
        part = {(a + 100 * seed, b + 100 * seed) for a, b in combinations(range(10), 2) if rng.random() < share}
        pairs |= part
        expected |= all_circles(part)
    assert circles(spark, pairs) == sorted(expected)


def test_circles_around_a_popular_user(spark):
    # user 0 knows everybody; the others form a ring, so each neighbouring two make a circle with user 0
    ring = {(min(i, i % 50 + 1), max(i, i % 50 + 1)) for i in range(1, 51)}
    assert circles(spark, ring | {(0, i) for i in range(1, 51)}) == sorted((0, *pair) for pair in ring)
    assert circles(spark, ring) == []
    assert circles(spark, set(combinations(range(40), 2))) == [tuple(range(40))]


def test_long_groups_need_no_recursion():
    everyone = (1 << 3000) - 1
    assert list(maximal_groups({i: everyone ^ 1 << i for i in range(3000)}, [])) == [everyone]
