"""Common friends and triangles of random graphs, made up for the test, against direct computation."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from friendgraph.operators.graph import sized_friend_pairs
from friendgraph.operators.intersect import common_sets


@pytest.fixture(scope="module")
def lists():
    """User 0 knows nearly everybody; some list themselves, and some listings are not returned."""
    draw = random.Random(5)
    sets = {user: set() for user in range(40)}
    for a, b in itertools.combinations_with_replacement(sets, 2):
        if draw.random() < (0.9 if a == 0 else 0.2):
            sets[a].add(b)
            if draw.random() < 0.9:
                sets[b].add(a)
    return sets


def pairs_of(lists):
    return [(a, b) for a, b in itertools.combinations(lists, 2) if b in lists[a] and a in lists[b]]


@pytest.mark.parametrize("long_list", [0, 8, 1000])
def test_each_pair_gets_its_common_friends_in_one_row(spark, lists, long_list):
    sets = spark.createDataFrame([(user, sorted(friends)) for user, friends in lists.items()], "user_id bigint, friends array<bigint>")
    found = common_sets(sized_friend_pairs(sets), sets, long_list=long_list).collect()
    want = {(a, b): sorted(lists[a] & lists[b]) for a, b in pairs_of(lists)}
    assert sorted((r.lo, r.hi, r.members) for r in found) == sorted((*pair, members) for pair, members in want.items() if members)


def test_pairs_carry_both_set_sizes(spark, lists):
    sets = spark.createDataFrame([(user, sorted(friends)) for user, friends in lists.items()], "user_id bigint, friends array<bigint>")
    assert (sorted(tuple(r) for r in sized_friend_pairs(sets).collect())
            == sorted((a, b, len(lists[a]), len(lists[b])) for a, b in pairs_of(lists)))
