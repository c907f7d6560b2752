"""Answers of the past against reference SQL and a small made-up history."""

from __future__ import annotations

import datetime as dt

import pytest

from friendgraph.plans import answers
from friendgraph.plans.history import profile_versions_of
from friendgraph.sources.friend_lists import dated_edges
from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA, PAIR_REQUESTS_SCHEMA, PROFILES_SCHEMA
from tests.conftest import assert_same_rows, duck_for, rows_of, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, sf):
    assert_same_rows(answers.outdated_request_answers(spark, sf_dir(sf)), duck_for(sf_dir(sf)), answers.OUTDATED_REQUEST_ANSWERS_SQL)


def test_a_made_up_history(spark):
    # 1 and 2 become friends on day 2 and share 3 at once, 4 from day 4 on; 3 gets a profile on day 3 and moves on day 5
    day = [dt.datetime(2022, 3, d) for d in range(1, 10)]
    lines = [(1, "2,3", 1), (2, "1,3,4", 2), (1, "4", 4), (1, "4", 6)]
    lists = spark.createDataFrame([(u, text, f"f{d}", 1, day[d], day[d]) for u, text, d in lines], FRIEND_LISTS_SCHEMA)
    moves = [(3, "Cy", "NV", 3), (3, "Cy", None, 5)]
    profiles = spark.createDataFrame([(u, name, *[None] * 3, state, *[None] * 4, day[d], "p", d) for u, name, state, d in moves], PROFILES_SCHEMA)
    asked = [(d, *((1, 2) if d % 2 else (2, 1)), day[d]) for d in range(1, 8)] + [(20, 1, 1, day[1]), (21, None, 2, day[1]), (22, 1, 3, day[1])]
    requests = spark.createDataFrame(asked, PAIR_REQUESTS_SCHEMA)
    then = {1: None, 2: "[null]", 3: "[Cy:NV]", 4: "[Cy:NV, null]"}
    found = answers.outdated_answers(dated_edges(lists), profile_versions_of(profiles), requests)
    assert rows_of(found) == sorted((*asked[d - 1], text, "[Cy:, null]") for d, text in then.items())
    assert answers.outdated_answers(dated_edges(lists.limit(0)), profile_versions_of(profiles), requests).count() == 0
