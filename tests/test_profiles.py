"""Profile and age queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from friendgraph.plans import profiles as q
from friendgraph.sources.friend_lists import INGEST_FRIEND_LISTS_SQL, INVALID_FRIEND_LINES_SQL, FriendGraph
from friendgraph.sources.profiles import INGEST_PROFILES_SQL, INVALID_BIRTH_DATES_SQL, latest_profiles
from friendgraph.sources.tables import read_friend_lists, read_profiles
from tests.conftest import assert_same_rows, duck_for, sf_dir

SCALES = ["sf0.001", "odd"]

CASES = [
    (q.user_ages, q.USER_AGES_SQL),
    (q.address_labels, q.ADDRESS_LABELS_SQL),
    (q.friend_ages, q.FRIEND_AGES_SQL),
    (q.youngest_friend_age, q.YOUNGEST_FRIEND_AGE_SQL),
    (q.top_users_by_youngest_friend, q.TOP_USERS_BY_YOUNGEST_FRIEND_SQL),
    (q.friend_details, q.FRIEND_DETAILS_SQL),
    (q.friend_age_stats, q.FRIEND_AGE_STATS_SQL),
    (q.youngest_friend_identity, q.YOUNGEST_FRIEND_IDENTITY_SQL),
    (q.youngest_friend_rank_per_state, q.YOUNGEST_FRIEND_RANK_PER_STATE_SQL),
    (q.friend_age_gap, q.FRIEND_AGE_GAP_SQL),
    (q.same_state_friend_share, q.SAME_STATE_FRIEND_SHARE_SQL),
    (q.mutual_friend_state_counts, q.MUTUAL_FRIEND_STATE_COUNTS_SQL),
    (q.invalid_birth_dates, INVALID_BIRTH_DATES_SQL),
    (q.profile_conflicts, q.PROFILE_CONFLICTS_SQL),
]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, duck_for(sf_dir(request.param))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    name, con = scale
    assert_same_rows(query(spark, sf_dir(name)), con, sql)


def test_friend_sets_and_quarantine(spark, scale):
    name, con = scale
    graph = FriendGraph(read_friend_lists(spark, sf_dir(name)))
    assert_same_rows(graph.sets, con, INGEST_FRIEND_LISTS_SQL)
    assert_same_rows(graph.quarantine, con, INVALID_FRIEND_LINES_SQL)


def test_latest_profiles(spark, scale):
    name, con = scale
    assert_same_rows(latest_profiles(read_profiles(spark, sf_dir(name))), con, INGEST_PROFILES_SQL)
