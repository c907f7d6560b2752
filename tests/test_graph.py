"""Graph-shape and data-quality queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from friendgraph.plans import graph as q
from tests.conftest import assert_same_rows, duck_for, sf_dir

SCALES = ["sf0.001", "odd"]

CASES = [
    (q.friend_edges, q.FRIEND_EDGES_QUERY_SQL),
    (q.listed_by, q.LISTED_BY_SQL),
    (q.triangles_per_user, q.TRIANGLES_PER_USER_SQL),
    (q.triangle_total, q.TRIANGLE_TOTAL_SQL),
    (q.clustering_coefficient, q.CLUSTERING_COEFFICIENT_SQL),
    (q.jaccard_friend_similarity, q.JACCARD_FRIEND_SIMILARITY_SQL),
    (q.best_friend_by_mutuals, q.BEST_FRIEND_BY_MUTUALS_SQL),
    (q.one_way_friendships, q.ONE_WAY_FRIENDSHIPS_SQL),
    (q.symmetric_friend_lists, q.SYMMETRIC_FRIEND_LISTS_SQL),
    (q.dangling_friend_ids, q.DANGLING_FRIEND_IDS_SQL),
    (q.users_without_profile, q.USERS_WITHOUT_PROFILE_SQL),
    (q.self_listed_users, q.SELF_LISTED_USERS_SQL),
    (q.late_files_report, q.LATE_FILES_REPORT_SQL),
    (q.mutual_count_histogram, q.MUTUAL_COUNT_HISTOGRAM_SQL),
    (q.degree_stats, q.DEGREE_STATS_SQL),
    (q.degree_distribution, q.DEGREE_DISTRIBUTION_SQL),
    (q.top_listed_users, q.TOP_LISTED_USERS_SQL),
    (q.graph_summary, q.GRAPH_SUMMARY_SQL),
    (q.friends_of_friends_reach, q.FRIENDS_OF_FRIENDS_REACH_SQL),
    (q.top_recommendations_per_user, q.TOP_RECOMMENDATIONS_PER_USER_SQL),
]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, duck_for(sf_dir(request.param))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, scale, query, sql):
    name, con = scale
    assert_same_rows(query(spark, sf_dir(name)), con, sql)
