"""Mutual-friend queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from friendgraph.plans import mutual
from tests.conftest import assert_same_rows, duck_for, sf_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, duck_for(sf_dir(request.param))


def test_mutual_friends(spark, scale):
    name, con = scale
    assert_same_rows(mutual.mutual_friends(spark, sf_dir(name)), con, mutual.MUTUAL_FRIENDS_SQL)


def test_mutual_counts(spark, scale):
    name, con = scale
    assert_same_rows(mutual.mutual_counts(spark, sf_dir(name)), con, mutual.MUTUAL_COUNTS_SQL)


def test_top_mutual_pairs(spark, scale):
    name, con = scale
    assert_same_rows(mutual.top_mutual_pairs(spark, sf_dir(name)), con, mutual.TOP_MUTUAL_PAIRS_SQL)


def test_reciprocal_pairs(spark, scale):
    name, con = scale
    assert_same_rows(mutual.reciprocal_pairs(spark, sf_dir(name)), con, mutual.RECIPROCAL_PAIRS_SQL)


def test_pair_details_all_pairs(spark, scale):
    name, con = scale
    assert_same_rows(mutual.pair_details_all_pairs(spark, sf_dir(name)), con,
                     mutual.PAIR_DETAILS_ALL_PAIRS_SQL)


def test_pair_details_for_requests(spark, scale):
    name, con = scale
    assert_same_rows(mutual.pair_details_for_requests(spark, sf_dir(name)), con,
                     mutual.PAIR_DETAILS_FOR_REQUESTS_SQL)


def test_pair_mutual_details_default_pair(spark, scale):
    name, con = scale
    assert_same_rows(mutual.first_pair_mutual_details(spark, sf_dir(name)), con,
                     mutual.PAIR_MUTUAL_DETAILS_SQL)


def test_mutual_counts_for_requests(spark, scale):
    name, con = scale
    assert_same_rows(mutual.mutual_counts_for_requests(spark, sf_dir(name)), con,
                     mutual.MUTUAL_COUNTS_FOR_REQUESTS_SQL)


@pytest.mark.parametrize("pair", [(None, None), (7, None), (7, 7), (-1, -2)])
def test_pair_mutual_details_of_no_pair(spark, pair):
    assert mutual.pair_mutual_details(spark, sf_dir("sf0.001"), *pair).count() == 0
