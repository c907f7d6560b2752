"""The place of requested users among recommendations, against ranking all candidates."""

from __future__ import annotations

import random

import pytest
from friendgraph.plans import graph
from tests.conftest import assert_same_rows, duck_for, sf_dir


@pytest.mark.parametrize("sf, hub_degree", [("sf0.001", None), ("sf0.001", 5), ("sf0.001", 40), ("odd", 100)])
def test_ranks_do_not_depend_on_who_counts_as_popular(spark, sf, hub_degree):
    assert_same_rows(graph.request_recommendations(spark, sf_dir(sf), hub_degree), duck_for(sf_dir(sf)), graph.REQUEST_RECOMMENDATIONS_SQL)
