"""How much the pair queries send between tasks or compare, on graphs where the difference is plain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.plans import graph, mutual
from friendgraph.sources.friend_lists import FriendGraph
from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA

NOON = dt.datetime(2023, 1, 1, 12)


def graph_of(spark, lists: dict[int, list[int]]) -> FriendGraph:
    rows = [(user, ",".join(map(str, friends)), "a", i, NOON, NOON) for i, (user, friends) in enumerate(lists.items())]
    return FriendGraph(spark.createDataFrame(rows, FRIEND_LISTS_SCHEMA))


def shuffled_bytes(table: DataFrame) -> int:
    """Bytes written for shuffles by a table that has been collected."""
    def of(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return of(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return of(plan.plan())
        own = plan.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(of(plan.children().apply(i)) for i in range(plan.children().size()))

    return of(table._jdf.queryExecution().executedPlan())


def test_a_long_list_is_not_shuffled_for_each_friend(spark):
    n = 3000
    lists = {1: [i * 7919 for i in range(2, n + 2)]} | {i * 7919: [1] for i in range(2, n + 2)}
    sizes = mutual.reciprocal_pairs_of(graph_of(spark, lists)).select("user_a", "user_b", F.size("friends_a").alias("a"), F.size("friends_b").alias("b"))
    assert sorted(map(tuple, sizes.collect())) == [(1, i * 7919, n, 1) for i in range(2, n + 2)]
    assert shuffled_bytes(sizes) < 1_000_000


def test_pairs_that_cannot_be_among_the_best_are_not_compared(spark, monkeypatch):
    group = {i: [j for j in range(1, 9) if j != i] for i in range(1, 9)}
    couples = {i: [i ^ 1, 5] for i in range(100, 900)}
    compared, common_sets = [], mutual.common_sets

    def counted(pairs, sets):
        compared.append(pairs.count())
        return common_sets(pairs, sets)

    monkeypatch.setattr(mutual, "common_sets", counted)
    best = mutual.best_pairs(graph_of(spark, group | couples), 2).select("user_a", "user_b", "mutual_count", "rank").collect()
    assert sorted(map(tuple, best)) == [(1, 2, 6, 1), (1, 3, 6, 2)]
    assert compared == [200, 28]  # of 428 pairs


def test_friends_of_one_user_are_sent_on_as_lists(spark):
    n = 1000
    around = spark.range(1, n + 1).selectExpr("0L as a", "id * 7919 as b")
    reach = graph.two_step_reach(around.selectExpr("a as src", "b as dst").unionByName(around.selectExpr("b as src", "a as dst")), n)
    assert {(r.user_id, r.degree, r.reach2) for r in reach.collect()} == {(0, n, 0)} | {(i * 7919, 1, n - 1) for i in range(1, n + 1)}
    assert shuffled_bytes(reach) < 2_000_000
