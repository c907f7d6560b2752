"""Iterative graph algorithms as rounds of joins and aggregates.

Every round is one or two shuffles over the edge table and a node-sized
state table. The state is written with a reliable checkpoint into the
session's checkpoint folder after each round, so the plan never grows with
the number of rounds and a lost executor only replays the current round.
The loop stops on a count of changed rows, the only value that reaches the
driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.session import checkpoint_root, save_and_read

# Rounds follow single nodes once fewer than one in this many still change.
FEW = 4


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components of the ids that have an edge: node, component (its smallest id).

    `edges` has integer columns src, dst in any direction. Two steps alternate:
    every node first hands its smallest neighbour to its larger neighbours,
    then to its smaller ones and itself. Each keeps the components and the number
    of edges at most, and long chains shrink by a constant factor, so the number of
    rounds grows with the logarithm of the graph. The loop ends when a round changes
    nothing: then every node has one edge, to the smallest id of its component.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    stars = _cut(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .distinct())
    before = state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (both.join(smallest(both), "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        low = smallest(large)
        small = (large.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(low.select("src", F.col("low").alias("dst"))).where("src != dst").distinct())
        stars = _cut(small)
        after = state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("dst").alias("node")).distinct()
    return (stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of all `nodes`: user_id, component_id (smallest id in the component)."""
    found = star_components(edges)
    return (nodes.join(found.withColumnRenamed("node", "user_id"), "user_id", "left")
            .select("user_id", F.coalesce("component", "user_id").alias("component_id")))


def core_numbers(edges: DataFrame) -> DataFrame:
    """k-core number of every node with an edge: user_id, core.

    Starts from the degree and repeatedly replaces each node's value by the
    h-index of its neighbours' values, which only ever falls and ends at the core number.
    A node's value can only fall after a neighbour's fell from it or above to below it.
    So once few nodes still change, a round looks at such neighbours alone.
    """
    lists = save_and_read(edges.groupBy(F.col("src").alias("user_id")).agg(F.collect_list("dst").alias("friends")), "neighbours")
    core = save_and_read(lists.select("user_id", F.size("friends").alias("core")), "cores")
    n_nodes = n_changed = core.count()
    h_index = F.array_max(F.transform(F.sort_array(F.collect_list("x"), asc=False), lambda x, i: F.least(x, i + 1)))
    while n_changed:
        if n_changed * FEW < n_nodes:
            near = (changed.join(lists, "user_id").select(F.explode("friends").alias("user_id"), "h", "was")
                    .join(core, "user_id").where("h < core and core <= was").select("user_id").distinct())
            heard = (near.join(lists, "user_id").select("user_id", F.explode("friends").alias("friend_id"))
                     .join(core.select(F.col("user_id").alias("friend_id"), F.col("core").alias("x")), "friend_id"))
        else:
            heard = lists.join(core, "user_id").select(F.explode("friends").alias("user_id"), F.col("core").alias("x"))
        fallen = heard.groupBy("user_id").agg(h_index.alias("h")).join(core, "user_id").where("h < core")
        changed = save_and_read(fallen.select("user_id", "h", F.col("core").alias("was")), "fallen-cores")
        n_changed = changed.count()
        if n_changed:
            core = save_and_read(core.join(changed, "user_id", "left").select("user_id", F.coalesce("h", "core").alias("core")), "cores")
    return core


def bfs_hops(spark: SparkSession, lists: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest directed steps from one source: user_id, hops.

    `lists` has user_id, friends; `sources` holds the starting user_id
    (already checked to be a node). The frontier grows one level per round;
    visited nodes are removed with an anti-join.
    """
    visited = _cut(sources.select("user_id", F.lit(0).alias("hops")))
    frontier = visited
    for level in itertools.count(1):
        reached = (frontier.select("user_id").join(lists, "user_id")
                   .select(F.explode("friends").alias("user_id")).distinct()
                   .join(visited.select("user_id"), "user_id", "left_anti")
                   .select("user_id", F.lit(level).alias("hops")))
        reached = _cut(reached)
        if reached.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(reached))
        frontier = reached
    return visited.select("user_id", F.col("hops").cast("int"))


def pair_distances(spark: SparkSession, edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Shortest undirected path length for many (rid, a, b) at once: rid, hops.

    Bidirectional search: each request grows a ball around a and one around
    b, one level at a time, always the side with fewer frontier rows. The
    first level at which the balls share a node gives the distance; resolved
    requests stop growing. Requests whose balls stop growing without meeting
    get no row. `edges` has src, dst in both directions.
    """
    side_a = _cut(pairs.select("rid", F.col("a").alias("node"), F.lit(0).alias("d")))
    side_b = _cut(pairs.select("rid", F.col("b").alias("node"), F.lit(0).alias("d")))
    front_a, front_b = side_a, side_b
    level_a = level_b = 0
    answers = None
    while True:
        n_a, n_b = front_a.count(), front_b.count()
        if n_a == 0 or n_b == 0:
            break
        grow_a = n_a <= n_b
        front, seen, other = (front_a, side_a, side_b) if grow_a else (front_b, side_b, side_a)
        level = (level_a if grow_a else level_b) + 1
        nxt = (front.join(edges.select(F.col("src").alias("node"), "dst"), "node")
               .select("rid", F.col("dst").alias("node")).distinct()
               .join(seen.select("rid", "node"), ["rid", "node"], "left_anti")
               .select("rid", "node", F.lit(level).alias("d")))
        nxt = _cut(nxt)
        met = (nxt.join(other.withColumnRenamed("d", "d_other"), ["rid", "node"])
               .groupBy("rid").agg(F.min(F.col("d") + F.col("d_other")).alias("hops")))
        met = _cut(met)
        answers = met if answers is None else _cut(answers.unionByName(met))
        live = nxt.join(met.select("rid"), "rid", "left_anti")
        seen = _cut(seen.unionByName(nxt))
        if grow_a:
            side_a, front_a, level_a = seen, _cut(live), level
            front_b = _cut(front_b.join(met.select("rid"), "rid", "left_anti"))
        else:
            side_b, front_b, level_b = seen, _cut(live), level
            front_a = _cut(front_a.join(met.select("rid"), "rid", "left_anti"))
    if answers is None:
        return spark.createDataFrame([], "rid bigint, hops int")
    return answers.select("rid", F.col("hops").cast("int"))


def label_propagation(edges: DataFrame) -> DataFrame:
    """Community labels by weighted label propagation: user_id, label.

    `edges` has src, dst in both directions and an integer weight. Each round
    every node takes the label with the greatest weight around it, ties to the
    smallest label; its own label weighs as much as its closest neighbour's.
    The loop ends when a round adds nothing to the weight between nodes that
    share a label. Votes are summed per (node, label), so hubs never gather
    their neighbour lists.
    """
    ties = save_and_read(edges.groupBy(F.col("src").alias("user_id")).agg(
        F.collect_list(F.struct(F.col("dst").alias("user_id"), "weight")).alias("ties"), F.max("weight").alias("own")), "ties")
    labels, before, agreed = ties.select("user_id", F.col("user_id").alias("label")), None, -1
    while True:
        # a node's vote for its own label comes with no weight of its neighbours
        mine = F.array(F.struct("user_id", F.col("own").alias("weight"), F.lit(0).cast("bigint").alias("heard"), F.lit(True).alias("mine")))
        others = F.transform("ties", lambda tie: F.struct(tie["user_id"].alias("user_id"), tie["weight"].alias("weight"),
                                                          tie["weight"].alias("heard"), F.lit(False).alias("mine")))
        votes = (ties.join(labels, "user_id").select("label", F.explode(F.concat(others, mine)).alias("vote")).select("label", "vote.*")
                 .groupBy("user_id", "label").agg(F.sum("weight").alias("weight"), F.sum("heard").alias("heard"), F.max("mine").alias("mine")))
        best = votes.groupBy("user_id").agg(F.max(F.struct("weight", (-F.col("label")).alias("minus_label"))).alias("best"),
                                            F.sum(F.when(F.col("mine"), F.col("heard"))).alias("within"))
        new = save_and_read(best.select("user_id", (-F.col("best.minus_label")).alias("label"), "within"), "labels")
        # the votes tell how well the labels they were cast with agree
        within = new.agg(F.sum("within")).first()[0] or 0
        if within <= agreed:
            return before
        labels, before, agreed = new.select("user_id", "label"), labels, within
