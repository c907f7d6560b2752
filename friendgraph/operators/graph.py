"""Edge-table operators over the directed friend graph.

The graph is kept as a table of distinct directed edges (user_id,
friend_id), never as one collected list per hub: every operator here is an
aggregate with a map-side partial step or a join that adaptive execution can
split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def out_degrees(edges: DataFrame) -> DataFrame:
    """user_id, degree: size of each non-empty friend set."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """friend_id, n_listed_by: how many sets contain each id."""
    return edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n_listed_by"))


def listed_by(edges: DataFrame) -> DataFrame:
    """Inverted graph: friend_id, listed_by (ascending users whose set holds it), n_listed_by."""
    return (edges.groupBy("friend_id")
            .agg(F.array_sort(F.collect_list("user_id")).alias("listed_by"))
            .select("friend_id", "listed_by", F.size("listed_by").cast("bigint").alias("n_listed_by")))


def friend_pairs(edges: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Unordered friend pairs: two different users who list each other.

    Columns: lo, hi (numeric order). With `degrees`, also deg_lo and deg_hi,
    the two friend-set sizes, picked up in the same aggregation by first
    tagging each edge with its source's degree.

    Each pair key receives at most two edges, so this aggregation has no hot
    key whatever the degree distribution.
    """
    e = edges.where(F.col("user_id") != F.col("friend_id"))
    lo = F.least("user_id", "friend_id").alias("lo")
    hi = F.greatest("user_id", "friend_id").alias("hi")
    if degrees is None:
        return (e.groupBy(lo, hi).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") == 2).select("lo", "hi"))
    tagged = e.join(degrees, "user_id")
    is_lo = F.col("user_id") < F.col("friend_id")
    return (tagged.groupBy(lo, hi)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.max(F.when(is_lo, F.col("degree"))).alias("deg_lo"),
                 F.max(F.when(~is_lo, F.col("degree"))).alias("deg_hi"))
            .where(F.col("n") == 2)
            .select("lo", "hi", "deg_lo", "deg_hi"))


def sized_friend_pairs(sets: DataFrame) -> DataFrame:
    """Friend pairs lo, hi with deg_lo and deg_hi, from one row per user (user_id, friends).

    Each listing carries its user's set size, and both sizes of a pair share one number: that of `lo` in its lower half,
    that of `hi` in its upper half. A half left at zero means that the listing is not returned.
    """
    lower_half = (1 << 32) - 1
    listings = (sets.select("user_id", F.size("friends").cast("bigint").alias("degree"), F.explode("friends").alias("friend_id"))
                .where("user_id != friend_id"))
    size = F.when(F.col("user_id") < F.col("friend_id"), F.col("degree")).otherwise(F.shiftleft("degree", 32))
    return (listings.groupBy(F.least("user_id", "friend_id").alias("lo"), F.greatest("user_id", "friend_id").alias("hi"))
            .agg(F.sum(size).alias("sizes"))
            .select("lo", "hi", F.col("sizes").bitwiseAND(F.lit(lower_half)).alias("deg_lo"), F.shiftright("sizes", 32).alias("deg_hi"))
            .where("deg_lo > 0 and deg_hi > 0"))


def pair_graph_edges(pairs: DataFrame) -> DataFrame:
    """Both directions (user_id, friend_id) of every friend pair: the undirected graph G."""
    return (pairs.select(F.col("lo").alias("user_id"), F.col("hi").alias("friend_id"))
            .unionByName(pairs.select(F.col("hi").alias("user_id"), F.col("lo").alias("friend_id"))))


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Edges (u, f), f not u, whose reverse (f, u) is missing."""
    rev = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return (edges.where(F.col("user_id") != F.col("friend_id"))
            .join(rev, ["user_id", "friend_id"], "left_anti"))


def symmetric_neighbours(edges: DataFrame) -> DataFrame:
    """Distinct undirected neighbours (user_id, friend_id), self-listings dropped."""
    e = edges.where(F.col("user_id") != F.col("friend_id"))
    rev = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return e.unionByName(rev).distinct()


def node_ids(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Every id that has a friend set or appears in one."""
    return (owners.select("user_id")
            .unionByName(edges.select(F.col("friend_id").alias("user_id")))
            .distinct())
