"""Friend-set intersection for many pairs at once.

For a pair (x, y), the common members are F(x) ∩ F(y). Copying both sets to
every pair would ship a hub's whole list once per partner, which is
quadratic in the hub's degree. Instead each pair is served from its
smaller side only: the smaller set travels, as one array, to the other end
and is compared there. The work is the sum over pairs of the smaller degree,
the classic bound for listing triangles, and each pair's common members come
out together, so nothing has to be grouped by pair again.

Ends with very long lists are no place for such comparisons, each of which
reads the whole list. The few sets that meet them are taken apart, and each
member is looked up by a semi-join on (other end, member), which spreads one
hub over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 20

# Longer lists are searched member by member.
LONG_LIST = 1024


def orient_by_degree(pairs: DataFrame, x: str, y: str, deg_x: str, deg_y: str) -> DataFrame:
    """Add src (the end with the smaller (degree, id)) and dst (the other end)."""
    x_first = (F.col(deg_x) < F.col(deg_y)) | ((F.col(deg_x) == F.col(deg_y)) & (F.col(x) <= F.col(y)))
    return (pairs
            .withColumn("src", F.when(x_first, F.col(x)).otherwise(F.col(y)))
            .withColumn("dst", F.when(x_first, F.col(y)).otherwise(F.col(x))))


def member_sets(edges: DataFrame) -> DataFrame:
    """user_id, friends (ascending) from distinct directed edges."""
    return edges.groupBy("user_id").agg(F.sort_array(F.collect_list("friend_id")).alias("friends"))


def common_sets(pairs: DataFrame, sets: DataFrame, x: str = "lo", y: str = "hi", deg_x: str = "deg_lo", deg_y: str = "deg_hi",
                share: float = 1.0, long_list: int = LONG_LIST) -> DataFrame:
    """(x, y, members ascending) for each pair with a non-empty F(x) ∩ F(y).

    `pairs` holds distinct pairs with both set sizes; `sets` has one row per
    user: user_id, friends (ascending, distinct). With a `share` below 1, each
    member is found with that chance only, by a hash, and the rest are never sent.
    """
    oriented = (orient_by_degree(pairs.select(x, y, deg_x, deg_y), x, y, deg_x, deg_y)
                .select("src", "dst", (F.col("src") == F.col(x)).alias("x_first"), (F.greatest(deg_x, deg_y) > long_list).alias("long")))
    ends = [F.when(F.col("x_first"), F.col("src")).otherwise(F.col("dst")).alias(x),
            F.when(F.col("x_first"), F.col("dst")).otherwise(F.col("src")).alias(y)]
    few = F.col("few")
    if share < 1:
        few = F.filter(few, lambda m: F.pmod(F.xxhash64(*ends, m), F.lit(HASH_RANGE)) < F.lit(int(share * HASH_RANGE)))
    # the condition that taking sets apart brings along holds for both uses, so that Spark shuffles the table once
    smaller = sets.where("size(friends) > 0 and friends is not null").select(F.col("user_id").alias("src"), F.col("friends").alias("few"))

    def sent(which: str) -> DataFrame:
        return oriented.where(which).join(smaller, "src").select("dst", "src", "x_first", few.alias("few"))

    larger = sets.where(F.size("friends") <= long_list).select(F.col("user_id").alias("dst"), F.col("friends").alias("many"))
    compared = (sent("not long").join(larger, "dst").select(*ends, F.array_intersect("many", "few").alias("members"))
                .where(F.size("members") > 0))
    listed = (sets.where(F.size("friends") > long_list)
              .select(F.col("user_id").alias("dst"), F.explode("friends").alias("member")))
    looked_up = (sent("long").select("dst", "src", "x_first", F.explode("few").alias("member"))
                 .join(listed, ["dst", "member"], "left_semi").select(*ends, "member"))
    return compared.unionByName(collect_members(looked_up, x, y))


def common_members(pairs: DataFrame, edges: DataFrame, x: str = "lo", y: str = "hi",
                   deg_x: str = "deg_lo", deg_y: str = "deg_hi", share: float = 1.0) -> DataFrame:
    """Rows (x, y, member) for each member of F(x) ∩ F(y), as in `common_sets`, from the directed edge table."""
    return (common_sets(pairs, member_sets(edges), x, y, deg_x, deg_y, share)
            .select(x, y, F.explode("members").alias("member")))


def common_counts(pairs: DataFrame, edges: DataFrame, x: str = "lo", y: str = "hi",
                  deg_x: str = "deg_lo", deg_y: str = "deg_hi") -> DataFrame:
    """(x, y, n_common) for every pair in `pairs`, 0 when nothing is shared."""
    counts = common_sets(pairs, member_sets(edges), x, y, deg_x, deg_y).select(x, y, F.size("members").alias("n_common"))
    return (pairs.select(x, y).join(counts, [x, y], "left")
            .select(x, y, F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("n_common")))


def collect_members(members: DataFrame, x: str = "lo", y: str = "hi") -> DataFrame:
    """(x, y, members ascending) from member rows; a group holds at most the smaller set."""
    return members.groupBy(x, y).agg(F.sort_array(F.collect_list("member")).alias("members"))
