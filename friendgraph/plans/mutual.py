"""Mutual-friend queries: every friend pair, top pairs, and one pair's details.

A friend pair is two different users who each list the other. Its mutual
friends are the plain intersection of the two friend sets: a mutual friend
need not list anyone back, and a self-listing user is a mutual friend in
their own pairs. Pair keys are written in the text order of the decimal ids
(2 and 10 give 10, 2), the order the text outputs have always used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.functions.ids import text_first, text_second
from friendgraph.functions.labels import bracket_list, detail_entry
from friendgraph.operators.graph import out_degrees, sized_friend_pairs
from friendgraph.operators.intersect import collect_members, common_counts, common_members, common_sets, orient_by_degree
from friendgraph.operators.topk import top_k
from friendgraph.session import has_checkpoint_root, save_and_read
from friendgraph.sources.friend_lists import FRIEND_EDGES_SQL, FriendGraph
from friendgraph.sources.profiles import LATEST_PROFILES_SQL, latest_fields, latest_profiles
from friendgraph.sources.tables import read_friend_lists, read_pair_requests, read_profiles

# Pairs that are compared first, for each pair wanted.
FIRST_PAIRS = 100

DETAIL_TYPE = "array<struct<friend_id:bigint,first_name:string,state:string>>"


def _text_keys(lo: str = "lo", hi: str = "hi") -> list:
    return [text_first(F.col(lo), F.col(hi)).alias("user_a"),
            text_second(F.col(lo), F.col(hi)).alias("user_b")]


def pairs_with_degrees(graph: FriendGraph) -> DataFrame:
    """Friend pairs (lo, hi) with both set sizes."""
    return sized_friend_pairs(graph.members)


def mutual_sets(graph: FriendGraph) -> DataFrame:
    """(lo, hi, members ascending) for every friend pair with a mutual friend."""
    return common_sets(pairs_with_degrees(graph), graph.members)


def mutual_counts_of(graph: FriendGraph) -> DataFrame:
    """(lo, hi, mutual_count) for every friend pair with a mutual friend."""
    return mutual_sets(graph).select("lo", "hi", F.size("members").cast("bigint").alias("mutual_count"))


def mutual_member_rows(graph: FriendGraph) -> DataFrame:
    """(lo, hi, member) for every mutual friend of every friend pair."""
    return mutual_sets(graph).select("lo", "hi", F.explode("members").alias("member"))


def mutual_friends_of(graph: FriendGraph) -> DataFrame:
    """user_a, user_b (text order), mutual_friends (ascending); non-empty sets only."""
    return mutual_sets(graph).select(*_text_keys(), F.col("members").alias("mutual_friends"))


def with_mutual_count(mutual: DataFrame) -> DataFrame:
    return mutual.withColumn("mutual_count", F.size("mutual_friends").cast("bigint"))


def top_pairs(mutual: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs with most mutual friends, ties by user_a then user_b as numbers."""
    ranked = top_k(with_mutual_count(mutual), ["mutual_count"], ["user_a", "user_b"], k)
    return ranked.select("user_a", "user_b", "mutual_count", "mutual_friends", "rank")


def best_pairs(graph: FriendGraph, k: int) -> DataFrame:
    """lo, hi, user_a, user_b, mutual_count, rank of the k pairs with most mutual friends, ties by user_a then user_b.

    No pair shares more friends than its smaller set holds. So the pairs with the largest smaller sets are compared first, and
    a pair whose smaller set is below the k-th best count among them cannot be one of the k best: its sets are not sent.
    """
    pairs = pairs_with_degrees(graph)
    if has_checkpoint_root(graph.raw.sparkSession):
        pairs = save_and_read(pairs, "sized-pairs")
    smaller = F.least("deg_lo", "deg_hi")

    def counted(some: DataFrame) -> DataFrame:
        return common_sets(some, graph.members).select("lo", "hi", *_text_keys(), F.size("members").cast("bigint").alias("mutual_count"))

    first = counted(pairs.orderBy(smaller.desc()).limit(FIRST_PAIRS * k))
    n, least = first.orderBy(F.desc("mutual_count")).limit(k).agg(F.count(F.lit(1)), F.min("mutual_count")).first()
    return top_k(counted(pairs.where(smaller >= (least if n == k else 1))), ["mutual_count"], ["user_a", "user_b"], k)


def reciprocal_pairs_of(graph: FriendGraph) -> DataFrame:
    """Every friend pair with both full friend sets, including pairs sharing nobody.

    The smaller set of a pair is sent to its other end, so a long list is never shuffled once for each friend.
    """
    pairs = orient_by_degree(pairs_with_degrees(graph), "lo", "hi", "deg_lo", "deg_hi").select("src", "dst")
    joined = (pairs
              .join(graph.members.select(F.col("user_id").alias("src"), F.col("friends").alias("f_src")), "src")
              .join(graph.members.select(F.col("user_id").alias("dst"), F.col("friends").alias("f_dst")), "dst"))
    src_first = F.col("src").cast("string") <= F.col("dst").cast("string")
    return joined.select(
        *_text_keys("src", "dst"),
        F.when(src_first, F.col("f_src")).otherwise(F.col("f_dst")).alias("friends_a"),
        F.when(src_first, F.col("f_dst")).otherwise(F.col("f_src")).alias("friends_b"))


# ---------------------------------------------------------------- details

def detail_lists(members: DataFrame, profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Group member rows into details structs and their bracketed text.

    `profiles` is one row per user; each member is looked up by id (a
    member without a profile keeps NULL fields and prints as `null`).
    """
    looked_up = members.join(
        profiles.select(F.col("user_id").alias("member"), "first_name", "state",
                        F.lit(True).alias("has_profile")),
        "member", "left")
    return entry_lists(looked_up, keys)


def entry_lists(looked_up: DataFrame, keys: list[str]) -> DataFrame:
    """details and details_text for each group of member rows (member, first_name, state, has_profile or null)."""
    entry = F.struct(F.col("member").alias("friend_id"), "first_name", "state",
                     detail_entry(F.col("first_name"), F.col("state"),
                                  F.col("has_profile").isNotNull()).alias("entry"))
    grouped = looked_up.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("d"))
    details = F.transform("d", lambda e: F.struct(e["friend_id"].alias("friend_id"),
                                                  e["first_name"].alias("first_name"),
                                                  e["state"].alias("state")))
    text = bracket_list(F.transform("d", lambda e: e["entry"]))
    return grouped.select(*keys, details.cast(DETAIL_TYPE).alias("details"),
                          text.alias("details_text"))


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Requests with two different non-NULL ids, keyed by the numeric pair (lo, hi)."""
    ok = requests.where(F.col("user1").isNotNull() & F.col("user2").isNotNull()
                        & (F.col("user1") != F.col("user2")))
    return ok.select("*", F.least("user1", "user2").alias("lo"),
                     F.greatest("user1", "user2").alias("hi"))


def requested_edges(graph: FriendGraph, pairs: DataFrame) -> DataFrame:
    """Edges listed by any user named in `pairs` (lo, hi).

    The requests are the small side of an inner join, so only the edges of
    requested users flow on; the whole edge table is never shuffled or
    aggregated to answer a few requests.
    """
    ids = (pairs.select(F.col("lo").alias("user_id"))
           .unionByName(pairs.select(F.col("hi").alias("user_id"))).distinct())
    return graph.edges.join(ids, "user_id")


def requested_friend_pairs(graph: FriendGraph, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct requested (lo, hi) that are friend pairs, with both set sizes, and the edges they need."""
    wanted = pairs.select("lo", "hi").distinct()
    mine = requested_edges(graph, wanted)
    both = (wanted
            .join(mine.select(F.col("user_id").alias("lo"), F.col("friend_id").alias("hi")), ["lo", "hi"])
            .join(mine.select(F.col("user_id").alias("hi"), F.col("friend_id").alias("lo")), ["lo", "hi"]))
    deg = out_degrees(mine)
    sized = (both
             .join(deg.select(F.col("user_id").alias("lo"), F.col("degree").alias("deg_lo")), "lo")
             .join(deg.select(F.col("user_id").alias("hi"), F.col("degree").alias("deg_hi")), "hi"))
    return sized, mine


def profiles_of(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Profiles of the member ids only (a semi-join the optimizer moves below the profile aggregation)."""
    return profiles.join(members.select(F.col("member").alias("user_id")).distinct(), "user_id", "left_semi")


def pair_details(graph: FriendGraph, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """lo, hi, user_a, user_b, details, details_text for the requested pairs that qualify."""
    sized, mine = requested_friend_pairs(graph, pairs)
    members = common_members(sized, mine)
    return detail_lists(members, profiles_of(profiles, members), ["lo", "hi"]).select(
        "lo", "hi", *_text_keys(), "details", "details_text")


def pair_details_for(graph: FriendGraph, profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request whose pair qualifies, carrying request_id."""
    reqs = normalized_requests(requests)
    answers = pair_details(graph, profiles, reqs)
    return (reqs.select("request_id", "lo", "hi").join(answers, ["lo", "hi"])
            .select("request_id", "user_a", "user_b", "details", "details_text"))


def single_pair(spark: SparkSession, user1: int | None, user2: int | None) -> DataFrame:
    return spark.createDataFrame([(user1, user2)], "user1 bigint, user2 bigint")


# ---------------------------------------------------------------- queries

def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friends of every friend pair: user_a, user_b, mutual_friends."""
    return mutual_friends_of(FriendGraph(read_friend_lists(spark, data_dir)))


def mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_a, user_b, mutual_count for every friend pair sharing at least one friend."""
    graph = FriendGraph(read_friend_lists(spark, data_dir))
    return mutual_counts_of(graph).select(*_text_keys(), "mutual_count")


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k friend pairs with most mutual friends, with count, list and rank.

    Pairs are ranked by their counts, and lists are made for the k best alone.
    """
    graph = FriendGraph(read_friend_lists(spark, data_dir))
    best = save_and_read(best_pairs(graph, k), "top-pairs")
    sized, mine = requested_friend_pairs(graph, best)
    return (best.join(collect_members(common_members(sized, mine)), ["lo", "hi"])
            .select("user_a", "user_b", "mutual_count", F.col("members").alias("mutual_friends"), "rank"))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friend pair with both friend sets: user_a, user_b, friends_a, friends_b."""
    return reciprocal_pairs_of(FriendGraph(read_friend_lists(spark, data_dir)))


def first_pair_mutual_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """`pair_mutual_details` of the pair that top_mutual_pairs ranks first."""
    return pair_mutual_details(spark, data_dir, *first_ranked_pair(FriendGraph(read_friend_lists(spark, data_dir))))


def pair_mutual_details(spark: SparkSession, data_dir: str, user1: int | None, user2: int | None) -> DataFrame:
    """First names and states of one pair's mutual friends (zero or one row).

    Null, equal and unknown ids give no row.
    """
    profiles = latest_profiles(read_profiles(spark, data_dir))
    # Only the two users' own lines matter; the id filter reaches the scan.
    lines = read_friend_lists(spark, data_dir).where(F.col("user_id").isin([user1, user2]))
    graph = FriendGraph(lines, materialize=False)
    reqs = normalized_requests(single_pair(spark, user1, user2))
    return pair_details(graph, profiles, reqs).select("user_a", "user_b", "details", "details_text")


def first_ranked_pair(graph: FriendGraph) -> tuple[int | None, int | None]:
    """The two ids of the pair with most mutual friends (ties by user_a, user_b); one row reaches the driver."""
    best = best_pairs(graph, 1).select("user_a", "user_b").first()
    return (best["user_a"], best["user_b"]) if best else (None, None)


def requested_lines(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """The raw friend-list lines of users named in a request; the request ids are the small side."""
    ids = (requests.select(F.col("user1").alias("user_id"))
           .unionByName(requests.select(F.col("user2").alias("user_id"))).where(F.col("user_id").isNotNull())
           .distinct())
    return read_friend_lists(spark, data_dir).join(ids, "user_id", "left_semi")


def pair_details_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair request answered with its mutual friends' names and states."""
    requests = read_pair_requests(spark, data_dir)
    graph = FriendGraph(requested_lines(spark, data_dir, requests))
    profiles = latest_profiles(read_profiles(spark, data_dir))
    return pair_details_for(graph, profiles, requests)


def pair_details_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every friend pair's mutual friends with first name and state."""
    graph = FriendGraph(read_friend_lists(spark, data_dir))
    profiles = latest_fields(read_profiles(spark, data_dir), "first_name", "state")
    details = detail_lists(mutual_member_rows(graph), profiles, ["lo", "hi"])
    return details.select(*_text_keys(), "details", "details_text")


def mutual_counts_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: whether the two are a friend pair and how many friends they share."""
    requests = read_pair_requests(spark, data_dir)
    graph = FriendGraph(requested_lines(spark, data_dir, requests))
    wanted = normalized_requests(requests).select("lo", "hi").distinct()
    mine = requested_edges(graph, wanted)
    deg = out_degrees(mine)
    sized = (wanted
             .join(deg.select(F.col("user_id").alias("lo"), F.col("degree").alias("deg_lo")), "lo")
             .join(deg.select(F.col("user_id").alias("hi"), F.col("degree").alias("deg_hi")), "hi"))
    counts = common_counts(sized, mine)
    forward = (wanted.join(mine.select(F.col("user_id").alias("lo"), F.col("friend_id").alias("hi")), ["lo", "hi"])
               .select("lo", "hi", F.lit(True).alias("fwd")))
    backward = (wanted.join(mine.select(F.col("user_id").alias("hi"), F.col("friend_id").alias("lo")), ["lo", "hi"])
                .select("lo", "hi", F.lit(True).alias("bwd")))
    answered = (wanted.join(counts, ["lo", "hi"], "left")
                .join(forward, ["lo", "hi"], "left")
                .join(backward, ["lo", "hi"], "left")
                .select("lo", "hi",
                        (F.col("fwd").isNotNull() & F.col("bwd").isNotNull()).alias("is_friend_pair"),
                        F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint").alias("mutual_count")))
    valid = (F.col("user1").isNotNull() & F.col("user2").isNotNull() & (F.col("user1") != F.col("user2")))
    keyed = requests.select("request_id", "user1", "user2",
                            F.when(valid, F.least("user1", "user2")).alias("lo"),
                            F.when(valid, F.greatest("user1", "user2")).alias("hi"))
    return (keyed.join(answered, ["lo", "hi"], "left")
            .select("request_id",
                    F.coalesce(F.col("is_friend_pair"), F.lit(False)).alias("is_friend_pair"),
                    F.col("mutual_count")))


# ------------------------------------------------------- reference SQL
# DuckDB statements of the same results, written with edge joins instead of
# set intersection; the tests compare the queries with them.

_TEXT_KEYS_SQL = """
CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN lo ELSE hi END AS user_a,
CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN hi ELSE lo END AS user_b"""

MUTUAL_FRIENDS_SQL = FRIEND_EDGES_SQL + f"""
SELECT {_TEXT_KEYS_SQL}, list_sort(list(m)) AS mutual_friends
FROM mutual GROUP BY lo, hi
"""

MUTUAL_COUNTS_SQL = FRIEND_EDGES_SQL + f"""
SELECT {_TEXT_KEYS_SQL}, count(*) AS mutual_count
FROM mutual GROUP BY lo, hi
"""

TOP_MUTUAL_PAIRS_SQL = f"""
SELECT user_a, user_b, mutual_count, mutual_friends,
       CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank
FROM (SELECT *, CAST(len(mutual_friends) AS BIGINT) AS mutual_count FROM ({MUTUAL_FRIENDS_SQL}))
ORDER BY mutual_count DESC, user_a, user_b
LIMIT 10
"""

RECIPROCAL_PAIRS_SQL = FRIEND_EDGES_SQL + f"""
, sets AS (SELECT user_id, list_sort(list(friend_id)) AS friends FROM edges GROUP BY user_id)
SELECT {_TEXT_KEYS_SQL},
       CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN sl.friends ELSE sh.friends END AS friends_a,
       CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN sh.friends ELSE sl.friends END AS friends_b
FROM pairs JOIN sets sl ON sl.user_id = lo JOIN sets sh ON sh.user_id = hi
"""

_DETAILS_SQL = """
, looked AS (
  SELECT d.*, p.first_name, p.state, p.user_id IS NOT NULL AS has_profile
  FROM {members} d LEFT JOIN latest p ON p.user_id = d.m
),
grouped AS (
  SELECT lo, hi,
         list({{'friend_id': m, 'first_name': first_name, 'state': state}} ORDER BY m) AS details,
         '[' || string_agg(CASE WHEN has_profile THEN coalesce(first_name, '') || ':' || coalesce(state, '')
                                ELSE 'null' END, ', ' ORDER BY m) || ']' AS details_text
  FROM looked GROUP BY lo, hi
)
"""

PAIR_DETAILS_ALL_PAIRS_SQL = (
    FRIEND_EDGES_SQL + "," + LATEST_PROFILES_SQL.replace("WITH ", "", 1)
    + _DETAILS_SQL.format(members="mutual")
    + f"SELECT {_TEXT_KEYS_SQL}, details, details_text FROM grouped")

PAIR_DETAILS_FOR_REQUESTS_SQL = (
    FRIEND_EDGES_SQL + "," + LATEST_PROFILES_SQL.replace("WITH ", "", 1)
    + _DETAILS_SQL.format(members="mutual")
    + f"""
SELECT r.request_id, {_TEXT_KEYS_SQL.replace('lo', 'g.lo').replace('hi', 'g.hi')}, g.details, g.details_text
FROM pair_requests r
JOIN grouped g ON g.lo = least(r.user1, r.user2) AND g.hi = greatest(r.user1, r.user2)
WHERE r.user1 <> r.user2
""")

PAIR_MUTUAL_DETAILS_SQL = (
    f"SELECT d.user_a, d.user_b, d.details, d.details_text "
    f"FROM ({PAIR_DETAILS_ALL_PAIRS_SQL}) d "
    f"JOIN ({TOP_MUTUAL_PAIRS_SQL}) t ON t.user_a = d.user_a AND t.user_b = d.user_b WHERE t.rank = 1")

MUTUAL_COUNTS_FOR_REQUESTS_SQL = FRIEND_EDGES_SQL + """
, req AS (
  SELECT request_id, user1, user2,
         user1 IS NOT NULL AND user2 IS NOT NULL AND user1 <> user2 AS ok
  FROM pair_requests
)
SELECT request_id,
       ok AND EXISTS (SELECT 1 FROM edges a WHERE a.user_id = user1 AND a.friend_id = user2)
          AND EXISTS (SELECT 1 FROM edges b WHERE b.user_id = user2 AND b.friend_id = user1) AS is_friend_pair,
       CASE WHEN ok THEN (SELECT count(*) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
                          WHERE x.user_id = user1 AND y.user_id = user2) END AS mutual_count
FROM req
"""
