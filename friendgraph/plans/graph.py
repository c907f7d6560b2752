"""Graph-shape and data-quality queries over the friend lists.

They all start from the distinct directed edge table; the friend-pair
graph G keeps only pairs that list each other, and self-listings never
become edges of G.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.functions.ids import text_first, text_second
from friendgraph.operators.circles import friend_circles_of
from friendgraph.operators.graph import (friend_pairs, in_degrees, listed_by as listed_by_of,
                                         node_ids, one_way_edges, out_degrees)
from friendgraph.operators.influence import influence
from friendgraph.operators.ranks import recommendation_ranks
from friendgraph.operators.topk import top_k
from friendgraph.operators.two_hop import HubSplit, default_threshold, recommendations, two_step_reach
from friendgraph.operators.triangles import closed_pairs, triangles_per_node
from friendgraph.plans.mutual import mutual_counts_of, pairs_with_degrees
from friendgraph.session import save_and_read
from friendgraph.sources.friend_lists import FRIEND_EDGES_SQL, FriendGraph, line_edges, parse_friend_lines
from friendgraph.sources.profiles import LATEST_PROFILES_SQL, latest_profiles
from friendgraph.sources.tables import read_friend_lists, read_pair_requests, read_profiles

# Friends from which a user counts as a hub in the count of friends' friends.
HUB_DEGREE = 1000


def _graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    return FriendGraph(read_friend_lists(spark, data_dir))


def _text_pair(lo: str = "lo", hi: str = "hi") -> list:
    return [text_first(F.col(lo), F.col(hi)).alias("user_a"),
            text_second(F.col(lo), F.col(hi)).alias("user_b")]


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per user and listed friend."""
    return _graph(spark, data_dir).edges


def listed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed id, everyone who lists it."""
    return listed_by_of(_graph(spark, data_dir).edges)


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every id: high for those listed by many, and by people who are themselves influential."""
    graph = _graph(spark, data_dir)
    return influence(node_ids(graph.edges, graph.owners), graph.edges.where("user_id != friend_id"))


def triangles_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of friendship triangles each user of a friend pair belongs to."""
    return triangles_per_node(pairs_with_degrees(_graph(spark, data_dir))).select("user_id", "triangles")


def triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of friendship triangles."""
    closed = closed_pairs(pairs_with_degrees(_graph(spark, data_dir)))
    return closed.agg(F.coalesce(F.sum(F.size("members")), F.lit(0)).cast("bigint").alias("triangles"))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of three or more users who are all friends with one another and to which nobody could be added."""
    return friend_circles_of(friend_pairs(FriendGraph(read_friend_lists(spark, data_dir), materialize=False).edges))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient of every user of a friend pair."""
    per = triangles_per_node(pairs_with_degrees(_graph(spark, data_dir)))
    d = F.col("degree")
    return per.select("user_id", "degree", "triangles",
                      F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).alias("coefficient"))


def jaccard_friend_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the two friend sets of every friend pair."""
    graph = _graph(spark, data_dir)
    pairs = pairs_with_degrees(graph)
    counts = mutual_counts_of(graph).withColumnRenamed("mutual_count", "n")
    sized = pairs.join(counts, ["lo", "hi"], "left").withColumn("n_common", F.coalesce("n", F.lit(0)).cast("bigint"))
    union = F.col("deg_lo") + F.col("deg_hi") - F.col("n_common")
    return (sized
            .select(*_text_pair(), "n_common", union.cast("bigint").alias("n_union"),
                    (F.col("n_common") / union).alias("jaccard")))


def best_friend_by_mutuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the friend sharing the most friends with them (ties by smaller id)."""
    graph = _graph(spark, data_dir)
    # every pair counts with nothing shared, and those that share somebody once more with their count
    counts = (pairs_with_degrees(graph).select("lo", "hi", F.lit(0).cast("bigint").alias("n_common"))
              .unionByName(mutual_counts_of(graph).withColumnRenamed("mutual_count", "n_common")))
    ends = F.array(F.struct(F.col("lo").alias("user_id"), F.col("hi").alias("friend_id")),
                   F.struct(F.col("hi").alias("user_id"), F.col("lo").alias("friend_id")))
    both = counts.select(F.explode(ends).alias("end"), "n_common").select("end.*", "n_common")
    # The smallest (-count, friend) is the largest count with the smallest id.
    best = both.groupBy("user_id").agg(F.min(F.struct((-F.col("n_common")).alias("neg"),
                                                      F.col("friend_id"))).alias("b"))
    return best.select("user_id", F.col("b.friend_id").alias("best_friend_id"),
                       (-F.col("b.neg")).cast("bigint").alias("mutual_count"))


def one_way_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that are not returned, and whether the listed id has a set at all."""
    graph = _graph(spark, data_dir)
    owners = graph.owners.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("has"))
    return (one_way_edges(graph.edges).join(owners, "friend_id", "left")
            .select("user_id", "friend_id", F.col("has").isNotNull().alias("friend_has_set")))


def symmetric_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id with everyone it lists or who lists it, self-listings dropped."""
    graph = _graph(spark, data_dir)
    # a set without an owner's id is nobody's; nulls are not collected
    own = graph.members.select("user_id", F.when(F.col("user_id").isNotNull(), F.col("friends")).alias("listed"), F.lit(None).cast("bigint").alias("listed_by"))
    others = graph.edges.select(F.col("friend_id").alias("user_id"), F.lit(None).cast("array<bigint>").alias("listed"), F.col("user_id").alias("listed_by"))
    both = own.unionByName(others).groupBy("user_id").agg(F.flatten(F.collect_list("listed")).alias("listed"), F.collect_list("listed_by").alias("listed_by"))
    known = F.array_union("listed", "listed_by")
    return both.select("user_id", F.sort_array(F.when(F.col("user_id").isNull(), known).otherwise(F.array_remove(known, F.col("user_id")))).alias("friends"))


def dangling_friend_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids with no valid friend-list row and no profile row."""
    graph = _graph(spark, data_dir)
    profiled = read_profiles(spark, data_dir).select(F.col("user_id").alias("friend_id"))
    return (in_degrees(graph.edges)
            .join(graph.owners.select(F.col("user_id").alias("friend_id")), "friend_id", "left_anti")
            .join(profiled, "friend_id", "left_anti")
            .select("friend_id", F.col("n_listed_by").cast("bigint")))


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a friend set but no profile row, with their set size."""
    graph = _graph(spark, data_dir)
    profiled = read_profiles(spark, data_dir).select("user_id")
    return (graph.owners.join(profiled, "user_id", "left_anti")
            .join(out_degrees(graph.edges), "user_id", "left")
            .select("user_id", F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("out_degree")))


def self_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who list themselves."""
    lines = parse_friend_lines(read_friend_lists(spark, data_dir))
    return line_edges(lines).where("user_id = friend_id").select("user_id").distinct()


def late_files_report(spark: SparkSession, data_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """Export files that landed more than a day after their last line was exported."""
    raw = read_friend_lists(spark, data_dir)
    files = raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.count_distinct("line_no").alias("n_lines"))
    delay = F.timestamp_diff("MICROSECOND", F.col("last_export"), F.col("landed_at")) / F.lit(3_600_000_000.0)
    return (files.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > late_after_hours)
            .select("source_file", "landed_at", "first_export", "last_export",
                    F.col("n_lines").cast("bigint"), "delay_hours"))


def mutual_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many friend pairs share exactly c friends, for each c."""
    return mutual_counts_of(_graph(spark, data_dir)).groupBy("mutual_count").agg(F.count(F.lit(1)).alias("n_pairs"))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-, in- and mutual degree of every id that has a set or appears in one."""
    graph = _graph(spark, data_dir)
    none = F.lit(0)
    # a set without an owner's id is nobody's
    size = F.when(F.col("user_id").isNotNull(), F.size("friends")).otherwise(none)
    own = graph.members.select("user_id", size.alias("out_degree"), none.alias("in_degree"), none.alias("mutual_degree"))
    listed = graph.edges.select(F.col("friend_id").alias("user_id"), none.alias("out_degree"), F.lit(1).alias("in_degree"), none.alias("mutual_degree"))
    paired = friend_pairs(graph.edges).select(F.explode(F.array("lo", "hi")).alias("user_id"), none.alias("out_degree"), none.alias("in_degree"),
                                              F.lit(1).alias("mutual_degree"))
    return (own.unionByName(listed).unionByName(paired).groupBy("user_id")
            .agg(*(F.sum(name).alias(name) for name in ("out_degree", "in_degree", "mutual_degree"))))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users for each friend-set size, zero included."""
    graph = _graph(spark, data_dir)
    sizes = (graph.owners.join(out_degrees(graph.edges), "user_id", "left")
             .select(F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("out_degree")))
    return sizes.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_users"))


def top_listed_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-listed ids with their first names."""
    graph = _graph(spark, data_dir)
    best = top_k(in_degrees(graph.edges), ["n_listed_by"], ["friend_id"], k)
    names = latest_profiles(read_profiles(spark, data_dir)).select(
        F.col("user_id").alias("friend_id"), "first_name")
    return (best.join(names, "friend_id", "left")
            .select("friend_id", F.col("n_listed_by").cast("bigint"), "first_name",
                    F.col("rank").cast("int")))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of size and shape figures.

    Figures of the same table come from one pass over it. Each edge to somebody else is either one of a friend pair's
    two or unreturned, so the unreturned ones need no join.
    """
    graph = _graph(spark, data_dir)
    e, n = graph.edges, F.count(F.lit(1))
    mutual = mutual_counts_of(graph)
    tables = [
        e.agg(n.alias("n_edges"), F.count_if(F.col("user_id") == F.col("friend_id")).alias("n_self")),
        friend_pairs(e).agg(n.alias("n_friend_pairs")),
        node_ids(e, graph.owners).agg(n.alias("n_ids")),
        mutual.agg(n.alias("n_mutual_rows"), F.coalesce(F.sum("mutual_count"), F.lit(0)).alias("sum_mutual")),
        graph.owners.join(out_degrees(e), "user_id", "left")
        .agg(n.alias("n_users"), F.coalesce(F.max("degree"), F.lit(0)).alias("max_out_degree")),
    ]
    figures = [table.select(F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("v")) for c in table.columns)))
                            .alias("figure")).select("figure.*") for table in tables]
    names = [c for table in tables for c in table.columns]
    row = reduce(DataFrame.unionByName, figures).agg(*(F.max(F.when(F.col("name") == c, F.col("v"))).alias(c) for c in names))
    return row.select("n_users", "n_ids", "n_edges", "n_friend_pairs", (F.col("n_edges") - F.col("n_self") - 2 * F.col("n_friend_pairs"))
                      .alias("n_one_way"), "n_self", "n_mutual_rows", "sum_mutual", "max_out_degree")



def _pair_graph_edges(graph: FriendGraph) -> DataFrame:
    pairs = friend_pairs(graph.edges)
    return (pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
            .unionByName(pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst"))))


def friends_of_friends_reach(spark: SparkSession, data_dir: str, hub_degree: int | None = None) -> DataFrame:
    """Number of distinct users exactly two steps away in G, per user of a friend pair.

    Lists of friends are sent on by users with up to `hub_degree` friends only; see `two_hop`. The default doesn't rise with
    the graph, as what such a user sends grows with the square of their friends.
    """
    return two_step_reach(_pair_graph_edges(_graph(spark, data_dir)), HUB_DEGREE if hub_degree is None else hub_degree)


def request_recommendations(spark: SparkSession, data_dir: str, hub_degree: int | None = None) -> DataFrame:
    """For each pair request of two users who are no friend pair, user2's common friends with user1 and its place among
    user1's recommendations (null where it is none).

    Columns request_id, user1, user2, score, rank. Requests with a missing id or the same id twice are left out.
    """
    graph = _graph(spark, data_dir)
    g = save_and_read(_pair_graph_edges(graph), "pair-graph")
    requests = read_pair_requests(spark, data_dir).where("user1 is not null and user2 is not null and user1 != user2")
    strangers = requests.join(g.select(F.col("src").alias("user1"), F.col("dst").alias("user2")), ["user1", "user2"], "left_anti")
    wanted = strangers.groupBy(F.col("user1").alias("u"), F.col("user2").alias("x")).agg(F.min("request_id").alias("key"))
    ranked = recommendation_ranks(g, graph.edges, save_and_read(wanted, "asked-pairs"), hub_degree or default_threshold(g))
    return (strangers.join(ranked.select(F.col("u").alias("user1"), F.col("x").alias("user2"), "score", "rank"), ["user1", "user2"])
            .select("request_id", "user1", "user2", "score", "rank"))


def top_recommendations_per_user(spark: SparkSession, data_dir: str, k: int = 5,
                                 hub_degree: int | None = None) -> DataFrame:
    """For every user of a friend pair, the k non-listed users sharing the most neighbours in G."""
    graph = _graph(spark, data_dir)
    g = _pair_graph_edges(graph)
    split = HubSplit(g, hub_degree if hub_degree is not None else default_threshold(g))
    return recommendations(split, graph.edges, k)

# ------------------------------------------------------- reference SQL
# DuckDB statements of the same results at the default parameters.

_GRAPH_CTES = FRIEND_EDGES_SQL + """
, g AS (SELECT lo AS u, hi AS v FROM pairs UNION ALL SELECT hi, lo FROM pairs),
gdeg AS (SELECT u AS user_id, count(*) AS degree FROM g GROUP BY u),
tri AS (
  SELECT a.u AS x, a.v AS y, b.v AS z
  FROM g a JOIN g b ON b.u = a.u AND b.v > a.v AND a.v > a.u
  JOIN g c ON c.u = a.v AND c.v = b.v
),
tcount AS (
  SELECT user_id, count(*) AS triangles FROM (
    SELECT x AS user_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
  GROUP BY user_id
),
outdeg AS (SELECT user_id, count(*) AS degree FROM edges GROUP BY user_id),
indeg AS (SELECT friend_id, count(*) AS n_listed_by FROM edges GROUP BY friend_id),
nodes AS (SELECT user_id FROM owners UNION SELECT friend_id FROM edges),
common AS (
  SELECT p.lo, p.hi, (SELECT count(*) FROM edges x JOIN edges y ON x.friend_id = y.friend_id
                      WHERE x.user_id = p.lo AND y.user_id = p.hi) AS n_common
  FROM pairs p
),
oneway AS (
  SELECT e.user_id, e.friend_id FROM edges e
  WHERE e.user_id <> e.friend_id
    AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
)
"""

_TEXT_PAIR_SQL = """CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN lo ELSE hi END AS user_a,
       CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN hi ELSE lo END AS user_b"""

FRIEND_EDGES_QUERY_SQL = FRIEND_EDGES_SQL + "SELECT user_id, friend_id FROM edges"

LISTED_BY_SQL = FRIEND_EDGES_SQL + """
SELECT friend_id, list_sort(list(user_id)) AS listed_by, count(*) AS n_listed_by
FROM edges GROUP BY friend_id
"""

TRIANGLES_PER_USER_SQL = _GRAPH_CTES + """
SELECT d.user_id, coalesce(t.triangles, 0) AS triangles
FROM gdeg d LEFT JOIN tcount t ON t.user_id = d.user_id
"""

TRIANGLE_TOTAL_SQL = _GRAPH_CTES + "SELECT count(*) AS triangles FROM tri"

CLUSTERING_COEFFICIENT_SQL = _GRAPH_CTES + """
SELECT d.user_id, d.degree, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * coalesce(t.triangles, 0) / (d.degree * (d.degree - 1)) END
         AS coefficient
FROM gdeg d LEFT JOIN tcount t ON t.user_id = d.user_id
"""

JACCARD_FRIEND_SIMILARITY_SQL = _GRAPH_CTES + f"""
SELECT {_TEXT_PAIR_SQL}, c.n_common, a.degree + b.degree - c.n_common AS n_union,
       c.n_common / (a.degree + b.degree - c.n_common) AS jaccard
FROM common c JOIN outdeg a ON a.user_id = c.lo JOIN outdeg b ON b.user_id = c.hi
"""

BEST_FRIEND_BY_MUTUALS_SQL = _GRAPH_CTES + """
SELECT user_id, best_friend_id, mutual_count FROM (
  SELECT user_id, friend_id AS best_friend_id, n_common AS mutual_count,
         row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, friend_id) AS rn
  FROM (SELECT lo AS user_id, hi AS friend_id, n_common FROM common
        UNION ALL SELECT hi, lo, n_common FROM common)
) WHERE rn = 1
"""

ONE_WAY_FRIENDSHIPS_SQL = _GRAPH_CTES + """
SELECT o.user_id, o.friend_id, o.friend_id IN (SELECT user_id FROM owners) AS friend_has_set
FROM oneway o
"""

SYMMETRIC_FRIEND_LISTS_SQL = _GRAPH_CTES + """
, sym AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, friend_id FROM edges UNION ALL SELECT friend_id, user_id FROM edges)
  WHERE user_id <> friend_id
)
SELECT n.user_id,
       coalesce((SELECT list_sort(list(s.friend_id)) FROM sym s WHERE s.user_id = n.user_id), [])
         AS friends
FROM nodes n
"""

DANGLING_FRIEND_IDS_SQL = _GRAPH_CTES + """
SELECT friend_id, n_listed_by FROM indeg
WHERE friend_id NOT IN (SELECT user_id FROM owners)
  AND friend_id NOT IN (SELECT user_id FROM profiles)
"""

USERS_WITHOUT_PROFILE_SQL = _GRAPH_CTES + """
SELECT o.user_id, coalesce(d.degree, 0) AS out_degree
FROM owners o LEFT JOIN outdeg d ON d.user_id = o.user_id
WHERE o.user_id NOT IN (SELECT user_id FROM profiles)
"""

SELF_LISTED_USERS_SQL = FRIEND_EDGES_SQL + "SELECT user_id FROM edges WHERE user_id = friend_id"

LATE_FILES_REPORT_SQL = """
SELECT source_file, max(landed_at) AS landed_at, min(exported_at) AS first_export,
       max(exported_at) AS last_export, count(DISTINCT line_no) AS n_lines,
       (epoch_us(max(landed_at)) - epoch_us(max(exported_at))) / 3600000000.0 AS delay_hours
FROM friend_lists GROUP BY source_file
HAVING (epoch_us(max(landed_at)) - epoch_us(max(exported_at))) / 3600000000.0 > 24
"""

MUTUAL_COUNT_HISTOGRAM_SQL = FRIEND_EDGES_SQL + """
SELECT mutual_count, count(*) AS n_pairs
FROM (SELECT lo, hi, count(*) AS mutual_count FROM mutual GROUP BY lo, hi)
GROUP BY mutual_count
"""

DEGREE_STATS_SQL = _GRAPH_CTES + """
SELECT n.user_id, coalesce(o.degree, 0) AS out_degree, coalesce(i.n_listed_by, 0) AS in_degree,
       coalesce(g.degree, 0) AS mutual_degree
FROM nodes n
LEFT JOIN outdeg o ON o.user_id = n.user_id
LEFT JOIN indeg i ON i.friend_id = n.user_id
LEFT JOIN gdeg g ON g.user_id = n.user_id
"""

DEGREE_DISTRIBUTION_SQL = _GRAPH_CTES + """
SELECT coalesce(d.degree, 0) AS out_degree, count(*) AS n_users
FROM owners o LEFT JOIN outdeg d ON d.user_id = o.user_id
GROUP BY 1
"""

TOP_LISTED_USERS_SQL = _GRAPH_CTES + "," + LATEST_PROFILES_SQL.replace("WITH ", "", 1) + """
SELECT i.friend_id, i.n_listed_by, l.first_name,
       CAST(row_number() OVER (ORDER BY i.n_listed_by DESC, i.friend_id) AS INTEGER) AS rank
FROM indeg i LEFT JOIN latest l ON l.user_id = i.friend_id
ORDER BY i.n_listed_by DESC, i.friend_id LIMIT 10
"""

GRAPH_SUMMARY_SQL = _GRAPH_CTES + """
SELECT (SELECT count(*) FROM owners) AS n_users,
       (SELECT count(*) FROM nodes) AS n_ids,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM pairs) AS n_friend_pairs,
       (SELECT count(*) FROM oneway) AS n_one_way,
       (SELECT count(*) FROM edges WHERE user_id = friend_id) AS n_self,
       (SELECT count(*) FROM (SELECT DISTINCT lo, hi FROM mutual)) AS n_mutual_rows,
       (SELECT count(*) FROM mutual) AS sum_mutual,
       (SELECT coalesce(max(coalesce(d.degree, 0)), 0) FROM owners o
          LEFT JOIN outdeg d ON d.user_id = o.user_id) AS max_out_degree
"""

_TWO_STEP_CTES = _GRAPH_CTES + """
, two AS (SELECT a.u, b.v AS w, count(*) AS n FROM g a JOIN g b ON b.u = a.v WHERE b.v <> a.u GROUP BY a.u, b.v)
"""

FRIENDS_OF_FRIENDS_REACH_SQL = _TWO_STEP_CTES + """
SELECT d.user_id, d.degree,
       count(t.w) FILTER (WHERE NOT EXISTS (SELECT 1 FROM g c WHERE c.u = t.u AND c.v = t.w)) AS reach2
FROM gdeg d LEFT JOIN two t ON t.u = d.user_id
GROUP BY d.user_id, d.degree
"""

TOP_RECOMMENDATIONS_PER_USER_SQL = _TWO_STEP_CTES + """
, ok AS (
  SELECT t.u, t.w, t.n FROM two t
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = t.u AND e.friend_id = t.w)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = t.w AND e.friend_id = t.u)
)
SELECT user_id, candidate_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT u AS user_id, w AS candidate_id, n AS score,
         row_number() OVER (PARTITION BY u ORDER BY n DESC, w) AS rank
  FROM ok
) WHERE rank <= 5
"""

REQUEST_RECOMMENDATIONS_SQL = FRIEND_EDGES_SQL + """,
g AS (SELECT lo AS a, hi AS b FROM pairs UNION ALL SELECT hi, lo FROM pairs),
asked AS (
  SELECT r.* FROM pair_requests r
  WHERE user1 <> user2 AND NOT EXISTS (SELECT 1 FROM g WHERE g.a = r.user1 AND g.b = r.user2)
),
scores AS (
  SELECT u.user1 AS u, y.b AS x, count(*) AS score
  FROM (SELECT DISTINCT user1 FROM asked) u JOIN g w ON w.a = u.user1 JOIN g y ON y.a = w.b WHERE y.b <> u.user1 GROUP BY 1, 2
),
candidates AS (
  SELECT s.*, row_number() OVER (PARTITION BY u ORDER BY score DESC, x) AS place FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = s.u AND e.friend_id = s.x)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = s.x AND e.friend_id = s.u)
)
SELECT a.request_id, a.user1, a.user2, coalesce(s.score, 0) AS score, CAST(c.place AS INTEGER) AS rank
FROM asked a LEFT JOIN scores s ON s.u = a.user1 AND s.x = a.user2 LEFT JOIN candidates c ON c.u = a.user1 AND c.x = a.user2
"""
