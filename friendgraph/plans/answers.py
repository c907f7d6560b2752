"""Answers to pair requests as they were when asked, compared with those of today.

A listing dates from the first valid line that holds it, and a profile version holds until the next one. Both are
worked out once, and the state at the time of each request is read off those dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators.graph import out_degrees
from friendgraph.operators.intersect import common_members
from friendgraph.plans.changes import DATED_EDGES_SQL, dated_pairs
from friendgraph.plans.history import profile_versions_of
from friendgraph.plans.mutual import entry_lists, normalized_requests, requested_lines
from friendgraph.session import save_and_read
from friendgraph.sources.friend_lists import dated_edges
from friendgraph.sources.tables import read_pair_requests, read_profiles


def dated_members(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """(lo, hi, member, since) for the mutual friends of those `pairs` (lo, hi) that are friends; since is when all of it had landed."""
    degrees = out_degrees(edges)
    friends = (dated_pairs(edges).join(pairs, ["lo", "hi"], "left_semi")
               .join(degrees.select(F.col("user_id").alias("lo"), F.col("degree").alias("deg_lo")), "lo")
               .join(degrees.select(F.col("user_id").alias("hi"), F.col("degree").alias("deg_hi")), "hi"))
    friends = save_and_read(friends, "requested-friends")
    return (common_members(friends, edges).join(friends.select("lo", "hi", "completed_at"), ["lo", "hi"])
            .join(edges.select(F.col("user_id").alias("lo"), F.col("friend_id").alias("member"), F.col("listed_at").alias("by_lo")), ["lo", "member"])
            .join(edges.select(F.col("user_id").alias("hi"), F.col("friend_id").alias("member"), F.col("listed_at").alias("by_hi")), ["hi", "member"])
            .select("lo", "hi", "member", F.greatest("completed_at", "by_lo", "by_hi").alias("since")))


def answers_at(members: DataFrame, versions: DataFrame, asked: DataFrame) -> DataFrame:
    """key, answer for each row of `asked` (key, lo, hi, at) whose pair had mutual friends at that time; `at` null means today.

    `members` comes from `dated_members` and `versions` from `profile_versions_of`. A member meets only its own few versions,
    of which exactly one held at the time, or none before its first.
    """
    known = asked.join(members, ["lo", "hi"]).where("at is null or since <= at").select("key", "member", "at")
    held = versions.select(F.col("user_id").alias("member"), "first_name", "state", "valid_from", "valid_to", F.lit(True).alias("has_profile"))
    at_that_time = ((known["member"] == held["member"])
                    & F.when(F.col("at").isNull(), F.col("valid_to").isNull())
                    .otherwise((F.col("valid_from") <= F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at")))))
    looked_up = known.join(held, at_that_time, "left").select("key", known["member"], "first_name", "state", "has_profile")
    return entry_lists(looked_up, ["key"]).select("key", F.col("details_text").alias("answer"))


def outdated_answers(edges: DataFrame, versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose answer differs from the one at the time they were made, with both; null where there was none.

    Columns request_id, user1, user2, requested_at, answer_then, answer_now. Today's answer is made once for each pair.
    """
    asked = normalized_requests(requests)
    members = save_and_read(dated_members(edges, asked.select("lo", "hi").distinct()), "dated-members")
    pair = F.struct("lo", "hi")
    moments = (asked.select("lo", "hi", F.col("requested_at").alias("at"))
               .unionByName(asked.select("lo", "hi", F.lit(None).cast("timestamp").alias("at"))).distinct())
    answers = save_and_read(answers_at(members, versions, moments.withColumn("key", F.struct(pair.alias("pair"), "at"))), "answers")
    then = answers.where("key.at is not null").select(F.col("key.pair").alias("pair"), F.col("key.at").alias("requested_at"),
                                                      F.col("answer").alias("answer_then"))
    now = answers.where("key.at is null").select(F.col("key.pair").alias("pair"), F.col("answer").alias("answer_now"))
    return (asked.withColumn("pair", pair).join(then, ["pair", "requested_at"], "left").join(now, "pair", "left")
            .where(~F.col("answer_then").eqNullSafe(F.col("answer_now")))
            .select("request_id", "user1", "user2", "requested_at", "answer_then", "answer_now"))


def outdated_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair requests that would be answered differently today, with both answers."""
    requests = read_pair_requests(spark, data_dir)
    edges = save_and_read(dated_edges(requested_lines(spark, data_dir, requests)), "dated-edges")
    return outdated_answers(edges, profile_versions_of(read_profiles(spark, data_dir)), requests)


# Reference SQL (DuckDB dialect): the profile of each member is chosen anew for every request.
OUTDATED_REQUEST_ANSWERS_SQL = DATED_EDGES_SQL + """,
asked AS (
  SELECT *, least(user1, user2) AS lo, greatest(user1, user2) AS hi FROM pair_requests WHERE user1 <> user2
),
moments AS (
  SELECT request_id, lo, hi, requested_at AS at, true AS past FROM asked
  UNION ALL SELECT request_id, lo, hi, TIMESTAMP '9999-01-01', false FROM asked
),
members AS (
  SELECT m.request_id, m.past, m.at, x.friend_id AS member
  FROM moments m JOIN pairs p ON p.lo = m.lo AND p.hi = m.hi AND p.completed_at <= m.at
  JOIN edges x ON x.user_id = m.lo AND x.listed_at <= m.at
  JOIN edges y ON y.user_id = m.hi AND y.friend_id = x.friend_id AND y.listed_at <= m.at
),
named AS (
  SELECT m.request_id, m.past, m.member, count(p.user_id) > 0 AS has_profile,
         arg_max(row(p.first_name, p.state), row(p.updated_at, p.source_file, p.line_no)) AS fields
  FROM members m LEFT JOIN profiles p ON p.user_id = m.member AND p.updated_at <= m.at GROUP BY ALL
),
answers AS (
  SELECT request_id, past, '[' || string_agg(CASE WHEN has_profile THEN coalesce(fields[1], '') || ':' || coalesce(fields[2], '')
                                             ELSE 'null' END, ', ' ORDER BY member) || ']' AS answer
  FROM named GROUP BY request_id, past
)
SELECT r.request_id, r.user1, r.user2, r.requested_at, t.answer AS answer_then, n.answer AS answer_now
FROM pair_requests r LEFT JOIN answers t ON t.request_id = r.request_id AND t.past
LEFT JOIN answers n ON n.request_id = r.request_id AND NOT n.past
WHERE t.answer IS DISTINCT FROM n.answer
"""
