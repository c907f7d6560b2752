"""Parsing raw friend-list lines into friend sets.

A raw line is `user<TAB>f1,f2,...`; the export delivers the user id and the
text after the tab. A user's list may be spread over many lines and files,
lines can be re-delivered, and tokens can be padded, empty or not numbers.

The friend set F(u) is the union of the ids of all valid lines of u. A line
holding any token that is not a valid id is quarantined whole and
contributes nothing; the rest of the job carries on.

Everything here is row-local until the final de-duplication, which shuffles
on (user_id, friend_id) and so spreads even a user listed by millions
evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.session import fresh_path, has_checkpoint_root
from friendgraph.functions.ids import TOKEN_TRIM_CHARS, first_bad_token, friend_tokens, is_valid_friend_text, token_ids


def parse_friend_lines(friend_lists: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw line with its tokens checked, and the columns `keep`.

    Columns: user_id, source_file, line_no, friends (the raw text), valid,
    bad_token (the leftmost invalid token, NULL when valid) and friend_ids
    (the ids as an array, NULL for an invalid line).

    `valid` is one pass of a compiled pattern over the whole text; the
    token-by-token checks only run for the rare lines that need them (a
    19-digit token that may overflow, or an invalid line whose bad token is
    reported), and `edges_from_lines` never builds the id arrays at all.
    """
    text = F.col("friends")
    return (friend_lists
            .select("user_id", "source_file", "line_no", *keep, "friends", is_valid_friend_text(text).alias("valid"))
            .select("user_id", "source_file", "line_no", *keep, "friends", "valid",
                    F.when(~F.col("valid"), first_bad_token(friend_tokens(text))).alias("bad_token"),
                    F.when(F.col("valid"), token_ids(friend_tokens(text))).alias("friend_ids")))


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid"))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct (source_file, line_no) holding a bad token."""
    return (parsed.where(~F.col("valid"))
            .select("source_file", "line_no", "user_id", "bad_token")
            .dropDuplicates(["source_file", "line_no"]))


def line_edges(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(user_id, source_file, line_no, friend_id) and the columns `keep` for every id token of every valid line."""
    tokens = F.explode(F.split(F.col("friends"), ",")).alias("token")
    kept = ("user_id", "source_file", "line_no", *keep)
    return (valid_lines(parsed).where(F.col("friends").isNotNull())
            .select(*kept, tokens)
            .select(*kept, F.btrim("token", F.lit(TOKEN_TRIM_CHARS)).alias("token"))
            .where(F.col("token") != F.lit(""))
            .select(*kept, F.col("token").cast("bigint").alias("friend_id")))


def edges_from_lines(parsed: DataFrame) -> DataFrame:
    """Distinct directed edges (user_id, friend_id) of all valid lines."""
    return line_edges(parsed).select("user_id", "friend_id").distinct()


def dated_edges(friend_lists: DataFrame) -> DataFrame:
    """Distinct directed edges with listed_at, the earliest landing of a valid line that holds them."""
    edges = line_edges(parse_friend_lines(friend_lists, ("landed_at",)), ("landed_at",))
    return edges.groupBy("user_id", "friend_id").agg(F.min("landed_at").alias("listed_at"))


def sets_from_lines(parsed: DataFrame) -> DataFrame:
    """user_id, friends (ascending, distinct) of every user with a valid line, possibly listing nobody.

    Lists travel as arrays, a third of the size of one row per listing. Each task first puts a user's lines together, so a user with
    many lines sends one row per task.
    """
    # an empty token is no number and gives a null, which is dropped
    ids = F.array_compact(F.split(F.coalesce("friends", F.lit("")), ",").try_cast("array<bigint>"))
    return (valid_lines(parsed).select("user_id", ids.alias("ids"))
            .groupBy("user_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("friends")))


def set_owners(parsed: DataFrame) -> DataFrame:
    """Users with a friend set: at least one valid line, possibly listing nobody."""
    return valid_lines(parsed).select("user_id").distinct()


def friend_sets(parsed: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """One row per user with a valid line: user_id, friends (ascending, distinct), n_lines.

    Line counts are pre-aggregated per (user, file, line) before they meet the sets on the user key.
    """
    if sets is None:
        sets = sets_from_lines(parsed)
    lines = (valid_lines(parsed)
             .groupBy("user_id")
             .agg(F.count_distinct("source_file", "line_no").alias("n_lines")))
    return (lines.join(sets, "user_id", "left")
            .select("user_id",
                    F.coalesce(F.col("friends"), F.array().cast("array<bigint>")).alias("friends"),
                    F.col("n_lines").cast("bigint").alias("n_lines")))


class FriendGraph:
    """The parsed friend lists with the derived tables most jobs share.

    Attributes are lazy DataFrames. With `materialize`, the friend sets are
    computed once and written below the session's checkpoint folder, then
    read back: jobs that use them several times (degrees, pairs, comparison)
    parse and shuffle the raw lines only once, and the plan's lineage starts
    at the written table. Without a checkpoint folder they stay a lazy plan.

    `members` has one row per user (user_id, friends), `edges` one per listing.
    """

    def __init__(self, friend_lists: DataFrame, materialize: bool = True):
        self.raw = friend_lists
        self.lines = parse_friend_lines(friend_lists)
        members = sets_from_lines(self.lines)
        spark = friend_lists.sparkSession
        if materialize and has_checkpoint_root(spark):
            path = fresh_path(spark, "members")
            members.write.parquet(path)
            members = spark.read.parquet(path)
        self.members = members
        self.edges = members.select("user_id", F.explode("friends").alias("friend_id"))

    @property
    def owners(self) -> DataFrame:
        return self.members.select("user_id")

    @property
    def sets(self) -> DataFrame:
        return friend_sets(self.lines, self.members)

    @property
    def quarantine(self) -> DataFrame:
        return invalid_lines(self.lines)


# Reference SQL (DuckDB dialect) stating the same parsing rules, used by the
# tests as an independent statement of the friend sets. Other queries'
# reference SQL starts with this WITH clause and adds their own steps.
FRIEND_EDGES_SQL = r"""
WITH toks AS (
  SELECT user_id, source_file, line_no,
         list_filter(list_transform(string_split(coalesce(friends, ''), ','),
                                    lambda t: trim(t, ' ' || chr(9) || chr(13))),
                     lambda t: t <> '') AS tokens
  FROM friend_lists
),
checked AS (
  SELECT *, list_filter(tokens, lambda t: NOT coalesce(regexp_full_match(t, '[0-9]{1,19}')
                                                  AND try_cast(t AS BIGINT) IS NOT NULL, false)) AS bad
  FROM toks
),
valid AS (SELECT user_id, source_file, line_no, tokens FROM checked WHERE len(bad) = 0),
owners AS (SELECT DISTINCT user_id FROM valid),
edges AS (
  SELECT DISTINCT user_id, CAST(tok AS BIGINT) AS friend_id
  FROM (SELECT user_id, unnest(tokens) AS tok FROM valid)
),
pairs AS (
  SELECT a.user_id AS lo, a.friend_id AS hi
  FROM edges a JOIN edges b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
  WHERE a.user_id < a.friend_id
),
mutual AS (
  SELECT p.lo, p.hi, x.friend_id AS m
  FROM pairs p
  JOIN edges x ON x.user_id = p.lo
  JOIN edges y ON y.user_id = p.hi AND y.friend_id = x.friend_id
)
"""

INGEST_FRIEND_LISTS_SQL = FRIEND_EDGES_SQL + """
SELECT o.user_id,
       coalesce((SELECT list_sort(list(e.friend_id)) FROM edges e WHERE e.user_id = o.user_id),
                []::BIGINT[]) AS friends,
       (SELECT count(DISTINCT (v.source_file, v.line_no)) FROM valid v WHERE v.user_id = o.user_id) AS n_lines
FROM owners o
"""

INVALID_FRIEND_LINES_SQL = FRIEND_EDGES_SQL + """
SELECT DISTINCT source_file, line_no, user_id, bad[1] AS bad_token
FROM checked WHERE len(bad) > 0
"""

FRIEND_EDGES_TABLE_SQL = FRIEND_EDGES_SQL + "SELECT user_id, friend_id FROM edges"
