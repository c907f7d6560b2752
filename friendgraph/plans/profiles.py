"""Profile and age queries: ages, address labels, youngest friends and states.

Ages are completed years on a given date (by default the date the exports
end). A user's youngest-friend age looks at every id in the user's own
friend set, whether or not the friend lists the user back; a self-listing
counts. The user's own address comes from the user's latest profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.functions.dates import DEFAULT_AS_OF, as_of_column, completed_years
from friendgraph.functions.ids import text_first, text_second
from friendgraph.functions.labels import address_label, normalized_state
from friendgraph.operators.topk import top_k, top_k_per_group
from friendgraph.plans.mutual import DETAIL_TYPE, mutual_member_rows
from friendgraph.sources.friend_lists import FRIEND_EDGES_SQL, FriendGraph
from friendgraph.sources.profiles import (EXTRA_FIELDS, LATEST_PROFILES_SQL, TEXT_FIELDS,
                                          invalid_birth_dates as birth_date_quarantine,
                                          latest_fields, latest_profiles, stored_latest_profiles)
from friendgraph.sources.tables import read_friend_lists, read_profiles

AsOf = dt.date | str | None


# ---------------------------------------------------------------- operators

def ages_of(profiles: DataFrame, as_of: AsOf = None) -> DataFrame:
    """user_id, birth_date, age for latest profiles with a valid birth date."""
    return (profiles.where(F.col("birth_date").isNotNull())
            .select("user_id", "birth_date",
                    completed_years(F.col("birth_date"), as_of_column(as_of)).alias("age")))


def labels_of(profiles: DataFrame) -> DataFrame:
    """user_id, address for latest profiles."""
    return profiles.select("user_id", address_label(*[F.col(c) for c in TEXT_FIELDS]).alias("address"))


def friend_ages_of(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """Every edge with the friend's age (NULL when unknown).

    A popular id is one join key on the edge side; adaptive execution
    splits that partition (or broadcasts the ages when they are small).
    """
    return edges.join(ages.select(F.col("user_id").alias("friend_id"), F.col("age").alias("friend_age")),
                      "friend_id", "left").select("user_id", "friend_id", "friend_age")


def min_friend_ages(friend_ages: DataFrame) -> DataFrame:
    """user_id, min_friend_age over aged friends; users without one drop out."""
    return (friend_ages.where(F.col("friend_age").isNotNull())
            .groupBy("user_id").agg(F.min("friend_age").alias("min_friend_age")))


def youngest_friend_age_of(graph: FriendGraph, profiles: DataFrame, as_of: AsOf = None) -> DataFrame:
    """user_id, address (NULL without profile), min_friend_age for all users with an aged friend."""
    mins = min_friend_ages(friend_ages_of(graph.edges, ages_of(profiles, as_of)))
    return (mins.join(labels_of(profiles), "user_id", "left")
            .select("user_id", "address", F.col("min_friend_age").cast("int")))


def top_youngest_friend(graph: FriendGraph, profiles: DataFrame, k: int = 10,
                        as_of: AsOf = None) -> DataFrame:
    """The k users whose youngest friend is oldest, with their address and rank.

    The cut happens before the address lookup, so only k users meet the
    profile table.
    """
    mins = min_friend_ages(friend_ages_of(graph.edges, ages_of(profiles, as_of)))
    best = top_k(mins, ["min_friend_age"], ["user_id"], k)
    return (best.join(labels_of(profiles), "user_id", "left")
            .select("user_id", "address", F.col("min_friend_age").cast("int"), "rank"))


def friend_details_of(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """user_id, details: each listed friend with first name and state, ascending by id."""
    # users who list nobody look themselves up, so that they keep a row; what they find is not collected
    listed = F.col("user_id").isNotNull() & (F.size("friends") > 0)
    looked = (graph.members.select("user_id", listed.alias("listed"), F.explode(F.when(listed, F.col("friends")).otherwise(F.array("user_id"))).alias("friend_id"))
              .join(profiles.select(F.col("user_id").alias("friend_id"), "first_name", "state"), "friend_id", "left"))
    details = F.array_sort(F.collect_list(F.when(F.col("listed"), F.struct("friend_id", "first_name", "state"))))
    return looked.groupBy("user_id").agg(details.cast(DETAIL_TYPE).alias("details"))


def states_of(profiles: DataFrame) -> DataFrame:
    """user_id, state (trimmed, upper-cased) for profiles that name a state."""
    return (profiles.select("user_id", normalized_state(F.col("state")).alias("state"))
            .where(F.col("state").isNotNull()))


# ---------------------------------------------------------------- queries

def _graph_and_profiles(spark: SparkSession, data_dir: str) -> tuple[FriendGraph, DataFrame]:
    return (FriendGraph(read_friend_lists(spark, data_dir)),
            stored_latest_profiles(read_profiles(spark, data_dir)))


def _lists(spark: SparkSession, data_dir: str) -> FriendGraph:
    """The friend lists for a job that reads them once, so that saving them would only cost."""
    return FriendGraph(read_friend_lists(spark, data_dir), materialize=False)


def _ages(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return ages_of(latest_fields(read_profiles(spark, data_dir), "birth_date"), as_of)


def user_ages(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Completed years of age of every profiled user with a valid birth date."""
    return ages_of(latest_profiles(read_profiles(spark, data_dir)), as_of)


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profiled user's one-line address label."""
    return labels_of(latest_profiles(read_profiles(spark, data_dir)))


def friend_ages(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every directed edge with the listed friend's age."""
    graph, profiles = _graph_and_profiles(spark, data_dir)
    return friend_ages_of(graph.edges, ages_of(profiles, as_of))


def youngest_friend_age(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Age of every user's youngest listed friend, with the user's own address."""
    return youngest_friend_age_of(_lists(spark, data_dir), latest_profiles(read_profiles(spark, data_dir)), as_of)


def top_users_by_youngest_friend(spark: SparkSession, data_dir: str, k: int = 10,
                                 as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The k users whose youngest listed friend is oldest, with their own address."""
    graph, profiles = _graph_and_profiles(spark, data_dir)
    return top_youngest_friend(graph, profiles, k, as_of)


def friend_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's friends replaced by id, first name and state."""
    return friend_details_of(_lists(spark, data_dir), latest_fields(read_profiles(spark, data_dir), "first_name", "state"))


def friend_age_stats(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Youngest, oldest and mean age of each user's aged friends."""
    aged = friend_ages_of(_lists(spark, data_dir).edges, _ages(spark, data_dir, as_of)).where(F.col("friend_age").isNotNull())
    return aged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_aged"),
        F.min("friend_age").cast("int").alias("min_age"),
        F.max("friend_age").cast("int").alias("max_age"),
        F.avg("friend_age").alias("avg_age"))


def youngest_friend_identity(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Who each user's youngest listed friends are, ties kept.

    The minimum is aggregated first; the edges are then joined back on the
    (user, age) pair, so only the tied friends are ever collected.
    """
    graph = FriendGraph(read_friend_lists(spark, data_dir))
    aged = friend_ages_of(graph.edges, _ages(spark, data_dir, as_of)).where(F.col("friend_age").isNotNull())
    mins = min_friend_ages(aged)
    tied = aged.join(mins.withColumnRenamed("min_friend_age", "friend_age"), ["user_id", "friend_age"])
    return (tied.groupBy("user_id", "friend_age")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("youngest_ids"))
            .select("user_id", F.col("friend_age").cast("int").alias("min_friend_age"), "youngest_ids"))


def youngest_friend_rank_per_state(spark: SparkSession, data_dir: str, k: int = 3,
                                   as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per state, the k users whose youngest listed friend is oldest."""
    graph, profiles = _graph_and_profiles(spark, data_dir)
    mins = youngest_friend_age_of(graph, profiles, as_of).select("user_id", "min_friend_age")
    with_state = mins.join(states_of(profiles), "user_id")
    ranked = top_k_per_group(with_state, ["state"], ["min_friend_age"], ["user_id"], k,
                             split_on="user_id")
    return ranked.select("state", "user_id", "min_friend_age", F.col("rank").cast("int"))


def friend_age_gap(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Absolute age difference within every friend pair where both ages are known.

    Each listing brings its user's age along, with the sign of its end of the pair. So the two listings of a pair add up to
    the difference, and no pair has to look ages up.
    """
    listings = (_lists(spark, data_dir).members.join(_ages(spark, data_dir, as_of).select("user_id", "age"), "user_id")
                .select("user_id", "age", F.explode("friends").alias("friend_id")).where("user_id != friend_id"))
    signed = F.when(F.col("user_id") < F.col("friend_id"), F.col("age")).otherwise(-F.col("age"))
    pairs = (listings.groupBy(F.least("user_id", "friend_id").alias("lo"), F.greatest("user_id", "friend_id").alias("hi"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(signed).alias("gap")).where("n = 2"))
    return pairs.select(text_first(F.col("lo"), F.col("hi")).alias("user_a"),
                        text_second(F.col("lo"), F.col("hi")).alias("user_b"),
                        F.abs("gap").cast("int").alias("age_gap"))


def same_state_friend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each user's listed friends (with a state) who live in the user's state."""
    states = states_of(latest_fields(read_profiles(spark, data_dir), "state"))
    # the own state is looked up once per set, not once per listing
    e = (_lists(spark, data_dir).members.join(states.withColumnRenamed("state", "own_state"), "user_id")
         .select("user_id", "own_state", F.explode("friends").alias("friend_id")).where("user_id != friend_id")
         .join(states.select(F.col("user_id").alias("friend_id"), F.col("state").alias("friend_state")),
               "friend_id"))
    return (e.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_with_state"),
                 F.sum(F.when(F.col("own_state") == F.col("friend_state"), 1).otherwise(0))
                 .cast("bigint").alias("n_same"))
            .select("user_id", "n_with_state", "n_same",
                    (F.col("n_same") / F.col("n_with_state")).alias("share")))


def mutual_friend_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every friend pair, how many of their mutual friends live in each state."""
    members = mutual_member_rows(FriendGraph(read_friend_lists(spark, data_dir)))
    states = states_of(latest_fields(read_profiles(spark, data_dir), "state"))
    looked = members.join(states.select(F.col("user_id").alias("member"), "state"),
                          "member", "left")
    counts = looked.groupBy("lo", "hi", "state").agg(F.count(F.lit(1)).alias("n_mutual"))
    return counts.select(text_first(F.col("lo"), F.col("hi")).alias("user_a"),
                         text_second(F.col("lo"), F.col("hi")).alias("user_b"),
                         "state", "n_mutual")


def invalid_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines whose birth-date text is present but not an M/d/yyyy date."""
    return birth_date_quarantine(read_profiles(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one differing profile version, and which fields differ.

    Field values are unpivoted to (user, field, value) rows and counted per
    field, so no user's versions are ever gathered into one row.
    """
    raw = read_profiles(spark, data_dir)
    fields = [*TEXT_FIELDS, *EXTRA_FIELDS, "birth_date"]
    versions = raw.select("user_id", *fields).distinct()
    n_versions = versions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_versions"))
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])
    values = (versions.select("user_id", F.explode(pairs).alias("fv"))
              .select("user_id", "fv.field", "fv.value").distinct())
    changed = (values.groupBy("user_id", "field").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1)
               .groupBy("user_id").agg(F.array_sort(F.collect_list("field")).alias("changed_fields")))
    return (n_versions.where(F.col("n_versions") > 1).join(changed, "user_id", "left")
            .select("user_id", "n_versions",
                    F.coalesce(F.col("changed_fields"), F.array().cast("array<string>"))
                    .alias("changed_fields")))


# ------------------------------------------------------- reference SQL
# DuckDB statements of the same results at the default parameters.

_PROFILE_CTES = FRIEND_EDGES_SQL + "," + LATEST_PROFILES_SQL.replace("WITH ", "", 1) + """
, ages AS (
  SELECT user_id, birth_date,
         CAST(CASE WHEN birth_date <= DATE '2023-02-28'
              THEN 2023 - year(birth_date)
                   - CASE WHEN birth_date + to_years(CAST(2023 - year(birth_date) AS INTEGER))
                               > DATE '2023-02-28' THEN 1 ELSE 0 END
              ELSE -(year(birth_date) - 2023
                     - CASE WHEN DATE '2023-02-28' + to_years(CAST(year(birth_date) - 2023 AS INTEGER))
                                 > birth_date THEN 1 ELSE 0 END)
              END AS INTEGER) AS age
  FROM latest WHERE birth_date IS NOT NULL
),
labels AS (
  SELECT user_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ', '
         || coalesce(street, '') || ', ' || coalesce(city, '') || ', ' || coalesce(state, '') AS address
  FROM latest
),
fages AS (
  SELECT e.user_id, e.friend_id, a.age AS friend_age
  FROM edges e LEFT JOIN ages a ON a.user_id = e.friend_id
),
mins AS (
  SELECT user_id, min(friend_age) AS min_friend_age FROM fages
  WHERE friend_age IS NOT NULL GROUP BY user_id
),
nstates AS (
  SELECT user_id, nullif(upper(trim(state, ' ' || chr(9) || chr(13) || chr(10))), '') AS state
  FROM latest
)
"""

USER_AGES_SQL = _PROFILE_CTES + "SELECT user_id, birth_date, age FROM ages"

ADDRESS_LABELS_SQL = _PROFILE_CTES + "SELECT user_id, address FROM labels"

FRIEND_AGES_SQL = _PROFILE_CTES + "SELECT user_id, friend_id, friend_age FROM fages"

YOUNGEST_FRIEND_AGE_SQL = _PROFILE_CTES + """
SELECT m.user_id, l.address, CAST(m.min_friend_age AS INTEGER) AS min_friend_age
FROM mins m LEFT JOIN labels l ON l.user_id = m.user_id
"""

TOP_USERS_BY_YOUNGEST_FRIEND_SQL = f"""
SELECT user_id, address, min_friend_age,
       CAST(row_number() OVER (ORDER BY min_friend_age DESC, user_id) AS INTEGER) AS rank
FROM ({YOUNGEST_FRIEND_AGE_SQL})
ORDER BY min_friend_age DESC, user_id LIMIT 10
"""

FRIEND_DETAILS_SQL = _PROFILE_CTES + """
SELECT o.user_id,
       coalesce((SELECT list({'friend_id': e.friend_id, 'first_name': p.first_name, 'state': p.state}
                             ORDER BY e.friend_id)
                 FROM edges e LEFT JOIN latest p ON p.user_id = e.friend_id
                 WHERE e.user_id = o.user_id), []) AS details
FROM owners o
"""

FRIEND_AGE_STATS_SQL = _PROFILE_CTES + """
SELECT user_id, count(*) AS n_aged, min(friend_age) AS min_age, max(friend_age) AS max_age,
       avg(friend_age) AS avg_age
FROM fages WHERE friend_age IS NOT NULL GROUP BY user_id
"""

YOUNGEST_FRIEND_IDENTITY_SQL = _PROFILE_CTES + """
SELECT m.user_id, CAST(m.min_friend_age AS INTEGER) AS min_friend_age,
       list_sort(list(f.friend_id)) AS youngest_ids
FROM mins m JOIN fages f ON f.user_id = m.user_id AND f.friend_age = m.min_friend_age
GROUP BY m.user_id, m.min_friend_age
"""

YOUNGEST_FRIEND_RANK_PER_STATE_SQL = _PROFILE_CTES + """
SELECT state, user_id, min_friend_age, CAST(rank AS INTEGER) AS rank FROM (
  SELECT s.state, m.user_id, CAST(m.min_friend_age AS INTEGER) AS min_friend_age,
         row_number() OVER (PARTITION BY s.state ORDER BY m.min_friend_age DESC, m.user_id) AS rank
  FROM mins m JOIN nstates s ON s.user_id = m.user_id WHERE s.state IS NOT NULL
) WHERE rank <= 3
"""

FRIEND_AGE_GAP_SQL = _PROFILE_CTES + """
SELECT CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN lo ELSE hi END AS user_a,
       CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN hi ELSE lo END AS user_b,
       CAST(abs(a.age - b.age) AS INTEGER) AS age_gap
FROM pairs JOIN ages a ON a.user_id = lo JOIN ages b ON b.user_id = hi
"""

SAME_STATE_FRIEND_SHARE_SQL = _PROFILE_CTES + """
SELECT e.user_id, count(*) AS n_with_state,
       CAST(sum(CASE WHEN u.state = f.state THEN 1 ELSE 0 END) AS BIGINT) AS n_same,
       sum(CASE WHEN u.state = f.state THEN 1 ELSE 0 END) / count(*) AS share
FROM edges e
JOIN nstates u ON u.user_id = e.user_id AND u.state IS NOT NULL
JOIN nstates f ON f.user_id = e.friend_id AND f.state IS NOT NULL
WHERE e.user_id <> e.friend_id
GROUP BY e.user_id
"""

MUTUAL_FRIEND_STATE_COUNTS_SQL = _PROFILE_CTES + """
SELECT CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN lo ELSE hi END AS user_a,
       CASE WHEN CAST(lo AS VARCHAR) <= CAST(hi AS VARCHAR) THEN hi ELSE lo END AS user_b,
       s.state, count(*) AS n_mutual
FROM mutual m LEFT JOIN nstates s ON s.user_id = m.m
GROUP BY lo, hi, s.state
"""

PROFILE_CONFLICTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, first_name, last_name, street, city, state, extra_6, extra_7, extra_8, birth_date
  FROM profiles
),
u AS (
  SELECT user_id, count(*) AS n_versions FROM v GROUP BY user_id HAVING count(*) > 1
),
f AS (
  SELECT user_id, field FROM (
    SELECT user_id, 'first_name' AS field, count(DISTINCT row(first_name)) AS n FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'last_name', count(DISTINCT row(last_name)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'street', count(DISTINCT row(street)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'city', count(DISTINCT row(city)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'state', count(DISTINCT row(state)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'extra_6', count(DISTINCT row(extra_6)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'extra_7', count(DISTINCT row(extra_7)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'extra_8', count(DISTINCT row(extra_8)) FROM v GROUP BY user_id UNION ALL
    SELECT user_id, 'birth_date', count(DISTINCT row(birth_date)) FROM v GROUP BY user_id
  ) WHERE n > 1
)
SELECT u.user_id, u.n_versions,
       coalesce((SELECT list_sort(list(f.field)) FROM f WHERE f.user_id = u.user_id), []) AS changed_fields
FROM u
"""
