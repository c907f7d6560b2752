"""Questions about people that need both the friend lists and the profiles: coming birthdays, second accounts of one
person, and how closely the states are tied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.functions.dates import DEFAULT_AS_OF, as_of_column
from friendgraph.functions.labels import normalized_name
from friendgraph.operators.graph import friend_pairs
from friendgraph.operators.two_hop import BLOCK_NODES, in_blocks
from friendgraph.plans.profiles import states_of
from friendgraph.session import save_and_read
from friendgraph.sources.friend_lists import FRIEND_EDGES_SQL, FriendGraph
from friendgraph.sources.profiles import LATEST_PROFILES_SQL, latest_fields, latest_profiles, stored_latest_profiles
from friendgraph.sources.tables import read_friend_lists, read_profiles


# ---------------------------------------------------------------- birthdays

def birthdays_within(profiles: DataFrame, first: Column, days: int) -> DataFrame:
    """friend_id, first_name, birthday, turns: every birthday on `first` or the days after it, `days` days in all.

    The day of birth itself is no birthday. 29 February falls on the 28th in common years. Profiles without a birth
    date give no row; a span of more than a year can give several.
    """
    last = F.date_add(first, days - 1)
    earliest = F.greatest(F.year(first) - F.year("birth_date"), F.lit(1))
    latest = F.year(last) - F.year("birth_date")
    years = F.when(earliest <= latest, F.sequence(earliest, latest))
    return (profiles.select("user_id", "first_name", "birth_date", F.explode(years).alias("turns"))
            .select(F.col("user_id").alias("friend_id"), "first_name",
                    F.add_months("birth_date", F.col("turns") * 12).alias("birthday"), F.col("turns").cast("int"))
            .where(F.col("birthday").between(first, last)))


def reminders(edges: DataFrame, birthdays: DataFrame) -> DataFrame:
    """user_id, friend_id, first_name, birthday, turns for each listed friend, other than the user, with a birthday."""
    return (edges.where("user_id != friend_id").join(birthdays, "friend_id")
            .select("user_id", "friend_id", "first_name", "birthday", "turns"))


def birthday_reminders(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Whom every user should congratulate in the `days` days from `as_of` on."""
    graph = FriendGraph(read_friend_lists(spark, data_dir), materialize=False)
    return reminders(graph.edges, birthdays_within(latest_profiles(read_profiles(spark, data_dir)), as_of_column(as_of), days))


# ---------------------------------------------------------------- second accounts

def namesakes(profiles: DataFrame) -> DataFrame:
    """user_id, birth_date, name_id for users who share first and last name with somebody; name_id is the smallest such user.

    Case and surrounding white space do not count; a missing or blank name equals nothing.
    """
    named = (profiles.select("user_id", "birth_date", normalized_name(F.col("first_name")).alias("first"),
                             normalized_name(F.col("last_name")).alias("last"))
             .where("first is not null and last is not null"))
    shared = named.groupBy("first", "last").agg(F.min("user_id").alias("name_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(shared, ["first", "last"]).select("user_id", "birth_date", "name_id")


def second_accounts(edges: DataFrame, profiles: DataFrame, block: int = BLOCK_NODES) -> DataFrame:
    """user_a < user_b of one name who list at least one common third id: n_shared_friends, same_birth_date (null if unknown).

    Users meet only under a name and a friend they have in common, so each meeting is evidence for a row of the result, and
    neither a frequent name nor a popular account is paired up alone. A name and friend with many users is dealt over
    pairs of blocks of about `block` users.
    """
    return accounts_with_shared_friends(edges.join(namesakes(profiles), "user_id"), block)


def accounts_with_shared_friends(named: DataFrame, block: int = BLOCK_NODES) -> DataFrame:
    """The rows of `second_accounts` from the listings of namesakes: user_id, birth_date, name_id, friend_id."""
    person = F.struct("user_id", "birth_date")
    listings = save_and_read(named.select(F.struct("name_id", "friend_id").alias("w"), person.alias("person")), "namesake-listings")
    meeting = listings.groupBy("w").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("w", F.ceil(F.col("n") / block).alias("n_blocks"))
    met = listings.join(meeting, "w")
    a, b = (met.withColumnRenamed("person", side) for side in "ab")
    both = (in_blocks(a, "a", "block_a", "block_b").join(in_blocks(b, "b", "block_b", "block_a"), ["w", "block_a", "block_b"])
            .where("a.user_id < b.user_id and w.friend_id != a.user_id and w.friend_id != b.user_id"))
    return (both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared_friends"))
            .select(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b"), "n_shared_friends",
                    (F.col("a.birth_date") == F.col("b.birth_date")).alias("same_birth_date")))


def second_account_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that may belong to one person: the same name and friends in common."""
    graph = FriendGraph(read_friend_lists(spark, data_dir), materialize=False)
    named = namesakes(latest_fields(read_profiles(spark, data_dir), "first_name", "last_name", "birth_date"))
    # names are looked up once for each friend set, not for each listing
    return accounts_with_shared_friends(graph.members.join(named, "user_id").withColumn("friend_id", F.explode("friends")))


# ---------------------------------------------------------------- states

def connectedness(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """state_a <= state_b, n_friend_pairs, n_possible_pairs, connectedness for states joined by a friend pair.

    `states` names the state of each user that counts. The friends of a user are counted by state before the user's own
    state is looked up, so a popular user takes part in that join with a row for each state.
    """
    by_state = (pairs.join(states.select(F.col("user_id").alias("lo"), F.col("state").alias("s")), "lo")
                .groupBy("hi", "s").agg(F.count(F.lit(1)).alias("n")))
    tied = (by_state.join(states.select(F.col("user_id").alias("hi"), F.col("state").alias("t")), "hi")
            .groupBy(F.least("s", "t").alias("state_a"), F.greatest("s", "t").alias("state_b")).agg(F.sum("n").alias("n_friend_pairs")))
    users = states.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    possible = F.when(F.col("state_a") == F.col("state_b"), F.expr("n_a * (n_a - 1) div 2")).otherwise(F.col("n_a") * F.col("n_b"))
    return (tied.join(users.select(F.col("state").alias("state_a"), F.col("n").alias("n_a")), "state_a")
            .join(users.select(F.col("state").alias("state_b"), F.col("n").alias("n_b")), "state_b")
            .select("state_a", "state_b", "n_friend_pairs", possible.alias("n_possible_pairs"))
            .withColumn("connectedness", F.col("n_friend_pairs") / F.col("n_possible_pairs")))


def state_connectedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a user of one state and a user of another are friends."""
    graph = FriendGraph(read_friend_lists(spark, data_dir), materialize=False)
    return connectedness(friend_pairs(graph.edges), states_of(stored_latest_profiles(read_profiles(spark, data_dir))))


# ------------------------------------------------------- reference SQL
# DuckDB statements of the same results at the default parameters.

_PEOPLE_SQL = FRIEND_EDGES_SQL + "," + LATEST_PROFILES_SQL.replace("WITH ", "", 1)

BIRTHDAY_REMINDERS_SQL = _PEOPLE_SQL + """
, days AS (SELECT CAST(DATE '2023-02-28' + CAST(i AS INTEGER) AS DATE) AS day FROM range(7) r(i)),
birthdays AS (
  SELECT user_id, first_name, day, CAST(year(day) - year(birth_date) AS INTEGER) AS turns
  FROM latest JOIN days ON CAST(birth_date + to_years(CAST(year(day) - year(birth_date) AS INTEGER)) AS DATE) = day
)
SELECT e.user_id, e.friend_id, b.first_name, b.day AS birthday, b.turns
FROM edges e JOIN birthdays b ON b.user_id = e.friend_id WHERE e.user_id <> e.friend_id AND b.turns >= 1
"""

SECOND_ACCOUNT_CANDIDATES_SQL = _PEOPLE_SQL + """
, named AS (
  SELECT user_id, birth_date, lower(trim(first_name, chr(9) || chr(10) || chr(13) || ' ')) AS f,
         lower(trim(last_name, chr(9) || chr(10) || chr(13) || ' ')) AS l FROM latest
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared_friends, any_value(a.birth_date = b.birth_date) AS same_birth_date
FROM named a JOIN named b ON a.f = b.f AND a.l = b.l AND a.user_id < b.user_id AND a.f <> '' AND a.l <> ''
JOIN edges x ON x.user_id = a.user_id JOIN edges y ON y.user_id = b.user_id AND y.friend_id = x.friend_id
WHERE x.friend_id NOT IN (a.user_id, b.user_id) GROUP BY 1, 2
"""

STATE_CONNECTEDNESS_SQL = _PEOPLE_SQL + """
, homes AS (
  SELECT user_id, upper(trim(state, chr(9) || chr(10) || chr(13) || ' ')) AS state FROM latest
  WHERE trim(state, chr(9) || chr(10) || chr(13) || ' ') <> ''
),
sizes AS (SELECT state, count(*) AS n FROM homes GROUP BY state),
tied AS (
  SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b, count(*) AS n_friend_pairs
  FROM pairs JOIN homes a ON a.user_id = lo JOIN homes b ON b.user_id = hi GROUP BY 1, 2
)
SELECT state_a, state_b, n_friend_pairs, CASE WHEN state_a = state_b THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END AS n_possible_pairs,
       n_friend_pairs / n_possible_pairs AS connectedness
FROM tied JOIN sizes a ON a.state = state_a JOIN sizes b ON b.state = state_b
"""
