"""Batch jobs that read the raw tables and write text or Parquet folders.

These are the four classic questions as file-to-file jobs, plus the two
ingest jobs that turn raw lines into clean tables:

- mutual friends of every friend pair, as ordered `a,b<TAB>m1,m2` lines;
- the top pairs by mutual-friend count, ranked from the saved all-pairs lines;
- one pair's mutual friends with first names and states;
- the users whose youngest friend is oldest, in three saved stages that a
  restarted run skips when their output is already complete.

Every job refuses to overwrite an existing output folder. Saved stages are
the lineage cut: a lost executor in a later stage re-reads the saved folder
instead of recomputing from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.functions.dates import DEFAULT_AS_OF
from friendgraph.operators.topk import top_k
from friendgraph.plans.mutual import (first_ranked_pair, mutual_friends_of, normalized_requests, pair_details,
                                      single_pair, top_pairs)
from friendgraph.plans.profiles import AsOf, ages_of, friend_ages_of, labels_of
from friendgraph.session import fresh_path
from friendgraph.sources.friend_lists import FriendGraph
from friendgraph.sources.profiles import invalid_birth_dates, latest_fields, latest_profiles
from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA, PROFILES_SCHEMA
from friendgraph.sources.tables import FRIEND_LISTS, PROFILES, table_path
from friendgraph.sources.text import (folder_exists, friend_age_line, mutual_line, pair_details_line,
                                      parse_friend_age_lines, parse_mutual_lines, path_exists, read_lines,
                                      write_lines, youngest_friend_line)


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    for p in paths:
        if p and path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def _friend_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRIEND_LISTS_SCHEMA).parquet(path)


def _profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILES_SCHEMA).parquet(path)


# ---------------------------------------------------------------- ingest

def write_friend_sets(spark: SparkSession, friend_lists_path: str, out_dir: str) -> tuple[str, str]:
    """Write the clean friend-set table and the quarantine of invalid lines as Parquet.

    Returns (friend_sets_path, quarantine_path). Invalid lines never stop
    the job; they are written to the quarantine with their first bad token.
    """
    sets_path, quarantine_path = f"{out_dir}/friend_sets", f"{out_dir}/quarantine"
    refuse_existing(spark, sets_path, quarantine_path)
    graph = FriendGraph(_friend_lists(spark, friend_lists_path))
    graph.quarantine.withColumnRenamed("bad_token", "reason").write.mode("errorifexists").parquet(quarantine_path)
    graph.sets.write.mode("errorifexists").parquet(sets_path)
    return sets_path, quarantine_path


def write_profiles(spark: SparkSession, profiles_path: str, out_dir: str) -> tuple[str, str]:
    """Write the clean one-per-user profile table and the report of unparseable birth dates."""
    clean_path, report_path = f"{out_dir}/profiles", f"{out_dir}/invalid_birth_dates"
    refuse_existing(spark, clean_path, report_path)
    raw = _profiles(spark, profiles_path)
    invalid_birth_dates(raw).write.mode("errorifexists").parquet(report_path)
    latest_profiles(raw).write.mode("errorifexists").parquet(clean_path)
    return clean_path, report_path


# ---------------------------------------------------------------- question 1

def save_mutual_lines(graph: FriendGraph, out_dir: str, compression: str = "none") -> None:
    """Write the lines of all friend pairs in order. Rows are ordered before they become text: ids are shorter than their digits."""
    ordered = mutual_friends_of(graph).orderBy("user_a", "user_b")
    write_lines(ordered.select(mutual_line(F.col("user_a"), F.col("user_b"), F.col("mutual_friends")).alias("line")), out_dir,
                compression=compression)


def write_mutual_friends(spark: SparkSession, friend_lists_path: str, out_dir: str,
                         quarantine_dir: str | None = None, compression: str = "none") -> str:
    """Write every friend pair's mutual friends as `a,b<TAB>m1,m2` lines, ordered by a then b as numbers."""
    refuse_existing(spark, out_dir, quarantine_dir)
    graph = FriendGraph(_friend_lists(spark, friend_lists_path))
    if quarantine_dir:
        graph.quarantine.write.mode("errorifexists").parquet(quarantine_dir)
    save_mutual_lines(graph, out_dir, compression)
    return out_dir


# ---------------------------------------------------------------- question 2

def rank_saved_mutual_friends(spark: SparkSession, saved_dir: str, k: int = 10) -> DataFrame:
    """The k pairs with most mutual friends, read from saved all-pairs lines only."""
    ranked = top_pairs(parse_mutual_lines(read_lines(spark, saved_dir)), k)
    return ranked.select("user_a", "user_b", "mutual_count", "mutual_friends")


def save_top_lines(spark: SparkSession, saved_dir: str, out_dir: str, k: int) -> None:
    """Write the k best of the saved all-pairs lines in rank order."""
    ranked = top_pairs(parse_mutual_lines(read_lines(spark, saved_dir)), k)
    lines = ranked.select("rank", mutual_line(F.col("user_a"), F.col("user_b"), F.col("mutual_friends")).alias("line"))
    write_lines(lines.coalesce(1), out_dir, [F.col("rank")])


def write_top_mutual_pairs(spark: SparkSession, friend_lists_path: str, all_pairs_dir: str,
                           out_dir: str, k: int = 10) -> str:
    """Save the all-pairs lines as compressed text, then rank from that folder and write the k best lines in rank order."""
    refuse_existing(spark, all_pairs_dir, out_dir)
    write_mutual_friends(spark, friend_lists_path, all_pairs_dir, compression="gzip")
    save_top_lines(spark, all_pairs_dir, out_dir, k)
    return out_dir


# ---------------------------------------------------------------- question 3

def write_pair_details(spark: SparkSession, friend_lists_path: str, profiles_path: str, out_dir: str,
                       user1: int | None, user2: int | None) -> str:
    """Write one `a,b<TAB>[First:State, ...]` line for the pair, or an empty folder."""
    refuse_existing(spark, out_dir)
    # Only the two users' own lines matter; the id filter reaches the scan.
    lines = _friend_lists(spark, friend_lists_path).where(F.col("user_id").isin([user1, user2]))
    graph = FriendGraph(lines, materialize=False)
    profiles = latest_profiles(_profiles(spark, profiles_path))
    found = pair_details(graph, profiles, normalized_requests(single_pair(spark, user1, user2)))
    lines = found.select(pair_details_line(F.col("user_a"), F.col("user_b"), F.col("details_text")).alias("line"))
    write_lines(lines.coalesce(1), out_dir)
    return out_dir


# ---------------------------------------------------------------- question 4

def save_friend_age_lines(spark: SparkSession, friend_lists_path: str, profiles_path: str, out_dir: str,
                          as_of: AsOf = DEFAULT_AS_OF) -> str:
    """Stage 1: `user<TAB>age;friend` for every listed friend that has an age, as compressed text."""
    refuse_existing(spark, out_dir)
    graph = FriendGraph(_friend_lists(spark, friend_lists_path), materialize=False)
    ages = ages_of(latest_fields(_profiles(spark, profiles_path), "birth_date"), as_of)
    aged = friend_ages_of(graph.edges, ages).where(F.col("friend_age").isNotNull())
    write_lines(aged.select(friend_age_line(F.col("user_id"), F.col("friend_age"), F.col("friend_id"))
                            .alias("line")), out_dir, compression="gzip")
    return out_dir


def save_youngest_with_address(spark: SparkSession, friend_ages_dir: str, profiles_path: str,
                               out_dir: str) -> str:
    """Stage 2: per user, the minimum saved friend age with the user's own address (Parquet)."""
    refuse_existing(spark, out_dir)
    mins = (parse_friend_age_lines(read_lines(spark, friend_ages_dir))
            .groupBy("user_id").agg(F.min("friend_age").alias("min_friend_age")))
    labels = labels_of(latest_profiles(_profiles(spark, profiles_path)))
    (mins.join(labels, "user_id", "left")
     .select("user_id", "address", F.col("min_friend_age").cast("int"))
     .write.mode("errorifexists").parquet(out_dir))
    return out_dir


def stages_folder(work_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> str:
    """Where the ranking saves its stages for ages on that date."""
    return f"{work_dir}/{as_of or DEFAULT_AS_OF}"


def write_youngest_friend_ranking(spark: SparkSession, friend_lists_path: str | None, profiles_path: str,
                                  work_dir: str, out_dir: str, k: int = 10,
                                  as_of: AsOf = DEFAULT_AS_OF) -> str:
    """Write the k users whose youngest friend is oldest as `user<TAB>address, age` lines.

    Stages save below `work_dir/<as_of>`, to `friend_ages` (lines) and `youngest`
    (Parquet), so ages on one date never serve another. A stage whose folder is already complete is skipped, so a
    stopped run resumes where it left off and never rereads the friend
    lists once stage 1 is saved.
    """
    refuse_existing(spark, out_dir)
    stages = stages_folder(work_dir, as_of)
    ages_dir, youngest_dir = f"{stages}/friend_ages", f"{stages}/youngest"
    if not folder_exists(spark, ages_dir):
        if friend_lists_path is None:
            raise ValueError("stage 1 output is missing and no friend lists were given")
        save_friend_age_lines(spark, friend_lists_path, profiles_path, ages_dir, as_of)
    if not folder_exists(spark, youngest_dir):
        save_youngest_with_address(spark, ages_dir, profiles_path, youngest_dir)
    best = top_k(spark.read.parquet(youngest_dir), ["min_friend_age"], ["user_id"], k)
    lines = best.select("rank", youngest_friend_line(F.col("user_id"), F.col("address"),
                                                     F.col("min_friend_age")).alias("line"))
    write_lines(lines.coalesce(1), out_dir, [F.col("rank")])
    return out_dir


# ---------------------------------------------------------------- queries

def ingest_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the friend-list ingest into a fresh folder and return the written friend-set table."""
    sets_path, _ = write_friend_sets(spark, table_path(data_dir, FRIEND_LISTS), fresh_path(spark, "friend_sets"))
    return spark.read.parquet(sets_path)


def invalid_friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend-list lines holding a token that is not a valid id."""
    return FriendGraph(_friend_lists(spark, table_path(data_dir, FRIEND_LISTS)), materialize=False).quarantine


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile ingest into a fresh folder and return the written profile table."""
    clean, _ = write_profiles(spark, table_path(data_dir, PROFILES), fresh_path(spark, "profiles"))
    return spark.read.parquet(clean)


def mutual_friends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 as a job: the written lines."""
    root = fresh_path(spark, "mutual_friends_job")
    out = write_mutual_friends(spark, table_path(data_dir, FRIEND_LISTS), f"{root}/out", f"{root}/quarantine")
    return read_lines(spark, out)


def top_mutual_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 as a job: the ten written lines."""
    root = fresh_path(spark, "top_mutual_pairs_job")
    out = write_top_mutual_pairs(spark, table_path(data_dir, FRIEND_LISTS), f"{root}/all_pairs", f"{root}/out")
    return read_lines(spark, out)


def first_pair_mutual_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """`pair_mutual_details_job` for the pair with most mutual friends."""
    graph = FriendGraph(_friend_lists(spark, table_path(data_dir, FRIEND_LISTS)))
    return pair_mutual_details_job(spark, data_dir, *first_ranked_pair(graph))


def pair_mutual_details_job(spark: SparkSession, data_dir: str, user1: int | None, user2: int | None) -> DataFrame:
    """Question 3 as a job: the one written line, or none for null, equal and unknown ids."""
    out = write_pair_details(spark, table_path(data_dir, FRIEND_LISTS), table_path(data_dir, PROFILES),
                             fresh_path(spark, "pair_mutual_details_job"), user1, user2)
    return read_lines(spark, out)


def youngest_friend_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4 as a job: the ten written lines."""
    root = fresh_path(spark, "youngest_friend_ranking_job")
    out = write_youngest_friend_ranking(spark, table_path(data_dir, FRIEND_LISTS), table_path(data_dir, PROFILES),
                                        f"{root}/work", f"{root}/out")
    return read_lines(spark, out)
