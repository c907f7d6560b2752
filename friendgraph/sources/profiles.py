"""Parsing raw profile lines into one typed profile per user.

A profile line has ten positional fields; the export adds when the line was
written and where it came from. A user may have several versions; the one
written last wins, ties broken by the greater file and line. Text is kept
exactly as written. The birth date is typed only when its text is an exact
M/d/yyyy calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.dates import parse_birth_date
from friendgraph.session import fresh_path, has_checkpoint_root

TEXT_FIELDS = ["first_name", "last_name", "street", "city", "state"]
EXTRA_FIELDS = ["extra_6", "extra_7", "extra_8"]
# The ten positional fields of a profile line, in file order.
POSITIONAL_FIELDS = ["user_id", *TEXT_FIELDS, *EXTRA_FIELDS, "birth_date"]

PROFILE_COLUMNS = ["user_id", *TEXT_FIELDS, "birth_date", "birth_text", "updated_at"]


def latest_profiles(profiles: DataFrame, keep_extras: bool = False) -> DataFrame:
    """One row per user_id: the version with the latest (updated_at, source_file, line_no).

    Columns: user_id, first_name, last_name, street, city, state,
    birth_date (date), birth_text (raw), updated_at.
    """
    payload = [*TEXT_FIELDS, *(EXTRA_FIELDS if keep_extras else []), "birth_date"]
    version = F.struct("updated_at", "source_file", "line_no", *payload)
    latest = (profiles.groupBy("user_id")
              .agg(F.max(version).alias("v"))
              .select("user_id", *[F.col(f"v.{c}").alias(c) for c in payload],
                      F.col("v.updated_at").alias("updated_at")))
    extras = EXTRA_FIELDS if keep_extras else []
    return latest.select("user_id", *TEXT_FIELDS, *extras,
                         parse_birth_date(F.col("birth_date")).alias("birth_date"),
                         F.col("birth_date").alias("birth_text"), "updated_at")


def latest_fields(profiles: DataFrame, *fields: str) -> DataFrame:
    """user_id and only these fields of the version that `latest_profiles` chooses, so that no others are shuffled."""
    latest = (profiles.groupBy("user_id").agg(F.max(F.struct("updated_at", "source_file", "line_no", *fields)).alias("v"))
              .select("user_id", *[F.col(f"v.{c}").alias(c) for c in fields]))
    return latest.withColumn("birth_date", parse_birth_date(F.col("birth_date"))) if "birth_date" in fields else latest


def stored_latest_profiles(profiles: DataFrame) -> DataFrame:
    """latest_profiles written once below the checkpoint folder and read back.

    Jobs that look profiles up twice (friends' ages and the user's own
    address) then aggregate the versions once. Without a checkpoint folder
    the plan stays lazy.
    """
    latest = latest_profiles(profiles)
    spark = profiles.sparkSession
    if not has_checkpoint_root(spark):
        return latest
    path = fresh_path(spark, "profiles")
    latest.write.parquet(path)
    return spark.read.parquet(path)


def invalid_birth_dates(profiles: DataFrame) -> DataFrame:
    """Quarantine: profile lines whose birth-date text is present but not an M/d/yyyy date."""
    return (profiles
            .where(F.col("birth_date").isNotNull() & parse_birth_date(F.col("birth_date")).isNull())
            .select("source_file", "line_no", "user_id", F.col("birth_date").alias("birth_text"))
            .dropDuplicates(["source_file", "line_no"]))


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Distinct versions of each user's ten positional fields (metadata ignored)."""
    return profiles.select(*POSITIONAL_FIELDS).distinct()


# Reference SQL (DuckDB dialect) for the latest profile per user; other
# queries' reference SQL starts with this WITH clause.
LATEST_PROFILES_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY updated_at DESC, source_file DESC, line_no DESC) AS rn
  FROM profiles
),
latest AS (
  SELECT user_id, first_name, last_name, street, city, state,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS birth_date,
         birth_date AS birth_text, updated_at
  FROM ranked WHERE rn = 1
)
"""

INGEST_PROFILES_SQL = LATEST_PROFILES_SQL + "SELECT * FROM latest"

INVALID_BIRTH_DATES_SQL = r"""
SELECT DISTINCT source_file, line_no, user_id, birth_date AS birth_text
FROM profiles
WHERE birth_date IS NOT NULL
  AND (NOT regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(birth_date, '%m/%d/%Y') IS NULL)
"""
