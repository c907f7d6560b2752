"""The history of every profile: which values held from when to when.

A user's lines are put in the order in which they were written. Lines that repeat the one before them are passed over;
each other line opens a version, which holds until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.functions.labels import normalized_state
from friendgraph.sources.profiles import POSITIONAL_FIELDS
from friendgraph.sources.tables import read_profiles

LINE_ORDER = ["updated_at", "source_file", "line_no"]


def profile_versions_of(profiles: DataFrame) -> DataFrame:
    """Every version of every user's profile: the ten fields, version_no (from 1), valid_from, valid_to.

    Copies of a line count once. Null equals null and text compares exactly. Versions written at the same time are all
    kept, so a span may be empty; valid_to of the latest is null. A return to earlier values is a further version.
    """
    lines = profiles.select(*POSITIONAL_FIELDS, *LINE_ORDER).dropDuplicates(["source_file", "line_no"])
    in_order = Window.partitionBy("user_id").orderBy(*LINE_ORDER)
    fields = F.struct(*POSITIONAL_FIELDS[1:])
    changed = (lines.withColumn("before", F.lag(fields).over(in_order)).withColumn("place", F.row_number().over(in_order))
               .where((F.col("place") == 1) | ~fields.eqNullSafe(F.col("before"))))
    return changed.select("user_id", F.row_number().over(in_order).alias("version_no"), *POSITIONAL_FIELDS[1:],
                          F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"),
                          F.lead("source_file").over(in_order).isNull().alias("is_latest"))


def state_moves(versions: DataFrame) -> DataFrame:
    """Users whose latest version lives in another state than the one before it: user_id, from_state, to_state, moved_at.

    States are trimmed and upper-cased; where one of the two versions has none, there is no move.
    """
    state = normalized_state(F.col("state"))
    before = F.lag(state).over(Window.partitionBy("user_id").orderBy("version_no"))
    return (versions.select("user_id", "is_latest", before.alias("from_state"), state.alias("to_state"), F.col("valid_from").alias("moved_at"))
            .where("is_latest and from_state != to_state").drop("is_latest"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version of each user's profile with the time span in which it held."""
    return profile_versions_of(read_profiles(spark, data_dir)).drop("is_latest")


def profile_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose latest profile version lives in another state than the version before it."""
    return state_moves(profile_versions_of(read_profiles(spark, data_dir)))


# Reference SQL (DuckDB dialect).
PROFILE_HISTORY_SQL = """
WITH lines AS (
  SELECT DISTINCT user_id, first_name, last_name, street, city, state, extra_6, extra_7, extra_8, birth_date,
                  updated_at, source_file, line_no FROM profiles
),
marked AS (
  SELECT *, row(first_name, last_name, street, city, state, extra_6, extra_7, extra_8, birth_date) AS fields,
         row_number() OVER w AS place,
         lag(row(first_name, last_name, street, city, state, extra_6, extra_7, extra_8, birth_date)) OVER w AS before
  FROM lines WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, source_file, line_no)
),
versions AS (
  SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version_no, first_name, last_name, street, city, state, extra_6, extra_7,
         extra_8, birth_date, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
  FROM marked WHERE place = 1 OR fields IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY user_id ORDER BY updated_at, source_file, line_no)
)
SELECT * FROM versions
"""

PROFILE_STATE_MOVES_SQL = PROFILE_HISTORY_SQL.replace("SELECT * FROM versions", """
SELECT n.user_id, upper(trim(o.state)) AS from_state, upper(trim(n.state)) AS to_state, n.valid_from AS moved_at
FROM versions n JOIN versions o ON o.user_id = n.user_id AND o.version_no = n.version_no - 1
WHERE n.version_no = (SELECT max(version_no) FROM versions v WHERE v.user_id = n.user_id)
  AND trim(o.state) <> '' AND trim(n.state) <> '' AND upper(trim(o.state)) <> upper(trim(n.state))
""")
