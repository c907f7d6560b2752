"""Readers for the raw exported tables, stored as Parquet.

Each reader only names the table; column pruning and filter pushdown reach
the Parquet scan because every later step is a declarative projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from friendgraph.sources.schemas import FRIEND_LISTS_SCHEMA, PAIR_REQUESTS_SCHEMA, PROFILES_SCHEMA

FRIEND_LISTS = "friend_lists"
PROFILES = "profiles"
PAIR_REQUESTS = "pair_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw friend-list lines: user_id, friends text, source_file, line_no, exported_at, landed_at."""
    return read_table(spark, data_dir, FRIEND_LISTS, FRIEND_LISTS_SCHEMA)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw positional profile lines plus load metadata."""
    return read_table(spark, data_dir, PROFILES, PROFILES_SCHEMA)


def read_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for the mutual friends of two users: request_id, user1, user2, requested_at."""
    return read_table(spark, data_dir, PAIR_REQUESTS, PAIR_REQUESTS_SCHEMA)
