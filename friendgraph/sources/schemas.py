"""Explicit schemas of the raw exported tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

FRIEND_LISTS_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("friends", StringType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("exported_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
])

PROFILES_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("street", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("extra_6", StringType()),
    StructField("extra_7", StringType()),
    StructField("extra_8", StringType()),
    StructField("birth_date", StringType()),
    StructField("updated_at", TimestampNTZType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
])

PAIR_REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("user1", LongType()),
    StructField("user2", LongType()),
    StructField("requested_at", TimestampNTZType()),
])
