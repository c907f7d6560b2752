"""Text line formats of the job outputs, and reading and writing text folders.

Line formats (one record per line, key and value separated by a tab):

- mutual friends: `a,b<TAB>m1,m2,...`, a and b in the text order of the ids;
- pair details: `a,b<TAB>[First:State, First:State, ...]`;
- friend ages: `user<TAB>age;friend`, one line per listed friend with an age;
- youngest friend: `user<TAB>First Last, street, city, state, age`.

Folders are written by Spark as part files and never overwrite an existing
folder; a sorted write keeps the part files in key order, so reading the
folder's part files in name order gives the lines in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("line", StringType())])


def mutual_line(user_a: Column, user_b: Column, members: Column) -> Column:
    return F.concat(user_a.cast("string"), F.lit(","), user_b.cast("string"), F.lit("\t"),
                    F.array_join(F.transform(members, lambda m: m.cast("string")), ","))


def pair_details_line(user_a: Column, user_b: Column, details_text: Column) -> Column:
    return F.concat(user_a.cast("string"), F.lit(","), user_b.cast("string"), F.lit("\t"), details_text)


def friend_age_line(user_id: Column, age: Column, friend_id: Column) -> Column:
    return F.concat(user_id.cast("string"), F.lit("\t"), age.cast("string"), F.lit(";"),
                    friend_id.cast("string"))


def youngest_friend_line(user_id: Column, address: Column, age: Column) -> Column:
    return F.concat(user_id.cast("string"), F.lit("\t"), F.coalesce(address, F.lit("")),
                    F.lit(", "), age.cast("string"))


def write_lines(df: DataFrame, path: str, order_by: Sequence[Column] | None = None, compression: str = "none") -> None:
    """Write the `line` column as a text folder; fail if the folder exists.

    With `order_by`, the rows are range-partitioned and sorted first, so the
    part files hold the lines in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.select("line").write.mode("errorifexists").text(path, compression=compression)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder as a `line` column."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def parse_mutual_lines(lines: DataFrame) -> DataFrame:
    """`a,b<TAB>m1,m2` lines back into user_a, user_b, mutual_friends (ids cast strictly)."""
    kv = F.split(F.col("line"), "\t", 2)
    pair = F.split(F.get(kv, 0), ",")
    members = F.split(F.get(kv, 1), ",")
    return lines.select(
        F.get(pair, 0).cast("bigint").alias("user_a"),
        F.get(pair, 1).cast("bigint").alias("user_b"),
        F.transform(F.filter(members, lambda m: m != F.lit("")), lambda m: m.cast("bigint"))
        .alias("mutual_friends"))


def parse_friend_age_lines(lines: DataFrame) -> DataFrame:
    """`user<TAB>age;friend` lines back into user_id, friend_id, friend_age."""
    kv = F.split(F.col("line"), "\t", 2)
    value = F.split(F.get(kv, 1), ";")
    return lines.select(F.get(kv, 0).cast("bigint").alias("user_id"),
                        F.get(value, 1).cast("bigint").alias("friend_id"),
                        F.get(value, 0).cast("int").alias("friend_age"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark output folder (with its _SUCCESS marker) exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
