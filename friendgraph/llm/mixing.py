"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (shares as they are) and normalised to a weight. The exponent is found
by bisection: the smallest that keeps repetition within a limit, or the largest whose
weights reach a target entropy.

Weights become token budgets, and budgets become whole passes over a source plus a
part of one more. For that part the source is dealt into blocks by a hash of the key,
the blocks are put in a random order, and the first ones that fit the budget are taken.
Only blocks are ordered, never documents, so a source of any size is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.session import fresh_path

BLOCKS = 256
MAX_PASSES = 2.0
STEPS = 8
CANDIDATES = 16
SEED = 7


def _bisect(sources: DataFrame, measure: Column, reached) -> float:
    """The smallest exponent in [0, 1] at which `reached` holds for the measure, or 1.

    `measure` aggregates over the sources and names the exponent `e`. One query tries all
    exponents that cut the interval into 16 parts, so eight queries give nine digits.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tries = [low + (high - low) * i / CANDIDATES for i in range(CANDIDATES + 1)]
        found = sources.agg(*(measure(F.lit(e)).alias(f"at{i}") for i, e in enumerate(tries))).first()
        first = next((i for i, value in enumerate(found) if value is not None and reached(value)), CANDIDATES)
        if first == 0:
            return low
        low, high = tries[first - 1], tries[first]
    return high


def plan_passes(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                max_passes: float = MAX_PASSES, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """How often each block of each source is used: source, block, weight, passes.

    Tokens are words and one end for each text. `budget` is the number of tokens of the mixture; by default
    it is the smallest that uses every document at least once. `entropy` (in nats) takes the place of `max_passes`
    when given; the weights then have at most the entropy asked for.
    """
    folder = fresh_path(docs.sparkSession, "mixture")
    words = F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")) + 1
    (docs.groupBy(F.col(source).alias("source"), block_of(key).alias("block")).agg(F.sum(words).alias("tokens"))
     .write.parquet(f"{folder}/blocks"))
    blocks = docs.sparkSession.read.parquet(f"{folder}/blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    whole, largest = sources.agg(F.sum("total"), F.max("total")).first()
    share = F.col("total") / F.lit(whole or 1)

    def norm(e: Column) -> Column:
        return F.sum(F.pow(share, e))

    if entropy is not None:
        exponent = _bisect(sources, lambda e: F.log(norm(e)) - e * F.sum(F.pow(share, e) * F.log(share)) / norm(e),
                           lambda value: value <= entropy)
    elif budget is None:
        exponent = _bisect(sources, lambda e: F.max(F.pow(F.lit(largest or 1) / F.col("total"), 1 - e)),
                           lambda value: value <= max_passes)
    else:
        exponent = _bisect(sources, lambda e: budget * F.max(F.pow(share, e) / F.col("total")) / norm(e),
                           lambda value: value <= max_passes)
    total_weight = sources.agg(norm(F.lit(exponent))).first()[0] or 1.0
    weight = F.pow(share, F.lit(exponent)) / total_weight
    size = budget or sources.agg(F.max(F.col("total") / weight)).first()[0] or 0

    passes = F.col("weight") * size / F.col("total")
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy(F.xxhash64(F.lit(SEED), "source", "block"), "block")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # whole passes, kept from rounding down by a last digit
    whole_passes = F.floor(passes + 1e-9)
    rest = (passes - whole_passes) * F.col("total")
    (blocks.join(sources.withColumn("weight", weight).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
     .withColumn("before", before)
     .select("source", "block", "weight",
             (whole_passes + (F.col("before") + F.col("tokens") / 2 <= rest).cast("int")).cast("int").alias("passes"))
     .write.parquet(f"{folder}/passes"))
    return docs.sparkSession.read.parquet(f"{folder}/passes")


def block_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(BLOCKS)).cast("int")


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **targets) -> DataFrame:
    """The mixture: columns row (all input columns), weight, pass, place.

    A document used in several passes has a row for each. Sorted by pass and place, each pass runs through the
    blocks of all sources in an order of its own. Null sources form one source; repeated rows count each.
    `targets` are those of `plan_passes`.
    """
    plan = (plan_passes(docs, source, text, key, **targets)
            .select(F.col("source").alias("__source"), F.col("block").alias("__block"), "weight", "passes").where("passes > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("__of"), block_of(key).alias("__in"))
    return (rows.join(plan, F.col("__of").eqNullSafe(F.col("__source")) & (F.col("__in") == F.col("__block")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
            .select("row", "weight", "pass", F.xxhash64("pass", "__source", "__block").alias("place")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed as evenly as two passes over the smallest source allow: doc_id, source, weight, pass, place."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "row.source", "weight", "pass", "place")
