"""Move a sharded corpus to new shard sizes with as few bytes moved as possible.

A byte that stays in its shard costs nothing and a byte that moves costs one, whatever
the shards. The cheapest flow from the old sizes to the new capacities therefore keeps
in each shard what fits there and sends only the surplus, to shards that have room.

Documents move in blocks: those of one old shard, one size class and one bucket of a
hash of the key. Each class of a shard has at least BUCKETS of them, and more where one would outgrow a task. Only
the blocks' sizes reach the driver, a row for every BLOCK_BYTES of the corpus at most. There each shard's blocks are
dealt to its flows, largest first, so the small ones even out the rest. A document's place then follows from its
block, without a join over the corpus, and only shards that lose or gain a block are written anew.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.session import fresh_path

BUCKETS = 64
BLOCK_BYTES = 256 << 20
RECORD_BYTES = 16
BLOCK = ["old_shard", "size_class", "bucket"]
SHARDS = 40


@dataclass
class Plan:
    """Where each block goes, with the place of its first row there, and what moves."""

    blocks: list[tuple[int, int, int, int, int]]
    transfers: dict[tuple[int, int], int]
    affected: set[int]


def cheapest_transfers(sizes: dict[int, int], capacities: list[float]) -> dict[int, dict[int, float]]:
    """Bytes to send from each old shard to each new one (itself included), moving the fewest."""
    total = sum(sizes.values())
    scale = total / (sum(capacities) or 1)
    room = {shard: capacity * scale for shard, capacity in enumerate(capacities)}
    flows: dict[int, dict[int, float]] = {}
    surplus = []
    for shard, size in sorted(sizes.items()):
        stays = min(size, room.get(shard, 0.0))
        flows[shard] = {shard: stays} if stays else {}
        if shard in room:
            room[shard] -= stays
        if size > stays:
            surplus.append([shard, size - stays])
    free = [[shard, space] for shard, space in room.items() if space > 0]
    while surplus and free:
        amount = min(surplus[-1][1], free[-1][1])
        flows[surplus[-1][0]][free[-1][0]] = amount
        for side in (surplus, free):
            side[-1][1] -= amount
            if side[-1][1] <= 1e-6 * max(total, 1) / len(capacities):
                side.pop()
    return flows


def plan_blocks(blocks: list[tuple[int, int, int, int, int]], capacities: list[float]) -> Plan:
    """Deal blocks (old shard, size class, bucket, bytes, rows) to new shards of the given relative capacities."""
    by_shard = defaultdict(list)
    for block in blocks:
        by_shard[block[0]].append(block)
    flows = cheapest_transfers({shard: sum(b[3] for b in own) for shard, own in by_shard.items()}, capacities)
    rows: dict[int, int] = defaultdict(int)
    placed, transfers, affected = [], defaultdict(int), set()
    owed: dict[int, float] = defaultdict(float)
    for shard, own in sorted(by_shard.items(), key=lambda x: len(flows[x[0]])):
        # what earlier shards sent too much or too little of is made up for here
        needs = [(-amount - owed.pop(to, 0.0), to) for to, amount in flows[shard].items()] or [(0.0, 0)]
        heapq.heapify(needs)
        for _, size_class, bucket, size, count in sorted(own, key=lambda b: (-b[3], b[1:3])):
            need, to = needs[0]
            heapq.heapreplace(needs, (need + size, to))
            placed.append((shard, size_class, bucket, to, rows[to]))
            rows[to] += count
            if to != shard:
                transfers[shard, to] += size
                affected |= {shard, to}
        for need, to in needs:
            owed[to] = -need
    return Plan(placed, dict(transfers), affected)


def record_size(text: str) -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def _block_sizes(filed: DataFrame) -> list[tuple[int, int, int, int, int]]:
    sizes = filed.groupBy(*BLOCK).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return [tuple(row) for row in sizes.collect()]


def _in_blocks(docs: DataFrame, old_shard: Column, key: str, text: str) -> tuple[DataFrame, list[tuple[int, int, int, int, int]]]:
    """The rows with their block, and the size of every block."""
    filed = docs.select(F.struct("*").alias("row"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard"),
                        record_size(text).alias("size"), F.floor(F.log2(record_size(text))).cast("int").alias("size_class"),
                        F.xxhash64(key).alias("order")).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)).cast("int"))
    sizes = _block_sizes(filed)
    finer: dict[tuple[int, int], int] = defaultdict(lambda: 1)
    for shard, size_class, _, size, _ in sizes:
        finer[shard, size_class] = max(finer[shard, size_class], -(-size // BLOCK_BYTES))
    if max(finer.values(), default=1) > 1:
        # one row for each size class of each old shard
        times = docs.sparkSession.createDataFrame([(*k, n) for k, n in finer.items()], "old_shard int, size_class int, times int")
        filed = (filed.join(F.broadcast(times), ["old_shard", "size_class"])
                 .withColumn("bucket", F.pmod("order", F.lit(BUCKETS) * F.col("times")).cast("int")).drop("times"))
        sizes = _block_sizes(filed)
    return filed, sizes


def reshard(docs: DataFrame, old_shard: Column, capacities: list[float], folder: str, key: str = "doc_id",
            text: str = "text") -> tuple[Plan, DataFrame]:
    """Plan the transfers and write the affected shards to `folder`, partitioned by shard.

    `old_shard` numbers the shard a row lies in now; a number beyond the capacities is a shard to be emptied, and null
    counts as 0. Returns the plan and all rows: row (all input columns), size, old_shard, slot, shard. Those of affected
    shards are read from `folder`; shards that lose and gain nothing are not written again, and theirs come from `docs`.
    Slots count from 0 without gaps. Null texts take the overhead alone; rows with equal keys share a block and each keep
    a slot. An empty table gives an empty result. A text of any length is one row and moves whole.
    """
    spark = docs.sparkSession
    filed, sizes = _in_blocks(docs, old_shard, key, text)
    plan = plan_blocks(sizes, capacities)
    # one row per block: a bounded number for each BLOCK_BYTES of the corpus
    places = spark.createDataFrame(plan.blocks, "old_shard int, size_class int, bucket int, shard int, first_slot long")
    within = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("order", F.col(f"row.{key}"))) - 1

    def placed(wanted: Column) -> DataFrame:
        return (filed.join(F.broadcast(places.where(wanted)), BLOCK).withColumn("slot", F.col("first_slot") + within)
                .select("row", "size", "old_shard", "slot", "shard"))

    affected = F.col("shard").isin(*plan.affected)
    untouched = placed(~affected)
    if not plan.affected:
        return plan, untouched
    placed(affected).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(untouched.schema).parquet(folder)
    kept_shards = {shard for *_, shard, _ in plan.blocks} - plan.affected
    return plan, written.unionByName(untouched) if kept_shards else written


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all documents from one shard per source to 40 shards of equal size, and read the shards back.

    Columns doc_id, size, text_crc32, law, shard, slot, grown_shard, old_shard.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    _, shards = reshard(docs, by_source, [1.0] * SHARDS, fresh_path(spark, "shards"))
    return shards.select("row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
