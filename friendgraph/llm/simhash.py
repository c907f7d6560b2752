"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set when more than half of the document's
shingle hashes have it set. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Equal fingerprints are merged first, so exact copies cost one row. Two
fingerprints that differ in at most `distance` bits agree on at least two of
`distance + 2` slices of their bits; each fingerprint is filed under every two of
its slices, and only fingerprints in the same file are compared. There, their
distances to fixed reference fingerprints are tabled: by the triangle inequality
two fingerprints whose distances to any one reference differ by more than
`distance` cannot be linked, and only the others are compared bit by bit. A large
file is cut into parts, and each pair of parts is a task of its own. A task
reports a spanning forest of its links and not all of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators.iterative import star_components
from friendgraph.session import checkpoint_root

SEED = 42
SHINGLE_WORDS = 3
DISTANCE = 3
PART_SIZE = 2048
HASHES_AT_ONCE = 100_000
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 63, 16, np.uint64, endpoint=True) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: lower-cased in A-Z, cut into words at blanks.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(split)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + HASHES_AT_ONCE], ends[i:i + HASHES_AT_ONCE])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.int64)[0])


def _fingerprinter(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array((fingerprint(x.as_py(), words) for x in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["id", "bits"])

    return run


def _slices(distance: int) -> list[int]:
    """Signed masks of every two of distance + 2 slices of the 64 bits."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    single = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in itertools.combinations(single, 2))]


def spanning_links(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Positions of links that join all fingerprints within `distance` of each other, directly or in steps."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, links = np.arange(1, len(bits)), []
    waiting = [0]
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            continue
        x = waiting.pop()
        near = np.flatnonzero(np.abs(table[left] - table[x]).max(1) <= distance)
        near = near[np.bitwise_count(bits[left[near]] ^ bits[x]) <= distance]
        if len(near):
            found = left[near].tolist()
            links += [(x, y) for y in found]
            waiting += found
            left = np.delete(left, near)
    return links


def _linker(distance: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each run of equal `cell`; the input is sorted by cell."""

    def linked(cells: np.ndarray, ids: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        pairs = [(a + x, a + y) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1 for x, y in spanning_links(bits[a:b], distance)]
        src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(ids[src]), pa.array(ids[dst])], ["src", "dst"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            held = [np.concatenate([a, b.view(a.dtype)]) for a, b in zip(held, columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last:
                yield linked(*(x[:last] for x in held))
                held = [x[last:] for x in held]
        if len(held[0]):
            yield linked(*held)

    return run


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links src, dst between the ids of different fingerprints (id, bits), enough to join every group."""
    filed = prints.select("id", "bits", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_slices(distance))))).alias("file"))
    shared = filed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_SIZE).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    cells = (filed.join(shared, "file").withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "bits"))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_linker(distance), "src bigint, dst bigint").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """The group of every document: the key, bits (fingerprint as a signed long), component_id.

    component_id is the smallest key of the group, which for most documents is their own.
    Keys are integers; rows with a null key are left out, as no group could name them.
    Null, empty and blank texts share fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    checkpoint_root(docs.sparkSession)
    marked = (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
              .mapInArrow(_fingerprinter(words), "id bigint, bits bigint").checkpoint(eager=True))
    prints = marked.groupBy("bits").agg(F.min("id").alias("id")).checkpoint(eager=True)
    groups = star_components(link_fingerprints(prints, distance))
    named = (prints.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")))
    return marked.join(named, "bits").select(F.col("id").alias(key), "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                         distance: int = DISTANCE) -> DataFrame:
    """Keep one document of each group, the one with the smallest key, and one row of it."""
    first = near_duplicates(docs, key, text, words, distance).where(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(first, key, "left_semi").dropDuplicates([key])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
