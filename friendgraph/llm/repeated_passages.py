"""Remove passages that occur more than once in a corpus, wherever they stand.

A passage is a window of `length` consecutive words. Whether a window occurs again is settled by seeds:

1. Winnowing. Of the short word runs in a window, the one with the smallest hash is its seed, so equal windows
   have equal seeds at the same place. Neighbouring windows mostly share theirs; such a stretch of windows is one
   row. Documents are joined on their seeds, and seeds that occur only once drop out.
2. Extension. Where all words of a stretch occur again too, all its windows do. Where a seed has different
   surroundings, at the edges of a passage, one text of each kind is fetched and its windows are compared one by
   one, which extends the match to both sides up to the last common word.
3. Repeated windows that overlap or touch make up the maximal repeats, and these are cut out.

Texts that share a passage are never paired with each other: each is compared with what is known of the
seed, so the work grows with the text and not with the square of the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from friendgraph.llm.text_hash import Block, hashed_words, mix, text_blocks, word_spans
from friendgraph.session import fresh_path

WINDOW_WORDS = 35
MOST_WINDOWS = 62
POSITION = np.uint64(0xFFFFFFFF)


@dataclass
class Stretches:
    """Windows that follow each other and share their seed, for all texts of a block."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    content: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def seed_words(length: int) -> int:
    """Words in a seed: about a third of the window, and enough that a stretch has at most MOST_WINDOWS windows."""
    return max(length // 3, length + 1 - MOST_WINDOWS, 1)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words."""
    out, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            out = power if out is None else mix(out[:len(power) - done] * np.uint64(3) + power[done:])
            done += size
        if done == length:
            return out
        power = mix(power[:-size] * np.uint64(5) + power[size:]) if len(power) > size else power[:0]
        size *= 2


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive keys."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - (width - size)], keys[width - size:])


def stretches(block: Block, length: int) -> Stretches:
    """All windows of a block's texts, by stretches with a common seed. Texts of fewer words have none."""
    words, per_row = hashed_words(block, lower=False)
    none = np.zeros(0, np.int64)
    if len(words) < length:
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none, none.astype(np.uint64))
    short = run_hashes(words, seed_words(length))
    at = np.arange(len(short), dtype=np.uint64)
    # smallest hash first, and of equal ones the last
    place = POSITION - (_least((short & ~POSITION) | (POSITION - at), length - seed_words(length) + 1) & POSITION)
    whole = run_hashes(words, length)
    begins = np.cumsum(per_row) - per_row
    row = np.repeat(np.arange(len(per_row)), per_row)
    valid = np.flatnonzero(row[:len(whole)] == row[length - 1:])
    cuts = np.flatnonzero(np.concatenate([[True], place[valid][1:] != place[valid][:-1]])) if len(valid) else none
    first, windows = valid[cuts], np.diff(np.append(cuts, len(valid)))
    content = mix(whole[first] * np.uint64(3) + mix(whole[first + windows - 1]) + windows.astype(np.uint64))
    return Stretches(row[first], first - begins[row[first]], windows, short[place[first].astype(np.int64)], content, first, whole)


def _seeds(length: int, whole: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of seeds alone, or with the stretch they belong to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                found = stretches(block, length)
                if not whole:
                    yield pa.RecordBatch.from_arrays([pa.array(found.seed.view(np.int64))], ["seed"])
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.seed.view(np.int64)), pa.array(found.content.view(np.int64)),
                     pa.array(ids[block.first_row + found.row]), pa.array(found.start.astype(np.int32)),
                     pa.array(found.windows.astype(np.int32))], ["seed", "content", "id", "start", "windows"])

    return run


def _window_rows(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The single windows of the stretches that are asked for by their start."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, wanted = batch.column("id").to_pylist(), batch.column("starts")
            # copies of a text follow each other, and one of them is enough
            new = [i for i, x in enumerate(ids) if x != (ids[i - 1] if i else last)]
            last = ids[-1] if ids else last
            texts = batch.column("text").take(pa.array(new, pa.int64()))
            for block in text_blocks(texts):
                found = stretches(block, length)
                asked = [wanted[new[block.first_row + i]].values.to_numpy().astype(np.int64) + (i << 32) for i in range(block.rows)]
                picked = np.flatnonzero(np.isin(found.start + (found.row << 32), np.concatenate(asked)))
                each = found.windows[picked]
                offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                hashes = found.hashes[np.repeat(found.first[picked], each) + offset]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(found.seed[picked], each).view(np.int64)),
                     pa.array(np.repeat(found.content[picked], each).view(np.int64)),
                     pa.array(offset.astype(np.int32)), pa.array(hashes.view(np.int64))], ["seed", "content", "offset", "window"])

    return run


def cut(block: Block, spans: list, length: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per text of a block: words, removed words, and the words kept, joined by single spaces.

    `spans` has for each text None or its stretches with repeated windows: start, windows, and a mask of
    the repeated ones, the lowest bit for the first.
    """
    starts, ends, per_row = word_spans(block)
    begins = np.cumsum(per_row) - per_row
    edges = np.zeros(len(starts) + 1, np.int64)
    for begin, own in zip(begins, spans):
        if own is not None and len(own):
            start, windows, mask = (own.field(i).to_numpy() for i in range(3))
            offset = np.arange(int(windows.max()))
            hit, by = np.nonzero((mask[:, None] >> offset & 1).astype(bool) & (offset < windows[:, None]))
            at = begin + start[hit] + by
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
    keep = np.cumsum(edges)[:-1] == 0
    row = np.repeat(np.arange(block.rows), per_row)[keep]
    starts, sizes = starts[keep], (ends - starts)[keep] + 1
    kept = np.bincount(row, minlength=block.rows)
    to = np.cumsum(sizes) - sizes
    data = np.append(block.data, np.uint8(0x20))[np.repeat(starts - to, sizes) + np.arange(sizes.sum())]
    data[to + sizes - 1] = 0x20
    # the blank after a text's last word goes
    last = np.cumsum(kept)[kept > 0] - 1
    stay = np.ones(len(data), bool)
    stay[(to + sizes - 1)[last]] = False
    lengths = np.bincount(row, weights=sizes, minlength=block.rows).astype(np.int64) - (kept > 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    texts = pa.Array.from_buffers(pa.large_string(), block.rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[stay])])
    return per_row, per_row - kept, texts.cast(pa.string())


def _cutter(length: int, names: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for block in text_blocks(batch.column("text")):
                rows = range(block.first_row, block.first_row + block.rows)
                n_words, n_removed, kept = cut(block, [spans[i].values for i in rows], length)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(block.first_row, block.rows), pa.array(n_words),
                                                  pa.array(n_removed), kept], names)

    return run


def drop_repeats(docs: DataFrame, keep: list[str] | None = None, text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """Cut every window of `length` words that occurs anywhere else out of all texts, all copies alike.

    Returns row (the columns `keep`, by default all), n_words, n_removed and kept_text, the words left, joined by one
    space. Windows are judged on the input, not on what is left, and may overlap their own repeat. Words are the runs
    between ASCII blanks, compared as they are. A null text has no words; texts of fewer than `length` words stay whole,
    however often they occur; repeated rows are copies of each other. An empty table gives an empty result. Texts of any
    length are treated whole, one at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("id"))
    named = texts.select("id", "text")
    path = fresh_path(spark, "shared-seeds")
    # saved apart from the join that follows, as Spark splits a frequent key only where a join does not also count
    (named.mapInArrow(_seeds(length, False), "seed long").groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
     .select("seed").write.parquet(f"{path}/repeated"))
    repeated = spark.read.parquet(f"{path}/repeated")
    (named.mapInArrow(_seeds(length, True), "seed long, content long, id long, start int, windows int")
     .join(repeated, "seed", "left_semi").write.parquet(f"{path}/stretches"))
    shared = spark.read.parquet(f"{path}/stretches")

    kinds = shared.groupBy("seed", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start")).alias("one"))
    mixed = shared.groupBy("seed").agg((F.min("content") < F.max("content")).alias("mixed")).where("mixed").select("seed")
    asked = kinds.join(mixed, "seed").groupBy("one.id").agg(F.collect_list("one.start").alias("starts"))
    single = (texts.join(asked, "id").select("row", "id", "text", "starts")
              .mapInArrow(_window_rows(length), "seed long, content long, offset int, window long"))
    again = (single.groupBy("seed", "window").agg((F.min("content") < F.max("content")).alias("again")).where("again")
             .select("seed", "window"))
    extended = (single.join(again, ["seed", "window"], "left_semi").groupBy("seed", "content")
                .agg(F.bit_or(F.expr("shiftleft(1L, offset)")).alias("mask")))
    covered = kinds.where("n > 1").select("seed", "content", F.lit(-1).cast("long").alias("mask")).unionByName(extended)
    spans = (shared.join(covered, ["seed", "content"]).groupBy("id")
             .agg(F.collect_set(F.struct("start", "windows", "mask")).alias("spans")))
    joined = texts.join(spans, "id", "left").select("row", "id", "text", "spans")
    schema = StructType([joined.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType())])
    return joined.mapInArrow(_cutter(length, schema.names), schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated passages of 35 words out of all documents: doc_id, n_words, n_removed, kept_sha256."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(docs, ["doc_id"]).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
