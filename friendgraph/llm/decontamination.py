"""Find benchmark items in documents, also where a few words were changed.

An item of n words may differ from a document's passage in k = rate * n word
edits. Cut into k + 1 pieces, at least one piece must then occur unchanged. All
documents are searched for exact pieces by their hashes; around each hit the
whole item is compared with the text by Myers' bit-parallel edit distance, with
one bit per word of the item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.text_hash import MULTIPLIER, Block, hashed_words, text_blocks

EDIT_RATE = 0.2
LEAST_WORDS = 8
ITEMS_PER_PASS = 20_000
MATCHES = "id bigint, item_id bigint, edits int, item_words int, first_word bigint, last_word bigint"


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits between the item and any passage of the text, and where the first such passage ends."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for j, word in enumerate(text, start=1):
        same = places.get(word, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if edits < best:
            best, end = edits, j
    return best, end


class ItemFinder:
    """The items of one pass and the hashes of their pieces, by the pieces' length in words."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items: list[tuple[int, list[int], int]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        at = 0
        for block in text_blocks(pa.array([text for _, text in items], pa.string())):
            words, per_row = hashed_words(block)
            for row in np.split(words, np.cumsum(per_row)[:-1]):
                item_id, at = items[at][0], at + 1
                if not len(row):
                    continue
                # a few words say little, so short items are only found word for word
                budget = int(rate * len(row)) if len(row) >= LEAST_WORDS else 0
                cuts = [len(row) * i // (budget + 1) for i in range(budget + 2)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    pieces[b - a].append((int(self._grams(row[a:b], b - a)[0]), len(self.items), a))
                self.items.append((item_id, row.tolist(), budget))
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            hashes = np.array([x[0] for x in found], np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            self.pieces[length] = maybe, hashes, [x[1:] for x in found]

    @staticmethod
    def _grams(words: np.ndarray, length: int) -> np.ndarray:
        """A hash of each run of `length` words."""
        count = max(len(words) - length + 1, 0)
        out = np.zeros(count, np.uint64)
        for i in range(length):
            out = out * np.uint64(MULTIPLIER) + words[i:i + count]
        return out

    def find(self, block: Block) -> Iterator[tuple[int, int, int, int, int, int]]:
        """For each row of the block and each item in it: row, item id, edits, item words, first and last word."""
        words, per_row = hashed_words(block)
        begins = np.concatenate([[0], np.cumsum(per_row)])
        near: dict[tuple[int, int], list[int]] = defaultdict(list)
        for length, (maybe, hashes, owners) in self.pieces.items():
            grams = self._grams(words, length)
            places = np.flatnonzero(maybe[grams >> np.uint64(44)])
            low, high = (np.searchsorted(hashes, grams[places], side) for side in ("left", "right"))
            rows = np.searchsorted(begins, places, "right") - 1
            real = (high > low) & (places + length <= begins[rows + 1])
            for place, row, a, b in zip(places[real].tolist(), rows[real].tolist(), low[real].tolist(), high[real].tolist()):
                for item, offset in owners[a:b]:
                    near[row, item].append(place - offset)
        for (row, item), starts in sorted(near.items()):
            item_id, pattern, budget = self.items[item]
            best, checked = None, -math.inf
            for start in sorted(set(starts)):
                if start <= checked:
                    continue
                # one window serves all hits that follow within the budget
                checked = start + budget
                a = max(start - budget, int(begins[row]))
                b = min(checked + len(pattern) + budget, int(begins[row + 1]))
                window = words[a:b].tolist()
                edits, end = closest_passage(pattern, window)
                if edits <= budget and (best is None or edits < best[0]):
                    _, back = closest_passage(pattern[::-1], window[:end][::-1])
                    best = edits, a + end - back - int(begins[row]), a + end - 1 - int(begins[row])
            if best:
                yield row, item_id, best[0], len(pattern), best[1], best[2]


def _passes(items: DataFrame, key: str, text: str, rate: float) -> Iterator[ItemFinder]:
    """All items, a bounded number at a time, each set to be searched for in all documents."""
    chosen = items.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long"), text).distinct()
    passes = max(1, math.ceil(chosen.count() / ITEMS_PER_PASS))
    for i in range(passes):
        yield ItemFinder([tuple(r) for r in chosen.where(F.pmod(F.xxhash64(key, text), F.lit(passes)) == i).collect()], rate)


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", rate: float = EDIT_RATE) -> DataFrame:
    """Every item found in every document, with its closest passage (word positions from 0).

    Words are lower-cased in A-Z. Items of fewer than eight words match only where all their words follow each other
    unchanged; null, empty and blank items match nothing, and nothing matches a null text. Of several passages with equally
    few edits the first counts. Repeated document rows give repeated results; an item listed twice is found once. Without
    documents or items the result is empty. Texts of any length are searched whole.
    """
    def searcher(finder: ItemFinder):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for block in text_blocks(batch.column(1)):
                    found = [(ids[block.first_row + row].as_py(), *rest) for row, *rest in finder.find(block)]
                    if found:
                        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)],
                                                         ["id", "item_id", "edits", "item_words", "first_word", "last_word"])
        return run

    chosen = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for finder in _passes(items, item_key, item_text, rate):
        one = chosen.mapInArrow(searcher(finder), MATCHES)
        found = one if found is None else found.unionByName(one)
    return found.withColumnRenamed("id", key)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", rate: float = EDIT_RATE) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    def cleaner(finder: ItemFinder):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in text_blocks(pc.struct_field(batch.column(0), text)):
                    clean[[block.first_row + row for row, *_ in finder.find(block)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for finder in _passes(items, item_key, item_text, rate):
        rows = docs.select(F.struct("*").alias("row"))
        docs = rows.mapInArrow(cleaner(finder), rows.schema).select("row.*")
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents: doc_id, item_id, edits and the passage's word positions."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
