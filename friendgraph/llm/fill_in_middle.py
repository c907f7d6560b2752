"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut in two places, between lines or between characters. The piece between the cuts is moved to the end, and
marks tell the pieces apart:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Where the k-th unit ends is found without looking at single bytes. The UTF-8 bytes of a whole block of texts are read as
64-bit words; arithmetic on a word marks the bytes that end a unit; a population count per word and a search in the
running counts give the word that holds the k-th mark, and clearing lower marks gives its byte.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from friendgraph.llm.text_hash import Block, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE, CHARACTER = "line", "character"
PLAIN, PSM, SPM = "plain", "psm", "spm"
HIGH = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
BREAKS = np.uint64(0x0A0A0A0A0A0A0A0A)
ONE = np.uint64(1)


class Marks:
    """Marked bytes of a block, as the high bit of each byte of 64-bit words, with running counts."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words).astype(np.int64))])

    def before(self, at: np.ndarray) -> np.ndarray:
        """Marks before each byte position."""
        inside = (ONE << (np.uint64(8) * (at.astype(np.uint64) & np.uint64(7)))) - ONE
        word = np.append(self.words, np.uint64(0))[at >> 3]
        return self.counts[at >> 3] + np.bitwise_count(word & inside)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The byte position of the marks with these ranks, counted from 1."""
        at = np.searchsorted(self.counts, ranks) - 1
        word = self.words[at]
        left = ranks - self.counts[at] - 1
        for lower in range(7):
            word = np.where(left > lower, word & (word - ONE), word)
        return at * 8 + np.bitwise_count((word & -word) - ONE) // 8


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, filled up with zeros."""
    return np.concatenate([data, np.zeros(-len(data) % 8, np.uint8)]).view("<u8")


def line_breaks(words: np.ndarray) -> Marks:
    """Marks every line break, the byte that ends a line."""
    other = words ^ BREAKS
    return Marks(~(((other & LOW) + LOW) | other | LOW))


def character_starts(words: np.ndarray, size: int) -> Marks:
    """Marks every byte but the second and later ones of a character."""
    marks = HIGH & ~(words & ~(words << ONE))
    if size % 8:
        marks[-1] &= (ONE << np.uint64(8 * (size % 8))) - ONE
    return Marks(marks)


def cut_places(block: Block, picks: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, Marks]:
    """Units of each text, and the byte positions after the smaller and the larger of its two picks.

    A pick h stands for h modulo (units + 1) units; `picks` has one row for each text.
    """
    words = as_words(block.data)
    starts, ends = block.offsets[:-1], block.offsets[1:]
    characters = character_starts(words, len(block.data))
    if unit == LINE:
        marks = line_breaks(words)
        whole = marks.before(ends) - marks.before(starts)
        open_end = (ends > starts) & (np.append(block.data, np.uint8(0))[ends - 1] != ord("\n"))
        units = whole + open_end
    else:
        marks = characters
        units = whole = marks.before(ends) - marks.before(starts)
    taken = np.sort(picks % (units[:, None] + 1), axis=1)
    places = []
    for k in taken.T:
        # a line ends after its mark, a character before the next one's
        rank = k if unit == LINE else k + 1
        inside = (k > 0) & (rank <= whole)
        place = np.where(k > 0, ends, starts)
        place[inside] = marks.find(marks.before(starts[inside]) + rank[inside]) + (unit == LINE)
        places.append(place)
    return units, places[0], places[1], characters


def _mover(unit: str, names: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picks = np.stack([batch.column(x).to_numpy() for x in ("first_pick", "second_pick")], axis=1)
            for block in text_blocks(batch.column("text")):
                own = slice(block.first_row, block.first_row + block.rows)
                forms = batch.column("form").slice(own.start, block.rows)
                units, low, high, characters = cut_places(block, picks[own], unit)
                chars = [characters.before(b) - characters.before(a) for a, b in ((block.offsets[:-1], low), (low, high))]
                data, out = block.data.tobytes(), []
                for form, a, b, c, d in zip(forms.to_pylist(), block.offsets.tolist(), low.tolist(), high.tolist(),
                                            block.offsets[1:].tolist()):
                    pieces = {PLAIN: (data[a:d],), PSM: (p, data[a:b], s, data[c:d], m, data[b:c]),
                              SPM: (s, data[c:d], p, data[a:b], m, data[b:c])}[form]
                    out.append(b"".join(pieces))
                plain = np.array(forms.to_pylist()) == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(own.start, block.rows), pa.array(units), forms,
                     *(pa.array(x, pa.int64(), mask=plain) for x in chars), pa.array(out, pa.binary()).cast(pa.string())], names)

    return run


def drawn_numbers(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def rearrange(docs: DataFrame, keep: list[str] | None = None, key: str = "doc_id", text: str = "text", unit: str = LINE,
              percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """Move the middle of about `percent` % of all texts to their end, `spm_percent` % of those with the suffix first.

    Returns row (the columns `keep`, by default all), n_units, form (plain, psm or spm), prefix_chars and middle_chars
    (null if plain) and output. The cuts depend on the key and the seed, so repeated rows are cut alike and a lost task
    is repeated exactly; a null key counts as an empty one. A null text is empty. Empty texts and those that hold one of
    the marks stay plain, so `restored` always gives the exact text back. Any piece may be empty. An empty table gives
    an empty result, and texts of any length are treated whole.
    """
    first, second, chosen, order = drawn_numbers(key, seed)
    content = F.coalesce(F.col(text), F.lit(""))
    plain = (content == "") | (chosen % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | content.contains(mark)
    form = F.when(plain, PLAIN).when(order % 100 < spm_percent, SPM).otherwise(PSM)
    ready = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text).alias("text"), form.alias("form"),
                        first.alias("first_pick"), second.alias("second_pick"))
    schema = StructType([ready.schema["row"], StructField("n_units", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                         StructField("output", StringType())])
    return ready.mapInArrow(_mover(unit, schema.names), schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    pieces = F.split(output, "|".join(re.escape(x) for x in (PREFIX, SUFFIX, MIDDLE)), -1)
    one, two, three = (F.get(pieces, i) for i in (1, 2, 3))
    return F.when(form == PSM, F.concat(one, three, two)).when(form == SPM, F.concat(two, three, one)).otherwise(output)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents between lines: doc_id, n, form, prefix_chars, middle_chars, and checksums of the result
    and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return rearrange(docs, ["doc_id"]).select(
        "row.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
