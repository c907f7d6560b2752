"""Interpolated modified Kneser-Ney model of word n-grams, counted in Spark.

A text is its words, lower-cased in A-Z, then one end token; every token is
predicted from the order - 1 tokens before it, h. With h' for h without its first
token, c(h, w) the count of an n-gram and c(h) its sum over w:

    p(w | h) = max(c(h, w) - D(c(h, w)), 0) / c(h) + g(h) * p(w | h')
    p(w)     = max(c(w) - D(c(w)), 0) / sum of c + g' / (V + 1)

The longest n-grams count as often as they occur, shorter ones once for each different
token seen before them, or as often as they occur where a text begins with them.
D takes one of three discounts for counts of 1, 2, and 3 or more, estimated for each
length from the counts of counts; g gives the discounted mass to the lower order.

Counting: each task reduces its texts to distinct n-grams before the shuffle and
deals them out by ranges of the hash of h, so a shard holds all n-grams of its
contexts and a frequent word costs one row per task. Each shard is stored as
sorted hash arrays in the shared folder and hands its n-grams, shortened by their
first token, to the shards of the next length. Workers memory-map the arrays, sort the
n-grams of a block of texts, and read each shard once in order; no worker or
driver ever holds the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from friendgraph.llm.shared_files import map_array, write_new
from friendgraph.llm.text_hash import hashed_words, mix, text_blocks

START, END = np.uint64(1), np.uint64(2)
SHARD_BITS = 24
TOP = np.uint64(((1 << SHARD_BITS) - 1) << (64 - SHARD_BITS))
WIDE = "wide"
TEXT_BYTES_PER_SHARD = 16 << 20
TOKENS_PER_FLUSH = 3_000_000
SCORING_BLOCK_BYTES = 6 << 20

COUNTED = "shard int, contexts binary, runs binary, tokens binary, counts binary, times binary"
STORED = "grams string, gram_counts string, heads string, head_stats string, sizes array<bigint>"
SCORED = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                     StructField("base_score", DoubleType()), StructField("score", DoubleType())])


@dataclass
class Level:
    """The n-grams of one length: the names of their arrays by shard, and their discounts."""

    grams: dict[int, tuple[str, str]]
    heads: dict[int, tuple[str, str]]
    discounts: tuple[float, float, float]


@dataclass
class Model:
    """Where the arrays lie, by length of the n-grams from 1, and the few numbers that hold for all shards."""

    folder: str
    shards: int
    levels: list[Level]
    tokens: int
    vocabulary: int
    distinct_pairs: int
    word_leftover: float


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(64 - SHARD_BITS)) * np.uint64(shards) >> np.uint64(SHARD_BITS)).astype(np.int64)


def _context_keys(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the tokens before the last; a single word has none and stands for itself."""
    keys = words[0]
    for word in words[1:-1]:
        keys = mix(keys * np.uint64(3) + word)
    return keys


def _gram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One hash per n-gram that sorts by the context's shard first."""
    return (contexts & TOP) | (mix(contexts * np.uint64(3) + tokens) >> np.uint64(SHARD_BITS))


def _token_grams(block, order: int, trim: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams that end in each token of a block's texts, word by word, and where each text's tokens begin."""
    words, per_row = hashed_words(block, trim=trim)
    begins = np.concatenate([[0], np.cumsum(per_row + 1)])
    tokens = np.empty(begins[-1], np.uint64)
    ends = begins[1:] - 1
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner], tokens[ends] = words, END
    grams = [tokens]
    for _ in range(order - 1):
        before = np.empty_like(tokens)
        before[1:] = grams[0][:-1]
        before[begins[:-1]] = START
        grams.insert(0, before)
    return grams, begins


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    return np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in columns], axis=0)]))


def _dealt(words: list[np.ndarray], shards: int, times: np.ndarray | None = None) -> list[tuple]:
    """Rows of COUNTED: the distinct n-grams by shard, with their counts and, when given, the sums of `times`.
    Counts of one task take 4 bytes each; with `times` they are those of the whole corpus and take 8."""
    contexts, tokens = _context_keys(words), words[-1]
    order = np.lexsort((tokens, contexts)) if len(words) > 1 else np.argsort(tokens)
    contexts, tokens = contexts[order], tokens[order]
    first = _changes(contexts, tokens)
    counts = np.diff(np.append(first, len(order)))
    if times is not None:
        times = np.add.reduceat(times[order], first)
        if len(words) > 1:
            counts = np.where(words[0][order[first]] == START, times, counts)
    contexts, tokens = contexts[first], tokens[first]
    at = np.append(_changes(contexts), len(contexts))
    heads = [word[order[first[at[:-1]]]] for word in words[:-1]]
    cuts = np.searchsorted(_shard_of(contexts[at[:-1]], shards), np.arange(shards + 1))

    width = np.uint32 if times is None else np.int64
    return [(s, np.stack([h[a:b] for h in heads], axis=1).tobytes() if heads else None,
             np.diff(at[a:b + 1]).astype(np.uint32).tobytes() if heads else None, tokens[at[a]:at[b]].tobytes(),
             counts[at[a]:at[b]].astype(width).tobytes(), None if times is None else times[at[a]:at[b]].astype(width).tobytes())
            for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _columns(rows: list[tuple]) -> tuple[list[pa.Array], list[str]]:
    kinds = (pa.int32(), *[pa.binary()] * 5)
    return ([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
            ["shard", "contexts", "runs", "tokens", "counts", "times"])


def _counter(shards: int, order: int, trim: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        words = [np.concatenate(x) for x in zip(*held)]
        held.clear()
        return pa.RecordBatch.from_arrays(*_columns(_dealt(words, shards)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                held.append(_token_grams(block, order, trim)[0])
                size += len(held[-1][0])
                if size * max(order - 1, 1) >= TOKENS_PER_FLUSH:
                    yield flush(held)
                    size = 0
        if held:
            yield flush(held)

    return count


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column])


def _merger(folder: str, shards: int, length: int) -> Callable[[pa.Table], pa.Table]:
    """All counted n-grams of one shard: store them, and hand out the shorter ones they end in."""

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        tokens, first_level = _joined(table.column("tokens"), np.uint64), bool(table.column("times").null_count)
        counts = _joined(table.column("counts"), np.uint32 if first_level else np.int64)
        times = counts if first_level else _joined(table.column("times"), np.int64)
        words = [tokens]
        if length > 1:
            heads = _joined(table.column("contexts"), np.uint64).reshape(-1, length - 1)
            words = [*np.repeat(heads, _joined(table.column("runs"), np.uint32), axis=0).T, tokens]
        contexts = _context_keys(words)
        keys = _gram_keys(contexts, tokens) if length > 1 else tokens
        order = np.argsort(keys)
        keys = keys[order]
        first = _changes(keys)
        keys = keys[first]
        counts, times = (np.add.reduceat(x[order].astype(np.int64), first) for x in (counts, times))
        order = order[first]

        def store(name: str, values: np.ndarray) -> str:
            return write_new(folder, f"{name}-{length}-{shard}", [values.tobytes()])

        sizes = [*(int((counts == k).sum()) for k in (1, 2, 3, 4)), int((counts > 2).sum()), len(counts),
                 int(counts.sum()), int(times.sum())]
        if length == 1:
            names, rows = [store("grams", keys), store("counts", np.stack([counts, times], axis=1)), None, None], []
        else:
            wide = counts.max() > 0xFFFFFFFF
            names = [store("grams", keys), store(f"{WIDE}-counts" if wide else "counts", counts.astype(np.uint64 if wide else np.uint32))]
            heads, at = np.unique(contexts[order], return_inverse=True)
            stats = [np.bincount(at, weights, len(heads)) for weights in (counts, counts == 1, counts == 2, counts > 2)]
            names += [store("heads", heads), store("stats", np.stack(stats, axis=1).astype(np.float32))]
            rows = _dealt([word[order] for word in words[1:]], shards, times)
        columns, titles = _columns([(shard, *[None] * 5), *rows])
        stored = [pa.array([name, *[None] * len(rows)], pa.string()) for name in names]
        return pa.Table.from_arrays([*columns, *stored, pa.array([sizes, *[None] * len(rows)], pa.list_(pa.int64()))],
                                    [*titles, "grams", "gram_counts", "heads", "head_stats", "sizes"])

    return merge


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more. Where a count of counts is missing,
    as in tiny corpora, the estimate is undefined and 0.5, 0.75, 0.9 stand in."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.01), k) for k, d in enumerate(found, start=1))


def train(docs: DataFrame, text: str, folder: str, order: int = 2, trim: bool = False) -> Model:
    """Count the n-grams of up to `order` words over all rows of `docs` and store them below `folder`.

    Null texts count as empty ones. An empty table gives a model in which every
    token is equally likely. `trim` leaves punctuation at the edges of words aside.
    """
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = min(max(8, math.ceil(size * max(order - 1, 1) / TEXT_BYTES_PER_SHARD)), 1 << SHARD_BITS)
    grams = texts.mapInArrow(_counter(shards, order, trim), COUNTED)
    levels = []
    for length in range(order, 0, -1):
        merged = grams.groupBy("shard").applyInArrow(_merger(folder, shards, length), f"{COUNTED}, {STORED}")
        merged.write.parquet(f"{folder}/merged-{length}")
        merged = docs.sparkSession.read.parquet(f"{folder}/merged-{length}")
        grams = merged.where("tokens is not null").select("shard", "contexts", "runs", "tokens", "counts", "times")
        stored = merged.where("grams is not null").select("shard", "grams", "gram_counts", "heads", "head_stats", "sizes").collect()
        sizes = [sum(x) for x in zip(*(r.sizes for r in stored))] or [0] * 8
        levels.insert(0, Level({r.shard: (r.grams, r.gram_counts) for r in stored},
                               {r.shard: (r.heads, r.head_stats) for r in stored}, _discounts(*sizes[:4])))
    n1, n2, _, _, more, vocabulary, pairs, tokens = sizes
    low = levels[0].discounts
    leftover = (low[0] * n1 + low[1] * n2 + low[2] * more) / pairs if pairs else 1.0
    return Model(folder, shards, levels, tokens, vocabulary, pairs, leftover)


def _taken(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    """What is left of counts after their discount."""
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


class _Reader:
    """The model's arrays, memory-mapped shard by shard when first needed."""

    def __init__(self, model: Model):
        self.model, self.maps = model, {}

    def _map(self, name: str, dtype) -> np.ndarray:
        if name not in self.maps:
            self.maps[name] = map_array(self.model.folder, name, np.uint64 if name.startswith(WIDE) else dtype)
        return self.maps[name]

    def _find(self, keys: np.ndarray, files: dict[int, tuple[str, str]], dtype, width: int) -> np.ndarray:
        """The values stored for sorted keys, zero where there are none."""
        out = np.zeros((len(keys), width), np.int64 if dtype is np.uint32 else dtype)
        cuts = np.searchsorted(_shard_of(keys, self.model.shards), np.arange(self.model.shards + 1))
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a and shard in files:
                there = self._map(files[shard][0], np.uint64)
                values = self._map(files[shard][1], dtype).reshape(-1, width)
                at = np.minimum(np.searchsorted(there, keys[a:b]), len(there) - 1)
                hit = np.flatnonzero(there[at] == keys[a:b])
                out[a + hit] = values[at[hit]]
        return out

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted tokens: how many tokens they follow, and how often they occur."""
        return self._find(tokens, self.model.levels[0].grams, np.int64, 2).T

    def base(self, times: np.ndarray) -> np.ndarray:
        """Log10 probability of words that occur so often, with half a time added to each."""
        return np.log10((times + 0.5) / (self.model.tokens + 0.5 * (self.model.vocabulary + 1)))

    def score(self, block) -> list[np.ndarray]:
        """Per text: tokens, known tokens, unigram score, model score."""
        model = self.model
        grams, begins = _token_grams(block, len(model.levels))
        known, w = np.unique(grams[-1], return_inverse=True)
        before, times = self.words(known)
        low = _taken(before, model.levels[0].discounts) / max(model.distinct_pairs, 1) + model.word_leftover / (model.vocabulary + 1)
        chance = low[w]
        for length, level in enumerate(model.levels[1:], start=2):
            contexts = _context_keys(grams[-length:])
            order = np.argsort(contexts)
            stats = self._find(contexts[order], level.heads, np.float32, 4)
            # column by column, so that the table is never copied to doubles as a whole
            left = np.zeros(len(order))
            for k, discount in enumerate(level.discounts, start=1):
                left += np.multiply(stats[:, k], discount, dtype=np.float64)
            total = np.maximum(stats[:, 0], 1)
            left /= total
            left[stats[:, 0] == 0] = 1.0
            del stats
            seen, down = np.empty(len(order), np.float32), np.empty(len(order))
            seen[order], down[order] = total, left
            del total, left
            keys = _gram_keys(contexts, grams[-1])
            del contexts
            order = np.argsort(keys)
            counts = np.empty(len(keys), np.int64)
            counts[order] = self._find(keys[order], level.grams, np.uint32, 1)[:, 0]
            del keys, order
            chance = _taken(counts, level.discounts) / seen + down * chance
        each = begins[:-1]
        return [np.diff(begins), np.add.reduceat((times > 0)[w].astype(np.int64), each),
                np.add.reduceat(self.base(times)[w], each), np.add.reduceat(np.log10(chance), each)]


def _contrast(block, one: _Reader, other: _Reader) -> np.ndarray:
    """Per text: the most that a word's log10 probability in one model exceeds that in the other.
    Words that the first model has never seen say nothing and count as 0."""
    (tokens,), begins = _token_grams(block, 1, trim=True)
    known, at = np.unique(tokens, return_inverse=True)
    times = one.words(known)[1]
    ratio = np.where(times > 0, one.base(times) - other.base(other.words(known)[1]), 0.0)
    return np.maximum.reduceat(ratio[at], begins[:-1])


def score(docs: DataFrame, text: str, keep: list[str], model: Model, inside: str | None = None,
          contrast: tuple[Model, Model] | None = None) -> DataFrame:
    """Score every whole text. `inside` names the kept struct that holds the text, if one does; so it is sent once.

    Returns the columns `keep` with n_tokens (words and the end), n_known
    (tokens seen in training), base_score (log10 probability under add-half
    unigram counts) and score (log10 probability under the model). With two more
    models, counted with `trim`, `contrast` is the largest log10 ratio of a word's
    probability in the first to that in the second.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, pair = _Reader(model), [_Reader(m) for m in contrast or ()]
        for batch in batches:
            texts = pc.struct_field(batch.column(keep.index(inside)), text) if inside else batch.column(len(keep))
            found = [reader.score(block) + ([_contrast(block, *pair)] if pair else []) for block in text_blocks(texts, SCORING_BLOCK_BYTES)]
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + columns, names)

    chosen = docs.select(*keep) if inside else docs.select(*keep, F.col(text).alias("__text"))
    schema = StructType(chosen.schema.fields[:len(keep)] + SCORED.fields
                        + ([StructField("contrast", DoubleType())] if contrast else []))
    names = schema.names
    return chosen.mapInArrow(run, schema)
