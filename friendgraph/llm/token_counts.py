"""Count the tokens of texts with a transducer compiled from a tokenizer file.

The tokenizer cuts a text into pieces by character class and joins the bytes of
each piece pair by pair, by rank. The count over a growing piece is the output
of a deterministic transducer: a state holds every place at which a token that
is still unfinished may have begun, with the last token before it and the count
there, and each transition carries the change of the count. States are built
when a text first needs them and dropped when they fill their table.

A block of texts is cut into chunks of equal length, which run side by side, one
byte of each per step. A chunk maps the state it is entered with to the state it
ends in. The first piece that starts in a chunk makes its end independent of its
entry, so all chunks run from there at once. A chunk without such a start, as in
long unbroken text, gets a map over the states it may be entered with. A parallel
prefix scan composes these maps, each step covering twice as many chunks, and so
gives every chunk's entry state, from which its first bytes are run.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.text_hash import text_blocks

CHUNK_BYTES = 256
TABLE_CELLS = 16_000_000
OTHER, LETTER, NUMBER, SPACE = range(4)
COUNTED = "id bigint, n_bytes bigint, n_tokens bigint"


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[[*range(0x09, 0x0E), 0x85]] = SPACE
    return classes


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to that byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Token counts of a byte-level pair-merging tokenizer, given as its JSON text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.rank = {tuple(bytes(letters[c] for c in part) for part in pair): i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in self.rank} | {bytes([b]) for b in range(256)}
        self.unfinished = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.classes = _character_classes()
        self.side_by_side: dict[tuple[bytes, bytes], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [((b"", None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.column = np.full(256, -1, np.int64)
        self.table = np.full((4096, 64), -1, np.int32)
        self.side_by_side.clear()

    def _stay_apart(self, left: bytes | None, right: bytes) -> bool:
        """Whether two tokens in a row are what merging gives for their joint bytes."""
        if left is None:
            return True
        if (left, right) not in self.side_by_side:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.rank):
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.side_by_side[left, right] = parts == [left, right]
        return self.side_by_side[left, right]

    def _add_transition(self, state: int, byte: int) -> None:
        grown = [(begun + bytes([byte]), before, count) for begun, before, count in self.states[state]]
        last, count = next((token, count + 1) for token, before, count in grown
                           if token in self.tokens and self._stay_apart(before, token))
        after = (*((begun, before, c - count) for begun, before, c in grown if begun in self.unfinished), (b"", last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        if self.column[byte] < 0:
            self.column[byte] = self.column.max() + 1
            if self.column[byte] == self.table.shape[1]:
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
        self.table[state, self.column[byte]] = number << 8 | count + 128

    def _run(self, data: np.ndarray, starts: np.ndarray, at: np.ndarray, to: np.ndarray, state: np.ndarray,
             change: np.ndarray) -> np.ndarray:
        """Run all spans at[i]:to[i] side by side from the given states; returns the states at their ends."""
        end, lane, at, state = state.copy(), np.arange(len(at)), at.copy(), state.copy()
        while True:
            going = at < to
            if not going.all():
                end[lane[~going]] = state[~going]
                lane, at, to, state = lane[going], at[going], to[going], state[going]
            if not len(lane):
                return end
            state[starts[at]] = 0
            byte = data[at]
            step = np.where(self.column[byte] < 0, -1, self.table[state, self.column[byte]])
            if (step < 0).any():
                for key in np.unique(state[step < 0] << 8 | byte[step < 0]).tolist():
                    self._add_transition(key >> 8, key & 255)
                step = self.table[state, self.column[byte]]
            change[at] = (step & 255) - 128
            state = (step >> 8).astype(np.int64)
            at = at + 1

    def _compose(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, leaves: np.ndarray,
                 change: np.ndarray) -> None:
        """Fill in the end states (-1 in `leaves`) of chunks in which no piece starts.

        Such a chunk's map starts with a guess, as its entry is not known yet, and grows by every state that the map before
        it leads to. Text soon forgets where it began, so few states are added, and all chunks run side by side.
        """
        loose = np.append(leaves < 0, False)
        chunk = np.flatnonzero(loose)
        if not len(chunk):
            return
        heads = chunk[~loose[chunk - 1]]
        state = np.maximum(leaves[chunk - 1], 0)
        entries, exits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(chunk):
            left = self._run(data, starts, begin[chunk], end[chunk], state, change)
            entries, exits = np.append(entries, chunk << 32 | state), np.append(exits, left)
            onward = loose[chunk + 1]
            fresh = np.setdiff1d((chunk[onward] + 1) << 32 | left[onward], entries)
            chunk, state = fresh >> 32, fresh & 0xFFFFFFFF
        order = np.argsort(entries)
        entries, exits = entries[order], exits[order]
        after = (entries >> 32) + 1
        # the last place leads to itself and stands for the end of a row of such chunks
        ahead = np.append(np.where(loose[after], np.searchsorted(entries, after << 32 | exits), len(entries)), len(entries))
        known = np.searchsorted(entries, heads << 32 | leaves[heads - 1])
        while True:
            reached = ahead[known]
            reached = reached[reached < len(entries)]
            if not len(reached):
                break
            known, ahead = np.append(known, reached), ahead[ahead]
        leaves[entries[known] >> 32] = exits[known]

    def piece_starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Marks the first byte of each piece; `texts` are the offsets at which texts begin."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self.classes[points]
        fresh = np.zeros(len(points) + 1, bool)
        fresh[np.searchsorted(places, texts)] = True
        fresh[-1] = True
        before = np.concatenate([[OTHER], kind[:-1]])
        blank, more = kind == SPACE, np.append(kind[1:] != SPACE, False) & ~fresh[1:]
        after_space = np.concatenate([[False], points[:-1] == 0x20])
        # of a run of blanks before a word the last stands apart, and a space joins the word
        start = fresh[:-1] | np.where(blank, (before != SPACE) | more, (kind != before) & ~after_space)
        # 's 't 'm 'd 're 've 'll are pieces where a piece begins with their apostrophe
        near = np.concatenate([points, [0, 0, 0]])
        for i in np.flatnonzero((points == 0x27) & start & ~after_space | (points == 0x27) & fresh[:-1]).tolist():
            one, two = chr(near[i + 1]), chr(near[i + 1]) + chr(near[i + 2])
            length = 2 if one in "stmd" else 3 if two in ("re", "ve", "ll") else 0
            if length and not fresh[i + 1:i + length].any():
                start[i + 1:i + length] = False
                if i + length < len(points) and kind[i + length] != SPACE:
                    start[i + length] = True
        out = np.zeros(len(data), bool)
        out[places[start]] = True
        return out

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        raw, spans = data.tobytes(), []
        for token in self.special:
            at = raw.find(token)
            while at >= 0:
                inside = np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(token) - 1, "right")
                if inside:
                    spans.append((at, at + len(token)))
                at = raw.find(token, at + (len(token) if inside else 1))
        return spans

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text data[offsets[i]:offsets[i + 1]]."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        if len(self.states) * self.table.shape[1] > TABLE_CELLS:
            self._clear()
        special = self._special_spans(data, offsets)
        cuts = np.unique(np.concatenate([offsets, np.array(special, np.int64).ravel()]))
        starts = self.piece_starts(data, cuts[cuts < len(data)])
        change = np.zeros(len(data) + 1, np.int64)

        begin = np.arange(0, len(data), CHUNK_BYTES)
        end = np.minimum(begin + CHUNK_BYTES, len(data))
        places = np.append(np.flatnonzero(starts), len(data))
        first = np.minimum(places[np.searchsorted(places, begin)], end)
        leaves = np.full(len(begin), -1)
        fixed = first < end
        leaves[fixed] = self._run(data, starts, first[fixed], end[fixed], np.zeros(fixed.sum(), np.int64), change)
        self._compose(data, starts, begin, end, leaves, change)
        entered = np.flatnonzero(first > begin)
        self._run(data, starts, begin[entered], first[entered], leaves[entered - 1], change)

        for a, b in special:
            change[a:b] = 0
            change[a] = 1
        return np.diff(np.concatenate([[0], np.cumsum(change)])[offsets])


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """n_bytes and n_tokens of every whole text; `tokenizer` is the text of a tokenizer's JSON file.

    Null texts count as empty: no bytes, no tokens. A special token's string in a text is that one token.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = worker_transducer(tokenizer)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(np.diff(block.offsets)),
                     pa.array(transducer.count(block.data, block.offsets))], ["id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, COUNTED).withColumnRenamed("id", key))


@lru_cache(maxsize=1)
def worker_transducer(tokenizer: str) -> CountingTransducer:
    """The worker's transducer, kept with its states from task to task."""
    return CountingTransducer(tokenizer)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than `limit` tokens."""
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
