"""Near duplicates, benchmark text, host rules, mixing, resharding and perspectives against direct computation."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from friendgraph.llm import decontamination, host_rules, mixing, perspectives, resharding, simhash
from friendgraph.llm.text_hash import text_blocks

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "un", "ar")]
DOCS = "doc_id long, text string, source string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def naive_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", "One", "one", "a b"]
    for _ in range(40):
        base = prose(rng, 150).split()
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    prints = [naive_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.bits & (1 << 64) - 1, r.component_id) for r in found} == dict(enumerate(zip(prints, group)))
    left = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_file_of_fingerprints_is_linked_across_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    chain = [(1 << i) - 1 for i in range(0, 63, 3)]
    prints = spark.createDataFrame([(i, b) for i, b in enumerate(chain)], "id long, bits long")
    links = {(r.src, r.dst) for r in simhash.link_fingerprints(prints).collect()}
    assert {tuple(sorted(x)) for x in links} == {(i, i + 1) for i in range(len(chain) - 1)}


def test_closest_passage_is_the_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, n))] for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, start=1):
            old, row = row, [i]
            for j, b in enumerate(text, start=1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (a != b)))
        assert decontamination.closest_passage(item, text)[0] == min(row)


def test_edited_items_are_found_and_clean_text_is_not(spark):
    rng = random.Random(3)
    items = [prose(rng, rng.randint(10, 50)) for _ in range(30)] + ["too short", None]
    texts, expected = [None, "", prose(rng, 3000)], {}
    for i, item in enumerate(items[:30]):
        words = item.split()
        for _ in range(int(0.2 * len(words)) * (i % 2)):
            words[rng.randrange(len(words))] = "new"
        expected[len(texts)] = i
        texts.append(f"{prose(rng, 20)}  {' '.join(words).upper()}\n{prose(rng, 9)}")
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(docs, table).collect()
    assert {r.doc_id: r.item_id for r in found} == expected
    assert all(abs(r.first_word - 20) <= 5 for r in found)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()} == {0, 1, 2}


def test_short_items_are_found_word_for_word_only(spark):
    docs = spark.createDataFrame([(1, "We say: open  Sesame now", "s"), (2, "open the sesame now", "s"), (3, "sesame", "s")], DOCS)
    items = spark.createDataFrame([(7, "open sesame now"), (8, "a b c d e f g"), (9, " "), (None, "sesame")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(1, 7, 0, 3, 2, 4)]
    assert decontamination.find_items(docs.limit(0), items).count() == decontamination.find_items(docs, items.limit(0)).count() == 0


def test_search_matches_comparing_every_item_with_every_text(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (3, 8, 9, 12, 20, 33)]
    texts = []
    for _ in range(120):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randint(0, 2)] = rng.choices(WORDS, k=rng.randint(0, 1))
        texts.append(" ".join([prose(rng, rng.randint(0, 5)), *words, prose(rng, rng.randint(0, 5))]))
    number = {w: i for i, w in enumerate(WORDS)}

    def fewest_edits(item: str, text: str) -> int:
        return decontamination.closest_passage([number[w] for w in item.split()], [number[w] for w in text.split()])[0]

    expected = {(t, i, fewest_edits(item, text)) for t, text in enumerate(texts) for i, item in enumerate(items)
                if fewest_edits(item, text) <= (int(0.2 * len(item.split())) if len(item.split()) >= 8 else 0)}
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = decontamination.find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == expected and 20 < len(expected) < 120


def test_item_without_its_first_words_is_found_at_the_very_start():
    item = prose(random.Random(8), 10)
    finder = decontamination.ItemFinder([(5, item)], 0.2)
    for missing in (1, 2):
        block = next(text_blocks(pa.array([" ".join(item.split()[missing:]), "other text"])))
        assert list(finder.find(block)) == [(0, 5, missing, 10, 0, 9 - missing)]


def test_measures_match_direct_counts(spark):
    rng = random.Random(4)
    # made-up texts with repeated passages, symbols and repeated lines
    texts = [None, "", " \n ", "a " * 30] + ["\n".join(" ".join(rng.choices("ab#|é", k=rng.randint(0, 9))) for _ in range(9)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "h") for i, t in enumerate(texts)], DOCS)
    for r in host_rules.judge(docs, "source").collect():
        text = texts[r.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(s) for s in "#|"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_mixture_keeps_all_documents_within_the_limit(spark):
    rows = [(i, "w " * 9, None if i < 1500 else "b" if i < 1900 else "c") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs, max_passes=3.0).select("row.*", "weight").collect()
    used = Counter(r.doc_id for r in mixed)
    assert set(used) == set(range(2000)) and max(used.values()) == 3
    for source in (None, "b", "c"):
        own = [r for r in mixed if r.source == source]
        assert len(own) / len(mixed) == pytest.approx(own[0].weight, abs=0.01)
    even = mixing.mix(docs, entropy=1.0).select("row.source").groupBy("source").count().collect()
    shares = np.array([r["count"] for r in even]) / sum(r["count"] for r in even)
    assert -(shares * np.log(shares)).sum() == pytest.approx(1.0, abs=0.02)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_reshard_moves_only_the_surplus(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, None if i % 97 == 0 else "é" * rng.randint(0, 400), "s") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan, shards = resharding.reshard(docs, F.when(F.col("doc_id") < 1500, 0).otherwise(F.col("doc_id") % 3), [1, 1, 1, 1],
                                      f"file://{tmp_path}/out")
    found = shards.select("row.doc_id", "size", "old_shard", "shard", "slot").collect()
    sizes, before, slots = Counter(), Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        before[r.old_shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == 3000 and max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    surplus = sum(max(0, size - sum(sizes.values()) / 4) for size in before.values())
    assert sum(plan.transfers.values()) == pytest.approx(surplus, rel=0.01)


@pytest.mark.parametrize("rows, shards", [(1, 4), (40, 4), (0, 4)])
def test_shards_that_fit_already_keep_all_their_rows(spark, tmp_path, rows, shards):
    docs = spark.createDataFrame([(i, "x" * 9, "s") for i in range(rows)], DOCS)
    plan, found = resharding.reshard(docs, F.col("doc_id") % shards, [1.0] * shards, f"file://{tmp_path}/out")
    placed = defaultdict(list)
    for r in found.collect():
        placed[r.shard].append(r.slot)
    assert sum(map(len, placed.values())) == rows and all(sorted(s) == list(range(len(s))) for s in placed.values())
    assert rows == 1 or not plan.transfers


def test_half_of_the_shards_move_and_large_blocks_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCK_BYTES", 500)
    docs = spark.createDataFrame([(i, "x" * 84, "s") for i in range(4000)], DOCS)
    # shards 0 and 1 have their size, 2 gives half of its rows to 3
    old = F.when(F.col("doc_id") < 1000, 0).when(F.col("doc_id") < 2000, 1).otherwise(2)
    plan, found = resharding.reshard(docs, old, [1.0] * 4, f"file://{tmp_path}/out")
    rows = found.select("row.doc_id", "shard", "slot").collect()
    assert plan.affected == {2, 3} and sorted(r.doc_id for r in rows) == list(range(4000)) and len(plan.blocks) > 4 * 64
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_each_participant_learns_its_own_turns(spark):
    # an invented talk between three, with a repeated delivery and missing values
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "psst"), (1, 4, "cat", "hi all"),
             (1, 4, "cat", "hi all"), (1, 5, "ann", "bye"), (2, None, None, "alone")]
    found = perspectives.rotate(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    learnt = {r.participant: [r.rendered[s.start:s.end] for s in r.learnt] for r in found}
    assert learnt == {"ann": ["hi<|end|>\n", "bye<|end|>\n"], "bob": ["<|end|>\n"], "cat": ["hi all<|end|>\n"]}
    assert next(r.rendered for r in found if r.participant == "bob") == (
        "<|system|>\nbe kind<|end|>\n<|user name=ann|>\nhi<|end|>\n<|assistant|>\n<|end|>\n<|user name=unknown|>\npsst<|end|>\n"
        "<|user name=cat|>\nhi all<|end|>\n<|user name=ann|>\nbye<|end|>\n")


def test_a_long_dialogue_is_rendered_whole(spark):
    # invented turns of two speakers
    turns = [(1, i, ("ann", "bob")[i % 2], f"t{i}") for i in range(3000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = perspectives.rotate(table).collect()
    assert sorted((r.participant, r.part, r.n_turns, len(r.learnt)) for r in found) == [("ann", 0, 3000, 1500), ("bob", 0, 3000, 1500)]
    assert all(r.rendered.count("<|end|>") == 3000 for r in found)
    assert perspectives.rotate(table.limit(0)).count() == 0


def test_parts_of_a_long_dialogue_keep_voices_instructions_and_what_is_answered(spark):
    # an invented talk in which cat speaks only at the start, with instructions that change later
    turns = [(1, 0, "system", "be kind"), (1, 1, "cat", "hi"), (1, 2, "ann", "a2"), (1, 3, "bob", "b3"), (1, 4, "ann", "a4"),
             (1, 5, "system", "be brief"), (1, 6, "bob", "b6"), (1, 7, "bob", "b7"), (1, 8, "ann", "a8")]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {(r.part, r.participant): r for r in perspectives.rotate(docs, turns_per_part=4, turns_before=1).collect()}
    assert set(found) == {(part, who) for part in range(3) for who in ("ann", "bob", "cat")}
    assert found[2, "ann"].rendered == ("<|system|>\nbe kind<|end|>\n<|system|>\nbe brief<|end|>\n<|user name=bob|>\nb7<|end|>\n"
                                        "<|assistant|>\na8<|end|>\n")
    learnt = {who: [r.rendered[s.start:s.end - 8] for part in range(3) for r in [found[part, who]] for s in r.learnt]
              for who in ("ann", "bob", "cat")}
    assert learnt == {"ann": ["a2", "a4", "a8"], "bob": ["b3", "b6", "b7"], "cat": ["hi"]}
    assert [found[part, "cat"].n_turns for part in range(3)] == [4, 4, 1] and "brief" not in found[0, "cat"].rendered
