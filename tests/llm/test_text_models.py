"""Token counts, token records and word-pair scores against the tokenizer library and plain counting."""

from __future__ import annotations

import math
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from friendgraph.llm import kneser_ney, lm_scoring, quality_perplexity, token_counts, token_records
from friendgraph.llm.text_hash import hashed_words, text_blocks

# invented fragments that meet every rule of the tokenizer's splitting
FRAGMENTS = ["'", "'s", "'re", "ll", " ", "  ", "\n", "\t", " the", "The", "ing", "é", "ß", "中", "😀", "12", "٣", "_", "--", "!", ".",
             "\x1c", "\x85", "\xa0", "<|endoftext|>", "<|", "'S", "\r\n"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n)] + [None, "", "a" * 2000, "-" * 900, "x y" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(odd_texts(1500))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return token_counts.read_tokenizer("byte_bpe_50k.json")


def test_transducer_counts_as_the_library(docs, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    for row in docs.join(token_counts.count_tokens(docs, tokenizer), "doc_id").collect():
        text = row.text or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_unbroken_text_is_composed_from_chunk_maps(tokenizer):
    library, transducer, rng = Tokenizer.from_str(tokenizer), token_counts.CountingTransducer(tokenizer), random.Random(4)
    unbroken = ["".join(rng.choices("etaoinshrdlu", k=20_000)), "a" * 200_001, "-=" * 9_000, "ab" + "abc" * 5_000, "中文" * 3_000,
                "=" * 5_003, "".join(rng.choices(["the", "ing", "zq"], k=4_000))]
    texts = [t for text in unbroken for t in (text, " a few words ", text[1:3000])]
    raw = [t.encode() for t in texts]
    found = transducer.count(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert found.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_records_round_trip(docs, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    texts = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for row in token_records.encode_documents(docs, tokenizer).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_records_keep_a_given_order(docs, tokenizer):
    found = token_records.encode_documents(docs, tokenizer, [-F.col("doc_id")])
    ordered = [r.doc_id for r in found.orderBy("start").collect()]
    assert ordered == sorted(ordered, reverse=True) and token_records.encode_documents(docs.limit(0), tokenizer).count() == 0


def test_damaged_record_is_refused():
    record = bytearray(token_records.frame(b"abcd"))
    assert token_records.unframe(bytes(record)) == b"abcd"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_scores_match_direct_counts_and_predict_held_out_text(spark):
    rng = random.Random(5)
    follow = {w: rng.choices("abcdefghij", k=2) for w in "abcdefghij"}

    def walk() -> str:
        words = [rng.choice("abcdefghij")]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [walk() for _ in range(200)] + [None, "", "A  New\x0bwORD", "é É"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = lm_scoring.score_corpus(docs, F.col("doc_id") % 5 != 1).collect()

    def tokens(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]

    counts = Counter(t for i, text in enumerate(texts) if i % 5 != 1 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    for row in scored:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in scored if r.doc_id % 5 == 1 and r.doc_id < 200]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_longer_runs_of_words_match_direct_counts(spark, tmp_path, order):
    rng = random.Random(9)
    texts = [[*rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(0, 12)), "\n"] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t[:-1])) for i, t in enumerate(texts)], "doc_id long, text string")
    model = kneser_ney.train(docs.where("doc_id < 200"), "text", f"file://{tmp_path}/model", order)

    def runs(text: list[str], length: int) -> list[tuple[str, ...]]:
        padded = ["<"] * (length - 1) + text
        return [tuple(padded[i:i + length]) for i in range(len(text))]

    counts = {order: Counter(g for t in texts[:200] for g in runs(t, order))}
    for length in range(order - 1, 0, -1):
        plain = Counter(g for t in texts[:200] for g in runs(t, length))
        after = Counter(g[1:] for g in counts[length + 1])
        counts[length] = Counter({g: plain[g] if g[0] == "<" else after[g] for g in plain})

    def chance(gram: tuple[str, ...]) -> float:
        own, cut = counts[len(gram)], (0, *model.levels[len(gram) - 1].discounts)
        alike = [n for g, n in own.items() if g[:-1] == gram[:-1]]
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / (len(own) + 1)
        if not alike:
            return lower
        return (max(own[gram] - cut[min(own[gram], 3)], 0) + sum(cut[min(n, 3)] for n in alike) * lower) / sum(alike)

    for row in kneser_ney.score(docs, "text", ["doc_id"], model).collect():
        assert row.score == pytest.approx(sum(math.log10(chance(g)) for g in runs(texts[row.doc_id], order)), rel=1e-5)


def test_improbable_text_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(6)
    words = ["tree", "house", "river", "stone", "light", "cloud", "road", "field"]
    good = [" ".join(rng.choices(words, k=60)) for _ in range(600)]
    junk = [" ".join(f"{w}#{rng.randrange(99)}" for w in rng.choices(words, k=60)) for _ in range(20)]
    rows = [(i, t, "en" if i % 3 else None, 1.0) for i, t in enumerate([*good, *junk, None, " "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    judged = quality_perplexity.classify(docs, docs.where("doc_id < 500").select("doc_id")).select("row.*", "kept").collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert len(judged) == len(rows) and not kept & set(range(600, len(rows))) and len(kept) > 580
    assert quality_perplexity.classify(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_small_language_has_its_own_threshold(spark, monkeypatch):
    monkeypatch.setattr(quality_perplexity, "FITTED_PER_LANGUAGE", 100)
    rng = random.Random(10)
    words = {"en": ["tree", "house", "river", "stone"], "es": [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in "lnrs"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang) for i, lang in enumerate(["en"] * 4000 + ["es"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality_perplexity.classify(docs, docs.select("doc_id"), sample=400).select("row.lang", "threshold", "kept").collect()
    assert len({r.threshold for r in judged}) == 2
    assert sum(r.kept for r in judged if r.lang == "es") >= 190


def test_toxic_words_in_normal_prose_are_rejected(spark):
    rng = random.Random(11)
    words = ["tree", "house", "river", "stone", "light", "cloud", "road", "field"]
    texts = [rng.choices(words, k=80) for _ in range(700)]
    for text in texts[600:]:
        # made-up insults, with punctuation at their edges
        text[rng.randrange(80)] = rng.choice(["Grobnik", "grobnik,", "\"zlorp!\"", "zlorp"])
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    judged = quality_perplexity.classify(docs, docs.where("doc_id < 600").select("doc_id"),
                                         toxic=docs.where("doc_id between 600 and 649").select("doc_id"))
    kept = {r.doc_id for r in judged.where("kept").select("row.doc_id").collect()}
    assert not kept & set(range(600, 700)) and len(kept) > 580


def test_counts_beyond_32_bits_are_kept(tmp_path):
    folder = f"file://{tmp_path}"
    words = [np.array([1, 5], np.uint64), np.array([9, 9], np.uint64)]
    times = np.array([6_000_000_000, 7])
    rows = kneser_ney._dealt(words, 1, times)
    columns, names = kneser_ney._columns(rows)
    kneser_ney._merger(folder, 1, 2)(pa.Table.from_arrays(columns, names))
    stored = next(p for p in tmp_path.iterdir() if "counts" in p.name)
    assert sorted(np.fromfile(stored, np.uint64)) == [1, 6_000_000_000]


def test_scores_refuse_clashing_names_and_take_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5)], "doc_id long, text string, score double")
    with pytest.raises(ValueError, match="score"):
        lm_scoring.score_corpus(docs, F.lit(True), keep=("doc_id", "score"))
    assert lm_scoring.score_corpus(docs.limit(0), F.lit(True)).count() == 0


def test_leaving_punctuation_aside_takes_no_position_per_byte():
    rng = random.Random(5)
    words = ["".join(rng.choices("ab.-'", k=rng.randint(1, 9))) for _ in range(200_000)]

    def hashes(text: str, trim: bool) -> tuple[np.ndarray, int]:
        block = next(text_blocks(pa.array([text])))
        tracemalloc.start()
        found = hashed_words(block, trim=trim)[0]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, peak

    # a word of nothing but punctuation becomes empty, so only others can be written without their edges
    inner = [word for word in words if word.strip(string.punctuation)]
    hashes(" ".join(words), False)
    assert hashes(" ".join(inner), True)[0].tolist() == hashes(" ".join(w.strip(string.punctuation) for w in inner), False)[0].tolist()
    long_words = " ".join(["abcdefghijklmnopqrst"] * 100_000)
    assert hashes(long_words, True)[1] < 1.3 * hashes(long_words, False)[1]
