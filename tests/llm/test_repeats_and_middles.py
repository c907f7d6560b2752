"""Repeated passages, fill-in-middle and whitening against direct computation on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from friendgraph.llm import fill_in_middle, repeated_passages, whitening

DOCS = "doc_id long, text string"


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    """Words, removed words and the rest of each text, by looking at every window."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def woven_texts(rng: random.Random, length: int) -> list[str | None]:
    """Texts that share pieces of all sizes, with periodic, odd and repeated ones."""
    base = [[rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(rng.randint(20, 300))] for _ in range(12)]
    texts: list[str | None] = [None, "", " \n\t", "a " * 100, "a " * length, "é ü " * 60, "one\x0btwo"]
    for _ in range(100):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(base)
            at = rng.randrange(len(source))
            words += source[at:at + rng.randint(1, 2 * length + 20)]
            words += [str(rng.random()) for _ in range(rng.randint(0, 10))]
        texts.append("  ".join(words))
    return texts + texts[10:14] + [" ".join(base[0] * 200)]


@pytest.mark.parametrize("length", [1, 5, 35, 80])
def test_repeats_are_cut_as_by_looking_at_every_window(spark, length):
    texts = woven_texts(random.Random(length), length)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    found = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.drop_repeats(docs, ["doc_id"], length=length).collect()}
    assert found == dict(enumerate(without_repeats(texts, length)))


def test_repeats_with_null_keys_clashing_names_and_no_rows(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    rows = [(None, f"x {passage} y", 1), (None, f"{passage} z", 2), (3, "short", 3), (3, "short", 3)]
    docs = spark.createDataFrame(rows, "id long, text string, n_words int")
    found = repeated_passages.drop_repeats(docs, length=10)
    assert sorted((r.row.n_words, r.kept_text) for r in found.collect()) == [(1, "x y"), (2, "z"), (3, "short"), (3, "short")]
    assert repeated_passages.drop_repeats(docs.limit(0), length=10).count() == 0


FRAGMENTS = ["\n", "\n\n", "a", "bcd", "é", "中", "😀", " ", "\r", "<", "<S", "S>", "<M", "<P>"]


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")])
def test_middles_are_cut_and_restored_exactly(spark, unit, pattern):
    rng = random.Random(2)
    texts = [None, "", "\n", "x", "a long line\n" * 50_000]
    texts += ["".join(rng.choices(FRAGMENTS, weights=[9] * 13 + [1], k=rng.randint(0, 30))) for _ in range(1000)]
    docs = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], DOCS).repartition(3)
    moved = fill_in_middle.rearrange(docs, unit=unit, percent=80)
    forms = Counter()
    for row in moved.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect():
        text = row.row.text or ""
        digest = hashlib.sha256(f"7:{'' if row.row.doc_id is None else row.row.doc_id}".encode()).hexdigest()
        one, two, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        units = re.findall(pattern, text)
        low, high = sorted(h % (len(units) + 1) for h in (one, two))
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        if not text or chosen % 100 >= 80 or any(m in text for m in ("<P>", "<S>", "<M>")):
            expected = ("plain", None, None, text)
        elif order % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output, row.back) == (len(units), *expected, text)
        forms[row.form] += 1
    assert sum(forms.values()) == len(texts) and len(forms) == 3
    assert fill_in_middle.rearrange(docs.limit(0), unit=unit).count() == 0


def direct_whitening(x: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Whitened rows and eigenvalues from the full covariance of the distinct rows."""
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return (x - mean) @ vectors / np.sqrt(values), values


@pytest.mark.parametrize("spectrum", [np.ones(40), np.geomspace(9, 0.01, 40), np.r_[5.0, 4.0, np.ones(38)]])
def test_whitened_vectors_match_the_full_covariance(spark, spectrum):
    rng = np.random.default_rng(4)
    values = rng.standard_normal((400, 40)) * np.sqrt(spectrum)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([values, values[:30]]))]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [1.0]), (904, [float("inf")] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    fitted, found = whitening.whiten(table, components=8)
    got = {r.row.vec_id: r for r in found.collect()}
    assert sorted(got) == list(range(430)) and fitted.n == 400 and fitted.identity_error < 1e-12
    x = np.floor(np.array([v for _, v in rows]) * 64).astype(np.int64) + 1_000_000
    expected, eigenvalues = direct_whitening(x, 8)
    whitened = np.array([got[i].whitened for i in range(430)])
    assert np.allclose(fitted.values, eigenvalues, rtol=1e-12)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-8)
    away = 400 * x - np.unique(x, axis=0).sum(axis=0)
    assert [int(got[i].deviation) for i in range(430)] == [sum(int(a) ** 2 for a in row) for row in away]


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, whitened int")
    fitted, rows = whitening.whiten(one)
    assert fitted.n == 1 and [(r.whitened, r.deviation) for r in rows.collect()] == [([], 0), ([], 0)]
    line = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(9)], "vec_id long, embedding array<double>")
    assert [len(r.whitened) for r in whitening.whiten(line)[1].collect()] == [1] * 9
    fitted, rows = whitening.whiten(one.limit(0))
    assert fitted is None and rows.count() == 0
