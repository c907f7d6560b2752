"""Reject documents that a language model of trusted text finds improbable, and toxic ones.

A Kneser-Ney model is counted from a sample of documents that people marked as
good. Its count shards are joined to every whole document, which gives the
document's perplexity. A document is rejected when that lies above a high
quantile of the perplexities of trusted documents in its own language that the
model was not trained on.

Toxic words in otherwise normal prose hardly change a text's perplexity. So word counts of
documents that people marked as toxic are held against those of trusted ones, and a document
is also rejected for a single word that is far more usual in toxic text than any word of
nearly all trusted documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm import kneser_ney
from friendgraph.session import fresh_path

TRUSTED_DOCUMENTS = 16_000
QUANTILE = 0.995
FITTED_PER_LANGUAGE = 4_000
LEAST_PER_LANGUAGE = 50
PRIOR_TOKENS = 20
ORDER = 3


def _evened(mean: F.Column) -> F.Column:
    """Log10 perplexity per token, drawn to the trusted mean as if by PRIOR_TOKENS
    more tokens, so a few odd words do not condemn a short text."""
    return (PRIOR_TOKENS * mean - F.col("score")) / (PRIOR_TOKENS + F.col("n_tokens"))


def _drawn(named: DataFrame, keys: DataFrame, folder: str, sample: int, most: float) -> DataFrame:
    """The keys (column id) that documents have, with lang and fit: whether a model is to be counted from them.

    Of each language as large a share is drawn as of all, or FITTED_PER_LANGUAGE documents if that is more,
    but at most the share `most`.
    """
    (named.select("id", "lang").join(keys, "id", "left_semi").groupBy("id").agg(F.min("lang").alias("lang"))
     .write.parquet(folder))
    known = named.sparkSession.read.parquet(folder)
    share = F.greatest(F.lit(sample / max(known.count(), 1)), FITTED_PER_LANGUAGE / F.col("n"))
    share = F.least(share, F.lit(most))
    # one row per language
    shares = known.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n")).select("of", share.alias("share"))
    return (known.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("of")))
            .select("id", "lang", (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).alias("fit")))


def classify(docs: DataFrame, trusted: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
             toxic: DataFrame | None = None, sample: int = TRUSTED_DOCUMENTS, quantile: float = QUANTILE) -> DataFrame:
    """Judge every document: columns row (all input columns), n_tokens, log_perplexity, threshold, toxicity,
    toxicity_threshold, kept.

    `trusted` holds the keys of good documents. About `sample` of them fit the model, with more of small
    languages (see _drawn); all others set the thresholds. `toxic` holds the keys of toxic documents, from which
    words are counted in the same way; without any, toxicity is 0.
    Languages with under 50 documents for the threshold, and a null language,
    use the quantile over all languages. A text without words is rejected. With no
    trusted document there is nothing to measure by, and all texts with words are kept.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "trusted-text")
    named = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    good = _drawn(named, trusted.select(F.col(key).alias("id")), f"{folder}/trusted", sample, 0.8)
    # a number of keys bounded by the languages
    named.join(F.broadcast(good.where("fit").select("id")), "id").write.parquet(f"{folder}/sample")
    model = kneser_ney.train(spark.read.parquet(f"{folder}/sample"), "text", f"{folder}/model", ORDER)
    bad = trusted.limit(0) if toxic is None else toxic
    bad = _drawn(named, bad.select(F.col(key).alias("id")), f"{folder}/toxic", sample, 1.0).where("fit").select("id")
    named.join(F.broadcast(bad), "id").write.parquet(f"{folder}/toxic-sample")
    words = tuple(kneser_ney.train(spark.read.parquet(f"{folder}/{name}"), "text", f"{folder}/{name}-words", 1, trim=True)
                  for name in ("toxic-sample", "sample"))

    # scored before they are picked out, so that no text is shuffled
    (kneser_ney.score(named, "text", ["id", "lang"], model, contrast=words).join(good.where("not fit").select("id"), "id", "left_semi")
     .write.parquet(f"{folder}/held-out"))
    held = spark.read.parquet(f"{folder}/held-out")
    mean = held.agg(-F.sum("score") / F.sum("n_tokens")).first()[0] or 0.0
    held = held.withColumn("level", _evened(F.lit(mean)))
    limits = [F.percentile_approx(name, quantile, 10_000).alias(f"{name}_limit") for name in ("level", "contrast")]
    overall = held.agg(*limits).first()
    # one row per language
    levels = (held.where("lang is not null").groupBy(F.col("lang").alias("__lang"))
              .agg(*limits, F.count("*").alias("n"))
              .where(F.col("n") >= LEAST_PER_LANGUAGE).drop("n"))

    scored = kneser_ney.score(docs.select(F.struct("*").alias("row")), text, ["row"], model, inside="row", contrast=words)
    threshold, most_toxic = (F.coalesce(name, F.lit(overall[name]).cast("double")) for name in ("level_limit", "contrast_limit"))
    level = _evened(F.lit(mean))
    usual = F.coalesce((level <= threshold) & (F.col("contrast") <= most_toxic), F.lit(True))
    return (scored.join(F.broadcast(levels), F.col("row")[lang] == F.col("__lang"), "left")
            .select("row", "n_tokens", level.alias("log_perplexity"), threshold.alias("threshold"), F.col("contrast").alias("toxicity"),
                    most_toxic.alias("toxicity_threshold"), ((F.col("n_tokens") > 1) & usual).alias("kept")))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def toxic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as toxic."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document: doc_id, lang, n_tokens, log_perplexity, threshold, kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = classify(docs, trusted_ids(spark, data_dir), toxic=toxic_ids(spark, data_dir))
    return judged.select("row.doc_id", "row.lang", "n_tokens", "log_perplexity", "threshold", "kept")
