"""Score every document with a language model counted from the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm import kneser_ney
from friendgraph.llm.shared_files import remove_folder
from friendgraph.session import fresh_path

ORDER = 2


def score_corpus(docs: DataFrame, train: F.Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 order: int = ORDER) -> DataFrame:
    """Train on the rows where `train` holds and score all rows, each word by the `order` - 1 words before it.

    Two words keep the model at about three times the size of the texts; each further word adds about four times more.
    Returns `keep`, the columns of `kneser_ney.score`, and train_tokens; `keep` can hold none of those names. Null
    texts count as empty: one token, the end. Equal texts get equal scores. An empty table gives an empty result, and
    texts of any length are scored whole.
    The stored model is removed once all scores are saved.
    """
    clash = {*kneser_ney.SCORED.names, "train_tokens"} & set(keep)
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)}: the scores have these names")
    folder = fresh_path(docs.sparkSession, "word-runs")
    model = kneser_ney.train(docs.where(train), text, folder, order)
    scored = kneser_ney.score(docs, text, list(keep), model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    scored = scored.checkpoint(eager=True)
    remove_folder(folder)
    return scored


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in five, chosen by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return (score_corpus(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
