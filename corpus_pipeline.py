"""Turn raw documents into token files for training, stage by stage.

Each stage works on all that the one before it kept, and its result is written before
the next one starts, so a lost executor or a stopped run never repeats finished stages' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm import decontamination, mixing, quality_perplexity, simhash, token_counts, token_records
from friendgraph.session import fresh_path


def keep_probable_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents and those whose perplexity under a model of trusted text is too high for their language."""
    judged = quality_perplexity.classify(docs, quality_perplexity.trusted_ids(spark, data_dir),
                                         toxic=quality_perplexity.toxic_ids(spark, data_dir))
    return judged.where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, changed or not."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Even out the sources: every document once, those of small sources up to twice.

    The rows are in the mixture's order: pass after pass, each through the blocks of all sources.
    """
    return mixing.mix(docs).orderBy("pass", "place", F.xxhash64("row.doc_id")).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as binary records of token ids; a row describes each record.

    The records keep the order in which the stage before wrote its rows: that of its part files, and of the rows in them.
    So `docs` has to be read from Parquet files.
    """
    written = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return token_records.encode_documents(docs, token_counts.read_tokenizer("byte_bpe_50k.json"), written)


STAGES = [
    ("quality", keep_probable_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and describe the records written."""
    folder = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
