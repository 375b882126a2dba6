"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Bad texts go, then all but one of each group of near-duplicates, then documents with benchmark
passages; secrets are masked, and what is left is encoded. Each stage's result is written as
Parquet and read again by the next, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm import byte_bpe, decontaminate, minhash, quality_model, secrets
from probelens.llm.queries import BYTE_VOCABULARY
from probelens.session import work_path
from probelens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to the labelled ones, holds to be bad."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality_model.train_quality_model(docs, labels)
    return quality_model.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, by five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), whole=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one wrote."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
