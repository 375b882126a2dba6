"""The corpus jobs over a folder of tables: each reads its table whole and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm import (
    byte_bpe,
    decontaminate,
    importance,
    language,
    language_model,
    minhash,
    packing,
    quality_model,
    quality_rules,
    secrets,
    token_edits,
    url_filter,
    whitening,
)
from probelens.sources.tables import table_path

# File of the byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names.
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int, key: str = "doc_id") -> Column:
    """The fold of a row, by the checksum of its key; models are tested on one fold and learn from the others."""
    return F.crc32(F.col(key).cast("string")) % folds


def _byte_ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = language.train_language_model(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def predicted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from four fifths of the labelled documents."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _fold(5) == 0
    model = quality_model.train_quality_model(docs, labels.where(~held_out))
    predicted = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many benchmark items."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = (F.size("hits") / 2).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded texts."""
    coded = byte_bpe.round_trip(_table(spark, folder, "documents"), _byte_ranks())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by two-word shingles, and whether it stays."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"), width=2)
    return found.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and the verdict of the host-level rules."""
    judged = quality_rules.judge_by_host(_table(spark, folder, "documents"))
    return judged.select("doc_id", *quality_rules.MEASURES, F.col("failed").alias("base_failed"), "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and a digest for the basic kinds, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    basic = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked, and by which site rule."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is to a model and by word counts, learned from six sevenths of them."""
    held_out = _fold(7) == 2
    scored = language_model.score_texts(_table(spark, folder, "documents"), _byte_ranks(), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokens_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document before and after its repeated lines are dropped."""
    return token_edits.count_after_edits(_table(spark, folder, "documents"), _byte_ranks())


def draw_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words are like those of the benchmark."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each embedding; a deviation too large for a long is null."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of which training sequence of 2048 tokens each document's pieces take."""
    return packing.pack(_table(spark, folder, "documents"), _byte_ranks()).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("sequence").alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"),
    )
