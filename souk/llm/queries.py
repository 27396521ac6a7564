"""Named corpus queries, each over whole tables below a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import boilerplate, fingerprints, infilling, language_id, language_model, licences, near_duplicates, packing, quality, tiling
from souk.llm.token_counts import count_tokens


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Log10 probability of every document under the recurrent language model."""
    return language_model.score_corpus(read(spark, source, "documents"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Documents that contain a benchmark item, in its order or not."""
    return tiling.find_leaks(read(spark, source, "documents"), read(spark, source, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return boilerplate.drop_boilerplate(read(spark, source, "documents"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from heuristics that vote."""
    return quality.judge_quality(read(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document's text."""
    return language_id.identify_languages(read(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(read(spark, source, "documents"), tokenizer_file())


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices found in documents."""
    return licences.find_licences(read(spark, source, "documents"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, source, "documents"), width=2)


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return fingerprints.fingerprint_edits(read(spark, source, "documents"))


def infilling_texts(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle text and of its restored text."""
    made = infilling.restore_texts(infilling.fill_in_middle(read(spark, source, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Number of tokens of every document under the byte-level tokenizer."""
    return count_tokens(read(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json"))
