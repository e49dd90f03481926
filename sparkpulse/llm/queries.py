"""Corpus jobs: each reads the tables of a folder and returns its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.llm import decontaminate, digest_index, language_spans, lattice_score, line_runs, personal_data, quality_outliers, repeated_spans, simhash, source_mix


def _fold(parts: int) -> Column:
    """A fixed split of the documents into equal parts by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group and SimHash fingerprint of every document."""
    found = simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after losing the lines that ten or more documents share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return line_runs.drop_common_lines(docs, min_docs=10).select(
        "doc_id", F.col("line_count").alias("n_lines"), F.col("dropped_lines").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.benchmark_overlap(docs, items, window=10).select(
        "doc_id", F.col("word_count").alias("n_words"), F.col("hit_words").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after losing the spans of 50 words that an earlier document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeated_spans.drop_repeated_spans(docs, window=50).select(
        "doc_id", F.col("word_count").alias("n_words"), F.col("removed_words").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Log-probability of every document under models learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (_fold(7) != 2).alias("training"))
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice_score.score_documents(docs, model).select(
        "doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), F.col("tokens").alias("n_tokens"),
        F.col("known_tokens").alias("n_known"), "train_tokens", "base_score", "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_spans.learn_languages(docs.where(_fold(5) != 0).select("text", "lang"))
    found = language_spans.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix with source weights 5, 2 and 1 takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return source_mix.mix_sources(docs, weights=(5, 2, 1), share=1.5, epochs=2).drop("text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_outliers.judge_quality(docs).select(
        "doc_id", F.col("words").alias("n_words"), "word_chars", F.col("symbols").alias("n_symbols"),
        F.col("duplicate_lines").alias("n_dup_lines"), F.col("repeated_words").alias("n_repeat_words"),
        "base_failed", "kept", "distance",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS], F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    found = digest_index.exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
