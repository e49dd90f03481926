"""Turns the raw ``documents`` table into a training mix, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpulse.llm import decontaminate, language_spans, line_runs, simhash, source_mix
from sparkpulse.llm.staging import staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in some language; those without a letter go."""
    model = language_spans.learn_languages(docs.select("text", "lang"))
    found = language_spans.identify_languages(docs, model, keep=tuple(docs.columns))
    return found.where(found.lang_pred != language_spans.UNKNOWN).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = line_runs.drop_common_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs, shingle=4, max_bits=4)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage of ten words."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.clean_documents(docs, items, window=10)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: sources at their target weights, each document once per epoch taken."""
    return source_mix.mixed_documents(docs, weights=(5, 2, 1), share=1.5, epochs=2)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", in_known_languages),
    ("line deduplication", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
