"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns the
documents it keeps itself; the last one returns the mix. The stages are:

1. language: documents whose language cannot be told go.
2. repeated lines: line runs that an earlier document has go.
3. near duplicates: one document of each class stays.
4. benchmark overlap: documents with benchmark passages go.
5. source mix: how often to take each document to meet the sources' weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.benchmark_overlap import benchmark_overlap
from stockflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from stockflow.llm.mixing import mix_sources
from stockflow.llm.near_duplicates import near_duplicates
from stockflow.llm.repeated_lines import remove_repeated_lines
from stockflow.llm.tables import read_table, written


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, told from the labelled ones.

    Texts without a letter go, null and empty ones among them, and so do those
    that fit two languages about equally.
    """
    found = identify_language(_whole(docs), fit_language_model(docs), carry=["document"])
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier one has; those with nothing left go."""
    left = remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != "")).drop("removed_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    # The list of ids grows with the corpus, so it is not for broadcasting.
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with the benchmark."""
    found = benchmark_overlap(_whole(docs), read_table(spark, sf_dir, "benchmark"), carry=["document"])
    return found.where("n_hit = 0").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and repeats."""
    return mix_sources(docs)


def _whole(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the whole row beside them, which saves a join afterwards."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


STAGES = [
    ("language", keep_known_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark overlap", drop_benchmark_overlap),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
