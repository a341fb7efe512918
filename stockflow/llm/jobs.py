"""Corpus jobs: each reads its tables under a folder and returns one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.alignment import align_tokens, default_piece_file, read_pieces
from stockflow.llm.benchmark_overlap import benchmark_overlap
from stockflow.llm.byte_pairs import decode_texts, default_byte_pair_file, encode_texts, read_byte_pairs
from stockflow.llm.html_text import extract_main_text
from stockflow.llm.language import fit_language_model, identify_language
from stockflow.llm.language_model import fit_language_model as fit_word_model
from stockflow.llm.language_model import score_documents
from stockflow.llm.mixing import mix_sources
from stockflow.llm.near_duplicates import near_duplicates
from stockflow.llm.quality import clean_lines
from stockflow.llm.repeated_lines import remove_repeated_lines
from stockflow.llm.repeated_passages import remove_repeated_passages
from stockflow.llm.tables import read_table
from stockflow.llm.tokens import count_tokens, default_vocabulary_file, read_vocabulary


def held_out(folds: int) -> Column:
    """Documents kept from training: those whose id's checksum has remainder 2."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures and the keep-or-reject verdict of every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("clean_text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.where(~held_out(4)))
    return identify_language(documents, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_tokens(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number of tokens of every document; the vocabulary file defaults to one in the folder TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(vocabulary_file or default_vocabulary_file()))


def encoded_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document and the text they decode to, as digests; the vocabulary file defaults as above."""
    vocabulary = read_byte_pairs(vocabulary_file or default_byte_pair_file())
    decoded = decode_texts(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str, first_file: str | None = None, second_file: str | None = None) -> DataFrame:
    """How a byte-level tokenizer's tokens of every document align with a piece model's; both files default as above."""
    first, second = read_byte_pairs(first_file or default_byte_pair_file()), read_pieces(second_file or default_piece_file())
    return align_tokens(read_table(spark, folder, "documents"), first, second)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and a digest of the items matched."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document has."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model learnt from six sevenths of them."""
    documents = read_table(spark, folder, "documents")
    model = fit_word_model(documents.where(~held_out(7)))
    return score_documents(documents, model).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere, as figures and a digest."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
