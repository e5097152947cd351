"""The corpus operators as jobs over a folder of tables.

Each function takes (spark, folder); ``folder`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars) and, where named, ``benchmark.parquet`` or
``labels.parquet``. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm import (
    decontaminate,
    jaccard_join,
    line_dedup,
    piece_transducer,
    quality_crf,
    quality_rules,
    substring_dedup,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from assetlens.llm.common import stored
from assetlens.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage and how much of it matches."""
    return decontaminate.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of three or more lines that an earlier one has."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and sum up each document's ids."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def piece_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, with a check that they decode to its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = piece_transducer.encode_pieces(docs, _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def line_field_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labels."""
    return quality_crf.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = quality_rules.with_measures(docs).select(F.struct("row.doc_id", "row.lang").alias("row"), "measures")
    judged = quality_rules.judge_quality(stored(measured, "measures"), _table(spark, folder, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged.select("row.doc_id", *[f"measures.{name}" for name in names], "kept", "measures.junk")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or by others."""
    found = jaccard_join.jaccard_groups(_table(spark, folder, "documents"), n_words=4, percent=85)
    return found.drop("text_key")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once every stretch of 200 bytes that occurs elsewhere is cut."""
    cleaned = substring_dedup.remove_repeated_stretches(_table(spark, folder, "documents"))
    return substring_dedup.removal_digests(cleaned)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover the same bytes of each document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), *files)


def toxicity_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from two thirds of the labels."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
