"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``run`` applies all stages to the documents of a folder. Each stage reads what the one
before wrote. All but the last return the columns of the documents table.

Rows with a NULL id are documents like others. Of rows that repeat both id and text one
stays, unless they have no words. A table without rows gives one without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm import decontaminate, jaccard_join, line_dedup, piece_transducer, quality_rules
from assetlens.llm.common import stored, text_key, text_of


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = stored(quality_rules.with_measures(docs), "measures")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_rules.judge_quality(measured, labels).where("kept").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document has.

    A document that consists of such passages stays, with an empty text.
    """
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep one row, that with the smallest id.

    Documents without words are not copies of each other and all stay.
    """
    groups = jaccard_join.jaccard_groups(docs).where("n_shingles > 0")
    found = groups.groupBy("doc_id", "text_key").agg(F.min("leads").alias("leads"), F.count("*").alias("rows"))
    marked = stored(found.where("not leads or rows > 1"), "marked")
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("id"),
        text_key(text_of("text")).alias("key"),
    )

    def same_document(rows: DataFrame):
        return packed["id"].eqNullSafe(rows["doc_id"]) & (packed["key"] == rows["text_key"])

    alone = packed.join(marked, same_document(marked), "left_anti").select("row")
    repeated = marked.where("leads")
    one_of_each = packed.join(repeated, same_document(repeated)).groupBy("id", "key").agg(F.first("row").alias("row"))
    return alone.union(one_of_each.select("row")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return piece_transducer.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
