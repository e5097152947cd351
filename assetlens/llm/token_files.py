"""Store the token ids of a corpus as Parquet files that can be read in part.

Each row holds a document's ids as a list, in ascending order of document id over
all files. The ids are dictionary-encoded; ids and positions of documents use delta
encoding. Small row groups and pages, with their minima and maxima in the page
index, let a reader fetch a range of documents, or only the lengths, without
touching the rest.

NULL and empty texts hold the end token alone. NULL document ids come first, and
rows with equal ids follow each other by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.llm.byte_bpe import encode_texts, encode_words
from assetlens.llm.units import TokenTable, UnitStore, byte_bpe_unit_lists, grouped_by_size, id_lists, kept_by_worker

# Known words of a worker, and texts whose words are looked up together.
STORE_BYTES = 16 << 20
GROUP_CHARS = 8 << 20
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text with the tokenizer file ``tokenizer``, add ``end_id`` and write to ``path``."""

    def make_stores() -> tuple[UnitStore, TokenTable]:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer)
        first = UnitStore(lambda units: encode_texts(library, units), max_bytes=STORE_BYTES)
        return first, TokenTable(lambda units: encode_words(library, units), STORE_BYTES)

    def encoded(texts: list[str]) -> pa.ListArray:
        """The ids of each text with the end token."""
        first, later = kept_by_worker(("token files", tokenizer), make_stores)
        split = byte_bpe_unit_lists(texts)
        begins = split.offsets.to_numpy().astype(np.int64)
        is_first = np.zeros(begins[-1], bool)
        is_first[begins[:-1]] = True
        starts = [ids for (ids,) in first.encoded([[unit] for unit in split.values.filter(pa.array(is_first)).to_pylist()])]
        words = split.values.filter(pa.array(~is_first)).dictionary_encode()
        known = pa.concat_arrays([later.ids_of(words.dictionary), id_lists([*starts, np.array([end_id], "<i4").tobytes()])])
        # Where the ids of each unit stand in ``known``; the end token, its last entry, follows each text.
        places = np.empty(len(is_first), np.int64)
        places[~is_first] = words.indices.to_numpy()
        places[is_first] = len(words.dictionary) + np.arange(len(texts))
        ids = known.take(pa.array(np.insert(places, begins[1:], len(known) - 1)))
        edges = ids.offsets.to_numpy()[begins + np.arange(len(begins))]
        return pa.ListArray.from_arrays(pa.array(edges), ids.values)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            at = 0
            for texts in grouped_by_size(batch.column(2), GROUP_CHARS):
                tokens = encoded(texts)
                offsets = tokens.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(1).slice(at, len(texts)),
                        pa.array(offsets[:-1] + position),
                        pa.array(np.diff(offsets)),
                        tokens,
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
                )
                at += len(texts)
                position += int(offsets[-1])

    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, start_in_part long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(encode, schema).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens); ``start`` counts the ids of all documents before."""
    rows = spark.read.parquet(path)
    # One row per written part; their number follows the writer's tasks, not the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start_in_part") + F.col("offset")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(rows: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets = lists.offsets.to_numpy().astype(np.int64) * 4
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        check, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )
