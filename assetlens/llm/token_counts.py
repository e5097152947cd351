"""Count the tokens of whole texts without keeping the tokens.

NULL texts are empty and have no tokens; nothing is truncated. The model adds no
begin or end tokens, and its control strings inside a text are ordinary text.
Repeated rows are counted each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.llm.common import text_of
from assetlens.llm.units import UnitStore, grouped_by_size, kept_by_worker, piece_units


def token_counts(
    docs: DataFrame, model: str, token_limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) by the SentencePiece model file ``model``."""

    def make_store() -> UnitStore:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        return UnitStore(lambda units: [len(ids) for ids in processor.encode(units, num_threads=1)], lambda count: 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_by_worker(("token counts", model), make_store)
        for batch in batches:
            counts = []
            for texts in grouped_by_size(batch.column(1)):
                counts += map(sum, known.encoded([piece_units(text) for text in texts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.octet_length(text_of(text_col)).cast("long").alias("n_bytes"),
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)
