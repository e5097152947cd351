"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt."""
    df.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed micro-batches written by :func:`write_batch`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())]))
    return reader.option("basePath", path).parquet(path)


def run_until_done(query) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
