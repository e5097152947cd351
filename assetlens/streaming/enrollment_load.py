"""Incremental load of enrollment extract files from a landing folder."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.schemas import STG_ENROLLMENT_SCHEMA
from assetlens.sources.csv import NA_TOKENS, header_columns, literal_path
from assetlens.streaming.common import BATCH_COL, read_batches, run_until_done, write_batch

CORRUPT = "_corrupt_record"
FILE = "_source_file"
HEADER_CHECK_THREADS = 16
# Columns under which Spark lists files; the content is never selected, so never read.
LISTING = "path string, modificationTime timestamp, length long, content binary"


def _typed_enrollment(df: DataFrame) -> DataFrame:
    """Declared types from text; adds ``_bad`` for rows and values that do not parse."""
    cols, bad = [], F.col(CORRUPT).isNotNull()
    for field in STG_ENROLLMENT_SCHEMA.fields:
        text = F.col(field.name)
        value = F.when(text.isNull() | (text == "") | text.isin(*NA_TOKENS), F.lit(None)).otherwise(text)
        if field.dataType.typeName() == "boolean":
            typed = F.when(value == "True", F.lit(True)).when(value == "False", F.lit(False))
            bad = bad | (value.isNotNull() & typed.isNull())
        else:
            typed = value
        cols.append(typed.cast(field.dataType).alias(field.name))
    return df.select(*cols, FILE, bad.alias("_bad"))


def _read_alike(spark: SparkSession, columns: tuple[str, ...], paths: list[str]) -> DataFrame:
    """Rows of files that share one header, bound to the declared columns by name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, CORRUPT)])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv([literal_path(p) for p in paths])
    )
    return _typed_enrollment(raw.withColumn(FILE, F.col("_metadata.file_path")))


def start_enrollment_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    rejects_path: str,
    checkpoint_path: str,
    files_per_batch: int = 100,
):
    """Start loading new CSV files of ``landing_dir`` into ``table_path``.

    The stream delivers the names of new files, at most ``files_per_batch`` at a
    time. Each file is read as the batch reader does: columns are bound by the
    file's own header, in any order, and quoted fields may hold line breaks. A
    file with a malformed row, an unparsable value or a header that lacks a
    declared column is rejected whole and listed in ``rejects_path``, also when
    it has no records; the records of the other files are appended to the staging
    table. Files of zero bytes are passed over. Batches are written under their id, so a restarted batch replaces its
    earlier attempt, and the checkpoint guarantees each file is processed once.
    Runs until the files present now are loaded; call again to pick up more.
    """
    declared = STG_ENROLLMENT_SCHEMA.fieldNames()
    arrived = (
        spark.readStream.format("binaryFile")
        .schema(LISTING)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("path", F.col("_metadata.file_path").alias(FILE))
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.collect()
        with ThreadPoolExecutor(max_workers=HEADER_CHECK_THREADS) as pool:
            headers = list(pool.map(lambda f: tuple(header_columns(spark, f["path"])), files))
        alike, wrong = defaultdict(list), []
        for file, columns in zip(files, headers):
            if set(declared) <= set(columns):
                alike[columns].append(file["path"])
            else:
                wrong.append((file[FILE],))
        bad_files = spark.createDataFrame(wrong, f"{FILE} string")
        if alike:
            typed = reduce(DataFrame.unionByName, [_read_alike(spark, c, paths) for c, paths in alike.items()]).persist()
            bad_files = bad_files.unionByName(typed.where("_bad").select(FILE).distinct())
            good = typed.join(F.broadcast(bad_files), FILE, "left_anti").drop("_bad", FILE)
            write_batch(good, table_path, batch_id)
        write_batch(bad_files.withColumnRenamed(FILE, "file"), rejects_path, batch_id)
        if alike:
            typed.unpersist()

    query = (
        arrived.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return query


def loaded_enrollment(spark: SparkSession, table_path: str) -> DataFrame:
    """The staging rows loaded so far, in the declared schema."""
    return read_batches(spark, table_path, STG_ENROLLMENT_SCHEMA).drop(BATCH_COL)


def rejected_files(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The files rejected so far."""
    return read_batches(spark, rejects_path).select("file").distinct()
