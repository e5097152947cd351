"""Alerts raised as enrollment records arrive: ghost devices and unknown users.

Each micro-batch is joined to the static tables inside ``foreachBatch``. The
batch is counted first; when it is small (the usual case) it becomes the
broadcast build side of the join, so the large static table is scanned but
never shuffled per micro-batch. A large batch falls back to a shuffle join.
Alerts are written under their batch id, so a restarted batch replaces its
earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.schemas import INACTIVE_STATUSES, STG_ENROLLMENT_SCHEMA
from assetlens.streaming.common import BATCH_COL, read_batches, run_until_done, write_batch

BROADCAST_BATCH_ROWS = 1_000_000


def enrollment_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Enrollment Parquet files of ``landing_dir`` as a stream with the declared schema."""
    return (
        spark.readStream.schema(STG_ENROLLMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def small_batch(batch: DataFrame, limit: int = BROADCAST_BATCH_ROWS) -> bool:
    """True when the batch has at most ``limit`` rows, a proven bound for broadcasting it."""
    return batch.limit(limit + 1).count() <= limit


def ghost_alerts(batch: DataFrame, assets_clean: DataFrame) -> DataFrame:
    """One alert per pairing of an enrollment with a stored, retired or lost asset of the same serial."""
    inactive = assets_clean.where(F.col("asset_status").isin(*INACTIVE_STATUSES)).select(
        "serial_number", "asset_status", "device_category"
    )
    e = batch.select("serial_number", F.col("Primary_User").alias("enrolled_user"))
    joined = inactive.join(F.broadcast(e), "serial_number") if small_batch(e) else e.join(inactive, "serial_number")
    return joined.select("serial_number", "asset_status", "device_category", "enrolled_user")


def unknown_user_alerts(batch: DataFrame, employees: DataFrame) -> DataFrame:
    """One alert per enrollment whose user is NULL or on no roster row (status ignored)."""
    roster = employees.select(F.col("Employee_ID").alias("Primary_User"))
    cols = ["serial_number", "Primary_User", "Entra_Join_Type", "OS"]
    e = batch.select(*cols)
    if small_batch(e):
        users = e.select("Primary_User").where(F.col("Primary_User").isNotNull()).distinct()
        known = roster.join(F.broadcast(users), "Primary_User", "left_semi").distinct()
        alerts = e.join(F.broadcast(known), "Primary_User", "left_anti")
    else:
        alerts = e.join(roster.distinct(), "Primary_User", "left_anti")
    # A join on a named column puts that column first; keep the record's own order.
    return alerts.select(*cols)


def run_alerts(stream: DataFrame, build, output_path: str, checkpoint_path: str):
    """Append ``build(batch)`` of every micro-batch to ``output_path`` exactly once.

    Runs until the files available now are consumed; call again after a stop
    or when new files arrive.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(build(batch), output_path, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_until_done(query)
    return query


def emitted_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """All alerts emitted so far."""
    return read_batches(spark, output_path).drop(BATCH_COL)
