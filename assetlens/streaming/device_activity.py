"""Check-ins and devices per hour of event time, counted while the records stream in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.sources.catalog import qualified, replace_table
from assetlens.streaming.common import read_batches, run_until_done, write_batch

CHECKIN_SCHEMA = (
    "checkin_id bigint, serial_number string, signed_in_user string, checked_in_at timestamp_ntz, received_at timestamp_ntz"
)
MAX_LATENESS = "INTERVAL 24 HOURS"


def checkin_stream(spark: SparkSession, landing: str, files_per_batch: int = 100) -> DataFrame:
    """Check-in records from the Parquet files that arrive in ``landing``."""
    return spark.readStream.schema(CHECKIN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def with_rejection(checkins: DataFrame) -> DataFrame:
    """Add ``reason``: 'clock' for a missing or future event time, 'late' after 24 hours, else NULL."""
    happened, received = F.col("checked_in_at"), F.col("received_at")
    wrong_clock = happened.isNull() | (happened > received)
    late = received > happened + F.expr(MAX_LATENESS)
    return checkins.withColumn("reason", F.when(wrong_clock, "clock").when(late, "late"))


def count_activity(
    spark: SparkSession, stream: Callable[[], DataFrame], counts_path: str, quarantine_path: str, checkpoint_path: str
) -> None:
    """Count the records that ``stream`` has now; call again to go on with new ones.

    Copies of a check-in carry the same arrival time, so ids are remembered only until
    the stream has moved an hour past it, which bounds the state. Each batch stores one
    row per hour and serial under its id, and its rejected records likewise, so a batch
    that runs again replaces its first attempt.
    """
    once = (
        stream()
        .withColumn("_arrived", F.col("received_at").cast("timestamp"))
        .withWatermark("_arrived", "1 hour")
        .dropDuplicatesWithinWatermark(["checkin_id"])
        .drop("_arrived")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        judged = with_rejection(batch).persist()
        per_device = (
            judged.where("reason IS NULL")
            .groupBy(F.date_trunc("hour", "checked_in_at").cast("timestamp_ntz").alias("hour_start"), "serial_number")
            .agg(F.count(F.lit(1)).alias("checkins"))
        )
        write_batch(per_device, counts_path, batch_id)
        write_batch(judged.where("reason IS NOT NULL"), quarantine_path, batch_id)
        judged.unpersist()

    query = once.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    run_until_done(query)


def publish_activity(spark: SparkSession, counts_path: str, table: str) -> DataFrame:
    """Replace ``table`` by the current (hour_start, checkins, devices) and return it."""
    per_device = read_batches(spark, counts_path).groupBy("hour_start", "serial_number").agg(F.sum("checkins").alias("checkins"))
    hours = per_device.groupBy("hour_start").agg(F.sum("checkins").alias("checkins"), F.count("serial_number").alias("devices"))
    replace_table(spark, table, hours)
    return spark.table(qualified(spark, table))
