"""Tables that remember from when to when something held, built from dated extracts.

An extract says what holds from its day on, until the next one. Rows that still hold lie in
``{table}_open``, which each load replaces. Rows that ended lie in ``{table}_ended``, with one
partition per day on which some ended. So a load reads and writes what holds now and what
changed, however long the history is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.sources.catalog import qualified, replace_table, warehouse_root


def periods(spark: SparkSession, table: str) -> DataFrame:
    """All rows ever recorded with ``valid_from`` and ``valid_to`` (the first day on which it no longer held, or NULL)."""
    still = spark.table(qualified(spark, f"{table}_open")).withColumn("valid_to", F.lit(None).cast("date"))
    return spark.table(qualified(spark, f"{table}_ended")).unionByName(still)


def _create(spark: SparkSession, table: str, state: DataFrame) -> None:
    """Both tables, empty, where they do not exist yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified(spark, f'{table}_ended')} ({columns}, valid_from DATE, valid_to DATE) "
        f"USING parquet PARTITIONED BY (valid_to) LOCATION '{warehouse_root(spark)}/assetlens_tables/{table}_ended-{uuid.uuid4().hex}'"
    )
    if not spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{table}_open"):
        replace_table(spark, f"{table}_open", state.limit(0).withColumn("valid_from", F.lit(None).cast("date")))


def _is_on_record(recorded: DataFrame, state: DataFrame, day) -> bool:
    """Whether exactly the rows of ``state`` held on ``day``."""
    held = recorded.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    sides = held.select(*state.columns, F.lit(1).alias("_side")).unionByName(state.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*state.columns).agg(F.sum("_side").alias("_sum")).where("_sum <> 0").isEmpty()


def record_state(spark: SparkSession, table: str, state: DataFrame, day: str) -> None:
    """Record that from ``day`` (YYYY-MM-DD) on exactly the rows of ``state`` hold.

    Repeated rows count once and NULL equals NULL. Loading the newest extract again, also
    after a stop, gives the same rows; so does an earlier one, if it says what is on record.
    Otherwise an extract older than the last recorded change raises ValueError, as extracts
    must be loaded in order.
    """
    state, on_day = state.distinct(), F.lit(day).cast("date")
    _create(spark, table, state)
    recorded = periods(spark, table)
    newest = recorded.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).cast("string")).first()[0]
    if newest and day < newest:
        if _is_on_record(recorded, state, on_day):
            return
        raise ValueError(f"{table} already has changes of {newest}; the extract of {day} comes too late")
    # What held before this day. An earlier try may have ended rows on it or begun new ones.
    before = recorded.where((F.col("valid_from") < on_day) & (F.col("valid_to").isNull() | (F.col("valid_to") == on_day)))
    merged = (
        before.select(*state.columns, "valid_from", F.lit(False).alias("_holds"))
        .unionByName(state.withColumns({"valid_from": F.lit(None).cast("date"), "_holds": F.lit(True)}))
        .groupBy(*state.columns)
        .agg(F.coalesce(F.max("valid_from"), on_day).alias("valid_from"), F.max("_holds").alias("_holds"))
    )
    folder = f"{warehouse_root(spark)}/assetlens_tables/{table}-{day}-{uuid.uuid4().hex}"
    merged.write.partitionBy("_holds").parquet(folder)
    written = spark.read.schema(merged.schema).parquet(folder)
    ended, partition = qualified(spark, f"{table}_ended"), f"PARTITION (valid_to = DATE '{day}')"
    if not written.where("NOT _holds").isEmpty():
        spark.sql(f"ALTER TABLE {ended} ADD IF NOT EXISTS {partition} LOCATION '{folder}/_holds=false'")
        spark.sql(f"ALTER TABLE {ended} {partition} SET LOCATION '{folder}/_holds=false'")
    else:
        spark.sql(f"ALTER TABLE {ended} DROP IF EXISTS {partition}")
    replace_table(spark, f"{table}_open", written.where("_holds").drop("_holds"))
