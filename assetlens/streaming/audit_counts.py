"""Audit status counts kept current while enrollment records arrive.

The counts start as the audit of the asset register with no enrollment. Two
streaming queries over the same landing folder then add signed deltas:

- **pairs**: every arriving enrollment row adds the label of each pairing with
  an asset of the same serial, or 'Unknown Asset (Enrollment only)' when it has
  a NULL serial or no asset;
- **first sightings**: the stream's serials, de-duplicated by Structured
  Streaming's state store (the set of serials seen so far lives in the
  checkpointed state, not in a table re-read per batch); a serial seen for the
  first time removes the 'not enrolled' labels its assets carried.

Each query keeps running totals of its deltas: batch b writes, under its own
batch id, the totals of batch b - 1 plus its own delta. Micro-batches commit in
order and a replayed batch rewrites the same totals from the same earlier file,
so stops and restarts neither lose nor double count. Publishing after a batch
reads one small file per query (its latest totals), however long the stream
has run. Current counts = initial counts + both queries' latest totals. While
the two queries are mid-way the counts may briefly move between labels; once
both have consumed the folder they equal the batch audit.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators.reconcile import audit_label_sql
from assetlens.schemas import LABEL_UNKNOWN_ASSET
from assetlens.sources.catalog import replace_table
from assetlens.streaming.alerts import small_batch
from assetlens.streaming.common import BATCH_COL, run_until_done, write_batch


def _asset_side(assets_clean: DataFrame) -> DataFrame:
    return assets_clean.select(
        F.col("serial_number").alias("a_serial"), "asset_status", "device_category", "Assigned_To_ID"
    )


def _labels(df: DataFrame, enrolled: bool, user_col: str | None) -> DataFrame:
    label = audit_label_sql(
        "a_serial", "asset_status", "device_category", "Assigned_To_ID",
        user_col or "CAST(NULL AS STRING)", "TRUE" if enrolled else "FALSE",
    )
    return df.select(F.expr(label).alias("audit_status"))


def initial_counts(assets_clean: DataFrame) -> DataFrame:
    """Audit counts of the register before any enrollment arrives."""
    return (
        _labels(_asset_side(assets_clean), enrolled=False, user_col=None)
        .groupBy("audit_status")
        .agg(F.count(F.lit(1)).alias("delta"))
    )


def dealt_by_serial(assets_clean: DataFrame) -> DataFrame:
    """The register's rows with a serial, dealt over the tasks by it and kept on disk from first use on.

    Batches too large to broadcast all join these rows, so the register is shuffled
    once and not for every batch. The caller unpersists the frame.
    """
    parts = int(assets_clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _asset_side(assets_clean).where(F.col("a_serial").isNotNull())
    return rows.repartition(parts, "a_serial").persist(StorageLevel.DISK_ONLY)


def _joinable(rows: DataFrame, assets_clean: DataFrame, dealt: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The register's rows with a serial, and ``rows`` ready to join them.

    Few rows are broadcast to the register, which is then scanned once and not shuffled.
    """
    register = _asset_side(assets_clean).where(F.col("a_serial").isNotNull())
    if small_batch(rows):
        return register, F.broadcast(rows)
    return register if dealt is None else dealt, rows


def pair_delta(batch: DataFrame, assets_clean: DataFrame, dealt: DataFrame | None = None) -> DataFrame:
    """(audit_status, delta) added by the pairings of one batch of enrollment rows.

    Batch rows whose serial met no asset are unknown assets. ``dealt`` is the register
    as :func:`dealt_by_serial` gives it, for large batches.
    """
    e = batch.select(F.col("serial_number").alias("e_serial"), "Primary_User")
    a, side = _joinable(e, assets_clean, dealt)
    label = F.expr(audit_label_sql("a_serial", "asset_status", "device_category", "Assigned_To_ID", "Primary_User", "TRUE"))
    paired = (
        a.join(side, a["a_serial"] == side["e_serial"])
        .groupBy("e_serial", label.alias("audit_status"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    arrived = e.groupBy(F.col("e_serial").alias("arrived")).agg(F.count(F.lit(1)).alias("n"))
    return (
        arrived.join(paired, arrived["arrived"] == paired["e_serial"], "left")
        .groupBy(F.coalesce("audit_status", F.lit(LABEL_UNKNOWN_ASSET)).alias("audit_status"))
        .agg(F.sum(F.coalesce("pairs", "n")).alias("delta"))
    )


def first_sighting_delta(first_serials: DataFrame, assets_clean: DataFrame, dealt: DataFrame | None = None) -> DataFrame:
    """(audit_status, delta) removing the 'not enrolled' labels of serials seen for the first time."""
    a, side = _joinable(first_serials, assets_clean, dealt)
    was_unenrolled = a.join(side, a["a_serial"] == side["serial_number"])
    return (
        _labels(was_unenrolled, enrolled=False, user_col=None)
        .groupBy("audit_status")
        .agg((-F.count(F.lit(1))).alias("delta"))
    )


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COL}={int(batch_id)}"


def _read_missing_ok(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_batch(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The highest batch id written under ``path`` (below ``below`` if given), from a file listing."""
    df = _read_missing_ok(spark, path)
    if df is None:
        return None
    ids = {int(m.group(1)) for m in (re.search(rf"{BATCH_COL}=(\d+)", f) for f in df.inputFiles()) if m}
    ids = {i for i in ids if below is None or i < below}
    return max(ids) if ids else None


def _totals(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame | None:
    if batch_id is None:
        return None
    df = _read_missing_ok(spark, _batch_path(path, batch_id))
    return None if df is None else df.select("audit_status", "delta")


def write_running_totals(spark: SparkSession, delta: DataFrame, path: str, batch_id: int) -> None:
    """Write the previous batch's totals plus ``delta`` under ``batch_id``.

    The previous totals are batch_id - 1, or the latest earlier batch if that
    one is absent; rewriting a batch id gives the same rows again.
    """
    prev = _totals(spark, path, batch_id - 1) if batch_id > 0 else None
    if prev is None and batch_id > 0:
        prev = _totals(spark, path, latest_batch(spark, path, below=batch_id))
    parts = delta.select("audit_status", F.col("delta").cast("bigint").alias("delta"))
    if prev is not None:
        parts = parts.unionByName(prev.select("audit_status", F.col("delta").cast("bigint").alias("delta")))
    totals = parts.groupBy("audit_status").agg(F.sum("delta").alias("delta"))
    write_batch(totals, path, batch_id)


def current_counts(spark: SparkSession, base: DataFrame, *totals: tuple[str, int | None]) -> DataFrame:
    """Initial counts plus each (path, batch id) running total; labels at zero are left out."""
    parts = [base.select("audit_status", F.col("delta").cast("bigint").alias("delta"))]
    for path, batch_id in totals:
        t = _totals(spark, path, batch_id)
        if t is not None:
            parts.append(t)
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    counted = total.groupBy("audit_status").agg(F.sum("delta").cast("bigint").alias("count"))
    return counted.where(F.col("count") != 0)


def start_audit_counts(
    spark: SparkSession,
    stream_factory,
    assets_clean: DataFrame,
    state_path: str,
    checkpoint_path: str,
    counts_table: str = "streaming_audit_counts",
) -> None:
    """Run both delta queries until the files available now are consumed.

    ``stream_factory()`` returns a fresh streaming DataFrame of enrollment rows.
    After every batch the current counts are published as ``counts_table``.
    """
    pairs_path = f"{state_path}/pair_totals"
    firsts_path = f"{state_path}/first_sighting_totals"
    # A row per audit status, computed once rather than at every publishing.
    starting = initial_counts(assets_clean)
    base = spark.createDataFrame(starting.collect(), starting.schema)
    dealt = dealt_by_serial(assets_clean)
    latest = {pairs_path: latest_batch(spark, pairs_path), firsts_path: latest_batch(spark, firsts_path)}

    def publish() -> None:
        replace_table(spark, counts_table, current_counts(spark, base, *latest.items()))

    def on_pairs(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_running_totals(spark, pair_delta(batch, assets_clean, dealt), pairs_path, batch_id)
        finally:
            batch.unpersist()
        latest[pairs_path] = batch_id
        publish()

    def on_firsts(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # counted, then joined
        try:
            write_running_totals(spark, first_sighting_delta(batch, assets_clean, dealt), firsts_path, batch_id)
        finally:
            batch.unpersist()
        latest[firsts_path] = batch_id
        publish()

    try:
        pairs_query = (
            stream_factory()
            .writeStream.foreachBatch(on_pairs)
            .option("checkpointLocation", f"{checkpoint_path}/pairs")
            .trigger(availableNow=True)
            .start()
        )
        run_until_done(pairs_query)
        firsts = stream_factory().select("serial_number").where(F.col("serial_number").isNotNull()).dropDuplicates(["serial_number"])
        firsts_query = (
            firsts.writeStream.foreachBatch(on_firsts)
            .option("checkpointLocation", f"{checkpoint_path}/first_sightings")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        run_until_done(firsts_query)
    finally:
        dealt.unpersist()


def audit_counts_now(spark: SparkSession, assets_clean: DataFrame, state_path: str) -> DataFrame:
    """The counts as of the last committed batches of both queries."""
    paths = (f"{state_path}/pair_totals", f"{state_path}/first_sighting_totals")
    return current_counts(spark, initial_counts(assets_clean), *[(p, latest_batch(spark, p)) for p in paths])
