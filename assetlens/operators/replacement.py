"""Which device in stock replaces which overdue one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.schemas import ACTIVE_STATUSES
from assetlens.session import shared_dir


def numbered_in_order(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in the given order, also where one group holds most rows.

    The rows are laid out as sorted ranges, which may cut a group. Each range is numbered on its
    own, and the rows of its group in earlier ranges are added. ``order`` must tell all rows of a
    group apart. The ranges are checkpointed, as their bounds may differ when computed again.
    """
    shared_dir(rows.sparkSession)
    laid = rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and group in it.
    offsets = laid.groupBy(*groups, "_range").count().select(
        *groups, "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")
    )
    in_range = Window.partitionBy(*groups, "_range").orderBy(*order)
    return (
        laid.withColumn("_place", F.row_number().over(in_range))
        .join(offsets, [*groups, "_range"])
        .select(*rows.columns, (F.col("_place") + F.col("_offset")).alias(name))
    )


def eol_replacement_plan(assets_clean: DataFrame, as_of: str) -> DataFrame:
    """One row per active asset past its end of life, with the stored one of its category that replaces it.

    The most overdue asset gets the stock that lasts longest, and so on; ``replacement_id`` is
    NULL once the category's stock has run out. Ties go to the smaller asset_id. Copies of an
    asset count once; assets without category or end-of-life date take no part.
    """
    today, status, end = F.lit(as_of).cast("date"), F.col("asset_status"), F.col("eol_date")
    due = status.isin(*ACTIVE_STATUSES) & (end < today)
    in_stock = (status == "In_Storage") & (end >= today)
    candidates = (
        assets_clean.where((due | in_stock) & F.col("device_category").isNotNull())
        .select("asset_id", "device_category", "Assigned_To_ID", "eol_date", due.alias("_due"))
        .dropDuplicates(["asset_id"])
        .withColumn("_urgency", F.unix_date("eol_date") * F.when(F.col("_due"), 1).otherwise(-1))
    )
    placed = numbered_in_order(candidates, ["device_category", "_due"], ["_urgency", "asset_id"], "_place")
    stock = placed.where("NOT _due").select("device_category", "_place", F.col("asset_id").alias("replacement_id"))
    return (
        placed.where("_due")
        .join(stock, ["device_category", "_place"], "left")
        .select("asset_id", "device_category", "Assigned_To_ID", "eol_date", "replacement_id")
    )
