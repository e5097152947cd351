"""Aggregate tables behind the five dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.functions.money import COMPUTED, total
from assetlens.operators.joins import skew_safe_join
from assetlens.schemas import ACTIVE_STATUSES, LABEL_GHOST, LABEL_MISMATCH, LABEL_UNKNOWN_ASSET


def mart_overview(assets_clean: DataFrame, audit: DataFrame) -> DataFrame:
    """One row: asset_count, active_count, purchase_total, healthy_share.

    healthy_share is the share of audit rows whose label begins with 'Healthy',
    NULL without audit rows. Each input is aggregated once.
    """
    assets = assets_clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("asset_count"),
        F.count_if(F.col("asset_status").isin(*ACTIVE_STATUSES)).cast("bigint").alias("active_count"),
        total("purchase_price_usd").alias("purchase_total"),
        F.lit(0).alias("_k"),
    )
    share = audit.agg(
        F.try_divide(
            F.count_if(F.col("audit_status").startswith("Healthy")).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("healthy_share"),
        F.lit(0).alias("_k"),
    )
    return assets.join(share, "_k").select("asset_count", "active_count", "purchase_total", "healthy_share")


def mart_audit(audit: DataFrame) -> DataFrame:
    """(device_category, audit_status, count, share) with shares summing to 1 per category."""
    counts = audit.groupBy("device_category", "audit_status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return with_category_share(counts)


def with_category_share(counts: DataFrame) -> DataFrame:
    """Add each count's ``share`` of its device category."""
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("device_category")))


def healthy_share(audit_counts: DataFrame) -> DataFrame:
    """One row: the share of audit rows with a healthy label, from their counts by label; NULL without rows."""
    healthy = F.when(F.col("audit_status").startswith("Healthy"), F.col("count")).otherwise(0)
    return audit_counts.agg(F.try_divide(F.sum(healthy).cast("double"), F.sum("count").cast("double")).alias("healthy_share"))


def mart_lifecycle(assets_clean: DataFrame, as_of: str) -> DataFrame:
    """(device_category, manufacturer, age_years, count, cost) by whole years since purchase."""
    age = F.floor(F.datediff(F.to_date(F.lit(as_of)), F.col("purchase_date")) / F.lit(365)).cast("int")
    return assets_clean.groupBy("device_category", "manufacturer", age.alias("age_years")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        total("purchase_price_usd").alias("cost"),
    )


def mart_enrollment(audited_with_enrollment: DataFrame) -> DataFrame:
    """(Entra_Join_Type, OS, devices, ghost, mismatch, unknown) over audit rows with an enrollment.

    Expects :func:`assetlens.operators.reconcile.audited_pairs` output carrying
    Entra_Join_Type and OS.
    """
    enrolled = audited_with_enrollment.where(F.col("enrolled"))
    return enrolled.groupBy("Entra_Join_Type", "OS").agg(
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        F.count_if(F.col("audit_status") == F.lit(LABEL_GHOST)).cast("bigint").alias("ghost"),
        F.count_if(F.col("audit_status") == F.lit(LABEL_MISMATCH)).cast("bigint").alias("mismatch"),
        F.count_if(F.col("audit_status") == F.lit(LABEL_UNKNOWN_ASSET)).cast("bigint").alias("unknown"),
    )


def mart_assignment(assets_clean: DataFrame, employees_clean: DataFrame) -> DataFrame:
    """(department, Employee_ID, assets, cost) over assets joined to their owner.

    Inner join on exact id equality; repeats on either side multiply. A hot
    owner is spread over several tasks, unowned assets never enter the join.
    """
    a = assets_clean.select("Assigned_To_ID", "purchase_price_usd")
    e = employees_clean.select("Employee_ID", "department")
    joined = skew_safe_join(a, e, "Assigned_To_ID", "Employee_ID", "inner")
    return joined.groupBy("department", "Employee_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("assets"),
        total("purchase_price_usd").alias("cost"),
    )


def warranty_expiry(assets_clean: DataFrame, as_of: str, horizon_days: int = 90) -> DataFrame:
    """Active assets by (device_category, Campus) whose cover has ended or is ending.

    warranty_expired: warranty_end_date before ``as_of``; warranty_expiring:
    within ``horizon_days`` from ``as_of``; support_ended: eos_date before
    ``as_of``; replacement_at_risk sums replacement_cost of the support-ended
    ones (0 when none). NULL dates count as neither; NULL groups are kept.
    """
    day = F.to_date(F.lit(as_of))
    active = assets_clean.where(F.col("asset_status").isin(*ACTIVE_STATUSES))
    ended = F.col("eos_date") < day
    return active.groupBy("device_category", "Campus").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_assets"),
        F.count_if(F.col("warranty_end_date") < day).cast("bigint").alias("warranty_expired"),
        F.count_if(
            (F.col("warranty_end_date") >= day) & (F.col("warranty_end_date") < F.date_add(day, horizon_days))
        ).cast("bigint").alias("warranty_expiring"),
        F.count_if(ended).cast("bigint").alias("support_ended"),
        total(F.when(ended, F.col("replacement_cost"))).alias("replacement_at_risk"),
    )


def replacement_forecast(assets_clean: DataFrame, as_of: str, quarters: int = 8) -> DataFrame:
    """Active assets reaching end of life per category and calendar quarter.

    Covers end-of-life dates from ``as_of`` to the end of the ``quarters``-th
    calendar quarter counted from the one holding ``as_of``. Copies of an asset
    row count once. Returns (device_category, quarter_start, assets,
    replacement_cost), with replacement_cost 0 when no cost is known; only
    quarters with assets appear, and a NULL category is its own group.
    """
    day = F.to_date(F.lit(as_of))
    end = F.add_months(F.trunc(day, "quarter"), 3 * quarters)
    due = (
        assets_clean.where(
            F.col("asset_status").isin(*ACTIVE_STATUSES) & (F.col("eol_date") >= day) & (F.col("eol_date") < end)
        )
        .select("asset_id", "device_category", "eol_date", "replacement_cost")
        .distinct()
    )
    return due.groupBy("device_category", F.trunc("eol_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("assets"),
        total("replacement_cost").alias("replacement_cost"),
    )


def depreciation_schedule(assets: DataFrame, last_year: int) -> DataFrame:
    """Straight-line depreciation and book value per device category and year up to ``last_year``.

    An asset loses ``rate`` of its price per 365 days until nothing is left. Assets
    without purchase date, price or rate are left out and repeated rows count once.
    Each asset adds one row per year since its purchase, summed up before the shuffle.
    """
    bought = (
        assets.select("asset_id", "device_category", "purchase_date", "purchase_price_usd", "depreciation_rate")
        .dropna(subset=["purchase_date", "purchase_price_usd", "depreciation_rate"])
        .where(F.year("purchase_date") <= last_year)
        .dropDuplicates(["asset_id"])
    )
    price = F.col("purchase_price_usd")

    def value_at_end_of(year):
        days = F.datediff(F.make_date(year, F.lit(12), F.lit(31)), F.col("purchase_date"))
        return price * F.greatest(F.lit(0.0), 1 - F.col("depreciation_rate") * days / 365)

    year = F.col("year")
    before = F.when(year == F.year("purchase_date"), price).otherwise(value_at_end_of(year - 1))
    return (
        bought.withColumn("year", F.explode(F.sequence(F.year("purchase_date"), F.lit(last_year))))
        .withColumn("_book", value_at_end_of(year))
        .groupBy("device_category", "year")
        .agg(
            F.count(F.lit(1)).alias("assets"),
            total(price).alias("purchase_value"),
            total(before - F.col("_book"), COMPUTED).alias("depreciation"),
            total("_book", COMPUTED).alias("book_value"),
        )
    )


def active_devices_by_department(assets: DataFrame, employees: DataFrame) -> DataFrame:
    """Active devices per campus and owner department, with the earliest purchase date."""
    active = assets.where(F.col("asset_status").isin(*ACTIVE_STATUSES)).select(
        "asset_id", "Campus", "purchase_date", "Assigned_To_ID"
    )
    owners = employees.select("Employee_ID", "department").distinct()
    return (
        active.join(owners, active["Assigned_To_ID"] == owners["Employee_ID"])
        .groupBy("Campus", "department")
        .agg(F.countDistinct("asset_id").alias("devices"), F.min("purchase_date").alias("oldest_purchase"))
    )
