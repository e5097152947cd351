"""Reports from the device check-in log: who used a device when, and which devices fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetlens.operators.joins import skew_safe_join
from assetlens.schemas import ACTIVE_STATUSES, INACTIVE_STATUSES, MANAGED_CATEGORIES

# A check-in that arrives later than this, or before it happened, has a wrong device clock.
MAX_DELAY_DAYS = 30


def plausible_clock(max_delay_days: int = MAX_DELAY_DAYS) -> Column:
    """Whether a check-in arrived within ``max_delay_days`` after its event time; false without one."""
    latest = F.col("checked_in_at") + F.make_dt_interval(F.lit(max_delay_days))
    return F.coalesce(F.col("received_at").between(F.col("checked_in_at"), latest), F.lit(False))


def _with_run(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number the unbroken runs of one user within ``keys``, from 1."""
    in_order = Window.partitionBy(*keys).orderBy(*order)
    starts = F.coalesce(F.lag("user_id").over(in_order) != F.col("user_id"), F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_starts", starts.cast("bigint")).withColumn("custody_no", F.sum("_starts").over(so_far))


def device_custody_history(checkins: DataFrame) -> DataFrame:
    """One row per serial and unbroken run of check-ins by one user, with the handover that ended it.

    Check-ins with a wrong clock, no serial or no user are ignored. Runs are first
    found within each day and then joined up per serial, so a serial that many
    devices share is mostly handled by one task per day. Repeated deliveries of a
    check-in are neighbours in time order, where all but the first are left out.
    """
    order = ["checked_in_at", "checkin_id"]
    used = checkins.where(plausible_clock() & F.col("serial_number").isNotNull() & (F.col("signed_in_user") != "")).select(
        "serial_number", F.col("signed_in_user").alias("user_id"), *order, F.to_date("checked_in_at").alias("_day")
    )
    in_day = Window.partitionBy("serial_number", "_day").orderBy(*order)
    repeated = F.lag("checkin_id").over(in_day).eqNullSafe(F.col("checkin_id"))
    daily = (
        _with_run(used.withColumn("_counts", (~repeated).cast("bigint")), ["serial_number", "_day"], order)
        .groupBy("serial_number", "_day", "custody_no", "user_id")
        .agg(F.min("checked_in_at").alias("first_seen"), F.max("checked_in_at").alias("last_seen"), F.sum("_counts").alias("checkins"))
        .withColumnRenamed("custody_no", "_daily_no")
    )
    runs = (
        _with_run(daily, ["serial_number"], ["_day", "_daily_no"])
        .groupBy("serial_number", "custody_no", "user_id")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("checkins").alias("checkins"))
    )
    following = F.lead("first_seen").over(Window.partitionBy("serial_number").orderBy("custody_no"))
    return runs.select(
        "serial_number", "custody_no", "user_id", "first_seen", "last_seen", following.alias("handed_over_at"), "checkins"
    )


def last_seen_audit(assets: DataFrame, checkins: DataFrame, silent_since: str) -> DataFrame:
    """Active computers not seen since ``silent_since``, and inactive devices seen after it.

    Check-ins shrink to the latest one per serial before they meet the assets.
    """
    columns = ["asset_id", "serial_number", "asset_status", "Assigned_To_ID"]
    since = F.lit(silent_since).cast("timestamp_ntz")
    is_active = F.col("asset_status").isin(*ACTIVE_STATUSES) & F.col("device_category").isin(*MANAGED_CATEGORIES)
    candidates = (
        assets.where(is_active | F.col("asset_status").isin(*INACTIVE_STATUSES))
        .select(*columns)
        .dropDuplicates(["asset_id"])
    )
    latest = (
        checkins.where(plausible_clock() & F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(F.max(F.struct("checked_in_at", "checkin_id", "signed_in_user")).alias("_latest"))
    )
    seen_lately = F.coalesce(F.col("last_seen") >= since, F.lit(False))
    finding = F.when(F.col("asset_status").isin(*ACTIVE_STATUSES) & ~seen_lately, "Silent").when(
        F.col("asset_status").isin(*INACTIVE_STATUSES) & seen_lately, "Still Online"
    )
    return (
        candidates.join(latest, "serial_number", "left")
        .select(*columns, F.col("_latest.checked_in_at").alias("last_seen"), F.col("_latest.signed_in_user").alias("last_user"))
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
    )


def owner_corrections(assets: DataFrame, employees_clean: DataFrame, checkins: DataFrame, since: str, **join_opts) -> DataFrame:
    """Active assets that somebody other than the recorded owner signs in on most.

    Counts check-ins since ``since`` with a plausible clock by working employees; repeated
    deliveries count once. A tie goes to the latest check-in. Serials that several assets carry
    are left out, as their check-ins cannot be told apart. Check-ins shrink to one row per
    serial and user before any join.
    """
    latest = F.max(F.struct("checked_in_at", "checkin_id")).alias("_latest")
    by_user = (
        checkins.where(plausible_clock() & (F.col("checked_in_at") >= F.lit(since).cast("timestamp_ntz")))
        .where(F.col("serial_number").isNotNull() & F.col("signed_in_user").isNotNull())
        .select("checkin_id", "serial_number", "signed_in_user", "checked_in_at")
        .dropDuplicates(["checkin_id"])
        .groupBy("serial_number", "signed_in_user")
        .agg(F.count(F.lit(1)).alias("_checkins"), latest)
    )
    working = employees_clean.where(F.col("status") == "Working").select(F.col("Employee_ID").alias("_working")).distinct()
    by_device = (
        skew_safe_join(by_user, working, "signed_in_user", "_working", "inner", **join_opts)
        .groupBy("serial_number")
        .agg(F.sum("_checkins").alias("all_checkins"), F.max(F.struct("_checkins", "_latest", "signed_in_user")).alias("_most"))
    )
    devices = (
        assets.where(F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(F.min("asset_id").alias("asset_id"), F.max("asset_id").alias("_last_id"), F.first(F.struct("asset_status", "Assigned_To_ID")).alias("_asset"))
        .where((F.col("asset_id") == F.col("_last_id")) & F.col("_asset.asset_status").isin(*ACTIVE_STATUSES))
    )
    return (
        devices.join(by_device, "serial_number")
        .where(~F.col("_asset.Assigned_To_ID").eqNullSafe(F.col("_most.signed_in_user")))
        .select(
            "asset_id",
            "serial_number",
            F.col("_asset.Assigned_To_ID").alias("recorded_owner"),
            F.col("_most.signed_in_user").alias("actual_user"),
            F.col("_most._checkins").alias("user_checkins"),
            "all_checkins",
        )
    )


def department_device_usage(checkins: DataFrame, departments: DataFrame, **join_opts) -> DataFrame:
    """Check-ins and different devices per month and department the user belonged to at that moment.

    ``departments`` has (Employee_ID, department, valid_from, valid_to), with periods of one
    employee that do not overlap. Users without a department then count under NULL.
    """
    used = (
        checkins.where(plausible_clock())
        .select("checkin_id", "serial_number", "signed_in_user", F.to_date("checked_in_at").alias("_day"))
        .dropDuplicates(["checkin_id"])
    )
    careers = departments.groupBy(F.col("Employee_ID").alias("_employee")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "department")).alias("_periods")
    )

    def covers(period):
        return (period["valid_from"] <= F.col("_day")) & (period["valid_to"].isNull() | (period["valid_to"] > F.col("_day")))

    booked = skew_safe_join(used, careers, "signed_in_user", "_employee", "left", **join_opts).select(
        F.trunc("_day", "month").alias("month"),
        F.get(F.filter("_periods", covers), F.lit(0))["department"].alias("department"),
        "serial_number",
    )
    return booked.groupBy("month", "department").agg(
        F.count(F.lit(1)).alias("checkins"), F.count_distinct("serial_number").alias("devices")
    )
