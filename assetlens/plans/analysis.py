"""The data-quality analysis run and the planted-fault closed loop."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import distribution, finding_totals, profile, reconcile, sampling
from assetlens.session import shared_dir


def data_quality_analysis(spark: SparkSession, frames: dict, source: str, echo=print) -> DataFrame:
    """Profile, reconcile, flag the four findings and break spending down by department.

    ``frames`` holds trf_assets, stg_enrollment and trf_employees (from the
    catalog, or lower-cased raw CSV extracts; names resolve either way).
    Small results are echoed; the department totals are kept, as two reports read
    them. Returns the issue summary.
    """
    assets, enrollment, employees = frames["trf_assets"], frames["stg_enrollment"], frames["trf_employees"]
    echo(f"tables loaded from: {source}")
    echo(profile.row_counts([("trf_assets", assets), ("stg_enrollment", enrollment), ("trf_employees", employees)]).collect())
    echo(profile.null_profile([("trf_assets", assets)]).collect())
    echo(profile.status_value_counts(assets).collect())
    values = distribution.numeric_values(assets, "purchase_price_usd")
    stats = distribution.value_stats(values)
    echo(distribution.histogram(values, stats=stats).collect())
    echo(distribution.density_curve(values, stats=stats).agg(F.max("density")).collect())
    echo(distribution.box_stats(values))
    echo(profile.top_priced(assets).collect())
    merged = reconcile.merge_with_presence(assets, enrollment)
    attached = reconcile.attach_owner(merged, employees, owner_source=assets)
    echo(profile.issue_preview(reconcile.flag_findings(attached)).collect())
    departments = finding_totals.totals_by_department(assets, enrollment, employees).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        echo(profile.department_investment(departments).collect())
        rows = profile.issue_summary(assets, enrollment, departments).collect()
    finally:
        departments.unpersist()
    echo(rows)
    return spark.createDataFrame(rows, "issue string, count bigint, pct double")


def planted_counts(assets_clean: DataFrame, feed_rows: int, active_frac=0.97, inactive_frac=0.05, error_frac=0.12, share=(10, 12)) -> dict:
    """Planted fault counts implied by the pool sizes and rates (half-to-even rounding)."""
    pools = sampling.enrollment_pools(assets_clean).groupBy("pool").count().collect()
    sizes = {r["pool"]: r["count"] for r in pools}
    a, b = sizes.get("active", 0), sizes.get("not_active", 0)
    e = round(error_frac * feed_rows)
    swapped = (e * share[0]) // share[1]
    return {
        "missing": a - round(active_frac * a),
        "ghost": round(inactive_frac * b),
        "swapped_user": swapped,
        "unknown_user": e - swapped,
    }


def closed_loop_check(
    spark: SparkSession, assets_clean: DataFrame, employees_clean: DataFrame, seed: int, profiles
) -> DataFrame:
    """Plant faults in a feed derived from the register, audit it, compare counts.

    Returns (fault, planted, found): planted from the record the injector keeps,
    found from the notebook findings on the built feed (missing, ghost,
    mismatch, virtual), which may exceed planted counts.
    """
    feed, planted = sampling.inject_faults(assets_clean, employees_clean, "Employee_ID", seed, profiles)
    shared_dir(spark)
    feed = feed.checkpoint()
    merged = reconcile.merge_with_presence(assets_clean, feed)
    attached = reconcile.attach_owner(merged, employees_clean, owner_source=assets_clean)
    flagged = reconcile.flag_findings(attached, employees_clean, user_source=feed)
    found = flagged.agg(
        F.count_if("is_missing").alias("missing"),
        F.count_if("is_ghost").alias("ghost"),
        F.count_if("is_mismatch").alias("swapped_user"),
        F.count_if("is_virtual").alias("unknown_user"),
    ).first()
    planted_rows = {r["fault"]: r["count"] for r in planted.groupBy("fault").count().collect()}
    faults = ("missing", "ghost", "swapped_user", "unknown_user")
    return spark.createDataFrame(
        [(f, int(planted_rows.get(f, 0)), int(found[f])) for f in faults], "fault string, planted bigint, found bigint"
    )
