"""Totals over merged assets and enrollments, computed without building the merged rows.

The merge pairs every asset row of a serial with every enrollment row of it, and NULL
serials with each other. A serial with k assets and m enrollments gives k * m rows, which
for NULL or placeholder serials is far more than the tables hold. Totals need only the
numbers: rows that are equal in serial and person shrink to one row with counts, each
serial's counts are joined to them once, and the products add up to what counting the
merged rows would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions.money import exact_amount
from assetlens.operators.joins import skew_safe_join
from assetlens.schemas import ACTIVE_STATUSES, INACTIVE_STATUSES
from assetlens.session import shared_dir

TOTALS = ("rows", "serials", "price", "missing", "ghost", "mismatch", "virtual")


def _on_roster(enrollment: DataFrame, employees_clean: DataFrame, **join_opts) -> DataFrame:
    """(serial, person, enrolled, unknown): enrollment rows per serial and user, and those whose user is on no roster row."""
    users = enrollment.groupBy(F.col("serial_number").alias("serial"), F.col("Primary_User").alias("person")).agg(
        F.count(F.lit(1)).alias("enrolled")
    )
    roster = employees_clean.select(F.col("Employee_ID").alias("_roster_id")).distinct()
    known = skew_safe_join(users, roster, "person", "_roster_id", "left", **join_opts)
    return known.select("serial", "person", "enrolled", F.when(F.col("_in_right"), 0).otherwise(F.col("enrolled")).alias("unknown"))


def totals_by_owner(assets_clean: DataFrame, enrollment: DataFrame, employees_clean: DataFrame, **join_opts) -> DataFrame:
    """``TOTALS`` over the merged rows of each owner; enrollments without an asset have a NULL owner.

    ``serials`` counts rows with a serial, ``price`` adds up purchase prices, the others count
    the four findings: active assets that nothing pairs with, inactive ones that are enrolled,
    pairs of different or unknown people, and pairs whose user is on no roster row.
    """
    none = F.lit(0).cast("long")
    owned = assets_clean.groupBy(F.col("serial_number").alias("serial"), F.col("Assigned_To_ID").alias("person")).agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(F.col("asset_status").isin(*ACTIVE_STATUSES)).alias("active"),
        F.count_if(F.col("asset_status").isin(*INACTIVE_STATUSES)).alias("inactive"),
        F.coalesce(F.sum(exact_amount("purchase_price_usd")), F.lit(0)).cast("decimal(28,4)").alias("price"),
    )
    used = _on_roster(enrollment, employees_clean, **join_opts)
    both = owned.select("*", none.alias("enrolled"), none.alias("unknown")).unionByName(
        used.select(
            "*", none.alias("assets"), none.alias("active"), none.alias("inactive"), F.lit(0).cast("decimal(28,4)").alias("price")
        )
    )
    counts = ("assets", "active", "inactive", "enrolled", "unknown")
    people = both.groupBy("serial", "person").agg(*[F.sum(c).alias(c) for c in counts], F.sum("price").alias("price"))
    # Both sides of the next join start from these rows, so they are computed once and kept.
    shared_dir(assets_clean.sparkSession)
    people = people.checkpoint()
    serials = people.groupBy(F.col("serial").alias("_serial")).agg(
        F.sum("assets").alias("all_assets"), F.sum("enrolled").alias("all_enrolled"), F.sum("unknown").alias("all_unknown")
    )
    joined = skew_safe_join(people, serials, "serial", "_serial", "inner", null_equal=True, **join_opts)

    orphan = F.col("all_assets") == 0
    partners = F.greatest(F.col("all_enrolled"), F.lit(1))
    merged = F.when(orphan, F.col("enrolled")).otherwise(F.col("assets") * partners)
    same_person = F.when(F.col("person").isNotNull(), F.col("assets") * F.col("enrolled")).otherwise(0)
    values = {
        "rows": merged,
        "serials": F.when(F.col("serial").isNotNull(), merged).otherwise(0),
        "price": F.col("price") * partners,
        "missing": F.when(F.col("all_enrolled") == 0, F.col("active")).otherwise(0),
        "ghost": F.col("inactive") * F.col("all_enrolled"),
        "mismatch": F.col("assets") * F.col("all_enrolled") - same_person,
        "virtual": F.col("assets") * F.col("all_unknown"),
    }
    return (
        joined.where(orphan | (F.col("assets") > 0))
        .groupBy(F.when(~orphan, F.col("person")).alias("owner"))
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
    )


def totals_by_department(assets_clean: DataFrame, enrollment: DataFrame, employees_clean: DataFrame, **join_opts) -> DataFrame:
    """(department, *TOTALS) over the merged rows with their owner's roster rows; NULL department included.

    An owner listed several times counts once per listing. Each owner is one row by now, so
    the join has no hot key.
    """
    owners = totals_by_owner(assets_clean, enrollment, employees_clean, **join_opts)
    listed = employees_clean.groupBy(F.col("Employee_ID").alias("_id"), "department").agg(F.count(F.lit(1)).alias("times"))
    joined = owners.join(listed, owners["owner"].eqNullSafe(listed["_id"]), "left")
    times = F.coalesce("times", F.lit(1))
    summed = joined.groupBy("department").agg(*[F.sum(F.col(name) * times).alias(name) for name in TOTALS])
    return summed.withColumn("price", F.col("price").cast("double"))
