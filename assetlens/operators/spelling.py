"""Repair of misspelled keys and codes, and what the misspellings did to the audit."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.reconcile import audit_label_sql, reconcile_outer
from assetlens.schemas import ACTIVE_STATUSES, DEPRECIATION_BANDS, INACTIVE_STATUSES

KNOWN_CATEGORIES = tuple(DEPRECIATION_BANDS)
KNOWN_STATUSES = (*ACTIVE_STATUSES, *INACTIVE_STATUSES)


def _trimmed(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" \t"))


def repaired_key(column: str) -> Column:
    """A serial or employee id without outer spaces and tabs and with a-z in upper case; NULL if nothing is left."""
    return F.nullif(F.translate(_trimmed(column), ascii_lowercase, ascii_uppercase), F.lit(""))


def repaired_code(column: str, known: tuple[str, ...]) -> Column:
    """The known spelling of a code that differs only in case, outer spaces, or a space for an underscore.

    Other values only lose their outer spaces and tabs.
    """

    def folded(text: str) -> str:
        return text.lower().replace(" ", "_")

    loose = F.translate(_trimmed(column), ascii_uppercase + " ", ascii_lowercase + "_")
    repaired = _trimmed(column)
    for spelling in known:
        repaired = F.when(loose == folded(spelling), spelling).otherwise(repaired)
    return repaired


def repair_assets(assets: DataFrame) -> DataFrame:
    return assets.withColumns(
        {
            "serial_number": repaired_key("serial_number"),
            "Assigned_To_ID": repaired_key("Assigned_To_ID"),
            "device_category": repaired_code("device_category", KNOWN_CATEGORIES),
            "asset_status": repaired_code("asset_status", KNOWN_STATUSES),
        }
    )


def repair_enrollment(enrollment: DataFrame) -> DataFrame:
    return enrollment.withColumns(
        {"serial_number": repaired_key("serial_number"), "Primary_User": repaired_key("Primary_User")}
    )


def _outcomes(assets: DataFrame, enrollment: DataFrame, repaired: bool, **join_opts) -> DataFrame:
    """(asset_id, audit_status) of every audit row that stems from an asset."""
    label = audit_label_sql(
        "asset_serial_number", "asset_status", "device_category", "Assigned_To_ID", "Primary_User",
        "(enrollment_serial_number IS NOT NULL)",
    )
    pairs = reconcile_outer(assets, enrollment, **join_opts).where(F.col("asset_id").isNotNull())
    return pairs.select("asset_id", F.expr(label).alias("audit_status"), F.lit(repaired).alias("_repaired"))


def audit_after_spelling_repair(assets_clean: DataFrame, enrollment: DataFrame, **join_opts) -> DataFrame:
    """Audit outcomes that an asset has only as spelled ('gone') or only once spelling is repaired ('new')."""
    as_spelled = _outcomes(assets_clean, enrollment, False, **join_opts)
    repaired = _outcomes(repair_assets(assets_clean), repair_enrollment(enrollment), True, **join_opts)
    return (
        as_spelled.unionByName(repaired)
        .groupBy("asset_id", "audit_status")
        .agg(F.min("_repaired").alias("_only_repaired"), F.max("_repaired").alias("_after_repair"))
        .where(F.col("_only_repaired") == F.col("_after_repair"))
        .select("asset_id", "audit_status", F.when(F.col("_after_repair"), "new").otherwise("gone").alias("change"))
    )
