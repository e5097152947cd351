"""Histories kept from dated extracts: audit findings and employees' departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.operators.reconcile import asset_audit
from assetlens.schemas import LABEL_GHOST, LABEL_MISMATCH, LABEL_MISSING, LABEL_UNKNOWN_ASSET
from assetlens.sources.catalog import qualified, replace_table
from assetlens.sources.periods import periods, record_state

FINDINGS = (LABEL_GHOST, LABEL_MISSING, LABEL_MISMATCH, LABEL_UNKNOWN_ASSET)
FINDINGS_TABLE = "audit_findings"
DEPARTMENTS_TABLE = "employee_departments"
QUARANTINE_TABLE = "employee_quarantine"


def record_findings(spark: SparkSession, assets_clean: DataFrame, enrollment: DataFrame, day: str) -> None:
    """Audit the enrollment extract of ``day`` and bring the lasting findings up to date."""
    audit = asset_audit(assets_clean, enrollment)
    found = audit.where(F.col("serial_number").isNotNull() & F.col("audit_status").isin(*FINDINGS))
    record_state(spark, FINDINGS_TABLE, found.select("serial_number", "audit_status"), day)


def finding_history(spark: SparkSession) -> DataFrame:
    """Each time a finding was opened, with the day of the first extract that no longer showed it."""
    in_order = Window.partitionBy("serial_number", "audit_status").orderBy("valid_from")
    return periods(spark, FINDINGS_TABLE).select(
        "serial_number",
        "audit_status",
        F.row_number().over(in_order).cast("bigint").alias("occurrence"),
        F.col("valid_from").alias("opened_on"),
        F.col("valid_to").alias("resolved_on"),
    )


def quarantine_ambiguous_employees(spark: SparkSession, employees_clean: DataFrame) -> None:
    """Write the ids that a roster lists with several departments (NULL counts as one) to the quarantine table."""
    different = F.count_distinct("department") + F.max(F.col("department").isNull().cast("int"))
    ambiguous = employees_clean.groupBy("Employee_ID").agg(different.alias("departments")).where("departments > 1")
    replace_table(spark, QUARANTINE_TABLE, ambiguous)


def record_departments(spark: SparkSession, employees_clean: DataFrame, day: str) -> None:
    """Bring the employees' departments up to date with the roster of ``day``, leaving out quarantined ids."""
    rejected = spark.table(qualified(spark, QUARANTINE_TABLE)).select("Employee_ID")
    accepted = employees_clean.select("Employee_ID", "department").join(rejected, "Employee_ID", "left_anti")
    record_state(spark, DEPARTMENTS_TABLE, accepted, day)
