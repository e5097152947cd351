"""Profiling and report tables: schemas, counts, NULLs, frequencies, findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.schemas import engine_type_name


def schema_report(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Each table's columns in order: (table_name, position, column_name, data_type, is_nullable).

    Built from schema metadata only; no data is read. Types get engine-neutral
    names and every column is nullable, since no constraint is declared.
    """
    rows = [
        (name, pos, field.name, engine_type_name(field.dataType), "YES")
        for name, df in tables
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_nullable string"
    )


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, rows) for each table, verbatim repeats included."""
    counted = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables]
    return reduce(DataFrame.unionByName, counted)


def null_profile(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, column_name, null_count) for columns holding any NULL.

    One aggregate per table counts the NULLs of all its columns in a single scan.
    """
    parts = []
    for name, df in tables:
        counts = df.agg(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"))
                    for c in df.columns
                ]
            ).alias("c")
        )
        parts.append(
            counts.select(F.explode("c").alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "c.null_count")
            .where(F.col("null_count") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def audit_summary(audit: DataFrame) -> DataFrame:
    """(audit_status, count): rows per label; labels without rows are absent."""
    return audit.groupBy("audit_status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(col, count) of the column's non-NULL values, compared exactly, most frequent first."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy(F.desc("count"), F.asc(col))
    )


def status_value_counts(assets_clean: DataFrame) -> DataFrame:
    """(asset_status, count): how often each exact status text occurs."""
    return value_counts(assets_clean, "asset_status")


def top_priced(assets_clean: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest price; NULL prices last, ties by asset_id.

    Runs as a per-partition top-k merged on one task (TakeOrderedAndProject),
    so only k rows per partition move.
    """
    order = [F.desc_nulls_last("purchase_price_usd"), F.asc_nulls_last("asset_id")]
    top = assets_clean.select(
        "asset_id", "serial_number", "device_category", "purchase_price_usd", "asset_status"
    ).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "asset_id", "serial_number", "device_category", "purchase_price_usd", "asset_status")


def issue_preview(flagged: DataFrame, n: int = 5) -> DataFrame:
    """The first n missing-enrollment and ghost-device rows.

    Ordered by serial, then user, then status, byte order with NULL last;
    ``rank`` numbers them 1..n per finding. No row has both findings, so one pass
    over the merged rows gives both, and each task hands on n rows of each at most.
    """
    missing = F.col("is_missing")
    found = flagged.where(missing | F.col("is_ghost")).select(
        F.when(missing, F.lit("missing")).otherwise(F.lit("ghost")).alias("finding"),
        "serial_number",
        "asset_status",
        F.when(missing, F.col("Assigned_To_ID")).otherwise(F.col("Primary_User")).alias("user"),
    )
    order = [F.asc_nulls_last(c) for c in ("serial_number", "user", "asset_status")]
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("finding").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n).select("finding", "rank", "serial_number", "asset_status", "user")


TOTAL_ASSETS = "Total Assets Evaluated"
TOTAL_ENROLLMENT = "Total Enrollment Records"
FINDING_ISSUES = (
    ("Missing Enrollment", "missing", True),
    ("Ghost Devices", "ghost", True),
    ("Mismatch User", "mismatch", False),
    ("Virtual Employee", "virtual", False),
)


def issue_summary(assets_clean: DataFrame, enrollment: DataFrame, departments: DataFrame) -> DataFrame:
    """Six rows (issue, count, pct): the two totals and the four findings.

    ``departments`` holds :func:`assetlens.operators.finding_totals.totals_by_department`.
    Findings overlap, so one row may count several times. Missing and ghost get
    ``pct`` = 100 * count / assets, one decimal, half to even; NULL without assets.
    """
    findings = departments.agg(
        F.array(
            *[
                F.struct(F.lit(issue).alias("issue"), F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("count"), F.lit(with_pct).alias("with_pct"))
                for issue, c, with_pct in FINDING_ISSUES
            ]
        ).alias("f")
    ).select(F.explode("f").alias("f")).select("f.*")
    totals = assets_clean.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit(TOTAL_ASSETS).alias("issue"), "count", F.lit(False).alias("with_pct")
    )
    feed = enrollment.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit(TOTAL_ENROLLMENT).alias("issue"), "count", F.lit(False).alias("with_pct")
    )
    rows = totals.unionByName(feed).unionByName(findings)
    assets = F.max(F.when(F.col("issue") == F.lit(TOTAL_ASSETS), F.col("count"))).over(Window.partitionBy(F.lit(1)))
    pct = F.bround(F.try_divide(F.col("count") * F.lit(100.0), assets.cast("double")), 1)
    return rows.select("issue", "count", F.when(F.col("with_pct"), pct).alias("pct"))


def department_investment(departments: DataFrame) -> DataFrame:
    """(department, asset_count, total_investment_usd) per owner department.

    ``departments`` is as for :func:`issue_summary`. A NULL department is dropped;
    ``asset_count`` counts non-NULL serials and the total sums known prices (0 when
    none). Pairings count as they occur, so an asset enrolled twice counts twice.
    Largest count first.
    """
    return (
        departments.where(F.col("department").isNotNull())
        .select("department", F.col("serials").alias("asset_count"), F.col("price").alias("total_investment_usd"))
        .orderBy(F.desc("asset_count"), F.asc("department"))
    )


def owner_findings_by_department(departments: DataFrame) -> DataFrame:
    """(department, rows, missing, ghost, mismatch, virtual) per owner department, NULL included."""
    return departments.select("department", "rows", "missing", "ghost", "mismatch", "virtual")
