"""The refresh run: staging load, depreciation seeding, published views,
inventory report and dashboard tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import clean, marts, profile, reconcile
from assetlens.schemas import RAW_SCHEMAS
from assetlens.sources.catalog import (
    follow_table,
    publish_lasting_view,
    publish_sql_view,
    qualified,
    replace_table,
    staging_refresh,
)

AUDIT_VIEW = "fct_assets_audit"


def raw_extracts(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame, object]]:
    """The three raw Parquet extracts of ``folder`` with their declared schemas, in load order."""
    return list(extracts_in_turn(spark, folder))


def extracts_in_turn(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame, object]]:
    """As ``raw_extracts``, one by one.

    Each is opened when its turn comes, so a missing one does not stop those before it.
    """
    names = ("stg_assets", "dim_employees", "stg_enrollment")
    return ((n, spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet"), RAW_SCHEMAS[n]) for n in names)


def seed_staged_depreciation(spark: SparkSession, seed: int, table: str = "stg_assets") -> None:
    """Replace the staging table's depreciation rates before the views read it."""
    seeded = clean.seed_depreciation(spark.table(qualified(spark, table)), seed)
    replace_table(spark, table, seeded)


def publish_cleaning_views(spark: SparkSession, assets_table: str = "stg_assets", employees_table: str = "dim_employees") -> None:
    """Publish trf_assets and trf_employees over the staging tables, for every session on the catalog."""
    for name, columns, table in (
        ("trf_assets", clean.clean_assets_columns(), assets_table),
        ("trf_employees", clean.clean_employees_columns(), employees_table),
    ):
        publish_lasting_view(spark, name, f"SELECT {', '.join(columns)} FROM {qualified(spark, table)}")


def publish_views(
    spark: SparkSession,
    assets_table: str = "stg_assets",
    employees_table: str = "dim_employees",
    enrollment_table: str = "stg_enrollment",
) -> DataFrame:
    """Publish trf_assets, trf_employees and fct_assets_audit, in dependency order.

    The views are SQL text over the staging tables, so they read staging when
    queried. The cleaning views outlast the session. The audit is also saved as table fct_assets_audit for BI clients
    (computed with the skew-safe join; a snapshot that later refreshes do not
    change). Returns (view_name, rows).
    """
    publish_cleaning_views(spark, assets_table, employees_table)
    assets_view = qualified(spark, "trf_assets")
    publish_sql_view(spark, AUDIT_VIEW, reconcile.audit_view_sql(assets_view, qualified(spark, enrollment_table)))
    snapshot = reconcile.asset_audit(spark.table(assets_view), spark.table(qualified(spark, enrollment_table)))
    replace_table(spark, AUDIT_VIEW, snapshot)
    views = {v: qualified(spark, v) for v in ("trf_assets", "trf_employees")} | {AUDIT_VIEW: AUDIT_VIEW}
    counts = [(name, spark.table(view).count()) for name, view in views.items()]
    return spark.createDataFrame(counts, "view_name string, rows bigint")


def publish_live_audit(spark: SparkSession, assets_table: str = "stg_assets", enrollment_table: str = "stg_enrollment") -> None:
    """Publish trf_assets and fct_assets_audit as lasting views that show every session the newest staging rows.

    A catalog name stands for one thing only: where :func:`publish_views` has saved the audit as
    a table, use another database.
    """
    assets, enrollment = follow_table(spark, assets_table), follow_table(spark, enrollment_table)
    publish_lasting_view(spark, "trf_assets", f"SELECT {', '.join(clean.clean_assets_columns())} FROM {assets}")
    publish_lasting_view(spark, AUDIT_VIEW, reconcile.audit_view_sql(qualified(spark, "trf_assets"), enrollment))


def inventory_report(tables: list[tuple[str, DataFrame]], audit: DataFrame, audit_name: str = AUDIT_VIEW) -> DataFrame:
    """(section, table_name, item, position, data_type, value) for the report tables.

    Sections: 'schema' (one row per column), 'rows' (item '*'), 'nulls' (columns
    with NULLs) per table, then 'audit' (label counts of the audit).
    """
    spark = audit.sparkSession
    schema = profile.schema_report(spark, tables).select(
        F.lit("schema").alias("section"),
        "table_name",
        F.col("column_name").alias("item"),
        "position",
        "data_type",
        F.lit(None).cast("bigint").alias("value"),
    )
    rows = profile.row_counts(tables).select(
        F.lit("rows").alias("section"), "table_name", F.lit("*").alias("item"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("data_type"), F.col("rows").alias("value"),
    )
    nulls = profile.null_profile(tables).select(
        F.lit("nulls").alias("section"), "table_name", F.col("column_name").alias("item"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("data_type"), F.col("null_count").alias("value"),
    )
    audit_rows = profile.audit_summary(audit).select(
        F.lit("audit").alias("section"), F.lit(audit_name).alias("table_name"), F.col("audit_status").alias("item"),
        F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("data_type"), F.col("count").alias("value"),
    )
    return reduce(DataFrame.unionByName, [schema, rows, nulls, audit_rows])


def format_inventory_report(report: DataFrame) -> str:
    """The report as text: a line for each table, column and audit status. It has few rows and is fetched whole."""
    found = {(r["section"], r["table_name"], r["item"]): r for r in report.collect()}
    lines = []
    for (section, table, _), row in found.items():
        if section == "rows":
            columns = sorted((r for (s, t, _), r in found.items() if s == "schema" and t == table), key=lambda r: r["position"])
            lines.append(f"{table}: {row['value']:,} rows, {len(columns)} columns")
            for column in columns:
                missing = found.get(("nulls", table, column["item"]))
                lines.append(f"    {column['item']} ({column['data_type']})" + (f", {missing['value']:,} missing" if missing else ""))
    outcomes = sorted((r for (section, _, _), r in found.items() if section == "audit"), key=lambda r: -r["value"])
    return "\n".join([*lines, *[f"{r['value']:>12,}  {r['item']}" for r in outcomes]])


def catalog_report_tables(spark: SparkSession, enrollment_table: str = "stg_enrollment") -> list[tuple[str, DataFrame]]:
    return [
        ("trf_assets", spark.table(qualified(spark, "trf_assets"))),
        ("stg_enrollment", spark.table(qualified(spark, enrollment_table))),
        ("trf_employees", spark.table(qualified(spark, "trf_employees"))),
    ]


def elt_refresh_run(spark: SparkSession, raw_dir: str, seed: int = 7, echo=print) -> DataFrame:
    """The whole refresh: staging load, depreciation, views, report.

    Steps run in order and the first failure stops the run. Every step replaces
    whole tables, so a rerun after a stop, or twice in a row, leaves the same
    tables as one clean run (depreciation draws repeat for the same seed).
    Returns the audit status counts of the published audit view.
    """
    staging_refresh(spark, extracts_in_turn(spark, raw_dir))
    seed_staged_depreciation(spark, seed)
    publish_views(spark)
    report = inventory_report(catalog_report_tables(spark), spark.table(AUDIT_VIEW))
    echo(format_inventory_report(report))
    return profile.audit_summary(spark.table(AUDIT_VIEW))


MART_NAMES = ("mart_overview", "mart_audit", "mart_lifecycle", "mart_enrollment", "mart_assignment")


def mart_builders(
    assets_clean: DataFrame, employees_clean: DataFrame, enrollment: DataFrame, as_of: str, audited=None
) -> dict[str, Callable[[], DataFrame]]:
    """How to build each of the five dashboard tables; only what a table needs is planned.

    ``audited``: precomputed audit pairs.
    """

    @cache
    def pairs() -> DataFrame:
        return audited or reconcile.audited_pairs(assets_clean, enrollment, ["Entra_Join_Type", "OS"])

    def audit() -> DataFrame:
        return pairs().select(*reconcile.AUDIT_COLUMNS)

    return {
        "mart_overview": lambda: marts.mart_overview(assets_clean, audit()),
        "mart_audit": lambda: marts.mart_audit(audit()),
        "mart_lifecycle": lambda: marts.mart_lifecycle(assets_clean, as_of),
        "mart_enrollment": lambda: marts.mart_enrollment(pairs()),
        "mart_assignment": lambda: marts.mart_assignment(assets_clean, employees_clean),
    }


def write_mart(spark: SparkSession, name: str, df: DataFrame, of: str = "") -> DataFrame:
    """Replace dashboard table ``name`` whole and return it as stored; ``of`` names the versions it reflects."""
    replace_table(spark, name, df, of=of)
    return spark.table(qualified(spark, name))


def dashboard_refresh(
    spark: SparkSession, assets_clean: DataFrame, employees_clean: DataFrame, enrollment: DataFrame, as_of: str, of: str = ""
) -> DataFrame:
    """Rebuild the five dashboard tables; returns (mart_name, rows) as stored.

    The audit pairs feed three marts, so they are computed once and kept
    (memory, spilling to disk) until the five tables are written.
    """
    audited = reconcile.audited_pairs(assets_clean, enrollment, ["Entra_Join_Type", "OS"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        builders = mart_builders(assets_clean, employees_clean, enrollment, as_of, audited)
        built = {name: build() for name, build in builders.items()}
        counts = [(name, write_mart(spark, name, built[name], of).count()) for name in MART_NAMES]
    finally:
        audited.unpersist()
    return spark.createDataFrame(counts, "mart_name string, rows bigint")
