"""Bring the dashboard tables up to date from what a new asset extract changes.

All figures on the dashboards are counts and sums over assets, so a table moves by what
the changed devices now add less what they added before. Serials whose rows differ between
two versions of the register are found first; only their assets and enrollments are
audited again, once in each version.

Every stored dashboard table carries in its folder's name which versions of the three
staging tables it reflects. An update starts from there, so one that stopped half-way can
be run again: finished tables are left alone and no change counts twice. The version of
the asset table that the dashboards reflect must still be there; a table for which it is
unknown, or whose employees, enrollments or reporting day changed too, is built anew.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.money import exact_amount
from assetlens.operators import marts
from assetlens.operators.clean import clean_assets, clean_employees
from assetlens.plans.refresh import MART_NAMES, dashboard_refresh, mart_builders
from assetlens.schemas import RAW_SCHEMAS
from assetlens.sources.catalog import replace_table, table_folder, validate_extract

# What tells the rows of a dashboard table apart, and the count without which a row disappears.
MART_KEYS = {
    "mart_audit": (["device_category", "audit_status"], "count"),
    "mart_lifecycle": (["device_category", "manufacturer", "age_years"], "count"),
    "mart_enrollment": (["Entra_Join_Type", "OS"], "devices"),
    "mart_assignment": (["department", "Employee_ID"], "assets"),
    "mart_overview": ([], None),
}
# Asset columns that a dashboard figure depends on.
FIGURE_COLUMNS = [
    "device_category", "asset_status", "Assigned_To_ID", "manufacturer", "purchase_date", "purchase_price_usd",
]
SHARES = ("share", "healthy_share")
TOTALS = "decimal(30,4)"


def staged_versions(spark: SparkSession, as_of: str) -> str:
    """The current versions of assets, employees and enrollments, and the reporting day."""
    names = [os.path.basename(table_folder(spark, t)) for t in ("stg_assets", "dim_employees", "stg_enrollment")]
    return ".".join([*names, as_of])


def rebuild_dashboards(spark: SparkSession, as_of: str) -> DataFrame:
    """Build the five tables from the staging tables; returns (mart_name, rows)."""
    employees, enrollment = _dimensions(spark)
    assets = clean_assets(_version(spark, table_folder(spark, "stg_assets")))
    return dashboard_refresh(spark, assets, employees, enrollment, as_of, staged_versions(spark, as_of))


def load_assets(spark: SparkSession, extract: DataFrame, as_of: str) -> DataFrame:
    """Replace the staged assets by ``extract`` and update the dashboards.

    Returns, for each dashboard table, (mart_name, rows_added, rows_removed, rows_changed);
    a row has changed if one of its counts has.
    """
    replace_table(spark, "stg_assets", validate_extract(extract, RAW_SCHEMAS["stg_assets"], "stg_assets"))
    return update_dashboards(spark, as_of)


def update_dashboards(spark: SparkSession, as_of: str) -> DataFrame:
    """Bring every dashboard table to the current staging tables; returns as ``load_assets``."""
    current = staged_versions(spark, as_of)
    folders = {name: table_folder(spark, name) for name in MART_NAMES}
    reflected = {name: os.path.basename(folder or "").partition("-of-")[2] for name, folder in folders.items()}
    kept: list[DataFrame] = []
    touched: dict[str, tuple[dict, dict]] = {}
    moved = []
    try:
        # The overview comes last, as it takes its healthy share from the audit table.
        for name in MART_KEYS:
            before = reflected[name]
            if before == current:
                moved.append((name, 0, 0, 0))
                continue
            if before.partition(".")[2] == current.partition(".")[2]:
                if before not in touched:
                    touched[before] = _touched_figures(spark, before.partition(".")[0], as_of, kept)
                new = _moved_table(spark, name, folders[name], touched[before])
            else:
                new = _whole_table(spark, name, as_of)
            folder = replace_table(spark, name, new, of=current)
            written = spark.read.parquet(folder)
            old = spark.read.parquet(folders[name]) if folders[name] else written.limit(0)
            moved.append((name, *_moves(old, written, MART_KEYS[name][0])))
    finally:
        for df in kept:
            df.unpersist()
    return spark.createDataFrame(moved, "mart_name string, rows_added bigint, rows_removed bigint, rows_changed bigint")


def changed_serials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Serials whose assets differ in a column behind the figures, or in their number.

    The rows of a serial shrink to sums of their hashes before the shuffle, so a serial that
    many rows share costs no more than others.
    """
    halves = [F.shiftright(F.col("_hash"), 32), F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))]
    signed = [
        df.select("serial_number", F.xxhash64(*FIGURE_COLUMNS).alias("_hash")).select(
            "serial_number", *[(half * sign).alias(f"_{i}") for i, half in enumerate(halves)], F.lit(sign).alias("_n")
        )
        for df, sign in ((old, -1), (new, 1))
    ]
    sums = [F.sum(c).alias(c) for c in ("_0", "_1", "_n")]
    differing = signed[0].union(signed[1]).groupBy("serial_number").agg(*sums)
    return differing.where("_0 != 0 or _1 != 0 or _n != 0").select("serial_number")


def _version(spark: SparkSession, folder: str, table: str = "stg_assets") -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(folder)


def _dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    employees, enrollment = (_version(spark, table_folder(spark, t), t) for t in ("dim_employees", "stg_enrollment"))
    return clean_employees(employees), enrollment


def _whole_table(spark: SparkSession, name: str, as_of: str) -> DataFrame:
    assets = clean_assets(_version(spark, table_folder(spark, "stg_assets")))
    return mart_builders(assets, *_dimensions(spark), as_of)[name]()


def _touched_figures(spark: SparkSession, before: str, as_of: str, kept: list[DataFrame]) -> tuple[dict, dict]:
    """Builders of each table over the touched devices alone, as they were and as they are."""
    folder = table_folder(spark, "stg_assets")
    states = [clean_assets(_version(spark, f)) for f in (os.path.join(os.path.dirname(folder), before), folder)]
    employees, enrollment = _dimensions(spark)

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    serials = keep(changed_serials(*states))
    enrolled = keep(enrollment.join(serials, "serial_number", "left_semi"))

    def touched(assets: DataFrame) -> DataFrame:
        # Assets without a serial pair with nothing. They all take part, and unchanged ones cancel out.
        assets = assets.select("serial_number", "asset_id", *FIGURE_COLUMNS)
        return keep(assets.join(serials, "serial_number", "left_semi").union(assets.where("serial_number is null")))

    old, new = (mart_builders(touched(assets), employees, enrolled, as_of) for assets in states)
    return old, new


def _moved_table(spark: SparkSession, name: str, folder: str, touched: tuple[dict, dict]) -> DataFrame:
    """The stored table, less what the touched devices added to it, plus what they add now."""
    stored = spark.read.parquet(folder)
    keys, rows = MART_KEYS[name]
    figures = [f for f in stored.schema if f.name not in (*keys, *SHARES)]

    def part(df: DataFrame, sign: int) -> DataFrame:
        amounts = [exact_amount(f.name, TOTALS) if f.dataType.typeName() == "double" else F.col(f.name) for f in figures]
        return df.select(*keys, *[(a * sign).alias(f.name) for a, f in zip(amounts, figures)])

    old, new = (builders[name]() for builders in touched)
    parts = reduce(DataFrame.union, [part(stored, 1), part(new, 1), part(old, -1)])
    sums = parts.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in figures])
    if rows:
        sums = sums.where(F.col(rows) != 0)
    if name == "mart_audit":
        sums = marts.with_category_share(sums)
    if name == "mart_overview":
        audit = spark.read.parquet(table_folder(spark, "mart_audit"))
        sums = sums.withColumn("_k", F.lit(0)).join(marts.healthy_share(audit).withColumn("_k", F.lit(0)), "_k")
    return sums.select(*stored.columns)


def _moves(old: DataFrame, new: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """How many rows are only in ``new``, only in ``old``, and in both with a different count."""
    counts = F.struct(*[f.name for f in new.schema if f.dataType.typeName() == "long"])

    def side(is_new: bool) -> Column:
        return F.max(F.when(F.col("_new") == is_new, F.col("_counts")))

    both = reduce(DataFrame.union, [df.select(*keys, counts.alias("_counts"), F.lit(n).alias("_new")) for df, n in ((old, False), (new, True))])
    pairs = both.groupBy(*keys).agg(side(False).alias("a"), side(True).alias("b"))
    return tuple(pairs.selectExpr("count_if(a is null)", "count_if(b is null)", "count_if(a != b)").first())
