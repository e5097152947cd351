"""Cleaning and staging-level checks of the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import invalid_date_text, uniform
from assetlens.functions.dates import iso_date_sql
from assetlens.schemas import (
    ASSET_DATE_COLUMNS,
    ASSET_DOUBLE_COLUMNS,
    DEFAULT_DEPRECIATION_RATE,
    DEPRECIATION_BANDS,
    STG_ASSETS_SCHEMA,
)


def clean_assets_columns() -> list[str]:
    """The cleaned asset columns as Spark SQL expressions over the staging table."""
    cols = []
    for field in STG_ASSETS_SCHEMA.fields:
        name = field.name
        if name in ASSET_DATE_COLUMNS:
            cols.append(f"{iso_date_sql(name)} AS `{name}`")
        elif name in ASSET_DOUBLE_COLUMNS:
            cols.append(f"nanvl(`{name}`, CAST(NULL AS DOUBLE)) AS `{name}`")
        else:
            cols.append(f"`{name}`")
    return cols


def clean_employees_columns() -> list[str]:
    """The cleaned roster columns as Spark SQL expressions over the raw roster."""
    return [
        "`Employee_ID`",
        "trim(`Full_Name`) AS full_name",
        "trim(`Department`) AS department",
        "trim(`Position`) AS position",
        f"{iso_date_sql('Join_Date')} AS join_date",
        "trim(`Status`) AS status",
    ]


def clean_assets(stg_assets: DataFrame) -> DataFrame:
    """The cleaned asset view: the 18 staging columns in staging order.

    The four date texts become dates: NULL and '' give NULL, otherwise leading
    and trailing spaces are removed and an exact YYYY-MM-DD naming a real day
    gives that date, anything else NULL. NaN in the double columns becomes NULL;
    every other value passes unchanged. Cleaning removes no rows.
    """
    return stg_assets.selectExpr(*clean_assets_columns())


def clean_employees(dim_employees: DataFrame) -> DataFrame:
    """The cleaned roster view.

    ``Employee_ID`` passes through untrimmed; four text columns lose leading and
    trailing spaces (tabs, case and Unicode form are kept) and take lower-case
    names; ``Join_Date`` becomes ``join_date``, a date, as in :func:`clean_assets`.
    """
    return dim_employees.selectExpr(*clean_employees_columns())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; order, types and rows are unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def seed_depreciation(
    stg_assets: DataFrame,
    seed: int,
    bands: dict | None = None,
    default_rate: float = DEFAULT_DEPRECIATION_RATE,
    key: str = "asset_id",
) -> DataFrame:
    """Replace every ``depreciation_rate`` with a draw from its category's band.

    A category in ``bands`` (exact match) draws ``low + u * width`` with ``u``
    uniform in [0, 1) and keyed by ``key``, so copies of one asset get one rate
    and the draw does not depend on partitioning. Other categories, NULL and
    misspellings get ``default_rate``.
    """
    bands = DEPRECIATION_BANDS if bands is None else bands
    u = uniform(seed, "depreciation", F.col(key))
    rate = F.lit(float(default_rate))
    for category, (low, width) in reversed(list(bands.items())):
        rate = F.when(F.col("device_category") == F.lit(category), F.lit(low) + u * F.lit(width)).otherwise(rate)
    return stg_assets.withColumn("depreciation_rate", rate)


def date_validation_report(stg_assets: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Every date text that is neither NULL, '' nor a valid ISO date.

    One row per invalid value occurrence: (table_name, row_id, column_name,
    value) with the original, untrimmed text. Each table is scanned once; the
    date columns are unpivoted and filtered in the same stage.
    """

    def invalid(df: DataFrame, table: str, id_col: str, date_cols) -> DataFrame:
        stacked = df.select(
            F.col(id_col).alias("row_id"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in date_cols])
            ).alias("d"),
        )
        return stacked.where(invalid_date_text(F.col("d.value"))).select(
            F.lit(table).alias("table_name"), "row_id", "d.column_name", "d.value"
        )

    return invalid(stg_assets, "stg_assets", "asset_id", ASSET_DATE_COLUMNS).unionByName(
        invalid(dim_employees, "dim_employees", "Employee_ID", ["Join_Date"])
    )


def duplicate_key_report(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keys that occur in more than one row.

    ``tables`` lists (table_name, DataFrame, key column). One row per non-NULL
    key value held by two or more rows: ``rows`` counts them and
    ``distinct_rows`` counts the different whole rows among them (1 means
    verbatim repeats only). Whole rows are compared through two independent
    hashes of all columns (96 bits), so only the key and the hashes are
    shuffled, never the wide rows; both aggregation levels combine map-side, so
    a key holding a large share of a table does not overload one task.
    """
    parts = []
    for table_name, df, key in tables:
        cols = [F.col(c) for c in df.columns]
        flags = [c.isNull() for c in cols]
        per_row = (
            df.where(F.col(key).isNotNull())
            .select(F.col(key).alias("key_value"), F.xxhash64(*cols, *flags).alias("_h1"), F.hash(*flags, *cols).alias("_h2"))
            .groupBy("key_value", "_h1", "_h2")
            .count()
        )
        per_key = per_row.groupBy("key_value").agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("rows") > 1).select(
                F.lit(table_name).alias("table_name"),
                F.lit(key).alias("column_name"),
                "key_value",
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
