"""Loading the three raw tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.schemas import RAW_SCHEMAS


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema.

    Columns bind by name, so files with extra columns or another column order
    load the same way, and no schema inference pass over the file footers is needed.
    """
    schema = RAW_SCHEMAS[name]
    raw = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return raw.select(*[F.col(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The asset register, the employee roster and the MDM enrollment export."""

    stg_assets: DataFrame
    dim_employees: DataFrame
    stg_enrollment: DataFrame


def load_tables(spark: SparkSession, folder: str) -> RawTables:
    """The three raw tables stored as Parquet under ``folder``."""
    return RawTables(
        stg_assets=read_extract(spark, folder, "stg_assets"),
        dim_employees=read_extract(spark, folder, "dim_employees"),
        stg_enrollment=read_extract(spark, folder, "stg_enrollment"),
    )
