"""Loading the analysis tables from the catalog, or from raw CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.operators.clean import normalize_columns
from assetlens.schemas import RAW_SCHEMAS
from assetlens.sources.csv import csv_first_match

# Analysis table -> (raw extract schema name, file name stem).
ANALYSIS_SOURCES = {
    "trf_assets": ("stg_assets", "assets"),
    "stg_enrollment": ("stg_enrollment", "enrollment"),
    "trf_employees": ("dim_employees", "employees"),
}


def source_fallback(spark: SparkSession, csv_dir: str, tables=tuple(ANALYSIS_SOURCES)) -> tuple[dict, str]:
    """The analysis tables and where they came from ('catalog' or 'csv').

    All tables are resolved in the catalog first. If any of them cannot be
    resolved, all are read from ``csv_dir`` instead (``extract_<stem>.csv``,
    else ``master_<stem>.csv``) with lower-cased column names and no cleaning,
    so callers can decide to clean. Only resolution failures trigger the
    fallback; errors while reading rows surface later as usual.
    """
    try:
        frames = {t: spark.table(t) for t in tables}
        for df in frames.values():
            df.schema
        return frames, "catalog"
    except Exception as err:
        if "TABLE_OR_VIEW_NOT_FOUND" not in str(err) and "not found" not in str(err).lower():
            raise
    frames: dict[str, DataFrame] = {}
    for t in tables:
        raw_name, stem = ANALYSIS_SOURCES[t]
        df = csv_first_match(spark, csv_dir, [f"extract_{stem}.csv", f"master_{stem}.csv"], RAW_SCHEMAS[raw_name])
        frames[t] = normalize_columns(df)
    return frames, "csv"
