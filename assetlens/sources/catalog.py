"""Staging and published tables in the session catalog.

A table is replaced by writing its new rows to a fresh versioned folder and
then pointing the table at that folder (``ALTER TABLE ... SET LOCATION``).
The switch is one metadata update: a reader sees the old rows or the new rows,
never a mix, and a load that fails before the switch leaves the old rows in
place. Views defined by SQL text over the table name resolve the table when
queried, so they stay valid and see the new rows. Older version folders are
left for the operator's retention policy; the library never deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where versioned table folders live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def qualified(spark: SparkSession, name: str) -> str:
    """``database.name`` in the current database; temporary views never shadow it."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def validate_extract(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check that an extract has exactly the expected columns and types.

    Resolving the schema also proves the extract is readable. Raises ValueError
    naming the extract; returns the columns in declared order.
    """
    try:
        actual = {f.name: f.dataType for f in df.schema.fields}
    except Exception as err:
        raise ValueError(f"extract {name} is not readable: {err}") from err
    expected = {f.name: f.dataType for f in schema.fields}
    if set(actual) != set(expected):
        raise ValueError(
            f"extract {name} has columns {sorted(actual)}, expected {sorted(expected)}"
        )
    wrong = [c for c, t in expected.items() if actual[c] != t]
    if wrong:
        raise ValueError(f"extract {name} has unexpected types for {wrong}")
    return df.select(*schema.fieldNames())


def table_folder(spark: SparkSession, name: str) -> str | None:
    """The folder that table ``name`` of the current database reads, None if there is no such table."""
    if not spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{name}"):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, name)}").where("col_name = 'Location'")
    return described.collect()[-1]["data_type"].rstrip("/")


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str | None = None, of: str = "") -> str:
    """Write ``df`` to a new version folder and switch table ``name`` to it.

    Creates the table on first use. ``of`` names what the rows were made from and becomes
    part of the folder's name. Returns the version folder.
    """
    root = root or warehouse_root(spark)
    version = f"{root}/assetlens_tables/{name}/v-{uuid.uuid4().hex}{of and f'-of-{of}'}"
    df.write.mode("errorifexists").parquet(version)
    target = qualified(spark, name)
    if spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{name}"):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {target}")
    else:
        spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{version}'")
    if spark.catalog.tableExists(f"{spark.catalog.currentDatabase()}.{name}_current"):
        _point_current_view(spark, name, version)
    return version


def staging_refresh(
    spark: SparkSession,
    extracts: list[tuple[str, DataFrame, T.StructType]],
    root: str | None = None,
) -> DataFrame:
    """Load extracts into staging tables of the same names, in order.

    Each extract is validated before its table is touched; the first failure
    raises naming the extract, leaving that table and later ones unchanged.
    Loading the same extracts twice gives the same tables as loading once.
    Returns (table_name, rows).
    """
    counts = []
    for name, df, schema in extracts:
        checked = validate_extract(df, schema, name)
        replace_table(spark, name, checked, root)
        counts.append((name, spark.table(qualified(spark, name)).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_sql_view(spark: SparkSession, name: str, sql: str) -> None:
    """Define or replace a session view by SQL text, so it re-reads its tables when queried."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")


def publish_lasting_view(spark: SparkSession, name: str, sql: str) -> None:
    """Define or replace a catalog view by SQL text; every session on the catalog can read it."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(spark, name)} AS {sql}")


def _point_current_view(spark: SparkSession, name: str, version: str) -> None:
    publish_lasting_view(spark, f"{name}_current", f"SELECT * FROM parquet.`{version}`")


def follow_table(spark: SparkSession, name: str) -> str:
    """Publish the view ``{name}_current``, which every session sees at its newest version; returns its full name.

    A session remembers the files of each table it has read, also after another session
    switched the table to a new folder. The text of a view is looked up at every query, so
    :func:`replace_table` points this view to each new version. A load that stops between the
    two switches leaves the view at the earlier rows, and the next load mends it.
    """
    version = table_folder(spark, name)
    if version is None:
        raise ValueError(f"there is no table {name} to follow")
    _point_current_view(spark, name, version)
    return qualified(spark, f"{name}_current")
