"""What a new extract changes in a table, kept as history before the table is replaced."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.sources.catalog import qualified, replace_table, warehouse_root

CHANGE_COLUMNS = ("change", "column_name", "old_value", "new_value")


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows added and removed, and every changed value, between two states of a table.

    One row per key that only one state has ('added' or 'removed'), and one row per
    changed column of the others. Repeated rows count once; NULL equals NULL and NaN
    equals NaN. Both states go through one shuffle and shrink to a row per key before it.
    """
    columns = [c for c in new.columns if c != key]
    sides = [df.select(F.col(key), F.struct(*columns).alias("_row"), F.lit(is_new).alias("_new")) for df, is_new in ((old, False), (new, True))]
    both = (
        sides[0]
        .union(sides[1])
        .groupBy(key)
        .agg(F.max(F.when(~F.col("_new"), F.col("_row"))).alias("_old"), F.max(F.when(F.col("_new"), F.col("_row"))).alias("_new"))
    )

    def entry(change: str, column: str | None = None):
        old_value, new_value = (F.col(f"{side}.`{column}`").cast("string") if column else F.lit(None).cast("string") for side in ("_old", "_new"))
        values = (F.lit(change), F.lit(column).cast("string"), old_value, new_value)
        return F.struct(*[v.alias(name) for v, name in zip(values, CHANGE_COLUMNS)])

    differing = [F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), entry("changed", c)) for c in columns]
    found = (
        F.when(F.col("_old").isNull(), F.array(entry("added")))
        .when(F.col("_new").isNull(), F.array(entry("removed")))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    return both.select(key, F.explode(found).alias("_change")).select(key, "_change.*")


def load_with_history(spark: SparkSession, table: str, extract: DataFrame, key: str, history: str, load_id: str) -> DataFrame:
    """Append what ``extract`` changes to table ``history``, then replace ``table`` by it.

    The history has one partition per load. A load that stopped before the table was
    replaced finds the same changes again and its partition then points to the new
    copy of them; one that stopped later finds none and leaves the partition alone.
    So each change is on record once. Returns the changes recorded for ``load_id``.
    """
    found = changed_values(spark.table(qualified(spark, table)), extract, key)
    target, partition = qualified(spark, history), f"PARTITION (load_id = '{load_id}')"
    root = f"{warehouse_root(spark)}/assetlens_tables/{history}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({columns}, load_id STRING) USING parquet PARTITIONED BY (load_id) LOCATION '{root}'")
    copy = f"{root}-loads/{uuid.uuid4().hex}"
    found.write.parquet(copy)
    if not spark.read.schema(found.schema).parquet(copy).isEmpty():
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {partition} LOCATION '{copy}'")
        spark.sql(f"ALTER TABLE {target} {partition} SET LOCATION '{copy}'")
    replace_table(spark, table, extract)
    return spark.table(target).where(F.col("load_id") == load_id).drop("load_id")
