"""First load of CSV extracts whose column types nobody has declared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.sources.catalog import replace_table
from assetlens.sources.csv import csv_text_scan, field_value, typed_fields

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity)$"
SQL_TYPES = {"double": T.DoubleType(), "boolean": T.BooleanType(), "bigint": T.LongType(), "string": T.StringType()}


def column_profile(raw: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type, value_count, missing_count) of a table of texts.

    All fields count, in one pass over the table. A column without values is
    'double', as is one of whole numbers with gaps.
    """
    whole = lambda v: v.rlike(WHOLE_NUMBER) & v.try_cast("bigint").isNotNull()
    tests = {"values": F.isnotnull, "booleans": lambda v: v.isin("True", "False"), "whole": whole, "numbers": lambda v: v.rlike(NUMBER)}
    counted = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.struct(*[F.count_if(test(field_value(c))).alias(name) for name, test in tests.items()]).alias(f"_{i}")
            for i, c in enumerate(raw.columns)
        ],
    )
    columns = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("n"))
            for i, c in enumerate(raw.columns)
        ]
    )
    values = F.col("c.n.values")
    kind = (
        F.when(values == 0, "double")
        .when(F.col("c.n.booleans") == values, "boolean")
        .when(F.col("c.n.whole") == F.col("_rows"), "bigint")
        .when(F.col("c.n.numbers") == values, "double")
        .otherwise("string")
    )
    return counted.select("_rows", F.explode(columns).alias("c")).select(
        "c.position", "c.column_name", kind.alias("inferred_type"), values.alias("value_count"), (F.col("_rows") - values).alias("missing_count")
    )


def load_with_inferred_types(spark: SparkSession, extracts: dict[str, str]) -> DataFrame:
    """Create a staging table for each (table name, CSV path) and report its columns.

    The types follow from every field of the file, so a late text value cannot
    break the load. Returns the profile of each table's columns with ``table_name``.
    """
    reports = []
    for table, path in extracts.items():
        raw = csv_text_scan(spark, path)
        profile = column_profile(raw).collect()  # one row per column
        schema = T.StructType([T.StructField(c["column_name"], SQL_TYPES[c["inferred_type"]]) for c in profile])
        replace_table(spark, table, typed_fields(raw, schema))
        reports.append(
            spark.createDataFrame(
                [(table, *c) for c in profile],
                "table_name string, position int, column_name string, inferred_type string, value_count bigint, missing_count bigint",
            )
        )
    return reduce(DataFrame.unionByName, reports)
