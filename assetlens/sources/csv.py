"""Header CSV extracts: reading with a declared schema, finding, writing.

Missing values follow the dataframe library's defaults that produced the
extracts: an empty field or one of the tokens below is NULL.
"""

from __future__ import annotations

import csv
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetlens.sources.quoted_lines import csv_fields

# Field texts read as missing values.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


PARSING = {"escape": '"', "mode": "FAILFAST"}


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that readers take for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def header_columns(spark: SparkSession, path: str, max_lines: int = 100) -> list[str]:
    """Column names in the header of one file; none for an empty file.

    Only the start of the file is read; a header with line breaks in its names may
    take ``max_lines``. Repeated names get their position appended, as Spark does.
    """
    lines = spark.read.text(literal_path(path)).head(max_lines)
    names = next((names for names in csv.reader(f"{line[0]}\n" for line in lines) if names), [])
    seen = Counter(name.lower() for name in names)
    return [f"{name}{i}" if seen[name.lower()] > 1 else name or f"_c{i}" for i, name in enumerate(names)]


def has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether some quoted field may go on in the next line.

    A record that ends with its line has an even number of quotes. If all lines
    do, none goes on in the next.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def field_value(column: str, na_tokens=NA_TOKENS) -> Column:
    """A field's text, NULL where it is missing."""
    text = F.col(f"`{column}`")
    return F.when(text.isNull() | (text == F.lit("")) | text.isin(*na_tokens), F.lit(None)).otherwise(text)


def typed_fields(raw: DataFrame, schema: T.StructType, na_tokens=NA_TOKENS) -> DataFrame:
    """Columns of ``schema`` from a table of texts, missing values as NULL."""
    missing = set(schema.fieldNames()) - set(raw.columns)
    if missing:
        raise ValueError(f"extract lacks columns {sorted(missing)}")
    cols = []
    for field in schema.fields:
        value = field_value(field.name, na_tokens)
        if isinstance(field.dataType, T.BooleanType):
            typed = F.when(value == F.lit("True"), F.lit(True)).when(value == F.lit("False"), F.lit(False))
            typed = F.when(value.isNull() | typed.isNotNull(), typed).otherwise(
                F.raise_error(F.concat(F.lit(f"not a boolean in {field.name}: "), value))
            )
        elif isinstance(field.dataType, T.StringType):
            typed = value
        else:
            typed = value.cast(field.dataType)
        cols.append(typed.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def csv_text_scan(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """All fields of header CSV files as text.

    ``multiline`` allows quoted line breaks. By default the files are searched for such
    fields first. Large files are split over many tasks either way; finding the records
    between quoted line breaks takes two more passes.
    """
    if multiline is None:
        multiline = has_line_breaks_in_fields(spark, path)
    reader = spark.read.options(header=True, multiLine=multiline, **PARSING)
    if not multiline:
        return reader.csv(path)
    names = [name.removesuffix("\r") for name in reader.csv(path).columns]
    return csv_fields(spark, path, names, PARSING | {"multiLine": True})


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    na_tokens=NA_TOKENS,
    multiline: bool | None = None,
) -> DataFrame:
    """Read header CSV files and bind columns to ``schema`` by header name.

    Fields are read as text, the missing-value tokens become NULL, then values
    are cast to the declared types (booleans from exactly 'True' / 'False').
    Long values, Unicode and leading or trailing spaces are kept. ``multiline`` is
    as in :func:`csv_text_scan`.
    """
    return typed_fields(csv_text_scan(spark, path, multiline), schema, na_tokens)


def to_csv_text(df: DataFrame) -> DataFrame:
    """Booleans as 'True' / 'False' text, as the extracts spell them."""
    return df.select(
        *[
            F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
            if isinstance(f.dataType, T.BooleanType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_sink(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write chosen columns as header CSV files into ``path``, replacing earlier output.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty field. The folder is created if missing.
    """
    chosen = df.select(*(columns or df.columns))
    (
        to_csv_text(chosen)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files directly in ``folder`` matching a glob, sorted byte-wise.

    Listing uses the binary file source with only the path selected, so no
    file content is read.
    """
    try:
        listed = (
            spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path").collect()
        )
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    return sorted((r[0] for r in listed), key=lambda p: p.encode("utf-8"))


def csv_first_match(
    spark: SparkSession,
    folder: str,
    patterns: list[str],
    schema: T.StructType,
    na_tokens=NA_TOKENS,
) -> DataFrame:
    """Read the first file found by an ordered list of names and glob patterns.

    The first pattern matching any file wins; among several matches the path
    that sorts first byte-wise wins. Fails naming the folder and patterns when
    nothing matches.
    """
    for pattern in patterns:
        paths = list_files(spark, folder, pattern)
        if paths:
            return csv_scan(spark, paths[0], schema, na_tokens)
    raise FileNotFoundError(f"no file in {folder} matches any of {list(patterns)}")
