"""Shared pieces of the corpus operators: word splitting, document keys, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.session import scratch_path

# Word separators: the ASCII white space characters.
SPACES = " \t\n\x0b\x0c\r"
WORD_SPLIT = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"


def text_of(column: Column | str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; empty for blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_SPLIT))


def text_key(text: Column) -> Column:
    """With the document id, tells rows of one id but different texts apart."""
    return F.xxhash64(text)


def columns_besides(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` other than ``names``, in any spelling of upper and lower case."""
    return [c for c in df.columns if c.lower() not in names]


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from the files, so neither a second use nor a lost
    executor makes Spark compute the step again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
