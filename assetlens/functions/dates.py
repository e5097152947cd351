"""Strict ISO date parsing for date columns exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an ISO calendar date: four, two and two digits.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Date text to a date.

    NULL and '' give NULL. Otherwise leading and trailing spaces are removed and
    a value of the exact form YYYY-MM-DD naming a real calendar day gives that
    date; anything else ('2021-02-30', '15/03/2021', a time suffix, 'unknown')
    gives NULL instead of failing the job.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(ISO_DATE_SHAPE), F.try_to_date(trimmed, "yyyy-MM-dd"))


def invalid_date_text(c) -> Column:
    """True for a text that is not NULL, not '' and not a valid ISO date."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit("")) & iso_date(col).isNull()


def iso_date_sql(column: str) -> str:
    """:func:`iso_date` as Spark SQL text, for view definitions."""
    trimmed = f"trim(`{column}`)"
    return f"CASE WHEN {trimmed} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({trimmed}, 'yyyy-MM-dd') END"
