"""NULL handling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as a value that sorts highest."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def differs_or_null(a, b) -> Column:
    """True when two values differ or either is NULL (two NULLs included).

    This is the two-valued inequality of a dataframe library, as opposed to
    SQL's three-valued ``<>``.
    """
    left, right = _col(a), _col(b)
    return F.coalesce(left != right, F.lit(True))
