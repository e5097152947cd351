"""Sums of money that do not depend on the order of the rows.

Adding doubles rounds after every step, so the last digit of a total changes with the
layout of the data. Decimal sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Listed prices are below 10^14 and need no more than a hundredth of a cent.
PRICE = "decimal(18,4)"
# Amounts worked out from prices have more digits.
COMPUTED = "decimal(28,10)"


def exact_amount(amount: Column | str, kind: str = PRICE) -> Column:
    return (F.col(amount) if isinstance(amount, str) else amount).cast(kind)


def total(amount: Column | str, kind: str = PRICE) -> Column:
    """Sum of the amounts that are known, 0 if there is none."""
    return F.coalesce(F.sum(exact_amount(amount, kind)).cast("double"), F.lit(0.0))
