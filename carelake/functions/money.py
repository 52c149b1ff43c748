"""Money arithmetic in whole cents.

Amounts are stored as doubles with two decimals.  Adding doubles gives
results whose last digits depend on row order, and so on partitioning.
Converting each amount to a whole number of cents first makes every sum
exact and the same on every run and cluster size; long addition also
stays in generated code.  CENTS_SCALE is the number of decimals kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_SCALE = 2
_FACTOR = 10 ** CENTS_SCALE


def cents(c: Column | str) -> Column:
    """Amount as a whole number of cents (long); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * _FACTOR).cast("long")


def from_cents(total: Column | str) -> Column:
    """A cent total back to a double amount; NULL stays NULL."""
    col = F.col(total) if isinstance(total, str) else total
    return col.cast("double") / _FACTOR


def mean_from_cents(total: Column | str, count: Column | str) -> Column:
    """Mean amount from a cent total and a non-NULL count; NULL when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("double"), n.cast("double") * _FACTOR)
