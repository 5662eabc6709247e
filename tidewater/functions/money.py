"""Money aggregation.

Amounts are lira with at most two decimals, but row-level arithmetic on doubles leaves
binary noise (278.19000000000005) and double sums depend on their order. Summing whole
cents as decimals makes totals exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(amount: Column | str) -> Column:
    """Exact sum of an amount column as DOUBLE; NULLs are ignored, NULL if none."""
    return F.sum(_col(amount).cast(CENTS)).cast("double")


def money_total(amount: Column | str) -> Column:
    """Like :func:`money_sum` but 0 instead of NULL when nothing is summed."""
    return F.coalesce(money_sum(amount), F.lit(0.0))
