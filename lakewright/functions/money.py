"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts or subtotals, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)
