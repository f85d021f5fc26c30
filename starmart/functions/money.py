"""Exact money arithmetic.

Prices and freight arrive as doubles with two decimals. Summing doubles makes the last digits
depend on partitioning, so each operand is cast to a fixed-scale decimal, summed exactly, and only
the final total is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def cents(value: Column) -> Column:
    """A two-decimal money value as an exact decimal."""
    return value.cast(MONEY_TYPE)


def revenue_cents(price: Column, freight: Column) -> Column:
    """price + freight of one line, exact."""
    return cents(price) + cents(freight)


def money_sum(value: Column) -> Column:
    """Exact sum of a decimal money column, returned as double."""
    return F.sum(value).cast("double")
