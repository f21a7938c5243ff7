"""Aggregations of the warehouse: distinct members and additive measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of ``cols``; NULL is a member like any other value."""
    return df.select(*cols).distinct()


def line_value_expr(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact decimal value of a purchase line (NULL when quantity or price is NULL)."""
    return F.col(quantity) * F.col(unit_price)


def review_measures(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: review_score sums the 0/1 labels, review_count counts non-NULL review ids."""
    return df.groupBy(*keys).agg(
        F.sum("positive_review").cast("long").alias("review_score"),
        F.count("review_id").alias("review_count"),
    )


def spend_measures(df: DataFrame, keys: list[str], out: str = "amount_spent") -> DataFrame:
    """Per group, the exact decimal sum of quantity x unit price (NULL when no line has both)."""
    return df.groupBy(*keys).agg(F.sum(line_value_expr()).alias(out))

