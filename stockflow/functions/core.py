"""Revenue and stock-level expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue(units: str | Column = "units_sold", price: str | Column = "price") -> Column:
    """Units sold times unit price; the discount is not applied.

    Integer units times DECIMAL(18,6) prices gives an exact DECIMAL(38,6), so
    sums do not depend on partition order. Null when either factor is null.
    """
    return (F.col(units) if isinstance(units, str) else units) * (F.col(price) if isinstance(price, str) else price)


def revenue_total(expr: Column) -> Column:
    """Sum of a revenue expression as DOUBLE, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast("double")


def is_low(level: str | Column = "inventory_level", reorder_point: int = 100) -> Column:
    """Level below the reorder point; zero and negative levels are low, null is not."""
    c = F.col(level) if isinstance(level, str) else level
    return F.coalesce(c < F.lit(reorder_point), F.lit(False))


def is_out(level: str | Column = "inventory_level") -> Column:
    """Level exactly zero; null is not out of stock."""
    c = F.col(level) if isinstance(level, str) else level
    return F.coalesce(c == F.lit(0), F.lit(False))


def stock_status(level: str | Column = "inventory_level", reorder_point: int = 100) -> Column:
    """'Good' at or above the reorder point, 'Low Stock' above zero, else 'Out of Stock'.

    Zero, negative and null levels are all 'Out of Stock'.
    """
    c = F.col(level) if isinstance(level, str) else level
    return (
        F.when(c >= F.lit(reorder_point), F.lit("Good"))
        .when(c > F.lit(0), F.lit("Low Stock"))
        .otherwise(F.lit("Out of Stock"))
    )
