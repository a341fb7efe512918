"""Small hand-made inventory tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from stockflow.schema import STOCK_SCHEMA

# Ten rows in file order: a year and week boundary, a date tie (rows 7 and 8),
# a zero-revenue day, gaps, levels on both thresholds, one product in two categories.
GOLDEN_ROWS = [
    ("2023-12-30", "S1", "P1", "Toys", "North", 200, 10, 20, 12, "10.00", "0.1", "Sunny", "0", "9.50", "Winter"),
    ("2023-12-30", "S1", "P2", "Food", "North", 50, 20, 0, 18, "2.50", "0", "Rainy", "0", "2.60", "Winter"),
    ("2023-12-31", "S1", "P1", "Toys", "North", 90, 0, 30, 5, "10.00", "0", "Snowy", "1", "10.20", "Winter"),
    ("2023-12-31", "S2", "P1", "Toys", "South", 100, 0, 0, 4, "12.00", "0", "Cloudy", "1", "11.00", "Winter"),
    ("2024-01-01", "S1", "P1", "Toys", "North", 0, 5, 50, 40, "10.00", "0.2", "Windy", "1", "9.90", "Winter"),
    ("2024-01-01", "S1", "P2", "Food", "North", 9, 40, 10, 35, "2.50", "0", "Sunny", "1", "2.40", "Winter"),
    ("2024-01-15", "S2", "P1", "Toys", "South", 150, 10, 0, 9, "12.00", "0", "Sunny", "0", "12.50", "Winter"),
    ("2024-01-15", "S2", "P1", "Toys", "South", 140, 5, 0, 6, "12.00", "0", "Sunny", "0", "12.50", "Winter"),
    ("2024-03-04", "S2", "P3", "Toys", "South", 10, 3, 25, 8, "20.00", "0", "Rainy", "0", "21.00", "Spring"),
    ("2024-03-04", "S1", "P3", "Food", "North", 300, 24, 0, 20, "2.50", "0", "Rainy", "0", "2.55", "Spring"),
]


def typed_row(row_id, r):
    d, s, p, c, reg, lvl, sold, ordered, fc, price, disc, w, h, comp, season = r
    return (
        row_id,
        None if d is None else dt.date.fromisoformat(d),
        s,
        p,
        c,
        reg,
        lvl,
        sold,
        ordered,
        None if fc is None else D(str(fc)),
        None if price is None else D(price),
        None if disc is None else D(disc),
        w,
        h,
        None if comp is None else D(comp),
        season,
    )


def golden(spark):
    return spark.createDataFrame([typed_row(i + 1, r) for i, r in enumerate(GOLDEN_ROWS)], STOCK_SCHEMA)


def stock_from(spark, rows):
    """A stock table from (date, store, product, category, level, units, price) tuples, row_id in order."""
    full = [
        (d, s, p, c, "North", lvl, units, 0, 10, price, "0", "Sunny", "0", "1.00", "Winter")
        for d, s, p, c, lvl, units, price in rows
    ]
    return spark.createDataFrame([typed_row(i + 1, r) for i, r in enumerate(full)], STOCK_SCHEMA)
