"""Calendar periods and their labels.

Weeks run Monday to Sunday and are named by their Sunday; months and years
are calendar ones. A period is represented by its first day (a DATE), which
keeps range filters on the raw date column and lets Parquet prune row groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "year")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(date: str | Column, grain: str) -> Column:
    """First day of the day, week (Monday), month or year holding ``date``."""
    d = _c(date)
    if grain == "day":
        return d
    if grain in ("week", "month", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def week_ending(date: str | Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``date``."""
    return F.date_add(F.trunc(_c(date), "week"), 6)


def week_label(date: str | Column) -> Column:
    """'W ' and the week's Sunday, e.g. 'W 2024-01-21'."""
    return F.concat(F.lit("W "), F.date_format(week_ending(date), "yyyy-MM-dd"))


def month_label(date: str | Column) -> Column:
    """Month as 'yyyy-MM'."""
    return F.date_format(_c(date), "yyyy-MM")


def month_name_label(date: str | Column) -> Column:
    """Month as its English name and year, e.g. 'January 2024'."""
    return F.date_format(_c(date), "MMMM yyyy")


def year_label(date: str | Column) -> Column:
    return F.date_format(_c(date), "yyyy")


def long_date_label(date: str | Column) -> Column:
    """A date as 'January 5, 2024'."""
    return F.date_format(_c(date), "MMMM d, yyyy")
