"""Row filters of the reports: store and product, the recent date window, and
the latest periods that hold data.

Range bounds that depend on the data (the latest date, the N-th latest
period) are scalar subqueries: Spark computes the one value first and then
filters the raw ``date`` column, so no row is joined or broadcast and the
comparison stays a plain range predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import period_start
from stockflow.schema import DEFAULT_WINDOW_DAYS

DEFAULT_PERIOD_COUNTS = {"day": 31, "week": 4, "month": 12, "year": 3}


def store_product_filter(stock: DataFrame, store_id: str | None = None, product_id: str | None = None) -> DataFrame:
    """Rows of one store, one product, both, or all; ``None`` means no filter."""
    out = stock
    if store_id is not None:
        out = out.where(F.col("store_id") == F.lit(store_id))
    if product_id is not None:
        out = out.where(F.col("product_id") == F.lit(product_id))
    return out


def latest_date(stock: DataFrame) -> Column:
    """The greatest non-null date, as a scalar subquery column."""
    return stock.select(F.max("date")).scalar()


def _as_date(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        v = dt.date.fromisoformat(v)
    return F.lit(v)


def recent_window(
    stock: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Rows dated in [start, end]; by default the latest date and the ``days`` before it.

    The default spans ``days + 1`` dates. Rows with a null date are outside.
    """
    if start is None and end is None:
        # One bound, all inside one subquery: so the scan gets a plain value to prune by.
        return stock.where(F.col("date") >= stock.select(F.date_sub(F.max("date"), days)).scalar())
    end_c = _as_date(end) if end is not None else latest_date(stock)
    start_c = _as_date(start) if start is not None else F.date_sub(end_c, days)
    return stock.where(F.col("date").between(start_c, end_c))


def last_periods_start(stock: DataFrame, grain: str, n: int | None = None) -> Column:
    """First day of the n-th latest period of ``grain`` that holds a dated row."""
    n = n or DEFAULT_PERIOD_COUNTS[grain]
    periods = (
        stock.where(F.col("date").isNotNull())
        .select(period_start("date", grain).alias("p"))
        .distinct()
        .orderBy(F.col("p").desc())
        .limit(n)
    )
    return periods.select(F.min("p")).scalar()


def last_periods(stock: DataFrame, grain: str = "week", n: int | None = None) -> DataFrame:
    """Rows in the ``n`` latest periods of ``grain`` that hold data (4 weeks,
    12 months or 3 years by default). Periods without rows do not count.

    Every period from the n-th latest one onwards that has rows is among the n
    latest, so the selection is a single range filter on the raw date.
    """
    return stock.where(F.col("date") >= last_periods_start(stock, grain, n))


def period_range(stock: DataFrame, grain: str, first, last) -> DataFrame:
    """Rows in the whole periods of ``grain`` from the one holding ``first`` to
    the one holding ``last``, inclusive; a range filter on the raw date."""
    start = period_start(_as_date(first), grain)
    end_start = period_start(_as_date(last), grain)
    end = {
        "day": end_start,
        "week": F.date_add(end_start, 6),
        "month": F.last_day(end_start),
        "year": F.date_add(F.add_months(end_start, 12), -1),
    }[grain]
    return stock.where(F.col("date").between(start, end))
