"""Sales reports: revenue per row, per period and category, per store,
product and season, period-over-period change, year-on-year growth, period
KPIs and the top products of each category.

Revenue is units sold times price, without the discount, summed exactly in
DECIMAL and returned as DOUBLE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import compact_label, month_label, period_start, revenue, revenue_total, week_ending
from stockflow.operators.filters import last_periods, period_range, recent_window, store_product_filter


def revenue_rows(stock: DataFrame) -> DataFrame:
    """Every row's revenue, exactly: DECIMAL(38,6), null when a factor is null."""
    return stock.select("row_id", revenue().alias("revenue"))


def _revenue_by(stock: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return stock.where(cond).groupBy(*keys).agg(revenue_total(revenue()).alias("revenue"))


def revenue_by_store_category(stock: DataFrame) -> DataFrame:
    return _revenue_by(stock, ["store_id", "category"])


def revenue_by_product_category(stock: DataFrame) -> DataFrame:
    return _revenue_by(stock, ["product_id", "category"])


def revenue_by_seasonality(stock: DataFrame) -> DataFrame:
    """Revenue per stored seasonality label, used as stored, not derived from the date."""
    return _revenue_by(stock, ["seasonality"])


def revenue_share_by_category(stock: DataFrame) -> DataFrame:
    """Revenue per category and its percentage of all categories' revenue."""
    per_cat = _revenue_by(stock, ["category"])
    # One row per category: the unpartitioned window runs over that small result.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.withColumn("share_pct", F.try_divide(F.col("revenue"), total) * 100)


def compact_revenue_labels(stock: DataFrame) -> DataFrame:
    """Store-and-category revenue with its short chart label ('1.2K', '3.4M')."""
    return revenue_by_store_category(stock).withColumn("label", compact_label("revenue"))


def top_products_by_category(stock: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products per category, ties to the lower product id."""
    per_product = revenue_by_product_category(stock)
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_id", "revenue")
    )


#: Stands for the latest date in the data where a report takes an ``as_of`` date.
LATEST = "latest"


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def revenue_yoy(stock: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue of as_of's calendar year and the year before, and the growth in percent.

    ``as_of`` is today by default; ``LATEST`` stands for the data's latest date.
    The current year is counted whole, even past ``as_of``. Growth is 0 unless
    the previous year's revenue is positive.
    """
    if as_of == LATEST:
        # One bound, all inside one subquery: so the scan gets a plain value to
        # prune by. What it lets through is the latest year and the one before.
        first_day = stock.select(F.make_date(F.year(F.max("date")) - 1, F.lit(1), F.lit(1))).scalar()
        per_year = stock.where(F.col("date") >= first_day).groupBy(F.year("date").alias("y")).agg(revenue_total(revenue()).alias("r"))
        totals = per_year.agg(
            F.coalesce(F.when(F.count("*") > 1, F.min_by("r", "y")), F.lit(0.0)).alias("prev_year_revenue"),
            F.coalesce(F.max_by("r", "y"), F.lit(0.0)).alias("current_year_revenue"),
        )
    else:
        year, row_year, rev = F.year(_as_of(as_of)), F.year("date"), revenue()
        # A range on the raw date: pushed to the scan (and to date partitions).
        first_day = F.make_date(year - 1, F.lit(1), F.lit(1))
        next_year = F.make_date(year + 1, F.lit(1), F.lit(1))
        totals = stock.where((F.col("date") >= first_day) & (F.col("date") < next_year)).agg(
            revenue_total(F.when(row_year == year - 1, rev)).alias("prev_year_revenue"),
            revenue_total(F.when(row_year == year, rev)).alias("current_year_revenue"),
        )
    return totals.withColumn("growth_pct", _growth(F.col("prev_year_revenue"), F.col("current_year_revenue")))


def _growth(prev: Column, cur: Column) -> Column:
    return F.when(prev > 0, (cur - prev) / prev * 100).otherwise(F.lit(0.0))


def period_kpis(stock: DataFrame) -> DataFrame:
    """Revenue, units, mean revenue per period and mean price at four grains.

    One pass: the fact rows collapse to one row per date carrying additive
    sums and the price count, and every grain is derived from those few rows.
    Mean period revenue divides by periods that hold rows; the mean price is
    the plain mean of the non-null prices.
    """
    daily = (
        stock.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.sum(revenue()).alias("rev"),
            F.sum("units_sold").alias("units"),
            F.sum("price").alias("price_sum"),
            F.count("price").alias("price_n"),
        )
    )
    per_grain = daily.agg(
        F.count_distinct(period_start("date", "week")).alias("week"),
        F.count_distinct(period_start("date", "month")).alias("month"),
        F.count_distinct(period_start("date", "year")).alias("year"),
        F.count(F.lit(1)).alias("day"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(g).alias("periods")) for g in ("day", "week", "month", "year")])
    return per_grain.select(
        F.inline(grains),
        "total_revenue",
        "total_units",
        "price_sum",
        "price_n",
    ).select(
        "grain",
        "total_revenue",
        "total_units",
        F.try_divide(F.col("total_revenue"), F.col("periods").cast("double")).alias("avg_period_revenue"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("price_n")).alias("avg_price"),
    )


# Period reports: the period column each grain reports, and how it is made.
_PERIOD_COLUMNS = {
    "day": ("date", lambda d: d),
    "week": ("week_ending", week_ending),
    "month": ("month", month_label),
    "year": ("year", lambda d: F.year(d)),
}


def revenue_by_period_category(
    stock: DataFrame,
    grain: str,
    store_id: str | None = None,
    product_id: str | None = None,
    n: int | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Revenue per period and category.

    With ``start`` and ``end`` the range is explicit: the dates between them
    for days, the whole periods holding them otherwise. By default, days cover
    the 31 days ending on the latest date, and weeks, months and years the 4,
    12 or 3 (or ``n``) latest periods that hold data. The store and product
    filter is applied first, so the default range is anchored on the filtered
    rows.
    """
    rows = store_product_filter(stock, store_id, product_id)
    if start is not None and end is not None:
        ranged = recent_window(rows, start, end) if grain == "day" else period_range(rows, grain, start, end)
    else:
        ranged = recent_window(rows) if grain == "day" else last_periods(rows, grain, n)
    name, make = _PERIOD_COLUMNS[grain]
    return (
        ranged.where(F.col("category").isNotNull() & F.col("date").isNotNull())
        .groupBy(make(F.col("date")).alias(name), "category")
        .agg(revenue_total(revenue()).alias("revenue"))
    )


def dashboard_selection(stock: DataFrame, start, end, store_id: str | None = None, product_id: str | None = None) -> DataFrame:
    """Every time chart for one selection, in one table: chart, period, series and value.

    The charts are daily inventory and units, and revenue and its change by
    day, week, month and year, the latter two with a series per category.

    The fact rows are read once, for all periods that the range touches, and summed
    by day and category. All charts are built from that small table.
    """
    first, last = (F.lit(day).cast("date") for day in (start, end))
    rows = store_product_filter(stock, store_id, product_id)
    touched = F.col("date").between(period_start(F.trunc(first, "year"), "week"), week_ending(F.date_add(F.add_months(F.trunc(last, "year"), 12), -1)))
    measures = {c: F.col(c) for c in ("inventory_level", "demand_forecast", "units_sold", "units_ordered")} | {"revenue": revenue()}
    days = rows.where(touched).groupBy("date", "category").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)").alias(name) for name, c in measures.items()))

    def point(chart: str, period: Column, series: Column, value: str, shown: Column) -> Column:
        return F.when(shown, F.struct(F.lit(chart).alias("chart"), period.alias("start"), series.alias("series"), F.col(value).alias("value")))

    in_range = F.col("date").between(first, last)
    points = [
        point(chart, F.col("date"), F.lit(name), name, in_range)
        for chart, names in (("inventory", ("inventory_level", "demand_forecast")), ("units", ("units_sold", "units_ordered")))
        for name in names
    ]
    for grain in _PERIOD_COLUMNS:
        start_of = period_start("date", grain)
        shown = F.col("category").isNotNull() & start_of.between(period_start(first, grain), period_start(last, grain))
        points.append(point(f"revenue_{grain}", start_of, F.col("category"), "revenue", shown))
    charts = days.select(F.explode(F.array_compact(F.array(*points))).alias("point")).groupBy("point.chart", "point.start", "point.series").agg(F.sum("point.value").alias("value"))

    change = F.col("value") - F.lag("value").over(Window.partitionBy("chart", "series").orderBy("start"))
    is_revenue = F.col("chart").startswith("revenue_")
    changed = F.struct(F.replace("chart", F.lit("revenue_"), F.lit("change_")).alias("chart"), F.col("change").alias("value"))
    both = F.array(F.struct("chart", "value"), F.when(is_revenue & F.col("change").isNotNull(), changed))
    period = F.lit(None).cast("string")
    for grain, (_, make) in _PERIOD_COLUMNS.items():
        period = F.when(F.col("row.chart").endswith(f"_{grain}"), make(F.col("start")).cast("string")).otherwise(period)
    return charts.withColumn("change", change).select("start", "series", F.explode(F.array_compact(both)).alias("row")).select(
        "row.chart", F.coalesce(period, F.col("start").cast("string")).alias("period"), "series", F.col("row.value").cast("double").alias("value")
    )


def period_over_period(per_period: DataFrame, period_col: str, keep_first: bool = False) -> DataFrame:
    """Per category, the change from the previous row of the category.

    Missing periods are not filled, so "previous" may lie several periods back.
    pct_change is null when the previous revenue is 0. The input is the small
    per-period result, partitioned by category.
    """
    w = Window.partitionBy("category").orderBy(period_col)
    out = (
        per_period.withColumn("previous_revenue", F.lag("revenue").over(w))
        .withColumn("revenue_diff", F.col("revenue") - F.col("previous_revenue"))
        .withColumn("pct_change", F.try_divide(F.col("revenue_diff"), F.col("previous_revenue")) * 100)
    )
    if not keep_first:
        out = out.where(F.col("previous_revenue").isNotNull())
    return out.select(period_col, "category", "revenue", "previous_revenue", "revenue_diff", "pct_change")


def revenue_change(
    stock: DataFrame, grain: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Period-over-period revenue change per category over a grain's range."""
    name, _ = _PERIOD_COLUMNS[grain]
    return period_over_period(revenue_by_period_category(stock, grain, store_id, product_id, None, start, end), name)
