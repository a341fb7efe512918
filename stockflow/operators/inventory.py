"""Stock-position reports: current positions, KPI sets, per-category and
per-region stock, store detail lists and stock-out statistics.

Two pictures of "stock" exist side by side, as in the dashboards these reports
feed: KPI cards use each pair's latest row, while the inventory charts and the
store detail tables use each key's first row in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import is_low, is_out, revenue, revenue_total, stock_status
from stockflow.operators.filters import recent_window
from stockflow.operators.positions import first_candidates, first_per_key, latest_position, pick_rows
from stockflow.schema import DEFAULT_REORDER_POINT, DEFAULT_SAFETY_STOCK


def _count_with_null(c: str):
    """Distinct values of a column, a null counting as one more value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def stock_flags(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Per row: is_low (level under the reorder point) and is_out (level zero)."""
    return stock.select("row_id", is_low("inventory_level", reorder_point).alias("is_low"), is_out().alias("is_out"))


def latest_kpis(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Headline KPIs over the latest position of every store and product."""
    pos = latest_position(stock).select("store_id", "product_id", "inventory_level", "units_sold", "price")
    return pos.agg(
        F.count_distinct("store_id").alias("total_stores"),
        F.count_distinct("product_id").alias("total_products"),
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.count_if(is_low("inventory_level", reorder_point)).alias("low_stock"),
        F.count_if(is_out()).alias("out_of_stock"),
        revenue_total(revenue()).alias("total_revenue"),
    )


def store_stock_kpis(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """The latest-position KPIs per store."""
    pos = latest_position(stock).select("store_id", "inventory_level", "units_sold", "price")
    return pos.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.count_if(is_low("inventory_level", reorder_point)).alias("low_stock"),
        F.count_if(is_out()).alias("out_of_stock"),
        revenue_total(revenue()).alias("total_revenue"),
    )


def overview_kpis(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Counts over every historical row: stores, SKUs, categories, stock, low and out rows.

    Distinct counts run in two steps: a map-side aggregate down to distinct
    (store, product, category) triples carrying the additive measures, then the
    distinct counts over that much smaller set. This avoids expanding every
    fact row once per distinct column.
    """
    triples = stock.groupBy("store_id", "product_id", "category").agg(
        F.sum("inventory_level").alias("inv"),
        F.count_if(is_low("inventory_level", reorder_point)).alias("low"),
        F.count_if(is_out()).alias("out"),
    )
    return triples.agg(
        _count_with_null("store_id").alias("total_stores"),
        _count_with_null("product_id").alias("total_skus"),
        _count_with_null("category").alias("total_categories"),
        F.coalesce(F.sum("inv"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.coalesce(F.sum("low"), F.lit(0)).cast("bigint").alias("low_stock_items"),
        F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("out_of_stock_items"),
    )


def first_observation(stock: DataFrame) -> DataFrame:
    """The whole first row in file order per store and product, null keys included."""
    return first_per_key(first_candidates(stock), ["store_id", "product_id"])


def _first_stock_by(stock: DataFrame, dim: str, pick: str) -> DataFrame:
    firsts = pick_rows(stock, ["store_id", "product_id", dim], ["inventory_level"], pick)
    return (
        firsts.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"))
    )


def inventory_by_category(stock: DataFrame, pick: str = "first") -> DataFrame:
    """Stock per category over one row of each (store, product, category):
    the first in file order, or with ``pick="latest"`` the latest."""
    return _first_stock_by(stock, "category", pick)


def inventory_by_region(stock: DataFrame, pick: str = "first") -> DataFrame:
    """Stock per region over one row of each (store, product, region)."""
    return _first_stock_by(stock, "region", pick)


def inventory_by_store_category(stock: DataFrame, pick: str = "first") -> DataFrame:
    """Level of one row of each (store, category): a single row's level, not a sum."""
    keyed = stock.where(F.col("store_id").isNotNull() & F.col("category").isNotNull())
    return pick_rows(keyed, ["store_id", "category"], ["inventory_level"], pick).select(
        "store_id", "category", "inventory_level"
    )


def _store_rows(stock: DataFrame, store_id: str) -> DataFrame:
    return stock.where(F.col("store_id") == F.lit(store_id))


def inventory_detail(
    stock: DataFrame, store_id: str, reorder_point: int = DEFAULT_REORDER_POINT, pick: str = "first"
) -> DataFrame:
    """For one store, each (product, category)'s first (or latest) row with a stock status."""
    picked = pick_rows(
        _store_rows(stock, store_id), ["product_id", "category"], ["inventory_level", "units_sold", "price"], pick
    )
    return picked.select(
        "product_id",
        "category",
        "inventory_level",
        "units_sold",
        "price",
        stock_status("inventory_level", reorder_point).alias("status"),
    )


def low_stock_products(
    stock: DataFrame, store_id: str, reorder_point: int = DEFAULT_REORDER_POINT, pick: str = "first"
) -> DataFrame:
    """For one store, products under the reorder point.

    With ``pick="first"`` rows are filtered first, then the first remaining row
    per (product, category) gives the level, so the list means "was ever low".
    With ``pick="latest"`` the latest row is picked first and then filtered,
    so the list means "is low now".
    """
    rows = _store_rows(stock, store_id)
    if pick == "first":
        low = rows.where(is_low("inventory_level", reorder_point))
        picked = pick_rows(low, ["product_id", "category"], ["inventory_level"], "first")
    else:
        picked = pick_rows(rows, ["product_id", "category"], ["inventory_level"], pick).where(
            is_low("inventory_level", reorder_point)
        )
    return picked.select("product_id", "category", "inventory_level")


def top_products_by_inventory(stock: DataFrame, store_id: str, n: int = 20, pick: str = "first") -> DataFrame:
    """For one store, the ``n`` (product, category) picked rows with the highest
    level; ties go to the earlier row."""
    picked = pick_rows(_store_rows(stock, store_id), ["product_id", "category"], ["inventory_level"], pick)
    order = (F.col("inventory_level").desc(), F.col("picked_row_id").asc())
    top = picked.where(F.col("inventory_level").isNotNull()).orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id", "category", "inventory_level"
    )


def stockout_days(stock: DataFrame) -> DataFrame:
    """Per store and product: days observed, days out of stock and their ratio.

    Several rows on one date count once; the first aggregate reduces the fact
    rows to one per (pair, date) on the map side.
    """
    days = (
        stock.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_id", "product_id", "date")
        .agg(F.max(is_out().cast("int")).alias("out"))
    )
    return days.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.sum("out").cast("bigint").alias("stockout_days"),
    ).withColumn("stockout_rate", F.col("stockout_days") / F.col("days_observed"))


def store_assortment(stock: DataFrame, store_id: str | None = None) -> DataFrame:
    """Distinct (store, product) pairs, optionally for one store."""
    rows = stock.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    if store_id is not None:
        rows = rows.where(F.col("store_id") == F.lit(store_id))
    return rows.select("store_id", "product_id").distinct()


def dimension_values(stock: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values of a column, as the report filters offer them."""
    return stock.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def daily_inventory_demand(
    stock: DataFrame,
    reorder_point: int = DEFAULT_REORDER_POINT,
    safety_stock: int = DEFAULT_SAFETY_STOCK,
    start=None,
    end=None,
) -> DataFrame:
    """Per day of a date range, the recent window by default: stock on hand and
    forecast demand, beside the reorder point and safety stock lines."""
    per_day = recent_window(stock, start, end).groupBy("date").agg(
        F.coalesce(F.sum("inventory_level"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.coalesce(F.sum("demand_forecast"), F.lit(0)).cast("decimal(38,6)").alias("total_forecast"),
    )
    return per_day.select(
        "date",
        "total_inventory",
        "total_forecast",
        F.lit(reorder_point).cast("bigint").alias("reorder_point"),
        F.lit(safety_stock).cast("bigint").alias("safety_stock"),
    )


def daily_units(stock: DataFrame, start=None, end=None) -> DataFrame:
    """Per day of a date range, the recent window by default: units sold and
    ordered, and the mean daily units sold."""
    per_day = recent_window(stock, start, end).groupBy("date").agg(
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("units_ordered"), F.lit(0)).cast("bigint").alias("units_ordered"),
    )
    # One row per day: the unpartitioned window is over the daily result only.
    return per_day.withColumn("mean_daily_sold", F.avg("units_sold").over(Window.partitionBy()).cast("double"))
