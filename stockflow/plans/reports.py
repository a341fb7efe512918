"""Composite reports: several report figures computed in one pass, as the
overview page and KPI cards show them together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import grouped_integer, is_low, is_out, money_label, revenue, signed_percent_label
from stockflow.operators.inventory import _count_with_null
from stockflow.operators.sales import _as_of, _growth
from stockflow.schema import DEFAULT_REORDER_POINT


def overview_report(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT, as_of: dt.date | str | None = None) -> DataFrame:
    """Overview counts, year-on-year revenue and data coverage in one row.

    One scan: the fact rows collapse on the map side to distinct (store,
    product, category) triples carrying every additive figure, and the
    distinct counts and totals are taken over those triples.
    """
    year = F.year(_as_of(as_of))
    row_year = F.year("date")
    rev = revenue()
    triples = stock.groupBy("store_id", "product_id", "category").agg(
        F.sum("inventory_level").alias("inv"),
        F.count_if(is_low("inventory_level", reorder_point)).alias("low"),
        F.count_if(is_out()).alias("out"),
        F.sum(F.when(row_year == year - 1, rev)).alias("prev"),
        F.sum(F.when(row_year == year, rev)).alias("cur"),
        F.max("date").alias("last"),
        F.min("date").alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    one = triples.agg(
        _count_with_null("store_id").alias("total_stores"),
        _count_with_null("product_id").alias("total_skus"),
        _count_with_null("category").alias("total_categories"),
        F.coalesce(F.sum("inv"), F.lit(0)).cast("bigint").alias("total_inventory"),
        F.coalesce(F.sum("low"), F.lit(0)).cast("bigint").alias("low_stock_items"),
        F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("out_of_stock_items"),
        F.coalesce(F.sum("prev"), F.lit(0)).cast("double").alias("prev_year_revenue"),
        F.coalesce(F.sum("cur"), F.lit(0)).cast("double").alias("current_year_revenue"),
        F.max("last").alias("latest_date"),
        F.min("first").alias("first_date"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
    )
    return one.select(
        "total_stores",
        "total_skus",
        "total_categories",
        "total_inventory",
        "low_stock_items",
        "out_of_stock_items",
        "prev_year_revenue",
        "current_year_revenue",
        _growth(F.col("prev_year_revenue"), F.col("current_year_revenue")).alias("growth_pct"),
        "latest_date",
        "row_count",
        F.datediff("latest_date", "first_date").alias("span_days"),
    )


def kpi_labels(stock: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Card texts: total inventory, last and current year revenue, and growth."""
    year = F.year(_as_of(as_of))
    row_year = F.year("date")
    rev = revenue()
    totals = stock.agg(
        F.coalesce(F.sum("inventory_level"), F.lit(0)).alias("inv"),
        F.coalesce(F.sum(F.when(row_year == year - 1, rev)), F.lit(0)).cast("double").alias("prev"),
        F.coalesce(F.sum(F.when(row_year == year, rev)), F.lit(0)).cast("double").alias("cur"),
    )
    return totals.select(
        grouped_integer("inv").alias("inventory_label"),
        money_label("prev").alias("prev_revenue_label"),
        money_label("cur").alias("current_revenue_label"),
        signed_percent_label(_growth(F.col("prev"), F.col("cur"))).alias("growth_label"),
    )
