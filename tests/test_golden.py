"""Reports on the ten-row table, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow.operators import inventory, orders, profile, sales
from stockflow.operators.filters import recent_window
from stockflow.operators.positions import latest_position
from stockflow.plans.reports import overview_report
from stockflow.streaming.snapshots import change_events
from tests.fixtures import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_latest_position_rows(g):
    assert sorted(r.row_id for r in latest_position(g).collect()) == [5, 6, 8, 9, 10]


def test_latest_kpis(g):
    r = inventory.latest_kpis(g).first()
    assert (r.total_stores, r.total_products, r.total_inventory, r.low_stock, r.out_of_stock) == (2, 3, 459, 3, 1)
    assert r.total_revenue == pytest.approx(330.0)


def test_overview_kpis(g):
    r = inventory.overview_kpis(g).first()
    assert tuple(r) == (2, 3, 2, 1049, 5, 1)


def test_revenue_yoy(g):
    r = sales.revenue_yoy(g, "2024-03-04").first()
    assert (r.prev_year_revenue, r.current_year_revenue, r.growth_pct) == pytest.approx((150.0, 450.0, 200.0))


def test_revenue_yoy_without_previous_year(g):
    r = sales.revenue_yoy(g, "2023-06-01").first()
    assert (r.prev_year_revenue, r.current_year_revenue, r.growth_pct) == (0.0, 150.0, 0.0)


def test_data_coverage(g):
    r = profile.data_coverage(g).first()
    assert (r.latest_date, r.latest_label, r.row_count, r.span_days) == (dt.date(2024, 3, 4), "March 4, 2024", 10, 65)


def test_overview_report_matches_parts(g):
    r = overview_report(g, as_of="2024-03-04").first()
    assert (r.total_inventory, r.low_stock_items, r.prev_year_revenue, r.current_year_revenue, r.span_days) == (
        1049, 5, 150.0, 450.0, 65,
    )


def test_default_window(g):
    assert sorted(r.row_id for r in recent_window(g).collect()) == [9, 10]


def test_inventory_by_category_and_region(g):
    assert as_dict(inventory.inventory_by_category(g), "category", "total_inventory") == {"Toys": 310, "Food": 350}
    assert as_dict(inventory.inventory_by_region(g), "region", "total_inventory") == {"North": 550, "South": 110}


def test_inventory_by_store_category(g):
    got = {(r.store_id, r.category): r.inventory_level for r in inventory.inventory_by_store_category(g).collect()}
    assert got == {("S1", "Toys"): 200, ("S1", "Food"): 50, ("S2", "Toys"): 100}


def test_inventory_detail(g):
    got = {(r.product_id, r.inventory_level, r.status) for r in inventory.inventory_detail(g, "S1").collect()}
    assert got == {("P1", 200, "Good"), ("P2", 50, "Low Stock"), ("P3", 300, "Good")}


def test_low_stock_products_means_ever_low(g):
    got = {(r.product_id, r.inventory_level) for r in inventory.low_stock_products(g, "S1").collect()}
    assert got == {("P1", 90), ("P2", 50)}


def test_weekly_revenue_and_change(g):
    weekly = sales.revenue_by_period_category(g, "week")
    got = {(str(r.week_ending), r.category): r.revenue for r in weekly.collect()}
    assert got == {
        ("2023-12-31", "Toys"): 100.0,
        ("2023-12-31", "Food"): 50.0,
        ("2024-01-07", "Toys"): 50.0,
        ("2024-01-07", "Food"): 100.0,
        ("2024-01-21", "Toys"): 180.0,
        ("2024-03-10", "Toys"): 60.0,
        ("2024-03-10", "Food"): 60.0,
    }
    change = sales.period_over_period(weekly, "week_ending").orderBy("category", "week_ending").collect()
    assert [(r.category, r.revenue_diff) for r in change] == [
        ("Food", 50.0), ("Food", -40.0), ("Toys", -50.0), ("Toys", 130.0), ("Toys", -120.0),
    ]


def test_daily_change_with_zero_base(g):
    daily = g.where(F.col("category") == "Toys").groupBy("date", "category").agg(
        F.sum(F.col("units_sold") * F.col("price")).cast("double").alias("revenue")
    )
    rows = sales.period_over_period(daily, "date").orderBy("date").collect()
    assert [r.revenue_diff for r in rows] == [-100.0, 50.0, 130.0, -120.0]
    pct = [r.pct_change for r in rows]
    assert pct[0] == pytest.approx(-100.0) and pct[1] is None
    assert pct[2] == pytest.approx(260.0) and pct[3] == pytest.approx(-66.6667, rel=1e-4)


def test_period_kpis_week(g):
    r = {x.grain: x for x in sales.period_kpis(g).collect()}["week"]
    assert (r.total_revenue, r.total_units, r.avg_period_revenue) == (600.0, 117, 150.0)
    assert r.avg_price == pytest.approx(9.35)


def test_top_products_by_category(g):
    got = {(r.category, r.rank, r.product_id, r.revenue) for r in sales.top_products_by_category(g).collect()}
    assert got == {("Toys", 1, "P1", 330.0), ("Toys", 2, "P3", 60.0), ("Food", 1, "P2", 150.0), ("Food", 2, "P3", 60.0)}


def test_revenue_share_and_season(g):
    share = {r.category: (r.revenue, r.share_pct) for r in sales.revenue_share_by_category(g).collect()}
    assert share["Toys"] == pytest.approx((390.0, 65.0)) and share["Food"] == pytest.approx((210.0, 35.0))
    assert as_dict(sales.revenue_by_seasonality(g), "seasonality", "revenue") == {"Winter": 480.0, "Spring": 120.0}


def test_numeric_profile_quartiles(g):
    r = {x.column: x for x in profile.numeric_profile(g).collect()}["inventory_level"]
    assert (r["count"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (10, 0.0, 20.0, 95.0, 147.5, 300.0)
    assert r["mean"] == pytest.approx(104.9)


def test_change_event_as_update(g):
    typed = g.withColumn("snapshot_id", F.lit(2).cast("bigint")).withColumnRenamed("row_id", "line_no")
    accepted = typed.select("snapshot_id").distinct().withColumn("published_at", F.current_timestamp())
    r = change_events(typed, accepted, F.lit(1)).first()
    assert (r.event_type, r.rows, r.low_stock, r.out_of_stock) == ("update", 10, 2, 1)


def test_replenishment_plan(g):
    got = {(r.store_id, r.product_id, r.order_quantity) for r in orders.replenishment_plan(g).collect()}
    assert got == {("S1", "P1", 60), ("S1", "P2", 46), ("S2", "P3", 18)}


def test_latest_pick_variants(g):
    assert as_dict(inventory.inventory_by_category(g, pick="latest"), "category", "total_inventory") == {
        "Toys": 150,
        "Food": 309,
    }
    now_low = {(r.product_id, r.inventory_level) for r in inventory.low_stock_products(g, "S1", pick="latest").collect()}
    assert now_low == {("P1", 0), ("P2", 9)}
    enriched = orders.first_stock_rows(g, pick="latest").where("store_id = 'S2' AND product_id = 'P1'").first()
    assert enriched.current_inventory == 140


def test_explicit_period_range(g):
    from stockflow.operators.filters import period_range

    rows = period_range(g, "week", "2024-01-01", "2024-01-15").collect()
    assert sorted(r.row_id for r in rows) == [5, 6, 7, 8]
    assert sorted(r.row_id for r in period_range(g, "month", "2023-12-15", "2023-12-15").collect()) == [1, 2, 3, 4]
    assert sorted(r.row_id for r in period_range(g, "year", "2024-05-01", "2024-05-01").collect()) == [5, 6, 7, 8, 9, 10]


def test_top_twenty_ties_go_to_the_earlier_row(spark):
    from tests.fixtures import stock_from

    rows = [("2024-01-01", "S1", f"P{i:02d}", "Toys", 100 if i < 25 else 50, 1, "1.00") for i in range(30)]
    top = inventory.top_products_by_inventory(stock_from(spark, rows), "S1").orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert [r.product_id for r in top] == [f"P{i:02d}" for i in range(20)]


def test_top_three_ties_go_to_the_lower_product(spark):
    from tests.fixtures import stock_from

    rows = [("2024-01-01", "S1", p, "Toys", 1, 1, "5.00") for p in ("P9", "P3", "P5", "P1")]
    got = [(r.rank, r.product_id) for r in sales.top_products_by_category(stock_from(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "P1"), (2, "P3"), (3, "P5")]


def test_nulls_in_keys_levels_and_prices(spark):
    from tests.fixtures import stock_from

    rows = [
        ("2024-01-01", "S1", "P1", "Toys", None, 2, "3.00"),
        ("2024-01-02", "S1", "P1", "Toys", -5, None, "3.00"),
        (None, "S1", "P1", None, 0, 1, None),
        ("2024-01-03", None, "P2", "Food", 7, 1, "1.00"),
    ]
    df = stock_from(spark, rows)
    k = inventory.overview_kpis(df).first()
    # store values S1 and null, products P1 and P2, categories Toys, null, Food
    assert (k.total_stores, k.total_skus, k.total_categories) == (2, 2, 3)
    assert (k.total_inventory, k.low_stock_items, k.out_of_stock_items) == (2, 3, 1)
    latest = latest_position(df).collect()
    # the null date loses; the null store is not a position
    assert [(r.row_id, r.inventory_level) for r in latest] == [(2, -5)]
    detail = {r.inventory_level: r.status for r in inventory.inventory_detail(df, "S1").collect()}
    assert detail == {None: "Out of Stock", 0: "Out of Stock"}
    assert inventory.inventory_detail(df, "S1", reorder_point=0).where("inventory_level = 0").first().status == "Good"
    assert sales.revenue_by_store_category(df).collect()[0].revenue == 6.0
    empty = sales.revenue_by_period_category(df.where("date > '2030-01-01'"), "week")
    assert empty.count() == 0


def test_explicit_ranges_in_period_reports(g):
    weekly = sales.revenue_by_period_category(g, "week", start="2023-12-31", end="2024-01-01")
    got = {(str(r.week_ending), r.category): r.revenue for r in weekly.collect()}
    assert got == {
        ("2023-12-31", "Toys"): 100.0,
        ("2023-12-31", "Food"): 50.0,
        ("2024-01-07", "Toys"): 50.0,
        ("2024-01-07", "Food"): 100.0,
    }
    daily = sales.revenue_by_period_category(g, "day", store_id="S1", start="2023-12-30", end="2023-12-31")
    assert {(str(r.date), r.category): r.revenue for r in daily.collect()} == {
        ("2023-12-30", "Toys"): 100.0,
        ("2023-12-30", "Food"): 50.0,
        ("2023-12-31", "Toys"): 0.0,
    }
    change = sales.revenue_change(g, "day", start="2023-12-30", end="2024-01-15").where("category = 'Toys'")
    assert [r.revenue_diff for r in change.orderBy("date").collect()] == [-100.0, 50.0, 130.0]
