"""Reports whose expected rows are worked out by hand, with nulls, repeats and case variants."""

import datetime as dt
from decimal import Decimal

from stockflow.operators import inventory, orders, profile
from tests.fixtures import golden, stock_from


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def odd_stock(spark):
    """A pair with a repeated line and a later row, a null store, a null product, and a store in lower case."""
    return stock_from(
        spark,
        [
            ("2024-01-01", "S1", "P1", "Toys", 50, 4, "2.00"),
            ("2024-01-01", "S1", "P1", "Toys", 50, 4, "2.00"),
            ("2024-01-03", "S1", "P1", "toys", 30, 5, "3.00"),
            ("2024-01-02", "S1", "P2", "Food", 0, None, "1.00"),
            ("2024-01-02", "s1", "P1", None, 200, 1, "1.50"),
            ("2024-01-02", None, "P3", "Food", 10, 2, "1.00"),
            (None, "S2", None, "Food", 10, 2, None),
        ],
    )


def shipments(spark):
    data = [(1, 7, "S1", "P1", 40), (2, 7, "S1", "P1", 5), (3, 8, "s1 ", "P1", 9), (4, None, None, "P2", 3), (5, 9, "S1", None, 2)]
    return spark.createDataFrame(data, "shipment_id int, request_id int, store_id string, product_id string, quantity bigint")


def test_dimension_lists_and_assortment(spark):
    stock = odd_stock(spark)
    assert rows(inventory.dimension_values(stock, "store_id")) == [("S1",), ("S2",), ("s1",)]
    assert rows(inventory.dimension_values(stock, "product_id")) == [("P1",), ("P2",), ("P3",)]
    assert rows(inventory.store_assortment(stock), "store_id", "product_id") == [("S1", "P1"), ("S1", "P2"), ("s1", "P1")]


def test_table_summary(spark):
    found = profile.table_summary(odd_stock(spark)).first()
    assert (found.row_count, found.first_date, found.last_date) == (7, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert found.columns[:4] == ["row_id", "date", "store_id", "product_id"] and len(found.columns) == 16


def test_period_catalog(spark):
    found = {(r.grain, str(r.period_start)): r.label for r in profile.period_catalog(golden(spark)).collect()}
    assert set(found) == {
        ("week", "2023-12-25"), ("week", "2024-01-01"), ("week", "2024-01-15"), ("week", "2024-03-04"),
        ("month", "2023-12-01"), ("month", "2024-01-01"), ("month", "2024-03-01"), ("year", "2023-01-01"), ("year", "2024-01-01"),
    }
    assert found["month", "2024-03-01"] == "March 2024" and found["year", "2023-01-01"] == "2023"


def test_forecast_error(spark):
    # The forecast is 10 everywhere. Toys sold 4, 4; toys 5; Food 2, 2 and an unknown number.
    assert rows(profile.forecast_error_by_category(odd_stock(spark)), "category") == [("Food", 2, 8.0, 8.0), ("Toys", 2, 6.0, 6.0), ("toys", 1, 5.0, 5.0)]


def test_store_kpis_use_latest_rows(spark):
    found = {r.store_id: tuple(r)[1:] for r in inventory.store_stock_kpis(odd_stock(spark)).collect()}
    assert found == {"S1": (2, 30, 2, 1, 15.0), "s1": (1, 200, 0, 0, 1.5)}


def test_shipments_by_store_match_exactly(spark):
    found = orders.orders_in_transit_by_store(shipments(spark), "S1")
    assert [r.shipment_id for r in found.orderBy("shipment_id").collect()] == [1, 2, 5]
    assert orders.orders_in_transit_by_store(shipments(spark)).count() == 5


def test_stock_with_inbound(spark):
    found = orders.stock_with_inbound(odd_stock(spark), shipments(spark))
    assert rows(found, "store_id", "product_id") == [("S1", "P1", 30, 45, 75), ("S1", "P2", 0, 0, 0), ("s1", "P1", 200, 0, 200)]


def test_reorder_candidates(spark):
    found = orders.reorder_candidates(odd_stock(spark), shipments(spark))
    assert [tuple(r)[:3] for r in found.collect()] == [("S1", "P2", 0)]


def history(spark):
    new_year = dt.datetime(2023, 12, 31, 23, 59)
    data = [
        (7, new_year, "Vendor A", 50, Decimal("2.00")),
        (7, new_year, "Vendor A", 50, Decimal("2.00")),
        (8, new_year + dt.timedelta(minutes=1), "Vendor A", 9, None),
        (9, new_year, "vendor a", 1, Decimal("3.50")),
        (10, new_year, "Vendor A", 2, Decimal("1.25")),
    ]
    return spark.createDataFrame(data, "request_id int, logged_at timestamp, vendor string, quantity bigint, unit_price decimal(18,6)")


def test_order_fulfilment(spark):
    found = orders.order_fulfilment(history(spark), shipments(spark))
    assert rows(found, "request_id") == [(7, 50, 45, 2, 5), (8, 9, 9, 1, 0), (9, 1, 2, 1, 0), (10, 2, 0, 0, 2)]


def test_vendor_months(spark):
    found = rows(orders.vendor_monthly_orders(history(spark)), "vendor", "month")
    assert found == [("Vendor A", "2023-12", 2, 52, 102.5), ("Vendor A", "2024-01", 1, 9, 0.0), ("vendor a", "2023-12", 1, 1, 3.5)]
