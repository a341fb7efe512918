"""Supply, demand and cleaning reports on small tables with rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockflow.operators import cleaning, demand, supply
from stockflow.operators.shipments import shipment_intake
from stockflow.schema import IN_TRANSIT_SCHEMA, ORDER_HISTORY_SCHEMA, STOCK_SCHEMA
from stockflow.sources.csv import scan_order_records
from tests.fixtures import stock_from, typed_row


def in_transit(spark, shipments):
    names = [f.name for f in IN_TRANSIT_SCHEMA.fields]
    rows = [{"shipment_id": i, "store_id": s, "product_id": p, "quantity": n, "delivery_date": dt.date.fromisoformat(day)} for i, (s, p, n, day) in enumerate(shipments)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], IN_TRANSIT_SCHEMA)


def test_runout_counts_arrivals_in_time_and_units_used_up_exactly(spark):
    # Demand: 1 unit in 3 days, so 3 days per unit without rounding.
    days = [("2024-01-01", 0), ("2024-01-02", 0), ("2024-01-03", 1)]
    levels = {"A": 2, "B": 2, "C": 0, "D": -1, "E": None}
    stock = stock_from(spark, [(day, store, "P", "Toys", level, units, "1") for store, level in levels.items() for day, units in days] + [("2024-01-03", "F", "P", "Toys", 5, 0, "1")])
    coming = in_transit(spark, [("A", "P", 1, "2024-01-09"), ("A", "P", 1, "2024-01-12"), ("A", "P", 9, "2024-01-17"), ("B", "P", 5, "2024-01-11"), ("C", "P", 7, "2024-01-03"), ("D", "P", 3, "2024-01-04")])
    found = {r.store_id: (r.arriving_units, r.days_left) for r in supply.runout_forecast(stock, coming).collect()}
    # A runs out on day 13 with two arrivals. B's arrive a day late, on day 8, for stock that lasts to day 6.
    assert found == {"A": (2, 12), "B": (0, 6), "C": (0, 0), "D": (3, 6)}


def test_runout_of_empty_tables(spark):
    assert supply.runout_forecast(stock_from(spark, [("2024-01-01", "A", "P", "Toys", 1, 1, "1")]).limit(0), in_transit(spark, [])).count() == 0


def test_supply_plan_moves_spare_units_before_ordering(spark):
    # One day of history each, so the default target of 100 applies.
    levels = {"A": 150, "B": 120, "C": 70, "D": 40, "E": 90, "F": 500}
    stock = stock_from(spark, [("2024-01-01", store, "P", "Toys", level, 1, "1") for store, level in levels.items() if store != "F"] + [("2024-01-01", "F", "Q", "Toys", 500, 1, "1")])
    coming = in_transit(spark, [("E", "P", 30, "2024-01-05")])
    found = supply.supply_levels(stock, coming)
    transfers = supply.supply_transfers(found)
    assert sorted(map(tuple, transfers.collect())) == [("P", "A", "D", 50), ("P", "B", "C", 10), ("P", "B", "D", 10)]
    history = [(1, dt.datetime(2024, 1, 1), "C", "Vendor A"), (3, dt.datetime(2024, 1, 2), "C", "Vendor C"), (2, dt.datetime(2024, 1, 2), "C", "Vendor B")]
    names = [f.name for f in ORDER_HISTORY_SCHEMA.fields]
    logged = [dict(request_id=i, logged_at=at, store_id=s, product_id="P", vendor=v) for i, at, s, v in history]
    plan = supply.supply_plan(found, transfers, spark.createDataFrame([tuple(row.get(n) for n in names) for row in logged], ORDER_HISTORY_SCHEMA))
    assert {r.store_id: tuple(r)[3:] for r in plan.collect()} == {"A": (0, 0, 50, 0, None), "B": (0, 0, 20, 0, None), "C": (30, 10, 0, 20, "Vendor C"), "D": (60, 60, 0, 0, None)}


def test_product_classes_on_their_borders(spark):
    # Revenues of 80, 15 and 5 %: the products before B and C hold exactly the limits.
    rows = [("2024-01-05", "A", "P1", 80), ("2024-02-05", "A", "P1", 240), ("2024-01-05", "A", "P2", 60), ("2024-02-09", "A", "P3", 20), ("2024-01-09", "A", "P4", None)]
    found = demand.product_classes(stock_from(spark, [(day, s, p, "Toys", 1, units, "1") for day, s, p, units in rows])).collect()
    assert {r.product_id: (r.value_class, r.variation, r.demand_class) for r in found} == {"P1": ("A", 0.5, "X"), "P2": ("B", 1.0, "Y"), "P3": ("C", 1.0, "Y"), "P4": ("C", None, "Z")}


def test_sales_drivers_recover_known_effects(spark):
    rows, steady = [], []
    for i in range(24):
        discount, promotion, rival = D(i % 4) / 10, i % 2 * (i % 3), D(10 + i % 5)
        promotion = min(promotion, 1)
        store, base = ("S1", 100) if i % 3 else ("S2", 500)
        units = base + int(discount * 50) + 7 * promotion + 10 * (i % 5)
        rows.append(("2024-01-01", store, "P", "Toys", "North", 1, units, 0, 1, "10", str(discount), "Sunny", str(promotion), str(rival), "Winter"))
        price = D(i + 1) / 5  # the rival always asks three times as much
        steady.append(("2024-01-01", store, "P", "Food", "North", 1, units, 0, 1, str(price), str(discount), "Sunny", str(promotion), str(price * 3), "Winter"))
    stock = spark.createDataFrame([typed_row(i, r) for i, r in enumerate(rows + steady)], STOCK_SCHEMA)
    found = {r.category: tuple(r)[1:] for r in demand.sales_drivers(stock).collect()}
    assert found["Toys"] == pytest.approx((24, 50.0, 7.0, 100.0))
    assert found["Food"] == (24, None, None, None)


def test_cleaning_a_clean_table_changes_nothing(spark):
    rows = [(None, "A", "P", "Toys", 1), ("2024-01-01", "A", "P", "toys ", 1), ("2024-01-01", "A", "P", "Toys", 1), ("2024-01-01", "A", "P", " ", 2), ("2024-01-02", "B", "P", "Food", 1), ("2024-01-02", "B", "Q", None, 1), ("2024-01-02", "B", "R", "Toys", 1), ("2024-01-02", "B", "R", "Food", 1)]
    stock = stock_from(spark, [(day, s, p, c, level, 1, "1") for day, s, p, c, level in rows])
    clean = cleaning.clean_observations(stock)
    found = {r.row_id: r.category for r in clean.collect()}
    assert found == {2: "Toys", 4: "Toys", 5: "Toys", 6: None, 7: "Food"}
    assert {r.row_id: r.reason for r in cleaning.left_out(stock, clean).collect()} == {1: "missing_key", 3: "repeated", 8: "repeated"}
    assert sorted(cleaning.clean_observations(clean).collect()) == sorted(clean.collect())


def test_shipment_records_get_their_first_fault(spark):
    header = "Product ID,Store ID,Quantity,Delivery Date,Quantity"
    records = ["p1 ,s1,5.0,2024-02-30,x", "P1,S1,5,2024-02-01,", "P1,S1,5,2024-02-01,", "P1,,0,,", "NA,S1,5,,", "P9,S1,,,", "P1,S1,0,,", "P1,S1,,,", "P1,S1,0,,"]
    lines = [(1, 0, header), *((1, i + 1, text) for i, text in enumerate(records)), (2, 0, "Store ID"), (2, 1, "S1")]
    rows, _, _ = scan_order_records(spark.createDataFrame(lines, "file_id bigint, record_no bigint, text string"))
    stock = stock_from(spark, [("2024-01-01", "S1", "P1", "Toys", 1, 1, "1")])
    found = {(r.file_id, r.record_no): r for r in shipment_intake(rows, stock).collect()}
    statuses = ["usable", "usable", "repeated", "no_store", "no_product", "unknown_pair", "bad_quantity", "bad_quantity", "bad_quantity"]
    assert [found[1, i + 1].status for i in range(len(records))] == statuses
    assert tuple(found[1, 1])[2:6] == ("S1", "P1", 5, None)
    assert found[1, 2].delivery_date == dt.date(2024, 2, 1)
    assert found[2, 1].status == "no_product"
