"""Planning reports and the free-form orders CSV, with rows worked out by hand."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.operators import planning, sales
from stockflow.sources.csv import scan_order_records
from tests.fixtures import golden, stock_from


def day(n):
    return dt.date(2024, 1, n)


def rows_of(spark, rows):
    return stock_from(spark, [(day(d).isoformat() if d else None, s, p, "Toys", level, units, "1.00") for d, s, p, level, units in rows])


def test_reorder_policy(spark):
    stock = rows_of(spark, [(1, "A", "P", 5, 4), (1, "A", "P", 5, 2), (2, "A", "P", 5, 4), (4, "A", "P", 5, 6), (1, "B", "P", 5, 3), (2, "B", None, 5, 9), (None, "B", "P", 5, 9)])
    a, b = planning.reorder_policy(stock, lead_days=4, service_factor=1.5).orderBy("store_id").collect()
    assert (a.days, a.mean_units, a.sd_units, a.safety_stock, a.reorder_point) == pytest.approx((3, 4.0, 2.0, 6.0, 22.0))
    assert (b.days, b.mean_units, b.sd_units, b.reorder_point) == (1, 3.0, None, None)


def test_lost_sales(spark):
    levels = [(1, 0, 9), (2, 0, 9), (5, 3, 4), (6, 0, 1), (6, 7, 6), (8, 0, 2), (9, -1, None), (10, 0, 3)]
    stock = rows_of(spark, [(d, "A", "P", level, units) for d, level, units in levels] + [(12, "B", "Q", 0, 1)])
    found = planning.lost_sales(stock).orderBy("store_id", "started_on").collect()
    assert [tuple(r)[2:] for r in found] == [(day(1), day(5), 4, 20.0), (day(8), day(9), 1, 5.0), (day(10), None, 3, 15.0), (day(12), None, 1, None)]


def test_stock_transfer_plan(spark):
    levels = {"A": 130, "B": 110, "C": 85, "D": 70, "E": 100, "F": None}
    stock = rows_of(spark, [(1, store, "P", level, 1) for store, level in levels.items()] + [(1, "A", "Q", 500, 1)])
    found = planning.stock_transfer_plan(stock).orderBy("from_store", "to_store").collect()
    assert [tuple(r) for r in found] == [("P", "A", "D", 30), ("P", "B", "C", 10)]


def test_daily_stock_on_hand(spark):
    rows = [(1, "A", "P", 10, 1), (3, "A", "P", 0, 1), (3, "A", "Q", 200, 1), (3, "A", "Q", 150, 1), (2, "B", "P", -5, 1), (4, "B", "P", 120, 1), (4, "B", "Q", None, 1)]
    found = planning.daily_stock_on_hand(rows_of(spark, rows)).orderBy("store_id", "date").collect()
    assert [(r.store_id, r.date.day, *tuple(r)[2:]) for r in found] == [
        ("A", 1, 1, 10, 1, 0), ("A", 2, 1, 10, 1, 0), ("A", 3, 2, 150, 1, 1), ("A", 4, 2, 150, 1, 1),
        ("B", 2, 1, -5, 1, 0), ("B", 3, 1, -5, 1, 0), ("B", 4, 1, 120, 0, 0),
    ]


def test_dashboard_selection(spark):
    found = defaultdict(dict)
    for r in sales.dashboard_selection(golden(spark), "2023-12-31", "2024-01-01", "S1").collect():
        found[r.chart][r.period, r.series] = r.value
    assert found["units"] == {("2023-12-31", "units_sold"): 0, ("2023-12-31", "units_ordered"): 30, ("2024-01-01", "units_sold"): 45, ("2024-01-01", "units_ordered"): 60}
    assert found["revenue_week"] == {("2023-12-31", "Toys"): 100, ("2023-12-31", "Food"): 50, ("2024-01-07", "Toys"): 50, ("2024-01-07", "Food"): 100}
    assert found["change_year"] == {("2024", "Toys"): -50, ("2024", "Food"): 110}
    assert len(found) == 10


def test_free_form_order_records(spark):
    records = [
        (1, 0, "﻿Carrier,Store ID,\"Note, long\""), (1, 1, 's1 ,"007","a ""b"",\nc"'), (1, 2, "NA,S2"), (1, 3, ""), (1, 4, "a,b,c,d"), (1, 5, '"", S3,'),
        (2, 0, "store id,x"), (2, 1, "S1,1"), (3, 1, "S1"), (4, 0, "Store ID"),
    ]
    rows, overlong, unfit = scan_order_records(spark.createDataFrame(records, "file_id bigint, record_no bigint, text string"))
    names = ("Carrier", "Store ID", "Note, long")
    found = {r.record_no: (r.store_id, tuple(f.value for f in r.fields)) for r in rows.collect()}
    assert found == {1: ("007", ("s1 ", "007", 'a "b",\nc')), 2: ("S2", (None, "S2", None)), 5: (" S3", (None, " S3", None))}
    assert {tuple(f.name for f in r.fields) for r in rows.collect()} == {names}
    assert [r.record_no for r in overlong.collect()] == [4]
    assert [r.file_id for r in unfit.collect()] == [2]
    assert rows.where(F.col("file_id") > 1).count() == 0


def test_padded_tokens_of_order_files_are_text(spark):
    records = [(1, 0, "Store ID,Note"), (1, 1, "s1, NA "), (1, 2, "s1,NA"), (1, 3, 's1," "'), (1, 4, "s1,")]
    rows, _, _ = scan_order_records(spark.createDataFrame(records, "file_id bigint, record_no bigint, text string"))
    assert [r.fields[1].value for r in rows.orderBy("record_no").collect()] == [" NA ", None, None, None]


def test_a_product_of_very_many_stores_is_planned_in_one_pass(spark):
    # Half of the stores have 10 units to give, the others need 10 each.
    stock = spark.range(40_000).selectExpr(
        "id as row_id", "date'2024-01-01' as date", "format_string('S%05d', id) as store_id", "'P1' as product_id", "100 + if(id % 2 = 0, 10, -10) as inventory_level"
    )
    plan = planning.stock_transfer_plan(stock, 100).agg({"quantity": "sum", "*": "count"}).first()
    assert sorted(plan) == [20_000, 200_000]
