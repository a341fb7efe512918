"""Reading published CSV files by header name and typing their text."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.sources.csv import missing_headers, read_inventory_csv
from stockflow.sources.csv_records import csv_records
from stockflow.streaming.snapshots import type_lines

HEADER = ("Date,Store ID,Product ID,Category,Region,Inventory Level,Units Sold,Units Ordered,"
          "Demand Forecast,Price,Discount,Weather Condition,Holiday/Promotion,Competitor Pricing,Seasonality")


def write(text):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "stock.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_typed_fields(spark):
    lines = [
        HEADER,
        "2024-01-05,S1,P1,Toys,North, 12 ,3.0,0,1.5, 9.99 ,0,Sunny,0,9.50,Winter",
        "2024-02-30,S1,P1,Toys,North,NA,n/a,,NaN,null,None,Sunny,0,9.50,Winter",
        "13/05/2024,S1,P1,Toys ,North,7.5,x,1,2,3,0,Sunny,0,1,Winter",
        "2024-03-01 08:15:00,S1,P1,Toys,North,-4,1,1,2,3,0,Sunny,0,1,Winter",
        "yesterday,S1,\"P,2\",Toys,North,1,1,1,2,3,0,Sunny,0,1,Winter",
    ]
    df = type_lines(read_inventory_csv(spark, write("\n".join(lines) + "\n"), snapshot_id=7)).orderBy("line_no")
    rows = df.collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].inventory_level == 12 and rows[0].units_sold == 3 and str(rows[0].price) == "9.990000"
    r = rows[1]
    assert r.date is None and r.inventory_level is None and r.units_sold is None and r.units_ordered is None
    assert r.demand_forecast is None and r.price is None and r.discount is None
    assert rows[2].date is None and rows[2].inventory_level is None and rows[2].units_sold is None
    assert rows[2].category == "Toys "  # text keeps its padding
    assert str(rows[3].date) == "2024-03-01" and rows[3].inventory_level == -4
    assert rows[4].date is None and rows[4].product_id == "P,2"


def test_reordered_and_extra_columns_bind_by_name(spark):
    cols = HEADER.split(",")
    order = list(reversed(cols)) + ["Notes"]
    values = dict(zip(cols, "2024-01-05,S9,P9,Toys,East,42,3,0,1.5,9.99,0,Sunny,0,9.50,Winter".split(",")))
    values["Notes"] = "made up for the test"
    text = ",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n"
    r = type_lines(read_inventory_csv(spark, write(text), 1)).first()
    assert (r.store_id, r.product_id, r.region, r.inventory_level, str(r.date)) == ("S9", "P9", "East", 42, "2024-01-05")


def test_missing_column_reads_null_and_is_reported(spark):
    cols = [c for c in HEADER.split(",") if c != "Price"]
    assert missing_headers(cols) == ["Price"]
    text = ",".join(cols) + "\n" + ",".join(["1"] * len(cols)) + "\n"
    r = read_inventory_csv(spark, write(text), 1).first()
    assert r.price is None


def test_empty_and_missing_files_are_reported(spark):
    with pytest.raises(ValueError):
        read_inventory_csv(spark, write(HEADER + "\n"), 1)
    with pytest.raises(FileNotFoundError):
        read_inventory_csv(spark, "/tmp/no-such-folder-for-stockflow/stock.csv", 1)


def test_line_numbers_follow_file_order_across_part_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    n = 0
    for part in range(3):
        with open(os.path.join(folder, f"part-{part:05d}.csv"), "w") as fh:
            fh.write(HEADER + "\n")
            for _ in range(50 + part):
                n += 1
                fh.write(f"2024-01-05,S1,P{n:05d},Toys,North,{n},1,1,1,1,0,Sunny,0,1,Winter\n")
    rows = read_inventory_csv(spark, folder, 1).select("line_no", F.col("inventory_level").cast("int").alias("n"))
    assert all(r.line_no == r.n for r in rows.collect())
    assert rows.count() == n


def test_orders_csv_is_optional(spark):
    from stockflow.sources.csv import read_orders_csv

    assert read_orders_csv(spark, "/tmp/no-such-folder-for-stockflow/orders.csv").count() == 0
    path = write("Order ID,Store ID,Quantity\n1,S1,5\n2,S2,7\n")
    df = read_orders_csv(spark, path)
    assert df.columns == ["Order ID", "store_id", "Quantity"]
    assert [r.store_id for r in df.orderBy("Order ID").collect()] == ["S1", "S2"]


def test_scan_rejects_a_file_without_required_columns(spark):
    from stockflow.sources.csv import scan_inventory_csv

    cols = [c for c in HEADER.split(",") if c != "Price"]
    text = ",".join(cols) + "\n" + ",".join(["1"] * len(cols)) + "\n"
    with pytest.raises(ValueError, match="Price"):
        scan_inventory_csv(spark, write(text))


def test_typed_table_column_check(spark):
    from stockflow.sources.tables import missing_columns, require_stock_columns
    from tests.fixtures import golden

    g = golden(spark)
    assert missing_columns(g) == [] and require_stock_columns(g) is g
    with pytest.raises(ValueError, match="price"):
        require_stock_columns(g.drop("price"))


def test_line_numbers_across_blocks_of_one_large_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "big.csv")
    n = 20000
    with open(path, "w") as fh:
        fh.write(HEADER + "\n")
        for i in range(1, n + 1):
            fh.write(f"2024-01-05,S1,P{i:05d},Toys,North,{i},1,1,1,1,0,Sunny,0,1,Winter\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_inventory_csv(spark, path, 1, multi_line=False)
        assert df.rdd.getNumPartitions() >= 1
        rows = df.select("line_no", F.col("inventory_level").cast("int").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == n and all(r.line_no == r.n for r in rows)


@pytest.mark.parametrize("multi_line", [True, False])
def test_line_numbers_hold_when_settings_change_before_the_lines_are_used(spark, multi_line):
    rows = [f"2024-01-05,S1,P{i:05d},Toys,North,{i},1,1,1,1,0,Sunny,0,1,Winter" for i in range(1, 5001)]
    df = read_inventory_csv(spark, write("\n".join([HEADER, *rows, ""])), 1, multi_line=multi_line)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.minPartitionNum", "37")
    try:
        found = df.select("line_no", F.col("inventory_level").cast("int").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(r.line_no for r in found) == list(range(1, 5001))
    assert all(r.line_no == r.n for r in found)


def test_quoted_line_breaks_in_a_file_that_many_tasks_read(spark):
    rng = random.Random(5)
    notes = ["Toys", '"a, b"', '"two\nlines"', '"\n\n"', '"say ""hi""\n"', '5" pipe', '"""\n,"""', '"x\r\ny"', ""]
    rows = [f"2024-01-05,S1,P{i:05d},{rng.choice(notes)},North,{i},1,1,1,1,0,Sunny,0,1,Winter" for i in range(1, 3001)]
    path = write("\n".join([HEADER, *rows, ""]))
    with open(path, newline="") as fh:
        expected = [(i, r["Product ID"], r["Category"].replace("\r\n", "\n") or None) for i, r in enumerate(csv.DictReader(fh), 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert csv_records(spark, path).select("start").distinct().count() > 20
        found = read_inventory_csv(spark, path).orderBy("line_no").select("line_no", "product_id", "category").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.product_id, r.category and r.category.replace("\r\n", "\n")) for r in found] == expected


def test_files_without_line_breaks_in_fields_need_no_ordering(spark, monkeypatch):
    def unwanted(*args):
        raise AssertionError("lines are put together though each is a record")

    monkeypatch.setattr("stockflow.sources.csv.csv_records", unwanted)
    notes = ["Toys", '"a, b"', '"say ""hi"""', '5" pipe', ""]
    rows = [f"2024-01-05,S1,P{i:05d},{notes[i % 5]},North,{i},1,1,1,1,0,Sunny,0,1,Winter" + "\r" * (i % 2) + "\n" * (i % 7 == 0) for i in range(1, 2001)]
    path = write("\n".join([HEADER, *rows, ""]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = read_inventory_csv(spark, path).orderBy("line_no").select("line_no", "product_id", "category", "seasonality").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    texts = ["Toys", "a, b", 'say "hi"', '5" pipe', None]
    assert [tuple(r) for r in found] == [(i, f"P{i:05d}", texts[i % 5], "Winter") for i in range(1, 2001)]
