"""Job parameters: lasting order log, publish folder, filters and date ranges, and what the scan reads."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.functions.parsing import null_if_missing, parse_date_text, parse_integer_text
from stockflow.operators import filters, inventory, orders, sales
from stockflow.plans import jobs
from stockflow.sources.csv import with_line_numbers
from tests.conftest import scale_dir
from tests.fixtures import golden, stock_from


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    golden(spark).write.parquet(f"{folder}/stock_obs.parquet")
    return folder


def test_second_order_run_on_one_log_appends_nothing(spark):
    log = tempfile.mkdtemp(prefix="orders-", dir="/tmp") + "/log"
    first = jobs.order_history_append(spark, scale_dir("sf0.001"), log).count()
    assert first > 0
    assert jobs.order_history_append(spark, scale_dir("sf0.001"), log).count() == 0
    assert spark.read.parquet(log).count() == first


def test_retry_leaves_one_copy_of_the_quarantine(spark):
    path = tempfile.mkdtemp(prefix="orders-", dir="/tmp") + "/quarantine"
    requests = spark.createDataFrame([(1, "S1"), (2, "S2")], "request_id int, store_id string")
    reasons = spark.createDataFrame([(2, "bad_vendor")], "request_id int, reason string")
    assert orders.quarantine_rejected(requests, reasons, path).count() == orders.quarantine_rejected(requests, reasons, path).count() == 1


def test_low_snapshot_id_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    last = jobs.snapshot_publish(spark, scale_dir("sf0.001"), publish_dir=folder).first().snapshot_id
    with pytest.raises(ValueError, match="not above"):
        jobs.snapshot_publish(spark, scale_dir("sf0.001"), snapshot_id=last - 1, publish_dir=folder)
    assert jobs.snapshot_publish(spark, scale_dir("sf0.001"), publish_dir=folder).first().snapshot_id == last + 1


def test_filters_and_ranges_reach_the_reports(spark, golden_dir):
    days = jobs.daily_revenue_by_category(spark, golden_dir, store_id="S1", start="2023-12-30", end="2024-01-01").orderBy("date", "category")
    assert [(str(r.date), r.category, r.revenue) for r in days.collect()] == [
        ("2023-12-30", "Food", 50.0), ("2023-12-30", "Toys", 100.0), ("2023-12-31", "Toys", 0.0), ("2024-01-01", "Food", 100.0), ("2024-01-01", "Toys", 50.0),
    ]
    years = jobs.yearly_revenue_change(spark, golden_dir, product_id="P1", start="2023-01-01", end="2024-01-01").collect()
    assert [(r.year, r.revenue, r.previous_revenue) for r in years] == [(2024, 230.0, 100.0)]
    units = jobs.daily_units(spark, golden_dir, store_id="S1", start="2023-12-30", end="2023-12-31").orderBy("date").collect()
    assert [(r.units_sold, r.units_ordered, r.mean_daily_sold) for r in units] == [(30, 20, 15.0), (0, 30, 15.0)]
    stock = jobs.daily_inventory_demand(spark, golden_dir, start="2024-01-15", end="2024-01-31").collect()
    assert [(str(r.date), r.total_inventory, float(r.total_forecast)) for r in stock] == [("2024-01-15", 290, 15.0)]


def test_date_bounds_prune_the_scan(spark):
    folder = tempfile.mkdtemp(prefix="sorted-", dir="/tmp") + "/stock"
    rows = golden(spark).limit(1).crossJoin(spark.range(20000).withColumnRenamed("id", "n"))
    rows = rows.withColumn("date", F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("n") / 10).cast("int"))).drop("n")
    # Small row groups, in date order.
    rows.coalesce(1).sortWithinPartitions("date").write.option("parquet.block.row.count.limit", 500).parquet(folder)
    stock = spark.read.parquet(folder)

    def scanned(report):
        report.collect()
        plan = report._jdf.queryExecution().executedPlan()
        scans, waiting = [], [plan]
        while waiting:
            node = waiting.pop()
            if node.nodeName().startswith("Scan"):
                scans.append(node.metrics().apply("numOutputRows").value())
            if node.nodeName() == "AdaptiveSparkPlan":
                waiting.append(node.executedPlan())
            elif "QueryStage" in node.nodeName():
                waiting.append(node.plan())
            children = node.children()
            waiting += [children.apply(i) for i in range(children.size())]
        return max(scans)

    assert scanned(filters.recent_window(stock)) < 5000
    assert scanned(sales.revenue_yoy(stock, sales.LATEST)) < 12000


def test_year_comparison_anchors_on_the_latest_date(spark):
    found = sales.revenue_yoy(golden(spark), sales.LATEST).first()
    assert (found.prev_year_revenue, found.current_year_revenue) == (150.0, 450.0)


def test_mean_price_keeps_its_precision(spark):
    prices = [(dt.date(2024, 1, 1).isoformat(), "S", "P", "Toys", 1, 1, price) for price in ("1.00", "1.00", "2.00")]
    assert sales.period_kpis(stock_from(spark, prices)).first().avg_price == pytest.approx(4 / 3, abs=1e-12)


def test_overview_of_an_empty_table_counts_zero(spark):
    found = inventory.overview_kpis(golden(spark).limit(0)).first().asDict()
    assert not [name for name, value in found.items() if value != 0]


def test_text_fields_with_odd_white_space_and_times(spark):
    rows = [("\t", "\t12", "2024-01-05 23:59"), ("x\t", "12.0\n", "2024-01-05 99:99"), ("\tNA ", " 7 x", "2024-01-05\t")]
    table = spark.createDataFrame(rows, "a string, b string, c string")
    found = table.select(null_if_missing("a"), parse_integer_text("b"), parse_date_text("c")).collect()
    day = dt.date(2024, 1, 5)
    assert [tuple(r) for r in found] == [(None, 12, day), ("x\t", 12, None), (None, None, day)]


def test_part_files_are_ordered_by_number(spark):
    rows = [(f"/x/part-{n}-a.csv", 0, i, n) for n in ("100000", "10001", "99999", "00002") for i in (5, 6)]
    found = with_line_numbers(spark.createDataFrame(rows, "_file string, _start long, _pos long, n string"))
    assert [r.n for r in found.orderBy("line_no").collect()] == ["00002"] * 2 + ["10001"] * 2 + ["99999"] * 2 + ["100000"] * 2


