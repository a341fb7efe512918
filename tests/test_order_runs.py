"""Monthly runs of the order job on one log."""

import datetime as dt
import tempfile

import pytest

from stockflow.operators import order_runs
from stockflow.operators.order_runs import run_order_months
from stockflow.operators.orders import append_order_history
from tests.fixtures import golden

REQUESTS = "request_id bigint, requested_on date, submitted_at timestamp, store_id string, product_id string, quantity bigint, vendor string, delivery_date date, special_instructions string"


def request(request_id, month, quantity=5, store="S1", day=10):
    at = dt.datetime(2024, month, day, 9)
    return (request_id, at.date(), at, store, "P1", quantity, "Vendor A", None, None)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        request(1, 1),
        request(1, 1),  # an exact repeat
        request(2, 1, quantity=0),  # rejected now, accepted in March
        request(3, 1, store="S9"),
        request(1, 2),  # logged in January
        request(4, 2),
        request(4, 2, quantity=6),  # conflicts with the line before
        request(5, 2),
        request(2, 3),
        request(5, 3, quantity=7),
        request(6, 3),
    ]
    return spark.createDataFrame(rows, REQUESTS)


EXPECTED = [("2024-01", 3, 2, 0, 1, 1), ("2024-02", 3, 1, 1, 1, 2), ("2024-03", 3, 0, 1, 2, 4)]


def in_order(report):
    return [tuple(r) for r in report.orderBy("run_month").collect()]


def log_of(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("request_id", "quantity", "logged_at", "current_inventory").collect())


def test_months_in_one_pass_equal_one_order_job_after_another(spark, requests):
    root, stock = tempfile.mkdtemp(prefix="runs-", dir="/tmp"), golden(spark)
    assert in_order(run_order_months(spark, requests, stock, f"{root}/log", f"{root}/runs")) == EXPECTED
    for month in (1, 2, 3):
        append_order_history(spark, requests.where(f"month(submitted_at) = {month}"), stock, f"{root}/other", f"{root}/staging{month}")
    assert log_of(spark, f"{root}/log") == log_of(spark, f"{root}/other")
    rejects = spark.read.parquet(f"{root}/runs/rejects").groupBy("request_id", "reason").count().collect()
    assert sorted(tuple(r) for r in rejects) == [(2, "bad_quantity", 1), (3, "unknown_pair", 1), (4, "conflicting_duplicate", 2)]


def test_repeated_months_leave_the_log_as_it_is(spark, requests):
    root, stock = tempfile.mkdtemp(prefix="runs-", dir="/tmp"), golden(spark)
    place = f"{root}/log", f"{root}/runs"
    for months in (["2024-01"], ["2024-01"], ["2024-02", "2024-03"]):
        run_order_months(spark, requests, stock, *place, months)
    before = log_of(spark, place[0])
    assert in_order(run_order_months(spark, requests, stock, *place, ["2024-02"])) == EXPECTED[1:2]
    assert in_order(run_order_months(spark, requests, stock, *place)) == EXPECTED
    assert log_of(spark, place[0]) == before


def test_a_run_that_broke_off_before_logging_is_completed(spark, requests, monkeypatch):
    root, stock = tempfile.mkdtemp(prefix="runs-", dir="/tmp"), golden(spark)
    place = f"{root}/log", f"{root}/runs"
    complete, calls = order_runs._complete_log, []

    def fails_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("failure made up for the test")
        complete(*args)

    monkeypatch.setattr(order_runs, "_complete_log", fails_once)
    with pytest.raises(RuntimeError):
        run_order_months(spark, requests, stock, *place)
    assert in_order(run_order_months(spark, requests, stock, *place)) == EXPECTED
    assert len(log_of(spark, place[0])) == 4


def test_no_requests(spark, requests):
    root = tempfile.mkdtemp(prefix="runs-", dir="/tmp")
    assert run_order_months(spark, requests.limit(0), golden(spark), f"{root}/log", f"{root}/runs").count() == 0
