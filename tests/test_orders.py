"""Order validation, enrichment and the append-only history log."""

import tempfile

from pyspark.sql import functions as F

from stockflow.operators import orders
from stockflow.schema import ORDER_HISTORY_COLUMNS
from stockflow.sources.tables import read_stock, read_table
from tests.conftest import scale_dir


def test_every_request_is_accepted_or_rejected_once(spark):
    base = scale_dir("odd")
    req = read_table(spark, base, "order_requests")
    stock = read_stock(spark, base)
    rejected = orders.rejected_orders(req, stock)
    accepted = orders.enrich_orders(req, stock)
    ids = req.select("request_id").distinct()
    both = rejected.select("request_id").unionByName(accepted.select("request_id"))
    assert both.count() == ids.count()
    assert both.distinct().count() == ids.count()
    assert accepted.where(F.col("delivery_date").isNull()).count() == 0


def test_history_append_is_idempotent(spark):
    base = scale_dir("odd")
    work = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    history = f"{work}/history"
    original = read_table(spark, base, "order_history").select(*ORDER_HISTORY_COLUMNS)
    original.write.parquet(history)
    before = original.count()
    req = read_table(spark, base, "order_requests")
    stock = read_stock(spark, base)
    outcomes, appended = orders.append_order_history(spark, req, stock, history, f"{work}/run1")
    n_new = appended.count()
    assert n_new == outcomes.where("status = 'appended'").count()
    assert spark.read.parquet(history).count() == before + n_new
    # Existing rows, duplicates included, are untouched.
    assert spark.read.parquet(history).exceptAll(appended).exceptAll(original).count() == 0
    outcomes2, appended2 = orders.append_order_history(spark, req, stock, history, f"{work}/run2")
    assert appended2.count() == 0
    assert outcomes2.where("status = 'appended'").count() == 0
    assert spark.read.parquet(history).count() == before + n_new


def test_each_rejection_reason(spark):
    import datetime as dt

    from stockflow.schema import ORDER_REQUEST_SCHEMA
    from tests.fixtures import golden

    day = dt.date(2024, 3, 1)
    ts = dt.datetime(2024, 3, 1, 9, 0)
    # Requests made up for the test, one per outcome.
    rows = [
        (1, day, ts, "S1", "P1", 5, "Vendor A", None, "ok, default delivery"),
        (1, day, ts, "S1", "P1", 5, "Vendor A", None, "ok, default delivery"),  # exact repeat
        (2, day, ts, "S1", "P1", 5, "Vendor A", None, "first version"),
        (2, day, ts, "S1", "P1", 6, "Vendor A", None, "second version"),
        (3, day, ts, None, "P1", 5, "Vendor A", None, None),
        (4, day, ts, "S2", "P2", 5, "Vendor A", None, None),
        (5, day, ts, "S1", "P2", 0, "Vendor A", None, None),
        (6, day, ts, "S1", "P2", 3, "vendor a", None, None),
        (7, day, ts, "S1", "P2", 3, "Local Supplier", dt.date(2024, 2, 1), None),
        (8, day, ts, "S2", "P3", 3, "Preferred Supplier", dt.date(2024, 3, 1), "  padded  "),
    ]
    req = spark.createDataFrame(rows, ORDER_REQUEST_SCHEMA)
    g = golden(spark)
    reasons = {r.request_id: r.reason for r in orders.rejected_orders(req, g).collect()}
    assert reasons == {
        2: "conflicting_duplicate",
        3: "missing_key",
        4: "unknown_pair",
        5: "bad_quantity",
        6: "bad_vendor",
        7: "past_delivery",
    }
    enriched = {r.request_id: r for r in orders.enrich_orders(req, g).collect()}
    assert set(enriched) == {1, 8}
    assert enriched[1].delivery_date == dt.date(2024, 3, 8)
    assert (enriched[1].category, enriched[1].current_inventory, float(enriched[1].unit_price)) == ("Toys", 200, 10.0)
    assert enriched[8].special_instructions == "  padded  " and enriched[8].current_inventory == 10


def test_first_run_starts_the_log(spark):
    base = scale_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="orders-", dir="/tmp")
    req = read_table(spark, base, "order_requests")
    stock = read_stock(spark, base)
    outcomes, appended = orders.append_order_history(spark, req, stock, f"{work}/new-log", f"{work}/run")
    accepted = outcomes.where("status = 'appended'").count()
    assert accepted > 0 and appended.count() == accepted
    assert outcomes.where("status = 'logged'").count() == 0
    assert spark.read.parquet(f"{work}/new-log").columns == ORDER_HISTORY_COLUMNS
