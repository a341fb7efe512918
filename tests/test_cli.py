"""The command line runs a job by name with parameters and writes its result."""

import tempfile

from stockflow.__main__ import job_names, main, parse_params
from tests.conftest import scale_dir


def test_job_list_and_params():
    names = job_names()
    assert "latest_kpis" in names and "weekly_revenue_change" in names and "run_snapshot_stream" not in names
    assert parse_params(["store_id=S0001", "reorder_point=80", "product_id=None"]) == {
        "store_id": "S0001",
        "reorder_point": 80,
        "product_id": None,
    }


def test_runs_a_job_and_writes_it(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/detail"
    assert main(["inventory_detail", scale_dir("sf0.001"), "--param", "reorder_point=80", "--out", out], spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["product_id", "category", "inventory_level", "units_sold", "price", "status"]
    assert written.count() > 0


def test_pick_reaches_the_job(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/by_category"
    assert main(["inventory_by_category", scale_dir("sf0.001"), "--param", "pick=latest", "--out", out], spark) == 0
    from stockflow.operators import inventory
    from stockflow.sources.tables import read_stock

    want = inventory.inventory_by_category(read_stock(spark, scale_dir("sf0.001")), pick="latest")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want.collect()))
