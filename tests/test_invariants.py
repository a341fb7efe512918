"""Invariants: results do not depend on how the input is partitioned, and
figures that several reports share agree with each other."""

import pytest
from pyspark.sql import functions as F

from stockflow.operators import inventory, orders, sales
from stockflow.plans.reports import overview_report
from stockflow.sources.tables import read_stock, read_table
from stockflow.streaming import snapshots
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def stock(spark):
    return read_stock(spark, scale_dir("odd"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(
    "report",
    [
        inventory.latest_kpis,
        inventory.first_observation,
        inventory.inventory_by_category,
        lambda s: inventory.top_products_by_inventory(s, "S0001"),
        lambda s: sales.revenue_change(s, "week"),
        sales.top_products_by_category,
        inventory.stockout_days,
    ],
)
def test_results_survive_repartitioning(stock, report):
    shuffled = stock.repartition(7, F.rand(seed=3)).cache()
    assert rows(report(stock)) == rows(report(shuffled))


def test_revenue_totals_agree(stock):
    by_store = sales.revenue_by_store_category(stock).agg(F.sum("revenue")).first()[0]
    by_season = sales.revenue_by_seasonality(stock).agg(F.sum("revenue")).first()[0]
    by_product = sales.revenue_by_product_category(stock).agg(F.sum("revenue")).first()[0]
    share = sales.revenue_share_by_category(stock).agg(F.sum("share_pct")).first()[0]
    keyed = stock.where(F.col("category").isNotNull())
    assert by_store == pytest.approx(
        keyed.where(F.col("store_id").isNotNull()).agg(F.sum(F.col("units_sold") * F.col("price")).cast("double")).first()[0]
    )
    assert by_product == pytest.approx(
        keyed.where(F.col("product_id").isNotNull()).agg(F.sum(F.col("units_sold") * F.col("price")).cast("double")).first()[0]
    )
    assert by_season == pytest.approx(
        stock.where(F.col("seasonality").isNotNull()).agg(F.sum(F.col("units_sold") * F.col("price")).cast("double")).first()[0]
    )
    assert share == pytest.approx(100.0)


def test_overview_report_equals_its_parts(stock):
    from stockflow.operators.profile import data_coverage

    r = overview_report(stock, as_of="2024-06-30").first().asDict()
    parts = {
        **inventory.overview_kpis(stock).first().asDict(),
        **sales.revenue_yoy(stock, "2024-06-30").first().asDict(),
        **data_coverage(stock).drop("latest_label").first().asDict(),
    }
    assert r.keys() == parts.keys()
    for k, v in parts.items():
        assert r[k] == pytest.approx(v) if isinstance(v, float) else r[k] == v


def test_ingest_report_accounts_for_every_snapshot(spark):
    base = scale_dir("odd")
    manifest, lines = read_table(spark, base, "snapshot_manifest"), read_table(spark, base, "snapshot_lines")
    report = {r.snapshot_id: r for r in snapshots.ingest_report(manifest, lines).collect()}
    assert set(report) == {r.snapshot_id for r in manifest.select("snapshot_id").distinct().collect()}
    loaded = sum(r.lines for r in report.values() if r.status == "loaded")
    assert loaded == snapshots.snapshot_ingest(manifest, lines).count()
    assert all((r.status == "rejected") == bool(r.missing) for r in report.values())


def test_orders_partition_the_requests(spark):
    base = scale_dir("sf0.01")
    req, stock = read_table(spark, base, "order_requests"), read_stock(spark, base)
    v = orders.validate_requests(req, stock)
    assert v.count() == req.select("request_id").distinct().count()
    assert v.groupBy("request_id").count().where("count > 1").count() == 0


def test_rewriting_a_snapshot_replaces_only_its_partition(spark):
    import tempfile

    base = scale_dir("sf0.001")
    manifest, lines = read_table(spark, base, "snapshot_manifest"), read_table(spark, base, "snapshot_lines")
    typed = snapshots.snapshot_ingest(manifest, lines)
    ids = sorted(r.snapshot_id for r in typed.select("snapshot_id").distinct().collect())
    path = tempfile.mkdtemp(prefix="rows-", dir="/tmp") + "/rows"
    snapshots.write_snapshot_rows(typed, path)
    before = {r.snapshot_id: r["count"] for r in spark.read.parquet(path).groupBy("snapshot_id").count().collect()}
    # Reload the last snapshot twice: its partition is replaced, the others stay.
    last = typed.where(F.col("snapshot_id") == ids[-1])
    snapshots.write_snapshot_rows(last, path)
    snapshots.write_snapshot_rows(last, path)
    after = {r.snapshot_id: r["count"] for r in spark.read.parquet(path).groupBy("snapshot_id").count().collect()}
    assert after == before and len(after) == len(ids)
