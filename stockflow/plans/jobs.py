"""Job entry points: each reads the stored tables under ``base_dir`` and
returns its report as a DataFrame.

These are the functions a scheduler calls. Parameters default to the values a
dashboard opens with; jobs that write state (order log, snapshot stream,
snapshot publishing) keep it below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import cleaning, demand, forecast, inventory, orders, planning, profile, sales, shipments, supply
from stockflow.operators.filters import last_periods as _last_periods
from stockflow.operators.filters import recent_window as _recent_window
from stockflow.operators.filters import store_product_filter as _store_product_filter
from stockflow.operators.order_runs import run_order_months
from stockflow.operators.positions import latest_candidates
from stockflow.operators.positions import latest_position as _latest_position
from stockflow.plans import reports
from stockflow.schema import DEFAULT_REORDER_POINT, ORDER_HISTORY_COLUMNS, SNAPSHOT_ROW_COLUMNS
from stockflow.session import new_work_dir
from stockflow.sources import json_records
from stockflow.sources.csv import path_exists, scan_order_records
from stockflow.sources.tables import read_orders_in_transit, read_stock, read_table, table_path
from stockflow.streaming import snapshots
from stockflow.streaming.level_history import LevelHistory
from stockflow.streaming.publish import next_snapshot_id, publish_snapshot
from stockflow.streaming.stream import SnapshotStream, lines_from_table

# Store-level reports open on the hub store, which is stocked in every region.
HUB_STORE = "S0001"


def _as_of_latest(stock: DataFrame, as_of):
    """Year-based reports on stored history anchor on the data's latest date
    unless a date is given."""
    if as_of is not None:
        return as_of
    return stock.select(F.max("date")).scalar()


# -- stock positions -----------------------------------------------------------

def latest_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole latest row of every store-and-product pair: the current stock position."""
    return _latest_position(latest_candidates(read_stock(spark, base_dir)))


def latest_kpis(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Stores, products, units on hand, low and out-of-stock counts and revenue over the current positions."""
    return inventory.latest_kpis(read_stock(spark, base_dir), reorder_point)


def store_stock_kpis(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """The current-position KPIs per store."""
    return inventory.store_stock_kpis(read_stock(spark, base_dir), reorder_point)


def overview_kpis(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Stores, SKUs, categories, summed stock and low/out-of-stock rows over all history."""
    return inventory.overview_kpis(read_stock(spark, base_dir), reorder_point)


def first_observation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first row in file order of every store-and-product pair."""
    return inventory.first_observation(read_stock(spark, base_dir))


def stock_flags(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Low and out-of-stock flags for every observation."""
    return inventory.stock_flags(read_stock(spark, base_dir), reorder_point)


def inventory_by_category(spark: SparkSession, base_dir: str, pick: str = "first") -> DataFrame:
    """Stock on hand per category, one row per store, product and category."""
    return inventory.inventory_by_category(read_stock(spark, base_dir), pick)


def inventory_by_category_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per category over each (store, product, category)'s latest row."""
    return inventory.inventory_by_category(read_stock(spark, base_dir), pick="latest")


def inventory_by_region(spark: SparkSession, base_dir: str, pick: str = "first") -> DataFrame:
    """Stock on hand per region, one row per store, product and region."""
    return inventory.inventory_by_region(read_stock(spark, base_dir), pick)


def inventory_by_store_category(spark: SparkSession, base_dir: str, pick: str = "first") -> DataFrame:
    """Per store and category, the stock level of one row (not a sum)."""
    return inventory.inventory_by_store_category(read_stock(spark, base_dir), pick)


def inventory_detail(
    spark: SparkSession,
    base_dir: str,
    store_id: str = HUB_STORE,
    reorder_point: int = DEFAULT_REORDER_POINT,
    pick: str = "first",
) -> DataFrame:
    """For one store: each product's row with level, units sold, price and stock status."""
    return inventory.inventory_detail(read_stock(spark, base_dir), store_id, reorder_point, pick)


def low_stock_products(
    spark: SparkSession,
    base_dir: str,
    store_id: str = HUB_STORE,
    reorder_point: int = DEFAULT_REORDER_POINT,
    pick: str = "first",
) -> DataFrame:
    """For one store: products under the reorder point, with their level."""
    return inventory.low_stock_products(read_stock(spark, base_dir), store_id, reorder_point, pick)


def top_products_by_inventory(
    spark: SparkSession, base_dir: str, store_id: str = HUB_STORE, n: int = 20, pick: str = "first"
) -> DataFrame:
    """For one store: the products with the highest stock levels."""
    return inventory.top_products_by_inventory(read_stock(spark, base_dir), store_id, n, pick)


def stockout_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and product: days observed, days out of stock and the stock-out rate."""
    return inventory.stockout_days(read_stock(spark, base_dir))


def store_assortment(spark: SparkSession, base_dir: str, store_id: str | None = None) -> DataFrame:
    """The distinct products each store carries."""
    return inventory.store_assortment(read_stock(spark, base_dir), store_id)


def store_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct store ids."""
    return inventory.dimension_values(read_stock(spark, base_dir), "store_id")


def product_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct product ids."""
    return inventory.dimension_values(read_stock(spark, base_dir), "product_id")


# -- filters ---------------------------------------------------------------------

def store_product_filter(
    spark: SparkSession, base_dir: str, store_id: str | None = HUB_STORE, product_id: str | None = None
) -> DataFrame:
    """Observations of one store, one product, both or neither."""
    return _store_product_filter(read_stock(spark, base_dir), store_id, product_id)


def recent_window(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Observations of the recent chart window (31 days ending on the latest date by default)."""
    return _recent_window(read_stock(spark, base_dir), start, end)


def last_periods(spark: SparkSession, base_dir: str, grain: str = "week", n: int | None = None) -> DataFrame:
    """Observations of the latest weeks (or months, years) that hold data."""
    return _last_periods(read_stock(spark, base_dir), grain, n)


# -- sales -----------------------------------------------------------------------

def revenue_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation's revenue: units sold times price, without the discount."""
    return sales.revenue_rows(read_stock(spark, base_dir))


def revenue_by_store_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per store and category over all dates."""
    return sales.revenue_by_store_category(read_stock(spark, base_dir))


def revenue_by_product_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per product and category over all dates."""
    return sales.revenue_by_product_category(read_stock(spark, base_dir))


def revenue_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category and its percentage of the total."""
    return sales.revenue_share_by_category(read_stock(spark, base_dir))


def revenue_by_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per stored seasonality label."""
    return sales.revenue_by_seasonality(read_stock(spark, base_dir))


def top_products_by_category(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The highest-revenue products of each category."""
    return sales.top_products_by_category(read_stock(spark, base_dir), n)


def compact_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-and-category revenue with its short chart label (1.2K, 3.4M)."""
    return sales.compact_revenue_labels(read_stock(spark, base_dir))


def revenue_yoy(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Revenue of the current and previous calendar year and the growth."""
    return sales.revenue_yoy(read_stock(spark, base_dir), as_of or sales.LATEST)


def period_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units, mean revenue per period and mean price at day, week, month and year grain."""
    return sales.period_kpis(read_stock(spark, base_dir))


def daily_revenue_by_category(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Revenue per day and category over the recent window."""
    return sales.revenue_by_period_category(read_stock(spark, base_dir), "day", store_id, product_id, start=start, end=end)


def weekly_revenue_by_category(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Revenue per week and category over the latest four weeks with data."""
    return sales.revenue_by_period_category(read_stock(spark, base_dir), "week", store_id, product_id, start=start, end=end)


def monthly_revenue_by_category(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Revenue per month and category over the latest twelve months with data."""
    return sales.revenue_by_period_category(read_stock(spark, base_dir), "month", store_id, product_id, start=start, end=end)


def yearly_revenue_by_category(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Revenue per year and category over the latest three years with data."""
    return sales.revenue_by_period_category(read_stock(spark, base_dir), "year", store_id, product_id, start=start, end=end)


def daily_revenue_change(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Day-over-day revenue change per category within the recent window."""
    return sales.revenue_change(read_stock(spark, base_dir), "day", store_id, product_id, start=start, end=end)


def weekly_revenue_change(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Week-over-week revenue change per category."""
    return sales.revenue_change(read_stock(spark, base_dir), "week", store_id, product_id, start=start, end=end)


def monthly_revenue_change(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Month-over-month revenue change per category."""
    return sales.revenue_change(read_stock(spark, base_dir), "month", store_id, product_id, start=start, end=end)


def yearly_revenue_change(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Year-over-year revenue change per category."""
    return sales.revenue_change(read_stock(spark, base_dir), "year", store_id, product_id, start=start, end=end)


def daily_inventory_demand(
    spark: SparkSession,
    base_dir: str,
    reorder_point: int = DEFAULT_REORDER_POINT,
    safety_stock: int = 45,
    store_id: str | None = None,
    product_id: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Per day of the recent window, or from start to end: stock, forecast demand, reorder point and safety stock."""
    stock = _store_product_filter(read_stock(spark, base_dir), store_id, product_id)
    return inventory.daily_inventory_demand(stock, reorder_point, safety_stock, start, end)


def daily_units(
    spark: SparkSession, base_dir: str, store_id: str | None = None, product_id: str | None = None, start=None, end=None
) -> DataFrame:
    """Per day of the recent window, or from start to end: units sold and ordered, with the mean daily units sold."""
    return inventory.daily_units(_store_product_filter(read_stock(spark, base_dir), store_id, product_id), start, end)


def dashboard_selection(
    spark: SparkSession,
    base_dir: str,
    store_id: str | None = HUB_STORE,
    product_id: str | None = None,
    start: str = "2023-11-15",
    end: str = "2024-03-13",
) -> DataFrame:
    """Every time chart for one selection of store, product and dates."""
    return sales.dashboard_selection(read_stock(spark, base_dir), start, end, store_id, product_id)


# -- planning ----------------------------------------------------------------------

def reorder_policy(spark: SparkSession, base_dir: str, lead_days: int = 7, service_factor: float = 1.65) -> DataFrame:
    """Safety stock and reorder point of every store and product from its own demand."""
    return planning.reorder_policy(read_stock(spark, base_dir), lead_days, service_factor)


def lost_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every out-of-stock spell with its length and probable cost in units."""
    return planning.lost_sales(read_stock(spark, base_dir))


def stock_transfer_plan(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Transfers between stores that cover shortages with surplus stock."""
    return planning.stock_transfer_plan(read_stock(spark, base_dir), reorder_point)


def runout_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that the stock of every store and product lasts at its usual demand, shipments in transit included."""
    return supply.runout_forecast(read_stock(spark, base_dir), read_orders_in_transit(spark, base_dir))


def supply_plan(spark: SparkSession, base_dir: str, default_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """The next replenishment of every store: units from other stores, and units to order from which vendor.

    The transfers are written as a table of their own below the shared folder.
    """
    work = new_work_dir(spark, "supply_plan")
    supply.supply_levels(read_stock(spark, base_dir), read_orders_in_transit(spark, base_dir), default_point).write.parquet(f"{work}/levels")
    levels = spark.read.parquet(f"{work}/levels")
    supply.supply_transfers(levels).write.parquet(f"{work}/transfers")
    return supply.supply_plan(levels, spark.read.parquet(f"{work}/transfers"), read_table(spark, base_dir, "order_history"))


def product_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products by their share of revenue (A, B, C) and the steadiness of their demand (X, Y, Z)."""
    return demand.product_classes(read_stock(spark, base_dir))


def sales_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of discounts, promotions and the price gap to the competitor on units sold, per category."""
    return demand.sales_drivers(read_stock(spark, base_dir))


def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock table without repeated lines, with one category per product and one region per store.

    It is written below the shared folder, next to the rows left out and the reason for each.
    """
    stock = read_stock(spark, base_dir)
    work = new_work_dir(spark, "clean_observations")
    cleaning.clean_observations(stock).write.parquet(f"{work}/stock_obs.parquet")
    clean = read_stock(spark, work)
    cleaning.left_out(stock, clean).write.parquet(f"{work}/quarantine")
    return clean


def daily_stock_on_hand(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Stock on hand of every store on every calendar day."""
    return planning.daily_stock_on_hand(read_stock(spark, base_dir), reorder_point)


# -- overview and profiles ---------------------------------------------------------

def overview_report(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT, as_of=None) -> DataFrame:
    """Overview counts, year-on-year revenue and data coverage in one row."""
    stock = read_stock(spark, base_dir)
    return reports.overview_report(stock, reorder_point, _as_of_latest(stock, as_of))


def kpi_labels(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Overview card texts: inventory, last and current year revenue, growth."""
    stock = read_stock(spark, base_dir)
    return reports.kpi_labels(stock, _as_of_latest(stock, as_of))


def data_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest date, row count and span of the history in days."""
    return profile.data_coverage(read_stock(spark, base_dir))


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column names and first and last date of the inventory table."""
    return profile.table_summary(read_stock(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every measure column."""
    return profile.numeric_profile(read_stock(spark, base_dir))


def approx_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric profile with approximate quartiles, for very large tables."""
    return profile.approx_numeric_profile(read_stock(spark, base_dir))


def approx_distinct_products_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate of the distinct products each store carries."""
    return profile.approx_distinct_products_by_store(read_stock(spark, base_dir))


def approx_median_price_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate of each category's median unit price."""
    return profile.approx_median_price_by_category(read_stock(spark, base_dir))


def forecast_error_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error and bias of the given demand forecast per category."""
    return profile.forecast_error_by_category(read_stock(spark, base_dir))


def period_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weeks, months and years that hold data, with their picker labels."""
    return profile.period_catalog(read_stock(spark, base_dir))


def json_records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row as a JSON record; the records are also written as JSON lines
    files below the shared folder, compressed as each record repeats all headers."""
    records = json_records.json_records(read_stock(spark, base_dir))
    records.select("record").write.option("compression", "gzip").text(new_work_dir(spark, "json_records") + "/records")
    return records


def demand_forecast_model(spark: SparkSession, base_dir: str, cutoff: str = "2024-10-01") -> DataFrame:
    """Predicted daily units sold for every row from the cutoff on, learned from the rows before it."""
    return forecast.demand_forecast_model(read_stock(spark, base_dir), cutoff)


# -- orders ------------------------------------------------------------------------

def rejected_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests and reasons; the rejected rows are quarantined below the shared folder."""
    requests = read_table(spark, base_dir, "order_requests")
    reasons = orders.rejected_orders(requests, read_stock(spark, base_dir))
    quarantined = orders.quarantine_rejected(requests, reasons, new_work_dir(spark, "order_quarantine"))
    return quarantined.select("request_id", "reason").distinct()


def enrich_orders(spark: SparkSession, base_dir: str, pick: str = "first") -> DataFrame:
    """Valid order requests as order lines with category, stock level and unit price."""
    return orders.enrich_orders(
        read_table(spark, base_dir, "order_requests"), read_stock(spark, base_dir), pick=pick
    )


def _order_log_run(spark: SparkSession, base_dir: str, history_path: str | None):
    """Run the order job on the log at ``history_path``, or on a working copy of the stored log."""
    work = new_work_dir(spark, "order_log")
    if history_path is None:
        history_path = f"{work}/order_history"
        read_table(spark, base_dir, "order_history").select(*ORDER_HISTORY_COLUMNS).write.parquet(history_path)
    return orders.append_order_history(
        spark, read_table(spark, base_dir, "order_requests"), read_stock(spark, base_dir), history_path, f"{work}/run"
    )


def order_history_append(spark: SparkSession, base_dir: str, history_path: str | None = None) -> DataFrame:
    """Rows this run appends to the order history log.

    With a ``history_path``, the log there grows from run to run and starts
    empty if it does not exist.
    """
    return _order_log_run(spark, base_dir, history_path)[1]


def order_intake(spark: SparkSession, base_dir: str, history_path: str | None = None) -> DataFrame:
    """Every request's outcome: rejected (with reason), already logged, or appended."""
    return _order_log_run(spark, base_dir, history_path)[0]


def monthly_order_runs(spark: SparkSession, base_dir: str, state_dir: str | None = None, months: tuple[str, ...] | None = None) -> DataFrame:
    """One row per month of requests worked off on the order log: what was rejected, logged before or appended.

    With a ``state_dir``, the log and the record of runs there last; a month is
    applied once, however often it is run. The log starts as the stored one.
    """
    state = state_dir or new_work_dir(spark, "order_runs")
    log = f"{state}/order_history"
    if not path_exists(spark, log):
        read_table(spark, base_dir, "order_history").select(*ORDER_HISTORY_COLUMNS).write.parquet(log)
    return run_order_months(spark, read_table(spark, base_dir, "order_requests"), read_stock(spark, base_dir), log, f"{state}/runs", months)


def orders_in_transit_by_store(spark: SparkSession, base_dir: str, store_id: str | None = HUB_STORE) -> DataFrame:
    """Shipments under way for one store, or all."""
    return orders.orders_in_transit_by_store(read_orders_in_transit(spark, base_dir), store_id)


def orders_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the free-form orders-in-transit CSV files, every column kept.

    Records with too many fields, and files without a Store ID column, are
    written below the shared folder.
    """
    if not path_exists(spark, table_path(base_dir, "transit_csv")):
        return spark.createDataFrame([], "file_id bigint, record_no bigint, store_id string, fields array<struct<name:string,value:string>>")
    rows, overlong, unfit = scan_order_records(read_table(spark, base_dir, "transit_csv"))
    work = new_work_dir(spark, "orders_csv_scan")
    overlong.write.parquet(f"{work}/quarantine")
    unfit.write.parquet(f"{work}/files_without_store")
    return rows


def shipment_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the hand-kept shipment files, typed, with its first fault or 'usable'.

    The records are written below the shared folder, the usable shipments in one partition and the others in quarantine.
    """
    work = new_work_dir(spark, "shipment_intake")
    checked = shipments.shipment_intake(orders_csv_scan(spark, base_dir), read_stock(spark, base_dir))
    table = F.when(F.col("status") == shipments.USABLE, "shipments").otherwise("quarantine")
    checked.withColumn("table", table).write.partitionBy("table").parquet(work)
    return spark.read.schema(checked.schema).parquet(work).select(*checked.columns)


def replenishment_plan(spark: SparkSession, base_dir: str, trigger: int = 20, buffer: int = 20) -> DataFrame:
    """Reorder quantities for current positions under a trigger level."""
    return orders.replenishment_plan(read_stock(spark, base_dir), trigger, buffer)


def stock_with_inbound(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current positions with the units in transit to them and the projected level."""
    return orders.stock_with_inbound(read_stock(spark, base_dir), read_orders_in_transit(spark, base_dir))


def reorder_candidates(spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Current positions under the reorder point with nothing in transit."""
    return orders.reorder_candidates(read_stock(spark, base_dir), read_orders_in_transit(spark, base_dir), reorder_point)


def order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged order: ordered, shipped and open quantity."""
    return orders.order_fulfilment(read_table(spark, base_dir, "order_history"), read_orders_in_transit(spark, base_dir))


def vendor_monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and value per vendor and month."""
    return orders.vendor_monthly_orders(read_table(spark, base_dir, "order_history"))


# -- snapshots ----------------------------------------------------------------------

def _manifest(spark, base_dir):
    return read_table(spark, base_dir, "snapshot_manifest")


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "snapshot_lines")


def snapshot_schema_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The header decision per snapshot; skipped snapshots and the names they
    lack are recorded in a rejects table below the shared folder."""
    gate = snapshots.schema_gate(_manifest(spark, base_dir))
    gate.where(~F.col("accepted")).write.parquet(new_work_dir(spark, "snapshot_rejects") + "/rejects")
    return gate


def snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines of the accepted snapshots, written as a table partitioned by
    snapshot_id (with a per-snapshot load report beside it) and read back."""
    manifest, lines = _manifest(spark, base_dir), _lines(spark, base_dir)
    work = new_work_dir(spark, "snapshot_ingest")
    snapshots.ingest_report(manifest, lines).write.parquet(f"{work}/report")
    typed = snapshots.snapshot_ingest(manifest, lines)
    snapshots.write_snapshot_rows(typed, f"{work}/rows")
    # With the schema given, the table can also be read when no snapshot was accepted.
    return spark.read.schema(typed.schema).parquet(f"{work}/rows").select(*SNAPSHOT_ROW_COLUMNS)


def snapshot_row_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs added, removed and changed between consecutive accepted snapshots."""
    return snapshots.snapshot_row_changes(_manifest(spark, base_dir), _lines(spark, base_dir))


def fresh_snapshot(spark: SparkSession, base_dir: str, as_of=None, ttl_seconds: int = 3600) -> DataFrame:
    """By default "as of" the latest announcement in the manifest."""
    manifest = _manifest(spark, base_dir)
    if as_of is None:
        as_of = manifest.select(F.max("published_at")).scalar()
    return snapshots.fresh_snapshot(manifest, _lines(spark, base_dir), as_of, ttl_seconds)


# Category stock is refreshed for every committed snapshot of the jobs' streams.
_STREAM_REPORTS = {"category_stock": snapshots.snapshot_category_stock}
_STREAMS: dict[tuple, SnapshotStream] = {}


#: Reports over the inventory table, by name, with their default parameters.
STOCK_REPORTS = {
    report.__name__: report
    for report in (
        inventory.overview_kpis,
        inventory.latest_kpis,
        inventory.store_stock_kpis,
        inventory.inventory_by_category,
        inventory.inventory_by_region,
        inventory.inventory_by_store_category,
        sales.revenue_by_store_category,
        sales.revenue_by_product_category,
        sales.revenue_by_seasonality,
        sales.revenue_share_by_category,
        sales.top_products_by_category,
    )
}
REFRESHED_REPORTS = ("overview_kpis", "inventory_by_region", "revenue_by_store_category", "top_products_by_category")


def run_snapshot_stream(
    spark: SparkSession,
    base_dir: str,
    reorder_point: int = DEFAULT_REORDER_POINT,
    state_dir: str | None = None,
    stock_reports: tuple[str, ...] = (),
) -> SnapshotStream:
    """Follow the manifest of ``base_dir`` up to its end.

    With a ``state_dir``, the stream resumes from what earlier runs left there,
    those of other applications included. Without one, each application has one
    stream per folder, reorder point and choice of reports, in a fresh folder below the shared
    checkpoint folder.
    """
    key = (spark.sparkContext.applicationId, base_dir, reorder_point, state_dir, stock_reports)
    if key not in _STREAMS:
        _STREAMS[key] = SnapshotStream(
            spark,
            manifest_path=table_path(base_dir, "snapshot_manifest"),
            lines_loader=lines_from_table(lambda: _lines(spark, base_dir)),
            state_dir=state_dir or new_work_dir(spark, "snapshot_stream"),
            reorder_point=reorder_point,
            reports=_STREAM_REPORTS,
            stock_reports={name: STOCK_REPORTS[name] for name in stock_reports},
        )
    stream = _STREAMS[key]
    stream.run_available()
    return stream


def stream_change_summary(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The change event of every committed snapshot of the feed."""
    return run_snapshot_stream(spark, base_dir, state_dir=state_dir).read_events()


def stream_latest_snapshot(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current inventory table: the newest committed snapshot's rows."""
    return run_snapshot_stream(spark, base_dir, state_dir=state_dir).read_current()


def stream_snapshot_kpis(
    spark: SparkSession, base_dir: str, reorder_point: int = DEFAULT_REORDER_POINT, state_dir: str | None = None
) -> DataFrame:
    """Stock KPIs of every committed snapshot."""
    return run_snapshot_stream(spark, base_dir, reorder_point, state_dir).read_kpis()


def stream_update_messages(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """One update message per line of every committed snapshot."""
    return run_snapshot_stream(spark, base_dir, state_dir=state_dir).read_messages()


def stream_category_stock(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stock per category of every committed snapshot, refreshed by the stream."""
    stream = run_snapshot_stream(spark, base_dir, state_dir=state_dir)
    return stream.read_report("category_stock", "snapshot_id bigint, category string, total_inventory bigint")


def stock_level_history(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every stock level of each store and product, with the snapshots between which it held.

    With a ``state_dir``, later runs continue the history there.
    """
    stream = run_snapshot_stream(spark, base_dir, state_dir=state_dir)
    return LevelHistory(spark, f"{stream.state_dir}/level_history").follow(stream.read_rows(), stream.read_events())


def stream_report_refresh(
    spark: SparkSession, base_dir: str, reports: tuple[str, ...] = REFRESHED_REPORTS, state_dir: str | None = None
) -> DataFrame:
    """Any reports of ``STOCK_REPORTS``, refreshed from the rows of each committed snapshot.

    One row per snapshot, report, row of that report and numeric column. With a
    ``state_dir``, a report that is chosen later starts with the next snapshot.
    """
    return run_snapshot_stream(spark, base_dir, state_dir=state_dir, stock_reports=reports).read_stock_reports()


def snapshot_publish(
    spark: SparkSession, base_dir: str, snapshot_id: int | None = None, publish_dir: str | None = None
) -> DataFrame:
    """Publish ``stock_obs`` as the next snapshot after those in the manifest.

    Files and manifest lie under ``publish_dir``, which keeps them for the next
    run, or in a fresh folder below the shared checkpoint folder. The manifest
    there starts as a copy of the given one.
    """
    work = publish_dir or new_work_dir(spark, "snapshot_publish")
    manifest = f"{work}/manifest"
    if not path_exists(spark, manifest):
        _manifest(spark, base_dir).write.parquet(manifest)
    sid = int(snapshot_id) if snapshot_id is not None else next_snapshot_id(spark, manifest)
    return publish_snapshot(spark, read_stock(spark, base_dir), f"{work}/snapshots", manifest, sid)
