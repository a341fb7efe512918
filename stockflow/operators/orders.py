"""Purchase orders: validation, enrichment, the order-history log, shipments
in transit and replenishment proposals.

Requests and shipments are small next to the stock table. Stock enters these
jobs only as one row per (store, product) — the first row in file order, or
the latest position — so every join has a per-pair side, and Spark's adaptive
execution decides from measured sizes whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import is_low, month_label
from stockflow.operators.positions import first_per_key, first_values, latest_position
from stockflow.schema import (
    ALLOWED_VENDORS,
    DEFAULT_DELIVERY_DAYS,
    DEFAULT_REORDER_POINT,
    ORDER_HISTORY_COLUMNS,
    ORDER_HISTORY_SCHEMA,
)
from stockflow.sources.tables import read_optional
from stockflow.session import session_time_zone

REJECT_REASONS = [
    "conflicting_duplicate",
    "missing_key",
    "unknown_pair",
    "bad_quantity",
    "bad_vendor",
    "past_delivery",
]


def first_stock_rows(stock: DataFrame, pick: str = "first") -> DataFrame:
    """Per (store, product), the category, level and price of its first row in
    file order (or, with ``pick="latest"``, its latest row)."""
    keyed = stock.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    if pick == "first":
        # A pair has few categories: hash-aggregate the fact rows per (pair,
        # category) with the first row's fields, then pick the earliest
        # category row per pair on that small result. No sort of fact rows.
        per_category = first_values(
            keyed, ["store_id", "product_id", "category"], ["inventory_level", "price"]
        )
        picked = first_per_key(
            per_category.withColumnRenamed("first_row_id", "row_id"), ["store_id", "product_id"]
        )
    else:
        picked = latest_position(keyed.select("row_id", "date", "store_id", "product_id", "category", "inventory_level", "price"))
    return picked.select(
        "store_id",
        "product_id",
        "category",
        F.col("inventory_level").alias("current_inventory"),
        F.col("price").alias("unit_price"),
        F.lit(True).alias("_known"),
    )


def validate_requests(requests: DataFrame, stock: DataFrame, pick: str = "first") -> DataFrame:
    """Every distinct request with its first failing check, or a null reason.

    Exact repeats count once. Rows that share a request_id but differ are a
    conflicting duplicate. The other checks run in order: missing key, pair
    never stocked, quantity under 1, vendor not listed exactly, delivery before
    the request date. Returns the request columns, the first-row stock fields
    and ``reason``; one row per request_id.
    """
    distinct = requests.dropDuplicates()
    # Variants per id from a map-side aggregate: a request id repeated a great
    # many times never gathers in one task.
    variants = distinct.groupBy("request_id").agg(F.count(F.lit(1)).alias("_variants"))
    single = distinct.join(variants.where(F.col("_variants") == 1), "request_id", "left_semi")
    conflicting = variants.where(F.col("_variants") > 1).select(
        "request_id", F.lit("conflicting_duplicate").alias("reason")
    )
    # Requests without a key skip the join, where they would all meet in one task.
    keyed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    missing = single.where(~keyed).withColumn("reason", F.lit("missing_key"))
    joined = single.where(keyed).join(first_stock_rows(stock, pick), ["store_id", "product_id"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_pair"))
        .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
        .when(F.col("vendor").isNull() | ~F.col("vendor").isin(*ALLOWED_VENDORS), F.lit("bad_vendor"))
        .when(F.col("delivery_date") < F.col("requested_on"), F.lit("past_delivery"))
    )
    checked = joined.withColumn("reason", reason).drop("_known")
    return checked.unionByName(missing, allowMissingColumns=True).unionByName(conflicting, allowMissingColumns=True)


def rejected_orders(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Requests that fail validation, one per request_id, with the reason code."""
    return validate_requests(requests, stock).where(F.col("reason").isNotNull()).select("request_id", "reason")


def quarantine_rejected(requests: DataFrame, reasons: DataFrame, path: str) -> DataFrame:
    """Write every submitted row of the rejected requests, with its reason, to
    the quarantine table of this run at ``path``; returns the table as written.
    A retry with the same path replaces what the first try wrote."""
    rejected = requests.join(reasons.select("request_id", "reason"), "request_id")
    rejected.write.mode("overwrite").parquet(path)
    return requests.sparkSession.read.parquet(path)


def _enriched(validated: DataFrame, delivery_days: int) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(
        "request_id",
        "requested_on",
        "submitted_at",
        "store_id",
        "product_id",
        "category",
        "quantity",
        "vendor",
        F.coalesce(F.col("delivery_date"), F.date_add("requested_on", delivery_days)).alias("delivery_date"),
        "special_instructions",
        "current_inventory",
        "unit_price",
    )


def enrich_orders(
    requests: DataFrame, stock: DataFrame, delivery_days: int = DEFAULT_DELIVERY_DAYS, pick: str = "first"
) -> DataFrame:
    """Accepted requests as order lines, with category, stock level and unit price of
    the pair's first (or latest) stock row; a missing delivery date becomes the
    request date + 7 days."""
    return _enriched(validate_requests(requests, stock, pick), delivery_days).drop("submitted_at")


def history_rows(orders: DataFrame) -> DataFrame:
    """Enriched orders (with ``submitted_at``) shaped as rows of the order log."""
    return orders.select(
        "request_id",
        F.col("submitted_at").alias("logged_at"),
        *[c for c in ORDER_HISTORY_COLUMNS if c not in ("request_id", "logged_at")],
    )


def append_order_history(
    spark: SparkSession,
    requests: DataFrame,
    stock: DataFrame,
    history_path: str,
    staging_path: str,
    delivery_days: int = DEFAULT_DELIVERY_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Validate, enrich and append new orders to the Parquet log at ``history_path``.

    Rejected requests are quarantined with their reasons under
    ``<staging_path>/quarantine``. Returns (outcomes, appended): one outcome
    row per distinct request_id —
    'rejected' with its reason, 'logged' if the history already held it, or
    'appended' — and the rows this run appended. Existing history rows are
    never rewritten, and a rerun appends nothing. The outcomes are written to
    ``staging_path`` before the append, so they do not change when the log
    grows; they are read back from there.
    """
    # A log that does not exist yet is empty; the first run starts it.
    history = read_optional(spark, history_path, ORDER_HISTORY_SCHEMA)
    logged_ids = history.select("request_id").distinct().withColumn("_logged", F.lit(True))
    # Validate once, against the log as it is before this run, and keep the
    # result: the outcomes and the rows to append are both read from it.
    validated = validate_requests(requests, stock).join(logged_ids, "request_id", "left")
    validated.write.mode("overwrite").parquet(f"{staging_path}/validated")
    staged = spark.read.parquet(f"{staging_path}/validated")
    quarantine_rejected(requests, staged.where(F.col("reason").isNotNull()), f"{staging_path}/quarantine")
    outcome = staged.select(
        "request_id",
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("_logged"), F.lit("logged"))
        .otherwise(F.lit("appended"))
        .alias("status"),
        "reason",
    )
    new_rows = history_rows(_enriched(staged.where(F.col("_logged").isNull()), delivery_days))
    new_rows = new_rows.select(*[F.col(c).cast(history.schema[c].dataType) for c in ORDER_HISTORY_COLUMNS])
    new_rows.write.mode("overwrite").parquet(f"{staging_path}/appended")
    appended = spark.read.parquet(f"{staging_path}/appended")
    appended.write.mode("append").parquet(history_path)
    return outcome, appended


def orders_in_transit_by_store(in_transit: DataFrame, store_id: str | None = None) -> DataFrame:
    """Shipments under way for one store (exact match), or all when ``store_id`` is None."""
    if store_id is None:
        return in_transit
    return in_transit.where(F.col("store_id") == F.lit(store_id))


def replenishment_plan(stock: DataFrame, trigger: int = 20, buffer: int = 20) -> DataFrame:
    """For latest positions under ``trigger``: order max(0, ceil(forecast - level + buffer))."""
    pos = latest_position(stock).select("store_id", "product_id", "inventory_level", "demand_forecast")
    qty = F.greatest(F.lit(0), F.ceil(F.col("demand_forecast") - F.col("inventory_level") + F.lit(buffer)))
    return pos.where(F.col("inventory_level") < trigger).withColumn(
        "order_quantity", F.when(F.col("demand_forecast").isNotNull(), qty.cast("bigint"))
    )


def _inbound(in_transit: DataFrame) -> DataFrame:
    return in_transit.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("inbound_quantity"))


def stock_with_inbound(stock: DataFrame, in_transit: DataFrame) -> DataFrame:
    """Latest positions with the units in transit to them and the projected level."""
    pos = latest_position(stock).select("store_id", "product_id", "inventory_level")
    inbound = _inbound(in_transit.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()))
    return (
        pos.join(inbound, ["store_id", "product_id"], "left")
        .withColumn("inbound_quantity", F.coalesce(F.col("inbound_quantity"), F.lit(0)).cast("bigint"))
        .withColumn("projected_level", F.col("inventory_level") + F.col("inbound_quantity"))
    )


def reorder_candidates(stock: DataFrame, in_transit: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Latest positions under the reorder point with nothing in transit."""
    pos = latest_position(stock).select("store_id", "product_id", "inventory_level", "demand_forecast")
    low = pos.where(F.col("inventory_level").isNotNull() & is_low("inventory_level", reorder_point))
    # Distinct pairs first: many shipments of one pair collapse on the map side.
    shipping = (
        in_transit.select("store_id", "product_id")
        .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )
    return low.join(shipping, ["store_id", "product_id"], "left_anti")


def order_fulfilment(history: DataFrame, in_transit: DataFrame) -> DataFrame:
    """Per logged order: ordered, shipped and open quantity, and shipment count."""
    orders = history.groupBy("request_id").agg(F.max("quantity").alias("ordered_quantity"))
    shipped = in_transit.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.sum("quantity").alias("shipped_quantity"), F.count(F.lit(1)).alias("shipments")
    )
    return (
        orders.join(shipped, "request_id", "left")
        .select(
            "request_id",
            "ordered_quantity",
            F.coalesce("shipped_quantity", F.lit(0)).cast("bigint").alias("shipped_quantity"),
            F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        )
        .withColumn(
            "open_quantity", F.greatest(F.lit(0), F.col("ordered_quantity") - F.col("shipped_quantity")).cast("bigint")
        )
    )


def vendor_monthly_orders(history: DataFrame) -> DataFrame:
    """Per vendor and month (UTC) of logging: orders, units and order value.

    Repeated log rows of a request are identical; the first aggregate keeps
    one per request on the map side.
    """
    utc = F.to_utc_timestamp(F.col("logged_at"), session_time_zone())
    per_request = history.groupBy("request_id", "vendor", month_label(utc).alias("month")).agg(
        F.max("quantity").alias("quantity"), F.max("unit_price").alias("unit_price")
    )
    return per_request.groupBy("vendor", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast("double").alias("order_value"),
    )
