"""Supply of every store and product: how long its stock lasts, and how shortages are covered by transfers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.orders import stock_with_inbound
from stockflow.operators.planning import daily_states, matched_units, reorder_policy
from stockflow.operators.positions import latest_position
from stockflow.schema import DEFAULT_REORDER_POINT

PAIR = ["store_id", "product_id"]


def runout_forecast(stock: DataFrame, in_transit: DataFrame) -> DataFrame:
    """Days that each store's stock of a product lasts at its mean daily demand, with shipments counted once they arrive.

    The latest date in the table is day 0. Between two arrivals the stock only
    falls, so the first day it doesn't suffice follows from one division per
    stretch. Units are compared as whole numbers: stock that is used up exactly
    still counts as enough. Pairs without demand never run out and have no row.
    """
    demand = daily_states(stock, "units_sold").groupBy(*PAIR).agg(F.count("*").alias("days"), F.sum("units").alias("units")).where("units > 0")
    levels = latest_position(stock).where("inventory_level is not null").select(*PAIR, "inventory_level").join(demand, PAIR)
    day = F.date_diff("delivery_date", stock.select(F.max("date")).scalar()).cast("bigint")
    arrivals = in_transit.select(*PAIR, day.alias("day"), "quantity").where("day > 0").groupBy(*PAIR, "day").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("arriving"))
    # Every pair's first stretch begins on day 1 without arrivals.
    stretches = levels.withColumn("day", F.lit(1).cast("bigint")).withColumn("arriving", F.lit(0).cast("bigint")).unionByName(levels.join(arrivals, PAIR))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    stretches = stretches.withColumn("arrived", F.sum("arriving").over(by_day)).withColumn("until", F.lead("day").over(by_day))
    short_on = F.greatest("day", F.expr("(inventory_level + arrived) * days div units + 1"))
    ends = stretches.withColumn("short_on", short_on).where("until is null or short_on < until")
    first = ends.groupBy(*PAIR, "inventory_level", (F.col("units") / F.col("days")).alias("mean_units")).agg(F.min(F.struct("short_on", "arrived")).alias("first"))
    return first.select(*PAIR, "inventory_level", "mean_units", F.col("first.arrived").alias("arriving_units"), (F.col("first.short_on") - 1).alias("days_left"))


def supply_levels(stock: DataFrame, in_transit: DataFrame, default_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Target level of each store and product, the units it needs to get there and those it can spare.

    The target is the pair's own reorder point, or the default where its demand
    is unknown. Units in transit count against a need, but can't be passed on.
    """
    points = reorder_policy(stock).select(*PAIR, F.round("reorder_point").cast("bigint").alias("point"))
    levels = stock_with_inbound(stock, in_transit).where("inventory_level is not null").join(points, PAIR, "left")
    levels = levels.withColumn("target", F.coalesce("point", F.lit(int(default_point)).cast("bigint")))
    levels = levels.withColumn("need", F.greatest(F.lit(0), F.col("target") - F.col("projected_level")))
    spare = F.when(F.col("need") == 0, F.greatest(F.lit(0), F.col("inventory_level") - F.col("target"))).otherwise(0)
    return levels.select(*PAIR, "target", "need", spare.alias("spare"))


def supply_transfers(levels: DataFrame) -> DataFrame:
    """Transfers between stores that cover needs with spare units, in the order of the transfer plan."""
    units = F.col("need") + F.col("spare")  # one of them is 0
    return matched_units(levels.select("product_id", "store_id", units.alias("units"), (F.col("spare") > 0).alias("gives")).where("units > 0"))


def supply_plan(levels: DataFrame, transfers: DataFrame, history: DataFrame) -> DataFrame:
    """What each store gets, sends on and must still order, and the vendor that last supplied it."""
    received = transfers.groupBy(F.col("to_store").alias("store_id"), "product_id").agg(F.sum("quantity").alias("received"))
    sent = transfers.groupBy(F.col("from_store").alias("store_id"), "product_id").agg(F.sum("quantity").alias("sent"))
    vendors = history.groupBy(*PAIR).agg(F.max_by("vendor", F.struct("logged_at", "request_id")).alias("vendor"))
    plan = levels.where("need > 0 or spare > 0").join(received, PAIR, "left").join(sent, PAIR, "left").na.fill(0, ["received", "sent"])
    return plan.where("need > 0 or sent > 0").join(vendors, PAIR, "left").select(
        *PAIR, "target", "need", "received", "sent", (F.col("need") - F.col("received")).alias("order_quantity"), "vendor"
    )
