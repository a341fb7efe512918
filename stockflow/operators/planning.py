"""Planning from the stock history: reorder levels, lost sales, transfers between stores and the daily stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import is_low, is_out
from stockflow.operators.positions import latest_position
from stockflow.schema import DEFAULT_REORDER_POINT


def daily_states(stock: DataFrame, *required: str) -> DataFrame:
    """Level and units sold of each store and product on each date it was observed: those of the day's last row.

    Rows without a store, product, date or required column are ignored.
    """
    known = stock.dropna(subset=["store_id", "product_id", "date", *required])
    # Most days have a single row, so a task keeps about as many states as it reads rows. Files can
    # be far larger than what it should keep, so the few columns needed are dealt out evenly first.
    known = known.select("store_id", "product_id", "date", "row_id", "inventory_level", "units_sold").repartition("row_id")
    return known.groupBy("store_id", "product_id", "date").agg(
        F.max_by("inventory_level", "row_id").alias("level"), F.max_by("units_sold", "row_id").alias("units")
    )


def reorder_policy(stock: DataFrame, lead_days: int = 7, service_factor: float = 1.65) -> DataFrame:
    """Safety stock and reorder point of each store and product from its own daily demand.

    The reorder point covers the mean demand of the lead time and a safety stock
    for its spread. Both are null for a pair observed on a single date.
    """
    demand = daily_states(stock, "units_sold").groupBy("store_id", "product_id").agg(
        F.count("*").alias("days"), F.avg("units").alias("mean_units"), F.stddev_samp("units").alias("sd_units")
    )
    safety = F.lit(float(service_factor)) * F.col("sd_units") * F.sqrt(F.lit(float(lead_days)))
    return demand.withColumn("safety_stock", safety).withColumn("reorder_point", F.col("mean_units") * int(lead_days) + F.col("safety_stock"))


def lost_sales(stock: DataFrame) -> DataFrame:
    """Every spell without stock of each store and product, and the units it probably cost.

    A spell lasts until the next observed date with another level, or until the
    latest date in the table. Its cost is the pair's mean daily sales while in
    stock, times the days.
    """
    known = stock.dropna(subset=["store_id", "product_id", "date", "inventory_level"])
    pair = Window.partitionBy("store_id", "product_id")
    by_date = pair.orderBy("date")
    # Looking ahead from the end: Spark keeps a running result only for frames that begin at the first row.
    from_last = pair.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    states = (
        daily_states(stock, "inventory_level")
        .withColumn("out", is_out("level"))
        .withColumn("out_before", F.lag("out", 1, False).over(by_date))
        .withColumn("restocked_on", F.min(F.when(~F.col("out"), F.col("date"))).over(from_last))
        .withColumn("usual_units", F.avg(F.when(~F.col("out"), F.col("units"))).over(pair))
    )
    open_days = F.date_diff(known.select(F.max("date")).scalar(), F.col("date")) + 1
    days = F.coalesce(F.date_diff("restocked_on", "date"), open_days).cast("bigint")
    return states.where(F.col("out") & ~F.col("out_before")).select(
        "store_id",
        "product_id",
        F.col("date").alias("started_on"),
        "restocked_on",
        days.alias("days_out"),
        (days * F.col("usual_units")).alias("lost_units"),
    )


def matched_units(stores: DataFrame) -> DataFrame:
    """Per product, units to give in some stores matched with units needed in others.

    Takes product_id, store_id, units (above 0) and gives. Stores with the most
    to give serve those that need most. All units to give
    and all units needed are laid out in a line each; every stretch between two
    store borders on either line is one transfer.
    """
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    borders = stores.withColumn("border", F.sum("units").over(line)).groupBy("product_id", "border").agg(
        F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("receiver")
    )
    along = Window.partitionBy("product_id").orderBy("border")
    # Looking ahead from the end: Spark keeps a running result only for frames that begin at the first row.
    ahead = Window.partitionBy("product_id").orderBy(F.desc("border")).rowsBetween(Window.unboundedPreceding, 0)
    return borders.select(
        "product_id",
        F.last("giver", ignorenulls=True).over(ahead).alias("from_store"),
        F.last("receiver", ignorenulls=True).over(ahead).alias("to_store"),
        (F.col("border") - F.lag("border", 1, 0).over(along)).cast("bigint").alias("quantity"),
    ).where("from_store is not null and to_store is not null")


def stock_transfer_plan(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """Transfers that cover each product's shortages in some stores with the surplus of others.

    No store gives or gets more than what takes it to the reorder point.
    """
    spare = F.col("inventory_level") - F.lit(int(reorder_point))
    stores = latest_position(stock).where(F.col("inventory_level").isNotNull() & (spare != 0))
    return matched_units(stores.select("product_id", "store_id", F.abs(spare).alias("units"), (spare > 0).alias("gives")))


def daily_stock_on_hand(stock: DataFrame, reorder_point: int = DEFAULT_REORDER_POINT) -> DataFrame:
    """What each store had on hand on every calendar day, with each product's last known level carried on.

    Each observation counts by what it changes, so the carried levels are never
    written out: a day's figures are the running sums of all changes up to it.
    """
    states = daily_states(stock, "inventory_level")
    before = F.lag("level").over(Window.partitionBy("store_id", "product_id").orderBy("date"))
    states = states.withColumn("before", before)

    def change(now, then):
        return F.sum(now.cast("bigint") - F.coalesce(then.cast("bigint"), F.lit(0)))

    changes = states.groupBy("store_id", "date").agg(
        F.count_if(F.col("before").isNull()).alias("products"),
        change(F.col("level"), F.col("before")).alias("total_inventory"),
        change(is_low("level", reorder_point), is_low("before", reorder_point)).alias("low_stock"),
        change(is_out("level"), is_out("before")).alias("out_of_stock"),
    )
    latest = states.select(F.max("date")).scalar()
    days = changes.groupBy("store_id").agg(F.min("date").alias("first")).select("store_id", F.explode(F.sequence("first", latest)).alias("date"))
    so_far = Window.partitionBy("store_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    figures = ("products", "total_inventory", "low_stock", "out_of_stock")
    return days.join(changes, ["store_id", "date"], "left").select(
        "store_id", "date", *(F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("bigint").alias(c) for c in figures)
    )
