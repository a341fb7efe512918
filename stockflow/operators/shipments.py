"""Intake of hand-kept shipment files: typed records, and what is wrong with those that can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import parse_date_text, parse_integer_text

_WHITE_SPACE = " \t\n\r\f\v"
USABLE = "usable"


def _field(name: str) -> Column:
    """The first field of that name; null if the file lacks it."""
    return F.get(F.filter("fields", lambda field: field["name"] == name), F.lit(0))["value"]


def _code(name: str) -> Column:
    return F.upper(F.btrim(_field(name), F.lit(_WHITE_SPACE)))


def shipment_intake(records: DataFrame, stock: DataFrame) -> DataFrame:
    """Every record of the shipment files, typed, with the first fault that applies as its status.

    Takes the rows of ``scan_order_records``. The faults, in order: no_store,
    no_product, unknown_pair (never seen in the stock table), bad_quantity,
    repeated (an earlier record of the file has the same fields). All others
    are usable, also without a delivery date.
    """
    # Record numbers are unique within a file, so joining the first ones back puts no group of copies in one task.
    first = records.groupBy("file_id", "fields").agg(F.min("record_no").alias("record_no")).select("file_id", "record_no", F.lit(True).alias("first"))
    typed = records.select(
        "file_id",
        "record_no",
        _code("Store ID").alias("store_id"),
        _code("Product ID").alias("product_id"),
        parse_integer_text(_field("Quantity")).alias("quantity"),
        parse_date_text(_field("Delivery Date")).alias("delivery_date"),
    ).join(first, ["file_id", "record_no"], "left")
    stocked = stock.select("store_id", "product_id").dropna().distinct().withColumn("stocked", F.lit(True))
    # Records without a key skip the join, where they would all meet in one task.
    keyed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    checked = typed.where(keyed).join(stocked, ["store_id", "product_id"], "left").unionByName(typed.where(~keyed), allowMissingColumns=True)
    status = (
        F.when(F.col("store_id").isNull(), "no_store")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("stocked").isNull(), "unknown_pair")
        .when(F.coalesce(F.col("quantity") < 1, F.lit(True)), "bad_quantity")
        .when(F.col("first").isNull(), "repeated")
        .otherwise(USABLE)
    )
    return checked.select("file_id", "record_no", "store_id", "product_id", "quantity", "delivery_date", status.alias("status"))
