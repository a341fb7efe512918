"""Picking one observation row per key: the latest, or the first in file order.

Both use ``row_number() == 1`` over a key partition. Spark plans that as a
partial ``WindowGroupLimit`` before the shuffle, so every map task forwards
at most one row per key: a key holding a third of the table costs no more
shuffle than any other. When only numeric fields of the first row are needed,
``first_values`` uses ``min_by`` instead, which aggregates in a hash table
without sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.sizing import BROADCAST_MAX_NUMBERS

PAIR = ("store_id", "product_id")


def _keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def _candidates(df: DataFrame, keys: Sequence[str], best: Column, place: Column) -> DataFrame:
    """Rows at the best place of any key, unless there are too many keys to broadcast; then all rows."""
    found = df.groupBy(*keys).agg(best.alias("_best")).select("_best")
    if found.limit(BROADCAST_MAX_NUMBERS + 1).count() > BROADCAST_MAX_NUMBERS:
        return df
    return df.withColumn("_best", place).join(F.broadcast(found), "_best", "left_semi").drop("_best")


def _place(order_col: str) -> Column:
    return F.coalesce(F.col(order_col).cast("bigint"), F.lit(-(2**63)))


def latest_candidates(stock: DataFrame, keys: Sequence[str] = PAIR, order_col: str = "row_id") -> DataFrame:
    """The rows that ``latest_position`` picks, and perhaps a few more.

    They are found by hash aggregation of numbers. So when whole rows are
    wanted, a task sorts these few and not all that it reads.
    """
    place = _place(order_col)
    # Date and place in one exact number, by which rows can be compared without sorting.
    day = F.coalesce(F.unix_date("date"), F.lit(-(10**9))).cast("decimal(10,0)")
    rank = day * F.lit(Decimal(10**20)) + place.cast("decimal(19,0)")
    return _candidates(stock, keys, F.max_by(place, rank), place)


def first_candidates(stock: DataFrame, keys: Sequence[str] = PAIR, order_col: str = "row_id") -> DataFrame:
    """The rows that ``first_per_key`` picks, and perhaps a few more; see ``latest_candidates``."""
    place = _place(order_col)
    return _candidates(stock, keys, F.min(place), place)


def latest_position(stock: DataFrame, keys: Sequence[str] = ("store_id", "product_id"), order_col: str = "row_id") -> DataFrame:
    """The whole most recent row per store and product.

    Latest date wins, ties go to the higher ``order_col``; a null date loses
    to any date. Rows with a null key are not positions and are dropped.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return _keep_first(stock.where(cond), keys, (F.col("date").desc_nulls_last(), F.col(order_col).desc()))


def first_per_key(stock: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """The whole first row in file order per key set; null is a key value like any other."""
    return _keep_first(stock, keys, (F.col(order_col).asc(),))


PICKS = ("first", "latest")


def pick_rows(stock: DataFrame, keys: Sequence[str], columns: Sequence[str], pick: str = "first") -> DataFrame:
    """Per key set (nulls are key values), selected columns of one row and its
    ``row_id`` as ``picked_row_id``.

    ``pick="first"``: the first row in file order, as the inventory charts and
    detail tables use it. ``pick="latest"``: the row with the latest date, ties
    to the higher row_id, a null date losing.
    """
    if pick == "first":
        return first_values(stock, keys, columns).withColumnRenamed("first_row_id", "picked_row_id")
    if pick == "latest":
        latest = _keep_first(
            stock.select(*keys, *columns, "date", "row_id"),
            keys,
            (F.col("date").desc_nulls_last(), F.col("row_id").desc()),
        )
        return latest.select(*keys, *columns, F.col("row_id").alias("picked_row_id"))
    raise ValueError(f"pick must be one of {PICKS}, not {pick!r}")


def first_values(stock: DataFrame, keys: Sequence[str], columns: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Per key set, selected fixed-width columns of the first row in file order.

    A map-side hash aggregate of ``min_by``; nulls in the picked row are kept.
    Also returns the picked row's ``order_col`` as ``first_<order_col>``.
    """
    aggs = [F.min_by(F.col(c), F.col(order_col)).alias(c) for c in columns]
    aggs.append(F.min(order_col).alias(f"first_{order_col}"))
    return stock.groupBy(*keys).agg(*aggs)
