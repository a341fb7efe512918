"""A stock table that reports can trust: one category per product, one region per store, no repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.sizing import BROADCAST_MAX_NUMBERS, broadcast_if_small
from stockflow.schema import OBSERVATION_COLUMNS, STOCK_COLUMNS

_WHITE_SPACE = " \t\n\r\f\v"
KEYS = ["date", "store_id", "product_id"]


def spelling_counts(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """How often each key comes with each trimmed spelling of its name, for all pairs of key and name in one pass.

    A row belongs to one pair; the columns of the others are null in it.
    """
    spelled = rows.withColumns({name: F.btrim(name, F.lit(_WHITE_SPACE)) for name in names.values()})
    pairs = [[F.col(key), F.col(name)] for key, name in names.items()]
    return spelled.groupingSets(pairs, *(column for pair in pairs for column in pair)).agg(F.count("*").alias("n"))


def agreed_names(counts: DataFrame, key: str, name: str) -> DataFrame:
    """The name that most rows of each key give it, in the spelling most used for that name.

    Case and surrounding white space don't tell names apart. Ties go to the
    text that comes first. Keys without any name are left out. ``counts`` are
    those of ``spelling_counts``.
    """
    counts = counts.where(F.col(name) != "").select(key, F.col(name).alias("spelling"), F.lower(name).alias("meant"), "n")

    def most_used(counted: DataFrame, by: str, text: str) -> DataFrame:
        totals = counted.groupBy(by, text).agg(F.sum("n").alias("n"))
        return totals.groupBy(by).agg(F.min_by(text, F.struct(-F.col("n"), text)).alias(text))

    return most_used(counts, key, "meant").join(most_used(counts, "meant", "spelling"), "meant").select(key, F.col("spelling").alias(name))


def clean_observations(stock: DataFrame) -> DataFrame:
    """Rows with a date, store and product, under agreed categories and regions, each observation once.

    Of rows that are then equal, the one with the lowest row_id stays. Cleaning a clean
    table changes nothing.
    """
    rows = stock.dropna(subset=KEYS)
    counts = spelling_counts(rows, {"product_id": "category", "store_id": "region"}).checkpoint()
    # A name per product or store, kept for all joins below; a shuffle join beyond the checked size.
    categories = broadcast_if_small(agreed_names(counts, "product_id", "category").checkpoint())
    regions = broadcast_if_small(agreed_names(counts, "store_id", "region").checkpoint())

    def named(some: DataFrame) -> DataFrame:
        return some.drop("category", "region").join(categories, "product_id", "left").join(regions, "store_id", "left")

    def compared(some: DataFrame) -> DataFrame:
        return named(some).groupBy(*OBSERVATION_COLUMNS).agg(F.min("row_id").alias("row_id")).select(*STOCK_COLUMNS)

    # Few rows repeat, so only hashes are shuffled to find which might. Those rows are compared
    # in full, and all others stay where they are. Product and store settle the names.
    hashed = rows.withColumn("_hash", F.xxhash64(*(c for c in OBSERVATION_COLUMNS if c not in ("category", "region"))))
    shared = hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash").checkpoint()
    if shared.count() > BROADCAST_MAX_NUMBERS:
        return compared(rows)
    alone = named(hashed.join(F.broadcast(shared), "_hash", "left_anti")).select(*STOCK_COLUMNS)
    return alone.unionByName(compared(hashed.join(F.broadcast(shared), "_hash", "left_semi")))


def left_out(stock: DataFrame, clean: DataFrame) -> DataFrame:
    """The given rows that cleaning dropped, as they were, with the reason: 'missing_key' or 'repeated'."""
    lacks_key = F.greatest(*(F.col(key).isNull() for key in KEYS))
    # The ids are compared on their own, once, and whole rows are only fetched for those left out.
    ids = stock.select("row_id").join(clean.select("row_id"), "row_id", "left_anti").select(F.col("row_id").alias("_id")).checkpoint()
    ids = broadcast_if_small(ids, BROADCAST_MAX_NUMBERS)
    return stock.join(ids, F.col("row_id").eqNullSafe(F.col("_id")), "left_semi").withColumn("reason", F.when(lacks_key, "missing_key").otherwise("repeated"))
