"""Reading the stored tables of the data model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schema import IN_TRANSIT_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inventory fact table ``stock_obs``."""
    return read_table(spark, base_dir, "stock_obs")


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that may be absent; absence reads as an empty table."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def read_orders_in_transit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments under way; a missing file means no shipments."""
    return read_optional(spark, table_path(base_dir, "orders_in_transit"), IN_TRANSIT_SCHEMA)


def missing_columns(df: DataFrame, required=None) -> list[str]:
    """Typed inventory columns that a table lacks, in table order."""
    from stockflow.schema import STOCK_COLUMNS

    have = set(df.columns)
    return [c for c in (required or STOCK_COLUMNS) if c not in have]


def require_stock_columns(df: DataFrame) -> DataFrame:
    """The table, if it has every inventory column; otherwise ``ValueError`` naming the missing ones."""
    missing = missing_columns(df)
    if missing:
        raise ValueError(f"inventory table lacks columns: {missing}")
    return df
