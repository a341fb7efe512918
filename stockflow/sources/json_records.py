"""JSON records keyed by the original CSV headers, as the data feeds publish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.schema import COLUMN_TO_HEADER, OBSERVATION_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def record_struct(columns=OBSERVATION_COLUMNS) -> Column:
    """The observation columns as a struct keyed by their CSV headers."""
    return F.struct(*[F.col(c).alias(COLUMN_TO_HEADER[c]) for c in columns])


def json_records(stock: DataFrame) -> DataFrame:
    """Per row: row_id and a JSON object of the 15 headers; nulls are kept as null."""
    return stock.select("row_id", F.to_json(record_struct(), JSON_OPTIONS).alias("record"))


def write_json_records(stock: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every row as one JSON object per line, keyed by the CSV headers."""
    stock.select(record_struct().alias("r")).select("r.*").write.mode(mode).options(**JSON_OPTIONS).json(path)
