"""Batch reports that are refreshed for every snapshot and kept as long tables.

A report is any function from the inventory table to a DataFrame. It is computed
on one snapshot's lines at a time, as if they were the whole table. Its rows are
stored in one shape whatever the report: a row per numeric column, with the
report row's texts as labels. So reports can be added without a new table layout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockflow.schema import OBSERVATION_COLUMNS
from stockflow.sources.csv import path_exists

Report = Callable[[DataFrame], DataFrame]

#: Snapshots whose reports are computed in one job. Each task tells the driver about every part of its job.
SNAPSHOTS_AT_ONCE = 8

REPORT_ROW_DDL = "snapshot_id bigint, labels array<string>, measure string, value double"


def measure_rows(report: DataFrame) -> DataFrame:
    """One row per report row and numeric column: labels (the other columns as text, in order), measure and value."""
    numeric = [field.name for field in report.schema if isinstance(field.dataType, NumericType)]
    texts = [F.col(f"`{name}`").cast("string") for name in report.columns if name not in numeric]
    measures = [F.struct(F.lit(name).alias("measure"), F.col(f"`{name}`").cast("double").alias("value")) for name in numeric]
    labels = F.array(*texts) if texts else F.array().cast("array<string>")
    return report.select(labels.alias("labels"), F.inline(F.array(*measures)))


def refresh_reports(root: str, reports: dict[str, Report]) -> Callable[[DataFrame, DataFrame], None]:
    """A subscriber that computes each report on every new snapshot and writes it to ``<root>/<name>``.

    The snapshot's partition is overwritten, so a replay leaves one copy. A
    snapshot without lines has what the report gives for an empty table. Many
    snapshots are worked off in groups, so that the cost of each stays the same.
    """

    def refresh(rows: DataFrame, events: DataFrame) -> None:
        # The snapshots of one micro-batch: metadata, and bounded by its number of manifest files.
        ids = [r.snapshot_id for r in events.select("snapshot_id").distinct().collect()]
        groups = [ids[first : first + SNAPSHOTS_AT_ONCE] for first in range(0, len(ids), SNAPSHOTS_AT_ONCE)]
        for name, report in reports.items():
            for group in groups:
                parts = []
                for snapshot_id in group:
                    own = rows.where(F.col("snapshot_id") == snapshot_id).select(F.col("line_no").alias("row_id"), *OBSERVATION_COLUMNS)
                    parts.append(measure_rows(report(own)).select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), "labels", "measure", "value"))
                (
                    reduce(DataFrame.unionByName, parts)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("snapshot_id")
                    .parquet(f"{root}/{name}")
                )

    return refresh


def read_reports(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """The stored rows of the named reports: snapshot_id, report, labels, measure and value."""
    found = spark.createDataFrame([], REPORT_ROW_DDL).withColumn("report", F.lit(""))
    for name in names:
        if path_exists(spark, f"{root}/{name}"):
            found = found.unionByName(spark.read.schema(REPORT_ROW_DDL).parquet(f"{root}/{name}").withColumn("report", F.lit(name)))
    return found.select("snapshot_id", "report", "labels", "measure", "value")
