"""Publishing a table as a new CSV snapshot and announcing it in the manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schema import MANIFEST_SCHEMA, REQUIRED_HEADERS
from stockflow.sources.csv import path_exists, write_inventory_csv


def next_snapshot_id(spark: SparkSession, manifest_path: str) -> int:
    if not path_exists(spark, manifest_path):
        return 1
    top = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).agg(F.max("snapshot_id")).first()[0]
    return 1 if top is None else int(top) + 1


def publish_snapshot(
    spark: SparkSession,
    stock: DataFrame,
    snapshots_dir: str,
    manifest_path: str,
    snapshot_id: int | None = None,
    published_at: dt.datetime | None = None,
) -> DataFrame:
    """Write ``stock`` as snapshot ``snapshot_id`` and append its manifest line.

    The CSV goes to a new folder ``<snapshots_dir>/snap=<id>``; an existing
    folder is never written over, and an id that is not above all published
    ones is refused. The manifest line is appended only after
    the file is complete, so a reader never sees a half-written snapshot.
    Returns one row: snapshot_id, rows, header.
    """
    sid = snapshot_id if snapshot_id is not None else next_snapshot_id(spark, manifest_path)
    target = f"{snapshots_dir.rstrip('/')}/snap={sid:07d}"
    if path_exists(spark, target):
        raise FileExistsError(target)
    if sid < next_snapshot_id(spark, manifest_path):
        raise ValueError(f"snapshot {sid} is not above those published in {manifest_path}")
    rows = stock.count()
    write_inventory_csv(stock, target)
    when = published_at or dt.datetime.now(dt.timezone.utc)
    line = spark.createDataFrame([(sid, when, target, list(REQUIRED_HEADERS))], MANIFEST_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(manifest_path)
    return spark.createDataFrame([(sid, rows, list(REQUIRED_HEADERS))], "snapshot_id bigint, rows bigint, header array<string>")


def modification_time(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of a file, or of the files in a folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return int(status.getModificationTime())
    return max((int(s.getModificationTime()) for s in fs.listStatus(jpath)), default=0)


def publish_if_modified(
    spark: SparkSession,
    source_csv: str,
    snapshots_dir: str,
    manifest_path: str,
    published_log: str,
) -> DataFrame | None:
    """Publish a CSV that its producer overwrites in place, once per change.

    A file stream never re-reads a path it has seen, so a scheduled run of
    this job turns each new version of ``source_csv`` into a new snapshot:
    when the file's modification time is later than the last one recorded in
    ``published_log``, the file is scanned by header name, published with the
    next snapshot id, and the time is recorded. Returns the publish row, or
    None when nothing changed.
    """
    from stockflow.sources.csv import scan_inventory_csv

    mtime = modification_time(spark, source_csv)
    if path_exists(spark, published_log):
        last = spark.read.parquet(published_log).where(F.col("source") == source_csv).agg(F.max("modified_ms")).first()[0]
        if last is not None and mtime <= last:
            return None
    published = publish_snapshot(spark, scan_inventory_csv(spark, source_csv), snapshots_dir, manifest_path)
    sid = published.first().snapshot_id
    spark.createDataFrame([(source_csv, mtime, sid)], "source string, modified_ms bigint, snapshot_id bigint").write.mode(
        "append"
    ).parquet(published_log)
    return published
