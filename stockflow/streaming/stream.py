"""Structured Streaming over the snapshot manifest.

The manifest (one line per published snapshot) is read as a file stream. Each
micro-batch is handled set-wise by ``foreachBatch``:

1. header gate; snapshots that are committed already are skipped,
2. rejected snapshots, and those whose file cannot be read, go to ``rejects``,
3. the accepted snapshots' lines are typed once and written to ``rows``,
4. the per-snapshot reports (KPIs, update messages, batch reports) read those rows,
5. the change events are written last to ``events``: each snapshot's own commit marker.

Snapshots may arrive in any order. When one arrives with a lower id than the
first so far, the former first is reported again, as an update.

Every table is partitioned by ``snapshot_id`` and written with dynamic
partition overwrite, so a replayed micro-batch (``foreachBatch`` is
at-least-once) leaves exactly one copy. The current table is the partition of
the highest committed snapshot, so rows deleted upstream disappear with the
snapshot that dropped them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schema import (
    SNAPSHOT_LINE_SCHEMA,
    SNAPSHOT_ROW_COLUMNS,
    DEFAULT_CHANGE_LOW_THRESHOLD,
    DEFAULT_REORDER_POINT,
    MANIFEST_SCHEMA,
)
from stockflow.operators.sizing import semi_join_small
from stockflow.sources.csv import path_exists
from stockflow.streaming.deliveries import Deliveries
from stockflow.streaming.report_tables import Report, read_reports, refresh_reports
from stockflow.streaming.snapshots import change_events, schema_gate, snapshot_kpis, type_lines, update_messages

log = logging.getLogger(__name__)

Subscriber = Callable[[DataFrame, DataFrame], None]

EVENT_DDL = (
    "snapshot_id bigint, published_at timestamp, event_type string, rows bigint, low_stock bigint, out_of_stock bigint"
)
KPI_DDL = (
    "snapshot_id bigint, total_stores bigint, total_products bigint, total_inventory bigint,"
    " low_stock bigint, out_of_stock bigint, total_revenue double"
)
MESSAGE_DDL = "snapshot_id bigint, line_no bigint, message string"
REJECT_DDL = "snapshot_id bigint, published_at timestamp, reason string, missing array<string>"

# Takes the accepted snapshots of a micro-batch; gives their raw lines and the ids whose file cannot be read.
LinesLoader = Callable[[DataFrame], tuple[DataFrame, set[int]]]


def lines_from_table(lines: DataFrame | Callable[[], DataFrame]) -> LinesLoader:
    """Raw lines looked up in a table of snapshot lines, by snapshot id.

    Other processes may add lines while the stream runs. Pass a function that
    opens the table, and every micro-batch sees what is there by then.
    """

    def load(accepted: DataFrame) -> tuple[DataFrame, set[int]]:
        # The accepted snapshots of a micro-batch come from the driver: a
        # small literal filter, never a join on the snapshot id.
        ids = [r.snapshot_id for r in accepted.select("snapshot_id").collect()]
        table = lines() if callable(lines) else lines
        return table.where(F.col("snapshot_id").isin(ids)), set()

    return load


def report_refresh(root: str, reports: dict[str, Callable[[DataFrame], DataFrame]]) -> Subscriber:
    """A subscriber that recomputes batch reports from each new snapshot.

    Each report takes the typed rows of the micro-batch's snapshots and returns
    a DataFrame that keeps ``snapshot_id``; it is written to ``<root>/<name>``
    with that snapshot's partition overwritten, so a replay leaves one copy.
    """

    def refresh(rows: DataFrame, events: DataFrame) -> None:
        for name, build in reports.items():
            (
                build(rows)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot_id")
                .parquet(f"{root}/{name}")
            )

    return refresh


def lines_from_csv(spark: SparkSession, multi_line: bool = True) -> LinesLoader:
    """Raw lines read from each accepted snapshot's CSV file (the manifest's
    ``path``), bound by header name. A missing or empty file contributes no
    lines; the snapshot is then recorded as a reject ('empty') and the last
    good snapshot stays current."""
    from stockflow.sources.csv import read_inventory_csv

    def load(accepted: DataFrame) -> tuple[DataFrame, set[int]]:
        # One manifest line per snapshot of the micro-batch: metadata.
        parts, unreadable = [], set()
        for r in accepted.select("snapshot_id", "path").collect():
            try:
                parts.append(read_inventory_csv(spark, r.path, r.snapshot_id, multi_line))
            except (FileNotFoundError, ValueError):
                log.warning("snapshot %s: file %s is missing or empty; not loaded", r.snapshot_id, r.path)
                unreadable.add(r.snapshot_id)
        out = spark.createDataFrame([], SNAPSHOT_LINE_SCHEMA)
        for p in parts:
            out = out.unionByName(p)
        return out, unreadable

    return load


@dataclass
class SnapshotStreamTables:
    """Locations of the stream's state, all below one folder."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


@dataclass
class SnapshotStream:
    """A snapshot-following job. ``start`` runs it; the ``read_*`` methods give its results.

    ``reports`` are recomputed from each snapshot before it counts as committed. So
    are ``stock_reports``, which know nothing of snapshots and take the inventory table.
    ``subscribers`` are told of it as well, but their failures are only logged.
    """

    spark: SparkSession
    manifest_path: str
    lines_loader: LinesLoader
    state_dir: str
    reorder_point: int = DEFAULT_REORDER_POINT
    low_threshold: int = DEFAULT_CHANGE_LOW_THRESHOLD
    reports: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    stock_reports: dict[str, Report] = field(default_factory=dict)
    subscribers: Sequence[Subscriber] = field(default_factory=list)
    kafka_options: dict | None = None
    topic: str = "inventory_updates"
    max_files_per_trigger: int = 64

    def __post_init__(self):
        self.tables = SnapshotStreamTables(self.state_dir)

    # -- storage -----------------------------------------------------------
    def _write(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_id")
            .parquet(self.tables.table(name))
        )

    def _read(self, name: str, schema) -> DataFrame:
        """A state table; without rows as long as nothing has been written to it."""
        path = self.tables.table(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        read = self.spark.read.schema(schema).parquet(path)
        return read.select(*self.spark.createDataFrame([], schema).columns)

    # -- one micro-batch -----------------------------------------------------
    def process_batch(self, manifest_batch: DataFrame, batch_id: int) -> None:
        # The gate has one row per snapshot of this batch: metadata, not data.
        gate = {r.snapshot_id: r for r in schema_gate(manifest_batch).collect()}
        committed = self._read("events", EVENT_DDL)
        for r in committed.where(F.col("snapshot_id").isin(list(gate))).collect():
            del gate[r.snapshot_id]
        rejected = [(r.snapshot_id, r.published_at, "missing_columns", list(r.missing)) for r in gate.values() if not r.accepted]
        accepted = {r.snapshot_id: r.published_at for r in gate.values() if r.accepted}
        if accepted:
            paths = manifest_batch.where(F.col("snapshot_id").isin(list(accepted))).dropDuplicates(["snapshot_id"])
            lines, unreadable = self.lines_loader(paths.select("snapshot_id", "published_at", "path"))
            self._write(type_lines(lines), "rows")
            rejected += [(sid, accepted.pop(sid), "empty", []) for sid in sorted(unreadable)]
        if rejected:
            self._write(self.spark.createDataFrame(rejected, REJECT_DDL), "rejects")
        known = committed.agg(F.min("snapshot_id")).first()[0]
        first = min([*accepted, *([] if known is None else [known])], default=None)
        if accepted:
            self._report(accepted, first)
        # A late snapshot can take the first place. This also finds what a run that broke off has left.
        former = self._read("events", EVENT_DDL).where((F.col("event_type") == "initial_load") & (F.col("snapshot_id") != first))
        former = {r.snapshot_id: r.published_at for r in former.collect()} if first is not None else {}
        if former:
            self._report(former, first)

    def _report(self, snapshots: dict[int, dt.datetime], first: int) -> None:
        """Write every report of the given snapshots (id and publication time), and at last their events."""
        listed = self.spark.createDataFrame(sorted(snapshots.items()), "snapshot_id bigint, published_at timestamp")
        rows = self._read("rows", type_lines_schema(self.spark)).where(F.col("snapshot_id").isin(list(snapshots)))
        # One event per snapshot, fetched once: it is also the broadcast side of the messages.
        events = self.spark.createDataFrame(change_events(rows, listed, F.lit(first), self.low_threshold).collect(), EVENT_DDL)
        self._write(snapshot_kpis(rows, self.reorder_point, listed), "kpis")
        self._write(update_messages(rows, events), f"topics/{self.topic}")
        if self.kafka_options:
            (
                self._read(f"topics/{self.topic}", MESSAGE_DDL)
                .where(F.col("snapshot_id").isin(list(snapshots)))
                .select(F.col("snapshot_id").cast("string").alias("key"), F.col("message").alias("value"))
                .write.format("kafka")
                .options(**self.kafka_options)
                .option("topic", self.topic)
                .save()
            )
        if self.reports:
            # A failure here stops the batch before its events are written, so the reports are redone.
            report_refresh(f"{self.state_dir}/reports", self.reports)(rows, events)
        if self.stock_reports:
            refresh_reports(f"{self.state_dir}/stock_reports", self.stock_reports)(rows, events)
        for sub in self.subscribers:
            try:
                sub(rows, events)
            except Exception:
                log.exception("snapshot subscriber %r failed; continuing with the others", sub)
        self._write(events, "events")

    # -- running -------------------------------------------------------------
    def start(self, available_now: bool = True, processing_time: str = "1 second"):
        # Bounds the manifest lines of one micro-batch, whose snapshot ids the
        # batch handles as a driver-side list.
        reader = self.spark.readStream.schema(MANIFEST_SCHEMA).option(
            "maxFilesPerTrigger", self.max_files_per_trigger
        )
        folder, pattern = _stream_location(self.spark, self.manifest_path)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        else:
            # Manifest lines may arrive as files or as folders of part files.
            reader = reader.option("recursiveFileLookup", "true")
        source = reader.parquet(folder)
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.tables.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Consume everything published so far, then stop."""
        q = self.start(available_now=True)
        q.awaitTermination()

    def deliver(self, deliveries: Deliveries) -> int:
        """Hand every committed snapshot to the receivers that have not got it; returns how many deliveries fail."""
        rows = self._read("rows", type_lines_schema(self.spark))
        return deliveries.deliver(rows, self.read_events())

    # -- results -------------------------------------------------------------
    def read_events(self) -> DataFrame:
        return self._read("events", EVENT_DDL)

    def read_rows(self) -> DataFrame:
        """Typed lines of every committed snapshot."""
        return self.committed_only(self._read("rows", type_lines_schema(self.spark)))

    def read_kpis(self) -> DataFrame:
        return self.committed_only(self._read("kpis", KPI_DDL))

    def read_messages(self) -> DataFrame:
        """The messages of the topic, which lie under a folder of its name."""
        return self.committed_only(self._read(f"topics/{self.topic}", MESSAGE_DDL))

    def read_report(self, name: str, schema) -> DataFrame:
        """The rows of one of ``reports`` for every committed snapshot."""
        return self.committed_only(self._read(f"reports/{name}", schema))

    def read_stock_reports(self) -> DataFrame:
        """All ``stock_reports`` of every committed snapshot: snapshot_id, report, labels, measure and value."""
        return self.committed_only(read_reports(self.spark, f"{self.state_dir}/stock_reports", list(self.stock_reports)))

    def read_rejects(self) -> DataFrame:
        return self._read("rejects", REJECT_DDL)

    def read_current(self) -> DataFrame:
        """Rows of the highest committed snapshot: the current inventory table."""
        latest = self.read_events().select(F.max("snapshot_id")).scalar()
        rows = self._read("rows", type_lines_schema(self.spark))
        return rows.where(F.col("snapshot_id") == latest).select(*SNAPSHOT_ROW_COLUMNS)

    def read_fresh(self, as_of, ttl_seconds: int = 3600) -> DataFrame:
        """The current table while it is fresh: published less than ``ttl_seconds``
        before ``as_of``; otherwise no rows."""
        from stockflow.streaming.snapshots import _ts

        fresh_until = F.col("published_at") + F.make_interval(secs=F.lit(ttl_seconds))
        pick = self.read_events().select(
            F.max_by(F.when(fresh_until > _ts(as_of), F.col("snapshot_id")), F.col("snapshot_id"))
        ).scalar()
        return self.read_current().where(F.col("snapshot_id") == pick)

    def committed_only(self, df: DataFrame) -> DataFrame:
        """Rows of committed snapshots only (those with a change event)."""
        return semi_join_small(df, self.read_events().select("snapshot_id"), "snapshot_id")


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single manifest file is followed through
    its folder, filtered to its name, so later files of that name are picked up."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return jpath.getParent().toString(), jpath.getName()
    return path, None


def type_lines_schema(spark: SparkSession):
    from stockflow.schema import SNAPSHOT_LINE_SCHEMA

    return type_lines(spark.createDataFrame([], SNAPSHOT_LINE_SCHEMA)).schema
