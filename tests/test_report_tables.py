"""Batch reports refreshed for every snapshot."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow.operators import inventory, sales
from stockflow.plans import jobs
from stockflow.schema import MANIFEST_SCHEMA, OBSERVATION_COLUMNS, REQUIRED_HEADERS, SNAPSHOT_LINE_SCHEMA
from stockflow.streaming.report_tables import SNAPSHOTS_AT_ONCE, measure_rows, refresh_reports
from stockflow.streaming.snapshots import type_lines
from stockflow.streaming.stream import SnapshotStream, lines_from_table
from tests.fixtures import GOLDEN_ROWS
from tests.test_stream import T0, raw_lines, write_manifest

REPORTS = {"overview_kpis": inventory.overview_kpis, "top_products_by_category": sales.top_products_by_category}


def stream_of(spark, lines, reports=REPORTS):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table = spark.createDataFrame(lines, SNAPSHOT_LINE_SCHEMA)
    return SnapshotStream(spark, f"{root}/manifest", lines_from_table(table), f"{root}/state", stock_reports=reports, max_files_per_trigger=1)


def found(stream):
    return sorted(tuple(r) for r in stream.read_stock_reports().collect())


def expected(spark, lines, ids):
    typed, rows = type_lines(spark.createDataFrame(lines, SNAPSHOT_LINE_SCHEMA)), []
    for i in ids:
        own = typed.where(F.col("snapshot_id") == i).select(F.col("line_no").alias("row_id"), *OBSERVATION_COLUMNS)
        for name, report in REPORTS.items():
            rows += [(i, name, r.labels, r.measure, r.value) for r in measure_rows(report(own)).collect()]
    return sorted(rows)


def test_late_replayed_and_empty_snapshots_have_each_report_once(spark):
    lines = [*raw_lines(1, GOLDEN_ROWS), *raw_lines(3, GOLDEN_ROWS[:4])]
    stream = stream_of(spark, lines)
    for name, i in (("a", 3), ("b", 2), ("late", 1)):  # snapshot 2 has no lines
        write_manifest(spark, stream.manifest_path, [(i, T0, "", REQUIRED_HEADERS)], name)
        stream.run_available()
    assert found(stream) == expected(spark, lines, (1, 2, 3))
    assert (2, "overview_kpis", [], "total_stores", 0.0) in found(stream)
    stream.process_batch(spark.createDataFrame([(3, T0, "", REQUIRED_HEADERS)], MANIFEST_SCHEMA), 9)
    assert found(stream) == expected(spark, lines, (1, 2, 3))


def test_a_failed_report_is_redone_before_the_snapshot_counts(spark):
    failures = ["report failure made up for the test"]

    def fragile(stock):
        if failures:
            raise RuntimeError(failures.pop())
        return inventory.overview_kpis(stock)

    stream = stream_of(spark, raw_lines(1, GOLDEN_ROWS), REPORTS | {"overview_kpis": fragile})
    manifest = spark.createDataFrame([(1, T0, "", REQUIRED_HEADERS)], MANIFEST_SCHEMA)
    with pytest.raises(RuntimeError):
        stream.process_batch(manifest, 0)
    assert found(stream) == []
    stream.process_batch(manifest, 0)
    assert found(stream) == expected(spark, raw_lines(1, GOLDEN_ROWS), (1,))


def test_many_snapshots_are_worked_off_in_groups(spark):
    root, waiting = tempfile.mkdtemp(prefix="reports-", dir="/tmp"), []

    def stores(stock):
        waiting.append(len(waiting) - len(list(Path(root).glob("stores/snapshot_id=*"))))
        return stock.agg(F.count_distinct("store_id").alias("stores"))

    ids = range(1, 2 * SNAPSHOTS_AT_ONCE + 2)
    rows = type_lines(spark.createDataFrame([line for i in ids for line in raw_lines(i, GOLDEN_ROWS[:1])], SNAPSHOT_LINE_SCHEMA))
    refresh_reports(root, {"stores": stores})(rows, rows.select("snapshot_id"))
    assert len(waiting) == len(ids) and max(waiting) < SNAPSHOTS_AT_ONCE
    assert sorted((r.snapshot_id, r.value) for r in spark.read.parquet(f"{root}/stores").collect()) == [(i, 1.0) for i in ids]


def test_jobs_without_accepted_snapshots_give_no_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    write_manifest(spark, root, [(1, T0, "", ["Date"])], "snapshot_manifest.parquet")
    spark.createDataFrame(raw_lines(1, GOLDEN_ROWS), SNAPSHOT_LINE_SCHEMA).write.parquet(f"{root}/snapshot_lines.parquet")
    for job in (jobs.snapshot_ingest, jobs.stream_category_stock, jobs.stream_report_refresh):
        assert job(spark, root).count() == 0
