"""The snapshot stream: header gate, restart from the checkpoint, replays,
deleted rows, failing subscribers, and agreement with the batch reports."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.schema import MANIFEST_SCHEMA, OBSERVATION_COLUMNS, REQUIRED_HEADERS, SNAPSHOT_LINE_SCHEMA
from stockflow.streaming import snapshots
from stockflow.streaming.stream import SnapshotStream, lines_from_table, report_refresh
from tests.fixtures import GOLDEN_ROWS

T0 = dt.datetime(2024, 3, 10, 9, 0, 0)


def raw_lines(snapshot_id, rows):
    out = []
    for i, r in enumerate(rows):
        out.append((snapshot_id, i + 1, *[None if v is None else str(v) for v in r]))
    return out


@pytest.fixture(scope="module")
def feed(spark):
    lines = (
        raw_lines(1, GOLDEN_ROWS)
        + raw_lines(2, GOLDEN_ROWS[:3])
        + raw_lines(3, GOLDEN_ROWS[:6])
        + raw_lines(4, GOLDEN_ROWS[1:] + GOLDEN_ROWS[1:2])  # first row deleted, one line repeated
    )
    lines_df = spark.createDataFrame(lines, SNAPSHOT_LINE_SCHEMA).cache()
    no_price = [h for h in REQUIRED_HEADERS if h != "Price"]
    first = [
        (1, T0, "s/1.csv", REQUIRED_HEADERS),
        (1, T0, "s/1.csv", REQUIRED_HEADERS),
        (2, T0 + dt.timedelta(hours=1), "s/2.csv", no_price),
        (3, T0 + dt.timedelta(hours=2), "s/3.csv", list(reversed(REQUIRED_HEADERS)) + ["Notes"]),
    ]
    second = [(3, T0 + dt.timedelta(hours=2), "s/3.csv", list(reversed(REQUIRED_HEADERS)) + ["Notes"]),
              (4, T0 + dt.timedelta(hours=1, minutes=30), "s/4.csv", REQUIRED_HEADERS)]
    return lines_df, first, second


def write_manifest(spark, folder, rows, name):
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def make_stream(spark, manifest_dir, lines_df, state, subscribers=()):
    return SnapshotStream(spark, manifest_dir, lines_from_table(lines_df), state, subscribers=list(subscribers))


def test_stream_restart_replay_and_batch_agreement(spark, feed):
    lines_df, first, second = feed
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    manifest_dir, state = f"{root}/manifest", f"{root}/state"
    seen = []

    def failing(rows, events):
        raise RuntimeError("subscriber failure made up for the test")

    def recording(rows, events):
        seen.extend(r.snapshot_id for r in events.collect())

    def by_category(rows):
        return rows.groupBy("snapshot_id", "category").agg(F.sum("inventory_level").alias("stock"))

    write_manifest(spark, manifest_dir, first, "part1")
    refresh = report_refresh(f"{root}/reports", {"by_category": by_category})
    s = make_stream(spark, manifest_dir, lines_df, state, [failing, recording, refresh])
    s.run_available()
    ev = {r.snapshot_id: r for r in s.read_events().collect()}
    assert sorted(ev) == [1, 3]
    assert ev[1].event_type == "initial_load" and ev[1].rows == 10 and ev[1].low_stock is None
    assert ev[3].event_type == "update" and ev[3].rows == 6
    assert (ev[3].low_stock, ev[3].out_of_stock) == (2, 1)
    assert seen == [1, 3]  # the failing subscriber did not stop the next one
    rej = {r.snapshot_id: list(r.missing) for r in s.read_rejects().collect()}
    assert rej == {2: ["Price"]}
    assert s.read_current().count() == 6
    report = spark.read.parquet(f"{root}/reports/by_category")
    assert sorted((r.snapshot_id, r.category, r.stock) for r in report.collect()) == [
        (1, "Food", 359), (1, "Toys", 690), (3, "Food", 59), (3, "Toys", 390),
    ]

    # Restart from the checkpoint with one more manifest file: only new snapshots run.
    write_manifest(spark, manifest_dir, second, "part2")
    s2 = make_stream(spark, manifest_dir, lines_df, state, [recording])
    s2.run_available()
    ev2 = s2.read_events().orderBy("snapshot_id").collect()
    assert [r.snapshot_id for r in ev2] == [1, 3, 4]
    assert [r.event_type for r in ev2] == ["initial_load", "update", "update"]
    assert seen == [1, 3, 4]
    current = s2.read_current()
    assert current.count() == 10
    assert current.where(F.col("line_no") == 10).first().store_id == "S1"
    # The deleted first row (S1, P1 on 2023-12-30 at level 200) is gone.
    assert current.where((F.col("inventory_level") == 200)).count() == 0

    assert s2.read_fresh(T0 + dt.timedelta(hours=2), 3600).count() == 10
    assert s2.read_fresh(T0 + dt.timedelta(hours=3), 3600).count() == 0

    # A replayed micro-batch leaves one copy of everything.
    batch = spark.createDataFrame(first + second, MANIFEST_SCHEMA)
    s2.process_batch(batch, 99)
    assert s2.read_events().count() == 3
    assert s2.read_messages().count() == 10 + 6 + 10
    assert s2.read_kpis().groupBy("snapshot_id").count().where("count > 1").count() == 0

    # Stream results equal the batch computation over the same manifest.
    manifest = spark.createDataFrame(first + second, MANIFEST_SCHEMA)
    batch_events = snapshots.change_summary(manifest, lines_df)
    cols = ["snapshot_id", "event_type", "rows", "low_stock", "out_of_stock"]
    assert sorted(map(tuple, batch_events.select(*cols).collect())) == sorted(map(tuple, s2.read_events().select(*cols).collect()))
    batch_kpis = snapshots.snapshot_kpis(snapshots.snapshot_ingest(manifest, lines_df))
    assert sorted(map(tuple, batch_kpis.collect())) == sorted(map(tuple, s2.read_kpis().collect()))

    # Messages carry the line, keyed by the headers, and the snapshot's event.
    msg = json.loads(s2.read_messages().where("snapshot_id = 4 AND line_no = 1").first().message)
    assert set(msg) == {"timestamp", "data", "changes"}
    assert set(msg["data"]) == set(REQUIRED_HEADERS)
    assert msg["data"]["Store ID"] == "S1" and msg["data"]["Inventory Level"] == 50
    assert msg["data"]["Date"] == "2023-12-30" and msg["data"]["Price"] == 2.5
    assert msg["changes"] == {"event_type": "update", "rows": 10, "low_stock": 2, "out_of_stock": 1}
    assert msg["timestamp"] == "2024-03-10T10:30:00+00:00"


def test_row_changes_and_freshness(spark, feed):
    lines_df, first, second = feed
    manifest = spark.createDataFrame(first + second, MANIFEST_SCHEMA)
    got = {r.snapshot_id: tuple(r)[1:] for r in snapshots.snapshot_row_changes(manifest, lines_df).collect()}
    # Snapshot 1 has pairs (S1,P1) (S1,P2) (S2,P1) (S2,P3) (S1,P3); 3 has the first four rows' pairs.
    assert got[3] == (1, 0, 2, 1)
    assert got[4][0] == 3
    fresh = snapshots.fresh_snapshot(manifest, lines_df, T0 + dt.timedelta(hours=2), 3600)
    assert fresh.select("snapshot_id").distinct().collect()[0][0] == 4
    stale = snapshots.fresh_snapshot(manifest, lines_df, T0 + dt.timedelta(hours=3), 3600)
    assert stale.count() == 0


def test_observation_columns_round_trip_through_publish(spark):
    from stockflow.sources.csv import read_inventory_csv
    from stockflow.streaming.publish import publish_snapshot
    from tests.fixtures import golden

    root = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    g = golden(spark)
    out = publish_snapshot(spark, g, f"{root}/snaps", f"{root}/manifest").first()
    assert (out.snapshot_id, out.rows, list(out.header)) == (1, 10, REQUIRED_HEADERS)
    m = spark.read.parquet(f"{root}/manifest").first()
    back = snapshots.type_lines(read_inventory_csv(spark, m.path, m.snapshot_id)).orderBy("line_no")
    assert [tuple(r[c] for c in OBSERVATION_COLUMNS) for r in back.collect()] == [
        tuple(r[c] for c in OBSERVATION_COLUMNS) for r in g.orderBy("row_id").collect()
    ]
    with pytest.raises(FileExistsError):
        publish_snapshot(spark, g, f"{root}/snaps", f"{root}/manifest", snapshot_id=1)
    assert publish_snapshot(spark, g, f"{root}/snaps", f"{root}/manifest").first().snapshot_id == 2


def test_overwritten_csv_is_published_once_per_change(spark):
    import os
    import time

    from stockflow.streaming.publish import publish_if_modified

    root = tempfile.mkdtemp(prefix="watch-", dir="/tmp")
    src = os.path.join(root, "inventory.csv")
    header = ",".join(REQUIRED_HEADERS)
    line = "2024-01-05,S1,P1,Toys,North,{},3,0,1.5,9.99,0,Sunny,0,9.50,Winter\n"
    with open(src, "w") as fh:
        fh.write(header + "\n" + line.format(10))
    args = (f"{root}/snaps", f"{root}/manifest", f"{root}/published")
    first = publish_if_modified(spark, src, *args)
    assert first.first().snapshot_id == 1
    assert publish_if_modified(spark, src, *args) is None
    time.sleep(1.1)
    with open(src, "w") as fh:  # the producer overwrites the file in place
        fh.write(header + "\n" + line.format(20) + line.format(30))
    second = publish_if_modified(spark, src, *args).first()
    assert (second.snapshot_id, second.rows) == (2, 2)
    manifest = spark.read.parquet(f"{root}/manifest")
    assert sorted(r.snapshot_id for r in manifest.collect()) == [1, 2]


def test_continuous_trigger_picks_up_new_manifest_files(spark, feed):
    lines_df, first, second = feed
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    manifest_dir = f"{root}/manifest"
    write_manifest(spark, manifest_dir, first, "part1")
    s = make_stream(spark, manifest_dir, lines_df, f"{root}/state")
    q = s.start(available_now=False, processing_time="200 milliseconds")
    try:
        q.processAllAvailable()
        assert [r.snapshot_id for r in s.read_events().orderBy("snapshot_id").collect()] == [1, 3]
        write_manifest(spark, manifest_dir, second, "part2")
        q.processAllAvailable()
        assert [r.snapshot_id for r in s.read_events().orderBy("snapshot_id").collect()] == [1, 3, 4]
    finally:
        q.stop()


def test_stream_reads_snapshot_files_named_in_the_manifest(spark):
    import os

    from stockflow.streaming.stream import lines_from_csv

    root = tempfile.mkdtemp(prefix="stream-csv-", dir="/tmp")
    header = ",".join(REQUIRED_HEADERS)
    line = "2024-01-05,S1,P{},Toys,North,{},3,0,1.5,9.99,0,Sunny,0,9.50,Winter\n"

    def snapshot_file(name, levels):
        path = os.path.join(root, name)
        with open(path, "w") as fh:
            fh.write(header + "\n" + "".join(line.format(i, lvl) for i, lvl in enumerate(levels)))
        return path

    manifest = [
        (1, T0, snapshot_file("s1.csv", [5, 0, 50]), REQUIRED_HEADERS),
        (2, T0, os.path.join(root, "never-written.csv"), REQUIRED_HEADERS),
        (3, T0, snapshot_file("s3.csv", [0, 0]), REQUIRED_HEADERS),
    ]
    write_manifest(spark, f"{root}/manifest", manifest, "part1")
    s = SnapshotStream(spark, f"{root}/manifest", lines_from_csv(spark), f"{root}/state")
    s.run_available()
    ev = {r.snapshot_id: (r.event_type, r.rows, r.low_stock, r.out_of_stock) for r in s.read_events().collect()}
    assert ev == {1: ("initial_load", 3, None, None), 3: ("update", 2, 2, 2)}
    assert {r.snapshot_id: r.reason for r in s.read_rejects().collect()} == {2: "empty"}
    assert s.read_current().count() == 2


@pytest.mark.parametrize("order", [[4, 3, 2, 1], [1, 3, 2], [3, 1, 4, 2]])
def test_no_snapshot_is_lost_whatever_the_order(spark, order):
    lines = spark.createDataFrame([x for i in order for x in raw_lines(i, GOLDEN_ROWS[: i + 1])], SNAPSHOT_LINE_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream = SnapshotStream(spark, f"{root}/manifest", lines_from_table(lines), f"{root}/state", max_files_per_trigger=2)
    for i in order[:-1]:
        write_manifest(spark, f"{root}/manifest", [(i, T0, "", REQUIRED_HEADERS)], f"part{i}")
    stream.run_available()
    write_manifest(spark, f"{root}/manifest", [(order[-1], T0, "", REQUIRED_HEADERS)], "late")
    stream.run_available()
    # Levels of the first five lines: 200, 50, 90, 100, 0.
    low = {1: None, 2: 0, 3: 0, 4: 1}
    expected = [(i, "update" if i > 1 else "initial_load", i + 1, low[i], low[i]) for i in sorted(order)]
    found = stream.read_events().orderBy("snapshot_id").select("snapshot_id", "event_type", "rows", "low_stock", "out_of_stock")
    assert [tuple(r) for r in found.collect()] == expected
    messages = stream.read_messages().collect()
    assert len(messages) == sum(i + 1 for i in order)
    assert {r.snapshot_id for r in messages if json.loads(r.message)["changes"]["event_type"] == "initial_load"} == {1}


def test_replay_after_some_events_were_written(spark):
    lines = spark.createDataFrame([x for i in (1, 2, 3) for x in raw_lines(i, GOLDEN_ROWS[:2])], SNAPSHOT_LINE_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream = make_stream(spark, f"{root}/manifest", lines, f"{root}/state")
    manifest = spark.createDataFrame([(i, T0, "", REQUIRED_HEADERS) for i in (1, 2, 3)], MANIFEST_SCHEMA)
    # The run breaks off when only the last snapshot's event is in place.
    stream.process_batch(manifest.where("snapshot_id = 3"), 0)
    stream.process_batch(manifest, 0)
    events = stream.read_events().orderBy("snapshot_id").collect()
    assert [(r.snapshot_id, r.event_type) for r in events] == [(1, "initial_load"), (2, "update"), (3, "update")]


def test_snapshots_without_lines_have_zero_rows(spark):
    lines = spark.createDataFrame(raw_lines(2, GOLDEN_ROWS[:1]), SNAPSHOT_LINE_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    stream = make_stream(spark, f"{root}/manifest", lines, f"{root}/state")
    write_manifest(spark, f"{root}/manifest", [(i, T0, "", REQUIRED_HEADERS) for i in (1, 2, 3)], "part1")
    stream.run_available()
    events = stream.read_events().orderBy("snapshot_id").collect()
    assert [(r.event_type, r.rows, r.low_stock) for r in events] == [("initial_load", 0, None), ("update", 1, 0), ("update", 0, 0)]
    kpis = stream.read_kpis().orderBy("snapshot_id").collect()
    assert [tuple(r) for r in kpis] == [(1, 0, 0, 0, 0, 0, 0.0), (2, 1, 1, 200, 0, 0, 100.0), (3, 0, 0, 0, 0, 0, 0.0)]
    assert stream.read_current().count() == 0  # the newest snapshot is empty


def test_missing_first_file_and_rejected_snapshots(spark):
    from stockflow.streaming.stream import lines_from_csv

    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows = [(1, T0, f"{root}/never-written.csv", REQUIRED_HEADERS), (2, T0, f"{root}/x.csv", ["Date"])]
    write_manifest(spark, f"{root}/manifest", rows, "part1")
    stream = SnapshotStream(spark, f"{root}/manifest", lines_from_csv(spark), f"{root}/state")
    stream.run_available()
    assert {r.snapshot_id: r.reason for r in stream.read_rejects().collect()} == {1: "empty", 2: "missing_columns"}
    assert stream.read_events().count() == stream.read_current().count() == stream.read_messages().count() == 0


def test_failed_report_keeps_a_snapshot_from_being_committed(spark):
    lines = spark.createDataFrame(raw_lines(1, GOLDEN_ROWS), SNAPSHOT_LINE_SCHEMA)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    failures = ["report failure made up for the test"]

    def levels(rows):
        if failures:
            raise RuntimeError(failures.pop())
        return rows.groupBy("snapshot_id").agg(F.sum("inventory_level").alias("level"))

    stream = SnapshotStream(spark, f"{root}/manifest", lines_from_table(lines), f"{root}/state", reports={"levels": levels})
    manifest = spark.createDataFrame([(1, T0, "", REQUIRED_HEADERS)], MANIFEST_SCHEMA)
    with pytest.raises(RuntimeError):
        stream.process_batch(manifest, 0)
    assert stream.read_events().count() == 0
    stream.process_batch(manifest, 0)
    assert spark.read.parquet(f"{root}/state/reports/levels").first().level == 1049


def test_stream_resumes_from_its_state_folder(spark):
    from stockflow.plans import jobs

    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")

    def add(i):
        write_manifest(spark, f"{root}/snapshot_manifest.parquet", [(i, T0, "", REQUIRED_HEADERS)], f"part{i}")
        lines = spark.createDataFrame(raw_lines(i, GOLDEN_ROWS[:i]), SNAPSHOT_LINE_SCHEMA)
        lines.write.mode("append").parquet(f"{root}/snapshot_lines.parquet")

    add(1)
    assert jobs.stream_latest_snapshot(spark, root, state_dir=f"{root}/state").count() == 1
    add(2)  # another process adds a snapshot and its lines between two calls
    assert jobs.stream_latest_snapshot(spark, root, state_dir=f"{root}/state").count() == 2
    jobs._STREAMS.clear()  # as in a new application
    add(3)
    assert [r.rows for r in jobs.stream_change_summary(spark, root, state_dir=f"{root}/state").orderBy("snapshot_id").collect()] == [1, 2, 3]
