"""Deliveries of snapshots to receivers that fail or are cut off."""

import tempfile
import threading

from pyspark.sql import functions as F

from stockflow.schema import MANIFEST_SCHEMA, REQUIRED_HEADERS, SNAPSHOT_LINE_SCHEMA
from stockflow.streaming.deliveries import Deliveries, keep_in
from stockflow.streaming.stream import SnapshotStream, lines_from_table
from tests.fixtures import GOLDEN_ROWS
from tests.test_stream import T0, raw_lines


def test_failing_receivers_and_replays(spark):
    root = tempfile.mkdtemp(prefix="deliver-", dir="/tmp")
    lines = spark.createDataFrame([*raw_lines(1, GOLDEN_ROWS), *raw_lines(3, GOLDEN_ROWS[:4])], SNAPSHOT_LINE_SCHEMA)
    stream = SnapshotStream(spark, f"{root}/manifest", lines_from_table(lines), f"{root}/state")
    manifest = spark.createDataFrame([(i, T0, "", REQUIRED_HEADERS) for i in (1, 2, 3)], MANIFEST_SCHEMA)
    stream.process_batch(manifest, 0)
    calls, down = [], [True]

    def receiver(name, fails):
        def receive(rows, event):
            calls.append((event.first().snapshot_id, name))
            if fails():
                raise RuntimeError("failure made up for the test")
            keep_in(f"{root}/{name}")(rows, event)

        return receive

    def deliveries():  # as in a new application, with only the stored log
        receivers = {"broken": receiver("broken", lambda: down[0]), "sound": receiver("sound", lambda: False)}
        return Deliveries(spark, f"{root}/log", receivers, attempts=2)

    assert stream.deliver(deliveries()) == 3
    assert calls[:6] == [(i, name) for i in (1, 2, 3) for name in ("broken", "sound")]
    assert calls.count((1, "broken")) == 2 and calls.count((1, "sound")) == 1
    assert deliveries().failures().count() == 6
    down[0] = False
    stream.process_batch(manifest, 0)  # a replay of the stream
    assert stream.deliver(deliveries()) == 0
    calls.clear()
    assert stream.deliver(deliveries()) == 0 and calls == []
    logged = deliveries().delivered().groupBy("subscriber").agg(F.sort_array(F.collect_list(F.struct("snapshot_id", "event_type"))).alias("got")).collect()
    assert {r.subscriber: [tuple(x) for x in r.got] for r in logged} == dict.fromkeys(("broken", "sound"), [(1, "initial_load"), (2, "update"), (3, "update")])
    for name in ("broken", "sound"):
        assert {r.snapshot_id: r["count"] for r in spark.read.parquet(f"{root}/{name}").groupBy("snapshot_id").count().collect()} == {1: 10, 3: 4}


def test_several_snapshots_are_served_at_once(spark):
    root = tempfile.mkdtemp(prefix="deliver-", dir="/tmp")
    ids = range(1, 5)
    lines = spark.createDataFrame([line for i in ids for line in raw_lines(i, GOLDEN_ROWS[:i])], SNAPSHOT_LINE_SCHEMA)
    stream = SnapshotStream(spark, f"{root}/manifest", lines_from_table(lines), f"{root}/state")
    stream.process_batch(spark.createDataFrame([(i, T0, "", REQUIRED_HEADERS) for i in ids], MANIFEST_SCHEMA), 0)
    together, calls = threading.Barrier(2, timeout=120), []

    def first(rows, event):
        together.wait()  # fails unless another snapshot is being served
        calls.append((event.first().snapshot_id, "first"))
        keep_in(f"{root}/first")(rows, event)

    def second(rows, event):
        calls.append((event.first().snapshot_id, "second"))
        keep_in(f"{root}/second")(rows, event)

    deliveries = Deliveries(spark, f"{root}/log", {"first": first, "second": second}, at_once=2)
    assert stream.deliver(deliveries) == 0
    assert {i: [name for j, name in calls if j == i] for i in ids} == dict.fromkeys(ids, ["first", "second"])
    assert sorted((r.snapshot_id, r.subscriber) for r in deliveries.delivered().collect()) == [(i, name) for i in ids for name in ("first", "second")]
    for name in ("first", "second"):
        assert {r.snapshot_id: r["count"] for r in spark.read.parquet(f"{root}/{name}").groupBy("snapshot_id").count().collect()} == {i: i for i in ids}
