"""Delivery of every committed snapshot to named receivers, each exactly as often as needed.

What has been delivered is logged apart from the stream's own progress. So a
receiver that fails, or a run that breaks off, is made up for from the stored
snapshots, and a logged delivery is never repeated, whatever the stream replays.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.sources.tables import read_optional

log = logging.getLogger(__name__)

DELIVERY_DDL = "snapshot_id bigint, subscriber string, event_type string, delivered_at timestamp"
FAILURE_DDL = "snapshot_id bigint, subscriber string, error string, failed_at timestamp"

#: Takes one snapshot's typed lines and its change event.
Receiver = Callable[[DataFrame, DataFrame], None]


@dataclass
class Deliveries:
    """Receivers by name, called in this order, and the folder that keeps the log of what they have got.

    A receiver that is cut off after it has kept a snapshot, but before that is
    logged, gets the snapshot again. One that overwrites its copy of a snapshot,
    as ``keep_in`` does, then still has it once.

    ``at_once`` snapshots are served at the same time, each by one receiver after
    the other. Receivers must then bear to be called for several snapshots at once.
    """

    spark: SparkSession
    root: str
    receivers: dict[str, Receiver]
    attempts: int = 3
    at_once: int = 1
    _unlogged: list[tuple[str, tuple, Future]] = field(default_factory=list, init=False, repr=False)

    def delivered(self) -> DataFrame:
        return read_optional(self.spark, f"{self.root}/delivered", DELIVERY_DDL)

    def failures(self) -> DataFrame:
        return read_optional(self.spark, f"{self.root}/failures", FAILURE_DDL)

    def deliver(self, rows: DataFrame, events: DataFrame) -> int:
        """Hand over what is not logged yet, oldest snapshot first; returns how many deliveries still fail.

        Each failure is reported and does not keep others from being served. What
        fails is tried again after the rest, a few times now and then in the next call.
        """
        # One event per snapshot and one log row per delivery: metadata.
        done = {(r.snapshot_id, r.subscriber) for r in self.delivered().collect()}
        pending = [(r, [name for name in self.receivers if (r.snapshot_id, name) not in done]) for r in events.orderBy("snapshot_id").collect()]

        @inheritable_thread_target(self.spark)
        def serve(event, names: list[str]) -> tuple:
            return event, [name for name in names if not self._hand_over(event, name, rows, events.schema)]

        with ThreadPoolExecutor(1) as self._log_writer, ThreadPoolExecutor(self.at_once) as pool:
            for _ in range(self.attempts):
                pending = list(pool.map(serve, *zip(*pending, strict=True))) if pending else []
                pending = [(event, names) for event, names in pending if names]
        return sum(len(names) for _, names in pending)

    def _hand_over(self, event, name: str, rows: DataFrame, schema) -> bool:
        try:
            self.receivers[name](rows.where(F.col("snapshot_id") == event.snapshot_id), self.spark.createDataFrame([event], schema))
        except Exception as error:
            log.exception("snapshot %s was not delivered to %s", event.snapshot_id, name)
            self._note("failures", (event.snapshot_id, name, str(error)))
            return False
        self._note("delivered", (event.snapshot_id, name, event.event_type))
        return True

    def _note(self, table: str, values: tuple) -> None:
        """Log an outcome, and return when that is done."""
        logged = Future()
        self._unlogged.append((table, (*values, dt.datetime.now(dt.timezone.utc)), logged))
        self._log_writer.submit(self._write_log)
        logged.result()

    def _write_log(self) -> None:
        """Write all outcomes that have come up since the last time, as one file for each table."""
        notes = [self._unlogged.pop(0) for _ in range(len(self._unlogged))]
        for name, schema in (("delivered", DELIVERY_DDL), ("failures", FAILURE_DDL)):
            found = [(values, logged) for table, values, logged in notes if table == name]
            if not found:
                continue
            try:
                self.spark.createDataFrame([values for values, _ in found], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")
            except Exception as error:
                for _, logged in found:
                    logged.set_exception(error)
            else:
                for _, logged in found:
                    logged.set_result(None)


def keep_in(path: str) -> Receiver:
    """A receiver that keeps each snapshot's lines in a table, one copy however often it is called."""

    def keep(rows: DataFrame, event: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path)

    return keep
