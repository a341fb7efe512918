"""The stock levels that each new snapshot overwrites, kept as a lasting history.

A period says from which snapshot on, and up to which next one, a store had a
level of a product. So the history grows with what changes, not with the number
of snapshots, and still gives the levels of any of them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.sources.tables import read_optional
from stockflow.streaming.snapshots import pair_levels

PAIR = ["store_id", "product_id"]
PERIOD_DDL = "store_id string, product_id string, from_snapshot bigint, to_snapshot bigint, inventory_level bigint"
VERSION_DDL = "version bigint, folder string, snapshots array<bigint>"


def extended_history(history: DataFrame, known: list[int], levels: DataFrame, new: list[int]) -> DataFrame:
    """The history with more snapshots in it, whether they are later than the known ones or not.

    ``levels`` has snapshot_id, store_id, product_id and level of the ``new``
    snapshots. Periods that ended before the first of them stay as they are. The
    others are taken up again at the known snapshot before it.
    """
    before = max((s for s in known if s < min(new)), default=min(new))
    # Ids of published files: metadata, and usually just one known id and the new ones.
    ids = sorted(s for s in {*known, *new} if s >= before)
    listed = lambda found: F.array(*(F.lit(s) for s in found)).cast("array<bigint>")
    closed = F.coalesce(F.col("to_snapshot") <= before, F.lit(False))
    held = F.filter(listed([s for s in ids if s in known]), lambda s: (s >= F.col("from_snapshot")) & F.coalesce(s < F.col("to_snapshot"), F.lit(True)))
    # A period that began earlier keeps its beginning.
    resumed = history.where(~closed).select(*PAIR, F.explode(held).alias("snapshot_id"), F.col("inventory_level").alias("level"), F.least("from_snapshot", F.lit(before)).alias("began"))
    resumed = resumed.withColumn("began", F.when(F.col("snapshot_id") == before, F.col("began")))
    states = levels.select(*PAIR, "snapshot_id", "level", F.lit(None).cast("bigint").alias("began")).unionByName(resumed)
    states = states.withColumn("place", F.array_position(listed(ids), F.col("snapshot_id")))
    in_order = Window.partitionBy(*PAIR).orderBy("place")
    goes_on = (F.lag("place").over(in_order) == F.col("place") - 1) & F.lag("level").over(in_order).eqNullSafe(F.col("level"))
    states = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(in_order))
    periods = states.groupBy(*PAIR, "period").agg(
        F.min(F.coalesce("began", "snapshot_id")).alias("from_snapshot"), F.get(listed(ids), F.max("place").cast("int")).alias("to_snapshot"), F.min("level").alias("inventory_level")
    )
    return history.where(closed).unionByName(periods.drop("period"))


@dataclass
class LevelHistory:
    """The history below one folder, which later runs continue.

    Each run that has new snapshots writes a new version and then logs it. One that
    breaks off leaves the version before. Two runs must not write at once.
    """

    spark: SparkSession
    root: str

    def _latest(self):
        versions = read_optional(self.spark, f"{self.root}/versions", VERSION_DDL)
        return versions.orderBy(F.desc("version")).first()

    def read(self) -> DataFrame:
        latest = self._latest()
        return self.spark.read.schema(PERIOD_DDL).parquet(latest.folder) if latest else self.spark.createDataFrame([], PERIOD_DDL)

    def follow(self, rows: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Take in the listed snapshots that are missing, given the typed lines of all; returns the history."""
        latest = self._latest()
        known = list(latest.snapshots) if latest else []
        new = sorted({r.snapshot_id for r in snapshots.select("snapshot_id").collect()} - set(known))
        if new:
            levels = pair_levels(rows.where(F.col("snapshot_id").isin(new)))
            folder = f"{self.root}/periods/{uuid.uuid4().hex}"
            extended_history(self.read(), known, levels, new).write.parquet(folder)
            version = (latest.version + 1 if latest else 1, folder, sorted([*known, *new]))
            self.spark.createDataFrame([version], VERSION_DDL).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return self.read()
