"""Input tables and intermediate results of the corpus jobs."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockflow.session import CHECKPOINT_CONF, new_work_dir


PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python tasks look for this package where the driver found it, unless the session names a path.
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    A local session without a shared folder gets a temporary one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()) and context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
