"""Monthly runs of the order job on one lasting log.

Each month's requests are validated, enriched and logged once. The outcome of every
request is written before the log grows. A run that broke off is completed from
there, and a month that has been run before adds nothing, in whatever order months
are repeated.

Several months are worked off in one pass: an order counts as logged from the first
month that accepts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions import month_label
from stockflow.operators.orders import validate_requests
from stockflow.schema import DEFAULT_DELIVERY_DAYS, ORDER_HISTORY_COLUMNS, ORDER_HISTORY_SCHEMA
from stockflow.session import session_time_zone
from stockflow.sources.tables import read_optional


def month_outcomes(requests: DataFrame, stock: DataFrame, logged: DataFrame, delivery_days: int = DEFAULT_DELIVERY_DAYS) -> DataFrame:
    """What each month's run makes of its requests, one row per run_month and request_id.

    ``logged`` has the request_ids in the log before the first of these months.
    status is 'rejected' (with its reason), 'logged' if the log holds the order by
    then, or 'appended'. The other columns are those of the order log.
    """
    # Months are validated on their own: the same id in another month is another request.
    keyed = requests.withColumn("request_id", F.struct("run_month", "request_id")).drop("run_month")
    checked = validate_requests(keyed, stock).select("request_id.*", *[c for c in keyed.columns if c != "request_id"], "category", "current_inventory", "unit_price", "reason")
    accepted = F.col("reason").isNull()
    turn = F.row_number().over(Window.partitionBy("request_id", accepted).orderBy("run_month"))
    held = logged.select("request_id").distinct().withColumn("held", F.lit(True))
    status = F.when(~accepted, "rejected").when(F.col("held") | (F.col("turn") > 1), "logged").otherwise("appended")
    known = checked.withColumn("turn", turn).join(held, "request_id", "left").withColumn("status", status)
    delivery = F.coalesce("delivery_date", F.date_add("requested_on", delivery_days))
    placed = known.withColumn("delivery_date", delivery)
    kept = placed.select("run_month", "status", "reason", F.struct(*placed.columns).alias("order"))
    return kept.select("run_month", "status", "reason", *[F.col(f"order.{'submitted_at' if c == 'logged_at' else c}").alias(c) for c in ORDER_HISTORY_COLUMNS])


def _complete_log(spark: SparkSession, log_path: str, outcomes: DataFrame) -> None:
    """Append the orders that runs have accepted but not logged yet."""
    log = read_optional(spark, log_path, ORDER_HISTORY_SCHEMA)
    rows = outcomes.where("status = 'appended'").join(log.select("request_id"), "request_id", "left_anti")
    rows = rows.select(*[F.col(c).cast(log.schema[c].dataType) for c in ORDER_HISTORY_COLUMNS])
    if not rows.isEmpty():
        rows.write.mode("append").parquet(log_path)


def run_order_months(
    spark: SparkSession,
    requests: DataFrame,
    stock: DataFrame,
    log_path: str,
    runs_path: str,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Work off the requests submitted in the given months (yyyy-MM, UTC), or in all, on the log at ``log_path``.

    ``runs_path`` keeps each run's outcomes and, under ``rejects``, every rejected
    request with its reason. Returns one row per month: requests (distinct ids),
    rejected, already_logged, appended and log_orders, the orders in the log after
    that month's run. Orders that other jobs log count for every month.
    """
    outcomes_path, rejects_path = f"{runs_path}/outcomes", f"{runs_path}/rejects"
    submitted = month_label(F.to_utc_timestamp("submitted_at", session_time_zone(spark)))
    dated = requests.withColumn("run_month", submitted)
    if months is not None:
        dated = dated.where(F.col("run_month").isin(list(months)))
    schema = month_outcomes(dated, stock, dated).schema

    def outcomes() -> DataFrame:
        return read_optional(spark, outcomes_path, schema).withColumn("run_month", F.col("run_month").cast("string"))

    _complete_log(spark, log_path, outcomes())
    done = [r.run_month for r in outcomes().select("run_month").distinct().collect()]
    new = dated.where(~F.col("run_month").isin(done))
    if not new.isEmpty():
        found = month_outcomes(new, stock, read_optional(spark, log_path, ORDER_HISTORY_SCHEMA))
        reasons = found.where("status = 'rejected'").select("run_month", "request_id", "reason")
        _write_months(new.join(reasons, ["run_month", "request_id"]), rejects_path)
        _write_months(found, outcomes_path)
        _complete_log(spark, log_path, outcomes())

    counts = outcomes().groupBy("run_month").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "logged").alias("already_logged"),
        F.count_if(F.col("status") == "appended").alias("appended"),
    )
    logged = read_optional(spark, log_path, ORDER_HISTORY_SCHEMA).select(F.count_distinct("request_id")).scalar()
    # One row per month, so these windows are small.
    later = F.coalesce(F.sum("appended").over(Window.orderBy(F.desc("run_month")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    report = counts.withColumn("log_orders", (logged - later).cast("bigint"))
    return report if months is None else report.where(F.col("run_month").isin(list(months)))


def _write_months(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(path)
