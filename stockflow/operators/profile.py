"""Data profiles: coverage, table summary, numeric column profiles (exact and
approximate), period catalog, approximate distinct counts and medians, and
forecast error.

The exact quartiles are computed without gathering a column into one task:
the values are counted per distinct value, range-partitioned, and ranked with
per-partition prefix sums, so each task only sees its own slice of the sorted
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import long_date_label, month_name_label, period_start, week_label, year_label
from stockflow.schema import MEASURE_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)


def data_coverage(stock: DataFrame) -> DataFrame:
    """Latest date (and its long label), row count, and days between first and last date."""
    agg = stock.agg(
        F.max("date").alias("latest_date"),
        F.min("date").alias("first_date"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select(
        "latest_date",
        long_date_label("latest_date").alias("latest_label"),
        "row_count",
        F.datediff("latest_date", "first_date").alias("span_days"),
    )


def table_summary(stock: DataFrame) -> DataFrame:
    """Row count, column names in table order, first and last date."""
    return stock.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array(*[F.lit(c) for c in stock.columns]).alias("columns"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _wide_stats(stock: DataFrame, columns, quantile_agg=None) -> DataFrame:
    """One row per column from a single wide aggregate: no fact row is exploded.

    ``quantile_agg`` (column -> aggregate expression) adds a ``qs`` array.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
        if quantile_agg is not None:
            aggs.append(quantile_agg(v).alias(f"qs{i}"))
    wide = stock.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        fields = [
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        ]
        if quantile_agg is not None:
            fields.append(F.col(f"qs{i}").alias("qs"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def value_counts(stock: DataFrame, columns) -> DataFrame:
    """(column, value, cnt) for every distinct non-null value of each column.

    Each column is aggregated on its own (a map-side hash aggregate reading one
    column); the per-column results are unioned.
    """
    parts = [
        stock.where(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.lit(c).alias("column"), "value", "cnt")
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_quantiles(counts: DataFrame, quantiles=QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles per ``column`` of a (column, value, cnt) table.

    Quantile q sits at position q * (n - 1) of the sorted values. The value
    counts are range-partitioned by (column, value), and each partition's
    running counts are offset by the totals of the partitions before it; the
    offsets table has one row per partition and column. No task sees more than
    its own range of distinct values.
    """
    ranged = counts.repartitionByRange(*([partitions] if partitions else []), "column", "value").withColumn(
        "pid", F.spark_partition_id()
    )
    # The partition ids must be the same for the running counts and the
    # offsets, so the ranged counts are written once to the checkpoint folder.
    ranged = ranged.checkpoint()
    in_part = Window.partitionBy("pid", "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("run", F.sum("cnt").over(in_part))
    part_tot = ranged.groupBy("column", "pid").agg(F.sum("cnt").alias("tot"))
    before = Window.partitionBy("column").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.withColumn("offset", F.coalesce(F.sum("tot").over(before), F.lit(0))).drop("tot")
    # offsets has (partitions x columns) rows, bounded by the partition count.
    cum = ranged.join(F.broadcast(offsets), ["column", "pid"]).select(
        "column",
        "value",
        (F.col("offset") + F.col("run") - F.col("cnt")).alias("lo"),  # positions [lo, hi) hold value
        (F.col("offset") + F.col("run")).alias("hi"),
    )
    # Column totals from the written counts, not from another pass over the data.
    n = ranged.groupBy("column").agg(F.sum("cnt").alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    targets = n.select(F.col("column").alias("t_column"), "n", F.explode(qs).alias("q")).select(
        "t_column",
        "q",
        (F.col("q") * (F.col("n") - 1)).alias("pos"),
    ).select(
        "t_column",
        "q",
        "pos",
        F.explode(F.array(F.floor("pos").cast("bigint"), F.ceil("pos").cast("bigint"))).alias("k"),
    ).distinct()
    # targets has at most 2 * len(quantiles) rows per column.
    hit = cum.join(
        F.broadcast(targets),
        (F.col("column") == F.col("t_column")) & (F.col("k") >= F.col("lo")) & (F.col("k") < F.col("hi")),
    ).select("column", "q", "pos", "k", "value")
    return hit.groupBy("column", "q").agg(
        F.min_by("value", "k").alias("v_lo"),
        F.max_by("value", "k").alias("v_hi"),
        F.first("pos").alias("pos"),
    ).select(
        "column",
        "q",
        (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.floor("pos"))).alias("value"),
    )


_PROFILE_COLUMNS = ["column", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def numeric_profile(stock: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Per measure column: count, mean, sample std, min, exact quartiles, max.

    Statistics are null for a column without values. The quartile rows (three
    per column) are attached to the one-row-per-column moments.
    """
    stats = _wide_stats(stock, columns)
    q = exact_quantiles(value_counts(stock, columns))
    wide = q.groupBy("column").agg(
        *[F.max(F.when(F.col("q") == qq, F.col("value"))).alias(name) for qq, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    return stats.join(wide, "column", "left").select(*_PROFILE_COLUMNS)


def approx_numeric_profile(stock: DataFrame, columns=MEASURE_COLUMNS, accuracy: int = 1000) -> DataFrame:
    """The numeric profile with approximate quartiles (rank error about 1/accuracy,
    0.1% by default).

    One aggregate over the table: the quantile sketches merge across tasks, so
    no task holds a column's values.
    """
    stats = _wide_stats(stock, columns, lambda v: F.percentile_approx(v, list(QUARTILES), accuracy))
    return stats.select(
        "column",
        "count",
        "mean",
        "std",
        "min",
        F.col("qs")[0].alias("p25"),
        F.col("qs")[1].alias("p50"),
        F.col("qs")[2].alias("p75"),
        "max",
    )


def approx_distinct_products_by_store(stock: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store, a HyperLogLog estimate of its distinct products (relative error ``rsd``)."""
    return (
        stock.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.approx_count_distinct("product_id", rsd).alias("products"))
    )


def approx_median_price_by_category(stock: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per category, the price count and an approximate median price (rank error about 1/accuracy)."""
    return (
        stock.where(F.col("category").isNotNull() & F.col("price").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(F.col("price").cast("double"), 0.5, accuracy).alias("median_price"),
        )
    )


def forecast_error_by_category(stock: DataFrame) -> DataFrame:
    """Per category, mean absolute error and bias of the given forecast against units sold."""
    err = F.col("demand_forecast") - F.col("units_sold")
    return (
        stock.where(F.col("category").isNotNull() & F.col("units_sold").isNotNull() & F.col("demand_forecast").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(err)).cast("double").alias("mae"),
            F.avg(err).cast("double").alias("bias"),
        )
    )


def period_catalog(stock: DataFrame) -> DataFrame:
    """Weeks, months and years that hold data, with the labels the period pickers show.

    The fact rows collapse to their distinct dates first (a map-side
    aggregate), and all three grains are derived from those.
    """
    dates = stock.where(F.col("date").isNotNull()).select("date").distinct()
    grains = F.array(
        F.struct(F.lit("week").alias("grain"), period_start("date", "week").alias("period_start"), week_label("date").alias("label")),
        F.struct(F.lit("month").alias("grain"), period_start("date", "month").alias("period_start"), month_name_label(period_start("date", "month")).alias("label")),
        F.struct(F.lit("year").alias("grain"), period_start("date", "year").alias("period_start"), year_label("date").alias("label")),
    )
    return dates.select(F.inline(grains)).distinct()
