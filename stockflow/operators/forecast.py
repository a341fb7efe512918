"""Demand forecast: predict daily units sold per store and product.

The model predicts, per (store, product), a blend ``w * median + (1 - w) *
mean`` of the pair's training units sold, falling back to the same blend
over all training rows for pairs without history. The median minimises the
mean absolute error when a pair has enough history; with little history the
mean is the steadier estimate. The weight ``w`` is learned: the model is
fitted on the training rows before a validation window (the last
``validation_days`` before the cutoff), every candidate weight is scored on
that window, and the best one is refitted on all training rows. On these
tables the other columns (weather, promotion, discount, day of week, season,
price) carry no signal beyond the pair.

Means and medians are aggregates that merge across tasks (medians through
``percentile_approx`` sketches), so a pair holding a large share of the rows
never gathers its values in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _date(v) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def _stats(y: Column, accuracy: int, prefix: str) -> list[Column]:
    return [F.avg(y).alias(f"{prefix}mean"), F.percentile_approx(y, 0.5, accuracy).alias(f"{prefix}median")]


def fit_pair_estimates(train: DataFrame, validation_start: dt.date, accuracy: int = 10000) -> DataFrame:
    """Per (store, product): mean and median units of the rows before
    ``validation_start`` (``fit_mean``, ``fit_median``) and of all training
    rows (``mean``, ``median``), in one aggregate."""
    y = F.col("units_sold").cast("double")
    fit_y = F.when(F.col("date") < F.lit(validation_start), y)
    return (
        train.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(*_stats(fit_y, accuracy, "fit_"), *_stats(y, accuracy, ""))
    )


def fit_overall_estimates(train: DataFrame, validation_start: dt.date, accuracy: int = 10000) -> dict:
    """The same four figures over all training rows: the fallback for pairs
    without history. One aggregate; four numbers reach the driver."""
    y = F.col("units_sold").cast("double")
    fit_y = F.when(F.col("date") < F.lit(validation_start), y)
    return train.agg(*_stats(fit_y, accuracy, "fit_"), *_stats(y, accuracy, "")).first().asDict()


def _blend(weight: float, mean: Column, median: Column) -> Column:
    return F.lit(weight) * median + F.lit(1 - weight) * mean


def choose_weight(
    train: DataFrame, pairs: DataFrame, overall: dict, validation_start: dt.date, weights=WEIGHTS
) -> float:
    """The median weight with the lowest absolute error on the validation
    window (training rows from ``validation_start`` on), using estimates fitted
    before it. 1.0 when the window or the fit is empty."""
    val = train.where(F.col("date") >= F.lit(validation_start)).select("store_id", "product_id", "units_sold")
    est = val.join(pairs.select("store_id", "product_id", "fit_mean", "fit_median"), ["store_id", "product_id"], "left")
    mean = F.coalesce(F.col("fit_mean"), F.lit(overall["fit_mean"]))
    median = F.coalesce(F.col("fit_median"), F.lit(overall["fit_median"]))
    errors = est.agg(
        *[F.avg(F.abs(_blend(w, mean, median) - F.col("units_sold"))).alias(f"e{i}") for i, w in enumerate(weights)]
    ).first()
    scores = [(errors[f"e{i}"], w) for i, w in enumerate(weights) if errors[f"e{i}"] is not None]
    if not scores:
        return 1.0
    best = min(e for e, _ in scores)
    return max(w for e, w in scores if e == best)


def demand_forecast_model(
    stock: DataFrame,
    cutoff: dt.date | str = "2024-10-01",
    validation_days: int = 92,
    accuracy: int = 10000,
) -> DataFrame:
    """Predicted units for every row dated on or after ``cutoff``.

    Training rows are those dated before the cutoff with a known units_sold.
    The given forecast and units ordered are not used.
    """
    cut = _date(cutoff)
    validation_start = cut - dt.timedelta(days=validation_days)
    train = stock.where((F.col("date") < F.lit(cut)) & F.col("units_sold").isNotNull()).select(
        "store_id", "product_id", "date", "units_sold"
    )
    pairs = fit_pair_estimates(train, validation_start, accuracy)
    overall = fit_overall_estimates(train, validation_start, accuracy)
    weight = choose_weight(train, pairs, overall, validation_start)
    scored = stock.where(F.col("date") >= F.lit(cut)).select("row_id", "store_id", "product_id")
    est = scored.join(pairs.select("store_id", "product_id", "mean", "median"), ["store_id", "product_id"], "left")
    blend = _blend(
        weight,
        F.coalesce(F.col("mean"), F.lit(overall["mean"])),
        F.coalesce(F.col("median"), F.lit(overall["median"])),
    )
    return est.select("row_id", F.greatest(F.lit(0.0), blend).alias("predicted_units"))


def mean_absolute_error(predictions: DataFrame, stock: DataFrame) -> DataFrame:
    """One row: MAE of predictions against the actual units sold, where known."""
    actual = stock.select("row_id", "units_sold").where(F.col("units_sold").isNotNull())
    return predictions.join(actual, "row_id").agg(
        F.avg(F.abs(F.col("predicted_units") - F.col("units_sold"))).alias("mae"), F.count(F.lit(1)).alias("rows")
    )
