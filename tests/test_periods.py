"""Calendar periods: Monday-to-Sunday weeks named by their Sunday, month and
year starts, and the labels the period pickers show."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow.functions import long_date_label, month_label, month_name_label, period_start, week_ending, week_label


def one(spark, day, expr):
    return spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date").select(expr(F.col("d")).alias("x")).first().x


def test_weeks_run_monday_to_sunday(spark):
    # 2023-12-31 is a Sunday, 2024-01-01 a Monday.
    assert one(spark, "2023-12-31", lambda d: period_start(d, "week")) == dt.date(2023, 12, 25)
    assert one(spark, "2023-12-31", week_ending) == dt.date(2023, 12, 31)
    assert one(spark, "2024-01-01", lambda d: period_start(d, "week")) == dt.date(2024, 1, 1)
    assert one(spark, "2024-01-01", week_ending) == dt.date(2024, 1, 7)
    assert one(spark, "2024-01-01", week_label) == "W 2024-01-07"
    # A week that spans New Year is named by its Sunday in the new year.
    assert one(spark, "2024-12-30", week_label) == "W 2025-01-05"


def test_month_year_and_long_labels(spark):
    assert one(spark, "2024-02-29", lambda d: period_start(d, "month")) == dt.date(2024, 2, 1)
    assert one(spark, "2024-02-29", lambda d: period_start(d, "year")) == dt.date(2024, 1, 1)
    assert one(spark, "2024-02-29", lambda d: period_start(d, "day")) == dt.date(2024, 2, 29)
    assert one(spark, "2024-02-29", month_label) == "2024-02"
    assert one(spark, "2024-02-29", month_name_label) == "February 2024"
    assert one(spark, "2024-01-05", long_date_label) == "January 5, 2024"


def test_period_range_bounds(spark):
    from stockflow.operators.filters import period_range
    from tests.fixtures import stock_from

    days = ["2024-02-25", "2024-02-26", "2024-03-03", "2024-03-04", "2024-12-31", "2025-01-01"]
    df = stock_from(spark, [(d, "S1", "P1", "Toys", 1, 1, "1.00") for d in days])

    def dates(grain, a, b):
        return sorted(str(r.date) for r in period_range(df, grain, a, b).collect())

    assert dates("week", "2024-02-27", "2024-02-27") == ["2024-02-26", "2024-03-03"]
    assert dates("month", "2024-02-10", "2024-03-10") == ["2024-02-25", "2024-02-26", "2024-03-03", "2024-03-04"]
    assert dates("year", "2024-06-01", "2024-06-01") == days[:5]
    assert dates("day", "2024-03-03", "2024-03-04") == ["2024-03-03", "2024-03-04"]
