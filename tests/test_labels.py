"""Chart and card labels: unit choice before rounding, half-to-even rounding."""

from pyspark.sql import functions as F

from stockflow.functions import compact_label, grouped_integer, money_label, signed_percent_label


def labels(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    return [r.l for r in df.select("i", fn(F.col("v")).alias("l")).orderBy("i").collect()]


def test_compact_labels(spark):
    values = [None, 0.0, 999.5, 1250.0, 999999.0, -1500000.0, 12.4, 1049.0, 2_500_000.0]
    assert labels(spark, compact_label, values) == ["0", "0", "1,000", "1.2K", "1000.0K", "-1.5M", "12", "1.0K", "2.5M"]


def test_card_labels(spark):
    assert labels(spark, grouped_integer, [1049.0, 1234567.0]) == ["1,049", "1,234,567"]
    assert labels(spark, money_label, [1234.5, 1235.4, -1234.6]) == ["$1,234", "$1,235", "$-1,235"]
    assert labels(spark, signed_percent_label, [12.5, -3.0, 0.0, 12.25]) == ["+12.5%", "-3.0%", "+0.0%", "+12.2%"]


def test_iso_instant_text(spark):
    import datetime as dt

    from stockflow.streaming.snapshots import iso_instant

    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 10, 9, 41, 34)), (2, dt.datetime(2024, 3, 10, 9, 41, 34, 250000)), (3, None)],
        "i int, ts timestamp",
    )
    got = [r.t for r in df.select("i", iso_instant("ts").alias("t")).orderBy("i").collect()]
    assert got == ["2024-03-10T09:41:34+00:00", "2024-03-10T09:41:34.250000+00:00", None]
