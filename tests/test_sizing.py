"""Broadcasts happen only below a measured row count."""

from stockflow.operators.sizing import broadcast_if_small, semi_join_small


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_is_not(spark):
    big = spark.range(0, 50_000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, max_rows=100), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = big.join(broadcast_if_small(big.select("k"), max_rows=100), "k")
        assert "BroadcastHashJoin" not in plan(joined)
        assert semi_join_small(big, small, "k").count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
