"""Approximate reports stay within their stated error of a brute-force answer."""

import pytest
from pyspark.sql import functions as F

from stockflow.operators import forecast, profile
from stockflow.sources.tables import read_stock
from tests.conftest import scale_dir


@pytest.fixture(scope="module")
def stock(spark):
    return read_stock(spark, scale_dir("sf0.01")).cache()


def test_distinct_products_within_five_percent(stock):
    exact = {
        r.store_id: r.n
        for r in stock.where(F.col("store_id").isNotNull()).groupBy("store_id")
        .agg(F.count_distinct("product_id").alias("n")).collect()
    }
    got = {r.store_id: r.products for r in profile.approx_distinct_products_by_store(stock).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rank_ok(values, x, q):
    n = len(values)
    lo = sum(1 for v in values if v < x)
    hi = sum(1 for v in values if v <= x)
    # x occupies ranks lo+1..hi; one of them must lie within 0.01 n of q n,
    # plus one rank because ranks are whole numbers.
    tol = 0.01 * n + 1
    return x in values and (lo + 1 - tol <= q * n <= hi + tol)


def test_median_price_rank_error(stock):
    prices = {}
    for r in stock.where(F.col("category").isNotNull() & F.col("price").isNotNull()).select("category", "price").collect():
        prices.setdefault(r.category, []).append(float(r.price))
    for r in profile.approx_median_price_by_category(stock).collect():
        assert r.rows == len(prices[r.category])
        assert _rank_ok(prices[r.category], r.median_price, 0.5)


def test_approx_profile_rank_error(stock):
    exact = {r.column: r for r in profile.numeric_profile(stock).collect()}
    for r in profile.approx_numeric_profile(stock).collect():
        e = exact[r.column]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert r["mean"] == pytest.approx(e["mean"]) and r["std"] == pytest.approx(e["std"])
        values = [float(x[0]) for x in stock.select(r.column).where(F.col(r.column).isNotNull()).collect()]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, r[name], q), (r.column, name)


def test_exact_profile_against_python(stock):
    import statistics

    for r in profile.numeric_profile(stock).collect():
        values = sorted(float(x[0]) for x in stock.select(r.column).where(F.col(r.column).isNotNull()).collect())
        n = len(values)

        def q(p):
            pos = p * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            return values[lo] + (values[hi] - values[lo]) * (pos - lo)

        assert r["count"] == n
        assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((q(0.25), q(0.5), q(0.75)))
        assert r["std"] == pytest.approx(statistics.stdev(values))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_at_most_the_pair_mean_error(spark, scale):
    stock = read_stock(spark, scale_dir(scale))
    cut = "2024-10-01"
    pred = forecast.demand_forecast_model(stock, cut)
    scored = stock.where(F.col("date") >= F.lit(cut).cast("date"))
    assert pred.count() == scored.count()
    assert pred.select("row_id").distinct().count() == scored.count()
    assert pred.where(F.col("predicted_units") < 0).count() == 0
    train = stock.where((F.col("date") < F.lit(cut).cast("date")) & F.col("units_sold").isNotNull())
    pair_mean = train.groupBy("store_id", "product_id").agg(F.avg("units_sold").alias("m"))
    overall = train.agg(F.avg("units_sold")).first()[0]
    actual = scored.where(F.col("units_sold").isNotNull())
    base = (
        actual.join(pair_mean, ["store_id", "product_id"], "left")
        .select(F.abs(F.coalesce("m", F.lit(overall)) - F.col("units_sold")).alias("e"))
        .agg(F.avg("e"))
        .first()[0]
    )
    mae = forecast.mean_absolute_error(pred, stock).first().mae
    assert mae <= base + 1e-9


def test_profiles_of_empty_columns_and_tables(spark):
    from tests.fixtures import golden

    g = golden(spark).withColumn("price", F.lit(None).cast("decimal(18,6)"))
    for report in (profile.numeric_profile, profile.approx_numeric_profile):
        rows = {r.column: r for r in report(g).collect()}
        assert len(rows) == 7
        p = rows["price"]
        assert p["count"] == 0 and all(p[k] is None for k in ("mean", "std", "min", "p25", "p50", "p75", "max"))
        assert rows["inventory_level"]["count"] == 10
        empty = {r.column: r for r in report(g.limit(0)).collect()}
        assert len(empty) == 7 and all(r["count"] == 0 and r["p50"] is None for r in empty.values())
