"""A store-and-product pair holding a third of all rows: results stay exact,
and the plans reduce the hot pair on the map side before any shuffle."""

import datetime as dt
import random

import pytest

from stockflow.operators import inventory, orders
from stockflow.operators.positions import latest_position
from tests.fixtures import stock_from


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            store, product = "S1", "P1"  # the hot pair
        else:
            store, product = f"S{rnd.randint(2, 9)}", f"P{rnd.randint(2, 40)}"
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 90))
        level = rnd.choice([0, 0, 5, 50, 150, None])
        rows.append((day.isoformat(), store, product, "Toys", level, rnd.randint(0, 9), "2.50"))
    return stock_from(spark, rows).repartition(6).cache(), rows


def brute_latest(rows):
    best = {}
    for i, (d, s, p, c, lvl, u, price) in enumerate(rows, start=1):
        key = (s, p)
        rank = (d, i)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, lvl)
    return best


def test_latest_position_on_a_hot_pair(skewed):
    df, rows = skewed
    got = {(r.store_id, r.product_id): (r.row_id, r.inventory_level) for r in latest_position(df).collect()}
    want = {k: (v[0][1], v[1]) for k, v in brute_latest(rows).items()}
    assert got == want


def test_stockout_days_on_a_hot_pair(skewed):
    df, rows = skewed
    days, outs = {}, {}
    for d, s, p, c, lvl, u, price in rows:
        days.setdefault((s, p), set()).add(d)
        if lvl == 0:
            outs.setdefault((s, p), set()).add(d)
    got = {(r.store_id, r.product_id): (r.days_observed, r.stockout_days) for r in inventory.stockout_days(df).collect()}
    assert got == {k: (len(v), len(outs.get(k, ()))) for k, v in days.items()}


def test_hot_pair_plans_reduce_before_the_shuffle(skewed):
    df, _ = skewed

    def plan(d):
        return d._jdf.queryExecution().executedPlan().toString()

    assert "WindowGroupLimit" in plan(latest_position(df)) and "Partial" in plan(latest_position(df))
    for d in (inventory.stockout_days(df), inventory.overview_kpis(df), inventory.inventory_by_category(df)):
        assert "partial_" in plan(d)
    # Order validation counts variants with an aggregate, not a window over the id.
    requests = df.sparkSession.createDataFrame([], orders_schema())
    text = plan(orders.validate_requests(requests, df))
    assert "windowspecdefinition(request_id" not in text


def orders_schema():
    from stockflow.schema import ORDER_REQUEST_SCHEMA

    return ORDER_REQUEST_SCHEMA
