"""JSON records keep every header and null; report plans stay on the JVM,
push filters to the scan and trim per-key picks before shuffling."""

import json
import tempfile

from stockflow.operators import inventory, profile, sales
from stockflow.operators.filters import recent_window
from stockflow.operators.positions import latest_position
from stockflow.schema import COLUMN_TO_HEADER, OBSERVATION_COLUMNS, REQUIRED_HEADERS
from stockflow.sources.json_records import json_records, write_json_records
from stockflow.sources.tables import read_stock
from tests.conftest import scale_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_records_keep_nulls_and_values(spark):
    stock = read_stock(spark, scale_dir("odd"))
    rows = {r.row_id: r for r in stock.collect()}
    for rec in json_records(stock).collect():
        obj = json.loads(rec.record)
        assert set(obj) == set(REQUIRED_HEADERS)
        src = rows[rec.row_id]
        for c in OBSERVATION_COLUMNS:
            v, s = obj[COLUMN_TO_HEADER[c]], src[c]
            if s is None:
                assert v is None
            elif c == "date":
                assert v == s.isoformat()
            elif c in ("demand_forecast", "price", "discount", "competitor_pricing"):
                assert abs(v - float(s)) < 1e-9
            else:
                assert v == s


def test_json_lines_files(spark):
    stock = read_stock(spark, scale_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="json-", dir="/tmp") + "/records"
    write_json_records(stock, path)
    back = spark.read.json(path)
    assert back.count() == stock.count()
    assert set(back.columns) == set(REQUIRED_HEADERS)


def test_plans_have_no_python_udfs(spark):
    stock = read_stock(spark, scale_dir("sf0.001"))
    for df in (
        inventory.latest_kpis(stock),
        inventory.overview_kpis(stock),
        sales.revenue_by_period_category(stock, "week"),
        profile.numeric_profile(stock),
        json_records(stock),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_position_trims_before_the_shuffle(spark):
    stock = read_stock(spark, scale_dir("sf0.001"))
    text = latest_position(stock).select("store_id", "inventory_level")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark):
    stock = read_stock(spark, scale_dir("sf0.001"))
    text = inventory.inventory_detail(stock, "S0001")._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,S0001)]" in text
    window = recent_window(stock).select("row_id")._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,date:date>" in window


def test_every_update_message_matches_its_line_and_event(spark):
    import datetime as dt

    from stockflow.plans import jobs
    from stockflow.schema import DECIMAL_COLUMNS

    base = scale_dir("odd")
    messages = jobs.stream_update_messages(spark, base).collect()
    typed = {(r.snapshot_id, r.line_no): r for r in jobs.snapshot_ingest(spark, base).collect()}
    events = {r.snapshot_id: r for r in jobs.stream_change_summary(spark, base).collect()}
    assert {(m.snapshot_id, m.line_no) for m in messages} == set(typed)
    for m in messages:
        obj = json.loads(m.message)
        assert set(obj) == {"timestamp", "data", "changes"}
        ev = events[m.snapshot_id]
        assert dt.datetime.fromisoformat(obj["timestamp"]).replace(tzinfo=None) == ev.published_at
        assert obj["changes"] == {
            "event_type": ev.event_type,
            "rows": ev.rows,
            "low_stock": ev.low_stock,
            "out_of_stock": ev.out_of_stock,
        }
        row = typed[(m.snapshot_id, m.line_no)]
        assert set(obj["data"]) == set(REQUIRED_HEADERS)
        for c in OBSERVATION_COLUMNS:
            v, s = obj["data"][COLUMN_TO_HEADER[c]], row[c]
            if s is None:
                assert v is None
            elif c == "date":
                assert v == s.isoformat()
            elif c in DECIMAL_COLUMNS:
                assert abs(v - float(s)) < 1e-9
            else:
                assert v == s
