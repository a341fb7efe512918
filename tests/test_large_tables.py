"""What tasks shuffle, sort and write when tables are large."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from stockflow.operators import cleaning
from stockflow.operators.planning import daily_states
from stockflow.operators.positions import first_candidates, first_per_key, latest_candidates, latest_position
from stockflow.plans import jobs
from stockflow.session import shared_dir
from stockflow.sources.tables import read_stock
from tests.fixtures import golden, stock_from

ROWS = [
    ("2024-01-01", "S1", "P1", "Toys", 5, 1, "1.00"),
    ("2024-01-03", "S1", "P1", "Toys", 6, 1, "1.00"),
    ("2024-01-03", "S1", "P1", "Toys", 7, 1, "1.00"),
    (None, "S1", "P1", "Toys", 8, 1, "1.00"),
    (None, "S2", "P1", "Toys", 9, 1, "1.00"),
    (None, "S2", "P1", "Toys", 3, 1, "1.00"),
    ("2024-01-02", None, "P1", "Toys", 4, 1, "1.00"),
    ("2024-01-01", None, "P1", "Toys", 4, 1, "1.00"),
]


def ids(df):
    return sorted(r.row_id for r in df.collect())


def test_only_the_latest_rows_are_sorted_whole(spark):
    stock = stock_from(spark, ROWS)
    assert ids(latest_candidates(stock)) == [3, 6, 7]
    assert ids(latest_position(latest_candidates(stock))) == ids(latest_position(stock)) == [3, 6]


def test_only_the_first_rows_are_sorted_whole(spark):
    stock = stock_from(spark, ROWS)
    keys = ["store_id", "product_id"]
    assert ids(first_candidates(stock)) == ids(first_per_key(stock, keys)) == [1, 5, 7]


def test_daily_states_are_gathered_from_rows_dealt_out_evenly(spark):
    plan = daily_states(golden(spark), "inventory_level")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_id" in plan


@pytest.mark.parametrize("most", [0, 1000])
def test_cleaning_finds_repeats_by_hash_or_in_full(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "BROADCAST_MAX_NUMBERS", most)
    rows = [*ROWS[:3], ("2024-01-03", "S1", "P1", " toys", 6, 1, "1.00"), *ROWS[1:3], ROWS[4]]
    stock = stock_from(spark, rows)
    clean = cleaning.clean_observations(stock)
    assert ids(clean) == [1, 2, 3]
    assert {r.row_id: r.reason for r in cleaning.left_out(stock, clean).collect()} == {4: "repeated", 5: "repeated", 6: "repeated", 7: "missing_key"}
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftAnti" in plan) == (most > 0)


def test_cleaning_reads_the_stock_table_for_rows_only(spark):
    folder = tempfile.mkdtemp(prefix="stock-", dir="/tmp")
    stock_from(spark, [*ROWS, ROWS[1]]).write.parquet(f"{folder}/stock_obs.parquet")
    stock = read_stock(spark, folder)

    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    clean = cleaning.clean_observations(stock)
    assert reads(clean) == 2  # rows that surely stand alone, and those to compare in full
    assert reads(cleaning.left_out(stock, clean)) == 1


def test_cleaning_keeps_one_of_rows_with_one_id_and_bears_missing_names(spark):
    day = "2024-01-01"
    rows = [(day, "S1", "P1", None, 5, 1, "1.00"), (day, "S1", "P2", " ", 5, 1, "1.00"), (day, "S1", "P3", "toys", 5, 1, "1.00"), (day, "S1", "P3", "Toys\t", 6, 1, None), (None, "S1", "P1", "Food", 5, 1, "1.00")]
    stock = stock_from(spark, rows)
    without_id = stock.where("row_id = 3").withColumns({"row_id": F.lit(None).cast("bigint"), "inventory_level": F.lit(9).cast("bigint")})
    twice = stock.unionByName(stock).unionByName(without_id)
    clean = cleaning.clean_observations(twice)
    found = sorted(((r.row_id or 0, r.category) for r in clean.collect()))
    assert found == [(0, "toys"), (1, None), (2, None), (3, "toys"), (4, "toys")]
    assert sorted((r.row_id or 0, r.reason) for r in cleaning.left_out(twice, clean).collect()) == [(0, "repeated"), (5, "missing_key"), (5, "missing_key")]


def test_exported_records_are_written_compressed(spark):
    folder = tempfile.mkdtemp(prefix="stock-", dir="/tmp")
    golden(spark).write.parquet(f"{folder}/stock_obs.parquet")
    pattern = f"{shared_dir(spark).removeprefix('file:')}/stockflow/json_records/*/records"
    before = set(glob.glob(pattern))
    records = {r.record for r in jobs.json_records_export(spark, folder).collect()}
    (written,) = set(glob.glob(pattern)) - before
    assert glob.glob(f"{written}/*.gz") and not glob.glob(f"{written}/*.txt")
    assert {r.value for r in spark.read.text(written).collect()} == records
