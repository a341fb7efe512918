import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm.mixing import fly, land, mix_sources, source_targets
from tests.llm.corpus import documents, sentence


def test_targets_by_hand():
    # 40 words by weights 5, 2, 1 would be 25, 10 and 5; the first source can give 12 at most, and the rest goes 2 to 1.
    assert source_targets([4, 16, 20], [5, 2, 1]) == pytest.approx([12, 28 * 2 / 3, 28 / 3])
    assert source_targets([0, 5], [5, 2]) == [0, 5]
    assert source_targets([], []) == []


def test_flight_keeps_totals():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 500, 300)
    chances = np.full(300, 0.37)
    found = fly(sizes, chances, rng)
    assert ((found > 0) & (found < 1)).sum() <= 2
    assert found.sum() == pytest.approx(chances.sum(), abs=1e-3)
    assert (found * sizes).sum() == pytest.approx((chances * sizes).sum(), abs=1)
    assert set(land(sizes, found)) <= {0.0, 1.0}


def test_flight_is_fair():
    taken = sum(fly(np.array([9, 5, 5, 2, 1, 7]), np.full(6, 0.5), np.random.default_rng(i)) for i in range(2000)) / 2000
    assert taken == pytest.approx(np.full(6, 0.5), abs=0.05)


@pytest.mark.parametrize("block_documents", [30, 4000])
def test_mix_meets_targets(spark, block_documents):
    rng = random.Random(2)
    docs = documents(spark, [None, ""] + [sentence(rng, rng.randint(1, 60)) for _ in range(600)])
    found = mix_sources(docs, block_documents=block_documents).toPandas()
    again = mix_sources(docs, block_documents=block_documents).toPandas()
    assert found.sort_values("doc_id").equals(again.sort_values("doc_id")) or (
        found.set_index("doc_id")["repeats"].sort_index().equals(again.set_index("doc_id")["repeats"].sort_index())
    )
    assert len(found) == 602 and found["repeats"].between(0, 3).all()
    found["taken"] = found["size"] * found["repeats"]
    for _, source in found.groupby("source", dropna=False):
        assert source["source_size"].iloc[0] == source["size"].sum()
        assert abs(source["taken"].sum() - source["target"].iloc[0]) < (3 if block_documents == 4000 else 60)


def test_empty_table_and_empty_source(spark):
    assert mix_sources(documents(spark).limit(0)).count() == 0
    silent = documents(spark, ["a b", None, ""]).withColumn("source", F.coalesce("source", F.lit("c")))
    assert {r.doc_id: r.repeats for r in mix_sources(silent).collect()}[1] == 0
