import re

import pytest

from stockflow.llm.benchmark_overlap import benchmark_overlap
from tests.llm.corpus import LOWERED, documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWERED))


@pytest.mark.parametrize("pass_windows", [10**9, 20])
def test_hits_match_a_plain_search(spark, pass_windows):
    rows = texts()
    items = [(1, rows[15]), (2, "A, a... a!"), (3, None), (4, ""), (10, "TWO"), (5, " ".join(rows[-2].split()[5:40])), (None, rows[20]), (5, rows[21])]
    found = benchmark_overlap(documents(spark, rows), spark.createDataFrame(items, "item_id int, text string"), pass_windows=pass_windows)
    found = {r.doc_id: r for r in found.collect()}
    windows = {}
    for name, text in items:
        item = words(text)
        length = min(10, len(item))
        for k in range(len(item) - length + 1 if item else 0):
            windows.setdefault(tuple(item[k : k + length]), set()).add(name)
    for i, text in enumerate(rows):
        own, hit, names = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= holders
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(str(n) for n in names if n is not None))


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert benchmark_overlap(documents(spark).limit(0), benchmark).count() == 0
    assert benchmark_overlap(documents(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("pass_windows", [100, 1])
def test_rows_that_share_an_id_stay_apart(spark, pass_windows):
    rows = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "y"), (1, "d", "z"), (2, None, "x"), (2, "c d", "x")], "doc_id int, text string, note string")
    benchmark = spark.createDataFrame([(1, "b"), (2, "d"), (2, "a b")], "item_id int, text string")
    found = benchmark_overlap(rows, benchmark, ["note"], pass_windows=pass_windows).collect()
    hits = {(1, "x", 2, ("1", "2")), (1, "y", 2, ("1", "2")), (1, "z", 1, ("2",)), (2, "x", 0, ()), (2, "x", 1, ("2",))}
    assert len(found) == 5
    assert {(r.doc_id, r.note, r.n_hit, tuple(r["items"])) for r in found} == hits
