"""Each stage of the corpus pipeline on odd, repeated and very long rows, and on an empty table."""

import random
import tempfile

import pytest

from corpus_pipeline import STAGES, drop_benchmark_overlap, drop_repeated_lines, keep_known_language, keep_one_of_each, mix_by_source
from tests.llm.corpus import ODD_TEXTS, sentence

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, class_id string"
SYLLABLES = {"en": "the ing and tion wh er", "de": "sch ung ein keit ü der"}


def table(spark, texts, langs=None):
    """Documents with an extra column named like one that an operator adds."""
    rows = [(i, text, langs[i] if langs else None, [None, "b", "a"][i % 3], None if text is None else len(text), "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def kept(found, docs):
    assert found.columns == docs.columns
    return sorted(r.doc_id for r in found.collect())


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with a benchmark of one passage and a row without text."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("q1", passage()), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def passage():
    return sentence(random.Random(8), 30)


def test_documents_without_a_language_go(spark, folder):
    rng = random.Random(5)
    write = lambda lang, words: " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))
    langs = ["en", "de"] * 40
    texts = [write(lang, 40) for lang in langs]
    odd = [None, "", " \t\n", "123 !!", write("de", 60_000), texts[0], texts[0]]
    docs = table(spark, texts + odd, langs + [None] * len(odd))
    assert kept(keep_known_language(spark, docs, folder), docs) == [*range(80), 84, 85, 86]


def test_later_line_runs_go_and_lengths_follow(spark, folder):
    rng = random.Random(6)
    shared, own = sentence(rng, 25), [sentence(rng, 25) for _ in range(5_000)]
    texts = [f"{shared}\nfirst", f"second\n{shared}", shared, None, "", "\n".join([*own, shared])]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in drop_repeated_lines(spark, docs, folder).collect()}
    assert {i: r.text for i, r in found.items()} == {0: texts[0], 1: "second", 3: None, 4: "", 5: "\n".join(own)}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.values())


def test_one_near_duplicate_of_each_class_stays(spark, folder):
    rng = random.Random(7)
    long = sentence(rng, 30_000)
    text = sentence(rng, 200)
    texts = [None, None, "", "", text, f"{text} more", text, long, f"one {long}", sentence(rng, 200)]
    docs = table(spark, texts)
    assert kept(keep_one_of_each(spark, docs, folder), docs) == [0, 1, 2, 3, 4, 7, 9]


def test_documents_with_benchmark_passages_go(spark, folder):
    rng = random.Random(9)
    long = sentence(rng, 30_000)
    texts = [*ODD_TEXTS, long, f"{long} {passage().upper()}", passage(), " ".join(passage().split()[:9])]
    docs = table(spark, texts)
    n = len(ODD_TEXTS)
    assert kept(drop_benchmark_overlap(spark, docs, folder), docs) == [*range(n + 1), n + 3]


def test_every_document_gets_its_place_in_the_mix(spark, folder):
    docs = table(spark, [*ODD_TEXTS, "x y " * 20_000, "same text", "same text"])
    found = {r.doc_id: r for r in mix_by_source(spark, docs, folder).collect()}
    assert len(found) == docs.count()
    assert found[0].size == 0 and found[len(ODD_TEXTS)].size == 40_000
    assert max(r.repeats for r in found.values()) <= 3


@pytest.mark.parametrize("stage", [name for name, _ in STAGES])
def test_an_empty_table_stays_empty(spark, folder, stage):
    docs = table(spark, ["one"]).limit(0)
    found = dict(STAGES)[stage](spark, docs, folder)
    assert found.count() == 0
    assert stage == "source mix" or found.columns == docs.columns
