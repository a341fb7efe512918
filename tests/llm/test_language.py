import random

import numpy as np
import pytest

from stockflow.llm.language import codewords, fit_language_model, identify_language
from tests.llm.corpus import ODD_TEXTS, documents

SYLLABLES = {"en": "the ing and tion wh er", "de": "sch ung ein keit ü der", "fr": "eau é ou ment è tre", "it": "gli zione chi ella ò uno"}


def labelled(spark, per_language):
    rng = random.Random(5)
    rows = []
    for lang, parts in SYLLABLES.items():
        parts = parts.split()
        for _ in range(per_language):
            rows.append((len(rows), " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 40))), lang))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_held_out_accuracy(spark):
    rows = labelled(spark, 60)
    model = fit_language_model(rows.where("doc_id % 3 > 0"))
    found = rows.where("doc_id % 3 = 0").join(identify_language(rows, model), "doc_id")
    assert found.where("lang != lang_pred").count() <= 1
    assert found.where("score not between 0 and 1").count() == 0


def test_texts_without_a_letter_are_undetermined(spark):
    model = fit_language_model(labelled(spark, 10))
    texts = [*ODD_TEXTS, "½ ²", "² é"]
    found = {r.doc_id: r for r in identify_language(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        assert (found[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert found[i].lang_pred != "und" or found[i].score == 0


def test_without_training_rows_nothing_is_determined(spark):
    model = fit_language_model(labelled(spark, 1).limit(0))
    assert {r.lang_pred for r in identify_language(documents(spark), model).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 5, 12, 40])
def test_codewords_differ(languages):
    code = codewords(languages)
    assert len(np.unique(code, axis=0)) == languages
