"""Small corpora made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWERED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Odd texts: null, empty, white space only, no letters, other scripts, a tie of repeated words, one very long word.
ODD_TEXTS = [None, "", " \t\n", "123 !!", "日本語 テキスト", "é", "a a a a a a", "x" * 3000, "one\n\n\ntwo", "end\n", "\x0b\x0cform feed"]


def sentence(rng: random.Random, length: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(1, 7))) for _ in range(length))


def texts(seed: int = 1) -> list[str | None]:
    """Odd texts, unrelated ones, exact copies, near copies and a passage that several share."""
    rng = random.Random(seed)
    found = [*ODD_TEXTS]
    found += ["\n".join(sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    whole = sentence(rng, 150)
    found += [whole, whole]
    for at in (20, 75, 149):
        words = whole.split(" ")
        words[at] = "changed"
        found.append(" ".join(words))
    passage = sentence(rng, 60)
    found += [f"{sentence(rng, 12)}\n{passage}\n{sentence(rng, 8)}" for _ in range(4)]
    return found


def documents(spark, rows: list[str | None] | None = None):
    """doc_id and text, with more columns whose names clash with those of results."""
    rows = texts() if rows is None else rows
    data = [(i, text, ["en", "fr", None][i % 3], [None, "b", "a"][i % 3], -1, "x", 0.5) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string, n_words int, key string, score double")
