import re
from collections import Counter

from stockflow.llm.quality import clean_lines
from tests.llm.corpus import WORD, documents, sentence, texts


def figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_figures_match_a_plain_count(spark):
    rows = [*texts(), "a b c a b c", "x\nx\n x\nx", "|é| <b>"]
    found = {r.doc_id: r for r in clean_lines(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_lines_fail_by_rule_and_documents_by_loss(spark):
    import random

    rng = random.Random(3)
    prose = [sentence(rng, 30) + "." for _ in range(3)]
    menu = " | ".join(sentence(rng, 1) for _ in range(12))
    shouted = " ".join(word + "!!" for word in sentence(rng, 60).split())
    rows = ["\n".join([prose[0], menu, prose[1], "All rights reserved. 2024", prose[2]]), f"{prose[0]}\n{shouted}"]
    good, bad = clean_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert good.kept and good.clean_text == "\n".join(prose[:2]) + "\n" + prose[2]
    assert not bad.kept and not bad.base_failed and bad.clean_text == prose[0] + "\n"


def test_empty_table(spark):
    assert clean_lines(documents(spark).limit(0)).count() == 0
