import hashlib
from collections import Counter, defaultdict

from stockflow.llm.repeated_lines import remove_repeated_lines
from stockflow.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import WORD, documents, texts


def without_repeated_lines(rows, run_words):
    """Remove every run of lines that has enough words and stands earlier, trying all runs."""
    spoken = {i: [(n, line) for n, line in enumerate(text.split("\n")) if WORD.search(line)] for i, text in enumerate(rows) if text is not None}
    first, runs, gone = {}, [], defaultdict(set)
    for i, lines in spoken.items():
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(WORD.findall(line)) for line in run) >= run_words:
                    first.setdefault(run, (i, a))
                    runs.append((run, i, a, b))
    for run, i, a, b in runs:
        if first[run] != (i, a):
            gone[i].update(range(lines_of(spoken, i, a), lines_of(spoken, i, b - 1) + 1))
    return [text if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i]) for i, text in enumerate(rows)]


def lines_of(spoken, i, at):
    return spoken[i][at][0]


def test_repeated_lines_match_all_runs(spark):
    rows = texts()
    short = "one two\nthree\n\nfour five six\nseven"
    rows += [f"start here\n{short}\nend", f"{short}\nother end", "three\nfour five six", "three\n" * 9, "four five six\nseven\nseven\nstart here"]
    for run_words in (4, 20):
        found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows), run_words).collect()}
        assert [found[i] for i in range(len(rows))] == without_repeated_lines(rows, run_words)


def test_repeated_lines_count_words_not_spaces(spark):
    table = "\t".join(f"cell{n}" for n in range(60))
    rows = [f"if a:\n{' ' * 24}}}\nfirst", f"if b:\n{' ' * 24}}}\n{' ' * 24}}}\nsecond", f"{table}\nthird", f"{table}\nfourth"]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert [found[i] for i in range(4)] == [*rows[:3], "fourth"]


def test_lines_of_a_very_long_text_with_many_separate_runs(spark):
    words = " ".join(f"word{n}" for n in range(20))
    known = [f"{n} {words}" for n in range(30_000)]
    mixed = [line for n, copy in enumerate(known) for line in (copy, f"own {n} {words}")]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, ["\n".join(known), "\n".join(mixed)])).collect()}
    assert (found[0].removed_lines, found[1].removed_lines) == (0, len(known))
    assert found[1].text.split("\n") == mixed[1::2]


def test_repeated_lines_keep_other_columns(spark):
    source = documents(spark)
    found = remove_repeated_lines(source)
    assert found.columns == [*source.columns, "removed_lines"]
    assert found.count() == source.count()
    assert remove_repeated_lines(source.limit(0)).count() == 0


def test_a_given_column_of_the_result_s_name_is_replaced(spark):
    found = remove_repeated_lines(documents(spark, ["a b", "c"]).withColumnRenamed("key", "removed_lines"))
    assert found.columns.count("removed_lines") == 1
    assert {r.removed_lines for r in found.collect()} == {0}


def test_repeated_passages_match_all_strings(spark):
    rows = texts(2)
    rows += ["Der " * 300, "abc" * 70, "é" * 101, "ü" * 99, rows[-1][30:], "pre" + (rows[-2] or "")[:230], "x" * 199]
    data = [(text or "").encode() for text in rows]
    times = Counter(text[k : k + 200] for text in data for k in range(len(text) - 199))
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(data):
        gone = set()
        for k in range(len(text) - 199):
            if times[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(byte for k, byte in enumerate(text) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(documents(spark).limit(0)).count() == 0
