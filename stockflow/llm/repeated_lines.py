"""Remove runs of lines that an earlier place in the corpus already has.

The lines of all documents form sequences of line ids. Prefix doubling names
every run of 1, 2, 4, ... lines by the names of its two halves. With those
names, any run is identified by the two overlapping runs that cover it, however
long it is. Runs just long enough to count are grouped by name. The first place
in the corpus keeps the run, and all later ones lose it. A longer repeated run is the union of the shortest ones in it,
taken from either end, so whole maximal runs go.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.tables import written

#: A repeated run of lines is removed if it has at least this many words.
RUN_WORDS = 20
#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
_WORD = r"[^\x20\x09-\x0D]+"


def _doubled(values: Column, levels: int, join) -> Column:
    """values, then for each level the joined values of two neighbouring runs of the level before."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(levels - 2)),
        F.array(values),
        lambda found, level: F.concat(
            found,
            F.array(
                F.transform(
                    F.get(found, level),
                    lambda value, i: join(value, F.get(F.get(found, level), i + F.pow(F.lit(2), level).cast("int"))),
                )
            ),
        ),
    )


def _shortest_run(at: Column, sums: Column, levels: int, run_words: int, lines: Column, forward: bool) -> Column:
    """Number of lines of the shortest run with enough words that starts (forward) or ends at a line; it may pass the text's edge."""

    def longer(run: Column, level: Column) -> Column:
        step = F.pow(F.lit(2), level).cast("int")
        first = at + run["lines"] if forward else at - run["lines"] - step + 1
        words = run["words"] + F.get(F.get(sums, level), first)
        inside = (first + step <= lines) if forward else (first >= 0)
        return F.when(inside & (words < run_words), F.struct((run["lines"] + step).alias("lines"), words.alias("words"))).otherwise(run)

    start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
    return F.aggregate(F.sequence(F.lit(levels - 1), F.lit(0)), start, longer, lambda run: run["lines"] + 1)


def line_runs(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The shortest runs of enough words from and up to every line: doc_id, name, check, first, last.

    Runs of equal lines have equal names, and equal checks by another hash: with
    both, different runs don't meet in a corpus of any size. first and last are line
    numbers from 0. Lines without a word are passed over.
    """
    levels = max(2, run_words.bit_length())
    cells = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(
            i.alias("line"),
            F.xxhash64(line).alias("name"),
            F.xxhash64(F.lit(1), line).alias("check"),
            F.regexp_count(line, F.lit(_WORD)).alias("words"),
        ),
    )
    spoken = documents.select("doc_id", F.filter(cells, lambda cell: cell["words"] > 0).alias("cells")).where(F.size("cells") > 0)
    # Only documents with a short line need runs of several lines.
    short = F.exists("cells", lambda cell: cell["words"] < run_words)
    leveled = spoken.select(
        "doc_id",
        "cells",
        F.when(short, _doubled(F.col("cells")["name"], levels, lambda a, b: F.xxhash64(a, b))).alias("names"),
        F.when(short, _doubled(F.col("cells")["words"], levels, lambda a, b: a + F.coalesce(b, F.lit(0)))).alias("sums"),
    )
    count = F.size("cells")

    def run(first: Column, lines: Column) -> Column:
        level = F.floor(F.log2(lines)).cast("int")
        names = F.get("names", level)
        second = first + lines - F.pow(F.lit(2), level).cast("int")
        return F.when(
            (first >= 0) & (first + lines <= count),
            F.struct(
                F.xxhash64(lines, F.get(names, first), F.get(names, second)).alias("name"),
                F.xxhash64(F.slice("cells", first + 1, lines)["check"]).alias("check"),
                F.get("cells", first)["line"].alias("first"),
                F.get("cells", first + lines - 1)["line"].alias("last"),
            ),
        )

    def runs_at(cell: Column, i: Column) -> Column:
        lengths = F.array(
            F.struct(F.lit(True).alias("forward"), _shortest_run(i, F.col("sums"), levels, run_words, count, True).alias("lines")),
            F.struct(F.lit(False).alias("forward"), _shortest_run(i, F.col("sums"), levels, run_words, count, False).alias("lines")),
        )
        alone = F.array(F.struct(cell["name"].alias("name"), cell["check"].alias("check"), cell["line"].alias("first"), cell["line"].alias("last")))
        several = F.transform(lengths, lambda found: run(F.when(found["forward"], i).otherwise(i - found["lines"] + 1), found["lines"]))
        return F.when(cell["words"] >= run_words, alone).otherwise(several)

    runs = leveled.select("doc_id", F.explode(F.flatten(F.transform("cells", runs_at))).alias("run")).where("run is not null")
    return runs.select("doc_id", "run.name", "run.check", "run.first", "run.last")


def _merged(spans: DataFrame) -> DataFrame:
    """Join each document's spans of lines that overlap or touch: doc_id and its separate spans, in order."""
    by_line = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    joined = opened.withColumn("span", F.sum("opens").over(by_line)).groupBy("doc_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text without these lines, put together from what lies between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["last"] + 1))

    def between(lines: Column) -> Column:
        ends = F.concat(F.transform(spans, lambda span: span["first"]), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start))), "\n")

    # The text is split once, not for every span.
    return F.get(F.transform(F.array(F.split(text, "\n", -1)), between), F.lit(0))


def remove_repeated_lines(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every document without the line runs that an earlier place has.

    Adds removed_lines, the number of lines that went, to the columns given (in
    place of one of that name) and replaces text. Places are ordered by doc_id, then by line, so of equal
    documents the one with the smallest doc_id keeps its lines. A document that
    loses all its lines has an empty text. Null texts stay null. Every row
    gives one row; rows that repeat a doc_id lose the same lines.
    """
    runs = written(line_runs(documents, run_words), "line-runs")
    run = ["name", "check"]
    origins = runs.groupBy(*run).agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = runs.join(origins, run).where("doc_id != origin.doc_id or first != origin.first")
    spans = _merged(copies.select("doc_id", "first", "last").distinct())
    removed = F.aggregate("_spans", F.lit(0), lambda total, span: total + span["last"] - span["first"] + 1)
    result = documents.join(spans, "doc_id", "left")
    return result.select(
        *(F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_spans"))).alias("text") if c == "text" else F.col(c) for c in documents.columns if c != "removed_lines"),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )
