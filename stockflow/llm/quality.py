"""Line-first cleaning of documents.

Every line is judged by rules for punctuation, navigation and boilerplate.
Lines that fail are removed, and a document that loses too much text with them
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockflow.llm.textbytes import LOWER, Block, SpanHashes, blocks, kept_texts, lines, mix, prefix_counts, window_hashes, words

#: Phrases of legal notices, cookie banners and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use of cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "sign up for our",
    "click here to",
    "skip to content",
    "lorem ipsum",
)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: ASCII punctuation other than the marks inside words (apostrophe, hyphen).
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~"))
SEPARATORS = np.isin(np.arange(256), list(b"|<>~"))

#: Documents with fewer words, or a larger percentage of words in repeated three-word windows, are rejected outright.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line may have three punctuation marks for every two words, and two more.
MARKS_PER_WORD = 1.5
SPARE_MARKS = 2
#: At least this share of a navigation line's words are separators.
NAVIGATION_SHARE = 0.2
#: A document that loses a larger share of its words with its failed lines is rejected.
MAX_LOST_SHARE = 0.3


def repeated_per_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mark entries whose hash occurs at least twice in their row."""
    keys = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    marked = np.zeros(len(keys), bool)
    marked[order] = same[1:] | same[:-1]
    return marked


def boilerplate_lines(block: Block, line_ends: np.ndarray) -> np.ndarray:
    """Mark lines that hold one of the phrases."""
    found = np.zeros(len(line_ends), bool)
    lowered = LOWER[block.data].tobytes()
    for phrase in BOILERPLATE:
        phrase, at = phrase.encode(), -1
        while (at := lowered.find(phrase, at + 1)) >= 0:
            line = int(np.searchsorted(line_ends, at, "right"))
            if at + len(phrase) <= line_ends[line]:
                found[line] = True
                at = int(line_ends[line]) - 1
    return found


def block_quality(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The figures of each row, and the bytes that cleaning keeps."""
    data, bounds = block.data, block.bounds
    found, parts, hashes = words(block), lines(block), SpanHashes(data)
    starts = np.zeros(len(data), bool)
    starts[found.start] = True
    word_starts = prefix_counts(starts)
    characters = prefix_counts((data & 0xC0) != 0x80)

    n_words = found.per_row
    word_chars = np.bincount(found.row, characters[found.end] - characters[found.start], len(block)).astype(np.int64)

    line_words = word_starts[parts.end] - word_starts[parts.start]
    spoken = line_words > 0
    keys = hashes.of(parts.start[spoken], parts.end[spoken]) ^ mix(parts.row[spoken].astype(np.uint64) + np.uint64(1))
    _, firsts = np.unique(keys, return_index=True)
    distinct = np.bincount(parts.row[spoken][firsts], minlength=len(block))
    n_dup_lines = np.bincount(parts.row[spoken], minlength=len(block)) - distinct

    windows = window_hashes(hashes.of(found.start, found.end), 3)
    inner = np.flatnonzero(found.row[: len(windows)] == found.row[2 : 2 + len(windows)]) if len(windows) else np.zeros(0, int)
    twice = inner[repeated_per_row(found.row[inner], windows[inner])]
    in_window = np.zeros(len(found), bool)
    for i in range(3):
        in_window[twice + i] = True
    n_repeat_words = np.bincount(found.row[in_window], minlength=len(block))

    marks = prefix_counts(PUNCTUATION[data])
    separators = prefix_counts(SEPARATORS[data])
    line_marks = marks[parts.end] - marks[parts.start]
    line_separators = separators[parts.end] - separators[parts.start]
    failed = line_marks > MARKS_PER_WORD * line_words + SPARE_MARKS
    failed |= (line_separators >= 2) & (line_separators >= NAVIGATION_SHARE * line_words)
    failed |= boilerplate_lines(block, parts.end)
    lost = np.bincount(parts.row, failed * line_words, len(block)).astype(np.int64)

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    figures = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": block.per_row(SYMBOLS[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= MAX_LOST_SHARE * n_words),
        "n_lost_words": lost,
    }
    ends = np.minimum(parts.end + 1, bounds[parts.row + 1])  # a line goes with its line feed
    return figures, np.repeat(~failed, ends - parts.start)


def clean_lines(documents: DataFrame) -> DataFrame:
    """Text figures, the verdict and the cleaned text of every document.

    Takes doc_id and text; other columns are ignored. Every row gives one row.
    A null or empty text has no words and is rejected. Words are runs of
    anything but ASCII white space. n_lost_words and clean_text tell what the
    line rules removed and left.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            figures, kept = block_quality(block)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(v) for v in figures.values()), kept_texts(block, kept)],
                ["doc_id", *figures, "clean_text"],
            )

    source = documents.select("doc_id", "text")
    return source.mapInArrow(
        judge,
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, n_lost_words bigint, clean_text string",
    )
