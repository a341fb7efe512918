"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Patterns are the windows of ten neighbouring words of every benchmark item. A
window of a document can only match if each of its two-word blocks occurs in a
pattern. So the search probes one block per window length, at the largest shift
that cannot step over a match. A block that no pattern holds skips all windows
around it. For the others, a table gives the places where the block stands in
patterns, the window's hash selects the patterns to try, and a comparison word
by word confirms the match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from stockflow.llm.tables import written
from stockflow.llm.textbytes import LOWER, Block, SpanHashes, blocks, marked_bytes, window_hashes, words

WINDOW_WORDS = 10
#: Windows, and items that hold them, searched for at once (about 100 MB); a larger benchmark takes several passes.
PASS_WINDOWS = 500_000

_BYTES = np.arange(256)
#: After lower-casing: digits, a-z and every character outside ASCII.
OVERLAP_WORD_BYTES = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


@dataclass
class Patterns:
    """Distinct windows of one length: their words' hashes, and the items that hold each."""

    words: np.ndarray
    items: list[list[str]]

    def __post_init__(self) -> None:
        self.length = self.words.shape[1]
        self.block = min(2, self.length)
        self.shift = self.length - self.block + 1
        hashes = window_hashes(self.words.ravel(), self.length)[:: self.length]
        order = np.argsort(hashes)
        self.words, self.hashes = self.words[order], hashes[order]
        self.items = [self.items[i] for i in order]
        # Where each block stands in patterns: every pair of block and offset once.
        places = np.arange(len(self.words))[:, None] * self.length + np.arange(self.shift)
        held = window_hashes(self.words.ravel(), self.block)[places.ravel()]
        pairs = np.unique(np.rec.fromarrays([held, np.tile(np.arange(self.shift), len(self.words))], names="block,offset"))
        self.blocks, self.offsets = np.ascontiguousarray(pairs.block), np.ascontiguousarray(pairs.offset)

    def matches(self, hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every match in a sequence of words' hashes that never crosses rows."""
        probed = np.arange(0, len(hashes) - self.block + 1, self.shift)
        found = hashes[probed]
        if self.block == 2:
            found = window_hashes(np.stack([found, hashes[probed + 1]], 1).ravel(), 2)[::2]
        else:
            found = window_hashes(found, 1)
        low, high = np.searchsorted(self.blocks, found, "left"), np.searchsorted(self.blocks, found, "right")
        times = high - low
        hit = np.flatnonzero(times)
        times = times[hit]
        # The k-th place of each block that some pattern holds.
        place = np.repeat(low[hit] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        start = np.repeat(probed[hit], times) - self.offsets[place]
        start = start[(start >= 0) & (start + self.length <= len(hashes))]
        start = start[row[start] == row[start + self.length - 1]]
        window = hashes[start[:, None] + np.arange(self.length)]
        pattern = np.searchsorted(self.hashes, window_hashes(window.ravel(), self.length)[:: self.length] if len(start) else np.zeros(0, np.uint64))
        pattern = np.minimum(pattern, len(self.hashes) - 1)
        same = (self.words[pattern] == window).all(1)
        return start[same], pattern[same]


def hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every word, and the number of words of each row."""
    block.data = LOWER[block.data]
    found = words(block, OVERLAP_WORD_BYTES)
    return SpanHashes(block.data).of(found.start, found.end), found.row, found.per_row


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items (item_id, text): their words' hashes, and the items that hold each.

    An item with fewer words is one window.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, _, per_row = hashed_words(block)
            first_word = np.cumsum(per_row) - per_row
            length = np.minimum(per_row, window)
            for size in np.unique(length[length > 0]):
                rows = np.flatnonzero(length == size)
                count = per_row[rows] - size + 1
                start = np.repeat(first_word[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
                found = hashes[start[:, None] + np.arange(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([held.tobytes() for held in found], pa.binary()), block.rows.column("item_id").take(pa.array(np.repeat(rows, count)))], ["words", "item_id"]
                )

    return items.mapInArrow(find, "words binary, item_id string").groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items"))


def build_patterns(windows: pa.Table) -> list[Patterns]:
    """Search tables for windows (words and items), one for each length."""
    held, items = windows.column("words").to_pylist(), windows.column("items").to_pylist()
    sizes = np.array([len(found) for found in held], np.int64)
    patterns = []
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        words = np.frombuffer(b"".join(held[i] for i in chosen), np.uint64).reshape(-1, size // 8)
        patterns.append(Patterns(words, [items[i] for i in chosen]))
    return patterns


def search(documents: DataFrame, patterns: list[Patterns], carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns to carry, n_words, the spans of words that lie in matches, and the items matched."""
    shared = documents.sparkSession.sparkContext.broadcast(patterns)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, row, per_row = hashed_words(block)
            items: list[set[str]] = [set() for _ in range(len(block))]
            starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for patterns in shared.value:
                start, pattern = patterns.matches(hashes, row)
                starts.append(start)
                ends.append(start + patterns.length)
                for at, which in zip(row[start], pattern, strict=True):
                    items[at].update(patterns.items[which])
            first_word = np.cumsum(per_row) - per_row
            hit = np.concatenate([[False], marked_bytes(len(hashes), np.concatenate(starts), np.concatenate(ends)), [False]])
            # Spans end with their row, so that hits at the end of one row and the start of the next stay apart.
            new_row = np.zeros(len(hashes) + 1, bool)
            new_row[first_word] = True
            opened = np.flatnonzero(hit[1:] & (~hit[:-1] | new_row))
            closed = np.flatnonzero(hit[:-1] & (~hit[1:] | new_row))
            per_row_spans = np.bincount(row[opened], minlength=len(block))
            spans = np.stack([opened - first_word[row[opened]], closed - first_word[row[opened]]], 1)
            edges = np.concatenate([[0], np.cumsum(per_row_spans)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.rows.column(c) for c in ("doc_id", *carry)),
                    pa.array(per_row, pa.int64()),
                    pa.array([spans[a:b].tolist() for a, b in zip(edges, edges[1:], strict=False)], pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                ],
                schema.names,
            )

    source = documents.select("doc_id", "text", *carry)
    schema = StructType([source.schema[c] for c in ("doc_id", *carry)]).add("n_words", LongType())
    schema = schema.add("spans", ArrayType(ArrayType(LongType()))).add("items", ArrayType(StringType()))
    return source.mapInArrow(find, schema)


def words_covered(spans: Column) -> Column:
    """Number of words in any of the spans, which may overlap."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("end")),
        lambda seen, span: F.struct(
            (seen["total"] + F.greatest(F.lit(0), span[1] - F.greatest(span[0], seen["end"]))).alias("total"),
            F.greatest(seen["end"], span[1]).alias("end"),
        ),
        lambda seen: seen["total"],
    )


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    carry: Sequence[str] = (),
    window: int = WINDOW_WORDS,
    pass_windows: int = PASS_WINDOWS,
) -> DataFrame:
    """Words of each document that also stand in the benchmark: doc_id, the columns to carry, n_words, n_hit, items.

    Takes doc_id and text of the documents, item_id and text of the benchmark;
    other columns are ignored. Null texts have no words. A document's word is
    hit if it lies in an occurrence of a benchmark window. Items without an id
    count as hits but are not listed. Every row gives a row, repeated ones too.

    A benchmark of any size is searched in passes, so the driver and the tasks hold
    a bounded number of windows. Later passes keep only the documents that they hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    windows = written(item_windows(items, window), "benchmark-windows")
    passes = max(1, -(-(windows.agg(F.sum(F.size("items") + 1)).first()[0] or 0) // pass_windows))
    patterns = lambda number: build_patterns(windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == number).toArrow())
    if passes == 1:
        hits = search(documents, patterns(0), carry)
    else:
        # Rows may share an id, but the same id and text have the same hits.
        keyed = documents.withColumn("_same_text", F.sha2("text", 256))
        key = ["doc_id", "_same_text"]
        found = [written(search(keyed, patterns(n), key[1:]).where(F.size("spans") > 0).select(*key, "spans", "items").distinct(), "benchmark-overlap") for n in range(1, passes)]
        more = reduce(DataFrame.unionByName, found).groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("_spans"), F.flatten(F.collect_list("items")).alias("_items"))
        hits = search(keyed, patterns(0), [*carry, "_same_text"]).join(more, key, "left")
        for c in ("spans", "items"):
            hits = hits.withColumn(c, F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.array_distinct(F.concat(c, f"_{c}"))))
    return hits.select("doc_id", *carry, "n_words", words_covered("spans").alias("n_hit"), F.array_sort("items").alias("items"))
