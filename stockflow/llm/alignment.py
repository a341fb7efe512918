"""Alignment of the tokens that two tokenizers make of the same texts.

The places where tokens of both end cut a text into groups. What a range of bytes
tells about them is a fragment: a list of groups of which the first may have begun
earlier and the last may go on. Two neighbouring fragments become one by joining the
last group of the first with the first group of the second. This is associative, so
the ranges of a very long text are aligned in different tasks and composed in a tree.

How many documents link two ids is counted over all of them. Documents are kept in
blocks of bounded size with one list of the id pairs that occur in them, so only the
blocks' pairs are shuffled to be counted, not every document's.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm.byte_pairs import BATCH_ROWS, REMEMBERED_FRAGMENTS, REMEMBERED_LENGTH, BytePairs
from stockflow.llm.tables import written

#: Longer texts are aligned in ranges of so many bytes.
RANGE_BYTES = 1 << 16
#: Fragments composed at once on each level of the tree.
FAN = 8
#: Text of the documents that share a list of id pairs.
BLOCK_BYTES = 1 << 24
#: No piece holds a space behind another character, so texts can be cut here.
PIECE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class Pieces:
    """A SentencePiece model whose pieces hold spaces at their start only, and the ids of the fragments met so far."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        names = [self.processor.id_to_piece(i) for i in ids]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.known: dict[str, bytes | None] = {}

    def __reduce__(self):
        return Pieces, (self.model,)

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of texts that start with a space, four bytes each; None where the pieces don't spell the text.

        The model itself adds the space that every text starts with.
        """
        if len(self.known) > REMEMBERED_FRAGMENTS:
            self.known = {}
        known = self.known
        parts = [PIECE_SPACE.split(text[1:]) for text in texts]
        new = list({part for text in parts for part in text}.difference(known))
        for part, ids in zip(new, self.processor.encode(new, num_threads=1)):
            spelled = b"".join(map(self.tokens.__getitem__, ids)) == f" {part}".encode()
            known[part] = array("i", ids).tobytes() if spelled or not part else None
        found = []
        for text in parts:
            ids = [known[part] for part in text]
            found.append(None if None in ids else b"".join(ids))
        for part in new:
            if len(part) > REMEMBERED_LENGTH:
                del known[part]
        return found


def default_piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> Pieces:
    with open(path, "rb") as file:
        return Pieces(file.read())


@dataclass
class Fragment:
    """Token ids a and b of neighbouring groups, and how many each group has of them; the first and last group are open."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        sizes = []
        for left, right in ((self.a_sizes, other.a_sizes), (self.b_sizes, other.b_sizes)):
            sizes.append(np.concatenate([left[:-1], [left[-1] + right[0]], right[1:]]))
        return Fragment(np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]), *sizes)


NOTHING = Fragment(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64))


def fragment_of(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The groups of tokens that end at the given bytes, with an open one after the last common end."""
    common = np.flatnonzero(np.isin(a_ends, b_ends, assume_unique=True))
    a_bounds = np.concatenate([[0], common + 1, [len(a)]])
    b_bounds = np.concatenate([[0], np.searchsorted(b_ends, a_ends[common]) + 1, [len(b)]])
    return Fragment(a, b, np.diff(a_bounds), np.diff(b_bounds))


class Aligner:
    """Two tokenizers and tables of their tokens' bytes and printed ids."""

    def __init__(self, first: BytePairs, second: Pieces):
        self.first, self.second = BytePairs(first.tokens, first.merges, {}), second
        self.lengths = [np.array([len(token) for token in side.tokens]) for side in (first, second)]
        # Each id as printed inside a group and at the end of its side of the group.
        printed = [f"{i}{mark}" for side, end in ((first, "|"), (second, ";")) for i in range(len(side.tokens)) for mark in (",", end)]
        self.printed = pa.array([text.encode() for text in printed], pa.large_binary())

    def __reduce__(self):
        return Aligner, (self.first, self.second)

    def align(self, texts: list[str], low: list[int], high: list[int]) -> list[Fragment | None]:
        """The fragments of the tokens that end after byte low and up to byte high; None where the tokens don't spell the text.

        Each text starts with the space that both tokenizers put first.
        """
        found = []
        for first, last, *ids in zip(low, high, self.first.encode(texts), self.second.encode(texts)):
            if None in ids:
                found.append(None)
                continue
            a, b = (np.frombuffer(side, np.int32) for side in ids)
            ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, (a, b))]
            inside = [slice(*np.searchsorted(side, [first, last], "right")) for side in ends]
            found.append(fragment_of(a[inside[0]], b[inside[1]], ends[0][inside[0]], ends[1][inside[1]]))
        return found

    def digests(self, whole: Fragment, groups: np.ndarray) -> list[str]:
        """Digests of the printed groups of documents that follow each other and have so many groups each."""
        a_before, b_before = (np.cumsum(sizes) for sizes in (whole.a_sizes, whole.b_sizes))
        a_last, b_last = np.zeros(len(whole.a), np.int64), np.zeros(len(whole.b), np.int64)
        a_last[a_before - 1] = b_last[b_before - 1] = 1
        codes = np.zeros(len(whole.a) + len(whole.b), np.int64)
        codes[np.arange(len(whole.a)) + np.repeat(b_before - whole.b_sizes, whole.a_sizes)] = 2 * whole.a.astype(np.int64) + a_last
        codes[np.arange(len(whole.b)) + np.repeat(a_before, whole.b_sizes)] = 2 * (whole.b.astype(np.int64) + len(self.first.tokens)) + b_last
        text = self.printed.take(pa.array(codes))
        tokens = np.append(0, a_before + b_before)[np.append(0, np.cumsum(groups))]
        ends = np.frombuffer(text.buffers()[1], np.int64)[tokens] if len(codes) else tokens
        data = memoryview(text.buffers()[2] or b"")
        return [sha256(data[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:])]


def distinct_ids(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, how often each occurs, and how many each group has."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
    return keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=len(sizes))


def linked_pairs(whole: Fragment, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id pair and number of links of every pair that shares a group; groups tells how many each document has."""
    a, a_times, a_sizes = distinct_ids(whole.a, whole.a_sizes)
    b, b_times, b_sizes = distinct_ids(whole.b, whole.b_sizes)
    # Each id of a group's first side meets all ids of its second side.
    partners = np.repeat(b_sizes, a_sizes)
    left = np.repeat(np.arange(len(a)), partners)
    starts = np.cumsum(partners) - partners
    right = np.arange(len(left)) - np.repeat(starts - np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes), partners)
    document = np.repeat(np.repeat(np.arange(len(groups)), groups), a_sizes * b_sizes)
    pair, times = a[left] << 32 | b[right], a_times[left] * b_times[right]
    order = np.lexsort((pair, document))
    document, pair, times = document[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (pair[1:] != pair[:-1]))[: len(pair)])
    return document[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """Parts of a text of about so many bytes: what must be encoded to know its tokens, and the bytes of that in which its own tokens end.

    A part may end inside a word. That word is then encoded for both parts, but no
    word is cut more than once, so no text is encoded more than twice.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    plain = (data > 32) & (data < 127)
    cuts = np.concatenate([[0], np.flatnonzero((data[1:-1] == 32) & plain[:-2] & plain[2:]) + 1, [len(data)]])
    borders = np.arange(size, len(data), size)
    word, first = np.unique(np.searchsorted(cuts, borders, "left") - 1, return_index=True)
    borders, starts, ends = borders[first], cuts[word], cuts[word + 1]
    found = []
    for low, high, start, end in zip([0, *borders], [*borders, len(data)], [0, *starts], [*ends, len(data)]):
        found.append((data[start:end].tobytes().decode(), int(low - start), int(high - start)))
    return found


class Block:
    """Aligned documents that share one list of id pairs."""

    def __init__(self, aligner: Aligner, number: int):
        self.aligner, self.number, self.size = aligner, number, 0
        self.rows: list[pa.RecordBatch] = []
        self.pairs: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, fragments: list[Fragment | None], size: int) -> None:
        """Take documents that begin and end in this block; None stands for one without tokens."""
        self.size += size
        whole = [found or NOTHING for found in fragments]
        groups = np.array([len(found.a_sizes) - 1 for found in whole])  # both tokenizers end with the text, so the open group is empty
        joined = Fragment(*(np.concatenate(parts) for parts in zip(*((f.a, f.b, f.a_sizes[:-1], f.b_sizes[:-1]) for f in whole))))
        document, pair, times = linked_pairs(joined, groups)
        edges = np.searchsorted(document, np.arange(len(whole) + 1))
        columns = {
            "doc_id": doc_ids,
            "n_a": pa.array([len(found.a) for found in whole], pa.int64()),
            "n_b": pa.array([len(found.b) for found in whole], pa.int64()),
            "n_groups": pa.array(groups),
            "groups_sha256": pa.array(self.aligner.digests(joined, groups), pa.string()),
            "times": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(times)),
        }
        self.rows.append(pa.RecordBatch.from_pydict(columns))
        self.pairs.append(pair)

    def batch(self) -> pa.RecordBatch:
        """All rows: links has the place of each of a document's pairs in the list, which the last row holds with the pairs' documents."""
        pairs, places, documents = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        rows = pa.Table.from_batches(self.rows).combine_chunks()
        times = rows.column("times").combine_chunks()
        rows = rows.append_column("links", pa.ListArray.from_arrays(times.offsets, pa.array(places.astype(np.int32))))
        rows = rows.append_column("block", pa.array(np.full(len(rows), self.number)))
        for name, values in (("pairs", pairs), ("documents", documents)):
            rows = rows.append_column(name, pa.array([None] * (len(rows) - 1) + [values], pa.list_(pa.int64())))
        return rows.combine_chunks().to_batches()[0]


FRAGMENT = "a array<int>, b array<int>, a_sizes array<bigint>, b_sizes array<bigint>"


def fragment_columns(fragments: list[Fragment | None]) -> list[pa.Array]:
    kinds = {"a": pa.int32(), "b": pa.int32(), "a_sizes": pa.int64(), "b_sizes": pa.int64()}
    return [pa.array([found and getattr(found, name) for found in fragments], pa.list_(kind)) for name, kind in kinds.items()]


def fragments_of(rows: pa.RecordBatch | pa.Table) -> list[Fragment | None]:
    columns = [rows.column(name) for name in ("a", "b", "a_sizes", "b_sizes")]
    return [Fragment(*(value.values.to_numpy() for value in row)) if row[0].is_valid else None for row in zip(*columns)]


def long_fragments(documents: DataFrame, aligner: Aligner, shared) -> DataFrame:
    """One fragment for each of the given long texts, aligned in ranges and composed in a tree: doc_id, a, b, a_sizes and b_sizes."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                parts = byte_ranges(" " + batch.column("text")[row].as_py(), RANGE_BYTES)
                own = batch.select(["row", "doc_id"]).take(pa.array([row] * len(parts)))
                columns = [*own.columns, pa.array(range(len(parts)), pa.int32()), *(pa.array(values) for values in zip(*parts))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "part", "text", "low", "high"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 50):
                part = batch.slice(first, 50)
                found = shared.value.align(*(part.column(name).to_pylist() for name in ("text", "low", "high")))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *fragment_columns(found)], ["row", "doc_id", "part", "a", "b", "a_sizes", "b_sizes"])

    def compose(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        found = fragments_of(parts)
        whole = None if None in found else sum(found, NOTHING)
        first = parts.slice(0, 1)
        part = pa.array([first.column("part")[0].as_py() // FAN], pa.int32())
        return pa.Table.from_arrays([first.column("row"), first.column("doc_id"), part, *fragment_columns([whole])], parts.column_names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    ranges = rows.mapInArrow(cut, f"row bigint, doc_id {kind}, part int, text string, low bigint, high bigint")
    columns = f"row bigint, doc_id {kind}, part int, {FRAGMENT}"
    fragments = written(ranges.repartition("row", "part").mapInArrow(align, columns), "fragments")
    while not fragments.where("part > 0").isEmpty():
        fragments = written(fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(compose, columns), "fragments")
    return fragments.drop("row", "part")


def align_tokens(documents: DataFrame, first: BytePairs, second: Pieces) -> DataFrame:
    """How the tokens of two tokenizers align in every whole text, and how common their links are.

    Takes doc_id and text; other columns are ignored. Both tokenizers put a space
    before the text and take special tokens as plain text. Every row gives one row
    and counts as one document, also where doc_ids repeat. Null and empty texts,
    and those that the tokens of either side don't spell, have no tokens.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    share a group), n_best (links as common as the most common one of their first
    id), count_sum (the documents that have the link, summed over links) and
    groups_sha256, a digest of the ids of all groups.
    """
    aligner = Aligner(first, second)
    shared = documents.sparkSession.sparkContext.broadcast(aligner)
    source = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") >= RANGE_BYTES

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block = Block(shared.value, number)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                rows = batch.slice(start, BATCH_ROWS)
                if "text" in rows.schema.names:
                    texts = rows.column("text").to_pylist()
                    sizes = [len(text.encode()) + 1 for text in texts]
                    there = [i for i, text in enumerate(texts) if text]
                    found: list[Fragment | None] = [None] * len(texts)
                    for i, fragment in zip(there, block.aligner.align([" " + texts[i] for i in there], [0] * len(there), [sizes[i] for i in there])):
                        found[i] = fragment
                    size = sum(sizes)
                else:
                    found = fragments_of(rows)
                    size = 3 * sum(len(fragment.a) for fragment in found if fragment)
                block.add(rows.column("doc_id"), found, size)
                if block.size >= BLOCK_BYTES:
                    yield block.batch().select(names)
                    number += 1
                    block = Block(shared.value, number)
        if block.rows:
            yield block.batch().select(names)

    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times", "pairs", "documents"]
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"block bigint, doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>, times array<bigint>, pairs array<bigint>, documents array<bigint>"
    long = long_fragments(source.where(is_long), aligner, shared)
    aligned = written(source.where(~is_long).mapInArrow(blocks, columns).unionByName(long.mapInArrow(blocks, columns)), "aligned")

    listed = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "found"))
    listed = listed.select(F.col("block").alias("of"), "place", F.col("found.pairs").alias("pair"), "found.documents")
    totals = listed.groupBy("pair").agg(F.sum("documents").alias("total"))
    # An id has no more partners than the other vocabulary has ids.
    best = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.withColumn("best", F.col("total") == best)
    counted = listed.join(totals.hint("merge"), "pair").select("of", "place", "total", "best")

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        place = counts.column("place").to_numpy()
        total[place], best[place] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        links, times = (rows.column(name).combine_chunks() for name in ("links", "times"))
        edges = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        places, often = links.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [pa.array(np.diff(np.append(0, np.cumsum(values))[edges])) for values in (often, often * best[places], often * total[places])]
        return pa.Table.from_arrays([*(rows.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")), *sums, rows.column("groups_sha256")], results)

    results = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return (
        aligned.drop("pairs", "documents")
        .groupBy("block")
        .cogroup(counted.groupBy("of"))
        .applyInArrow(score, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
    )
