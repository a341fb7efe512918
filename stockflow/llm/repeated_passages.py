"""Remove passages that occur anywhere else in the corpus, byte by byte.

Every string of 200 bytes that occurs twice is found by refining buckets of
text positions. Strings first fall into the bucket of one 50-byte gram inside
them, picked by its content, so that equal strings pick the same one. Buckets
with one member are finished. The others are refined in three levels by hashes
of the text around the gram: first all neighbouring strings
that share the gram at once, then, where those differ, pieces of a few strings,
and at last each string by itself. Only what is still undecided goes into the
next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import written
from stockflow.llm.textbytes import Block, SpanHashes, blocks, marked_bytes, mix

STRING_BYTES = 200
GRAM_BYTES = 50
#: Strings in a piece of a group.
PIECE_STRINGS = 16

#: What is known of a group of neighbouring strings: all occur elsewhere; each must be looked up; all occur elsewhere and others look them up.
REPEATED, OPEN, LENDING = 1, 2, 3


@dataclass
class Groups:
    """Neighbouring strings that picked the same gram: row, first and last start, the gram's place and bucket, and the group's bucket."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    gram: np.ndarray
    group: np.ndarray

    def pieces(self, chosen: np.ndarray, size: int, hashes: SpanHashes) -> Groups:
        """Cut the chosen groups into pieces of `size` strings by their distance from the gram.

        A piece's gram is what all strings at these distances have in common,
        which is nearly the whole string.
        """
        first, last, at = self.first[chosen], self.last[chosen], self.at[chosen]
        farthest = (at - first) // size
        count = farthest - (at - last) // size + 1
        farthest = np.repeat(farthest + np.cumsum(count) - count, count) - np.arange(count.sum())
        row, first, last, at = (np.repeat(column, count) for column in (self.row[chosen], first, last, at))
        first, last = np.maximum(first, at - farthest * size - size + 1), np.minimum(last, at - farthest * size)
        common = at - farthest * size
        gram = mix(hashes.of(common, common - size + 1 + STRING_BYTES) + farthest.astype(np.uint64))
        return Groups(row, first, last, at, gram, _group_hashes(hashes, first, last, at, size))


def _group_hashes(hashes: SpanHashes, first: np.ndarray, last: np.ndarray, at: np.ndarray, size: int = 0) -> np.ndarray:
    """Hashes that tell groups from each other, and pieces of each size from groups that are as small."""
    return mix(hashes.of(first, last + STRING_BYTES) + mix((at - first).astype(np.uint64) + np.uint64(size << 32)))


def string_groups(block: Block) -> tuple[Groups, SpanHashes]:
    """Group the starts of all strings of the block by the gram with the smallest hash, the leftmost if equal."""
    size, gram = STRING_BYTES, GRAM_BYTES
    hashes = SpanHashes(block.data)
    lengths = np.diff(block.bounds)
    count = len(block.data) - size + 1
    if count < 1 or lengths.max() < size:
        none = np.zeros(0, np.int64)
        return Groups(none, none, none, none, none.view(np.uint64), none.view(np.uint64)), hashes
    starts = np.arange(len(block.data) - gram + 1)
    grams = hashes.prefix[gram:] - hashes.prefix[:-gram]
    grams *= hashes.shift[: len(grams)]
    grams = mix(grams)
    smallest = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    reach, width = 1, size - gram + 1
    while reach < width:  # the least of ever more neighbours
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    picked = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings must end in the row they start in.
    whole = np.zeros(count + 1, np.int32)
    long = np.flatnonzero(lengths >= size)
    np.add.at(whole, block.bounds[long], 1)
    np.add.at(whole, block.bounds[long + 1] - size + 1, -1)
    whole = np.cumsum(whole[:-1]) > 0
    change = np.ones(count, bool)
    change[1:] = (picked[1:] != picked[:-1]) | (whole[1:] != whole[:-1])
    change[block.bounds[long]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], count) - 1
    first, last = first[whole[first]], last[whole[first]]
    at = picked[first]
    row = np.searchsorted(block.bounds, first, "right") - 1
    return Groups(row, first, last, at, grams[at], _group_hashes(hashes, first, last, at)), hashes


def _group_buckets(documents: DataFrame, pieces: bool) -> DataFrame:
    """gram, group, doc_id and n: how often each group, or piece of an undecided group, occurs in each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, hashes = string_groups(block)
            if pieces:
                found = found.pieces(_looked_up(block, found) >= OPEN, PIECE_STRINGS, hashes)
            keys = found.group ^ mix(found.row.astype(np.uint64) + np.uint64(1))
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.gram[first].view(np.int64)),
                    pa.array(found.group[first].view(np.int64)),
                    block.rows.column("doc_id").take(pa.array(found.row[first])),
                    pa.array(times, pa.int64()),
                ],
                ["gram", "group", "doc_id", "n"],
            )

    return documents.mapInArrow(find, f"gram bigint, group bigint, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n bigint")


def _states(buckets: DataFrame) -> DataFrame:
    """The groups of each document that share their gram with others: doc_id, groups and states."""
    crowded = buckets.groupBy("gram").agg(F.sum("n").alias("total")).where("total > 1").select("gram")
    shared = written(buckets.join(crowded, "gram"), "string-groups")
    groups = shared.groupBy("gram", "group").agg(F.sum("n").alias("total"), F.min("doc_id").alias("lender"))
    undecided = groups.where("total = 1").select("gram").distinct().withColumn("undecided", F.lit(True))
    states = shared.join(groups, ["gram", "group"]).join(undecided, "gram", "left")
    lends = F.col("undecided") & (F.col("doc_id") == F.col("lender"))
    state = F.when(F.col("total") == 1, OPEN).when(lends, LENDING).otherwise(REPEATED)
    pairs = states.select("doc_id", F.struct("group", state.cast("tinyint").alias("state")).alias("pair"))
    return pairs.groupBy("doc_id").agg(F.collect_list("pair").alias("pairs")).select("doc_id", F.col("pairs.group").alias("groups"), F.col("pairs.state").alias("states"))


def _looked_up(block: Block, found: Groups) -> np.ndarray:
    """State of each group, from the lists that came with the rows; 0 if its gram is unique."""
    lists = block.rows.column("groups")
    lengths = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
    keys = lists.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(len(block)), lengths).astype(np.uint64) + np.uint64(1))
    states = block.rows.column("states").flatten().to_numpy()
    if not len(keys):
        return np.zeros(len(found.row), np.int8)
    order = np.argsort(keys)
    keys, states = keys[order], states[order]
    own = found.group ^ mix(found.row.astype(np.uint64) + np.uint64(1))
    place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
    return np.where(keys[place] == own, states[place], 0)


def _results(block: Block, gone: np.ndarray) -> list[pa.Array]:
    """n_bytes, n_removed, n_spans and kept_sha256 of each row, given which bytes go."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[block.bounds[:-1]] = True
    opened = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
    digests = [hashlib.sha256(block.data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(block.bounds, block.bounds[1:], strict=False)]
    return [pa.array(np.diff(block.bounds), pa.int64()), pa.array(block.per_row(gone)), pa.array(block.per_row(opened)), pa.array(digests, pa.string())]


RESULT_COLUMNS = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
RESULT_TYPES = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _settle(marked: DataFrame) -> DataFrame:
    """Results of the documents without open groups; the others keep their text and lists for the next round."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, _ = string_groups(block)
            states = _looked_up(block, found)
            sure = (states == REPEATED) | (states == LENDING)
            gone = marked_bytes(len(block.data), found.first[sure], found.last[sure] + STRING_BYTES)
            waiting = np.zeros(len(block), bool)
            waiting[found.row[states >= OPEN]] = True
            own = pa.array(np.arange(len(block)), mask=~waiting)  # null for rows that are done
            later = [block.rows.column(c).take(own) for c in ("text", "groups", "states")]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *_results(block, gone), pa.array(waiting), *later], ["doc_id", *RESULT_COLUMNS, "waiting", "text", "groups", "states"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(settle, f"doc_id {kind}, {RESULT_TYPES}, waiting boolean, text string, groups array<bigint>, states array<tinyint>")


def _open_pieces(block: Block) -> tuple[Groups, np.ndarray, Groups, np.ndarray, SpanHashes]:
    """The groups and their states, and the pieces of the undecided ones and theirs."""
    found, hashes = string_groups(block)
    states = _looked_up(block, found)
    pieces = found.pieces(states >= OPEN, PIECE_STRINGS, hashes)
    return found, states, pieces, _looked_up(block, pieces), hashes


def _open_strings(waiting: DataFrame) -> DataFrame:
    """Every string of the undecided pieces: its bucket, doc_id and start in the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, _, pieces, states, hashes = _open_pieces(block)
            strings = pieces.pieces(states >= OPEN, 1, hashes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(strings.group.view(np.int64)),
                    block.rows.column("doc_id").take(pa.array(strings.row)),
                    pa.array(strings.first - block.bounds[strings.row], pa.int32()),
                ],
                ["string", "doc_id", "start"],
            )

    return waiting.mapInArrow(find, f"string bigint, doc_id {waiting.schema['doc_id'].dataType.simpleString()}, start int")


def _finish(waiting: DataFrame) -> DataFrame:
    """Results of the documents that had open groups, given the starts of their repeated strings."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, states, pieces, piece_states, _ = _open_pieces(block)
            whole, part = np.isin(states, (REPEATED, LENDING)), np.isin(piece_states, (REPEATED, LENDING))
            lists = block.rows.column("starts")
            lengths = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
            single = lists.flatten().to_numpy() + np.repeat(block.bounds[:-1], lengths)
            first = np.concatenate([found.first[whole], pieces.first[part], single])
            last = np.concatenate([found.last[whole], pieces.last[part], single])
            gone = marked_bytes(len(block.data), first, last + STRING_BYTES)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *_results(block, gone)], ["doc_id", *RESULT_COLUMNS])

    return waiting.mapInArrow(finish, f"doc_id {waiting.schema['doc_id'].dataType.simpleString()}, {RESULT_TYPES}")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes.

    Gives doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the bytes left). Takes doc_id and text; other columns are
    ignored. A byte goes if any 200-byte string over it starts anywhere else
    too, the same document included; all strings are judged on the input.
    Strings never span two documents. A null text is empty. doc_id must be unique.
    """
    documents = documents.select("doc_id", "text")
    states = _states(written(_group_buckets(documents, pieces=False), "string-groups"))
    settled = written(_settle(documents.join(states, "doc_id", "left")), "settled-texts")
    waiting = settled.where("waiting").select("doc_id", "text", "groups", "states")
    more = _states(written(_group_buckets(waiting, pieces=True), "string-pieces"))
    more = more.select("doc_id", F.col("groups").alias("more_groups"), F.col("states").alias("more_states"))
    waiting = waiting.join(more, "doc_id", "left").select(
        "doc_id",
        "text",
        *(F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.concat(c, f"more_{c}")).alias(c) for c in ("groups", "states")),
    )
    waiting = written(waiting, "waiting-texts")
    strings = written(_open_strings(waiting), "open-strings")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    starts = strings.join(repeated, "string").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    finished = _finish(waiting.join(starts, "doc_id", "left"))
    return settled.where("not waiting").select("doc_id", *RESULT_COLUMNS).unionByName(finished)
