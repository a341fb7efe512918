"""Byte-pair encoding and decoding of whole texts.

A byte pair that no token of the vocabulary holds is a forced boundary: no merge
ever crosses it. Texts are cut there, the fragments are encoded on their own, and
their tokens are joined. The most frequent such pairs are those of a letter and
the space behind it, so a text is first cut at its spaces. A fragment is cut into
words, and a word at the pairs of its own that no token holds. Most fragments are
common, so a worker keeps the tokens of those it has met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level tokenizers cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The place before a space that starts a word. What stands before it is cut into words the same way without the rest.
WORD_SPACE = re.compile(r"(?= \S)")
#: Fragments whose tokens a worker remembers at once; longer ones are encoded anew in each batch.
REMEMBERED_FRAGMENTS = 400_000
REMEMBERED_LENGTH = 64
#: Short fragments that are merged at once, which bounds the memory that a very long text takes.
JOINED_FRAGMENTS = 100_000
#: Rows that become one Arrow batch.
BATCH_ROWS = 500
#: The rank of pairs that don't merge.
NO_MERGE = np.int32((1 << 31) - 1)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printed]
    return {chr(byte): byte for byte in printed} | {chr(256 + i): byte for i, byte in enumerate(others)}


class BytePairs:
    """A byte-pair vocabulary, and the tokens of the fragments met so far.

    tokens has each token's bytes by id, merges the pairs of ids that merge and
    what they become, lowest rank first, and special the strings that are one
    token wherever they stand.
    """

    def __init__(self, tokens: list[bytes], merges: np.ndarray, special: dict[str, int]):
        self.tokens, self.merges, self.special = tokens, merges, special
        self.single = np.zeros(256, np.int32)
        self.joined = np.zeros((256, 256), bool)
        for i, token in enumerate(tokens):
            if i not in special.values():
                self.joined[list(token[:-1]), list(token[1:])] = True
                if len(token) == 1:
                    self.single[token[0]] = i
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], 1 << 62)
        self.rank = np.append(order.astype(np.int32), NO_MERGE)
        self.byte_ranks = self.pair_ranks(self.single[:, None], self.single)
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.forget()

    def __reduce__(self):
        return BytePairs, (self.tokens, self.merges, self.special)

    def forget(self) -> None:
        self.known = {mark: np.int32(i).tobytes() for mark, i in self.special.items()}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, NO_MERGE for pairs that don't merge."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[found] == pairs, self.rank[found], NO_MERGE)

    def merge(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Merge the bytes of all fragments at once: per byte, the token that starts there or -1.

        first marks the fragments' first bytes. In each pass, every fragment merges
        its pair of lowest rank, wherever that stands; of overlapping pairs, as in a
        run of one letter, the leftmost.
        """
        found = np.full(len(data), -1, np.int32)
        place, ids = np.arange(len(data), dtype=np.int32), self.single[data]
        ranks = np.full(len(data), NO_MERGE)
        ranks[:-1] = np.where(first[1:], NO_MERGE, self.byte_ranks[data[:-1], data[1:]])
        while len(ids):
            starts = np.flatnonzero(first)
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            whole = lowest == NO_MERGE
            found[place[whole]] = ids[whole]
            at = np.flatnonzero((ranks == lowest) & ~whole)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.merges[ranks[at], 2]
            whole[at + 1] = True
            at = np.cumsum(~whole, dtype=np.int32)[at] - 1
            place, ids, first, ranks = place[~whole], ids[~whole], first[~whole], ranks[~whole]
            changed = np.concatenate([at, at[~first[at]] - 1])
            ranks[changed] = NO_MERGE
            changed = changed[changed + 1 < len(ids)]
            changed = changed[~first[changed + 1]]
            ranks[changed] = self.pair_ranks(ids[changed], ids[changed + 1])
        return found

    def learn(self, parts: list[str], words: list[str]) -> dict[str, bytes]:
        """The tokens of parts that consist of the given words, in the same order, each cut at its forced boundaries."""
        if not words:
            return dict.fromkeys(parts, b"")
        data = np.frombuffer("".join(parts).encode("utf-8"), np.uint8)
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds, starts = (characters[np.cumsum([0, *map(len, texts)])] for texts in (parts, words))
        del characters
        first = np.ones(len(data), bool)
        first[1:] = ~self.joined[data[:-1], data[1:]]
        first[starts[:-1]] = True
        found = self.merge(data, first)
        ends = (4 * np.append(0, np.cumsum(found >= 0))[bounds]).tolist()
        tokens = found[found >= 0].tobytes()
        return {part: tokens[start:end] for part, start, end in zip(parts, ends, ends[1:])}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of texts, four bytes each; none for a null or empty one."""
        if len(self.known) > REMEMBERED_FRAGMENTS:
            self.forget()
        known = self.known
        parts = [self.fragments(text) if text else [] for text in texts]
        new = set().union(*parts).difference(known)
        # Long fragments may repeat words, which are then merged once. Those without a space before them are cut on their own.
        cut = {part: self.words.findall(part) for part in new if len(part) > REMEMBERED_LENGTH or not WORD_SPACE.match(part)}
        words = list({word for own in cut.values() for word in own})
        tokens = self.learn(words, words)
        known.update((part, b"".join([tokens[word] for word in own])) for part, own in cut.items())
        # The others start with the space of a word, so they are cut into the same words when joined.
        short = list(new.difference(cut))
        for first in range(0, len(short), JOINED_FRAGMENTS):
            some = short[first : first + JOINED_FRAGMENTS]
            known.update(self.learn(some, self.words.findall("".join(some))))
        found = [b"".join([known[part] for part in text]) for text in parts]
        for part in cut:
            if len(part) > REMEMBERED_LENGTH:
                del known[part]
        return found

    def fragments(self, text: str) -> list[str]:
        """A text cut at its special tokens, which stand alone, and at the spaces that start a word."""
        found, first = [], 0
        for mark in self.marks.finditer(text) if self.marks else ():
            found += [*WORD_SPACE.split(text[first : mark.start()]), mark[0]]
            first = mark.end()
        return found + WORD_SPACE.split(text[first:])


def read_byte_pairs(path: str) -> BytePairs:
    """The vocabulary, merges and special tokens of a byte-level tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids, letters = content["model"]["vocab"], byte_letters()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(letters[letter] for letter in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"])
    return BytePairs(tokens, np.array([(ids[left], ids[right], ids[left + right]) for left, right in pairs]), special)


def default_byte_pair_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(documents: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """doc_id and ids, the token ids of every whole text.

    Takes doc_id and text; other columns are ignored. Every row gives one row,
    repeated ones included. Null and empty texts have no ids. The vocabulary is
    sent to every executor; it is a fixed list of some ten thousand tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                found = shared.value.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def joined_texts(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text of each row's tokens; bytes that form no character become U+FFFD."""
    bounds = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    taken = tokens.take(ids.flatten())
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :][bounds] if len(taken) else bounds
    data = taken.buffers()[2] if len(taken) else pa.py_buffer(b"")
    texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.tobytes()), data)
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([text.decode("utf-8", "replace") for text in texts.view(pa.large_binary()).to_pylist()], pa.large_string())
    return texts


def decode_texts(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """The given rows of doc_id and ids, and the text that the ids stand for; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                texts = joined_texts(tokens, part.column("ids")).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])

    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(decode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
