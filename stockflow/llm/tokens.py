"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word. Dynamic programming keeps, per character, the best score
so far and the number of pieces on that path, so the last entry is the count.
Equal scores are settled as unigram tokenizers settle them: the piece that
starts first wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Stands for a space in vocabulary pieces; every word starts with one.
SPACE = "▁"
#: A character without a piece of its own scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers at once; longer words are counted anew each time.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64


@dataclass
class Vocabulary:
    """Scored pieces; with byte_fallback an unknown character becomes one token per UTF-8 byte."""

    pieces: dict[str, float]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The scored pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, any(model.is_byte(i) for i in ids))


def default_vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCounts(dict):
    """Number of tokens of each word, counted when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown = min(vocabulary.pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback

    def __missing__(self, word: str) -> int:
        count = self.count(SPACE + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, word: str) -> int:
        scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        strange = [i for i, letter in enumerate(word) if letter not in self.single]
        if strange:
            return self.count_with_unknown(word, set(strange))
        reached = 0
        for last, (length, score) in self.automaton.iter(word):  # at each end, the longest piece comes first
            score += scores[last + 1 - length]
            if last == reached:
                reached += 1
            elif score <= scores[last + 1]:
                continue
            scores[last + 1], counts[last + 1] = score, counts[last + 1 - length] + 1
        return counts[-1]

    def count_with_unknown(self, word: str, strange: set[int]) -> int:
        """As count, where the characters at the given places have no piece of their own."""
        ending: dict[int, list[tuple[int, float]]] = {}
        for last, piece in self.automaton.iter(word):
            ending.setdefault(last, []).append(piece)
        # Score, tokens, and whether the path ends in an unknown character.
        paths: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for last, letter in enumerate(word):
            best = None
            for length, score in ending.get(last, ()):
                before = paths[last + 1 - length]
                if best is None or before[0] + score > best[0]:
                    best = before[0] + score, before[1] + 1, False
            if last in strange:
                score, count, after_unknown = paths[last]
                if best is None or score + self.unknown > best[0]:
                    cost = len(letter.encode("utf-8", "surrogatepass")) if self.byte_fallback else int(not after_unknown)
                    best = score + self.unknown, count + cost, True
            paths.append(best)
        return paths[-1][1]

    def of_text(self, text: str | None) -> int:
        """Tokens of a text cut at its spaces; 0 for a null or empty one."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:  # the text's own first space serves as the first word's
            del words[0]
        return sum(map(self.__getitem__, words))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and n_tokens of every document.

    Takes doc_id and text; other columns are ignored. Every row gives one row,
    repeated ones included. Null and empty texts have 0 tokens. The vocabulary
    is sent to every executor; it is a fixed list of some ten thousand pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                tokens = pa.array([counts.of_text(text) for text in part.column("text").to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "n_tokens"])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")
