"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, fed with
letter trigrams, predicts whether a text's language has that bit set. Decoding
adds up each classifier's loss against every codeword and takes the language
with the least; a text whose two best codewords are almost as near is flagged
as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.llm.textbytes import LOWER, Block, blocks

UNDETERMINED = "und"
#: Training rows taken per language, at most; smaller languages are used whole.
TRAINING_ROWS = 4000
#: Hashed trigram features.
BUCKETS = 1 << 15
#: Least difference of the two best languages' probabilities for a clear decision.
CLEAR_MARGIN = 0.2

#: ASCII letters in lower case and all bytes of other characters; anything else is a space.
_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)
_ANY_LETTER = regex.compile(r"\p{L}")


def trigram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the rows' letter trigrams, in order, and each row's first entry."""
    letters = _LETTERS[block.data].astype(np.uint32)
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(len(block) + 1, np.int64)
    grams = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    held = (letters[1:-1] != 32) & ((letters[:-2] != 32) | (letters[2:] != 32))
    for edge in block.bounds[1:-1]:  # trigrams never span two rows
        held[max(0, edge - 2) : edge] = False
    places = np.flatnonzero(held)
    grams = grams[places] * np.uint32(0x9E3779B1) >> np.uint32(32 - 15)
    return grams.astype(np.int64), np.searchsorted(places, block.bounds)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 bits per language.

    Up to five languages get every way to split them in two. More get the best
    of 200 fixed random codes: that with the largest least distance between rows.
    """
    if languages <= 5:
        splits = range(1, 2 ** max(1, languages - 1))
        return np.array([[1 if language and split >> (language - 1) & 1 else -1 for split in splits] for language in range(languages)])
    rng, best = np.random.default_rng(7), None
    length = 8 * int(np.ceil(np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, length))
        if (np.abs(code.sum(0)) == languages).any():
            continue
        nearest = (length - (code @ code.T - 2 * length * np.eye(languages))).min() / 2
        if best is None or nearest > best[0]:
            best = nearest, code
    return best[1]


@dataclass
class LanguageModel:
    """Trigram weights of one classifier per bit, and the codeword of each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def probabilities(self, block: Block) -> np.ndarray:
        """One row per text with the probability of each language."""
        grams, first = trigram_buckets(block)
        count = np.maximum(1, np.diff(first))
        margins = np.empty((len(block), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
            margins[:, bit] = np.diff(sums[first])
        # Neighbouring trigrams repeat each other's evidence, so it grows with the root of their number.
        margins *= (2 / np.sqrt(count))[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        return odds / odds.sum(1, keepdims=True)


def fit_language_model(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on the text and lang columns of the given rows.

    Uses at most about training_rows texts of each language, picked by a hash
    of doc_id; trigrams are counted on the executors.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1, BUCKETS), np.float32))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, training_rows / sizes[lang]))))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in blocks(batches):
            grams, first = trigram_buckets(block)
            for lang, a, b in zip(block.rows.column("lang").to_pylist(), first, first[1:], strict=False):
                # Each text counts alike, however long it is.
                counts.setdefault(lang, np.zeros(BUCKETS))
                if b > a:
                    np.add.at(counts[lang], grams[a:b], 1 / (b - a))
        for lang, values in counts.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(values[used])], ["lang", "bucket", "weight"])

    totals = sample.mapInArrow(count, "lang string, bucket bigint, weight double").groupBy("lang", "bucket").agg(F.sum("weight").alias("weight"))
    shares = np.zeros((len(languages), BUCKETS))
    for lang, bucket, weight in totals.collect():  # at most BUCKETS rows per language
        shares[languages.index(lang), bucket] = weight
    shares = (shares + 1e-3) / (shares + 1e-3).sum(1, keepdims=True)
    code = codewords(len(languages))
    sides = [[shares[bits == side].mean(0) if (bits == side).any() else np.ones(BUCKETS) / BUCKETS for side in (1, -1)] for bits in code.T]
    return LanguageModel(languages, code, np.log([plus / minus for plus, minus in sides]).astype(np.float32))


def identify_language(documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ()) -> DataFrame:
    """The language of every document: doc_id, the columns to carry, lang_pred, score and ambiguous.

    Only the text is looked at. A text that is null or has no letter is `und`
    with score 0. score is the probability of the chosen language; ambiguous
    texts have a second language nearly as likely.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for block in blocks(batches):
            lettered = block.per_row((_LETTERS[block.data] != 32) & (block.data < 128)) > 0
            for row in np.flatnonzero(~lettered & (np.diff(block.bounds) > 0)):
                text = block.data[block.bounds[row] : block.bounds[row + 1]].tobytes().decode("utf-8", "replace")
                lettered[row] = _ANY_LETTER.search(text) is not None
            if not model.languages:
                lettered[:] = False
                chances = np.zeros((len(block), 1))
            else:
                chances = model.probabilities(block)
            best = np.where(lettered, chances.argmax(1), len(names) - 1)
            ordered = np.sort(chances, 1)
            ambiguous = lettered & (ordered[:, -1] - (ordered[:, -2] if ordered.shape[1] > 1 else 0) < CLEAR_MARGIN)
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.rows.column(c) for c in ("doc_id", *carry)),
                    pa.array(names[best], pa.string()),
                    pa.array(np.where(lettered, ordered[:, -1], 0.0)),
                    pa.array(ambiguous),
                ],
                schema.names,
            )

    source = documents.select("doc_id", "text", *carry)
    schema = StructType([source.schema[c] for c in ("doc_id", *carry)]).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return source.mapInArrow(predict, schema)
