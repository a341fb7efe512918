"""Mix sources to target weights by balanced sampling (the cube method).

A source's target over its size says how often its documents are taken: the
whole part for all of them, the rest as a probability. The cube method turns
the probabilities into yes or no while it keeps the source's expected number of
words and of documents. It moves three undecided documents at a time along the
one direction that changes neither total, until one of them reaches 0 or 1.
Blocks of documents are decided in parallel. The few that a block cannot decide
meet in further rounds, and the last two of a source are settled by a final choice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import written
from stockflow.llm.textbytes import blocks, words

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BLOCK_DOCUMENTS = 4000


def source_targets(sizes: Sequence[float], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight, none above max_repeats times its own size.

    What a source cannot take goes to the others by their weights, again and
    again until none is above its limit.
    """
    limits = [max_repeats * size for size in sizes]
    targets = [0.0] * len(sizes)
    free, rest = set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= limits[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = limits[i]
            rest -= limits[i]
        free -= full
    return targets


def fly(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their sum by size stay; at most two are left between."""
    chances, draws = chances.tolist(), iter(())
    sizes = sizes.tolist()
    waiting = (i for i, chance in enumerate(chances) if 0 < chance < 1)
    active: list[int] = []
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            direction = (b - c, c - a, a - b)
            if a == b == c:
                direction = (1, -1, 0)
        elif len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            direction = (1, -1)
        else:
            return np.array(chances)
        ahead = back = np.inf
        for i, step in zip(active, direction, strict=True):
            if step:
                up, down = (1 - chances[i]) / abs(step), chances[i] / abs(step)
                ahead, back = min(ahead, up if step > 0 else down), min(back, down if step > 0 else up)
        draw = next(draws, None)
        if draw is None:
            draws = iter(rng.random(1024).tolist())
            draw = next(draws)
        move = ahead if draw * (ahead + back) < back else -back
        for i, step in zip(active, direction, strict=True):
            moved = chances[i] + move * step
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < chances[i] < 1]


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settle the last open chances.

    The open documents are left out, and the words that they owe come from the
    fewest left-out documents instead: each time the largest that fits.
    """
    undecided = (chances > 0) & (chances < 1)
    owed = float((sizes * chances)[undecided].sum())
    chances = np.where(undecided, 0.0, chances)
    for i in np.argsort(-sizes, kind="stable"):
        if chances[i] == 0 and 0 < sizes[i] <= owed:
            chances[i] = 1.0
            owed -= sizes[i]
    return chances


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("source"), pa.array(words(block).per_row, pa.int64())], ["doc_id", "source", "size"]
            )

    source = documents.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    return source.mapInArrow(measure, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, source string, size bigint")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, repeats.

    Takes doc_id, source and text; other columns are ignored. Sizes are counted
    in words; a null text has none. A null source is a source of its own and
    comes last in the order that gives sources their weights. Every row gives
    one row, repeated rows included. Runs on the same rows agree. One row per
    source is kept on the driver.
    """
    spark = documents.sparkSession
    sizes = written(document_sizes(documents), "document-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda row: (row.source is None, row.source or ""))
    targets = source_targets([row["size"] for row in found], [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    plan, most = [], 1
    for row, target in zip(found, targets, strict=True):
        ratio = min(max_repeats, target / row["size"]) if row["size"] else 0.0
        most = max(most, row["n"])
        plan.append((row.source, row["size"], target, int(ratio), ratio - int(ratio), -(-row["n"] // block_documents)))
    sources = spark.createDataFrame(plan, "source string, source_size bigint, target double, whole int, chance double, parts bigint").withColumnRenamed("source", "name")
    # One row per source, so the broadcast is as small as the list on the driver.
    open_rows = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    settled = []
    while True:
        last = most <= block_documents
        decided = open_rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts"))).groupBy("source", "part").applyInPandas(
            _decide(last), open_rows.schema
        )
        if last:
            settled.append(decided)
            break
        decided = written(decided, "source-mix")
        settled.append(decided.where("chance in (0, 1)"))
        most = 2 * -(-most // block_documents)
        open_rows = decided.where("chance not in (0, 1)").withColumn("parts", F.ceil(2 * F.col("parts") / block_documents))
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("repeats"))


def _decide(last: bool):
    def decide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # A fixed order, so that reruns agree.
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        sizes, chances = rows["size"].to_numpy(), rows["chance"].to_numpy()
        name = "" if key[0] is None or key[0] != key[0] else str(key[0])
        chances = fly(sizes, chances, np.random.default_rng([zlib.crc32(name.encode()), int(key[1]), len(rows)]))
        rows["chance"] = land(sizes, chances) if last else chances
        return rows.drop(columns="part")

    return decide
