"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a set of five-word shingles, weighted by how often each occurs.
Every shingle sends arrivals to the signature's registers in a Poisson process
whose rate is its weight, and a register keeps the shingle that came first. Two
documents agree in a register with their probability Jaccard similarity.
Arrivals are only followed until all registers are filled.

Links are judged by the Jaccard similarity of the sets without weights, so
documents that repeat shingles get a second signature in which all weights are 1.

Documents that agree in a whole band of registers are compared with the band's
hubs by their exact Jaccard similarity, and the links form the classes. Pairs of
large bands that this leaves open are found by their rarest shingles: two sets
can only be similar if they share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.tables import written
from stockflow.llm.textbytes import LOWER, Block, SpanHashes, blocks, mix, window_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8, 20 bands of 4 registers miss 3 pairs in 100,000.
BANDS = 20
BAND_REGISTERS = 4
#: Members of a band that all its other members are compared with at once.
HUBS = 3

#: Shingles are counted in so many cells to tell rare ones from common ones; shared cells cost time, but lose nothing.
COUNT_CELLS = 1 << 20
#: Shingle sets that a task sorts at once.
SORTED_SETS = 500

_STEP = 0xD1342543DE82EF95


def shingles(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of every distinct shingle, by row; then each row's word count and a hash of its words in order.

    Letters A-Z count as lower case. A text of fewer words is one shingle.
    """
    block.data = LOWER[block.data]
    found = words(block)
    hashes = SpanHashes(block.data).of(found.start, found.end)
    first = np.cumsum(found.per_row) - found.per_row
    spoken = np.flatnonzero(found.per_row)
    keys = np.zeros(len(block), np.uint64)
    if len(spoken):
        place = (np.arange(len(hashes)) - first[found.row]).astype(np.uint64)
        keys[spoken] = np.add.reduceat(mix(hashes + mix(place + np.uint64(1))), first[spoken])
    windows = window_hashes(hashes, size)
    whole = found.row[: len(windows)] == found.row[size - 1 :] if len(windows) else np.zeros(0, bool)
    short = spoken[found.per_row[spoken] < size]
    rows = np.concatenate([found.row[: len(windows)][whole], short])
    values = np.concatenate([windows[whole], keys[short]])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    return rows[at], values[at], np.diff(np.append(at, len(rows))), found.per_row, keys


def signatures(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures of weighted sets given as (row, value, weight) entries; rows without entries hold zeros."""
    result = np.zeros((rows, registers), np.uint64)
    total = np.bincount(row, weight, rows)
    # By this time, each register has been reached with high probability.
    limit = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    while len(row):
        keys, times, values = [], [], []
        active = np.arange(len(row))
        time = np.zeros(len(row))
        arrival = 0
        while len(active):
            draw = mix(value[active] + np.uint64(arrival * _STEP % 2**64))
            time = time - np.log(((draw >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0**40) / weight[active]
            early = time < limit[row[active]]
            active, time, draw = active[early], time[early], draw[early]
            keys.append(row[active] * registers + (draw & np.uint64(0xFFFFFF)).astype(np.int64) % registers)
            times.append(time)
            values.append(value[active])
            arrival += 1
        keys, times, values = np.concatenate(keys), np.concatenate(times), np.concatenate(values)
        order = np.argsort(-times)
        filled = np.zeros(rows * registers, bool)
        filled[keys] = True
        result.ravel()[keys[order]] = values[order]  # the last one written came first
        # Rows with a register that nothing has reached yet are followed for twice as long.
        late = ~filled.reshape(rows, registers).all(1)
        again = late[row]
        row, value, weight = row[again], value[again], weight[again]
        limit = limit * 2
    return result


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """One hash per row and band, different for each band."""
    parts = found.reshape(len(found), bands, found.shape[1] // bands)
    keys = np.zeros(parts.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for i in range(parts.shape[2]):
        keys = mix(keys * np.uint64(_STEP) + parts[:, :, i])
    return keys


def document_bands(documents: DataFrame, bands: int = BANDS, registers: int = BAND_REGISTERS) -> DataFrame:
    """doc_id, n_words, text_key (equal for texts of equal words) and bands of every document.

    Texts that repeat a shingle have the bands of both signatures. For all
    others, the two are the same.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row, value, weight, n_words, keys = shingles(block)
            found = band_keys(signatures(row, value, weight, len(block), bands * registers), bands)
            repeats = np.bincount(row, weight > 1, len(block)) > 0
            again = repeats[row]
            place = np.cumsum(repeats) - 1
            plain = signatures(place[row[again]], value[again], np.ones(again.sum()), int(repeats.sum()), bands * registers)
            found = np.insert(found, np.flatnonzero(repeats) + 1, band_keys(plain, bands), axis=0)
            edges = pa.array(np.append(0, np.cumsum(1 + repeats)) * bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(n_words, pa.int64()),
                    pa.array(keys.view(np.int64)),
                    pa.ListArray.from_arrays(edges, pa.array(found.ravel().view(np.int64))),
                ],
                ["doc_id", "n_words", "text_key", "bands"],
            )

    source = documents.select("doc_id", "text")
    return source.mapInArrow(sign, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words bigint, text_key bigint, bands array<bigint>")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id and shingles, the distinct shingles' hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row, value, *_ = shingles(block)
            edges = np.searchsorted(row, np.arange(len(block) + 1))
            values = pa.array(value.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values)], ["doc_id", "shingles"]
            )

    source = documents.select("doc_id", "text")
    return source.mapInArrow(collect, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, shingles array<bigint>")


def hubs_met(members: DataFrame, hubs: int = HUBS) -> DataFrame:
    """The hubs that each member of a band is to be compared with: a and met, a list of ids.

    Takes key, id, rank, the number of texts that id meets in all its bands, and
    class. Hubs have the highest ranks: of near copies of one text, the text
    itself resembles the others most. Members of one class need no link. Each
    task passes on a band's best candidates only, so no band is gathered anywhere.
    Near copies meet the same hubs in many bands, and have such a list once.
    """
    best = Window.partitionBy("key").orderBy(F.desc("rank"), F.desc("id"))
    chosen = members.withColumn("place", F.row_number().over(best)).where(F.col("place") <= hubs)
    chosen = chosen.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "class"))).alias("hubs"))
    own = F.struct("rank", "id")
    above = F.filter("hubs", lambda hub: (F.struct(hub["rank"], hub["id"]) > own) & (hub["class"] != F.col("class")))
    met = members.join(chosen, "key").select(F.col("id").alias("a"), F.transform(above, lambda hub: hub["id"]).alias("met"))
    return met.where(F.size("met") > 0).distinct()


def hub_links(members: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Link the members of each band to its hubs: a and b. Takes what ``hubs_met`` takes."""
    return hubs_met(members, hubs).select("a", F.explode("met").alias("b")).distinct()


def similar_links(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links whose two shingle sets have at least the given Jaccard similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (
        links.join(left, "a")
        .join(right, "b")
        .withColumn("shared", shared)
        .where(F.col("shared") >= similarity * (F.size("left") + F.size("right") - F.col("shared")))
        .select("a", "b")
    )


def smaller(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for batch in batches for first in range(0, len(batch), rows))


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets have a shingle of each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in smaller(batches, SORTED_SETS):
            counts += np.bincount(batch.column("shingles").flatten().to_numpy() & (COUNT_CELLS - 1), minlength=COUNT_CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    found = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set, as many as a similar set must share one of: doc_id, size, shingle, place and few.

    A set of n shingles shares at least similarity * n with any similar one, and
    2 * similarity / (1 + similarity) * n with one that is no smaller. So
    few marks the still fewer shingles that suffice against larger sets. place
    counts the set's rarer shingles.
    """
    counts = shingle_counts(sets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, SORTED_SETS):
            shingles = batch.column("shingles")
            values, size = shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((values, counts[values & (COUNT_CELLS - 1)], row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            many, few = (size - np.ceil(share * size - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
            kept = place <= many[row]
            row, place, values = row[kept], place[kept], values[order][kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(size[row]), pa.array(values), pa.array(place), pa.array(place <= few[row])],
                ["doc_id", "size", "shingle", "place", "few"],
            )

    kind = sets.schema["doc_id"].dataType.simpleString()
    return sets.select("doc_id", "shingles").mapInArrow(choose, f"doc_id {kind}, size bigint, shingle bigint, place bigint, few boolean")


def open_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can be similar and of which one is outside the class of its band's hub: a and b.

    Takes key, id, rank and class. Bands of one class need no link, and in those
    with few members the hubs have met everyone.
    """
    bands = members.groupBy("key").agg(
        F.max(F.struct("rank", "id", "class"))["class"].alias("hub_class"), F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    mixed = members.join(bands.where((F.col("n") > HUBS + 1) & (F.col("low") != F.col("high"))), "key")
    left_open = mixed.groupBy(F.col("id").alias("doc_id")).agg(F.first("class").alias("class"), F.max(F.col("class") != F.col("hub_class")).alias("open"))
    left_open = written(left_open, "open")
    rare = written(rare_shingles(written(sets.join(left_open, "doc_id", "left_semi"), "shingles"), similarity).join(left_open, "doc_id"), "shingles")
    small = rare.where("few").select("shingle", F.col("place").alias("place_a"), F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("class").alias("class_a"), F.col("open").alias("open_a"))
    large = rare.select("shingle", F.col("doc_id").alias("b"), "place", "size", "class", "open")
    # From the rarest shingle that two sets share, no more than the rest of either can be shared.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    fits = (F.col("size_a") <= F.col("size")) & (most >= similarity / (1 + similarity) * (F.col("size_a") + F.col("size")) - 1e-6)
    return small.join(large, "shingle").where(fits & (F.col("class_a") != F.col("class")) & (F.col("open_a") | F.col("open"))).select("a", "b").distinct()


def with_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of bands with the classes that links have given them."""
    found = members.drop("class").join(classes.withColumnRenamed("component", "class"), "id", "left")
    return found.withColumn("class", F.coalesce("class", "id"))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id and n_words.

    class_id is the smallest doc_id of the class; a document without near
    duplicates is its own class. Takes doc_id and text; other columns are
    ignored. Texts without a word (null or empty) are never duplicates. Every
    row gives one row; rows that repeat a doc_id share its class.

    Equal texts are joined into one representative before any comparison, so
    a group of copies costs no more than one text. Each text is first compared
    with the hub of its most crowded band, then, where classes still differ, with
    the hubs of all its bands. Those that the links leave in another class than the
    first hub's are compared with hubs of their own, until that finds nothing new.
    All pairs that are then still open are compared if they share a rare shingle,
    as near duplicates do. So two of them can stay apart only if they never meet
    in a band.
    """
    signed = written(document_bands(documents), "signatures")
    texts = signed.where("n_words > 0").groupBy("text_key", "n_words").agg(F.min("doc_id").alias("id"), F.array_distinct(F.first("bands")).alias("bands"))
    keys = texts.select("id", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(keys.join(crowded, "key"), "bands")
    crowds = shared.groupBy("id").agg(F.sum("n").alias("rank"), F.max(F.struct("n", "key"))["key"].alias("home"))
    members = written(shared.select("key", "id", F.col("id").alias("class")).join(crowds, "id"), "bands")
    # The list of ids grows with the corpus, so it is not for broadcasting.
    candidates = crowds.select(F.col("id").alias("doc_id")).hint("merge")
    sets = written(shingle_sets(documents.select("doc_id", "text").join(candidates, "doc_id", "left_semi")), "shingles")

    # Near copies of one text meet in many bands. Most are linked in the most crowded one, and then need no link in the others.
    links = written(similar_links(hub_links(members.where("key = home"), 1), sets, similarity), "links")
    classes = connected_components(links)
    open_members = with_classes(members, classes)
    while True:
        new = written(similar_links(hub_links(open_members), sets, similarity), "links")
        if new.isEmpty():
            break
        links = links.unionByName(new)
        classes = connected_components(links)
        # A band's members outside its hub's class go on to a further comparison.
        placed = with_classes(open_members, classes)
        hubs = placed.groupBy("key").agg(F.max(F.struct("rank", "id", "class"))["class"].alias("hub_class"))
        open_members = written(placed.join(hubs, "key").where("class != hub_class").select("key", "id", "rank", "class"), "bands")

    new = written(similar_links(open_links(with_classes(members, classes), sets, similarity), sets, similarity), "links")
    if not new.isEmpty():
        classes = connected_components(links.unionByName(new))

    named = texts.select("text_key", "n_words", "id").join(classes, "id", "left").withColumn("id", F.coalesce("component", "id")).drop("component")
    return (
        signed.drop("bands")
        .join(named, ["text_key", "n_words"], "left")
        .select("doc_id", F.coalesce("id", "doc_id").alias("class_id"), "n_words")
    )
