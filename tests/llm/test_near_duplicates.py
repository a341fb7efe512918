import random

import numpy as np

from stockflow.llm.components import connected_components
from stockflow.llm.near_duplicates import hub_links, hubs_met, near_duplicates, signatures
from tests.llm.corpus import WORD, documents, sentence, texts


def classes(rows, similarity=0.8):
    """Classes by comparing all pairs of texts."""
    sets = {}
    for i, text in enumerate(rows):
        words = WORD.findall((text or "").lower())
        if words:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    names = {i: i for i in range(len(rows))}
    for i in sets:
        for j in sets:
            if j < i and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                low, high = sorted((names[i], names[j]))
                names = {k: low if name == high else name for k, name in names.items()}
    return names


def test_classes_match_all_pairs(spark):
    rng = random.Random(4)
    rows = texts()
    # A chain in which only neighbours are near copies, and a crowd whose members resemble one text but not each other.
    chain = sentence(rng, 120).split(" ")
    for _ in range(6):
        rows.append(" ".join(chain))
        chain = chain[8:] + sentence(rng, 8).split(" ")
    whole = sentence(rng, 200).split(" ")
    rows.append(" ".join(whole))
    for _ in range(40):
        copy = list(whole)
        for at in rng.sample(range(200), 4):
            copy[at] = sentence(rng, 1) + "x"
        rows.append(" ".join(copy))
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(rows)
    assert len(found) == len(rows)


def test_near_copies_in_a_crowd_that_shares_a_template(spark):
    rng = random.Random(7)
    template = sentence(rng, 174)
    rows = []
    for _ in range(250):
        own = sentence(rng, 30).split(" ")
        rows.append(f"{template} {' '.join(own)}")
        rows.append(f"{template} {' '.join(own[:13])} {sentence(rng, 17)}")
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(rows)


def test_copies_that_repeat_a_passage(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(10):
        text, passage = sentence(rng, 90), sentence(rng, 14)
        rows += [f"{text} {passage}", " ".join([text, *[passage] * 50])]
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(rows) == {i: i - i % 2 for i in range(20)}


def test_repeated_and_missing_rows(spark):
    twice = documents(spark, ["a b c d e f", None])
    assert sorted((r.doc_id, r.class_id) for r in near_duplicates(twice.union(twice)).collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert near_duplicates(twice.limit(0)).count() == 0


def test_members_that_share_many_bands_meet_their_hubs_once(spark):
    for size in (40, 80):
        # Each id has its own class, except that the two highest ones share theirs.
        rows = [(key, i, i, min(i, size - 2)) for key in range(20) for i in range(size)]
        members = spark.createDataFrame(rows, "key bigint, id bigint, rank bigint, class bigint")
        assert hubs_met(members).count() == size - 2
        hubs = range(size - 3, size)
        assert {tuple(r) for r in hub_links(members).collect()} == {(a, b) for a in range(size - 2) for b in hubs if b > a}


def test_signatures_estimate_probability_jaccard():
    registers = 4096
    left, right = {1: 1.0, 2: 2.0, 3: 5.0}, {2: 2.0, 3: 1.0, 4: 4.0}
    entries = [(row, value, weight) for row, side in enumerate((left, right)) for value, weight in side.items()]
    row, value, weight = (np.array(column) for column in zip(*entries, strict=True))
    found = signatures(row, value.astype(np.uint64) * np.uint64(977), weight, 3, registers)
    every = set(left) | set(right)
    expected = sum(
        1 / sum(max(left.get(other, 0) / left[one], right.get(other, 0) / right[one]) for other in every) for one in set(left) & set(right)
    )
    assert abs((found[0] == found[1]).mean() - expected) < 0.04
    assert not found[2].any()


def test_components(spark):
    links = [(1, 2), (3, 2), (3, 4), (4, 5), (5, 6), (10, 11), (11, 10), (7, 7), (20, 12), (20, 13), (21, 13)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(2, 7), 1), 11: 10, 13: 12, 20: 12, 21: 12}
