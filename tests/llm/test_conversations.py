import random
import re
from hashlib import sha256
from itertools import groupby, product

import pytest

from stockflow.llm import conversations
from stockflow.llm.conversations import conversation_reports, repair_conversations

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, piece string, cost string"


def report(turns):
    """Faults and the cheapest repair of one conversation, by trying every edit of every turn and up to three inserted turns."""
    turns = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.strip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    best = None
    gaps = list(product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1))
    for edits in product(*[["D"] if fault in ("blank", "duplicate") else ["D", "K", "u", "a"] for fault in faults]):
        base = sum({"D": 2, "K": 0}.get(edit, 1) + 5 * (edit != "D" and fault == "truncated") for edit, fault in zip(edits, faults))
        for inserted in gaps:
            cost = base + 5 * len("".join(inserted))
            if best and cost > best[0]:
                continue
            audit, left = "I" * len(inserted[0]), [(role, "") for role in inserted[0]]
            for (_, role, text), edit, more in zip(turns, edits, inserted[1:]):
                audit += (edit if edit in "DK" else "R") + "I" * len(more)
                left += [] if edit == "D" else [(role if edit == "K" else edit, text)]
                left += [(new, "") for new in more]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in left)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, left
    names = {"u": "user", "a": "assistant"}
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": best[0],
        "audit": best[1],
        "repaired_sha256": sha256("\n".join(f"{names.get(role, role)}:{text}" for role, text in best[2]).encode()).hexdigest(),
    }


def rows(seed=3, conversations=60):
    """Made-up turns with every fault, unknown and missing roles, and missing or repeated numbers."""
    rng = random.Random(seed)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Well", "", None, " \n", "What?\n", "a.b", "é"]
    found = []
    for conv_id in [None, *range(conversations)]:
        found += [(conv_id, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
    return found


def reports(spark, turns):
    given = spark.createDataFrame([(*turn, "x", "y") for turn in turns], SCHEMA)
    return {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in conversation_reports(repair_conversations(given)).collect()}


@pytest.mark.parametrize("piece_turns", [1, 2, 200])
def test_reports_equal_a_search_through_all_edits(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    turns = rows()
    expected = {key: report([turn[1:] for turn in own]) for key, own in groupby(turns, key=lambda t: t[0])}
    assert reports(spark, turns) == expected


def test_a_long_conversation_is_repaired_as_its_parts_are(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i not in (1001, 2000)]
    found = reports(spark, turns)[1]
    assert (found["gaps"], found["illegal"], found["blank"]) == (2, 2, 0)
    # Two turns of one role follow each other twice; giving all between them to the other role costs more than two deletions.
    assert found["cost"] == 4
    assert found["audit"].count("D") == 2
    assert len(found["audit"]) == 2998


def test_no_turns(spark):
    assert reports(spark, []) == {}
