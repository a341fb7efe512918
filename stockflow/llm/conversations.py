"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of turn.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, an assistant's last. The cheapest edits that lead
there are found by Knuth's lightest-derivation agenda. An item says that the first
k turns, edited, lead from one state of that order to another. It is derived from
two premises, the item one turn before and an edit of that turn, or from an item and
an inserted turn. An item weighs (cost, audit), the audit being the initials of its
edits. An edit never lowers a weight and keeps the order of two weights of one item,
so an item's first weight off the agenda is its lightest.

Long conversations are cut into pieces that any task can weigh from every state.
The same agenda then derives the whole from the pieces, each a premise like a turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.llm.tables import written

#: Turns of a piece.
PIECE_TURNS = 200
REROLE, DELETE, INSERT, KEEP_UNFINISHED = 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
SOUND_ENDS = (0, 3)
#: The state that a turn of each role leads to from each state.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {2: "user", 3: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

#: Faults of a turn, in the order in which they count.
BLANK, DUPLICATE, UNFINISHED = "b", "d", "t"
FAULT_NAMES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": UNFINISHED}

Weight = tuple[int, str]
#: The lightest weight of getting from one state to another.
Step = dict[tuple[int, int], Weight]
#: The number of steps taken and the state reached.
Item = tuple[int, int]
#: The item before, and the weight of the step or insertion that follows it.
Premise = tuple[Item, Weight]
Derivation = tuple[int, str, Premise | None]


@lru_cache(1024)
def turn_step(initial: str, fault: str) -> Step:
    """What each edit of a turn with this role initial and fault weighs."""
    step = {(state, state): (DELETE, "D") for state in STATES}
    if fault in (BLANK, DUPLICATE):
        return step
    extra = KEEP_UNFINISHED if fault == UNFINISHED else 0
    edits = [(state, after, REROLE, "R") for role in "ua" for state, after in NEXT[role].items()]
    edits += [(state, after, 0, "K") for state, after in NEXT.get(initial, {}).items()]
    for state, after, cost, edit in edits:  # keeping a turn is cheaper and comes last
        step[state, after] = cost + extra, edit
    return step


INSERTS: Step = {(state, after): (INSERT, "I") for role in "ua" for state, after in NEXT[role].items()}


def derive(steps: list[Step], start: int, inserts: Step, goals: tuple[int, ...]) -> tuple[dict[Item, Derivation], Item | None]:
    """Take items off the agenda, lightest first, until one of the goal states after the last step; without goals, until none is left.

    Returns the final items with their weights and premises, and the goal.
    """
    edges = [{state: [(after, *weight) for (before, after), weight in step.items() if before == state] for state in STATES} for step in (inserts, *steps)]
    agenda: list[tuple[int, str, Item, Premise | None]] = [(0, "", (0, start), None)]
    final: dict[Item, Derivation] = {}
    while agenda:
        cost, audit, item, premise = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit, premise
        done, state = item
        if done == len(steps) and state in goals:
            return final, item
        for then in (0, done + 1) if done < len(steps) else (0,):
            for after, more, edits in edges[then][state]:
                conclusion = (then or done, after)
                if conclusion not in final:
                    heappush(agenda, (cost + more, audit + edits, conclusion, (item, (more, edits))))
    return final, None


@lru_cache(20_000)
def piece_step(initials: str, faults: str) -> Step:
    """What getting from each state to each other weighs over a whole piece; pieces of equal roles and faults weigh the same."""
    steps = [turn_step(initial, fault) for initial, fault in zip(initials, faults)]
    found = {(start, item): weight for start in STATES for item, weight in derive(steps, start, INSERTS, ())[0].items()}
    return {(start, end): (cost, audit) for (start, (done, end)), (cost, audit, _) in found.items() if done == len(steps)}


def cheapest_way(pieces: list[Step]) -> list[tuple[int, Weight]]:
    """For each piece of a conversation, the state before it and the weight of its edits."""
    final, item = derive(pieces, 0, {}, SOUND_ENDS)
    way = []
    while premise := final[item][2]:
        item, weight = premise
        way.append((item[1], weight))
    return way[::-1]


def apply_edits(state: int, audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns of a piece after its edits."""
    repaired, turns = [], zip(roles, texts)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = NEXT[role[0]][state]
        else:
            state = 3 if state == 2 else 2
            role = ROLES[state]
        repaired.append({"role": role, "text": text})
    return repaired


def rows_of(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, len(batch), at_once):
            yield from batch.slice(first, at_once).to_pylist()


def map_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], columns: str, at_once: int = 500) -> DataFrame:
    """What a function makes of each task's rows in turn; only at_once rows are held at a time."""
    schema = StructType.fromDDL(columns)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in function(rows_of(batches)):
            held.append(row)
            if len(held) == at_once:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held = []
        yield pa.RecordBatch.from_pylist(held, arrow)

    return df.mapInArrow(run, schema)


def conversation_pieces(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, in pieces of bounded length.

    Returns conv_id, piece (rising within a conversation), roles, texts, faults
    and initials of the turns, first_turn, last_turn and turns, the number of
    different turn numbers.
    """
    space = r"\x20\x09-\x0D"
    source = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(f"[^{space}]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(F.col("text").rlike(rf"[^{space}.!?][{space}]*\z"), UNFINISHED)
        .otherwise("-")
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    # Ranges of turns, so that a very long conversation is dealt to many tasks.
    ordered = source.withColumn("copy", F.row_number().over(copies)).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        piece, number = None, 0
        for row in rows:
            if piece is None or piece["conv_id"] != row["conv_id"] or len(piece["roles"]) == PIECE_TURNS:
                if piece:
                    yield piece
                number += 1
                piece = {"conv_id": row["conv_id"], "piece": (row["part"] << 32) + number, "roles": [], "texts": [], "faults": "", "initials": "", "turns": 0}
            piece["roles"].append(row["role"])
            piece["texts"].append(row["text"])
            piece["faults"] += row["fault"]
            piece["initials"] += row["role"][:1] or " "
            if row["turn"] is not None:
                piece.setdefault("first_turn", row["turn"])
                piece["turns"] += row["turn"] != piece.get("last_turn")
                piece["last_turn"] = row["turn"]
        if piece:
            yield piece

    kind = source.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, piece bigint, roles array<string>, texts array<string>, faults string, initials string, first_turn bigint, last_turn bigint, turns bigint"
    return map_rows(ordered.select("conv_id", "turn", "role", "text", fault.alias("fault"), F.spark_partition_id().alias("part")), cut, columns, 50)


def in_order(pieces: DataFrame) -> DataFrame:
    """Bring the pieces of each conversation to one task, one after the other."""
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")


def cheapest_edits(pieces: DataFrame) -> DataFrame:
    """The edits of each piece by which its conversation becomes sound at the lowest cost: piece, state before it, cost and audit.

    Takes conv_id, piece, initials and faults. A task holds these of one
    conversation at a time, which is a few bytes a turn.
    """

    def weigh(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(rows, itemgetter("conv_id")):
            own = list(group)
            steps = [piece_step(piece["initials"], piece["faults"]) for piece in own]
            for piece, (state, (cost, audit)) in zip(own, cheapest_way(steps), strict=True):
                yield {"piece": piece["piece"], "state": state, "cost": cost, "audit": audit}

    return map_rows(in_order(pieces.select("conv_id", "piece", "initials", "faults")), weigh, "piece bigint, state int, cost bigint, audit string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's turns after the cheapest repair, in pieces of bounded length.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are taken
    by their number, those without one first, and then by role and text. A null role
    or text counts as one space. A turn is blank, or else a duplicate if its role
    and text came before, or else unfinished if its text doesn't end a sentence.
    Blank and duplicate turns must go; unfinished ones cost extra if they stay.
    Of equally cheap repairs, the one whose audit sorts first is taken.

    Returns the columns of conversation_pieces without the texts, with cost, audit
    and repaired, the role and text of every turn that is left or inserted.
    """
    pieces = written(conversation_pieces(turns), "pieces")
    # The list of edits grows with the conversations, so it is not for broadcasting.
    edited = pieces.join(cheapest_edits(pieces).hint("merge"), "piece")

    def apply(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {"repaired": apply_edits(row["state"], row["audit"], row["roles"], row["texts"])}

    kind = pieces.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, piece bigint, faults string, initials string, first_turn bigint, last_turn bigint, turns bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>"
    return map_rows(edited, apply, columns, 50)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of repair_conversations: its faults, the repair's cost and audit, and a digest of what is left.

    gaps counts the turn numbers missing between the first and the last, and
    illegal the neighbouring turns that can't follow each other. The digest is
    taken turn by turn, so no conversation's text is ever held whole.
    """

    def report(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            found, audits, before, between = Counter(), [], "", b""
            first_turn = last_turn = None
            digest = sha256()
            for piece in group:
                found.update({name: piece["faults"].count(fault) for name, fault in FAULT_NAMES.items()})
                initials = before + piece["initials"]
                found["illegal"] += sum(left + right not in LEGAL_PAIRS for left, right in pairwise(initials))
                before = initials[-1]
                if piece["turns"]:
                    first_turn = piece["first_turn"] if first_turn is None else first_turn
                    found["turns"] += piece["turns"] - (piece["first_turn"] == last_turn)
                    last_turn = piece["last_turn"]
                found["cost"] += piece["cost"]
                audits.append(piece["audit"])
                for turn in piece["repaired"]:
                    digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                    between = b"\n"
            gaps = 0 if last_turn is None else last_turn - first_turn + 1 - found["turns"]
            counts = {name: found[name] for name in (*FAULT_NAMES, "illegal", "cost")}
            yield {"conv_id": conv_id, "gaps": gaps, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()} | counts

    kind = repaired.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    return map_rows(in_order(repaired), report, columns)
