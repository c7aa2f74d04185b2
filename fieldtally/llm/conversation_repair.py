"""Repair the turn structure of damaged conversations at the least cost.

A well-formed conversation has an optional system turn, then pairs of a user and
an assistant turn. A repair keeps, deletes, renames or inserts turns. It is found
as the lightest derivation of a weighted deduction system: an item says that the
first turns are dealt with and where the conversation then stands; joined with an
edit of the next turn it gives the next item. Items wait on an agenda ordered by
cost and, for equal costs, by the letters of their edits. As both only grow with
every step, an item is final when it leaves the agenda, and the search ends with
the first complete conversation.

Long conversations are derived in blocks, one search for each state a block can
start in, and the blocks' derivations are joined, so that work grows in proportion
to the turns.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs; a truncated turn that isn't deleted costs ``TRUNCATED`` more.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one search covers.
BLOCK = 256

_SPACE = " \t\n\x0b\x0c\r"
#: States after: nothing, the system turn, a user turn, an assistant turn; and where a role leads from each.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_COMPLETE = (_EMPTY, _ASSISTANT)


def _new_role(state: int) -> str:
    """The role that a renamed or inserted turn gets."""
    return "a" if state == _USER else "u"


def _derived(roles: str, faults: str, start: int, complete: bool) -> dict[int, tuple[int, str]]:
    """The lightest (cost, edits) to each state after all turns; only to the best complete one if ``complete``."""
    agenda, final = [(0, "", 0, start)], set()
    ends: dict[int, tuple[int, str]] = {}
    while agenda:
        cost, edits, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        role = _new_role(state)
        if i == len(roles):
            if not complete or state in _COMPLETE:
                ends[state] = cost, edits
                if complete:
                    return ends
        else:
            heapq.heappush(agenda, (cost + DELETE, edits + "D", i + 1, state))
            if faults[i] not in "bd":
                more = TRUNCATED if faults[i] == "t" else 0
                if roles[i] in _NEXT[state]:
                    heapq.heappush(agenda, (cost + more, edits + "K", i + 1, _NEXT[state][roles[i]]))
                heapq.heappush(agenda, (cost + more + RENAME, edits + "R", i + 1, _NEXT[state][role]))
        heapq.heappush(agenda, (cost + INSERT, edits + "I", i, _NEXT[state][role]))
    return ends


def lightest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) of the cheapest repair; of equally cheap ones, the first by letter.

    ``roles`` has the first letter of each turn's role, ``faults`` a letter for
    each turn: b(lank) and d(uplicate) must go, t(runcated) may stay at a price.
    """
    reached = {_EMPTY: (0, "")}
    for first in range(0, max(len(roles), 1), BLOCK):
        part, last = slice(first, first + BLOCK), first + BLOCK >= len(roles)
        joined: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in reached.items():
            for end, (more, rest) in _derived(roles[part], faults[part], start, last).items():
                joined[end] = min(joined.get(end, (cost + more, edits + rest)), (cost + more, edits + rest))
        reached = joined
    return min(reached.values())


def repaired_turns(roles: str, edits: str) -> list[tuple[int | None, str | None]]:
    """(number of the old turn, new role) for each turn after the repair; null where there is none."""
    turns, i, state = [], 0, _EMPTY
    for edit in edits:
        if edit != "D":
            role = roles[i] if edit == "K" else _new_role(state)
            name = None if edit == "K" else {"u": "user", "a": "assistant"}[role]
            turns.append((None if edit == "I" else i, name))
            state = _NEXT[state][role]
        i += edit != "I"
    return turns


_REPAIR = "struct<cost: long, audit: string, illegal: long, turns: array<struct<row: int, role: string>>>"


def _repair(roles: pa.Array, faults: pa.Array) -> pa.Array:
    out = []
    for own, wrong in zip(roles.to_pylist(), faults.to_pylist()):
        cost, edits = lightest_repair(own, wrong)
        illegal = sum(own[i:i + 2] not in ("su", "ua", "au") for i in range(len(own) - 1))
        out.append({"cost": cost, "audit": edits, "illegal": illegal,
                    "turns": [{"row": row, "role": role} for row, role in repaired_turns(own, edits)]})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
                                    ("turns", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))]))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text, ...)``, with its faults and its repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text
    seen earlier) and ``truncated`` (no . ! or ? at the end) count turns by their
    first fault; ``illegal`` counts neighbours whose roles don't follow each other.
    ``cost`` and ``audit`` describe the cheapest repair, and ``repaired`` is the
    conversation after it, an array of role and text.

    Turns are taken in order of ``turn``, nulls first, then of role and text. A
    null text is blank; a null or unknown role has to be renamed or deleted. Rows
    with a null conv_id are one conversation. Other columns are ignored; an empty
    table gives an empty result. A conversation is read whole, like a text, so it
    must fit into a task's memory.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ending = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE)), -1, 1)
    fault = (F.when(ending == "", "b").when(F.col("nth") > 1, "d").when(ending.isin(".", "!", "?"), "-").otherwise("t"))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("nth", F.row_number().over(same))
            .select("conv_id", F.struct("turn", "role", "text", "nth", fault.alias("fault"),
                                        F.when(initial == "", " ").otherwise(initial).alias("initial")).alias("row"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")))
    faults = F.array_join("rows.fault", "")
    known = F.array_compact("rows.turn")
    found = rows.select("conv_id", "rows", known.alias("known"), faults.alias("faults"),
                        F.arrow_udf(_repair, _REPAIR)(F.array_join("rows.initial", ""), faults).alias("repair"))
    gaps = F.array_max("known") - F.array_min("known") + 1 - F.size(F.array_distinct("known"))
    count = lambda letter: F.length(F.regexp_replace("faults", f"[^{letter}]", "")).cast("long")
    old = lambda turn: F.get("rows", turn["row"])
    turn = lambda t: F.struct(F.coalesce(t["role"], old(t)["role"]).alias("role"),
                              F.coalesce(old(t)["text"], F.lit("")).alias("text"))
    return found.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("b").alias("blank"),
                        count("d").alias("duplicate"), count("t").alias("truncated"), "repair.illegal", "repair.cost",
                        "repair.audit", F.transform("repair.turns", turn).alias("repaired"))
