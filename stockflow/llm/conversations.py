"""Repair the structure of conversations with the fewest costly edits.

A well-formed conversation is an optional system turn and then user and assistant
turns in alternation, ending with an assistant's; an empty one is well-formed too.
Turns can be kept, given another role or deleted, and empty ones inserted. The
cheapest edits are found by iterative-deepening A*: a depth-first search that
tries edits in the order of their initials and gives up beyond a bound on the
cost, which rises until a path ends well-formed. States that failed with some
budget are remembered and not tried again with the same or less. As edits are
tried in order, the first path found is also the first in alphabetical order.

A long conversation is searched in segments, between each two states that it can
be in at their borders, and the cheapest segments are joined; so the time grows
with the conversation's length and not with its square.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the turns so far end in: nothing, a system, a user or an assistant turn; and what each allows next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
#: Costs of edits, and of leaving a truncated turn in. Blank and duplicate turns must be deleted.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns in a segment; conversations of up to two segments are searched whole.
SEGMENT = 8


def _search(turns: str, faults: str, state: int, goals: tuple[int, ...], last: bool, bound: float, failed: dict) -> tuple[str | None, float]:
    """The first path within ``bound`` in alphabetical order, or None and the
    lowest cost seen beyond the bound. ``failed`` has the budget that a state failed with."""
    ahead = [0]  # what the faults from each turn on cost at least
    for fault in reversed(faults):
        ahead.append(ahead[-1] + (DELETE if fault in "bd" else TRUNCATED if fault == "t" else 0))
    ahead.reverse()
    path, beyond = [], inf
    stack = [(0, state, 0, 0, "")]  # turn, state, cost, length of the path before, edit that led here
    while stack:
        at, state, cost, depth, edit = stack.pop()
        del path[depth:]
        path.append(edit)
        if cost + ahead[at] > bound:
            beyond = min(beyond, cost + ahead[at])
            continue
        if at == len(turns) and state in goals:
            return "".join(path), cost
        if failed.get((at, state), -1) >= bound - cost:
            continue
        failed[at, state] = bound - cost
        step, options = NEXT[state], []
        # Pushed in reverse, as the last one is tried first.
        if at < len(turns):
            loss = TRUNCATED if faults[at] == "t" else 0
            if faults[at] not in "bd":
                options.append((at + 1, next(s for r, s in step.items() if r != "s"), cost + REROLE + loss, "R"))
                if turns[at] in step:
                    options.append((at + 1, step[turns[at]], cost + loss, "K"))
        if at < len(turns) or last:
            options.append((at, next(s for r, s in step.items() if r != "s"), cost + INSERT, "I"))
        if at < len(turns):
            options.append((at + 1, state, cost + DELETE, "D"))
        stack += [(a, s, c, depth + 1, e) for a, s, c, e in options]
    return None, beyond


@lru_cache(100_000)
def cheapest_edits(turns: str, faults: str, state: int = START, goals: tuple[int, ...] = COMPLETE, last: bool = True) -> tuple[float, str]:
    """Cost and initials of the cheapest edits that lead from ``state`` to one of
    ``goals``: (D)elete, (I)nsert, (K)eep, (R)erole; an infinite cost if none do.
    ``turns`` has the first letter of each role and ``faults`` one of "bdt", or a
    space. Only the ``last`` segment ends with insertions, elsewhere they belong to
    the turn after them."""
    bound, failed = 0, {}
    # Deleting all turns, or all but a system turn, and inserting two is always enough where there is a way at all.
    while bound <= DELETE * len(turns) + 2 * INSERT + TRUNCATED:
        found, cost = _search(turns, faults, state, goals, last, bound, failed)
        if found is not None:
            return cost, found
        bound = cost
    return inf, ""


def repair(turns: str, faults: str) -> tuple[int, str]:
    """Cost and initials of a whole conversation's cheapest edits, the first in alphabetical order."""
    live, at = {START: (0, "")}, 0
    while len(turns) - at > 2 * SEGMENT:
        part = turns[at:at + SEGMENT], faults[at:at + SEGMENT]
        ways = [(goal, before[0] + cost, before[1] + edits) for state, before in live.items() for goal in NEXT
                for cost, edits in [cheapest_edits(*part, state, (goal,), False)] if cost < inf]
        live, at = {goal: min(w[1:] for w in ways if w[0] == goal) for goal in {w[0] for w in ways}}, at + SEGMENT
    return min((before[0] + cost, before[1] + edits) for state, before in live.items()
               for cost, edits in [cheapest_edits(turns[at:], faults[at:], state)])


def fault_of(role: str, text: str, seen: set) -> str:
    """The turn's first fault as "b" (blank), "d" (its role and text came before), "t"
    (does not end with a full stop, exclamation or question mark), else a space."""
    said = text.strip(" \t\n\v\f\r")
    fault = "b" if not said else "d" if (role, text) in seen else " " if said[-1] in ".!?" else "t"
    seen.add((role, text))
    return fault


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    out, rest, state = [], iter(rows), START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            if edit != "K":
                role = "assistant" if state == USER else "user"
            out.append((role, text))
            state = NEXT[state][role[0]]
    return out


SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, text string")


def _repaired(conv_id, rows: list[tuple]) -> tuple:
    numbers = {turn for turn, _, _ in rows if turn is not None}
    said, seen = [(role, text) for _, role, text in rows], set()
    turns, faults = "".join(role[:1] or " " for role, _ in said), "".join(fault_of(*turn, seen) for turn in said)
    cost, edits = repair(turns, faults)
    return (conv_id, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, edits,
            "\n".join(f"{role}:{text}" for role, text in apply_edits(said, edits)))


def repair_conversations(turns: DataFrame, batch_chars: int = 4_000_000) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): how many turn numbers are missing (``gaps``), how many turns are
    ``blank``, ``duplicate`` or ``truncated`` (the first of these counts), how many
    neighbouring roles do not fit (``illegal``), the ``cost`` of the cheapest edits,
    their initials (``audit``), and the repaired conversation as lines of
    ``role:text``.

    Turns are taken by number, those without one first, and by role and text where
    numbers repeat; repeated rows are duplicates. A null role or text counts as one
    space; rows without a ``conv_id`` form one conversation. Other columns are
    ignored; an empty table gives no rows. A conversation is one value of the
    result, so its text must fit into memory, as any document's does.
    """
    def run(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held, chars = [], 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(column, pa.string() if i > 6 else pa.int64()) for i, column in enumerate(zip(*held))],
                                              names=[field.split()[0] for field in SCHEMA.split(", ")])
        for conv_id, own in groupby(rows, lambda row: row[0]):
            held.append(_repaired(conv_id, [row[1:] for row in own]))
            chars += len(held[-1][-1]) + 100
            if chars > batch_chars:
                yield batch()
                held, chars = [], 0
        if held:
            yield batch()

    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SCHEMA))
