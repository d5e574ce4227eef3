"""Conversation repair against trying out all edits. All conversations are made up for the tests."""

import random
import re

from stockflow.llm import conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?\Z")


def all_edits(turns, faults, limit):
    """The least (cost, initials) of all edits up to a cost."""
    best = None

    def go(at, roles, cost, edits):
        nonlocal best
        if cost > limit:
            return
        if at == len(turns) and WELL_FORMED.match(roles):
            best = min(best or (cost, edits), (cost, edits))
        if at < len(turns):
            stay = cost + (faults[at] == "t")
            go(at + 1, roles, cost + 3, edits + "D")
            if faults[at] not in "bd":
                go(at + 1, roles + turns[at], stay, edits + "K")
                for role in "ua":
                    go(at + 1, roles + role, stay + 2, edits + "R")
        for role in "ua":
            go(at, roles + role, cost + 2, edits + "I")
    go(0, "", 0, "")
    return best


def test_the_search_finds_the_first_of_the_cheapest_edits(monkeypatch):
    rng = random.Random(6)
    for segment in (8, 1):  # with one, even short conversations are joined from segments
        monkeypatch.setattr(conversations, "SEGMENT", segment)
        for _ in range(250):
            n = rng.randint(0, 4)
            turns, faults = "".join(rng.choices("suax", k=n)), "".join(rng.choices("   tbd", k=n))
            found = conversations.repair(turns, faults)
            assert found == all_edits(turns, faults, found[0]), (turns, faults)


def test_long_conversations_cost_the_same_in_segments_of_any_size(monkeypatch):
    rng = random.Random(7)
    turns, faults = "".join(rng.choices("uuaas", k=60)), "".join(rng.choices("      tbd", k=60))
    found = []
    for segment in (3, 8, 40):
        monkeypatch.setattr(conversations, "SEGMENT", segment)
        found.append(conversations.repair(turns, faults))
    assert found[0] == found[1] == found[2]


def test_rows_with_nulls_repeats_ties_and_missing_turns(spark):
    turns = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "More"),
             (2, None, "system", "Be brief."), (2, 0, "assistant", " \n"), (2, 1, None, "Who?"), (None, 0, "user", None)]
    frame = spark.createDataFrame([(*t, "own") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    rows = {r.conv_id: r for r in conversations.repair_conversations(frame).collect()}
    assert len(rows) == 3
    assert tuple(rows[1])[1:] == (2, 0, 1, 1, 1, 6, "KKDD", "user:Hello.\nassistant:Hi.")
    assert tuple(rows[2])[1:] == (0, 1, 0, 0, 2, 7, "KDIR", "system:Be brief.\nuser:\nassistant:Who?")
    assert tuple(rows[None])[1:] == (0, 1, 0, 0, 0, 3, "D", "")
    assert conversations.repair_conversations(frame.limit(0)).count() == 0
