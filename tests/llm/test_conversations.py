"""Conversation repair against a search over all edits. All conversations are made up."""

import heapq
import itertools
import re

import pytest

from aerocase.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def searched(turns):
    """The cheapest audit by trying edits in order of cost, then letters; roles are checked only at the end."""
    queue = [(0, "", "", 0)]
    while True:
        cost, audit, roles, i = heapq.heappop(queue)
        if i == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        if len(roles) > len(turns) + 3:
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", roles + role, i))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", roles, i + 1))
            if fault not in (1, 2):
                cost += fault == 3
                heapq.heappush(queue, (cost, audit + "K", roles + role, i + 1))
                for other in "ua":
                    heapq.heappush(queue, (cost + 2, audit + "R", roles + other, i + 1))


def coded(turns):
    return bytes("-sua".index(role) * 4 + fault for role, fault in turns)


@pytest.mark.parametrize("faults, most", [((0, 1), 3), ((0, 3), 3), ((0,), 4)])
def test_edits_against_search(faults, most):
    for n in range(most + 1):
        for turns in itertools.product(itertools.product("sua-", faults), repeat=n):
            assert conversations.cheapest_edits(coded(turns)) == searched(turns), turns


def test_long_conversation_repeats_the_edits_of_its_parts():
    cost, audit = conversations.cheapest_edits(coded([("u", 3), ("a", 0), ("a", 0)] * 30_000))
    assert cost == 30_000 * 3 and audit == "KKIK" * 30_000


def test_summaries_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "because \n"),
        (3, None, "tool", None), (3, None, None, "Hm."), (3, 7, "assistant", "Yes!"),
        (4, 3, "user", " \t "), (None, 1, "user", "A null key."), (5, 2, "assistant", "Late."), (5, 1, "user", "Early?"),
    ]
    frame = spark.createDataFrame(rows, "key long, turn int, role string, text string").repartition(3)
    summaries, turns = conversations.repair_conversations(frame, "key", "turn", "role", "text")
    got = {r["key"]: tuple(r)[1:] for r in summaries.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (4, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 2, 5, "RDK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        repaired.setdefault(r["key"], []).append(f"{r['role']}:{r['text']}")
    assert repaired == {
        1: ["system:Be kind.", "user:Why?", "assistant:So."],
        2: ["user:Why?", "assistant:because \n"],
        3: ["user:Hm.", "assistant:Yes!"],
        None: ["user:A null key.", "assistant:"],
        5: ["user:Early?", "assistant:Late."],
    }


def test_no_rows(spark):
    frame = spark.createDataFrame([], "key long, turn int, role string, text string")
    summaries, turns = conversations.repair_conversations(frame, "key", "turn", "role", "text")
    assert summaries.collect() == turns.collect() == conversations.digest_turns(turns).collect() == []
