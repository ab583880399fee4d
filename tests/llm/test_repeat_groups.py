"""Repeated strings with all their places against brute force. All texts are made up."""

import collections
import random

import numpy as np
import pytest

from aerocase.llm import repeats


def _common(texts):
    low, high = min(texts), max(texts)
    return next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))


@pytest.mark.parametrize("scan", [repeats.SCAN_MEMBERS, 5])
def test_members_and_extents(monkeypatch, scan):
    monkeypatch.setattr(repeats, "SCAN_MEMBERS", scan)
    pick = random.Random(3)
    for _ in range(60):
        length = pick.choice([40, 60, 200])
        bases = [bytes(pick.choices(b"ab\0", k=400)) for _ in range(3)]
        group = np.array([pick.randrange(3) for _ in range(pick.randrange(2, 30))], np.int64)
        before, after = [], []
        for g in group:
            text = bytearray(bases[g])
            for _ in range(pick.randrange(4)):
                text[pick.randrange(400)] = pick.choice(b"ab\0")
            text[200 : 200 + repeats.GRAM] = b"g" * repeats.GRAM
            start, end = pick.choice([length - repeats.GRAM, pick.randrange(length - repeats.GRAM + 1)]), pick.choice([length, pick.randrange(repeats.GRAM, length + 1)])
            before.append(bytes(text[200 - start : 200])[::-1])
            after.append(bytes(text[200 : 200 + end]))
        want = set()
        for left in range(length - repeats.GRAM + 1):
            same = collections.defaultdict(set)
            for i, g in enumerate(group):
                if len(before[i]) >= left and len(after[i]) >= length - left:
                    same[g, before[i][:left], after[i][: length - left]].add(i)
            want |= {frozenset(s) for s in same.values() if len(s) > 1}
        found = collections.defaultdict(set)
        for rows in repeats.repeats_at_anchors(group, before, after, length):
            for repeat, member, left, right in rows.tolist():
                found[repeat, left, right].add(member)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, want))
        for (_, left, right), members in found.items():
            assert (left, right) == (_common([before[i] for i in members]), _common([after[i] for i in members]))


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 1])
def test_all_places_of_each_passage(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choices("abcdefghij é", k=n))
    passage = letters(700)
    near = passage[:300] + "#" + passage[301:]
    texts = {1: letters(90) + passage, 2: passage + letters(500), 3: near, 4: passage[150:420] + near[100:600], 5: letters(1000), 6: None, 7: "", 8: near, 9: "z" * 450}
    rows = [(k, t, "x", "y") for k, t in texts.items()]
    frame = spark.createDataFrame([*rows, rows[1]], "id long, text string, doc string, repeat string")
    raw = {k: (t or "").encode() for k, t in texts.items()}

    repeat = collections.defaultdict(set)
    for r in repeats.find_repeats(frame, "id", "text").collect():
        place = (r["key"], r["start"], r["end"])
        assert place not in repeat[r["repeat"]]
        repeat[r["repeat"]].add(place)
    passages = collections.defaultdict(set)
    for key, text in raw.items():
        for start in range(len(text) - 199):
            passages[text[start : start + 200]].add((key, start))
    held = collections.defaultdict(set)
    for places in repeat.values():
        (string,) = {raw[k][a:b] for k, a, b in places}
        assert len(places) > 1 and len(string) >= 200
        for at in range(len(string) - 199):
            held[string[at : at + 200]].add(frozenset((k, a + at) for k, a, _ in places))
    repeated = {p: frozenset(places) for p, places in passages.items() if len(places) > 1}
    assert held.keys() == repeated.keys()
    assert all(places in held[p] for p, places in repeated.items())


def test_no_documents(spark):
    assert repeats.find_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").collect() == []
