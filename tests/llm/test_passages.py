"""Repeated word passages against a brute-force version. All texts are made up."""

import random
import re

import pytest

from aerocase.llm import passages

WORDS = [f"w{i}" for i in range(40)]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def expected(rows, length):
    """Each row's words, and the places of those that an earlier document's windows cover."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("-inf") if key is None else key for key, _ in rows]
    first = {}
    for key, words in zip(order, split, strict=True):
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(key, first.get(window, key))
    found = []
    for key, words in zip(order, split, strict=True):
        gone = {i + j for i in range(len(words) - length + 1) if first[tuple(words[i : i + length])] < key for j in range(length)}
        found.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


@pytest.mark.parametrize("group", [passages.GROUP_WINDOWS, 50])
def test_against_brute_force(spark, monkeypatch, group):
    """Also when a task sends its windows in small groups."""
    monkeypatch.setattr(passages, "GROUP_WINDOWS", group)
    shared, long = prose(1, 60), prose(2, 5000)
    rows = [
        (5, shared), (3, "start " + shared + " end"), (9, shared), (9, shared), (9, "another text of one key " + shared[40:]),
        (4, None), (6, ""), (7, " \n\t "), (8, "é 漢字 😀 x " * 20), (10, "é\n漢字\t😀 x  " * 30), (None, shared[:90]),
        (11, long), (12, long[:4000] + " middle " + long[4000:]), (-2, "same " * 40), (13, "same " * 30), (14, prose(3, 12)), (15, prose(3, 12)),
        (16, prose(3, 13)), (17, prose(3, 13)), *((k, prose(k, 9) + " " + shared[:120] + " " + prose(-k, 9)) for k in range(20, 60)),
    ]
    frame = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id long, text string, key string, doc string").repartition(5)
    got = passages.remove_known_passages(frame, "doc_id", "text").collect()
    removed = lambda r: sum(s["end"] - s["start"] for s in r["spans"])
    assert all(a["end"] < b["start"] for r in got for a, b in zip(r["spans"], r["spans"][1:], strict=False))
    have = sorted((str(r["key"]), r["n_words"], removed(r), r["kept"]) for r in got)
    assert have == sorted((str(k), *e) for (k, _), e in zip(rows, expected(rows, 13), strict=True))


def test_no_documents(spark):
    assert passages.remove_known_passages(spark.createDataFrame([], "doc_id int, text string"), "doc_id", "text").collect() == []
