"""Phrases and their quotient filters against brute-force versions. All texts are made up."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from aerocase.llm import phrases, quotient

SYLLABLES = "ka lo mi NE ru é 漢 x".split()


def sentences(seed, n):
    pick = random.Random(seed)
    fixed = ["over the river", "of the long road", "in the", "green stone"]
    return "".join(pick.choice(fixed if pick.random() < 0.4 else SYLLABLES) + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "!"]) for _ in range(n))


def expected(rows, least, longest, swallowed, most):
    counts, sizes = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {p: f for p, f in counts.items() if len(p) > 2 and f >= least}
    found = []
    for (lang, *words), a in often.items():
        within = lambda other: any(other[i : i + len(words)] == tuple(words) for i in range(1, len(other) - len(words) + 1))
        if any(100 * f >= swallowed * a for p, f in often.items() if p[0] == lang and len(p) > len(words) + 1 and within(p)):
            continue
        cuts = ((counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words)))
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, rows = collections.Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return rows


@pytest.mark.parametrize("least, longest, most", [(30, 4, 2000), (5, 3, 12)])
def test_against_brute_force(spark, least, longest, most):
    rows = [(lang, sentences(f"{lang}{i}", 300)) for lang in ("aa", "bb", None) for i in range(12)]
    rows += [("aa", None), ("bb", ""), ("cc", " \t\n"), ("dd", "one two"), ("aa", rows[0][1]), ("aa", "so " * 400)]
    frame = spark.createDataFrame([(t, x, "w", 1) for x, t in rows], "text string, lang string, words string, id int").repartition(4)
    got = [tuple(r) for r in phrases.find_phrases(frame, "text", "lang", least=least, longest=longest, most=most).collect()]
    assert sorted(got) == sorted(expected(rows, least, longest, 80, most)) and got


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string"), "text", "lang").collect() == []


@pytest.mark.parametrize("highest, shard_bits, rows", [(3, 8, 500), (70_000, 9, 60_000), ((1 << 32) - 1, 10, 5_000), (9, 16, 1)])
def test_filters_give_back_what_they_counted(highest, shard_bits, rows):
    layout = quotient.Layout.of(highest, shard_bits)
    numbers = np.random.default_rng(rows).integers(0, highest, (rows, 4), endpoint=True)
    numbers[rows // 3 : rows // 2] = numbers[: rows // 2 - rows // 3]
    want = collections.Counter(map(tuple, numbers.tolist() * 2))
    half = quotient.filters(layout, *quotient.counted(*layout.permuted(numbers), np.full(rows, 1, np.int64)))
    both = pa.Table.from_batches([half, half])
    got = {}
    for shard in set(both.column("shard").to_pylist()):
        mine = np.array(both.column("shard").to_pylist()) == shard
        left, right, counts = quotient.merged(layout, both.filter(pa.array(mine)))
        got |= dict(zip(map(tuple, layout.restored(left, right).tolist()), counts.tolist(), strict=True))
    assert got == want
