"""Lines that differ only by a number in a fixed phrase. All lines are made up."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from aerocase.llm import line_dedup

PHRASE = "Order {} was shipped to the customer on the same working day"


def classes(lines):
    """Smallest line of each class of lines linked by at most two edits, for lines that have a partner."""
    first = {x: x for x in lines}

    def root(x):
        while first[x] != x:
            x = first[x]
        return x

    for a, b in itertools.combinations(sorted(first), 2):
        if line_dedup.within_edits(a.encode(), b.encode()):
            low, high = sorted((root(a), root(b)))
            first[high] = low
    groups = {}
    for x in first:
        groups.setdefault(root(x), set()).add(x)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("crowd", [5, 40])
def test_crowds_against_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "MEETING_ROWS", crowd)
    pick = random.Random(crowd)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    lines = {PHRASE.format(number(12)) for _ in range(60)} | {f"{number(9)} is the number of your parcel today" for _ in range(40)}
    lines |= {PHRASE.format(number(3)) for _ in range(30)} | {f"Order {number(10)} was sent back by some other customer" for _ in range(30)}
    for line in sorted(lines)[::4]:
        at = pick.randrange(len(line))
        lines |= {line[:at] + "x" + line[at + 1 :], line[:at] + line[at + 1 :], line + "é", "y" + line[:at] + "z" + line[at:]}
    frame = spark.createDataFrame([(x,) for x in sorted(lines)], "text string").repartition(4)
    named = frame.withColumn("line", F.xxhash64("text")).join(line_dedup.near_lines(frame, "text"), "line").collect()
    got = {}
    for r in named:
        got.setdefault(r["class"], set()).add(r["text"])
    assert {frozenset(g) for g in got.values()} == classes(lines)


def test_many_template_lines_take_under_a_minute(spark):
    frame = spark.range(20_000).select("id", F.format_string(PHRASE.replace("{}", "%012d"), F.abs(F.xxhash64("id")) % 10**12).alias("text"), F.lit("x").alias("_key"), F.lit(1).alias("_removed"))
    began = time.time()
    kept = line_dedup.remove_repeated_lines(frame, "id", "text").where("n_removed = 0").count()
    assert kept > 19_900 and time.time() - began < 60
