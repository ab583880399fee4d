"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is an optional system turn and then user and assistant
turns by turns. The cheapest edits that lead there are found by dynamic
programming over the turns, one letter each: ``K`` keeps a turn, ``R`` gives it the
role that is due, ``D`` deletes it, ``I`` inserts an empty turn.

Costs are worked out from the last turn backwards, but only those at every n-th
turn of about n * n are stored. Walking forward, the costs of one such block at a
time are worked out again to choose the edits, so even a conversation of very many
turns takes little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocase.session import work_location

WHITE = " \t\n\v\f\r"
ROLES = "sua"  # initials of system, user and assistant
FAULTS = ("blank", "duplicate", "truncated")
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: 0 at the start, else one more than the place of the last turn's role in ROLES.
DUE = (2, 2, 3, 2)  # state after the user or assistant turn that is due
FITS = ({1, 2}, {2}, {3}, {2})  # states that a kept turn may lead to
END = (0, 2 * INSERT, INSERT, 0)

_SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to finish from each state at a turn, given those after it."""
    state, fault = divmod(turn, 4)
    costs = []
    for at in range(4):
        least = DELETE + after[at]
        if fault not in (1, 2):
            extra = CUT_OFF if fault else 0
            least = min(least, REROLE + extra + after[DUE[at]])
            if state in FITS[at]:
                least = min(least, extra + after[state])
        costs.append(least)
    costs[2], costs[3] = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + costs[2]), min(costs[1], INSERT + costs[2]), costs[2], costs[3]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the first in ASCII order.

    A turn is four times the state it leads to (0 for other roles), plus 1 if
    blank, 2 if duplicate, 3 if truncated.
    """
    block = isqrt(len(turns)) + 1
    costs, stored = END, {len(turns): END}
    for i in range(len(turns) - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % block == 0:
            stored[i] = costs
    letters, at = [], 0
    for start in range(0, len(turns), block):
        end = min(start + block, len(turns))
        known = [stored[end]]
        for i in range(end - 1, start - 1, -1):
            known.append(_before(turns[i], known[-1]))
        known.reverse()
        for i in range(start, end):
            now, after = known[i - start], known[i - start + 1]
            state, fault = divmod(turns[i], 4)
            extra = CUT_OFF if fault == 3 else 0
            while now[at] != DELETE + after[at] and now[at] == INSERT + now[DUE[at]]:
                letters.append("I")
                at = DUE[at]
            if now[at] == DELETE + after[at]:
                letters.append("D")
            elif state in FITS[at] and now[at] == extra + after[state]:
                letters.append("K")
                at = state
            else:
                letters.append("R")
                at = DUE[at]
    return costs[0], "".join(letters) + "I" * (END[at] // INSERT)


_short_edits = lru_cache(1 << 16)(cheapest_edits)


def _summaries(batches) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from (key, turn, code), sorted by key and turn."""
    held, key, out = [], None, []

    def summary():
        turns = np.concatenate([t for t, _ in held])
        codes = np.concatenate([c for _, c in held]).astype(np.uint8)
        fault, role = codes & 3, codes >> 2
        legal = ((role[:-1] == 1) & (role[1:] == 2)) | ((role[:-1] == 2) & (role[1:] == 3)) | ((role[:-1] == 3) & (role[1:] == 2))
        gaps = int(turns[-1]) - int(turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
        cost, audit = (_short_edits if len(codes) < 64 else cheapest_edits)(codes.tobytes())
        out.append((key, gaps, *(int((fault == k).sum()) for k in (1, 2, 3)), int((~legal).sum()), cost, audit))

    def rows(kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names=["key", *(f.split()[0] for f in _SUMMARY.split(", "))])

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        keys = batch.column(0).to_pylist()
        codes = batch.column(2).to_numpy()
        turns = batch.column(1)
        known = turns.is_valid().to_numpy(zero_copy_only=False)
        turns = turns.fill_null(0).to_numpy()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and keys[a] != key:
                summary()
                held = []
            key = keys[a]
            held.append((turns[a:b][known[a:b]], codes[a:b]))
        yield rows(kind)
        out = []
    if held:
        summary()
        yield rows(kind)


def _apply(batches) -> Iterator[pa.RecordBatch]:
    """(key, place, edit, role, text) of repaired turns, from each conversation's edits followed by its turns."""
    names = {2: "user", 3: "assistant"}
    key, audit, done, at, place = None, "", 0, 0, 0
    out: list[tuple] = []

    def add(edit: str, state: int, role: str, text: str):
        nonlocal at, place
        at, place = state, place + 1
        out.append((key, place, edit, role, text))

    def inserted():
        nonlocal done
        while audit[done : done + 1] == "I":
            done += 1
            add("I", DUE[at], names[DUE[at]], "")

    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        for other, edits, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits is not None:
                inserted()
                key, audit, done, at, place = other, edits, 0, 0, 0
                continue
            inserted()
            edit, done = audit[done], done + 1
            if edit == "K":
                add("K", ROLES.index(role[0]) + 1, role, text)
            elif edit == "R":
                add("R", DUE[at], names[DUE[at]], text)
        yield _turns(out, kind)
        out.clear()
    inserted()
    if out:
        yield _turns(out, kind)


def _turns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=["key", "place", "edit", "role", "text"])


def repair_conversations(rows: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(summaries, turns): what is wrong with each conversation, and its repaired turns.

    ``summaries`` has key, gaps (missing turn numbers), the turns whose first fault
    is blank, duplicate (role and text as in an earlier turn) or truncated (not
    ended by ``.``, ``!`` or ``?``), illegal (neighbours whose roles may not follow
    each other), and cost and audit of the edits. ``turns`` has key, place from 1,
    edit, role and text; the turns of a conversation follow one another in one
    partition.

    Turns are taken by number, null first, then by role and text. Roles count by
    their first letter. Null texts and roles are empty ones; a null key is a key.
    Blank and duplicate turns are always deleted.
    """
    spark = rows.sparkSession
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    rows = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"), value(role).alias("role"), value(text).alias("text"))
    order = ["key", "turn", "role", "text"]

    # A conversation's audit is one string, so its turns, as one byte each, meet in one task.
    earlier = F.row_number().over(Window.partitionBy("key", "content").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", 1).when(F.col("earlier"), 2).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    state = F.when(F.col("role").startswith("s"), 1).when(F.col("role").startswith("u"), 2).when(F.col("role").startswith("a"), 3).otherwise(0)
    coded = rows.withColumn("content", F.xxhash64("role", "text")).repartition("key").withColumn("earlier", earlier)
    coded = coded.sortWithinPartitions(*order).select("key", "turn", (state * 4 + fault).alias("code"))
    folder = work_location(spark, "conversation-edits")
    kind = dict(rows.dtypes)["key"]
    coded.mapInArrow(_summaries, f"key {kind}, {_SUMMARY}").write.parquet(folder)
    summaries = spark.read.parquet(folder)

    edits = summaries.select("key", F.lit(0).alias("after"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.col("audit").alias("edits"))
    both = edits.unionByName(rows.select("key", F.lit(1).alias("after"), "turn", "role", "text", F.lit(None).cast("string").alias("edits")))
    both = both.repartition("key").sortWithinPartitions("key", "after", *order[1:]).select("key", "edits", "role", "text")
    return summaries, both.mapInArrow(_apply, f"key {kind}, place bigint, edit string, role string, text string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """(key, digest): SHA-256 of each conversation's ``role:text`` lines, read in passing from turns as repaired."""

    def run(batches):
        from hashlib import sha256

        key, digest, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            found = []
            for other, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    if digest:
                        found.append((key, digest.hexdigest()))
                    key, digest = other, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], names=["key", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], names=["key", "digest"])

    return turns.select("key", "place", "role", "text").mapInArrow(run, f"key {dict(turns.dtypes)['key']}, digest string")
