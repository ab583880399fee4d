"""Removal of lines that repeat, exactly or within a few edits, anywhere in a corpus.

A segment-partition join finds the near copies. A line is cut into one segment
more than the edits allowed, so a near copy holds at least one of them unharmed,
at a place that the lengths of both lines confine. Each line is filed under its
own segments and under the substrings where segments of shorter or equal lines
could lie; lines that meet are verified by a banded bit-parallel edit distance.

Only hashes of segments are shuffled for all lines. Texts follow for lines that
met another one. Where very many lines meet over one segment, such as numbers in a
fixed phrase, they are filed again by what is left of them: without the start and
end that all of them share, if that is much, else without the segment.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import slices
from aerocase.operators.graph import connected_components
from aerocase.operators.joins import sized_broadcast
from aerocase.session import work_location

EDITS = 2
LEAST_BYTES = 20  # of lines that are compared by edits; shorter ones repeat only if equal
# Of more lines that meet over one segment, only those with more in common are compared.
MEETING_ROWS = 500
# Names of joined columns that no column of the documents has.
KEY, REMOVED = "line dedup: key", "line dedup: removed"
SEED = 42  # of the session's own xxhash64, so both give equal ids


def _hash(text: bytes, seed: int = SEED) -> int:
    value = xxhash.xxh64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


def signatures(line: bytes, edits: int = EDITS) -> Iterator[tuple[int, int, int]]:
    """(key, start, size) of the segments of a line, and of the substrings that could be a segment of another."""
    size = len(line)
    for length in range(max(edits + 1, size - edits), size + 1):
        delta, at = size - length, 0
        for i in range(edits + 1):
            width = (length + i) // (edits + 1)
            # As many edits lie left of the segment as there are segments, or else as many right of it.
            low = max(0, at - i, at + delta - (edits - i))
            high = min(size - width, at + i, at + delta + (edits - i))
            for start in {at, *range(low, high + 1)} if not delta else range(low, high + 1):
                yield _hash(line[start : start + width], length * (edits + 1) + i), start, width
            at += width


def within_edits(a: bytes, b: bytes, edits: int = EDITS) -> bool:
    """True if ``a`` becomes ``b`` by at most so many insertions, deletions or changes of bytes.

    For each number of errors a bit vector holds which prefixes of ``a`` match the
    prefix of ``b`` read so far. Only the band of ``edits`` bytes to either side
    of its length can, so the vectors have twice that many bits and one.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the common start is skipped by halving
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    band, places = (1 << 2 * edits + 1) - 1, {}
    for i, byte in enumerate(a):
        places[byte] = places.get(byte, 0) | 1 << i + edits + 1
    # Bit i of a vector stands for the prefix of length (read so far) - edits + i.
    rows = [((1 << e + 1) - 1) << edits & band for e in range(edits + 1)]
    for read, byte in enumerate(b, 1):
        same, before, done = places.get(byte, 0) >> read & band, 0, 0
        for e, row in enumerate(rows):
            new = row & same
            if e:
                new |= before | before >> 1 | done << 1  # changed, inserted, left out
            before, done = row, new & band
            rows[e] = done
        if not done:
            return False
    place = len(a) - len(b) + edits
    return bool(rows[-1] >> place & 1)


def _file(edits: int, least: int):
    """(key, line) of all signatures of the lines of some texts; a line counts once in a slice."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                lines = {x for t in part.column(0).to_pylist() for x in (t or "").encode("utf-8", "replace").split(b"\n") if len(x) >= least}
                rows = [(k, h) for x in lines for h in (_hash(x),) for k in {k for k, _, _ in signatures(x, edits)}]
                keys = np.array(rows, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())], names=["key", "line"])

    return run


def _meetings(batches):
    """Rows of keys under which two or more different lines are filed; input is sorted by key and line."""
    held = np.zeros((0, 2), np.int64)

    def met(rows: np.ndarray) -> pa.RecordBatch:
        fresh = np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)]) if len(rows) else np.zeros(0, bool)
        rows = rows[fresh]
        near = rows[1:, 0] == rows[:-1, 0]
        keep = np.concatenate([near, [False]]) | np.concatenate([[False], near]) if len(rows) else np.zeros(0, bool)
        return pa.RecordBatch.from_arrays([pa.array(rows[keep, 0].copy()), pa.array(rows[keep, 1].copy())], names=["key", "line"])

    for batch in batches:
        rows = np.column_stack([c.to_numpy() for c in batch.columns])
        rows = np.concatenate([held, rows])
        # The last key may go on in the next batch; two of its lines are enough to carry over.
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
        yield met(rows[:last])
        held = rows[last:]
        if len(held) > 1 << 20:
            yield met(held)
            held = held[[0, -1]]
    if len(held):
        yield met(held)


def _shared_ends(batches):
    """(key, head, tail, frame) of crowds: the bytes at the start and end that all their rests share, 0 if little of them.

    Crowds that share the same ends have the same ``frame``.
    """
    for batch in batches:
        out = []
        for key, least, *ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            head, tail = (os.path.commonprefix([a, b]).encode() for a, b in (ends[:2], ends[2:]))
            tail = tail[: least - len(head)] if len(head) + len(tail) > least else tail
            if 3 * (len(head) + len(tail)) < least:
                head = tail = b""
            out.append((key, len(head), len(tail), _hash(head + b"\n" + tail)))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["key", "head", "tail", "frame"])


def _refile(edits: int):
    """(key, line, text, rest): lines of crowds filed anew by what is left of them.

    All lines of a crowd lose the ends they share or else the segment they met
    over, so those within the edits meet again. Rests too short for segments are
    filed together.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, 2):
                out = []
                for key, line, text, rest, head, tail, frame in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if head + tail:
                        name, rests = b"%d ends" % frame, {rest[head : len(rest) - tail]}
                    else:
                        name, rests = b"%d" % key, {rest[:a] + rest[a + width :] for k, a, width in signatures(rest, edits) if k == key}
                    for left in rests:
                        again = {k for k, _, _ in signatures(left, edits)} | ({0} if len(left) <= 2 * edits else set())
                        out += [(_hash(b"%s %d" % (name, k)), line, text, left) for k in again]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names=["key", "line", "text", "rest"])

    return run


def _split_crowds(groups: DataFrame, edits: int, again: bool) -> DataFrame:
    """Groups of (key, line, text, rest) with crowds filed anew; ``again`` if only for those that share their ends."""
    crowded = groups.groupBy("key").count().where(F.col("count") > MEETING_ROWS).select("key")
    rest = F.col("rest").cast("string")
    ends = [F.min(F.octet_length("rest")).cast("long").alias("least"), *[pick(c).alias(f"{name}_{i}") for i, c in enumerate((rest, F.reverse(rest))) for name, pick in (("low", F.min), ("high", F.max))]]
    crowds = groups.join(sized_broadcast(crowded), "key", "left_semi").groupBy("key").agg(*ends)
    crowds = crowds.mapInArrow(_shared_ends, "key bigint, head bigint, tail bigint, frame bigint")
    folder = work_location(groups.sparkSession, "line-crowds")
    (crowds.where("head + tail > 0") if again else crowds).write.parquet(folder)
    crowds = groups.sparkSession.read.parquet(folder)
    if crowds.isEmpty():
        return groups
    crowds = sized_broadcast(crowds)
    filed = groups.join(crowds, "key").select("key", "line", "text", "rest", "head", "tail", "frame").mapInArrow(_refile(edits), "key bigint, line bigint, text binary, rest binary")
    # Crowds of the same lines that share the same ends are filed alike.
    filed = filed.dropDuplicates(["key", "line"])
    return groups.join(crowds, "key", "left_anti").unionByName(filed)


def _verify(edits: int):
    """(src, dst): each line of a group linked to another of its class; input is sorted by key."""

    def links(rows: list[tuple[int, bytes]]) -> Iterator[tuple[int, int]]:
        classes: list[list[tuple[int, bytes]]] = []
        for line, text in dict(rows).items():
            near = [c for c in classes if any(within_edits(text, other, edits) for _, other in c)]
            yield from ((line, c[0][0]) for c in near)
            classes = [c for c in classes if not any(c is n for n in near)] + [[(line, text), *(x for c in near for x in c)]]

    def run(batches):
        at, rows, out = None, [], []
        for batch in batches:
            for key, line, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != at:
                    out += links(rows)
                    at, rows = key, []
                rows.append((line, text))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["src", "dst"])
            out = []
        out = list(links(rows))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], names=["src", "dst"])

    return run


def near_lines(documents: DataFrame, text: str, edits: int = EDITS, least: int = LEAST_BYTES) -> DataFrame:
    """(line, class) of lines with a near copy that isn't equal; both are hashes of lines, the class that of one member."""
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{text}`").cast("string").alias("text"))
    met_folder = work_location(spark, "line-meetings")
    filed = texts.mapInArrow(_file(edits, least), "key bigint, line bigint").repartition("key").sortWithinPartitions("key", "line")
    filed.mapInArrow(_meetings, "key bigint, line bigint").write.parquet(met_folder)
    met = spark.read.parquet(met_folder)

    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
    wanted = lines.join(sized_broadcast(met.select("line").distinct()), "line", "left_semi").dropDuplicates(["line"])
    texts_folder = work_location(spark, "line-texts")
    met.join(wanted, "line").select("key", "line", F.col("text").cast("binary").alias("text")).write.parquet(texts_folder)
    groups = spark.read.parquet(texts_folder).withColumn("rest", F.col("text"))
    for again in (False, True):
        split_folder = work_location(spark, "line-groups")
        _split_crowds(groups, edits, again).write.parquet(split_folder)
        groups = spark.read.parquet(split_folder)
    links = groups.select("key", "line", "text").repartition("key").sortWithinPartitions("key").mapInArrow(_verify(edits), "src bigint, dst bigint")
    links_folder = work_location(spark, "line-links")
    links.distinct().write.parquet(links_folder)
    return connected_components(spark.read.parquet(links_folder)).select(F.col("v").alias("line"), F.col("component").alias("class"))


def remove_repeated_lines(documents: DataFrame, key: str, text: str, edits: int = EDITS, least: int = LEAST_BYTES) -> DataFrame:
    """``documents`` without later copies of lines; adds n_lines and n_removed, replacing columns of these names.

    Of each class of lines linked by at most ``edits`` byte edits, the first
    stays: that of the smallest key, and in it the topmost. Lines of under
    ``least`` bytes are copies only if equal; blank ones of them always stay. Null texts stay null and have no lines. Rows that
    repeat a key with its text are one document given again: a line stays in all
    of them or in none. Different texts of one key are different documents.
    """
    spark = documents.sparkSession
    near = near_lines(documents, text, edits, least)
    split = F.split(F.col(f"`{text}`").cast("string"), "\n")
    document = F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("content"))
    each = documents.select(document.alias("_key"), F.posexplode(split).alias("at", "line_text"))
    each = each.where((F.octet_length("line_text") >= least) | F.col("line_text").rlike(r"(?U)\S")).select("_key", "at", F.xxhash64("line_text").alias("line"))
    folder = work_location(spark, "line-places")
    each.join(sized_broadcast(near), "line", "left").select("_key", "at", F.coalesce("class", "line").alias("class")).write.parquet(folder)
    places = spark.read.parquet(folder)
    first = places.groupBy("class").agg(F.min(F.struct("_key", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").select("class", "first")
    later = places.join(first, "class").where(~F.struct("_key", "at").eqNullSafe(F.col("first")))
    removed_folder = work_location(spark, "removed-lines")
    later.groupBy("_key").agg(F.collect_set("at").alias("_removed")).write.parquet(removed_folder)
    removed = sized_broadcast(spark.read.parquet(removed_folder))

    removed = removed.select(F.col("_key").alias(KEY), F.col("_removed").alias(REMOVED))
    joined = documents.join(removed, document == F.col(KEY), "left")
    gone = F.coalesce(REMOVED, F.array().cast("array<int>"))
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains(gone, i)), "\n")
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text, "n_lines", "n_removed")]
    return joined.select(
        *others,
        F.when(F.size(gone) > 0, kept).otherwise(F.col(f"`{text}`")).alias(text),
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
    )
