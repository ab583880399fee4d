"""Passages that occur more than once in a corpus, from a sparse suffix array.

A suffix array of a whole corpus would hold a suffix for every byte. Here only
suffixes at anchors are compared: places where the hash of the next ``GRAM``
bytes is the smallest within some passage of the wanted length. Equal passages
have equal anchors at equal places, so every repeat is found from its anchors.

Spark brings together the suffixes that start alike. Sorted, with the common
prefix length of neighbours, they form an enhanced suffix array, and a scan with a
stack gives the intervals of its tree: longest runs that share a prefix. The same
scan over the bytes before the anchors, read backwards, tells where the members of
an interval differ to the left. This gives repeats that can't be extended without losing
a place, each with all its places. Anchors with equal surroundings are one leaf of
the tree, and their texts are fetched only where surroundings differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import offsets_and_bytes, slices
from aerocase.session import work_location

GRAM = 32
# Surroundings of one anchor that are sorted in one task; of more, single passages are counted.
GROUP_ROWS = 50_000
BATCH_ROWS = 40_000
SCAN_MEMBERS = 1_000_000  # members of intervals looked at together

_TABLE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def _mixed(key: np.ndarray) -> np.ndarray:
    key = (key ^ (key >> np.uint64(32))) * _FINISH
    return key ^ (key >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each run of ``width`` values, from running results of whole blocks."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, fill, np.uint64)]).reshape(-1, width)
    left = pick.accumulate(blocks, axis=1).ravel()
    right = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(right[: n - width + 1], left[width - 1 : n])


def find_anchors(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(place, text, gram hash, surroundings hash) of the anchors of texts laid end to end."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_TABLE[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(raw) + 1)
    hashes = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(raw) - GRAM + 1]) | np.uint64(1)
    width = length - GRAM + 1
    least = _sliding(hashes, width, np.minimum, (1 << 64) - 1)  # of the passage at each place
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least[text[: len(least)] != text[length - 1 :]] = 0
    edge = np.zeros(width - 1, np.uint64)
    place = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == hashes)
    of = text[place]
    start, end = np.maximum(bounds[of], place - (length - GRAM)), np.minimum(bounds[of + 1], place + length)
    around = _mixed((sums[end] - sums[start]) * back[start]) ^ ((place - start) * 512 + end - place).astype(np.uint64) * _FINISH
    return place - bounds[of], of, hashes[place], around


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch, 1):
                bounds, raw = offsets_and_bytes(part.column(1))
                place, of, gram, around = find_anchors(raw, bounds, length)
                arrays = [gram.view(np.int64), around.view(np.int64), part.column(0).to_numpy()[of], place.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "around", "doc", "place"])

    return run


def _suffix_array(group: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts within their groups, and the common prefix length of each with the one before; 0 at a group's start."""
    head = np.unique(group, return_inverse=True)[1].astype(">u4").view(np.uint8).reshape(-1, 4)
    body = np.array(texts, f"S{width}").view(np.uint8).reshape(len(texts), width)
    size = np.array([*map(len, texts)], np.int64)
    # A text that ends before others of its padded form comes first.
    rows = np.concatenate([head, body, size.astype(">u2").view(np.uint8).reshape(-1, 2)], axis=1)
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{width + 6}").ravel(), kind="stable")
    rows, size = rows[order, : width + 4], size[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width + 4) - 4
    return order, np.concatenate([[0], np.clip(common, 0, np.minimum(size[1:], size[:-1]))])


def prefix_intervals(common: np.ndarray) -> np.ndarray:
    """Rows (depth, parent's depth, first, last) of the tree of common prefixes, by one scan with a stack.

    ``common`` holds the common prefix length of each suffix with the one before.
    An interval is a longest run of suffixes that share ``depth`` bytes.
    """
    found, open_ = [], [(0, 0)]
    for at, depth in enumerate([*common[1:].tolist(), 0]):
        first = at
        while open_[-1][0] > depth:
            inner, first = open_.pop()
            found.append((inner, max(open_[-1][0], depth), first, at))
        if open_[-1][0] < depth:
            open_.append((depth, first))
    return np.array(found, np.int64).reshape(-1, 4)


class _Least:
    """The smallest of any run of values, from the smallest of runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        found = np.empty(len(first), np.int64)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return found


def _members(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(interval, position) of every position in the intervals."""
    size = last - first + 1
    of = np.repeat(np.arange(len(size)), size)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + first[of]


def repeats_at_anchors(group: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Arrays with rows (repeat, member, left, right): the members of each repeat, and how far it reaches from the anchor.

    Members of a group have the same anchor; ``before`` holds the bytes before it
    from right to left, ``after`` those from it on. A repeat has all members that
    share some passage of ``length`` bytes around the anchor. It can't be extended
    to either side without losing one of them. ``repeat`` numbers are unique over all arrays.
    """
    left_order, left_common = _suffix_array(group, before, length - GRAM)
    right_order, right_common = _suffix_array(group, after, length)
    n = len(group)
    left_rank, right_rank = np.empty(n, np.int64), np.empty(n, np.int64)
    left_rank[left_order] = right_rank[right_order] = np.arange(n)
    left_least, right_least = _Least(left_common), _Least(right_common)
    nearest = np.maximum(left_common, np.append(left_common[1:], 0))  # by left rank

    tree = prefix_intervals(right_common)
    done = np.cumsum(tree[:, 3] - tree[:, 2] + 1)
    number, seen = 0, np.zeros(0, np.int64)
    for part in np.split(tree, np.flatnonzero(np.diff(done // SCAN_MEMBERS)) + 1):
        depth, parent, first, last = part.T
        of, position = _members(first, last)
        rank = left_rank[right_order[position]]
        # Passages that end between the parent's depth and this one start this far to the left.
        least, most = length - depth, np.minimum(length - 1 - parent, length - GRAM)
        fit = nearest[rank] >= least[of]
        code = np.sort(of[fit] * n + rank[fit])
        if len(code) < 2:
            continue
        of, rank = np.divmod(code, n)
        near = np.flatnonzero(of[1:] == of[:-1])
        common = np.full(len(of), -1)
        common[near + 1] = left_least.of(rank[near] + 1, rank[near + 1])
        shared = np.where(common >= least[of], np.minimum(common, most[of]) + 1, 0)
        # Members that differ in what lies to the left part here; 0 keeps those apart that share no passage.
        spread = prefix_intervals(shared)
        if not len(spread):
            continue
        start, end = spread[:, 2], spread[:, 3]
        left = left_least.of(rank[start] + 1, rank[end])
        member = left_order[rank]
        which, at = _members(start, end)
        ranks = right_rank[member[at]]
        edges = np.flatnonzero(np.diff(which, prepend=-1))
        low, high = np.minimum.reduceat(ranks, edges), np.maximum.reduceat(ranks, edges)
        right = right_least.of(low + 1, high)
        # The same members may share passages of several intervals.
        key, one = np.unique((low << 32) + (left << 16) + right, return_index=True)
        new = np.zeros(len(spread), bool)
        new[one[~np.isin(key, seen)]] = True
        seen = np.concatenate([seen, key])
        which, at = which[new[which]], at[new[which]]
        found = np.stack([which + number, member[at], left[which], right[which]], axis=1)
        number += len(spread)
        yield found


def _sorted_groups(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``BATCH_ROWS`` rows in which each anchor is whole, from rows sorted by anchor."""
    held = None
    for batch in rows:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        anchor = held.column("anchor").to_numpy()
        if len(anchor) >= BATCH_ROWS and (whole := int(np.searchsorted(anchor, anchor[-1]))):
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held is not None and held.num_rows:
        yield held


def _found(rows: pa.Table, length: int) -> Iterator[np.ndarray]:
    before = [x[::-1] for x in rows.column("before").to_pylist()]
    return repeats_at_anchors(rows.column("anchor").to_numpy(), before, rows.column("after").to_pylist(), length)


def _groups(length: int):
    """(repeat, anchor, doc, place, left, right) of the members of repeats."""

    def run(batches):
        for rows in _sorted_groups(batches):
            anchor, doc, place = (rows.column(c).to_numpy() for c in ("anchor", "doc", "place"))
            # A repeat's id depends on its members and extent alone, so tasks that run again give the same.
            code = _mixed(doc.view(np.uint64) + place.astype(np.uint64) * np.uint64(_BASE))
            for found in _found(rows, length):
                which, member, left, right = found.T
                edges = np.flatnonzero(np.diff(which, prepend=-1))
                size = np.diff(np.append(edges, len(which)))
                least = np.repeat(np.minimum.reduceat(code[member], edges), size) if len(edges) else code[:0]
                repeat = _mixed(least ^ _mixed(anchor[member].view(np.uint64) + (left * 65536 + right).astype(np.uint64)))
                arrays = [repeat.view(np.int64), anchor[member], doc[member], place[member], left, right]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["repeat", "anchor", "doc", "place", "left", "right"])

    return run


def _covered(length: int):
    """(doc, start, end) of the bytes that repeats cover. Each holds the anchor, so they are one run."""

    def run(batches):
        for rows in _sorted_groups(batches):
            reach = np.zeros((2, rows.num_rows), np.int64)
            for found in _found(rows, length):
                np.maximum.at(reach[0], found[:, 1], found[:, 2])
                np.maximum.at(reach[1], found[:, 1], found[:, 3])
            at = np.flatnonzero(reach[1])
            place = rows.column("place").to_numpy()[at].astype(np.int64)
            arrays = [rows.column("doc").to_numpy()[at], place - reach[0][at], place + reach[1][at]]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["doc", "start", "end"])

    return run


def _cut(batches):
    """(key, n_bytes, spans, kept) from (key, text, places): places merged, and the text without them."""
    for batch in batches:
        for part in slices(batch, 1):
            sizes, merged, kept = [], [], []
            for text, places in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                spans: list[dict] = []
                for p in sorted(places or [], key=lambda p: p["start"]):
                    if spans and p["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], p["end"])
                    else:
                        spans.append(dict(p))
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                sizes.append(len(text))
                merged.append(spans)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())], names=["key", "n_bytes", "spans", "kept"])


class Anchored(NamedTuple):
    """Texts and what lies around their anchors; ``doc`` stands for key and text together."""

    texts: DataFrame  # key, text, doc
    anchors: DataFrame  # every place: anchor, around, doc, place
    kinds: DataFrame  # different surroundings of anchors that occur again: anchor, around, first, again, kinds
    once: DataFrame  # one place of each kind with its bytes: doc, anchor, kinds, place, before, after


def _anchored(documents: DataFrame, key: str, text: str, length: int) -> Anchored:
    spark = documents.sparkSession
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = documents.select(F.col(f"`{key}`").alias("key"), body.cast("binary").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("key", "text"))
    reach = length - GRAM

    anchors_folder = work_location(spark, "anchors")
    texts.select("doc", "text").mapInArrow(_anchors(length), "anchor bigint, around bigint, doc bigint, place int").write.option("compression", "zstd").parquet(anchors_folder)
    anchors = spark.read.parquet(anchors_folder)
    where = F.struct("doc", "place")
    kinds = anchors.groupBy("anchor", "around").agg(F.min(where).alias("first"), F.max(where).alias("last"))
    kinds = kinds.select("anchor", "around", "first", (F.col("first") != F.col("last")).alias("again"))
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("again").alias("any"))
    groups_folder = work_location(spark, "anchor-groups")
    kinds.join(groups.where("kinds > 1 or any"), "anchor").write.parquet(groups_folder)
    groups = spark.read.parquet(groups_folder)

    # Bytes are fetched only where an anchor has different surroundings.
    wanted = groups.where("kinds > 1").groupBy(F.col("first.doc").alias("of")).agg(F.collect_list(F.struct("anchor", "kinds", F.col("first.place").alias("place"))).alias("places"))
    part = lambda start, end: F.substring("text", start + 1, end - start)
    surroundings = lambda p: F.struct(
        p["anchor"].alias("anchor"), p["kinds"].alias("kinds"), p["place"].alias("place"), part(F.greatest(p["place"] - reach, F.lit(0)), p["place"]).alias("before"), part(p["place"], p["place"] + length).alias("after")
    )
    once = texts.join(wanted.hint("shuffle_hash"), F.col("doc") == F.col("of")).select("doc", F.explode(F.transform("places", surroundings)).alias("p"))
    # A document given again would meet itself at each anchor.
    once = once.select("doc", "p.*").dropDuplicates(["doc", "anchor", "place"])
    around_folder = work_location(spark, "anchor-texts")
    once.write.option("compression", "zstd").parquet(around_folder)
    return Anchored(texts, anchors, groups, spark.read.parquet(around_folder))


def _in_groups(once: DataFrame) -> DataFrame:
    """Surroundings with each anchor in one task, for anchors with up to ``GROUP_ROWS`` of them."""
    small = once.where(F.col("kinds") <= GROUP_ROWS).select("anchor", "doc", "place", "before", "after")
    return small.repartition("anchor").sortWithinPartitions("anchor")


def cut_repeats(documents: DataFrame, key: str, text: str, length: int = 200) -> DataFrame:
    """(key, n_bytes, spans, kept) for each document, in UTF-8 bytes.

    ``spans`` are the maximal runs of bytes that lie in a passage of ``length``
    bytes which starts at another place too, in the same document or another;
    ``kept`` is the text without them. Passages never cross documents. A null text
    is an empty one. Rows equal in key and text are one document given again.
    """
    spark = documents.sparkSession
    texts, anchors, kinds, once = _anchored(documents, key, text, length)

    # Surroundings that occur again are covered whole.
    again = kinds.where("again").select("anchor", "around")
    covered = anchors.join(again, ["anchor", "around"]).select("doc", (F.col("place") - (length - GRAM)).alias("start"), (F.col("place") + length).alias("end"))
    compared = _in_groups(once).mapInArrow(_covered(length), "doc bigint, start bigint, end bigint")
    counted = _counted(once.where(F.col("kinds") > GROUP_ROWS), length).select("doc", "start", (F.col("start") + length).alias("end"))
    spans = covered.unionByName(compared).unionByName(counted)

    spans_folder = work_location(spark, "repeats")
    place = F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    spans.groupBy(F.col("doc").alias("of")).agg(F.collect_set(place).alias("places")).write.parquet(spans_folder)
    size = F.octet_length("text")
    clipped = F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.least(p["end"], size).alias("end")))
    joined = texts.join(spark.read.parquet(spans_folder).hint("shuffle_hash"), F.col("doc") == F.col("of"), "left").select("key", "text", clipped.alias("places"))
    schema = f"key {dict(texts.dtypes)['key']}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return joined.mapInArrow(_cut, schema)


def find_repeats(documents: DataFrame, key: str, text: str, length: int = 200) -> DataFrame:
    """(repeat, key, start, end) for each place of each repeated string, in UTF-8 bytes.

    Rows of one ``repeat`` hold the same string of ``length`` bytes or more. Every
    passage of ``length`` bytes that starts at several places lies in a repeat with all
    those places. A string is followed for less than ``length`` bytes before and up to
    ``length`` bytes after an anchor; of a longer one, overlapping parts are repeats of their own.
    A null text is an empty one. Rows equal in key and text are one document given again.
    """
    texts, anchors, kinds, once = _anchored(documents, key, text, length)
    places = anchors.distinct()
    again = kinds.where("again").select("anchor", "around")
    alike = places.join(again, ["anchor", "around"]).select(
        F.xxhash64("anchor", "around").alias("repeat"), "doc", F.greatest(F.col("place") - (length - GRAM), F.lit(0)).alias("start"), (F.col("place") + length).alias("end")
    )

    members = _in_groups(once).mapInArrow(_groups(length), "repeat bigint, anchor bigint, doc bigint, place int, left bigint, right bigint")
    left = F.col("place") - F.col("start")
    counted = _counted(once.where(F.col("kinds") > GROUP_ROWS), length).select(F.col("one").alias("repeat"), "anchor", "doc", "place", left.alias("left"), (F.lit(length) - left).alias("right"))
    of = kinds.select("anchor", "around", F.col("first.doc").alias("doc"), F.col("first.place").alias("place"))

    def all_places(members: DataFrame) -> DataFrame:
        """Each member stands for all places with its surroundings."""
        reach = members.join(of, ["anchor", "doc", "place"]).select("anchor", "around", "repeat", "left", "right")
        return reach.join(places, ["anchor", "around"]).select("repeat", "doc", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end"))

    # A counted passage may hold several anchors.
    apart = all_places(members).unionByName(all_places(counted).distinct())

    sizes = texts.select("doc", "key", F.octet_length("text").alias("size")).distinct()
    return alike.unionByName(apart).join(sizes, "doc").select("repeat", "key", F.col("start").cast("long").alias("start"), F.least("end", "size").cast("long").alias("end"))


def _counted(rows: DataFrame, length: int) -> DataFrame:
    """(one, anchor, doc, place, start) of repeated passages by counting each passage around each anchor."""
    whole = F.concat("before", "after")
    first = F.octet_length(whole) - length
    passages = rows.where(first >= 0).select(
        "anchor", "doc", "place", (F.col("place") - F.octet_length("before")).alias("from"), whole.alias("whole"), F.explode(F.sequence(F.lit(0), F.least(first, F.octet_length("before")))).alias("at")
    )
    text: Column = F.substring("whole", F.col("at") + 1, F.lit(length))
    passages = passages.select("anchor", "doc", "place", (F.col("from") + F.col("at")).cast("long").alias("start"), F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
    where = F.struct("doc", "start")
    repeated = passages.groupBy("one", "two").agg(F.min(where).alias("a"), F.max(where).alias("b")).where("a != b").select("one", "two")
    return passages.join(repeated, ["one", "two"]).select("one", "anchor", "doc", "place", "start")
