"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Equal fingerprints are merged first. Two fingerprints that differ in at most
``radius`` bits agree on one of ``radius + 1`` bit blocks, so each block value
is a shard with a tree of its own. In a BK-tree a child hangs on the edge of its
Hamming distance to the parent, and a search follows only the edges within the
radius of the distance just measured. Trees are built where Spark deals their
shard, as broadcast trees would grow with the corpus; all trees of a task are
built and searched together, level by level.

Shards give links to one member of each group they find, not all pairs, and the
groups are joined across shards as connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import LOWER, append_columns
from aerocase.operators.graph import connected_components
from aerocase.operators.joins import sized_broadcast
from aerocase.session import work_location

BITS = 64
EDGES = BITS + 1
# Shards with more fingerprints than this are split by a second block.
SHARD_ROWS = 100_000
# Rows of trees built together, and steps of searches taken together.
FOREST_ROWS = 500_000
FRONTIER_ROWS = 1_000_000


def _fingerprints(shingle: int):
    def one(text: str | None) -> int:
        words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
        if not words:
            return 0
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[: max(0, len(words) - shingle)]]).tolist()
        ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
        digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
        for at in range(0, len(starts), 1 << 16):  # a very long text in parts
            part = [digest(line[a:b], 42) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)]
            bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(0, dtype=np.int32)
        return int(np.packbits(ones * 2 > len(starts)).view(">i8")[0])

    return lambda: lambda texts: [pa.array([one(t) for t in texts.to_pylist()], pa.int64())]


class Forest:
    """BK-trees over the rows of many shards; a row's tree is that of its shard."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        """``shard`` is sorted; its first row is the root of each tree."""
        self.prints = prints
        first = np.concatenate([[True], shard[1:] != shard[:-1]])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        keys, children = [], []
        rows, at = np.flatnonzero(~first), self.root[~first]
        while len(rows):
            key = at * EDGES + np.bitwise_count(prints[rows] ^ prints[at])
            _, hangs, to = np.unique(key, return_index=True, return_inverse=True)
            keys.append(key[hangs])
            children.append(rows[hangs])
            on = np.ones(len(rows), bool)
            on[hangs] = False
            rows, at = rows[on], rows[hangs][to][on]
        key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(key)
        self.edge, self.child = key[order], (np.concatenate(children) if children else key)[order]

    def search(self, radius: int):
        """(row, row) arrays of all pairs within the radius, in parts of bounded size."""
        rows = np.flatnonzero(np.isin(self.root, self.root[np.arange(len(self.root)) != self.root]))
        todo = [(rows, self.root[rows])]
        while todo:
            row, node = todo.pop()
            if len(row) > FRONTIER_ROWS:
                half = len(row) // 2
                todo += [(row[half:], node[half:]), (row[:half], node[:half])]
                continue
            away = np.bitwise_count(self.prints[row] ^ self.prints[node]).astype(np.int64)
            near = (away <= radius) & (row != node)
            yield row[near], node[near]
            low = np.searchsorted(self.edge, node * EDGES + np.maximum(away - radius, 0))
            many = np.searchsorted(self.edge, node * EDGES + np.minimum(away + radius, BITS), "right") - low
            if total := int(many.sum()):
                within = np.arange(total) - np.repeat(np.cumsum(many) - many, many)
                todo.append((np.repeat(row, many), self.child[np.repeat(low, many) + within]))


def _groups(forest: Forest, radius: int) -> np.ndarray:
    """The smallest linked row of each row's group."""
    group = np.arange(len(forest.prints))
    for a, b in forest.search(radius):
        a, b = group[a], group[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (up := group[group] != group).any():
                group[up] = group[group[up]]
            a, b = group[a], group[b]
    return group


def _links(radius: int):
    def linked(shard: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        group = _groups(Forest(shard, prints), radius)
        at = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(prints[at].view(np.int64)), pa.array(prints[group[at]].view(np.int64))], names=["src", "dst"])

    def run(batches):
        shard, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if len(shard) > FOREST_ROWS and (whole := int(np.searchsorted(shard, shard[-1]))):
                yield linked(shard[:whole], prints[:whole])
                shard, prints = shard[whole:], prints[whole:]
        if len(shard):
            yield linked(shard, prints)

    return run


def _blocks(within: int, count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` bit blocks that make up ``within`` bits."""
    edges = [within * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _block_key(shift: int, width: int, number: int, column: str = "fingerprint"):
    value = F.shiftrightunsigned(column, shift).bitwiseAND((1 << width) - 1)
    return value * 64 + number


def near_duplicates(documents: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(key, fingerprint, component) for each document; fingerprint is a signed 64-bit number.

    The component is the smallest key that can be reached over links of at most
    ``radius`` differing bits. Texts of fewer words than a shingle are one
    shingle; null and blank texts have fingerprint zero and link like any other.
    Repeated rows come back as often as they came; a null key is never a
    component unless its whole group has none.
    """
    spark = documents.sparkSession
    folder = work_location(spark, "fingerprints")
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    append_columns(source, "text", "fingerprint bigint", _fingerprints(shingle), ["key"]).write.parquet(folder)
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))

    blocks = _blocks(BITS, radius + 1)
    shards = distinct.select("fingerprint", F.explode(F.array(*[_block_key(*b, i) for i, b in enumerate(blocks)])).alias("shard"))
    large = sized_broadcast(shards.groupBy("shard").count().where(F.col("count") > SHARD_ROWS).select("shard", F.lit(True).alias("large")))
    # In a large shard, one of the other blocks' halves agrees as well.
    halves = _blocks(BITS, 2 * (radius + 1))
    second = F.array(*[F.when(F.col("shard") % 64 != i // 2, F.xxhash64("shard", _block_key(*b, i))) for i, b in enumerate(halves)])
    dealt = shards.join(large, "shard", "left").select(
        "fingerprint", F.explode(F.when(F.col("large"), F.array_compact(second)).otherwise(F.array("shard"))).alias("shard")
    )
    links = dealt.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard").mapInArrow(_links(radius), "src long, dst long")
    links_folder = work_location(spark, "fingerprint-links")
    links.distinct().write.parquet(links_folder)
    linked = connected_components(spark.read.parquet(links_folder)).withColumnRenamed("v", "fingerprint")

    groups = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("group").agg(F.min("least").alias("component"))
    named = groups.select("fingerprint", "group").join(least, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("key", "fingerprint", "component")
