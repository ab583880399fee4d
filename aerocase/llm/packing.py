"""Packing of tokenised documents into fixed-length training sequences.

Whole sequences are cut from long documents first. What remains of each
document is packed as a cutting-stock problem: the remainders' length histogram
goes to a linear program whose columns are patterns (how many remainders of
each length class share a sequence), priced by a knapsack dynamic program.
Rounded pattern counts are assigned to the documents by their rank within a
length class. The few documents that rounding leaves over are strung together
and cut.

The histogram has at most ``capacity / step`` classes, so the program on the
driver has the same size for any corpus.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocase.llm.arrays import append_columns
from aerocase.llm.vocabulary import encoder, load_ranks
from aerocase.session import work_location

SPECIAL = "<|endoftext|>"


def _encoder(folder: str, end_id: int):
    """Token ids as little-endian 32-bit binaries, each document closed by ``end_id``.

    The two libraries give equal ids; the rank-based one is faster. Texts with
    characters on which their split patterns may differ, or with the special
    token's string, go through the vocabulary file's own tokenizer.
    """

    def worker():
        from tokenizers import Tokenizer

        encode = encoder(load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
        exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        unsure = re.compile(r"[\x1c-\x1f\x85]|[^\x00-ԯḀ-⁯₠-₿　-ヿ一-龥가-힣ﬀ-ﬆ�]|" + re.escape(SPECIAL))

        def one(text: str | None) -> bytes:
            text = text or ""
            ids = encode(text, lambda piece: exact.encode(piece, add_special_tokens=False).ids) if unsure.search(text) else encode(text)
            return np.array([*ids, end_id], "<u4").tobytes()

        return lambda texts: [pa.array([one(t) for t in texts.to_pylist()], pa.binary())]

    return worker


def _knapsack(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, and its counts; sizes ascend."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fit = int(np.searchsorted(sizes, room, "right"))
        worth = best[room - sizes[:fit]] + values[:fit]
        top = int(worth.argmax())
        best[room], pick[room] = (worth[top], top) if worth[top] > best[room - 1] else (best[room - 1], -2)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0 and pick[room] != -1:
        if pick[room] == -2:
            room -= 1
        else:
            counts[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return float(best[capacity]), counts


def _first_patterns(need: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first basis: full patterns, large sizes preferred, each used until it exhausts a size."""
    columns, used = np.zeros((len(sizes), len(sizes)), np.int64), np.zeros(len(sizes))
    left, open_sizes = need.astype(float), np.ones(len(sizes), bool)
    while open_sizes.any():
        at = np.flatnonzero(open_sizes)
        _, counts = _knapsack(sizes[at] * (1 + sizes[at] / capacity / 8), sizes[at], capacity)
        some = counts > 0
        ratio = np.where(some, left[at] / np.maximum(counts, 1), np.inf)
        out = int(ratio.argmin())
        columns[at, at[out]], used[at[out]] = counts, ratio[out]
        left[at] -= ratio[out] * counts
        open_sizes[at[out]] = False
    return columns, used


def cutting_stock(demand: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[dict[int, int], int]]:
    """(pattern, times used): patterns map a size to its copies, and never exceed the demand.

    Column generation on the linear relaxation, until the objective is within
    ``gap`` of a lower bound (the pricing problem's or the total size's), then
    rounding down and reusing single patterns while all their copies are wanted.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], np.int64)
    columns, used = _first_patterns(need, sizes, capacity)
    inverse = np.linalg.inv(columns)
    least = (sizes @ need) / capacity
    for _ in range(4 * len(sizes)):
        price = inverse.sum(0)  # every column costs one sequence
        worth, pattern = _knapsack(np.maximum(price, 0), sizes, capacity)
        if worth <= 1 + gap or used.sum() <= least * (1 + gap):
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        amount = ratio[out]
        used = np.maximum(used - amount * step, 0)
        used[out] = amount
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
        columns[:, out] = pattern
    times = np.floor(used + 1e-9).astype(np.int64)
    left = need - columns @ times
    for k in range(len(sizes)):  # rounding errors of the inverse never overdraw a size
        while times[k] and (left[columns[:, k] > 0] < 0).any():
            times[k] -= 1
            left += columns[:, k]
    for k in np.argsort(times - used, kind="stable"):
        if (columns[:, k] <= left).all():
            times[k] += 1
            left -= columns[:, k]
    return [({int(s): int(c) for s, c in zip(sizes, columns[:, k], strict=True) if c}, int(times[k])) for k in range(len(sizes)) if times[k]]


def _ranked(pieces: DataFrame, buckets: int) -> DataFrame:
    """``rank`` of each piece within its class, from 0, without gathering a class in one task.

    Rows are ranked within a bucket of their class; the buckets' counts, a small
    table, give where each bucket starts.
    """
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    starts = pieces.groupBy("class", "bucket").count()
    before = Window.partitionBy("class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("class", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("class", "bucket").orderBy("row", "start"))
    return pieces.withColumn("within", within).join(starts, ["class", "bucket"]).withColumn("rank", F.col("first") + F.col("within") - 1).drop("bucket", "within", "first")


def pack(documents: DataFrame, key: str, text: str, tokenizers: str, capacity: int = 2048, step: int = 4, end_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """(pieces, tokens): where each piece of each document lies, and the documents' token ids.

    ``pieces`` has key, row, start, length, ids_crc32, doc_tokens, sequence_id
    and offset; ``tokens`` has row, key and ids (little-endian 32-bit). ``row``
    tells repeated keys apart. A null text is an empty one; each document ends
    with ``end_id``, so none is without a token. No sequence exceeds
    ``capacity``; only those that no full one could be made of fall short of it
    by more than the rounding of lengths to ``step``, and the last ones hold
    powers of two.
    """
    spark = documents.sparkSession
    folder = work_location(spark, "token-ids")
    source = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    encoded = append_columns(source, "text", "ids binary", _encoder(tokenizers, end_id), ["key"])
    encoded.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    crc = lambda start, length: F.crc32(F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")))
    total = (F.octet_length("ids") / 4).cast("long")
    cut_folder = work_location(spark, "pieces")
    (
        tokens.select("key", "row", "ids", total.alias("doc_tokens"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(capacity).cast("long"))).alias("start"))
        .withColumn("length", F.least(F.lit(capacity).cast("long"), F.col("doc_tokens") - F.col("start")))
        .select("key", "row", "start", "length", "doc_tokens", crc(F.col("start"), F.col("length")).alias("ids_crc32"), F.ceil(F.col("length") / step).cast("int").alias("class"))
        .write.parquet(cut_folder)
    )
    cut = spark.read.parquet(cut_folder)

    full = capacity // step
    demand = {r["class"]: r["count"] for r in cut.groupBy("class").count().collect()}
    whole = demand.get(full, 0)  # one such piece fills a sequence
    plan, sequence, taken = [(full, 0, whole, 0, 1, 0)], whole, {full: whole}
    for pattern, times in cutting_stock({c: n for c, n in demand.items() if c != full}, full):
        at = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            first = taken.get(size, 0)
            taken[size] = first + copies * times
            plan.append((size, first, taken[size], sequence, copies, at))
            at += size * copies
        sequence += times
    slots = spark.createDataFrame(plan, "class int, from_rank long, to_rank long, first_sequence long, copies long, slot long")

    ranked = _ranked(cut, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = ranked.join(F.broadcast(slots), (ranked["class"] == slots["class"]) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")), "left").drop(slots["class"])
    number = F.col("rank") - F.col("from_rank")
    columns = ["key", "row", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    before = Window.partitionBy("sequence_id").orderBy("slot", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed_folder = work_location(spark, "placed")
    placed.withColumn("sequence_id", F.col("first_sequence") + F.floor(number / F.col("copies"))).write.parquet(placed_folder)
    placed = spark.read.parquet(placed_folder)
    packed = placed.where(F.col("sequence_id").isNotNull()).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(columns)

    # Left over: fewer documents than the patterns hold, whatever the corpus's size.
    ahead = Window.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rest = placed.where(F.col("sequence_id").isNull()).select("key", "row", "doc_tokens", F.col("start").alias("first"), "length")
    rest = rest.withColumn("begin", F.coalesce(F.sum("length").over(ahead), F.lit(0))).withColumn("end", F.col("begin") + F.col("length")).drop("length")
    size = rest.agg(F.max("end")).first()[0] or 0
    bounds = [*range(0, size + 1, capacity)]
    for power in range(capacity.bit_length() - 2, -1, -1):  # the rest as powers of two, which need no padding
        if size % capacity >> power & 1:
            bounds.append(bounds[-1] + (1 << power))
    lines = [(sequence + i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
    cuts = spark.createDataFrame(lines, "sequence_id long, lo long, hi long")
    start = F.col("first") + F.greatest("begin", "lo") - F.col("begin")
    strung = (
        rest.join(F.broadcast(cuts), (F.col("begin") < F.col("hi")) & (F.col("end") > F.col("lo")))
        .select("row", "key", "doc_tokens", start.alias("start"), (F.least("end", "hi") - F.greatest("begin", "lo")).alias("length"), "sequence_id", (F.greatest("begin", "lo") - F.col("lo")).alias("offset"))
    )
    strung = tokens.select("row", "ids").join(F.broadcast(strung), "row").withColumn("ids_crc32", crc(F.col("start"), F.col("length"))).select(columns)
    return packed.unionByName(strung), tokens
