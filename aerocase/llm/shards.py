"""Numbers dealt out to shards as packed rows.

Counting every word sequence of a corpus moves one small record for each word.
Sent as rows of their own, these would take several times the room of their
content. Here a task packs all records of one shard into the binary columns of a
single row, and the shard's task unpacks them as arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shard_bits(spark: SparkSession, least: int = 8) -> int:
    """Shards, as a power of two: two or more for each shuffle partition; many more would leave little to pack in a row."""
    return max(least, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def deal(packed: DataFrame) -> DataFrame:
    """Rows with each shard in one partition, shard after shard; partitions get equally many shards."""
    partitions = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartitionById(partitions, "shard").sortWithinPartitions("shard")


def by_shard(shard: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """The shards that occur, and each column's records (rows of bytes) packed into one binary per shard."""
    order = np.argsort(shard.astype(np.uint16) if not len(shard) or shard.max() < 1 << 16 else shard, kind="stable")
    sorted_shards = shard[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_shards[1:] != sorted_shards[:-1]])) if len(shard) else np.zeros(0, np.int64)
    ends = np.append(starts, len(shard)).astype(np.int64)
    packed = []
    for column in columns:
        width = column.shape[1]
        buffers = [None, pa.py_buffer(ends * width), pa.py_buffer(np.ascontiguousarray(column[order]))]
        packed.append(pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(pa.binary()))
    return sorted_shards[starts], packed


def low_bytes(values: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Some bytes of each number, lowest first. Bytes that are mostly zero shrink best in a column of their own."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize)[:, start:stop]


def joined(columns: list[pa.Array], widths: list[int], dtype: type) -> np.ndarray:
    """The numbers whose bytes lie in these packed columns, of as many bytes each; missing high bytes are zero."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, w) for c, w in zip(columns, widths, strict=True)]
    whole = np.zeros((len(parts[0]), size), np.uint8)
    at = 0
    for part in parts:
        whole[:, at : at + part.shape[1]] = part
        at += part.shape[1]
    return whole.view(dtype).ravel()


def shard_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard after the other, from batches sorted by their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and a < b and held[-1].column(0)[0].as_py() != shards[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
