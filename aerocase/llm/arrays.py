"""Text columns as Arrow slices and byte arrays of bounded size.

Tasks work on slices of about a megabyte, so the memory of a worker does not
depend on how many rows Spark puts into one batch. A text longer than the bound
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# A-Z to a-z; every other byte stays.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def offsets_and_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row boundaries and the UTF-8 bytes of a text column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bounds - bounds[0], raw[bounds[0] : bounds[-1]]


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes together."""
    if not batch.num_rows:
        return
    bounds, _ = offsets_and_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def append_columns(df: DataFrame, text: str, added: str, worker: Callable, keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its texts; columns of the same names are replaced.

    ``worker()`` is called once in each task and returns a function from an
    Arrow text array to one Arrow array for each added column. ``keep`` names
    the columns to carry along (all if None).
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches):
        work = worker()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.columns[-1])], names=schema.names)

    return source.mapInArrow(run, schema)
