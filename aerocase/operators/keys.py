"""Surrogate keys: dense numbering in a given order, without a single-task window.

``number_rows`` range-partitions the rows on the order columns, sorts each
partition, and turns each row's position inside its partition plus the row
counts of all earlier partitions into its number. Only one small row per
partition reaches the offsets step, so the work stays spread across the
cluster however many rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocase.session import checkpoint_root

_POSITION_BITS = 33
_MASK = (1 << _POSITION_BITS) - 1


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    The sorted rows are checkpointed to the shared checkpoint folder, so the
    counting pass and the numbering pass see the same partitions and the ids
    survive lost executors.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper bits and
    # the row's position inside the partition in the lower 33 bits.
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_MASK)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + start_col).cast("int")
    )
    return numbered.drop("_mid", "_part", "_pos", "_before")


def number_by_position(df: DataFrame, file_col: str, row_col: str, id_col: str, start: int = 1, id_type: str = "int") -> DataFrame:
    """Add ``id_col`` numbering rows in (file, position-in-file) order, without sorting rows.

    ``row_col`` must be each row's dense 0-based position in its file (as
    Parquet's row index is). Only the per-file row counts are ordered, one row
    per file, so the rows themselves never leave their tasks.
    """
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        file_col,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return (
        df.join(F.broadcast(offsets), file_col)
        .withColumn(id_col, (F.col("_before") + F.col(row_col) + F.lit(start)).cast(id_type))
        .drop("_before")
    )
