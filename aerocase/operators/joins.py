"""Dimension joins with a checked broadcast.

A dimension side is broadcast only after its row count and payload size are
checked against limits; above either the join is left to a shuffle join,
which Catalyst and AQE plan. String keys are compared under the matching collation: the collated key
is projected as a column first, which lets Spark hash on its collation key and
keep a broadcast hash join (a collate() inside the join condition would fall
back to a sort-merge join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

from aerocase.functions.columns import match_key

# Dimensions up to this many rows, and this many bytes of column values, are
# broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _fixed_width(data_type) -> int:
    """Bytes of a fixed-width value: 1, 2, 4, 8 or 16 (decimals)."""
    if isinstance(data_type, (BooleanType, ByteType)):
        return 1
    if isinstance(data_type, ShortType):
        return 2
    if isinstance(data_type, DecimalType):
        return 16
    if isinstance(data_type, (DateType, FloatType, IntegerType)):
        return 4
    return 8


def _value_bytes(df: DataFrame):
    """Bytes of one row's values: text and binary by length, nested values by
    the length of their JSON text, other types by their fixed width."""
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long"))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)).cast("long"))
        else:
            sizes.append(F.lit(_fixed_width(field.dataType)).cast("long"))
    total = F.lit(0).cast("long")
    for size in sizes:
        total = total + size
    return total


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows and ``max_bytes`` bytes of values (measured, not estimated).

    One job reads at most ``limit + 1`` rows, so the check itself stays
    bounded however large ``df`` is.
    """
    head = df.limit(limit + 1)
    rows, size = head.agg(F.count(F.lit(1)), F.sum(_value_bytes(head))).first()
    return rows <= limit and (size or 0) <= max_bytes


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if its checked size allows, else unchanged."""
    return F.broadcast(df) if small_enough(df, limit) else df


def keyed_dimension(dim: DataFrame, code_col: str, id_col: str, out_id: str, exact: bool = False) -> DataFrame:
    """(join key, id) pairs of a dimension, with the key collated unless ``exact``."""
    key = F.col(code_col) if exact else match_key(F.col(code_col))
    return dim.select(key.alias(f"_k_{out_id}"), F.col(id_col).alias(out_id))


def lowest_id_per_key(keyed: DataFrame, out_id: str) -> DataFrame:
    """One row per key with the lowest id among rows sharing it."""
    key = f"_k_{out_id}"
    return keyed.groupBy(key).agg(F.min(out_id).alias(out_id))


def spelled_dimension(keyed: DataFrame, out_id: str) -> DataFrame:
    """(text, id) pairs: for each spelling of a keyed dimension, every id that it matches.

    Facts spelled as in the dimension find their ids here by plain text, without
    a collation key for each row.
    """
    key = f"_k_{out_id}"
    texts = keyed.select(F.collate(F.col(key), "UTF8_BINARY").alias("text")).distinct().withColumn(key, match_key("text"))
    return texts.join(keyed, key).select("text", F.col(out_id).alias("id"))


def resolve_key(
    fact: DataFrame,
    fact_col: str,
    keyed: DataFrame,
    out_id: str,
    how: str = "inner",
    exact: bool = False,
    broadcast: bool | None = None,
    spelled: DataFrame | None = None,
) -> DataFrame:
    """Attach ``out_id`` by matching ``fact_col`` against a keyed dimension.

    Inner joins keep SQL semantics: an unmatched row is dropped and a key held
    by several dimension rows gives one output row per match. NULL matches
    nothing. ``broadcast``: None checks the dimension's size first, True
    forces a broadcast, False uses ``keyed`` as given (already checked).
    With ``spelled`` (:func:`spelled_dimension`), only text that the dimension
    spells otherwise is compared under the matching collation.
    """
    key = f"_k_{out_id}"
    fact_key = F.col(fact_col) if exact else match_key(F.col(fact_col))
    side = keyed
    if broadcast is None:
        side = sized_broadcast(keyed)
    elif broadcast:
        side = F.broadcast(keyed)
    if spelled is None:
        return fact.withColumn(key, fact_key).join(side, key, how).drop(key)
    text, found = f"_text_{out_id}", f"_spelled_{out_id}"
    known = fact.join(spelled.toDF(text, found), F.col(fact_col) == F.col(text), "left").withColumn(key, F.when(F.col(found).isNull(), fact_key))
    resolved = known.join(side, key, "left").withColumn(out_id, F.coalesce(found, out_id)).drop(key, text, found)
    return resolved if how == "left" else resolved.where(F.col(out_id).isNotNull())
