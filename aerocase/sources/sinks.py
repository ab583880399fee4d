"""Writers: warehouse tables, CSV reports and a batched JDBC append."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocase.sources.schemas import CASE_RECORD_SCHEMA, FLIGHT_SCHEMA, LOAD_BATCH
from aerocase.sources.versions import Change, Tables

# Fact tables as stored, with the column that names the load of each row.
FACT_SCHEMAS = {name: T.StructType([*schema.fields, T.StructField(LOAD_BATCH, T.StringType())]) for name, schema in (("flight", FLIGHT_SCHEMA), ("case_record", CASE_RECORD_SCHEMA))}


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table; readers have all that was stored at ``path`` until they have all of ``df``."""
    location, table = os.path.split(path)
    change = Change(df.sparkSession, location)
    change.replace(table, df, partition_by)
    change.publish()


def replace_batch(df: DataFrame, path: str, batch: str, partition_by: list[str] | None = None) -> None:
    """Write the rows of one load, replacing all that the same load wrote to the table before."""
    location, table = os.path.split(path)
    change = Change(df.sparkSession, location)
    change.drop(table, [batch])
    change.add(table, df.withColumn(LOAD_BATCH, F.lit(batch)), [LOAD_BATCH, *(partition_by or [])])
    change.publish()


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a table, or start it with them."""
    location, table = os.path.split(path)
    change = Change(df.sparkSession, location)
    change.add(table, df)
    change.publish()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table, or Parquet files that other writers left at ``path``."""
    location, table = os.path.split(path.rstrip("/"))
    tables = Tables(spark, location)
    return tables.read(table) if table in tables else spark.read.parquet(path)


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, None if there is no such path; other read errors are raised."""
    try:
        return read_table(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def in_one_file(df: DataFrame) -> DataFrame:
    """A sorted, small result in one partition, in its order whichever task finishes first."""
    place = df.withColumn("_place", F.monotonically_increasing_id())
    return place.repartition(1).sortWithinPartitions("_place").drop("_place")


def export_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write a small, ordered report as one CSV file with a header line.

    Fields holding commas, quotes or line breaks are quoted, inner quotes
    doubled. Only for reports: the result passes through one writer task.
    """
    if header is not None:
        df = df.toDF(*header)
    (
        in_one_file(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10000,
    mode: str = "append",
    properties: dict[str, str] | None = None,
) -> None:
    """Append rows to a relational database table, in batches of ``batch_size``.

    Each task opens its own connection and inserts its partition in batches, so
    throughput scales with the number of partitions the database can take.
    """
    options = {"batchsize": str(batch_size)}
    options.update(properties or {})
    df.write.mode(mode).options(**options).jdbc(url, table)
