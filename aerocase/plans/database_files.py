"""The warehouse as CSV files that a relational database with the same tables can bulk-load."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocase.operators.keys import number_by_position
from aerocase.sources.schemas import DECLARED_COLUMNS, LENGTH_LIMITS, TABLE_KEYS, WAREHOUSE_TABLES
from aerocase.sources.versions import Change, Tables

FACTS = ("flight", "case_record")
EXPORTS = "database_files"


def _field(field: T.StructField) -> Column:
    """A value as written: text in double quotes, all else bare, booleans as 1 or 0, NULL as that word."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(field.dataType, T.BooleanType):
        value = value.cast("int")
    return F.coalesce(value.cast("string"), F.lit("NULL"))


def write_lines(df: DataFrame, path: str, empty: bool) -> None:
    """Write rows as CSV text files of balanced size, each with a header line of its own.

    Spark's CSV writer quotes either every value or only those that need it, so lines
    are put together here. Rebalancing leaves no task without rows, and the
    first row of each task brings the header.
    """
    header = ",".join(df.columns)
    if empty:
        lines = df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    else:
        line = F.concat_ws(",", *map(_field, df.schema.fields))
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        lines = df.hint("rebalance").select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.option("maxRecordsPerFile", 0).option("lineSep", "\n").text(path)


def _numbered(tables: Tables, table: str) -> DataFrame:
    """A table's declared columns; facts are numbered from 1 in the order of their files."""
    columns = DECLARED_COLUMNS[table]
    if table not in FACTS or not tables.rows(table):
        return tables.read(table).select(*columns)
    key = TABLE_KEYS[table]
    placed = tables.read(table, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")).drop(key)
    return number_by_position(placed, "_file", "_row", key, id_type="bigint").select(*columns)


def export_database_files(spark: SparkSession, warehouse: str, location: str) -> DataFrame:
    """(table_name, rows, shortened) after writing the six tables of ``warehouse`` as CSV files.

    Text beyond the length that the database declares is cut; ``shortened`` counts the
    rows concerned. Each export has a folder of its own under ``location``. Its table
    ``database_files`` names the files' folder of each table and is replaced
    last, so a loader that asks it never meets half an export.
    """
    tables = Tables(spark, warehouse)
    export = f"{location}/export-{uuid.uuid4().hex[:12]}"
    written = []
    for table in WAREHOUSE_TABLES:
        limits = LENGTH_LIMITS.get(table, {})
        long = F.lit(False)
        for column, limit in limits.items():
            long = long | (F.length(column) > limit)
        shortened = tables.read(table).where(long).count() if limits else 0
        rows = tables.rows(table)
        cut = {column: F.substring(column, 1, limit) for column, limit in limits.items()}
        write_lines(_numbered(tables, table).withColumns(cut), f"{export}/{table}", empty=not rows)
        written.append((table, rows, shortened, f"{export}/{table}"))
    change = Change(spark, location)
    change.replace(EXPORTS, spark.createDataFrame(written, "table_name string, rows bigint, shortened bigint, path string").coalesce(1))
    change.publish()
    return change.read(EXPORTS).select("table_name", "rows", "shortened").orderBy("table_name")
