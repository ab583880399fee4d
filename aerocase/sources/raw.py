"""Readers of the raw inputs: three code lookups, flight records and county reports.

Inputs are read with fixed all-text schemas. Parquet inputs are read by column
name; CSV inputs (one header line, comma separated, optional double quotes with
doubled inner quotes) are bound by position. Lookup readers also return each
row's position in its file, which fixes the dimension ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerocase.sources.schemas import (
    COUNTY_REPORT_COLUMNS,
    COUNTY_REPORT_SCHEMA,
    FLIGHT_CSV_SCHEMA,
    FLIGHT_RECORD_COLUMNS,
    FLIGHT_RECORD_SCHEMA,
    LOOKUP_SCHEMA,
)

LOOKUP_TABLES = {"airline": "airline_codes", "airport": "airport_codes", "state": "state_codes"}

# Column carrying a lookup row's position: file path then row number in file.
POSITION_FILE = "_file"
POSITION_ROW = "_row"


def _csv_reader(reader, schema, line_breaks: bool = False):
    # escape='"' reads doubled quotes; lineSep stays unset so LF and CRLF both work.
    return reader.schema(schema).option("header", True).option("escape", '"').option("mode", "FAILFAST").option("multiLine", line_breaks)


def read_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A lookup as (code, description, _file, _row), _row being the 0-based position in its file."""
    if fmt == "parquet":
        df = spark.read.schema(LOOKUP_SCHEMA).parquet(path)
        return df.select(
            "code",
            "description",
            F.col("_metadata.file_path").alias(POSITION_FILE),
            F.col("_metadata.row_index").alias(POSITION_ROW),
        )
    if fmt == "csv":
        df = _csv_reader(spark.read, LOOKUP_SCHEMA).csv(path)
        # Splits of one file are numbered in offset order, so this id follows
        # file order; a window per file (a small lookup) makes it dense.
        tagged = df.select(
            "code",
            "description",
            F.col("_metadata.file_path").alias(POSITION_FILE),
            F.monotonically_increasing_id().alias("_mid"),
        )
        w = Window.partitionBy(POSITION_FILE).orderBy("_mid")
        return tagged.select("code", "description", POSITION_FILE, (F.row_number().over(w) - 1).cast("long").alias(POSITION_ROW))
    raise ValueError(f"unknown lookup format {fmt!r}")


def csv_flight_records(reader, path: str | list[str], line_breaks: bool = False, folders: bool = False) -> DataFrame:
    """Flight CSV files as raw rows, by a batch or stream reader; rows get their file's name.

    With ``line_breaks``, quoted fields may hold some, and one task reads each file
    whole. With ``folders``, a delivery is the files in a folder ``file_name=<name>``.
    """
    columns = [F.col(c) for c in FLIGHT_RECORD_COLUMNS[:-1]]
    if folders:
        schema = StructType(FLIGHT_CSV_SCHEMA.fields + FLIGHT_RECORD_SCHEMA.fields[-1:])
        return _csv_reader(reader, schema, line_breaks).csv(path).select(*columns, "file_name")
    df = _csv_reader(reader, FLIGHT_CSV_SCHEMA, line_breaks).csv(path)
    base = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return df.select(*columns, base.alias("file_name"))


def csv_county_reports(reader, path: str | list[str], line_breaks: bool = False) -> DataFrame:
    """Case report CSV files as raw rows, by a batch or stream reader."""
    return _csv_reader(reader, COUNTY_REPORT_SCHEMA, line_breaks).csv(path).select(*COUNTY_REPORT_COLUMNS)


def read_flight_records(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Raw flight records with the 15 text columns; CSV rows get their file's name."""
    if fmt == "parquet":
        return spark.read.schema(FLIGHT_RECORD_SCHEMA).parquet(*_paths(path))
    if fmt == "csv":
        return csv_flight_records(spark.read, _paths(path))
    raise ValueError(f"unknown flight format {fmt!r}")


def read_county_reports(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Raw county case reports with the six text columns."""
    if fmt == "parquet":
        return spark.read.schema(COUNTY_REPORT_SCHEMA).parquet(*_paths(path))
    if fmt == "csv":
        return csv_county_reports(spark.read, _paths(path))
    raise ValueError(f"unknown case format {fmt!r}")


def _paths(path: str | list[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


class RawInputs:
    """The five raw inputs of one import.

    Each input is given as a DataFrame or as a function returning one; a
    function is called on first use only, so a job that never touches an
    input never reads it.
    """

    NAMES = ("airline_codes", "airport_codes", "state_codes", "flight_records", "county_reports")

    def __init__(self, airline_codes, airport_codes, state_codes, flight_records, county_reports):
        self._given = dict(zip(self.NAMES, (airline_codes, airport_codes, state_codes, flight_records, county_reports)))
        self._frames: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            given = self._given[name]
            self._frames[name] = given if isinstance(given, DataFrame) else given()
        return self._frames[name]

    airline_codes = property(lambda self: self._get("airline_codes"))
    airport_codes = property(lambda self: self._get("airport_codes"))
    state_codes = property(lambda self: self._get("state_codes"))
    flight_records = property(lambda self: self._get("flight_records"))
    county_reports = property(lambda self: self._get("county_reports"))

    def lookup(self, dim: str) -> DataFrame:
        return self._get(LOOKUP_TABLES[dim])


def read_raw_folder(spark: SparkSession, folder: str) -> RawInputs:
    """Read the five raw tables stored as ``<name>.parquet`` in one folder."""

    def p(name: str) -> str:
        return os.path.join(folder, f"{name}.parquet")

    return RawInputs(
        airline_codes=read_lookup(spark, p("airline_codes")),
        airport_codes=read_lookup(spark, p("airport_codes")),
        state_codes=read_lookup(spark, p("state_codes")),
        flight_records=lambda: read_flight_records(spark, p("flight_records")),
        county_reports=lambda: read_county_reports(spark, p("county_reports")),
    )


def read_csv_inputs(
    spark: SparkSession,
    airline: str,
    airport: str,
    state: str,
    flights: str | list[str],
    cases: str | list[str],
) -> RawInputs:
    """Read the raw CSV files: three lookups, any number of flight files, case files.

    Several flight files (for instance one per month) simply append, repeated
    rows included.
    """
    return RawInputs(
        airline_codes=read_lookup(spark, airline, "csv"),
        airport_codes=read_lookup(spark, airport, "csv"),
        state_codes=read_lookup(spark, state, "csv"),
        flight_records=lambda: read_flight_records(spark, flights, "csv"),
        county_reports=lambda: read_county_reports(spark, cases, "csv"),
    )
