"""The warehouse: six stored tables and the import that builds them.

Tables under one location, each changed at once for its readers::

    airline, airport, state, county                           dimensions
    flight, case_record                                       facts
    quarantine_flight_records, quarantine_county_reports      invalid raw rows

Facts lie in folders by month, so a filter on ``month`` prunes them, and by
``load_batch``, the unit one load writes: a rerun of a load replaces exactly its
own rows and leaves those of other loads alone.
Dimensions are written before facts, so ids are fixed before facts use them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.plans import load
from aerocase.session import checkpoint_root
from aerocase.sources.raw import RawInputs
from aerocase.sources.schemas import CASE_RECORD_COLUMNS, DECLARED_COLUMNS, DIMENSION_SCHEMAS, FLIGHT_COLUMNS, LOAD_BATCH, WAREHOUSE_TABLES
from aerocase.sources.sinks import FACT_SCHEMAS, append_table, existing_table, read_table, replace_table
from aerocase.sources.versions import Change, Tables

FACT_PARTITIONS = [LOAD_BATCH, "month"]
# Load batch of case reports that were loaded all together.
ALL_REPORTS = "full"


@dataclass
class Warehouse:
    """The six warehouse tables as DataFrames, wherever they came from."""

    airline: DataFrame
    airport: DataFrame
    state: DataFrame
    county: DataFrame
    flight: DataFrame
    case_record: DataFrame

    def dims(self) -> dict[str, DataFrame]:
        return {"airline": self.airline, "airport": self.airport, "state": self.state, "county": self.county}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self) -> None:
        """Open the six tables to ``spark.sql`` under their names."""
        for name in WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(name)


def table_path(location: str, name: str) -> str:
    return os.path.join(location, name)


def quarantine_path(location: str, source: str) -> str:
    return os.path.join(location, f"quarantine_{source}")


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The stored warehouse at ``location``."""
    tables = Tables(spark, location)
    return Warehouse(**{name: tables.read(name) for name in WAREHOUSE_TABLES})


def read_dimensions(spark: SparkSession, location: str, names=("airline", "airport", "state")) -> dict[str, DataFrame]:
    tables = Tables(spark, location)
    return {n: tables.read(n) for n in names}


def read_quarantine(spark: SparkSession, location: str, source: str) -> DataFrame:
    """Raw rows that a load set aside, with the column that fails."""
    return read_table(spark, quarantine_path(location, source)).drop(LOAD_BATCH)


def flights_for_storage(flights: DataFrame, batch: F.Column | str) -> DataFrame:
    """Flight rows with the load batch column that partitions them."""
    b = F.lit(batch) if isinstance(batch, str) else batch
    return flights.select(*FLIGHT_COLUMNS, b.alias(LOAD_BATCH))


def cases_for_storage(cases: DataFrame, batch: str) -> DataFrame:
    return cases.select(*CASE_RECORD_COLUMNS, F.lit(batch).alias(LOAD_BATCH))


def write_lookup_dims(change: Change, raw: RawInputs) -> None:
    """Lookups as dimensions, their ids in file order."""
    for dim, rows in load.build_lookup_dims(raw).items():
        change.replace(dim, rows)


def write_flights(change: Change, raw: RawInputs, rules: load.FlightRules = load.FlightRules()) -> None:
    """All flights, and the rows that are none, in place of those stored.

    Each delivered file is its own load batch, so the table can later be extended
    or repaired one file at a time. With strict rules an unknown code raises.
    """
    flights = load.build_flights(raw.flight_records, {d: change.read(d) for d in load.DIMENSIONS}, rules)
    change.replace("quarantine_flight_records", load.quarantine_flights(raw.flight_records).withColumn(LOAD_BATCH, F.col("file_name")), [LOAD_BATCH])
    change.replace("flight", flights_for_storage(flights, F.col("file_name")), FACT_PARTITIONS)


def write_case_records(change: Change, county_reports: DataFrame, strict: bool = False) -> None:
    """All case records, and the rows that are none, in place of those stored; their counties must be there."""
    cases = load.build_case_records(county_reports, change.read("state"), change.read("county"), strict=strict)
    change.replace("quarantine_county_reports", load.quarantine_cases(county_reports).withColumn(LOAD_BATCH, F.lit(ALL_REPORTS)), [LOAD_BATCH])
    change.replace("case_record", cases_for_storage(cases, ALL_REPORTS), FACT_PARTITIONS)


def load_lookup_dims(spark: SparkSession, raw: RawInputs, location: str) -> dict[str, DataFrame]:
    """Write the airline, airport and state dimensions and return the stored tables."""
    change = Change(spark, location)
    write_lookup_dims(change, raw)
    change.publish()
    return {d: change.read(d) for d in load.DIMENSIONS}


def load_flights(
    spark: SparkSession,
    raw: RawInputs,
    location: str,
    rules: load.FlightRules = load.FlightRules(),
) -> DataFrame:
    """Write the flight fact table and its quarantine, and return the stored flights."""
    change = Change(spark, location)
    write_flights(change, raw, rules)
    change.publish()
    return change.read("flight")


def load_county_dim(spark: SparkSession, raw: RawInputs, location: str) -> DataFrame:
    replace_table(load.build_county_dim(raw.county_reports), table_path(location, "county"))
    return read_table(spark, table_path(location, "county")).orderBy("county_id")


def add_counties(spark: SparkSession, location: str, county_reports: DataFrame) -> DataFrame:
    """Append the counties that reports are the first to name, and return the whole table.

    Stored rows are never rewritten, so a stop in between loses nothing, and a
    repeated call finds the names there.
    """
    path = table_path(location, "county")
    known = existing_table(spark, path)
    checkpoint_root(spark)
    added = load.new_counties(known, county_reports).checkpoint(eager=True)
    if known is None or not added.isEmpty():
        append_table(added, path)
    return read_table(spark, path)


def _known_states_only(change: Change, raw: RawInputs) -> None:
    load._fail_on_unknown(load.unknown_case_states(load.valid_county_reports(raw.county_reports), change.read("state")), "name")


def load_case_records(spark: SparkSession, raw: RawInputs, location: str, strict: bool = False) -> DataFrame:
    """Write the case record table.

    Strict: an unknown state raises before anything is written, and the county
    table is extended with names first seen among the valid rows.
    """
    if strict:
        _known_states_only(Change(spark, location), raw)
        add_counties(spark, location, load.valid_county_reports(raw.county_reports))
    change = Change(spark, location)
    write_case_records(change, raw.county_reports, strict)
    change.publish()
    return change.read("case_record")


def create_warehouse(spark: SparkSession, raw: RawInputs, location: str) -> DataFrame:
    """Set up the six typed tables before any delivery: lookups loaded, counties and facts empty.

    Returns one row per declared column: table_name, position, column_name,
    data_type, nullable and the table's rows. Raises FileExistsError, changing
    nothing, if ``location`` already holds one of the tables.
    """
    tables = Tables(spark, location)
    held = [n for n in WAREHOUSE_TABLES if n in tables]
    if held:
        raise FileExistsError(f"{location} already holds {', '.join(held)}")
    change = Change(spark, location)
    write_lookup_dims(change, raw)
    change.replace("county", spark.createDataFrame([], DIMENSION_SCHEMAS["county"]))
    for fact, schema in FACT_SCHEMAS.items():
        change.replace(fact, spark.createDataFrame([], schema), FACT_PARTITIONS)
    change.publish()
    schemas = {**DIMENSION_SCHEMAS, **FACT_SCHEMAS}
    columns = [
        (table, i, c, schemas[table][c].dataType.simpleString(), schemas[table][c].nullable)
        for table in WAREHOUSE_TABLES
        for i, c in enumerate(DECLARED_COLUMNS[table], 1)
    ]
    declared = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string, nullable boolean")
    return declared.join(F.broadcast(table_counts(spark, location)), "table_name")


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    """(table_name, rows) for the six stored tables."""
    tables = Tables(spark, location)
    return spark.createDataFrame([(n, tables.rows(n)) for n in WAREHOUSE_TABLES], "table_name string, rows bigint")


def import_all(spark: SparkSession, raw: RawInputs, location: str, strict: bool = False) -> DataFrame:
    """Build the whole warehouse (lookups, flights, counties, cases) and count its tables.

    Every table is replaced, so a rerun gives the same counts. Readers have the
    earlier warehouse until all is written, and keep it if the import fails.
    Strict runs the row-by-row rules: blank measures stay NULL, one id per code,
    counties only from valid rows, and the first unknown code or state name
    fails the import.
    """
    change = Change(spark, location)
    write_lookup_dims(change, raw)
    write_flights(change, raw, load.STRICT_FLIGHT_RULES if strict else load.FlightRules())
    if strict:
        _known_states_only(change, raw)
    change.replace("county", load.build_county_dim(load.valid_county_reports(raw.county_reports) if strict else raw.county_reports))
    write_case_records(change, raw.county_reports, strict)
    change.publish()
    return table_counts(spark, location)
