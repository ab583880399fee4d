"""Incremental loads: append a delivered flight file or a case batch, resume an import.

Each load writes a ``load_batch`` of its own, so a rerun of the same file or
batch replaces its rows instead of doubling them, and rows of other loads keep
their ids and values. New ids start above the table's current maximum, so they
never collide.

The resumable import publishes the flights of a few delivered files at a time.
A restarted import asks the warehouse which deliveries it holds and loads the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators.joins import sized_broadcast
from aerocase.plans import load, warehouse
from aerocase.session import finer_reads
from aerocase.sources.raw import RawInputs
from aerocase.sources.schemas import LOAD_BATCH
from aerocase.sources.sinks import existing_table, read_table, replace_batch
from aerocase.sources.versions import Change, Tables


def next_id(spark: SparkSession, path: str, column: str, batch: str) -> int:
    """The first id above those that loads other than ``batch`` hold in the table at ``path``.

    Reads one column; two loads into the same table must not run at the same time.
    """
    stored = existing_table(spark, path)
    top = None if stored is None else stored.where(F.col(LOAD_BATCH) != F.lit(batch)).agg(F.max(column)).first()[0]
    return 0 if top is None else int(top) + 1


def load_files(change: Change, records: DataFrame, names: list[str], rules: load.FlightRules = load.FlightRules(), show: bool = True) -> dict[str, int]:
    """Load the delivered files ``names``, whose rows are ``records``, in place of their earlier rows.

    Writes flights and quarantine in one change, and returns the flights of each
    file that has any. With ``show=False`` the flights wait to be shown by file.
    """
    with finer_reads(change.spark):
        dims = {d: change.read(d) for d in load.DIMENSIONS}
        change.drop("flight", names)
        top = change.read("flight").agg(F.max("flight_id")).first()[0] if "flight" in change else None
        flights = load.build_flights(records, dims, rules, id_offset=0 if top is None else top + 1)
        change.drop("quarantine_flight_records", names)
        change.add("quarantine_flight_records", load.quarantine_flights(records).withColumn(LOAD_BATCH, F.col("file_name")), [LOAD_BATCH])
        return change.add("flight", warehouse.flights_for_storage(flights, F.col("file_name")), warehouse.FACT_PARTITIONS, show)


def append_flight_file(
    spark: SparkSession,
    raw: RawInputs,
    location: str,
    file_name: str,
    rules: load.FlightRules = load.FlightRules(),
) -> DataFrame:
    """Add the flights of one delivered file to the stored flight table; returns that file's flights.

    Rows already stored for other files are untouched. Rerunning the same file
    replaces its flights; their new ids start above the current maximum id of
    the other files' rows. Late rows count under their own date and month.
    """
    change = Change(spark, location)
    load_files(change, raw.flight_records.where(F.col("file_name") == F.lit(file_name)), [file_name], rules)
    change.publish()
    return change.read("flight").where(F.col(LOAD_BATCH) == F.lit(file_name)).drop(LOAD_BATCH)


def append_case_batch(
    spark: SparkSession,
    location: str,
    batch: DataFrame,
    batch_name: str,
) -> DataFrame:
    """Append a batch of raw case reports, creating counties first seen in it.

    The county table is extended get-or-create style (known names keep their
    ids), then the batch's valid, state-matched rows are written as their own
    load batch. Returns the batch's records with the county name beside the id.
    """
    county = warehouse.add_counties(spark, location, batch)
    state = read_table(spark, warehouse.table_path(location, "state"))
    case_path = warehouse.table_path(location, "case_record")
    offset = next_id(spark, case_path, "record_id", batch_name)
    cases = load.build_case_records(batch, state, county, id_offset=offset)
    replace_batch(load.quarantine_cases(batch), warehouse.quarantine_path(location, "county_reports"), batch_name)
    replace_batch(warehouse.cases_for_storage(cases, batch_name), case_path, batch_name, ["month"])
    out = read_table(spark, case_path).where(F.col(LOAD_BATCH) == F.lit(batch_name)).drop(LOAD_BATCH)
    names = county.select("county_id", F.col("name").alias("county_name"))
    return out.join(sized_broadcast(names), "county_id").select(
        "record_id", "date", "month", "cases", "deaths", "state_id", "county_id", "county_name"
    )


# ---------------------------------------------------------------- resumable import


def loaded_files(spark: SparkSession, location: str) -> set[str]:
    """Flight files whose rows, flights or not, the warehouse at ``location`` holds."""
    files = existing_table(spark, warehouse.table_path(location, "loaded_file"))
    return set() if files is None else {r[0] for r in files.select("file_name").distinct().collect()}


def resumable_import(
    spark: SparkSession,
    raw: RawInputs,
    location: str,
    max_files: int | None = None,
    group: int = 6,
) -> DataFrame:
    """Import the warehouse a few delivered flight files at a time, resuming where a stopped import got to.

    Dimensions are rebuilt only when no file is loaded yet, so a resumed import
    keeps the ids its flights use. ``group`` files are read in one pass and
    published together, with a note of their names. ``max_files`` bounds how many
    new files this run loads (it stops there, as a stopped import would).
    Counties and cases follow once all flight files are in. Returns the table
    counts once complete, before that the names of the files loaded so far.
    """
    done = loaded_files(spark, location)
    if not done:
        warehouse.load_lookup_dims(spark, raw, location)
    # The list of delivered files is one row per file, small however many rows they hold.
    files = sorted(r[0] for r in raw.flight_records.select("file_name").distinct().collect())
    todo = [f for f in files if f not in done]
    budget = todo if max_files is None else todo[:max_files]
    for i in range(0, len(budget), group):
        names = budget[i : i + group]
        records = raw.flight_records.where(F.col("file_name").isin(names))
        change = Change(spark, location)
        load_files(change, records, names)
        change.add("loaded_file", spark.createDataFrame([(n,) for n in names], "file_name string"))
        change.publish()
    if len(todo) > len(budget):
        return read_table(spark, warehouse.table_path(location, "loaded_file"))
    if "case_record" not in Tables(spark, location):
        warehouse.load_county_dim(spark, raw, location)
        warehouse.load_case_records(spark, raw, location)
    return warehouse.table_counts(spark, location)
