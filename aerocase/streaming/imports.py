"""Continuous loads of delivered flight files and case reports.

A file-source stream picks up new files in any order; each micro-batch is
cleaned and resolved exactly like the batch loads and written with
``foreachBatch``. A micro-batch is a load of its own, named after the stream's
checkpoint folder and the batch number, so one replayed after a crash replaces
its own rows, and streams never touch rows of batch loads or of each other.
Progress lives in the checkpoint folder, which a restart resumes from.

Ids continue above the largest one that other loads hold in the table.

Facts, quarantine and a tally of the rows show at once, so the tallies of a
delivery always add up, however often a stream was stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocase.functions.columns import match_key
from aerocase.operators.joins import sized_broadcast
from aerocase.plans import load, warehouse
from aerocase.plans.incremental import next_id
from aerocase.session import checkpoint_root
from aerocase.sources.raw import csv_county_reports, csv_flight_records
from aerocase.sources.schemas import COUNTY_REPORT_SCHEMA, FLIGHT_RECORD_SCHEMA, LOAD_BATCH
from aerocase.sources.sinks import read_table
from aerocase.sources.versions import Change

# Rows of each delivery by what became of them.
TALLY = "delivery_tally"


def batch_label(checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch as a load: the same after a restart, different for every stream."""
    return f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}-{batch_id:010d}"


def _file_stream(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def read_flight_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Flight files arriving under ``source`` as Parquet or, with ``fmt='csv'``, as the delivered CSV files.

    ``fmt='csv_folders'`` takes each delivery as a folder ``file_name=<name>`` of CSV files.
    """
    reader = _file_stream(spark, max_files_per_trigger)
    if fmt.startswith("csv"):
        return csv_flight_records(reader, source, line_breaks=True, folders=fmt == "csv_folders")
    return reader.schema(FLIGHT_RECORD_SCHEMA).parquet(source)


def read_case_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Case report files arriving under ``source``, as Parquet or CSV."""
    reader = _file_stream(spark, max_files_per_trigger)
    return csv_county_reports(reader, source, line_breaks=True) if fmt == "csv" else reader.schema(COUNTY_REPORT_SCHEMA).parquet(source)


def _publish(spark: SparkSession, location: str, label: str, fact: str, facts: DataFrame, quarantine: str, invalid: DataFrame, tally: DataFrame) -> None:
    """Show what a micro-batch gives in place of what an earlier attempt at it gave."""
    change = Change(spark, location)
    for table, rows, partitions in ((fact, facts, warehouse.FACT_PARTITIONS), (quarantine, invalid, [LOAD_BATCH]), (TALLY, tally, [LOAD_BATCH])):
        change.drop(table, [label])
        change.add(table, rows.withColumn(LOAD_BATCH, F.lit(label)), partitions)
    change.publish()


def tally_flights(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per delivered file: its rows, those invalid, those valid whose codes lead to no flight, and the flights."""
    checkpoint_root(batch.sparkSession)
    valid = load.valid_flight_records(batch)
    values = load.role_values(batch).checkpoint(eager=True)
    matches = load.role_mapping(values, dims, load.FlightRules()).groupBy("role", "value").agg(F.count(F.lit(1)).alias("n"))
    matches = sized_broadcast(matches.checkpoint(eager=True))
    flights = F.lit(1).cast("long")
    for role, raw, _, _ in load.FLIGHT_ROLES:
        mine = matches.where(F.col("role") == role).select(F.col("value").alias(raw), F.col("n").alias(f"n_{role}"))
        valid = valid.join(mine, raw, "left")
        flights = flights * F.coalesce(f"n_{role}", F.lit(0))
    found = valid.groupBy("file_name").agg(F.count(F.lit(1)).alias("valid"), F.count_if(flights == 0).alias("unmatched"), F.sum(flights).alias("records"))
    rows = batch.groupBy(F.col("file_name").alias("_file")).agg(F.count(F.lit(1)).alias("rows"))
    known = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    tally = rows.join(found, F.col("_file").eqNullSafe(F.col("file_name")), "left")
    return tally.select(F.lit("flight_records").alias("source"), F.col("_file").alias("file_name"), "rows", (F.col("rows") - known("valid")).alias("invalid"), known("unmatched").alias("unmatched"), known("records").alias("records"))


def tally_cases(batch: DataFrame, state: DataFrame) -> DataFrame:
    """The same for case reports, which are one delivery."""
    failed = load.case_failure_reason().isNotNull()
    names = batch.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), F.count_if(failed).alias("invalid"))
    states = state.groupBy(match_key("name").alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    each = names.withColumn("_key", match_key("state")).join(sized_broadcast(states), "_key", "left")
    valid, n = F.col("rows") - F.col("invalid"), F.coalesce("n", F.lit(0))
    sums = [F.sum("rows").alias("rows"), F.sum("invalid").alias("invalid"), F.sum(F.when(n == 0, valid).otherwise(0)).alias("unmatched"), F.sum(valid * n).alias("records")]
    return each.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(a) for c, a in zip(sums, ("rows", "invalid", "unmatched", "records"), strict=True)]).select(F.lit("county_reports").alias("source"), F.lit("").alias("file_name"), "*")


def delivery_tallies(spark: SparkSession, location: str) -> DataFrame:
    """What became of each delivery that streams have brought: source, file_name, rows, invalid, unmatched, records."""
    tallies = read_table(spark, warehouse.table_path(location, TALLY)).groupBy("source", "file_name")
    return tallies.agg(*[F.sum(c).alias(c) for c in ("rows", "invalid", "unmatched", "records")])


def start_flight_import(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start loading flight files arriving under ``source`` into the flight table at ``location``.

    The dimensions must already be stored at ``location``. Invalid rows go to
    the flight quarantine as a side output of each batch.
    """
    dims = warehouse.read_dimensions(spark, location)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        offset = next_id(spark, warehouse.table_path(location, "flight"), "flight_id", label)
        flights = warehouse.flights_for_storage(load.build_flights(batch, dims, id_offset=offset), label)
        _publish(spark, location, label, "flight", flights, "quarantine_flight_records", load.quarantine_flights(batch), tally_flights(batch, dims))

    writer = read_flight_stream(spark, source, max_files_per_trigger, fmt).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_case_import(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start loading case report files arriving under ``source`` into the case record table.

    Counties are created on first sight: each batch appends the names it is the
    first to carry to the county table, where a replay finds them, then
    resolves its rows.
    """
    state = read_table(spark, warehouse.table_path(location, "state"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(checkpoint, batch_id)
        county = warehouse.add_counties(spark, location, load.valid_county_reports(batch))
        offset = next_id(spark, warehouse.table_path(location, "case_record"), "record_id", label)
        cases = warehouse.cases_for_storage(load.build_case_records(batch, state, county, id_offset=offset), label)
        _publish(spark, location, label, "case_record", cases, "quarantine_county_reports", load.quarantine_cases(batch), tally_cases(batch, state))

    writer = read_case_stream(spark, source, max_files_per_trigger, fmt).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_flights(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, warehouse.table_path(location, "flight")).drop(LOAD_BATCH)


def stored_cases_with_county(spark: SparkSession, location: str) -> DataFrame:
    cases = read_table(spark, warehouse.table_path(location, "case_record")).drop(LOAD_BATCH)
    county = read_table(spark, warehouse.table_path(location, "county")).select(
        "county_id", F.col("name").alias("county_name")
    )
    return cases.join(county, "county_id").select(
        "record_id", "date", "month", "cases", "deaths", "state_id", "county_id", "county_name"
    )
