"""State-day reports kept current while flights and case reports stream in.

Raw rows are validated and resolved against the stored dimensions with
stream-static broadcast joins, then counted or summed per state and day by a
stateful streaming aggregation. No watermark is set, so a late row updates the
count of its own day however late it arrives; the aggregation state lives in
the checkpoint folder and survives restarts. After each micro-batch the whole
aggregate (at most one row per state and day) replaces the published table,
and day-over-day deltas are derived from it with the same window as the batch
reports. The watermarked variant instead closes each day after a lateness
limit and drops rows that arrive later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocase.operators.joins import keyed_dimension, resolve_key, spelled_dimension
from aerocase.operators.series import daily_delta
from aerocase.plans import load, warehouse
from aerocase.session import checkpoint_root
from aerocase.sources.sinks import read_table, replace_table
from aerocase.streaming.imports import read_case_stream, read_flight_stream


def _resolved_flights(spark: SparkSession, stream: DataFrame, location: str) -> DataFrame:
    dims = warehouse.read_dimensions(spark, location)
    return load.build_flights(stream, dims, with_ids=False)


def _resolved_cases(spark: SparkSession, stream: DataFrame, location: str) -> DataFrame:
    """Valid case rows with their state id; the county plays no part in state totals."""
    state = read_table(spark, warehouse.table_path(location, "state"))
    facts = load.clean_cases(load.valid_county_reports(stream))
    states = keyed_dimension(state, "name", "state_id", "state_id")
    # Stored once, so that names spelled as in the state table need no collation key in any micro-batch.
    checkpoint_root(spark)
    spelled = F.broadcast(spelled_dimension(states, "state_id").checkpoint(eager=True))
    return resolve_key(facts, "state_text", states, "state_id", broadcast=True, spelled=spelled)


def _publish_complete(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path)

    return write


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("complete").foreachBatch(_publish_complete(path))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def departures_path(location: str) -> str:
    return os.path.join(location, "live", "departures_per_state_day")


def case_totals_path(location: str) -> str:
    return os.path.join(location, "live", "case_totals_per_state_day")


def start_departures(
    spark: SparkSession, source: str, location: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep (date, state_id, number_of_flights) current as flight files arrive."""
    flights = _resolved_flights(spark, read_flight_stream(spark, source, max_files_per_trigger), location)
    agg = flights.groupBy("date", F.col("origin_state_id").alias("state_id")).agg(F.count(F.lit(1)).alias("number_of_flights"))
    return _start(agg, departures_path(location), checkpoint, available_now)


def start_case_totals(
    spark: SparkSession, source: str, location: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep (date, state_id, total) current as case report files arrive."""
    cases = _resolved_cases(spark, read_case_stream(spark, source, max_files_per_trigger), location)
    agg = cases.groupBy("date", "state_id").agg(F.sum("cases").cast("bigint").alias("total"))
    return _start(agg, case_totals_path(location), checkpoint, available_now)


def _state_names(spark: SparkSession, location: str, alias: str) -> DataFrame:
    state = read_table(spark, warehouse.table_path(location, "state"))
    return F.broadcast(state.select("state_id", F.col("name").alias(alias)))


def current_flights_by_state(spark: SparkSession, location: str) -> DataFrame:
    d = read_table(spark, departures_path(location))
    out = d.join(_state_names(spark, location, "name"), "state_id")
    return out.orderBy("date", "state_id").select("date", "name", "number_of_flights")


def _current_new_cases(spark: SparkSession, location: str) -> DataFrame:
    t = read_table(spark, case_totals_path(location))
    return daily_delta(t, ["state_id"], "date", "total", "new")


def current_new_cases_by_state(spark: SparkSession, location: str) -> DataFrame:
    n = _current_new_cases(spark, location).join(_state_names(spark, location, "name"), "state_id")
    return n.orderBy("date", "state_id").select("date", "name", F.col("new").alias("new_cases"))


def current_flights_vs_new_cases(spark: SparkSession, location: str) -> DataFrame:
    d = read_table(spark, departures_path(location))
    n = _current_new_cases(spark, location).select("date", "state_id", "new")
    out = d.join(n, ["date", "state_id"], "left").join(_state_names(spark, location, "state"), "state_id")
    return out.orderBy("date", "state_id").select(
        "date", "state", "number_of_flights", F.coalesce(F.col("new"), F.lit(0)).alias("number_of_new_cases")
    )


def start_watermarked_departures(
    spark: SparkSession,
    source: str,
    location: str,
    output: str,
    checkpoint: str,
    lateness: str = "31 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily departures per state, each day closed once the watermark passes it.

    The event time is the flight date. A day's count is emitted once, after
    the watermark (latest flight date seen minus ``lateness``) passes the end
    of that day; rows for a closed day are dropped. A delivery covers a month in
    no order, so the limit must be a month at least to keep rows that are on time. Results append to a
    Parquet table whose commit log makes the output exactly-once.
    """
    flights = _resolved_flights(spark, read_flight_stream(spark, source, max_files_per_trigger), location)
    timed = flights.withColumn("event_time", F.col("date").cast("timestamp")).withWatermark("event_time", lateness)
    agg = timed.groupBy(F.window("event_time", "1 day"), F.col("origin_state_id").alias("state_id")).agg(
        F.count(F.lit(1)).alias("number_of_flights")
    )
    out = agg.select(F.to_date(F.col("window.start")).alias("date"), "state_id", "number_of_flights")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def watermarked_departures(spark: SparkSession, location: str, output: str) -> DataFrame:
    d = read_table(spark, output)
    out = d.join(_state_names(spark, location, "name"), "state_id")
    return out.orderBy("date", "state_id").select("date", "name", "number_of_flights")
