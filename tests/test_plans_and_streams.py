"""Physical plans stay JVM-side with broadcast dimension joins; streams survive restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aerocase.plans import analyses, jobs, load, warehouse
from aerocase.sources.raw import read_csv_inputs, read_raw_folder
from aerocase.streaming import imports, reports
from fixture_data import write_fixture


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_load_broadcasts_and_stays_jvm_side(spark, sf0001):
    raw = read_raw_folder(spark, sf0001)
    dims = warehouse.read_dimensions(spark, jobs.imported_location(spark, sf0001))
    plan = _plan(load.build_flights(raw.flight_records, dims))
    assert plan.count("BroadcastHashJoin") == 5
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SortMergeJoin"):
        assert bad not in plan


def test_reports_prune_columns(spark, sf0001):
    wh = jobs.stored_warehouse(spark, sf0001)
    plan = _plan(analyses.airline_ranking(wh))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "flight" in line][0]
    assert "ReadSchema: struct<airline_id:int>" in scan


def test_stream_import_restart_equals_batch(spark, tmp_path):
    folder = str(tmp_path)
    paths = write_fixture(folder)
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    location = os.path.join(folder, "wh")
    warehouse.load_lookup_dims(spark, raw, location)
    source = os.path.join(folder, "incoming")
    ckpt = os.path.join(folder, "ckpt")
    records = raw.flight_records
    for name in ["FLIGHTS_03.csv", "FLIGHTS_02.csv"]:
        records.where(F.col("file_name") == name).write.mode("append").partitionBy("file_name").parquet(source)
        imports.start_flight_import(spark, source, location, ckpt).awaitTermination()
    imports.start_flight_import(spark, source, location, ckpt).awaitTermination()
    streamed = imports.stored_flights(spark, location)
    batch = load.build_flights(records, warehouse.read_dimensions(spark, location))
    cols = [c for c in streamed.columns if c != "flight_id"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    assert streamed.select("flight_id").distinct().count() == streamed.count() == 6


def test_stream_new_cases_match_batch(spark, tmp_path):
    folder = str(tmp_path)
    paths = write_fixture(folder)
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    location = os.path.join(folder, "wh")
    warehouse.load_lookup_dims(spark, raw, location)
    source = os.path.join(folder, "incoming")
    ckpt = os.path.join(folder, "ckpt")
    cases = raw.county_reports.withColumn("d", F.col("date"))
    for day in ["2020-03-03", "2020-03-01", "2020-02-29", "2020-03-02"]:
        cases.where(F.col("d") == day).write.mode("append").partitionBy("d").parquet(source)
        reports.start_case_totals(spark, source, location, ckpt).awaitTermination()
    got = [tuple(r) for r in reports.current_new_cases_by_state(spark, location).collect()]
    assert got[-1] == (dt.date(2020, 3, 3), "Washington", -2)
    assert got[-2] == (dt.date(2020, 3, 2), "Washington", 26)
