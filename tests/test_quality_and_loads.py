"""Audit, quarantine, unknown keys, incremental and resumable loads."""

import pytest
from pyspark.sql import functions as F

from aerocase.plans import incremental, jobs, load, warehouse
from aerocase.sources.raw import read_raw_folder
from aerocase.sources.sinks import read_table, replace_table
from aerocase.sources.versions import Change


def test_audit_of_import_is_clean_on_keys(spark, sf0001):
    rows = jobs.audit_warehouse(spark, sf0001).collect()
    bad = [(r.table_name, r.rule, r.violations) for r in rows if r.rule.startswith(("primary_key", "foreign_key")) and r.violations]
    assert bad == []
    rules = {(r.table_name, r.rule) for r in rows}
    assert ("flight", "length:tail_number") in rules and ("airline", "unique_code") in rules
    assert ("flight", "not_null:cancelled") not in rules


def test_quarantine_reasons(spark):
    # Made-up raw flight rows, each failing a different check.
    cols = ["fl_date", "mkt_carrier", "mkt_carrier_fl_num", "tail_num", "origin", "origin_city_name", "origin_state_abr",
            "dest", "dest_city_name", "dest_state_abr", "cancelled", "dup", "air_time", "distance", "file_name"]
    good = ["2020-01-02", "X1", "1", "N1", "AAA", "A", "WA", "BBB", "B", "NY", "0.00", "N", "10.00", "100.00", "F"]
    rows = [good]
    for col, bad in [("fl_date", "2020-02-30"), ("mkt_carrier_fl_num", "12a"), ("cancelled", "x"), ("air_time", "NA"), ("distance", "1e3")]:
        r = list(good)
        r[cols.index(col)] = bad
        rows.append(r)
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    reasons = [r.reason for r in load.quarantine_flights(df).collect()]
    assert sorted(reasons) == sorted(["fl_date", "mkt_carrier_fl_num", "cancelled", "air_time", "distance"])


def test_append_file_rerun_replaces(spark, sf0001, tmp_path):
    raw = read_raw_folder(spark, sf0001)
    location = str(tmp_path / "wh")
    dims = warehouse.load_lookup_dims(spark, raw, location)
    last = raw.flight_records.agg(F.max("file_name")).first()[0]
    others = load.build_flights(raw.flight_records.where(F.col("file_name") != last), dims)
    path = warehouse.table_path(location, "flight")
    replace_table(warehouse.flights_for_storage(others, F.col("file_name")), path, warehouse.FACT_PARTITIONS)
    before = {r.flight_id for r in read_table(spark, path).select("flight_id").collect()}
    first = incremental.append_flight_file(spark, raw, location, last).count()
    second = incremental.append_flight_file(spark, raw, location, last).count()
    stored = read_table(spark, path)
    full = load.build_flights(raw.flight_records, dims).count()
    assert first == second and stored.count() == full
    kept = {r.flight_id for r in stored.where(F.col("load_batch") != last).select("flight_id").collect()}
    assert kept == before
    assert stored.select("flight_id").distinct().count() == full


def test_resumable_import_equals_full_import(spark, sf0001, tmp_path):
    raw = read_raw_folder(spark, sf0001)
    location = str(tmp_path / "resume")
    partial = incremental.resumable_import(spark, raw, location, max_files=4)
    assert partial.count() == 4
    resumed = {r.table_name: r.rows for r in incremental.resumable_import(spark, raw, location).collect()}
    full = {r.table_name: r.rows for r in warehouse.import_all(spark, raw, str(tmp_path / "full")).collect()}
    assert resumed == full


def test_deliveries_in_few_files_of_a_table_are_read_by_many_tasks(spark, sf0001, tmp_path, monkeypatch):
    raw, location, path = read_raw_folder(spark, sf0001), str(tmp_path / "warehouse"), str(tmp_path / "records")
    warehouse.load_lookup_dims(spark, raw, location)
    cores = spark.sparkContext.defaultParallelism
    raw.flight_records.limit(1000).repartition(5 * cores).write.parquet(path)
    tasks, build, before = [], load.build_flights, spark.conf.get("spark.sql.files.minPartitionNum", None)

    def counted(records, *args, **options):
        tasks.append(records.select("*").rdd.getNumPartitions())
        return build(records, *args, **options)

    monkeypatch.setattr(load, "build_flights", counted)
    incremental.load_files(Change(spark, location), spark.read.parquet(path), ["any"])
    assert tasks[0] > 2 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before


def test_case_batch_rerun_and_counties(spark, sf0001, tmp_path):
    raw = read_raw_folder(spark, sf0001)
    location = str(tmp_path / "cases")
    warehouse.load_lookup_dims(spark, raw, location)
    early = raw.county_reports.where(F.col("date") < "2020-07-01")
    late = raw.county_reports.where(~(F.col("date") < "2020-07-01"))
    incremental.append_case_batch(spark, location, early, "initial").collect()
    ids_before = {tuple(r) for r in read_table(spark, warehouse.table_path(location, "county")).collect()}
    a = incremental.append_case_batch(spark, location, late, "late").count()
    b = incremental.append_case_batch(spark, location, late, "late").count()
    ids_after = {tuple(r) for r in read_table(spark, warehouse.table_path(location, "county")).collect()}
    assert a == b and ids_before <= ids_after
    total = read_table(spark, warehouse.table_path(location, "case_record")).count()
    assert total == jobs.load_case_records(spark, sf0001).count()


def test_strict_flight_load_fails_on_real_dirt(spark, sf0001):
    with pytest.raises(load.UnknownKeyError):
        jobs.load_flights_strict(spark, sf0001).collect()
