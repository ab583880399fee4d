"""Code spellings are counted once, then matched for every role."""

from aerocase.plans import consolidate, load
from aerocase.sources.raw import read_county_reports, read_flight_records
from aerocase.sources.schemas import COUNTY_REPORT_SCHEMA, FLIGHT_RECORD_SCHEMA
from aerocase.sources.sinks import read_table, replace_table
from aerocase.streaming import imports
from aerocase.streaming import reports as reports_stream


def test_spellings_are_stored_before_they_are_matched(spark, tmp_path, monkeypatch):
    row = ("2020-01-02", "AA", "7", "N1", "JFK", "", "NY", "LAX", "", "CA", "0", "N", "300", "2475", "F1")
    path = str(tmp_path / "flights")
    spark.createDataFrame([row], FLIGHT_RECORD_SCHEMA).write.parquet(path)
    flights = read_flight_records(spark, path)
    codes = {"airline": ["AA"], "airport": ["JFK", "LAX"], "state": ["NY"]}
    dims = {d: spark.createDataFrame([(i, c, c) for i, c in enumerate(cs, 1)], f"{d}_id int, code string, name string") for d, cs in codes.items()}
    read, match = [], load.role_mapping
    monkeypatch.setattr(load, "role_mapping", lambda values, *rest: read.append(values.inputFiles()) or match(values, *rest))

    assert load.unknown_flight_keys(flights, dims).collect() == [("destination_state", "CA", 1)]
    assert consolidate.consolidate_flights(flights, dims).count() == 0
    assert imports.tally_flights(flights, dims).collect() == [("flight_records", "F1", 1, 0, 1, 0)]
    assert read == [[], [], []]


def _reports(spark, path, rows):
    spark.createDataFrame([(day, county, state, "1", "5", "0") for day, county, state in rows], COUNTY_REPORT_SCHEMA).write.parquet(path)
    return read_county_reports(spark, path)


def test_county_names_are_stored_before_they_are_grouped(spark, tmp_path):
    reports = _reports(spark, str(tmp_path / "reports"), [("2020-03-01", c, "Ohio") for c in ("Lake", "LAKE", "Lake", None)])
    names = load.canonical_names(load.county_names(reports))
    assert names.inputFiles() == []
    assert sorted(names.collect()) == [("",), ("LAKE",)]


def test_report_spellings_are_read_once_for_state_and_county(spark, tmp_path, monkeypatch):
    reports = _reports(spark, str(tmp_path / "reports"), [("2020-03-01", "Lake", "OHIO"), ("no day", "Erie", "Iowa"), ("2020-03-02", None, None)])
    state = spark.createDataFrame([(1, "OH", "Ohio"), (2, "IA", "Iowa")], "state_id int, code string, name string")
    county = load.build_county_dim(reports)
    read, match = [], load._spelling_map
    monkeypatch.setattr(load, "_spelling_map", lambda texts, *rest: read.append(texts.inputFiles()) or match(texts, *rest))
    assert load.build_case_records(reports, state, county).select("cases", "state_id").collect() == [(5, 1)]
    assert read == [[], []]


def test_streamed_reports_compare_only_other_spellings(spark, tmp_path, monkeypatch):
    source, location = str(tmp_path / "source"), str(tmp_path / "warehouse")
    _reports(spark, source, [("2020-03-01", "Lake", s) for s in ("Ohio", "OHIO", "Ohio ", None)])
    replace_table(spark.createDataFrame([(1, "OH", "Ohio"), (2, "O2", "ohio")], "state_id int, code string, name string"), f"{location}/state")
    given, resolve = [], reports_stream.resolve_key
    monkeypatch.setattr(reports_stream, "resolve_key", lambda *a, **k: given.append(k.get("spelled")) or resolve(*a, **k))
    reports_stream.start_case_totals(spark, source, location, str(tmp_path / "progress")).awaitTermination()
    totals = read_table(spark, reports_stream.case_totals_path(location)).select("state_id", "total")
    assert sorted(totals.collect()) == [(1, 10), (2, 10)]
    assert sorted(given[0].collect()) == [("Ohio", 1), ("Ohio", 2), ("ohio", 1), ("ohio", 2)]
