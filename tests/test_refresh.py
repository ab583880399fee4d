"""A lasting warehouse against new, corrected and withdrawn deliveries. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from aerocase.plans import analyses, consolidate, jobs, refresh, warehouse
from aerocase.sources.raw import RawInputs, read_csv_inputs
from aerocase.sources.schemas import FLIGHT_RECORD_COLUMNS, FLIGHT_RECORD_SCHEMA
from aerocase.sources.versions import Tables
from fixture_data import write_fixture

FEBRUARY, MARCH = "FLIGHTS_02.csv", "FLIGHTS_03.csv"


@pytest.fixture
def raw(spark, tmp_path):
    paths = write_fixture(str(tmp_path / "raw"))
    return read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])


def changed(raw, flights=None, cases=None, states=None):
    return RawInputs(raw.airline_codes, raw.airport_codes, states or raw.state_codes, flights or raw.flight_records, cases or raw.county_reports)


def content(spark, location):
    """All facts with names for ids."""
    wh = warehouse.open_warehouse(spark, location)
    names = lambda dim, as_: wh.table(dim).select(F.col(f"{dim}_id").alias(as_), F.col("name").alias(f"{as_}_name"))
    flights = wh.flight.join(names("airline", "airline_id"), "airline_id").join(names("state", "origin_state_id"), "origin_state_id")
    cases = wh.case_record.join(names("county", "county_id"), "county_id").join(names("state", "state_id"), "state_id")
    quarantine = [sorted(map(str, warehouse.read_quarantine(spark, location, s).collect())) for s in ("flight_records", "county_reports")]
    drop = ["flight_id", "record_id", "load_batch", "county_id", "airline_id", "origin_state_id", "destination_state_id", "state_id", "origin_airport_id", "destination_airport_id"]
    tables = [sorted(map(str, t.drop(*drop).collect())) for t in (flights, cases, wh.county, wh.airline)]
    return tables + quarantine


def test_refresh_equals_an_import_of_the_same_inputs(spark, tmp_path, raw):
    location = str(tmp_path / "wh")
    step = lambda inputs: {r["file_name"] or "cases": (r["action"], r["records"]) for r in refresh.refresh_warehouse(spark, inputs, location).collect()}
    ids = lambda: {r["flight_id"]: r["load_batch"] for r in warehouse.open_warehouse(spark, location).flight.collect()}
    counties = lambda: {r["name"]: r["county_id"] for r in warehouse.open_warehouse(spark, location).county.collect()}
    assert step(raw) == {FEBRUARY: ("added", 3), MARCH: ("added", 3), "cases": ("added", 10)}
    first, known = ids(), counties()
    assert step(changed(raw, raw.flight_records.orderBy(F.desc("fl_date")))) == {FEBRUARY: ("kept", 3), MARCH: ("kept", 3), "cases": ("kept", 10)}
    assert Tables(spark, location).version == 0

    repeated = raw.flight_records.unionByName(raw.flight_records.where(F.col("fl_date") == "2020-03-02"))
    april = raw.flight_records.where(F.col("file_name") == FEBRUARY).withColumn("file_name", F.lit("APRIL (new).csv")).withColumn("fl_date", F.when(F.col("mkt_carrier") == "X2", "n/a").otherwise("2020-04-01"))
    fewer = raw.county_reports.where("county <> 'Hill'").unionByName(raw.county_reports.limit(1).withColumn("county", F.lit("Dale")))
    inputs = changed(raw, repeated.unionByName(april), fewer)
    assert step(inputs) == {FEBRUARY: ("kept", 3), MARCH: ("replaced", 4), "APRIL (new).csv": ("added", 2), "cases": ("replaced", 8)}
    warehouse.import_all(spark, inputs, str(tmp_path / "anew")).collect()
    assert content(spark, location) == content(spark, str(tmp_path / "anew"))
    assert {i for i, f in first.items() if f == FEBRUARY} == {i for i, f in ids().items() if f == FEBRUARY} and len(ids()) == 9
    assert counties() == {n: i for n, i in known.items() if n != "Hill"} | {"Dale": max(known.values()) + 1}

    inputs = changed(raw, raw.flight_records.where(F.col("file_name") == MARCH), states=raw.state_codes.where("code <> 'DE'"))
    assert step(inputs) == {FEBRUARY: ("withdrawn", 0), MARCH: ("replaced", 3), "APRIL (new).csv": ("withdrawn", 0), "cases": ("replaced", 9)}
    warehouse.import_all(spark, inputs, str(tmp_path / "anew")).collect()
    assert content(spark, location) == content(spark, str(tmp_path / "anew"))
    assert counties()["Lake"] == known["Lake"]


def test_a_stopped_refresh_leaves_the_warehouse_and_can_be_repeated(spark, tmp_path, raw, monkeypatch):
    location = str(tmp_path / "wh")
    refresh.refresh_warehouse(spark, changed(raw, raw.flight_records.where(F.col("file_name") == FEBRUARY)), location)
    before = content(spark, location)
    with monkeypatch.context() as m:
        m.setattr(warehouse, "write_case_records", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.refresh_warehouse(spark, changed(raw, cases=raw.county_reports.limit(3)), location)
    assert content(spark, location) == before
    assert {r["action"] for r in refresh.refresh_warehouse(spark, raw, location).collect()} == {"added", "kept"}


def test_versions_by_delivery(spark, tmp_path, raw):
    location = str(tmp_path / "wh")
    rows = refresh.grow_by_delivery(spark, raw, location).collect()
    assert [(r["version"], r["file_name"], r["rows"], r["current"]) for r in rows if r["table_name"] == "flight"] == [(0, "", 0, False), (1, FEBRUARY, 3, True), (2, MARCH, 6, False)]
    flights = [{r["flight_id"] for r in Tables(spark, location, v).read("flight").collect()} for v in (0, 1, 2, None)]
    assert list(map(len, flights)) == [0, 3, 6, 3] and flights[1] < flights[2] and flights[3] == flights[1]
    assert warehouse.open_warehouse(spark, location).case_record.count() == 10
    with pytest.raises(FileExistsError):
        refresh.grow_by_delivery(spark, raw, location)


def test_refreshed_reports_equal_those_over_a_new_import(spark, tmp_path, raw):
    location = str(tmp_path / "reports")
    reports = ["cumulative_cases_by_state", "new_cases_by_state", "flights_by_state", "flights_vs_new_cases"]
    february, march = (raw.flight_records.where(F.col("file_name") == f) for f in (FEBRUARY, MARCH))
    steps = [
        raw,
        changed(raw, february.unionByName(march.where("fl_date <> '2020-03-02'")), raw.county_reports.where("date <> '2020-03-02'")),
        changed(raw, march, states=raw.state_codes.where("code <> 'NY'")),
    ]
    known = {}
    for i, inputs in enumerate(steps):
        told = {(r["figure"], str(r["date"]), r["code"]): (r["before"], r["after"]) for r in refresh.refresh_reports(spark, inputs, location).collect()}
        assert refresh.refresh_reports(spark, inputs, location).collect() == []
        warehouse.import_all(spark, inputs, str(tmp_path / f"wh{i}")).collect()
        wh, stored = warehouse.open_warehouse(spark, str(tmp_path / f"wh{i}")), Tables(spark, location)
        want = {name: getattr(analyses, name)(wh).collect() for name in reports}
        assert {name: stored.read(name).collect() for name in reports} == want
        codes = {r["name"]: r["code"] for r in raw.state_codes.withColumnRenamed("description", "name").collect()}
        now = {(f, str(r[0]), codes[r[1]]): r[2] for f, name in zip(("cases", "new_cases", "flights"), reports, strict=False) for r in want[name]}
        assert told == {k: (known.get(k), now.get(k)) for k in known.keys() | now.keys() if known.get(k) != now.get(k)}
        known = now


AIRLINES = [(1, "X1", "Old Air (1950 - 1991)"), (2, "X1", "Example Air"), (3, "x1", "Third Air"), (4, "X2", "Late Air (1990 - 2020)"), (5, "X2", "Next Air"), (6, "X3", "Gone Air (1960 - 1970)"), (7, "X4", "Open Air (2001 - )")]


def flight(carrier="X1", number="1", dup="N", file="A.csv", **other):
    row = dict(zip(FLIGHT_RECORD_COLUMNS, ["2020-05-01", carrier, number, "N1", "AAA", "Alpha", "WA", "BBB", "Beta", "NY", "0.00", dup, "10.00", "5.00", file], strict=True))
    return tuple({**row, **other}.values())


def test_consolidated_flights(spark):
    dims = {"airline": spark.createDataFrame(AIRLINES, "airline_id int, code string, name string")}
    dims["airport"] = spark.createDataFrame([(1, "AAA", "a"), (2, "BBB", "b"), (3, "AAA", "c")], "airport_id int, code string, name string")
    dims["state"] = spark.createDataFrame([(1, "WA", "a"), (2, "NY", "b")], "state_id int, code string, name string")
    rows = [
        flight(), flight(file="B.csv"), flight(), flight(tail_num=None), flight(tail_num=""), flight(carrier="x1"), flight(carrier="X2"), flight(carrier="X2", fl_date="2021-05-01"),
        flight(carrier="X3"), flight(carrier="X4"), flight(carrier="Z9"), flight(dup="Y"), flight(dup="y"), flight(cancelled="1.00"), flight(number="12a"),
    ]
    once = spark.createDataFrame(rows, FLIGHT_RECORD_SCHEMA)
    result = lambda records: sorted((r["airline_id"], str(r["date"]), r["tail_number"], r["cancelled"], r["copies"]) for r in consolidate.consolidate_flights(records, dims).collect())
    day, next_year = "2020-05-01", "2021-05-01"
    want = [(2, day, "", False, 1), (2, day, "", False, 1), (2, day, "N1", False, 1), (2, day, "N1", False, 1), (2, day, "N1", False, 3), (2, day, "N1", True, 1)]
    assert result(once) == want + [(4, day, "N1", False, 1), (5, next_year, "N1", False, 1), (6, day, "N1", False, 1), (7, day, "N1", False, 1)]
    again = once.unionByName(once.where(F.col("file_name") == "A.csv").withColumn("file_name", F.lit("C.csv")))
    assert [r[:-1] for r in result(again)] == [r[:-1] for r in result(once)]


def test_repaired_flights(spark):
    dims = {"airline": spark.createDataFrame(AIRLINES, "airline_id int, code string, name string")}
    dims["airport"] = spark.createDataFrame([(1, "AAA", "a"), (2, "BBB", "b"), (3, "CCC", "c"), (4, "DDD", "d")], "airport_id int, code string, name string")
    dims["state"] = spark.createDataFrame([(1, "WA", "a"), (2, "NY", "b"), (3, "DE", "c")], "state_id int, code string, name string")
    back = {"origin": "BBB", "origin_state_abr": "NY", "dest": "AAA", "dest_state_abr": "WA"}
    rows = [
        flight(number="1"),
        flight(number="1", mkt_carrier=" X1", origin="AAA "),  # the same flight, but for spaces around codes
        flight(number="2", distance="7.00", air_time="", **back),
        flight(number="3", distance="", origin_state_abr="DE"),
        flight(number="4", carrier="??", distance="7.00", origin_state_abr=" DE"),  # unknown airline, still evidence
        flight(number="5", origin_state_abr="ZZ", distance="9.00"),
        flight(number="6", dest="CCC", dest_state_abr=None, distance=None),  # no flight tells the state of CCC
        flight(number="7", dest="DDD", dest_state_abr="DE", distance=None),
        flight(number="8", dest="EEE"),
        flight(number="9", dup="Y", distance="7.00"),
    ]
    records = spark.createDataFrame(rows, FLIGHT_RECORD_SCHEMA)

    def result(records):
        found = consolidate.repair_flights(records, dims).collect()
        assert len({r["flight_id"] for r in found}) == len(found)
        return sorted((r["flight_number"], r["origin_state_id"], r["destination_state_id"], r["new_state"], r["distance"], r["new_distance"], r["air_time"], r["copies"]) for r in found)

    # AAA: WA five times (flights 1, 2, 6, 7, 8), DE twice. Distances 5, 7, 7, 9: the commonest is 7.
    want = [(1, 1, 2, False, 7, True, 10, 2), (2, 2, 1, False, 7, False, None, 1), (3, 1, 2, True, 7, True, 10, 1), (5, 1, 2, True, 7, True, 10, 1), (7, 1, 3, False, None, False, 10, 1)]
    assert result(records) == want
    again = records.unionByName(records.where("mkt_carrier_fl_num = '1'").withColumn("file_name", F.lit("B.csv")))
    assert [r[:-1] for r in result(again)] == [r[:-1] for r in want]
    assert result(records.limit(0)) == []


def test_deliveries_have_files_of_their_own(spark, tmp_path):
    rows = [flight(file=f, tail_num=t, origin=o) for f in ("A.csv", "a.csv", "B (1).csv", "Ü=%.csv") for t, o in (("", " AAA"), (None, "aaa"), (None, "aaa"))]
    records = spark.createDataFrame(rows, FLIGHT_RECORD_SCHEMA)
    for _ in range(2):
        assert sorted(map(str, consolidate.write_deliveries(records, str(tmp_path / "flight_records")).collect())) == sorted(map(str, records.collect()))
    for file in tmp_path.glob("flight_records/run=*/*/*.parquet"):
        assert spark.read.parquet(str(file)).select("file_name").distinct().count() == 1


def test_reports_over_every_job(spark, sf0001):
    assert jobs.flight_records_partitioned(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/flight_records.parquet").count()
    assert jobs.consolidate_flights(spark, sf0001).columns[-1] == "copies"
