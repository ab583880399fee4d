"""A warehouse that is set up once, then filled by batch loads and streams. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from aerocase.functions import columns
from aerocase.plans import analyses, load, warehouse
from aerocase.sources.raw import RawInputs, read_csv_inputs
from aerocase.streaming import imports
from fixture_data import write_fixture


@pytest.fixture
def paths(tmp_path):
    return write_fixture(str(tmp_path))


@pytest.fixture
def raw(spark, paths):
    return read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])


def test_new_warehouse_is_typed_empty_and_never_replaced(spark, tmp_path, raw):
    location = str(tmp_path / "wh")
    columns_ = {(r["table_name"], r["position"]): r for r in warehouse.create_warehouse(spark, raw, location).collect()}
    assert len(columns_) == 3 * 3 + 2 + 13 + 6
    flight = columns_["flight", 7]
    assert (flight["column_name"], flight["data_type"], flight["nullable"], flight["rows"]) == ("distance", "int", True, 0)
    assert columns_["airline", 1]["rows"] == 3 and not columns_["airline", 1]["nullable"]
    wh = warehouse.open_warehouse(spark, location)
    assert analyses.total_miles(wh).first()[0] is None and analyses.average_airtime(wh).first()[0] is None
    with pytest.raises(FileExistsError):
        warehouse.create_warehouse(spark, raw, location)


def test_streams_continue_a_loaded_warehouse(spark, tmp_path, paths, raw):
    location = str(tmp_path / "wh")
    warehouse.import_all(spark, raw, location).collect()
    before = {r["flight_id"]: r for r in imports.stored_flights(spark, location).collect()}
    counties = {tuple(r) for r in warehouse.open_warehouse(spark, location).county.collect()}
    for name in ("first", "second"):
        imports.start_flight_import(spark, str(tmp_path / "flights"), location, str(tmp_path / name), fmt="csv").awaitTermination()
    after = imports.stored_flights(spark, location).collect()
    assert len(after) == len({r["flight_id"] for r in after}) == 3 * len(before) == 18
    assert all(before[r["flight_id"]] == r for r in after if r["flight_id"] in before)

    incoming = str(tmp_path / "cases")
    spark.createDataFrame([("2020-03-04", "New Bay", "Delaware", "9", "4", "0"), ("2020-03-04", "lake", "Delaware", "4", "4", "0")], raw.county_reports.schema).write.option("header", True).csv(incoming)
    n = warehouse.open_warehouse(spark, location).case_record.count()
    imports.start_case_import(spark, incoming, location, str(tmp_path / "third"), fmt="csv").awaitTermination()
    wh = warehouse.open_warehouse(spark, location)
    assert wh.case_record.count() == wh.case_record.select("record_id").distinct().count() == n + 2
    assert {tuple(r) for r in wh.county.collect()} == counties | {(max(i for i, _ in counties) + 1, "New Bay")}


def test_strict_import_of_known_codes_succeeds(spark, tmp_path, raw):
    known = RawInputs(
        raw.airline_codes,
        raw.airport_codes,
        raw.state_codes,
        raw.flight_records.where("mkt_carrier <> 'ZZ'"),
        raw.county_reports.where("state <> 'Atlantis'"),
    )
    rows = dict(warehouse.import_all(spark, known, str(tmp_path / "wh"), strict=True).collect())
    assert (rows["flight"], rows["case_record"], rows["county"]) == (6, 10, 3)
    flights = warehouse.open_warehouse(spark, str(tmp_path / "wh")).flight
    assert flights.where(F.col("air_time").isNull()).count() == 1
    with pytest.raises(load.UnknownKeyError, match="ZZ"):
        warehouse.import_all(spark, raw, str(tmp_path / "strict"), strict=True)


def test_numbers_beyond_an_int_are_invalid(spark):
    texts = ["2147483647", "2147483648", "-2147483648.4", "99999999999999999999999", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "n string").select(columns.blank_or_number("n")).collect()
    assert [r[0] for r in got] == [True, False, True, False, True, True]
