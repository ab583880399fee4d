"""The invented edge fixture from CSV through the warehouse to every core analysis."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from aerocase.plans import analyses, load, warehouse
from aerocase.sources.raw import read_csv_inputs
from fixture_data import write_fixture

D = dt.date


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    paths = write_fixture(folder)
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    location = os.path.join(folder, "warehouse")
    counts = {r.table_name: r.rows for r in warehouse.import_all(spark, raw, location).collect()}
    return raw, location, counts, warehouse.open_warehouse(spark, location)


def test_table_counts(edge):
    _, _, counts, _ = edge
    assert counts == {"airline": 3, "airport": 2, "state": 4, "county": 4, "flight": 6, "case_record": 10}


def test_lookup_ids_follow_file_order(edge):
    _, _, _, wh = edge
    assert [(r.state_id, r.code) for r in wh.state.orderBy("state_id").collect()] == [
        (1, "WA"), (2, "NY"), (3, "DE"), (4, "ON")
    ]
    assert wh.airline.where("airline_id = 2").first().name == 'Sample "Jet" Lines'
    assert wh.state.where("state_id = 4").first().name == "Ontario, Canada"


def test_cumulative_cases(edge):
    rows = [tuple(r) for r in analyses.cumulative_cases_by_state(edge[3]).collect()]
    assert rows == [
        (D(2020, 2, 29), "Washington", 15),
        (D(2020, 2, 29), "New York", 2),
        (D(2020, 3, 1), "New York", 9),
        (D(2020, 3, 1), "Delaware", 3),
        (D(2020, 3, 2), "Washington", 26),
        (D(2020, 3, 3), "Washington", 24),
    ]


def test_new_cases_restart_after_gap_and_stay_negative(edge):
    rows = [tuple(r) for r in analyses.new_cases_by_state(edge[3]).collect()]
    assert rows == [
        (D(2020, 2, 29), "Washington", 15),
        (D(2020, 2, 29), "New York", 2),
        (D(2020, 3, 1), "New York", 7),
        (D(2020, 3, 1), "Delaware", 3),
        (D(2020, 3, 2), "Washington", 26),
        (D(2020, 3, 3), "Washington", -2),
    ]


def test_flights_by_state_and_flagship(edge):
    wh = edge[3]
    assert [tuple(r) for r in analyses.flights_by_state(wh).collect()] == [
        (D(2020, 2, 28), "Washington", 1),
        (D(2020, 2, 29), "Washington", 2),
        (D(2020, 3, 1), "New York", 1),
        (D(2020, 3, 2), "Washington", 1),
        (D(2020, 3, 3), "Washington", 1),
    ]
    assert [tuple(r) for r in analyses.flights_vs_new_cases(wh).collect()] == [
        (D(2020, 2, 28), "Washington", 1, 0),
        (D(2020, 2, 29), "Washington", 2, 15),
        (D(2020, 3, 1), "New York", 1, 7),
        (D(2020, 3, 2), "Washington", 1, 26),
        (D(2020, 3, 3), "Washington", 1, -2),
    ]


def test_trailing_week_spans_calendar_days(edge):
    wh = edge[3]
    # 2020-03-01 has no Washington flights or records, yet stays inside the range;
    # New York's case-only 2020-02-29 adds to its flying day 2020-03-01.
    assert [tuple(r) for r in analyses.trailing_week_flights_vs_new_cases(wh).collect()] == [
        (D(2020, 2, 28), "Washington", 1, 0),
        (D(2020, 2, 29), "Washington", 3, 15),
        (D(2020, 3, 1), "New York", 1, 9),
        (D(2020, 3, 2), "Washington", 4, 41),
        (D(2020, 3, 3), "Washington", 5, 39),
    ]
    three = analyses.trailing_week_flights_vs_new_cases(wh, days=3)
    assert three.columns[2:] == ["number_of_flights_3d", "number_of_new_cases_3d"]
    assert [tuple(r) for r in three.collect()][-2:] == [
        (D(2020, 3, 2), "Washington", 3, 41), (D(2020, 3, 3), "Washington", 2, 24)
    ]


def test_later_new_cases_read_the_shifted_day(edge):
    wh = edge[3]
    one = [tuple(r) for r in analyses.flights_vs_later_new_cases(wh, lag_days=1).collect()]
    assert one == [
        (D(2020, 2, 28), "Washington", 1, 15),
        (D(2020, 2, 29), "Washington", 2, 0),
        (D(2020, 3, 1), "New York", 1, 0),
        (D(2020, 3, 2), "Washington", 1, -2),
        (D(2020, 3, 3), "Washington", 1, 0),
    ]
    two = [r.number_of_new_cases_later for r in analyses.flights_vs_later_new_cases(wh, lag_days=2).collect()]
    assert two == [0, 26, 0, 0, 0]


def test_new_cases_per_departure(edge):
    rows = [tuple(r) for r in analyses.new_cases_per_departure_by_state(edge[3]).collect()]
    assert rows == [("Washington", 5, 39, 7.8), ("New York", 1, 7, 7.0)]


def test_fact_reports(edge):
    wh = edge[3]
    assert [tuple(r) for r in analyses.airline_ranking(wh).collect()] == [("Example Air", 4), ('Sample "Jet" Lines', 2)]
    assert [(r.code, r.number_of_flights_departing) for r in analyses.airport_ranking(wh).collect()] == [
        ("AAA", 5), ("BBB", 1)
    ]
    assert analyses.average_airtime(wh).first()[0] == Decimal("257.5000")
    assert [tuple(r) for r in analyses.flights_per_day(wh).collect()] == [
        (D(2020, 2, 29), 2), (D(2020, 2, 28), 1), (D(2020, 3, 1), 1), (D(2020, 3, 2), 1), (D(2020, 3, 3), 1)
    ]
    assert analyses.total_miles(wh).first()[0] == 12000


def test_blank_air_time_as_null(spark, edge):
    raw, location, _, wh = edge
    dims = warehouse.read_dimensions(spark, location)
    flights = load.build_flights(raw.flight_records, dims, load.FlightRules(blanks="null"))
    nulls = warehouse.Warehouse(**{**wh.__dict__, "flight": flights})
    assert analyses.average_airtime(nulls).first()[0] == Decimal("309.0000")


def test_cancelled_flag_and_blank_tail(edge):
    wh = edge[3]
    row = wh.flight.where("flight_number = 7").first()
    assert row.cancelled is True and row.tail_number == "" and row.air_time == 0
    assert wh.flight.where("duplicate").count() == 1


def test_strict_flights_fail_naming_the_code(spark, edge, tmp_path):
    raw = edge[0]
    location = str(tmp_path / "strict")
    warehouse.load_lookup_dims(spark, raw, location)
    with pytest.raises(load.UnknownKeyError, match="ZZ"):
        warehouse.load_flights(spark, raw, location, load.STRICT_FLIGHT_RULES)
    assert not os.path.exists(os.path.join(location, "flight"))


def test_strict_cases_fail_naming_the_state(spark, edge, tmp_path):
    raw = edge[0]
    location = str(tmp_path / "strict-cases")
    warehouse.load_lookup_dims(spark, raw, location)
    with pytest.raises(load.UnknownKeyError, match="Atlantis"):
        warehouse.load_case_records(spark, raw, location, strict=True)
    assert not os.path.exists(os.path.join(location, "case_record"))


def test_crlf_files_read_alike(spark, tmp_path):
    paths = write_fixture(str(tmp_path), crlf=True)
    raw = read_csv_inputs(spark, paths["airline"], paths["airport"], paths["state"], paths["flights"], paths["cases"])
    location = str(tmp_path / "warehouse")
    counts = {r.table_name: r.rows for r in warehouse.import_all(spark, raw, location).collect()}
    assert counts["flight"] == 6 and counts["case_record"] == 10
    names = [r.name for r in warehouse.open_warehouse(spark, location).state.orderBy("state_id").collect()]
    assert names[-1] == "Ontario, Canada"


def test_rerun_replaces_tables(spark, edge):
    raw, location, counts, _ = edge
    again = {r.table_name: r.rows for r in warehouse.import_all(spark, raw, location).collect()}
    assert again == counts
