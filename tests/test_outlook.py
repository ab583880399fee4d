"""Repaired cases, exposure, recovery and forecast, against hand-worked rows made up for the tests."""

from datetime import date, timedelta

import pytest

from aerocase.plans import jobs, outlook
from aerocase.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(spark):
    day = lambda d: date(2020, 3, d)
    state = spark.createDataFrame([(1, "WA", "Washington"), (2, "NY", "New York"), (3, "DE", "Delaware")], "state_id int, code string, name string")
    airport = spark.createDataFrame([(1, "AAA", "Alpha"), (2, "BBB", "Beta")], "airport_id int, code string, name string")
    # A gap on the 2nd, a dip on the 3rd, a repeated record, and a negative count.
    cases = [(day(1), 10, 1, 1), (day(3), 8, 1, 1), (day(4), 15, 1, 1), (day(4), 15, 1, 1), (day(3), 4, 1, 2), (day(2), -3, 2, 1)]
    case_record = spark.createDataFrame(cases, "date date, cases int, state_id int, county_id int")
    flights = [(day(3), False, 1, 2, 1), (day(3), None, 1, 2, 1), (day(3), True, 1, 2, 1), (day(3), False, 3, 2, 1), (day(3), False, 2, 2, 1), (day(10), False, 1, 3, 1), (day(11), False, 1, 3, 1)]
    flights += [(date(2020, 1, 1 + i % 30), False, 1, 1, 1) for i in range(60)] + [(date(2020, m, 5), False, 1, 1, 1) for m in range(3, 12) for _ in range(62)]
    flight = spark.createDataFrame(flights, "date date, cancelled boolean, origin_state_id int, destination_state_id int, origin_airport_id int")
    return Warehouse(airline=None, airport=airport, state=state, county=None, flight=flight, case_record=case_record)


def test_repaired_series(small):
    rows = outlook.repair_case_series(small, outlook.repaired_county_series(small)).collect()
    assert [(r.date.day, r.code, r.cases, r.new_cases) for r in rows] == [
        (1, "WA", 10, 10), (2, "WA", 10, 0), (2, "NY", 0, 0), (3, "WA", 14, 4), (3, "NY", 0, 0), (4, "WA", 19, 5), (4, "NY", 0, 0),
    ]


def test_exposure(small):
    rows = [(r.date.day, r.code, r.arrivals, r.exposure, r.main_source) for r in outlook.case_exposure_by_state(small).collect()]
    assert rows == [(3, "NY", 3, 28, "WA"), (10, "DE", 1, 5, "WA"), (11, "DE", 1, 0, None)]


def test_recovery(small):
    [row] = outlook.traffic_recovery_by_airport(small).collect()
    assert (row.code, row.baseline, row.low_month, row.low_share, row.december_share) == ("AAA", 1.0, 12, 0.0, 0.0)


def test_forecast_uses_training_days_only_and_beats_last_week(spark, sf0001, small):
    rows = jobs.forecast_departures_by_state(spark, sf0001).collect()
    error = lambda name: sum((r[name] - r.departures) ** 2 for r in rows) ** 0.5
    assert rows and error("forecast") <= 0.9 * error("naive")
    start = date(2020, 1, 6)
    days = [start + timedelta(i) for i in range(84)]
    frame = lambda busy: spark.createDataFrame([(d, 1) for d in days for _ in range(1 + (d.weekday() == 4) + busy * (d > days[55]))], "date date, origin_state_id int")
    quiet, busy = (outlook.forecast_departures_by_state(Warehouse(**{**small.__dict__, "flight": frame(b)})).collect() for b in (0, 5))
    assert [r.forecast for r in quiet] == [r.forecast for r in busy] == pytest.approx([1 + (r.date.weekday() == 4) for r in quiet])
    assert len(quiet) == 28 and [r.naive for r in quiet] == [r.departures for r in quiet]
