"""Every analysis with a SQL equivalent matches it, rows and order, on the small and odd tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from aerocase.plans import jobs
from aerocase.plans.equivalent_sql import EQUIVALENT_SQL, STANDIN_SQL

RAW_TABLES = ["airline_codes", "airport_codes", "state_codes", "flight_records", "county_reports"]
ORDER_TABLES = ["lineitem", "supplier", "nation", "region", "orders", "customer"]
UNORDERED = {"quarantine_flight_rows", "quarantine_case_rows", "repeated_flight_rows"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES + ORDER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_queries_match_sql(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    con = _duck(folder)
    mismatched = []
    for name, sql in {**EQUIVALENT_SQL, **STANDIN_SQL}.items():
        got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
        if name in UNORDERED:
            got, want = sorted(map(repr, got)), sorted(map(repr, want))
        if got != want:
            mismatched.append(name)
    assert mismatched == []


def test_counts_add_up(spark, sf0001):
    wh = jobs.stored_warehouse(spark, sf0001)
    flights = wh.flight.count()
    assert sum(r.number_of_flights for r in jobs.flights_by_state(spark, sf0001).collect()) == flights
    assert sum(r.flights_per_day for r in jobs.flights_per_day(spark, sf0001).collect()) == flights
    assert sum(r.number_of_flights_departing for r in jobs.airport_ranking(spark, sf0001).collect()) == flights
    assert sum(r.number_of_flights for r in jobs.airline_ranking(spark, sf0001).collect()) == flights
    flagship = jobs.flights_vs_new_cases(spark, sf0001).collect()
    assert {(r.date, r.state) for r in flagship} == {(r.date, r.name) for r in jobs.flights_by_state(spark, sf0001).collect()}


def test_orders(spark, sf0001):
    rows = jobs.flights_per_day(spark, sf0001).collect()
    keys = [(-r.flights_per_day, r.date) for r in rows]
    assert keys == sorted(keys)
    dates = [r.date for r in jobs.flights_vs_new_cases(spark, sf0001).collect()]
    assert dates == sorted(dates)
    assert isinstance(dates[0], dt.date)
