"""The effect of travel on later cases, against a plain regression with a column for each constant. All rows are made up."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from aerocase.plans import outlook
from aerocase.plans.warehouse import Warehouse


def made_up(spark, states, days, seed=5):
    rng = random.Random(seed)
    start = date(2020, 3, 1)
    state = spark.createDataFrame([(s, f"S{s}", f"State {s}") for s in range(1, states + 1)], "state_id int, code string, name string")
    cases, flights = [], []
    for s in range(1, states + 1):
        total = 0
        for d in range(s % 3, days):
            total += rng.randrange(40)
            cases.append((start + timedelta(d), total, s, 1))
    for _ in range(12 * days):
        flights.append((start + timedelta(rng.randrange(days)), False, rng.randint(1, states), rng.randint(1, states), 1))
    return Warehouse(
        airline=None,
        airport=None,
        county=None,
        state=state,
        case_record=spark.createDataFrame(cases, "date date, cases int, state_id int, county_id int"),
        flight=spark.createDataFrame(flights, "date date, cancelled boolean, origin_state_id int, destination_state_id int, origin_airport_id int"),
    )


def plain_fit(exposed, new_cases, lag):
    seen = [(r, new_cases.get((r.code, r.date + timedelta(lag)))) for r in exposed]
    seen = [(r, later) for r, later in seen if later is not None]
    codes, dates = sorted({r.code for r, _ in seen}), sorted({r.date for r, _ in seen})
    recent = lambda r: sum(new_cases.get((r.code, r.date - timedelta(i)), 0) for i in range(7))
    x = np.array([[math.log1p(r.exposure), math.log1p(recent(r)), *[r.code == c for c in codes], *[r.date == d for d in dates]] for r, _ in seen], float)
    y = np.array([math.log1p(later) for _, later in seen])
    inverse = np.linalg.pinv(x.T @ x)
    b = inverse @ x.T @ y
    scores = x * (y - x @ b)[:, None]
    of_states = np.array([scores[[r.code == c for r, _ in seen]].sum(0) for c in codes])
    return len(seen), b[0], b[1], (inverse @ of_states.T @ of_states @ inverse)[0, 0] ** 0.5


def test_effects_match_a_plain_regression(spark):
    wh = made_up(spark, states=5, days=40)
    exposed = outlook.case_exposure_by_state(wh).collect()
    days = outlook.repair_case_series(wh, outlook.repaired_county_series(wh)).collect()
    new_cases = {(r.code, r.date): r.new_cases for r in days}
    rows = outlook.travel_effect_on_cases(wh).collect()
    assert [r.lag for r in rows] == list(range(1, 29))
    for lag in (1, 7, 20):
        r = rows[lag - 1]
        assert (r.observations, r.effect, r.home_effect, r.std_error) == pytest.approx(plain_fit(exposed, new_cases, lag), rel=1e-6)


def test_effects_that_nothing_tells_are_null(spark):
    two = outlook.travel_effect_on_cases(made_up(spark, states=2, days=25)).collect()
    assert two[0].effect is not None and two[0].std_error is None
    assert tuple(two[27])[1:] == (0, None, None, None)  # no day has another 28 days later
    wh = made_up(spark, states=3, days=10)
    quiet = Warehouse(**{**wh.__dict__, "case_record": wh.case_record.selectExpr("date", "0 AS cases", "state_id", "county_id")})
    rows = outlook.travel_effect_on_cases(quiet).collect()
    assert rows[0].observations > 0 and {r.effect for r in rows} == {None}
    empty = Warehouse(**{**wh.__dict__, "flight": wh.flight.limit(0)})
    assert [tuple(r)[1:] for r in outlook.travel_effect_on_cases(empty).collect()] == [(0, None, None, None)] * 28
