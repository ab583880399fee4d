"""Where travel could carry the disease, how traffic recovered, and what to expect next.

All reports first reduce the facts to counts per day and state (or month and
airport), so their windows and joins see rows that don't grow with traffic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocase.operators.joins import sized_broadcast
from aerocase.plans.analyses import _label, departures_per_state_day
from aerocase.plans.warehouse import Warehouse
from aerocase.session import work_location

TEST_DAYS = 28
LEVEL_DAYS = 28
WEEKDAY_DAYS = 56
LAG_DAYS = 28

FLOWN = "NOT coalesce(cancelled, false)"


# ---------------------------------------------------------------- repaired cases


def repaired_county_series(wh: Warehouse) -> DataFrame:
    """(state_id, county_id, date, cases) for every day from a series' first record to the latest date of any.

    A day's count is the highest reported so far, at least 0: gaps are filled,
    later dips ignored, repeated records counted once.
    """
    last = wh.case_record.agg(F.max("date")).first()[0]
    series = Window.partitionBy("state_id", "county_id").orderBy("date")
    daily = wh.case_record.groupBy("state_id", "county_id", "date").agg(F.max("cases").alias("cases"))
    after = F.coalesce(F.date_sub(F.lead("date").over(series), 1), F.lit(last).cast("date"))
    held = daily.select("state_id", "county_id", "date", after.alias("until"), F.greatest(F.max("cases").over(series), F.lit(0)).alias("cases"))
    return held.select("state_id", "county_id", F.explode(F.sequence("date", "until")).alias("date"), "cases")


def repaired_state_days(series: DataFrame) -> DataFrame:
    """(state_id, date, cases, new_cases) from repaired county series; new cases are never negative."""
    days = series.groupBy("state_id", "date").agg(F.sum("cases").cast("bigint").alias("cases"))
    before = F.lag("cases", 1, 0).over(Window.partitionBy("state_id").orderBy("date"))
    return days.withColumn("new_cases", F.col("cases") - before)


def repair_case_series(wh: Warehouse, series: DataFrame) -> DataFrame:
    """Plausible total and new cases of each state and day."""
    days = _label(repaired_state_days(series), wh.state, "state_id", "state_id", {"code": "code", "name": "name"})
    return days.orderBy("date", "state_id").select("date", "code", "name", "cases", "new_cases")


def _recent_cases(days: DataFrame) -> DataFrame:
    """(date, state_id, recent): new cases of the seven days up to each date."""
    week = days.select("state_id", "new_cases", F.explode(F.sequence("date", F.date_add("date", 6))).alias("date"))
    return week.groupBy("date", "state_id").agg(F.sum("new_cases").alias("recent"))


def _exposed_days(wh: Warehouse, recent: DataFrame) -> DataFrame:
    """(date, state_id, arrivals, exposure, top) for each state-day with flights from other states."""
    flown = wh.flight.where(FLOWN).where("origin_state_id != destination_state_id")
    links = flown.groupBy("date", "destination_state_id", "origin_state_id").agg(F.count(F.lit(1)).alias("arrivals"))
    links = links.join(recent.withColumnRenamed("state_id", "origin_state_id"), ["date", "origin_state_id"], "left")
    links = links.withColumn("exposure", F.col("arrivals") * F.coalesce("recent", F.lit(0)))
    top = F.max(F.struct("exposure", (-F.col("origin_state_id")).alias("order")))
    return links.groupBy("date", F.col("destination_state_id").alias("state_id")).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("exposure").alias("exposure"), top.alias("top")
    )


def case_exposure_by_state(wh: Warehouse) -> DataFrame:
    """Flights arriving from other states, weighed by the last seven days' new cases where they came from."""
    found = _exposed_days(wh, _recent_cases(repaired_state_days(repaired_county_series(wh))))
    found = _label(found, wh.state, "state_id", "state_id", {"code": "code", "name": "name"})
    sources = wh.state.select(F.col("state_id").alias("source_id"), F.col("code").alias("main_source"))
    source = F.when(F.col("exposure") > 0, -F.col("top.order"))
    found = found.withColumn("source_id", source).join(sized_broadcast(sources), "source_id", "left")
    return found.orderBy("date", "state_id").select("date", "code", "name", "arrivals", "exposure", "main_source")


def _without_means(values: np.ndarray, state: np.ndarray, date: np.ndarray) -> np.ndarray:
    """What is left of each column after the best fit of one constant per state and one per date.

    Dates are averaged out first, so that only one equation per state is solved.
    """
    days = np.bincount(date)[:, None]
    per_day = lambda m: np.stack([np.bincount(date, column) for column in m.T], axis=1) / days
    of_state = np.eye(state.max() + 1)[state]
    of_state -= per_day(of_state)[date]
    left = values - per_day(values)[date]
    return left - of_state @ np.linalg.lstsq(of_state.T @ of_state, of_state.T @ left, rcond=1e-10)[0]


def _fit_lag(rows: pd.DataFrame) -> pd.DataFrame:
    """Effects of travel and of the state's own outbreak at one lag, by least squares."""
    rows = rows.sort_values(["date", "state_id"])
    state, date = (np.unique(rows[c], return_inverse=True)[1] for c in ("state_id", "date"))
    values = np.log1p(rows[["exposure", "recent", "later"]].to_numpy(float))
    left = _without_means(values, state, date)
    known, later = left[:, :2], left[:, 2]
    found = {"lag": rows["lag"].iloc[0], "observations": len(rows), "effect": None, "home_effect": None, "std_error": None}
    size = np.sqrt((values[:, :2] ** 2).sum(0))
    # Nothing but rounding is left of an effect that the constants or the other effect explain.
    if size.all() and np.linalg.matrix_rank(known / size, tol=1e-9) == 2:
        inverse = np.linalg.inv(known.T @ known)
        effects = inverse @ (known.T @ later)
        found["effect"], found["home_effect"] = effects
        if state.max() >= 2:
            scores = known * (later - known @ effects)[:, None]
            of_states = np.stack([np.bincount(state, s) for s in scores.T], axis=1)
            found["std_error"] = np.sqrt((inverse @ of_states.T @ of_states @ inverse)[0, 0])
    return pd.DataFrame([found])


def travel_effect_on_cases(wh: Warehouse) -> DataFrame:
    """How strongly arrivals from states with many cases go along with new cases 1 to 28 days later.

    For each lag, the logarithm of a state's later new cases is explained by that of
    its exposure, that of its own recent cases, and one constant for each state and each
    date. The standard error allows for days of one state that depend on each other.
    Effects that the observations don't determine are NULL. A lag has at most one
    observation for each state and date, so one task can fit it whatever the traffic.
    """
    spark = wh.flight.sparkSession
    folder = work_location(spark, "state-days")
    repaired_state_days(repaired_county_series(wh)).write.parquet(folder)
    days = spark.read.parquet(folder)
    recent = _recent_cases(days)
    exposed = _exposed_days(wh, recent).join(recent, ["date", "state_id"], "left").select("date", "state_id", "exposure", F.coalesce("recent", F.lit(0)).alias("recent"))
    lags = F.explode(F.sequence(F.lit(1), F.lit(LAG_DAYS))).alias("lag")
    later = days.select("state_id", F.col("new_cases").alias("later"), F.col("date").alias("later_date"))
    rows = exposed.select("*", lags).withColumn("later_date", F.date_add("date", F.col("lag"))).join(later, ["state_id", "later_date"])
    schema = "lag int, observations bigint, effect double, home_effect double, std_error double"
    fitted = rows.drop("later_date").groupBy("lag").applyInPandas(_fit_lag, schema)
    every = spark.range(1, LAG_DAYS + 1).select(F.col("id").cast("int").alias("lag"))
    return every.join(fitted, "lag", "left").fillna(0, ["observations"]).orderBy("lag")


# ---------------------------------------------------------------- traffic


def traffic_recovery_by_airport(wh: Warehouse) -> DataFrame:
    """Each airport's lowest month and December of 2020, as shares of its daily departures in January and February."""
    flown = wh.flight.where(FLOWN).where(F.col("date").between("2020-01-01", "2020-12-31"))
    months = {m: F.count_if(F.month("date") == m).alias(f"m{m}") for m in range(1, 13)}
    counts = flown.groupBy("origin_airport_id").agg(*months.values())
    days = {m: 30 if m in (4, 6, 9, 11) else 31 for m in range(3, 13)}
    levels = F.array(*[F.struct((F.col(f"m{m}") / n).alias("level"), F.lit(m).alias("month")) for m, n in days.items()])
    shares = counts.select("origin_airport_id", ((F.col("m1") + F.col("m2")) / 60).alias("baseline"), F.array_min(levels).alias("low"), (F.col("m12") / 31).alias("december"))
    found = _label(shares.where("baseline > 0"), wh.airport, "origin_airport_id", "airport_id", {"code": "code", "name": "name"})
    return found.orderBy("origin_airport_id").select(
        "code",
        "name",
        "baseline",
        F.col("low.month").alias("low_month"),
        (F.col("low.level") / F.col("baseline")).alias("low_share"),
        (F.col("december") / F.col("baseline")).alias("december_share"),
    )


def forecast_departures_by_state(wh: Warehouse) -> DataFrame:
    """Daily departures of each state over the last four weeks, beside two forecasts from the days before.

    ``naive`` repeats the last training week. ``forecast`` is the state's mean
    over the last four training weeks, times the weekday's share of all states'
    departures over the last eight; single states' weekdays are too noisy.
    """
    daily = departures_per_state_day(wh)
    last = wh.flight.agg(F.max("date")).first()[0]
    end = F.date_sub(F.lit(last).cast("date"), TEST_DAYS)
    train = daily.where(F.col("date") <= end)
    level = F.sum(F.when(F.col("date") > F.date_sub(end, LEVEL_DAYS), F.col("number_of_flights")).otherwise(0)) / LEVEL_DAYS
    states = train.groupBy("state_id").agg(level.alias("level"))

    recent = train.where(F.col("date") > F.date_sub(end, WEEKDAY_DAYS))
    weekdays = recent.groupBy(F.weekday("date").alias("weekday")).agg(F.sum("number_of_flights").alias("n"))
    weekdays = weekdays.select("weekday", (7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("factor"))  # seven rows

    rows = states.select("state_id", "level", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, TEST_DAYS))).alias("date"))
    weeks = F.ceil(F.datediff("date", end) / 7).cast("int")
    rows = rows.withColumn("weekday", F.weekday("date")).withColumn("same_day", F.date_sub("date", weeks * 7))
    rows = rows.join(F.broadcast(weekdays), "weekday", "left").join(daily, ["state_id", "date"], "left")
    week = train.select("state_id", F.col("date").alias("same_day"), F.col("number_of_flights").alias("naive"))
    rows = _label(rows.join(week, ["state_id", "same_day"], "left"), wh.state, "state_id", "state_id", {"code": "code"})
    return rows.orderBy("date", "state_id").select(
        "date",
        "code",
        F.coalesce("number_of_flights", F.lit(0)).alias("departures"),
        F.coalesce("naive", F.lit(0)).alias("naive"),
        (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("forecast"),
    )
