"""Analyses over the warehouse.

Every report aggregates the fact first and joins dimension labels afterwards,
so the join sees one row per group rather than one per flight, and groups stay
keyed by surrogate id: two ids with the same name remain two rows. Counts
include cancelled, flagged-duplicate and repeated flights, as stored.

The state-day reports share one plan: cases are summed per state and day
(partial aggregation absorbs busy states before the shuffle), then a window
over each state's days subtracts the previous calendar day's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocase.operators.joins import sized_broadcast
from aerocase.operators.series import daily_delta, with_previous_day
from aerocase.plans.warehouse import Warehouse


def _label(df: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, cols: dict[str, str]) -> DataFrame:
    """Join dimension columns onto an aggregate by surrogate id (inner)."""
    side = dim.select(F.col(dim_key).alias(fact_key), *[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.join(sized_broadcast(side), fact_key)


# ---------------------------------------------------------------- cases per state and day


def state_day_totals(wh: Warehouse, value: str = "cases") -> DataFrame:
    """(date, state_id, total): summed cumulative ``value`` per state and day."""
    return wh.case_record.groupBy("date", "state_id").agg(F.sum(value).cast("bigint").alias("total"))


def state_day_new_cases(wh: Warehouse, value: str = "cases") -> DataFrame:
    """(date, state_id, total, new): day-over-day change of each state's total."""
    return daily_delta(state_day_totals(wh, value), ["state_id"], "date", "total", "new")


def cumulative_cases_by_state(wh: Warehouse) -> DataFrame:
    t = state_day_totals(wh)
    out = _label(t, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", F.col("total").alias("cases"))


def new_cases_by_state(wh: Warehouse) -> DataFrame:
    d = state_day_new_cases(wh)
    out = _label(d, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", F.col("new").alias("new_cases"))


def new_deaths_by_state(wh: Warehouse) -> DataFrame:
    d = state_day_new_cases(wh, "deaths")
    out = _label(d, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", F.col("new").alias("new_deaths"))


def new_cases_by_county(wh: Warehouse) -> DataFrame:
    """Day-over-day change per (state, county) series; same-named counties of a state share one."""
    t = wh.case_record.groupBy("date", "state_id", "county_id").agg(F.sum("cases").cast("bigint").alias("total"))
    d = daily_delta(t, ["state_id", "county_id"], "date", "total", "new")
    d = _label(d, wh.state, "state_id", "state_id", {"name": "state"})
    d = _label(d, wh.county, "county_id", "county_id", {"name": "county"})
    return d.orderBy("date", "state_id", "county_id").select("date", "state", "county", F.col("new").alias("new_cases"))


def negative_new_cases(wh: Warehouse) -> DataFrame:
    t = with_previous_day(state_day_totals(wh), ["state_id"], "date", "total", "previous_total")
    neg = t.where(F.col("previous_total").isNotNull() & (F.col("total") < F.col("previous_total")))
    out = _label(neg, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select(
        "date", "name", "total", "previous_total", (F.col("total") - F.col("previous_total")).alias("new_cases")
    )


def case_series_gaps(wh: Warehouse) -> DataFrame:
    """Runs of missing days inside each state's record range, with the total after each gap."""
    t = state_day_totals(wh)
    w = Window.partitionBy("state_id").orderBy("date")
    g = t.withColumn("prev_date", F.lag("date").over(w)).where(F.datediff("date", "prev_date") > 1)
    g = g.select(
        "state_id",
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev_date") - 1).cast("int").alias("days"),
        F.col("total").alias("total_after"),
    )
    out = _label(g, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("state_id", "gap_start").select("state", "gap_start", "gap_end", "days", "total_after")


# ---------------------------------------------------------------- flights per state and day


def departures_per_state_day(wh: Warehouse, state_col: str = "origin_state_id") -> DataFrame:
    """(date, state_id, number_of_flights)."""
    return wh.flight.groupBy("date", F.col(state_col).alias("state_id")).agg(F.count(F.lit(1)).alias("number_of_flights"))


def flights_by_state(wh: Warehouse) -> DataFrame:
    f = departures_per_state_day(wh)
    out = _label(f, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", "number_of_flights")


def arrivals_by_state(wh: Warehouse) -> DataFrame:
    f = departures_per_state_day(wh, "destination_state_id")
    out = _label(f, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", "number_of_flights")


def _flights_vs_cases(wh: Warehouse, state_col: str) -> DataFrame:
    f = departures_per_state_day(wh, state_col)
    # New cases are computed over all case days before the join, so a day
    # without flights still serves as the previous day of the next one.
    c = state_day_new_cases(wh).select("date", "state_id", "new")
    joined = f.join(c, ["date", "state_id"], "left")
    out = _label(joined, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("date", "state_id").select(
        "date", "state", "number_of_flights", F.coalesce(F.col("new"), F.lit(0)).alias("number_of_new_cases")
    )


def flights_vs_new_cases(wh: Warehouse) -> DataFrame:
    """Flagship: departures beside newly reported cases per state-day with departures."""
    return _flights_vs_cases(wh, "origin_state_id")


def arrivals_vs_new_cases(wh: Warehouse) -> DataFrame:
    return _flights_vs_cases(wh, "destination_state_id")


def state_day_activity(wh: Warehouse) -> DataFrame:
    """Departures and new cases for every state-day with either one (NULL new cases without a record)."""
    f = departures_per_state_day(wh)
    c = state_day_new_cases(wh).select("date", "state_id", "new")
    joined = f.join(c, ["date", "state_id"], "full")
    out = _label(joined, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("date", "state_id").select(
        "date",
        "state",
        F.coalesce(F.col("number_of_flights"), F.lit(0)).alias("number_of_flights"),
        F.col("new").alias("number_of_new_cases"),
    )


def case_only_state_days(wh: Warehouse) -> DataFrame:
    f = departures_per_state_day(wh).select("date", "state_id")
    c = state_day_new_cases(wh).join(f, ["date", "state_id"], "left_anti")
    out = _label(c, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("date", "state_id").select("date", "name", F.col("new").alias("new_cases"))


def flights_cases_correlation_by_state(wh: Warehouse) -> DataFrame:
    """Pearson correlation of daily departures and new cases per state over the flagship rows.

    Two passes over the (small) state-day rows: per-state means by a window,
    then sums of centred products, so constant series give exactly zero
    spread and a NULL correlation instead of a division by zero.
    """
    f = departures_per_state_day(wh)
    c = state_day_new_cases(wh).select("date", "state_id", "new")
    j = f.join(c, ["date", "state_id"], "left").select(
        "state_id",
        F.col("number_of_flights").cast("double").alias("x"),
        F.coalesce(F.col("new"), F.lit(0)).cast("double").alias("y"),
    )
    w = Window.partitionBy("state_id")
    centred = j.select(
        "state_id", (F.col("x") - F.avg("x").over(w)).alias("dx"), (F.col("y") - F.avg("y").over(w)).alias("dy")
    )
    agg = centred.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    ok = (F.col("days") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    out = _label(agg, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("state_id").select("state", "days", corr.alias("correlation"))


def trailing_week_flights_vs_new_cases(wh: Warehouse, days: int = 7) -> DataFrame:
    """Per state-day with departures: departures and new cases over that day and the ``days - 1`` before it.

    The window is a calendar range, not a row count: a day with no departures
    and no case record adds 0, and a day with case records but no departures
    still adds its new cases. Both series are first reduced to one row per
    state and day, so each state's window holds at most one row per calendar
    day however many flights or county records that state has.
    """
    f = departures_per_state_day(wh)
    c = state_day_new_cases(wh).select("date", "state_id", "new")
    day = f.join(c, ["date", "state_id"], "full").select(
        "date",
        "state_id",
        F.col("number_of_flights").isNotNull().alias("_has_flights"),
        F.coalesce(F.col("number_of_flights"), F.lit(0)).alias("flights"),
        F.coalesce(F.col("new"), F.lit(0)).alias("new"),
    )
    if days < 1:
        raise ValueError("days must be a positive integer")
    w = Window.partitionBy("state_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    flights_col, cases_col = f"number_of_flights_{days}d", f"number_of_new_cases_{days}d"
    rolled = day.select(
        "date",
        "state_id",
        "_has_flights",
        F.sum("flights").over(w).cast("bigint").alias(flights_col),
        F.sum("new").over(w).cast("bigint").alias(cases_col),
    ).where(F.col("_has_flights"))
    out = _label(rolled, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("date", "state_id").select("date", "state", flights_col, cases_col)


def flights_vs_later_new_cases(wh: Warehouse, lag_days: int = 14) -> DataFrame:
    """Per state-day with departures: its departures beside the new cases reported ``lag_days`` later.

    New cases are those of the flagship (the change against the previous
    calendar day), read on the shifted day; a state without a record on that
    day shows 0. The shift is an equi-join on the date moved back by the lag,
    so both sides stay one row per state and day.
    """
    f = departures_per_state_day(wh)
    c = state_day_new_cases(wh).select(
        F.date_sub("date", lag_days).alias("date"), "state_id", F.col("new").alias("later")
    )
    joined = f.join(c, ["date", "state_id"], "left")
    out = _label(joined, wh.state, "state_id", "state_id", {"name": "state"})
    return out.orderBy("date", "state_id").select(
        "date",
        "state",
        "number_of_flights",
        F.coalesce(F.col("later"), F.lit(0)).alias("number_of_new_cases_later"),
    )


def new_cases_per_departure_by_state(wh: Warehouse) -> DataFrame:
    """Per origin state: departures and new cases summed over the flagship rows, and their ratio.

    Only state-days with departures count, each with its new cases (0
    without a record), so the ratio reads as new cases reported per departing
    flight on flying days.
    """
    f = departures_per_state_day(wh)
    c = state_day_new_cases(wh).select("date", "state_id", "new")
    per = (
        f.join(c, ["date", "state_id"], "left")
        .groupBy("state_id")
        .agg(
            F.sum("number_of_flights").cast("bigint").alias("departures"),
            F.sum(F.coalesce(F.col("new"), F.lit(0))).cast("bigint").alias("new_cases"),
        )
    )
    out = _label(per, wh.state, "state_id", "state_id", {"name": "state"})
    ratio = F.col("new_cases").cast("double") / F.col("departures").cast("double")
    return out.orderBy("state_id").select("state", "departures", "new_cases", ratio.alias("new_cases_per_departure"))


def flights_by_state_month(wh: Warehouse) -> DataFrame:
    f = wh.flight.groupBy("month", F.col("origin_state_id").alias("state_id")).agg(
        F.count(F.lit(1)).alias("number_of_flights")
    )
    out = _label(f, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("month", "state_id").select(F.col("month").cast("int").alias("month"), "name", "number_of_flights")


def busiest_day_by_state(wh: Warehouse) -> DataFrame:
    f = departures_per_state_day(wh)
    w = Window.partitionBy("state_id")
    top = f.withColumn("_max", F.max("number_of_flights").over(w)).where(F.col("number_of_flights") == F.col("_max"))
    out = _label(top, wh.state, "state_id", "state_id", {"name": "name"})
    return out.orderBy("state_id", "date").select("name", "date", "number_of_flights")


# ---------------------------------------------------------------- rankings and totals


def _per_airline(wh: Warehouse, *aggs) -> DataFrame:
    a = wh.flight.groupBy("airline_id").agg(*aggs)
    return _label(a, wh.airline, "airline_id", "airline_id", {"name": "name"})


def airline_ranking(wh: Warehouse) -> DataFrame:
    out = _per_airline(wh, F.count(F.lit(1)).alias("number_of_flights"))
    return out.orderBy(F.desc("number_of_flights"), "airline_id").select("name", "number_of_flights")


def airline_ranking_by_month(wh: Warehouse) -> DataFrame:
    a = wh.flight.groupBy("month", "airline_id").agg(F.count(F.lit(1)).alias("number_of_flights"))
    a = a.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("number_of_flights"))).cast("int"))
    out = _label(a, wh.airline, "airline_id", "airline_id", {"name": "name"})
    return out.orderBy("month", "rank", "airline_id").select(
        F.col("month").cast("int").alias("month"), "name", "number_of_flights", "rank"
    )


def airport_ranking(wh: Warehouse) -> DataFrame:
    a = wh.flight.groupBy(F.col("origin_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("number_of_flights_departing")
    )
    out = _label(a, wh.airport, "airport_id", "airport_id", {"code": "code", "name": "name"})
    return out.orderBy(F.desc("number_of_flights_departing"), "airport_id").select(
        "code", "name", "number_of_flights_departing"
    )


def top_airports(wh: Warehouse, k: int = 10) -> DataFrame:
    """Airports with departure rank at most ``k``; ties at the boundary all stay."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    a = wh.flight.groupBy(F.col("origin_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("number_of_flights_departing")
    )
    n = F.col("number_of_flights_departing")
    # An airport's rank is at most k exactly when its count reaches the k-th
    # largest count. That count comes from a distributed top-k (each task keeps
    # k rows) as a scalar subquery, so only the winners and their ties are ranked.
    kth = a.orderBy(n.desc()).limit(k).agg(F.min(n)).scalar()
    top = a.where(n >= kth)
    top = top.withColumn("rank", F.rank().over(Window.orderBy(n.desc())).cast("int"))
    out = _label(top, wh.airport, "airport_id", "airport_id", {"code": "code", "name": "name"})
    return out.orderBy("rank", "airport_id").select("rank", "code", "name", "number_of_flights_departing")


def airport_daily_departures(wh: Warehouse) -> DataFrame:
    a = wh.flight.groupBy(F.col("origin_airport_id").alias("airport_id"), "date").agg(
        F.count(F.lit(1)).alias("number_of_flights_departing")
    )
    out = _label(a, wh.airport, "airport_id", "airport_id", {"code": "code"})
    return out.orderBy("date", F.desc("number_of_flights_departing"), "airport_id").select(
        "code", "date", "number_of_flights_departing"
    )


def average_airtime(wh: Warehouse) -> DataFrame:
    """Mean air time as decimal(14,4), rounded half up; NULL without flights."""
    return wh.flight.agg(F.avg(F.col("air_time").cast("decimal(10,0)")).alias("average_airtime"))


def average_airtime_by_airline(wh: Warehouse) -> DataFrame:
    out = _per_airline(
        wh,
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("air_time").cast("decimal(10,0)")).alias("average_airtime"),
    )
    return out.orderBy("airline_id").select("name", "flights", "average_airtime")


def flights_per_day(wh: Warehouse) -> DataFrame:
    d = wh.flight.groupBy("date").agg(F.count(F.lit(1)).alias("flights_per_day"))
    return d.orderBy(F.desc("flights_per_day"), "date").select("date", "flights_per_day")


def flights_per_day_by_airline(wh: Warehouse) -> DataFrame:
    a = wh.flight.groupBy("date", "airline_id").agg(F.count(F.lit(1)).alias("number_of_flights"))
    out = _label(a, wh.airline, "airline_id", "airline_id", {"name": "name"})
    return out.orderBy("date", "airline_id").select("date", "name", "number_of_flights")


def total_miles(wh: Warehouse) -> DataFrame:
    return wh.flight.agg(F.sum(F.col("distance").cast("bigint")).alias("total_miles"))


def total_miles_by_airline(wh: Warehouse) -> DataFrame:
    out = _per_airline(wh, F.sum(F.col("distance").cast("bigint")).alias("total_miles"))
    return out.orderBy(F.desc("total_miles"), "airline_id").select("name", "total_miles")


def cancellation_rate_by_airline(wh: Warehouse) -> DataFrame:
    out = _per_airline(
        wh,
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.count_if(F.col("cancelled").isNull()).alias("unknown"),
    )
    known = F.col("flights") - F.col("unknown")
    rate = F.when(known > 0, F.col("cancelled").cast("double") / known.cast("double"))
    return out.orderBy("airline_id").select("name", "flights", "cancelled", "unknown", rate.alias("cancellation_rate"))


def route_ranking(wh: Warehouse) -> DataFrame:
    r = wh.flight.groupBy("origin_airport_id", "destination_airport_id").agg(
        F.count(F.lit(1)).alias("number_of_flights"), F.sum(F.col("distance").cast("bigint")).alias("total_miles")
    )
    r = _label(r, wh.airport, "origin_airport_id", "airport_id", {"code": "origin"})
    r = _label(r, wh.airport, "destination_airport_id", "airport_id", {"code": "dest"})
    return r.orderBy(F.desc("number_of_flights"), "origin_airport_id", "destination_airport_id").select(
        "origin", "dest", "number_of_flights", "total_miles"
    )


def aircraft_utilization(wh: Warehouse) -> DataFrame:
    """Per tail number (as stored, '' left out): flights, days, miles, airlines, cancellations.

    Flights are counted per aircraft, day and airline first, in one scan. The sets
    gathered after that hold no more than the days of the calendar and the airlines.
    """
    f = wh.flight.where(F.col("tail_number") != F.lit(""))
    days = f.groupBy("tail_number", "date", "airline_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("distance").cast("bigint")).alias("total_miles"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
    )
    out = days.groupBy("tail_number").agg(
        *[F.sum(c).alias(c) for c in ("flights", "total_miles", "cancelled")],
        F.size(F.collect_set("date")).cast("bigint").alias("days"),
        F.size(F.collect_set("airline_id")).cast("bigint").alias("airlines"),
    )
    return out.orderBy("tail_number").select("tail_number", "flights", "days", "total_miles", "airlines", "cancelled")


# ---------------------------------------------------------------- approximate reports


def approx_distinct_aircraft_by_airline(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per airline (relative error ``rsd``)."""
    f = wh.flight
    out = _per_airline(
        wh,
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(F.when(f.tail_number != F.lit(""), f.tail_number), rsd).cast("double").alias("aircraft"),
    )
    return out.orderBy("airline_id").select("name", "flights", "aircraft")


def approx_median_airtime_by_airline(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median air time of flights not cancelled, per airline (rank error about 1/accuracy)."""
    f = wh.flight.where(~F.coalesce(F.col("cancelled"), F.lit(False)))
    a = f.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("air_time", 0.5, accuracy).alias("median_airtime"),
    )
    out = _label(a, wh.airline, "airline_id", "airline_id", {"name": "name"})
    return out.orderBy("airline_id").select("name", "flights", F.col("median_airtime").cast("int").alias("median_airtime"))


def approx_heavy_airports(wh: Warehouse, min_share: float = 0.01) -> DataFrame:
    """Airports with at least ``min_share`` of all departures, with their shares.

    The per-airport counts are exact (a partial aggregate per task, then one
    row per airport), so the reported shares carry no estimation error.
    """
    per = wh.flight.groupBy(F.col("origin_airport_id").alias("airport_id")).agg(F.count(F.lit(1)).alias("n"))
    # The total is a scalar subquery over the per-airport counts.
    total = per.agg(F.sum("n")).scalar()
    shares = per.select("airport_id", (F.col("n") / total).alias("share"))
    heavy = shares.where(F.col("share") >= F.lit(min_share))
    out = _label(heavy, wh.airport, "airport_id", "airport_id", {"code": "code"})
    return out.orderBy(F.desc("share"), "airport_id").select("code", "share")
