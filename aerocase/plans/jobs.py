"""Jobs: each takes a session and the folder of raw tables and returns a DataFrame.

The analyses run over a stored warehouse. Within one Spark application the
warehouse of a raw folder is imported once, under the shared checkpoint
folder, and reused by every later analysis of that folder, the way a data team
imports once and then queries the stored tables.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from aerocase.plans import analyses, consolidate, database_files, incremental, load, network, outlook, quality, refresh, reports, standin, warehouse
from aerocase.session import work_location
from aerocase.sources.raw import RawInputs, read_raw_folder
from aerocase.sources.schemas import CASE_RECORD_COLUMNS, FLIGHT_COLUMNS
from aerocase.sources.sinks import read_table, replace_table
from aerocase.sources.versions import Change

_IMPORTED: dict[tuple, str] = {}
_LOCK = threading.Lock()


def _input_state(spark: SparkSession, raw_dir: str) -> tuple:
    """Number, newest change and total size of the raw files; reads only their listing."""
    paths = [f"{raw_dir}/{name}.parquet" for name in RawInputs.NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return tuple(files.agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum("length")).first())


def imported_location(spark: SparkSession, raw_dir: str) -> str:
    """Location of this application's import of ``raw_dir``, importing it on first use and after its files change."""
    key = (spark.sparkContext.applicationId, raw_dir, _input_state(spark, raw_dir))
    with _LOCK:
        location = _IMPORTED.get(key)
        if location is None:
            location = work_location(spark, "warehouse")
            warehouse.import_all(spark, read_raw_folder(spark, raw_dir), location).collect()
            _IMPORTED[key] = location
    return location


def stored_warehouse(spark: SparkSession, raw_dir: str) -> warehouse.Warehouse:
    return warehouse.open_warehouse(spark, imported_location(spark, raw_dir))


# ---------------------------------------------------------------- the nine core analyses


def cumulative_cases_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative cases per state and day, summed over county records."""
    return analyses.cumulative_cases_by_state(stored_warehouse(spark, raw_dir))


def new_cases_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day-over-day change of each state's summed cumulative total."""
    return analyses.new_cases_by_state(stored_warehouse(spark, raw_dir))


def flights_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Departing flights per origin state and day."""
    return analyses.flights_by_state(stored_warehouse(spark, raw_dir))


def flights_vs_new_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flagship: departures beside new cases per state-day with departures."""
    return analyses.flights_vs_new_cases(stored_warehouse(spark, raw_dir))


def airline_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.airline_ranking(stored_warehouse(spark, raw_dir))


def airport_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.airport_ranking(stored_warehouse(spark, raw_dir))


def average_airtime(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.average_airtime(stored_warehouse(spark, raw_dir))


def flights_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.flights_per_day(stored_warehouse(spark, raw_dir))


def total_miles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.total_miles(stored_warehouse(spark, raw_dir))


# ---------------------------------------------------------------- further analyses


def average_airtime_blanks_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average air time over flights loaded with blank air times as NULL (skipped)."""
    raw = read_raw_folder(spark, raw_dir)
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    flights = load.build_flights(raw.flight_records, dims, load.FlightRules(blanks="null"))
    wh = stored_warehouse(spark, raw_dir)
    return analyses.average_airtime(warehouse.Warehouse(**{**wh.__dict__, "flight": flights}))


def flights_by_state_exact_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Departures per state and day with codes matched code point for code point."""
    raw = read_raw_folder(spark, raw_dir)
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    flights = load.build_flights(raw.flight_records, dims, load.FlightRules(exact=True))
    wh = stored_warehouse(spark, raw_dir)
    return analyses.flights_by_state(warehouse.Warehouse(**{**wh.__dict__, "flight": flights}))


def _over_warehouse(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(stored_warehouse(spark, raw_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


new_deaths_by_state = _over_warehouse(analyses.new_deaths_by_state)
new_cases_by_county = _over_warehouse(analyses.new_cases_by_county)
negative_new_cases = _over_warehouse(analyses.negative_new_cases)
case_series_gaps = _over_warehouse(analyses.case_series_gaps)
arrivals_by_state = _over_warehouse(analyses.arrivals_by_state)
arrivals_vs_new_cases = _over_warehouse(analyses.arrivals_vs_new_cases)
state_day_activity = _over_warehouse(analyses.state_day_activity)
case_only_state_days = _over_warehouse(analyses.case_only_state_days)
flights_cases_correlation_by_state = _over_warehouse(analyses.flights_cases_correlation_by_state)
trailing_week_flights_vs_new_cases = _over_warehouse(analyses.trailing_week_flights_vs_new_cases)
new_cases_per_departure_by_state = _over_warehouse(analyses.new_cases_per_departure_by_state)
flights_vs_later_new_cases = _over_warehouse(analyses.flights_vs_later_new_cases)
flights_by_state_month = _over_warehouse(analyses.flights_by_state_month)
busiest_day_by_state = _over_warehouse(analyses.busiest_day_by_state)
airline_ranking_by_month = _over_warehouse(analyses.airline_ranking_by_month)
airport_daily_departures = _over_warehouse(analyses.airport_daily_departures)
average_airtime_by_airline = _over_warehouse(analyses.average_airtime_by_airline)
flights_per_day_by_airline = _over_warehouse(analyses.flights_per_day_by_airline)
total_miles_by_airline = _over_warehouse(analyses.total_miles_by_airline)
cancellation_rate_by_airline = _over_warehouse(analyses.cancellation_rate_by_airline)
route_ranking = _over_warehouse(analyses.route_ranking)
aircraft_utilization = _over_warehouse(analyses.aircraft_utilization)
top_airports = _over_warehouse(analyses.top_airports)
approx_distinct_aircraft_by_airline = _over_warehouse(analyses.approx_distinct_aircraft_by_airline)
approx_median_airtime_by_airline = _over_warehouse(analyses.approx_median_airtime_by_airline)
approx_heavy_airports = _over_warehouse(analyses.approx_heavy_airports)
case_exposure_by_state = _over_warehouse(outlook.case_exposure_by_state)
traffic_recovery_by_airport = _over_warehouse(outlook.traffic_recovery_by_airport)
forecast_departures_by_state = _over_warehouse(outlook.forecast_departures_by_state)
travel_effect_on_cases = _over_warehouse(outlook.travel_effect_on_cases)


def repair_case_series(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the repaired county series as a table, and return each state's plausible cases per day."""
    wh = stored_warehouse(spark, raw_dir)
    path = warehouse.table_path(location or _fresh(spark, "repaired-cases"), "county_series")
    outlook.repaired_county_series(wh).write.mode("overwrite").parquet(path)
    return outlook.repair_case_series(wh, spark.read.parquet(path))


# ---------------------------------------------------------------- loads and import
# Jobs that write take the folder of a lasting warehouse or report as ``location``
# and replace what they wrote there before; without one they write to a new folder.


def _fresh(spark: SparkSession, name: str) -> str:
    return work_location(spark, name)


def load_lookup_dims(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the three lookup dimensions (ids in file order) and return their union."""
    location = location or _fresh(spark, "lookup-dims")
    dims = warehouse.load_lookup_dims(spark, read_raw_folder(spark, raw_dir), location)
    return load.lookup_dims_union(dims)


def load_flights(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the flight fact table (default rules) and return it."""
    location = location or _fresh(spark, "flights")
    raw = read_raw_folder(spark, raw_dir)
    warehouse.load_lookup_dims(spark, raw, location)
    return warehouse.load_flights(spark, raw, location).select(*FLIGHT_COLUMNS)


def load_flights_strict(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the flight table under the row-by-row rules; fails naming the first unknown code."""
    location = location or _fresh(spark, "flights-strict")
    raw = read_raw_folder(spark, raw_dir)
    warehouse.load_lookup_dims(spark, raw, location)
    return warehouse.load_flights(spark, raw, location, load.STRICT_FLIGHT_RULES).select(*FLIGHT_COLUMNS)


def load_county_dim(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the county dimension (one id per distinct name, whatever its state)."""
    return warehouse.load_county_dim(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "county"))


def load_case_records(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the cumulative case record table (default rules) and return it."""
    location = location or _fresh(spark, "cases")
    raw = read_raw_folder(spark, raw_dir)
    warehouse.load_lookup_dims(spark, raw, location)
    warehouse.load_county_dim(spark, raw, location)
    return warehouse.load_case_records(spark, raw, location).select(*CASE_RECORD_COLUMNS)


def load_case_records_strict(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write case records under the row-by-row rules; fails naming an unknown state."""
    location = location or _fresh(spark, "cases-strict")
    raw = read_raw_folder(spark, raw_dir)
    warehouse.load_lookup_dims(spark, raw, location)
    return warehouse.load_case_records(spark, raw, location, strict=True).select(*CASE_RECORD_COLUMNS)


def create_warehouse(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Set up an empty warehouse with its lookups loaded, and describe its columns."""
    return warehouse.create_warehouse(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "new-warehouse"))


def import_all(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Build the whole warehouse and report each table's row count."""
    return warehouse.import_all(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "import"))


def import_all_strict(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Build the warehouse under the row-by-row rules, failing on the first unknown key."""
    return warehouse.import_all(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "import-strict"), strict=True)


def refresh_warehouse(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Bring a lasting warehouse up to date with new, corrected and withdrawn deliveries; one row per delivery."""
    return refresh.refresh_warehouse(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "refreshed"))


def refresh_reports(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Bring four stored state-day reports up to date, and list every figure that changed."""
    return refresh.refresh_reports(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "state-day-reports"))


def restore_warehouse(spark: SparkSession, raw_dir: str, location: str | None = None, version: int | None = None) -> DataFrame:
    """Grow a warehouse by one delivery after the other, then go back to an earlier version."""
    return refresh.grow_by_delivery(spark, read_raw_folder(spark, raw_dir), location or _fresh(spark, "versions"), version)


def consolidate_flights(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write a table with one row per actual flight, free of repeated deliveries and reused airline codes."""
    path = warehouse.table_path(location or _fresh(spark, "consolidated"), "consolidated_flight")
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    replace_table(consolidate.consolidate_flights(read_raw_folder(spark, raw_dir).flight_records, dims), path, ["month"])
    return read_table(spark, path)


def repair_flights(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write consolidated flights whose states and distances are repaired from all other flights."""
    path = warehouse.table_path(location or _fresh(spark, "repaired"), "repaired_flight")
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    replace_table(consolidate.repair_flights(read_raw_folder(spark, raw_dir).flight_records, dims), path, ["month"])
    return read_table(spark, path)


def flight_records_partitioned(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the raw flights as separate deliveries, one per monthly file, and read them back."""
    path = warehouse.table_path(location or _fresh(spark, "deliveries"), "flight_records")
    return consolidate.write_deliveries(read_raw_folder(spark, raw_dir).flight_records, path)


def restart_interrupted_import(spark: SparkSession, raw_dir: str, stop_after: int = 5) -> DataFrame:
    """Run the resumable import, stop it after ``stop_after`` files, restart it to completion."""
    location = _fresh(spark, "resumable")
    raw = read_raw_folder(spark, raw_dir)
    incremental.resumable_import(spark, raw, location, max_files=stop_after).collect()
    return incremental.resumable_import(spark, raw, location)


def lookup_by_code(spark: SparkSession, raw_dir: str, dim: str = "airline", code: str | None = None) -> DataFrame:
    """Dimension rows whose code matches ``code`` ignoring case and accents.

    Without a code, the code of the dimension's first lookup row is looked up.
    """
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    if code is None:
        code = dims[dim].where(F.col(f"{dim}_id") == 1).select("code").first()[0]
    return load.lookup_by_code(dims, dim, code)


def _latest_month_start(county_reports: DataFrame) -> str:
    """First day of the latest month among valid report dates, as text."""
    valid = load.valid_county_reports(county_reports)
    top = valid.agg(F.max(F.col("date"))).first()[0]
    return f"{top[:7]}-01"


def extend_county_dim(spark: SparkSession, raw_dir: str, cutoff: str | None = None) -> DataFrame:
    """Extend the county table built from reports dated before ``cutoff`` with the later reports' names.

    Without a cutoff, the latest month's reports are the incoming batch.
    """
    raw = read_raw_folder(spark, raw_dir)
    cutoff = cutoff or _latest_month_start(raw.county_reports)
    before = raw.county_reports.where(F.col("date") < F.lit(cutoff))
    after = raw.county_reports.where(~(F.col("date") < F.lit(cutoff)))
    location = _fresh(spark, "county-extend")
    path = warehouse.table_path(location, "county")
    replace_table(load.build_county_dim(before), path)
    extended = load.extend_county_dim(read_table(spark, path), after)
    replace_table(extended, path + "-next")
    return read_table(spark, path + "-next")


def append_case_batch(spark: SparkSession, raw_dir: str, cutoff: str | None = None) -> DataFrame:
    """Load reports dated before ``cutoff``, then append the rest as a new batch."""
    raw = read_raw_folder(spark, raw_dir)
    cutoff = cutoff or _latest_month_start(raw.county_reports)
    before = raw.county_reports.where(F.col("date") < F.lit(cutoff))
    after = raw.county_reports.where(~(F.col("date") < F.lit(cutoff)))
    location = _fresh(spark, "case-batches")
    warehouse.load_lookup_dims(spark, raw, location)
    incremental.append_case_batch(spark, location, before, "initial")
    return incremental.append_case_batch(spark, location, after, f"from-{cutoff}")


def append_flight_month(spark: SparkSession, raw_dir: str, file_name: str | None = None) -> DataFrame:
    """Load every other delivered file, then append ``file_name``.

    Without a file name, the last delivered file in name order is appended.
    """
    raw = read_raw_folder(spark, raw_dir)
    files = sorted(r[0] for r in raw.flight_records.select("file_name").distinct().collect())
    file_name = file_name or files[-1]
    location = _fresh(spark, "flight-append")
    warehouse.load_lookup_dims(spark, raw, location)
    change = Change(spark, location)
    incremental.load_files(change, raw.flight_records.where(F.col("file_name") != F.lit(file_name)), files)
    change.publish()
    return incremental.append_flight_file(spark, raw, location, file_name).select(*FLIGHT_COLUMNS)


# ---------------------------------------------------------------- quality reports


def quarantine_flight_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw flight rows failing validation, with the first failing column."""
    return warehouse.read_quarantine(spark, imported_location(spark, raw_dir), "flight_records")


def quarantine_case_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw case rows failing validation, with the first failing column."""
    return warehouse.read_quarantine(spark, imported_location(spark, raw_dir), "county_reports")


def audit_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the declared keys, non-null columns, lengths and foreign keys of the stored tables."""
    return quality.audit_warehouse(stored_warehouse(spark, raw_dir))


def unknown_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid raw rows dropped because a code or state name matches no lookup row."""
    dims = warehouse.read_dimensions(spark, imported_location(spark, raw_dir))
    return quality.unknown_key_report(read_raw_folder(spark, raw_dir), dims)


def repeated_lookup_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.repeated_lookup_codes(read_raw_folder(spark, raw_dir))


def repeated_flight_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.repeated_flight_rows(read_raw_folder(spark, raw_dir).flight_records)


def late_flight_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.late_flight_rows(read_raw_folder(spark, raw_dir).flight_records)


unused_lookup_rows = _over_warehouse(quality.unused_lookup_rows)
county_name_collisions = _over_warehouse(quality.county_name_collisions)
airport_state_mismatches = _over_warehouse(quality.airport_state_mismatches)
route_distance_conflicts = _over_warehouse(quality.route_distance_conflicts)


# ---------------------------------------------------------------- route network


def airport_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return network.airport_components(stored_warehouse(spark, raw_dir))


def state_hops_from_origin(spark: SparkSession, raw_dir: str, state_code: str | None = None) -> DataFrame:
    """Fewest flight legs from ``state_code`` (default: the state with the most departures) to each state."""
    wh = stored_warehouse(spark, raw_dir)
    if state_code is None:
        state_code = network.busiest_origin_state_code(wh)
    return network.state_hops_from_origin(wh, state_code)


def airport_rank_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return network.airport_rank_scores(stored_warehouse(spark, raw_dir))


# ---------------------------------------------------------------- stand-in data


def standin_lookup_dims(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = standin.read_order_tables(spark, raw_dir)
    return standin.standin_lookup_dims(t["region"], t["supplier"], t["nation"])


def standin_flights_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = standin.read_order_tables(spark, raw_dir)
    return standin.standin_flights_by_state(t["lineitem"], t["supplier"], t["nation"], t["region"])


def standin_flights_vs_new_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = standin.read_order_tables(spark, raw_dir)
    return standin.standin_flights_vs_new_cases(
        t["lineitem"], t["supplier"], t["nation"], t["region"], t["orders"], t["customer"]
    )


# ---------------------------------------------------------------- report files


def export_report_csv(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the five fact reports as CSV files with header rows; one row per file."""
    return reports.export_report_csv(spark, stored_warehouse(spark, raw_dir), location or _fresh(spark, "reports-csv"))


def export_database_files(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Write the warehouse as CSV files for a relational database; rows and shortened rows of each table."""
    return database_files.export_database_files(spark, imported_location(spark, raw_dir), location or _fresh(spark, "database-files"))


def run_analyses(spark: SparkSession, raw_dir: str, location: str | None = None) -> DataFrame:
    """Run the nine analyses over the stored warehouse and write each result as a table."""
    return reports.run_analyses(spark, stored_warehouse(spark, raw_dir), location or _fresh(spark, "analyses"))
