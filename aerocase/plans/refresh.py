"""Keeping a lasting warehouse in step with deliveries that come, change and go.

A delivery is the rows of one flight file, or all case reports together. The
warehouse remembers a fingerprint of each: the number of its raw rows and sums of
their hashes, which no order of rows alters but every repeat does. A refresh loads
only deliveries whose fingerprint is new, and shows all changes at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.functions.columns import match_key
from aerocase.operators.joins import sized_broadcast
from aerocase.operators.keys import number_rows
from aerocase.operators.series import daily_delta
from aerocase.plans import load, warehouse
from aerocase.plans.incremental import load_files
from aerocase.sources.raw import LOOKUP_TABLES, POSITION_ROW, RawInputs
from aerocase.sources.schemas import COUNTY_REPORT_COLUMNS, FLIGHT_RECORD_COLUMNS, LOAD_BATCH
from aerocase.sources.sinks import FACT_SCHEMAS, in_one_file
from aerocase.sources.versions import Change, Tables

DELIVERY = "source string, file_name string, fingerprint string"


def fingerprint(columns: list[str]) -> Column:
    """Aggregate that is equal for equal rows, equally often, in any order; NULL and '' differ."""
    told = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *told).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.concat_ws(" ", F.count(F.lit(1)), *sums)


def fingerprints(raw: RawInputs) -> dict[tuple[str, str], str]:
    """Fingerprint of each delivery and lookup, by (source, file name); one row per file reaches the driver."""
    flights = raw.flight_records.groupBy("file_name").agg(fingerprint(FLIGHT_RECORD_COLUMNS).alias("print")).select(F.lit("flight_records").alias("source"), "file_name", "print")
    cases = raw.county_reports.agg(fingerprint(COUNTY_REPORT_COLUMNS).alias("print")).select(F.lit("county_reports").alias("source"), F.lit("").alias("file_name"), "print")
    found = flights.unionByName(cases)
    for dim, source in LOOKUP_TABLES.items():  # ids follow a lookup's order, so it counts there
        rows = raw.lookup(dim).agg(fingerprint(["code", "description", POSITION_ROW]).alias("print"))
        found = found.unionByName(rows.select(F.lit(source).alias("source"), F.lit("").alias("file_name"), "print"))
    return {(r[0], r[1]): r[2] for r in found.collect()}


def refreshed_counties(known: DataFrame | None, county_reports: DataFrame) -> DataFrame:
    """The counties that reports name, with the ids that ``known`` has for them and new ones above all of those."""
    if known is None:
        return load.build_county_dim(county_reports)
    names = load.canonical_names(load.county_names(county_reports)).withColumn("_key", match_key("name"))
    ids = known.select(match_key("name").alias("_key"), "county_id")
    both = names.join(sized_broadcast(ids), "_key", "left").drop("_key")
    top = known.agg(F.max("county_id")).first()[0] or 0
    added = number_rows(both.where(F.col("county_id").isNull()).select("name"), [F.col("name")], "county_id", start=top + 1)
    return both.where(F.col("county_id").isNotNull()).select("county_id", "name").unionByName(added.select("county_id", "name"))


def refresh_warehouse(spark: SparkSession, raw: RawInputs, location: str) -> DataFrame:
    """Bring the warehouse at ``location``, if there is one, up to date with its inputs.

    Returns one row per delivery of now or before: source, file_name, action
    (added, replaced, withdrawn or kept) and records, the facts now stored from
    it. Kept deliveries are not loaded again, and their rows keep their ids,
    unless a lookup has changed. Remaining counties always keep theirs. Readers
    have the old warehouse until the new one is complete.
    """
    change = Change(spark, location)
    before = {(r[0], r[1]): r[2] for r in change.read("delivery").collect()} if "delivery" in change else {}
    now = fingerprints(raw)
    deliveries = sorted(k for k in before.keys() | now.keys() if k[0] not in LOOKUP_TABLES.values())
    action = {k: "added" if k not in before else "withdrawn" if k not in now else "kept" if before[k] == now[k] else "replaced" for k in deliveries}

    anew = any(before.get((t, "")) != now[t, ""] for t in LOOKUP_TABLES.values())
    if anew:
        warehouse.write_lookup_dims(change, raw)
    for fact, schema in FACT_SCHEMAS.items():
        if fact not in change:
            change.replace(fact, spark.createDataFrame([], schema), warehouse.FACT_PARTITIONS)

    files = {name: a for (source, name), a in action.items() if source == "flight_records"}
    gone = [name for name, a in files.items() if a == "withdrawn"]
    due = [name for name, a in files.items() if a != "withdrawn" and (anew or a != "kept")]
    for table in ("flight", "quarantine_flight_records"):
        if gone and table in change:
            change.drop(table, gone)
    if due:
        whole = len(due) == len(files) - len(gone)
        load_files(change, raw.flight_records if whole else raw.flight_records.where(F.col("file_name").isin(due)), due)
    if anew or action["county_reports", ""] != "kept":
        if action["county_reports", ""] != "kept":
            change.replace("county", refreshed_counties(change.read("county") if "county" in change else None, raw.county_reports))
        warehouse.write_case_records(change, raw.county_reports)
    if before != now:
        change.replace("delivery", spark.createDataFrame([(*k, v) for k, v in sorted(now.items())], DELIVERY))
        change.publish()

    flights = change.batches("flight")
    records = lambda source, name: flights.get(name, 0) if source == "flight_records" else change.rows("case_record")
    return spark.createDataFrame([(*k, a, records(*k)) for k, a in action.items()], "source string, file_name string, action string, records bigint")


FIGURES = ("cases", "new_cases", "flights")


def _write_reports(change: Change) -> None:
    """The four state-day reports from the stored sums, and the figures that they give, one in each row."""
    state = sized_broadcast(change.read("state").select("state_id", "code", "name"))
    flights = change.read("flight_sum").groupBy("date", "state_id").agg(F.sum("flights").alias("flights"))
    cases = daily_delta(change.read("case_sum"), ["state_id"], "date", "cases", "new_cases")
    both = flights.join(cases, ["date", "state_id"], "full").join(state, "state_id").orderBy("date", "state_id")
    change.replace("state_day", both.select("date", "state_id", "code", "name", "cases", "new_cases", "flights"))
    days = in_one_file(change.read("state_day").orderBy("date", "state_id"))
    change.replace("cumulative_cases_by_state", days.where("cases is not null").select("date", "name", "cases"))
    change.replace("new_cases_by_state", days.where("cases is not null").select("date", "name", "new_cases"))
    change.replace("flights_by_state", days.where("flights is not null").select("date", "name", F.col("flights").alias("number_of_flights")))
    new = F.coalesce("new_cases", F.lit(0)).alias("number_of_new_cases")
    change.replace("flights_vs_new_cases", days.where("flights is not null").select("date", F.col("name").alias("state"), F.col("flights").alias("number_of_flights"), new))


def _figures(tables: Tables, value: str) -> DataFrame:
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f).alias("value")) for f in FIGURES])).alias("f")
    days = tables.read("state_day").select("date", "code", each)
    return days.select("f.figure", "date", "code", F.col("f.value").alias(value)).where(F.col(value).isNotNull())


def refresh_reports(spark: SparkSession, raw: RawInputs, location: str) -> DataFrame:
    """Bring four state-day reports at ``location`` up to date, and return every figure that changed.

    The location keeps departures per delivery, state and day, and cases per state
    and day. Sums of changed deliveries are replaced and the reports made of all
    sums, so flights of other deliveries are not read again unless a lookup has
    changed. Readers get all four new reports at once. Returns figure, date,
    code, before (null if new) and after (null if gone).
    """
    earlier, change = Tables(spark, location), Change(spark, location)
    before = {(r[0], r[1]): r[2] for r in change.read("delivery").collect()} if "delivery" in change else {}
    now = fingerprints(raw)
    if before != now:
        anew = any(before.get((t, "")) != now[t, ""] for t in LOOKUP_TABLES.values())
        if anew:
            warehouse.write_lookup_dims(change, raw)
        old = {name for source, name in before if source == "flight_records"}
        files = {name for source, name in now if source == "flight_records"}
        due = sorted(n for n in files if anew or before.get(("flight_records", n)) != now["flight_records", n])
        change.drop("flight_sum", sorted(old - files) + due)
        if due or "flight_sum" not in change:
            records = raw.flight_records if len(due) == len(files) else raw.flight_records.where(F.col("file_name").isin(due))
            flights = load.build_flights(records, {d: change.read(d) for d in load.DIMENSIONS}, with_ids=False)
            sums = flights.groupBy("date", F.col("origin_state_id").alias("state_id"), F.col("file_name").alias(LOAD_BATCH)).agg(F.count(F.lit(1)).alias("flights"))
            change.add("flight_sum", sums, [LOAD_BATCH])
        if anew or before.get(("county_reports", "")) != now["county_reports", ""]:
            # Every report has a county, so the state alone decides which of them count.
            reports = load.clean_cases(load.valid_county_reports(raw.county_reports)).groupBy("date", "state_text").agg(F.sum("cases").alias("cases"))
            states = sized_broadcast(change.read("state").select(match_key("name").alias("_key"), "state_id"))
            sums = reports.withColumn("_key", match_key("state_text")).join(states, "_key").groupBy("date", "state_id").agg(F.sum("cases").alias("cases"))
            change.replace("case_sum", sums)
        _write_reports(change)
        change.replace("delivery", spark.createDataFrame([(*k, v) for k, v in sorted(now.items())], DELIVERY))
        change.publish()
    after = _figures(change, "after")
    if not before:
        return after.select("figure", "date", "code", F.lit(None).cast("long").alias("before"), "after")
    both = _figures(earlier, "before").join(after, ["figure", "date", "code"], "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("figure", "date", "code", "before", "after")


def grow_by_delivery(spark: SparkSession, raw: RawInputs, location: str, current: int | None = None) -> DataFrame:
    """Build a warehouse at an empty ``location`` with a version for each delivered flight file, then go back to one.

    Version 0 has no flights; each next one adds the file that comes next by name.
    ``current`` is the version that readers get in the end, by default the last
    but one. Returns version, file_name, table_name, rows and current.

    The flights of all files are written in one pass, so the deliveries cost a
    small note each.
    """
    change = Change(spark, location)
    if change.versions:
        raise FileExistsError(f"{location} already holds tables")
    warehouse.write_lookup_dims(change, raw)
    change.replace("county", load.build_county_dim(raw.county_reports))
    warehouse.write_case_records(change, raw.county_reports)
    change.replace("flight", spark.createDataFrame([], FACT_SCHEMAS["flight"]), warehouse.FACT_PARTITIONS)
    change.publish()
    files = sorted((r[0] for r in raw.flight_records.select("file_name").distinct().collect()), key=lambda n: n.encode("utf-32-be"))
    load_files(change, raw.flight_records, files, show=False)
    grown = [("", {t: change.rows(t) for t in warehouse.WAREHOUSE_TABLES})]
    for name in files:
        change.show("flight", name)
        change.publish()
        grown.append((name, {t: change.rows(t) for t in warehouse.WAREHOUSE_TABLES}))
    current = max(0, len(files) - 1) if current is None else current
    if current != len(files):
        change.restore(current)
        change.publish()
    rows = [(v, name, table, n, v == current) for v, (name, counts) in enumerate(grown) for table, n in counts.items()]
    return spark.createDataFrame(rows, "version int, file_name string, table_name string, rows bigint, current boolean")
