"""One row per actual flight, repaired from all others if wanted, and the raw flight table as separate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.functions.columns import flag_is_y
from aerocase.operators.joins import sized_broadcast
from aerocase.plans import load
from aerocase.session import checkpoint_root, work_location
from aerocase.sources.schemas import FLIGHT_COLUMNS, FLIGHT_RECORD_COLUMNS, LOAD_BATCH
from aerocase.sources.sinks import read_table, replace_table

# A lookup name that ends in the years of a carrier that is gone: Example Air (1950 - 1991).
CLOSED_SPAN = r"\([0-9]{4} - ([0-9]{4})\)\z"

CONSOLIDATED_COLUMNS = [*[c for c in FLIGHT_COLUMNS if c != "duplicate"], "copies"]


def _distinct_flights(flight_records: DataFrame, blanks: str = "zero") -> DataFrame:
    """Cleaned flights, one for all raw rows that agree in everything but their file, with their number as ``copies``.

    Rows are grouped by 128 bits of hashes, so the raw text itself isn't shuffled.
    """
    valid = load.valid_flight_records(flight_records).where(~flag_is_y("dup"))
    told = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in FLIGHT_RECORD_COLUMNS if c != "file_name"]
    keyed = valid.withColumn("file_name", F.struct(F.xxhash64(F.lit(1), *told).alias("a"), F.xxhash64(F.lit(2), *told).alias("b")))
    cleaned = load.clean_flights(keyed, blanks).drop("duplicate").withColumnRenamed("file_name", "content")
    rest = [c for c in cleaned.columns if c != "content"]
    one = cleaned.groupBy("content").agg(F.first(F.struct(*rest)).alias("flight"), F.count(F.lit(1)).alias("copies"))
    return one.select("flight.*", "copies")


def _with_ids(flights: DataFrame, flight_records: DataFrame, dims: dict[str, DataFrame], how: str) -> DataFrame:
    """Flights with one lookup id for each of their codes; ``how`` is "inner" or "left"."""
    checkpoint_root(flight_records.sparkSession)
    values = load.role_values(flight_records).checkpoint(eager=True)
    matches = load.role_mapping(values, dims, load.FlightRules()).checkpoint(eager=True)
    ended = F.regexp_extract("name", CLOSED_SPAN, 1).try_cast("int")
    ends = sized_broadcast(dims["airline"].select(F.col("airline_id").alias("id"), ended.alias("ended")))
    for role, raw, _, out_id in load.FLIGHT_ROLES:
        mine = matches.where(F.col("role") == role).select(F.col("value").alias(raw), "id")
        if role == "airline":
            choices = mine.join(ends, "id").groupBy(raw).agg(F.collect_list(F.struct("ended", "id")).alias("choices"))
            gone = lambda c: F.coalesce(c["ended"] < F.year("date"), F.lit(False))
            best = F.array_min(F.transform("choices", lambda c: F.struct(gone(c).alias("gone"), c["id"].alias("id"))))["id"]
            flights = flights.join(sized_broadcast(choices), raw, how).withColumn(out_id, best).drop("choices", raw)
        else:
            lowest = mine.groupBy(raw).agg(F.min("id").alias(out_id))
            flights = flights.join(sized_broadcast(lowest), raw, how).drop(raw)
    return flights


def consolidate_flights(flight_records: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per flight, with ``copies``, the number of raw rows behind it.

    Rows flagged as duplicates are left out, and so are flights with a code that
    no lookup has. A code held by several lookup rows stands for the one with the
    lowest id; of airlines, one whose years ended before the flight's year gives way
    to any other.
    """
    flights = _with_ids(_distinct_flights(flight_records), flight_records, dims, "inner")
    flights = flights.withColumn("flight_id", F.monotonically_increasing_id())
    return flights.select(*CONSOLIDATED_COLUMNS)


def _most_frequent(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """(keys, out): the commonest ``value`` of each key, the lowest on ties."""
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), value))[value].alias(out))


def repair_flights(flight_records: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Consolidated flights with states and distances that agree with all other flights.

    Spaces around codes are ignored. An airport lies in the state that most flights
    give for it, and two airports are as far apart as most flights between them say,
    in either direction; ties go to the lowest id or distance. Each flight counts once,
    however often it was delivered, and flights with unknown codes count where their
    codes are known. ``new_state`` and ``new_distance`` mark what a flight didn't say
    itself. Blank air times stay NULL. Flights remain out if their airline or an airport
    is unknown, or no flight tells an airport's state.
    """
    spark = flight_records.sparkSession
    codes = {raw: F.trim(raw) for _, raw, _, _ in load.FLIGHT_ROLES}
    trimmed = flight_records.withColumns(codes)
    folder = work_location(spark, "flight-evidence")
    _with_ids(_distinct_flights(trimmed, blanks="null"), trimmed, dims, "left").write.parquet(folder)
    flights = spark.read.parquet(folder)

    ends = F.array(*[F.struct(F.col(f"{e}_airport_id").alias("airport_id"), F.col(f"{e}_state_id").alias("state_id")) for e in ("origin", "destination")])
    places = flights.select(F.inline(ends)).where("airport_id IS NOT NULL AND state_id IS NOT NULL")
    # A route is the same in both directions.
    route = {"near_id": F.least("origin_airport_id", "destination_airport_id"), "far_id": F.greatest("origin_airport_id", "destination_airport_id")}
    told = flights.where("distance IS NOT NULL AND origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL")
    states = sized_broadcast(_most_frequent(places, ["airport_id"], "state_id", "state_id").checkpoint(eager=True))
    routes = sized_broadcast(_most_frequent(told.withColumns(route), [*route], "distance", "usual").checkpoint(eager=True))

    known = flights.where("airline_id IS NOT NULL AND origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL")
    for end in ("origin", "destination"):
        known = known.join(states.toDF(f"{end}_airport_id", f"{end}_usual"), f"{end}_airport_id")
    known = known.withColumns(route).join(routes, [*route], "left")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    known = known.select(
        "*",
        (~same("origin_state_id", "origin_usual") | ~same("destination_state_id", "destination_usual")).alias("new_state"),
        (F.col("usual").isNotNull() & ~same("distance", "usual")).alias("new_distance"),
        F.monotonically_increasing_id().alias("flight_id"),
    )
    taken = {"distance": F.col("usual"), "origin_state_id": F.col("origin_usual"), "destination_state_id": F.col("destination_usual")}
    return known.withColumns(taken).select(*CONSOLIDATED_COLUMNS, "new_state", "new_distance")


def write_deliveries(flight_records: DataFrame, path: str) -> DataFrame:
    """Write raw flights so that each delivered file has Parquet files of its own, and return them as read back.

    A large delivery gets several files. Filtering the stored table by
    ``load_batch``, the delivery's name, reads only that delivery's files.
    Writing again replaces all deliveries at once.
    """
    records = flight_records.select(*FLIGHT_RECORD_COLUMNS, F.col("file_name").alias(LOAD_BATCH))
    replace_table(records, path, [LOAD_BATCH])
    return read_table(flight_records.sparkSession, path).select(*FLIGHT_RECORD_COLUMNS)
