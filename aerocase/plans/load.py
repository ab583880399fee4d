"""Loads: raw text rows to typed dimension and fact rows.

Two rule sets exist. The default rules are set-based: blank air time and
distance load as 0, an unknown code drops its row, and a code held by several
lookup rows gives one flight per match. The strict rules follow a
row-by-row loader: blanks stay NULL, each code resolves to its lowest id, and
any unknown code aborts the load before anything is written.

Codes and names compare ignoring case and accents with spaces significant,
unless ``exact=True`` asks for code-point equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.functions.columns import (
    blank_or_number,
    blank_to_empty,
    blank_to_null_int,
    blank_to_zero_int,
    first_failing,
    flag_is_y,
    is_int_number,
    match_key,
    nonzero_flag,
    parse_day,
    round_half_up_int,
)
from aerocase.operators.joins import keyed_dimension, lowest_id_per_key, resolve_key, sized_broadcast, small_enough, spelled_dimension
from aerocase.operators.keys import number_by_position, number_rows
from aerocase.session import checkpoint_root
from aerocase.sources.raw import LOOKUP_TABLES, POSITION_FILE, POSITION_ROW, RawInputs
from aerocase.sources.schemas import CASE_RECORD_COLUMNS, COUNTY_REPORT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_RECORD_COLUMNS

DIMENSIONS = ["airline", "airport", "state"]

# The five flight roles: (role, raw column, dimension, output id column).
FLIGHT_ROLES = [
    ("airline", "mkt_carrier", "airline", "airline_id"),
    ("origin_airport", "origin", "airport", "origin_airport_id"),
    ("origin_state", "origin_state_abr", "state", "origin_state_id"),
    ("destination_airport", "dest", "airport", "destination_airport_id"),
    ("destination_state", "dest_state_abr", "state", "destination_state_id"),
]


class UnknownKeyError(ValueError):
    """A strict load met a code or name that no lookup row matches."""


# ---------------------------------------------------------------- dimensions


def build_lookup_dim(lookup: DataFrame, dim: str) -> DataFrame:
    """A lookup as dimension rows (<dim>_id, code, name), ids in file order from 1.

    Nothing is deduplicated and code and name stay exactly as stored.
    """
    id_col = f"{dim}_id"
    numbered = number_by_position(lookup, POSITION_FILE, POSITION_ROW, id_col)
    return numbered.select(id_col, "code", F.col("description").alias("name"))


def build_lookup_dims(raw: RawInputs) -> dict[str, DataFrame]:
    return {dim: build_lookup_dim(raw.lookup(dim), dim) for dim in DIMENSIONS}


def lookup_dims_union(dims: dict[str, DataFrame]) -> DataFrame:
    """The three dimensions as one (dim, id, code, name) frame."""
    parts = [dims[d].select(F.lit(d).alias("dim"), F.col(f"{d}_id").alias("id"), "code", "name") for d in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical_names(names: DataFrame) -> DataFrame:
    """(name) -> one row per name group under the matching collation.

    Each group keeps its spelling that sorts first in code-point order. The
    distinct spellings are stored first; within one query Spark would leave out
    that step and evaluate the collation for every row.
    """
    checkpoint_root(names.sparkSession)
    distinct = names.select("name").distinct().checkpoint(eager=True)
    return distinct.groupBy(match_key(F.col("name")).alias("_key")).agg(F.min("name").alias("name")).select("name")


def county_names(county_reports: DataFrame) -> DataFrame:
    """Every county value as a name, blank read as ''."""
    return county_reports.select(blank_to_empty(F.col("county")).alias("name"))


def build_county_dim(county_reports: DataFrame) -> DataFrame:
    """County dimension: one id per distinct name (ignoring case and accents), whatever its state.

    Ids run from 1 in code-point order of the kept spellings.
    """
    canon = canonical_names(county_names(county_reports))
    return number_rows(canon, [F.col("name")], "county_id").select("county_id", "name")


def new_counties(existing: DataFrame | None, county_reports: DataFrame) -> DataFrame:
    """County rows for the names that ``existing`` lacks.

    Each name is added once with its first spelling in code-point order,
    numbered from the existing maximum id plus 1 in that order.
    """
    canon = canonical_names(county_names(county_reports))
    if existing is None:
        return number_rows(canon, [F.col("name")], "county_id").select("county_id", "name")
    known = existing.select(match_key(F.col("name")).alias("_key"))
    fresh = canon.withColumn("_key", match_key(F.col("name"))).join(sized_broadcast(known), "_key", "left_anti").drop("_key")
    top = existing.agg(F.max("county_id")).first()[0] or 0
    return number_rows(fresh, [F.col("name")], "county_id", start=int(top) + 1).select("county_id", "name")


def extend_county_dim(existing: DataFrame | None, county_reports: DataFrame) -> DataFrame:
    """Get-or-create: known names keep their ids; new names get the next ids."""
    added = new_counties(existing, county_reports)
    return added if existing is None else existing.select("county_id", "name").unionByName(added)


def lookup_by_code(dims: dict[str, DataFrame], dim: str, code: str) -> DataFrame:
    """Dimension rows whose code equals ``code`` ignoring case and accents."""
    d = dims[dim]
    return d.where(match_key(F.col("code")) == match_key(F.lit(code))).select(
        F.lit(dim).alias("dim"), F.col(f"{dim}_id").alias("id"), "code", "name"
    )


# ---------------------------------------------------------------- flights


def flight_failure_reason():
    """First failing column of a raw flight row, NULL when the row is valid."""
    return first_failing(
        [
            ("fl_date", parse_day(F.col("fl_date")).isNotNull()),
            ("mkt_carrier_fl_num", F.coalesce(is_int_number(F.col("mkt_carrier_fl_num")), F.lit(False))),
            ("cancelled", blank_or_number(F.col("cancelled"))),
            ("air_time", blank_or_number(F.col("air_time"))),
            ("distance", blank_or_number(F.col("distance"))),
        ]
    )


def quarantine_flights(flight_records: DataFrame) -> DataFrame:
    """Raw flight rows that fail validation, unchanged, with the failing column as reason."""
    return flight_records.select(*FLIGHT_RECORD_COLUMNS, flight_failure_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_flight_records(flight_records: DataFrame) -> DataFrame:
    return flight_records.where(flight_failure_reason().isNull())


def clean_flights(valid: DataFrame, blanks: str = "zero") -> DataFrame:
    """Typed measures of valid raw rows; the five code columns stay raw for matching."""
    measure = blank_to_zero_int if blanks == "zero" else blank_to_null_int
    # The rows passed validation, so formats need no second test.
    date = parse_day(F.col("fl_date"), checked=True)
    return valid.select(
        date.alias("date"),
        F.month(date).alias("month"),
        round_half_up_int(F.col("mkt_carrier_fl_num"), checked=True).alias("flight_number"),
        blank_to_empty(F.col("tail_num")).alias("tail_number"),
        nonzero_flag(F.col("cancelled"), checked=True).alias("cancelled"),
        flag_is_y(F.col("dup")).alias("duplicate"),
        measure(F.col("distance"), checked=True).alias("distance"),
        measure(F.col("air_time"), checked=True).alias("air_time"),
        *[F.col(raw) for _, raw, _, _ in FLIGHT_ROLES],
        "file_name",
    )


@dataclass
class FlightRules:
    """Options of the flight load.

    blanks: 'zero' loads blank air time and distance as 0, 'null' as NULL.
    on_missing: 'drop' drops rows with an unknown code, 'error' fails naming it.
    fan_out: True gives one flight per matching lookup row; False takes the lowest id.
    exact: match codes code point for code point instead of ignoring case and accents.
    """

    blanks: str = "zero"
    on_missing: str = "drop"
    fan_out: bool = True
    exact: bool = False


STRICT_FLIGHT_RULES = FlightRules(blanks="null", on_missing="error", fan_out=False)


def _keyed_roles(dims: dict[str, DataFrame], rules: FlightRules) -> dict[str, DataFrame]:
    """Keyed dimension per role, marked for broadcast after one size check per dimension."""
    fits = {dim: small_enough(dims[dim]) for dim in {d for _, _, d, _ in FLIGHT_ROLES}}
    keyed = {}
    for _, _, dim, out_id in FLIGHT_ROLES:
        k = keyed_dimension(dims[dim], "code", f"{dim}_id", out_id, exact=rules.exact)
        k = k if rules.fan_out else lowest_id_per_key(k, out_id)
        keyed[out_id] = F.broadcast(k) if fits[dim] else k
    return keyed


def _spelled_roles(keyed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The (text, id) pairs of each role's dimension, stored once, so that a stream doesn't match them in each micro-batch."""
    by_dim = {dim: out_id for _, _, dim, out_id in FLIGHT_ROLES}
    parts = [spelled_dimension(keyed[out_id], out_id).select(F.lit(dim).alias("dim"), "text", "id") for dim, out_id in by_dim.items()]
    checkpoint_root(parts[0].sparkSession)
    pairs = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint(eager=True)
    mark = F.broadcast if small_enough(pairs) else lambda side: side
    return {out_id: mark(pairs.where(F.col("dim") == dim).select("text", "id")) for _, _, dim, out_id in FLIGHT_ROLES}


def role_values(valid: DataFrame) -> DataFrame:
    """(role, value, rows): the distinct raw code spellings of the five roles, with their row counts.

    One pass over the flights; the five roles are stacked per row and
    counted by a partial aggregate, so only one row per (role, spelling) per
    task reaches the shuffle. The result is bounded by the number of distinct
    spellings, not by the number of flights.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(role).alias("role"), F.col(raw).alias("value")) for role, raw, _, _ in FLIGHT_ROLES])
    )
    return (
        valid.select(stacked.alias("_p"))
        .select("_p.role", "_p.value")
        .groupBy("role", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def role_mapping(values: DataFrame, dims: dict[str, DataFrame], rules: FlightRules) -> DataFrame:
    """(role, value, id): each raw spelling's matching dimension ids.

    Matching (collated unless ``rules.exact``) runs over distinct spellings
    only; a spelling held by several lookup rows maps to each of them, or to
    the lowest id when ``rules.fan_out`` is off. Unmatched spellings are absent.
    ``values`` is read once for each role, so it should be stored, not counted anew.
    """
    fits = {dim: small_enough(dims[dim]) for dim in {d for _, _, d, _ in FLIGHT_ROLES}}
    parts = []
    for role, _, dim, out_id in FLIGHT_ROLES:
        keyed = keyed_dimension(dims[dim], "code", f"{dim}_id", out_id, exact=rules.exact)
        mine = values.where(F.col("role") == F.lit(role)).select("role", "value")
        key = F.col("value") if rules.exact else match_key(F.col("value"))
        side = F.broadcast(keyed) if fits[dim] else keyed
        matched = mine.withColumn(f"_k_{out_id}", key).join(side, f"_k_{out_id}")
        parts.append(matched.select("role", "value", F.col(out_id).alias("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if not rules.fan_out:
        out = out.groupBy("role", "value").agg(F.min("id").alias("id"))
    return out


def unknown_flight_keys(valid: DataFrame, dims: dict[str, DataFrame], exact: bool = False) -> DataFrame:
    """(role, value, rows): valid raw rows whose code in a role matches no lookup row (NULL included)."""
    checkpoint_root(valid.sparkSession)
    values = role_values(valid).checkpoint(eager=True)
    mapped = role_mapping(values, dims, FlightRules(exact=exact)).select("role", "value").distinct()
    return values.join(mapped, ["role", "value"], "left_anti").select("role", "value", "rows")


def _fail_on_unknown(unknown: DataFrame, what: str) -> None:
    first = unknown.orderBy("role", "value").select("role", "value").limit(1).collect()
    if first:
        role, value = first[0]
        raise UnknownKeyError(f"unknown {role} {what} {value!r}: no lookup row matches it")


def build_flights(
    flight_records: DataFrame,
    dims: dict[str, DataFrame],
    rules: FlightRules = FlightRules(),
    id_offset: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Flight fact rows (FLIGHT_COLUMNS plus file_name) from raw flight records.

    Valid rows are cleaned and their five codes resolved. For a batch input
    the distinct spellings of each role are first matched against the
    dimensions (:func:`role_mapping`) and stored in the checkpoint folder;
    the flights then join that small mapping on the raw text with plain
    binary hashing, so the collation is evaluated once per spelling rather
    than once per flight. A streaming input, whose spellings are not known in
    advance, first joins the dimensions' own spellings and evaluates the
    collation only for flights spelled otherwise. With
    ``on_missing='error'`` the first unknown code (by role, then value) raises
    :class:`UnknownKeyError` before any row is produced. ``with_ids=False``
    leaves out flight_id (for streaming aggregates, which need no row identity).
    """
    valid = valid_flight_records(flight_records)
    facts = clean_flights(valid, rules.blanks)
    how = "inner" if rules.on_missing == "drop" else "left"
    if flight_records.isStreaming:
        if rules.on_missing == "error":
            raise ValueError("strict loads need a batch input")
        keyed = _keyed_roles(dims, rules)
        spelled = {} if rules.exact else _spelled_roles(keyed)
        for _, raw, _, out_id in FLIGHT_ROLES:
            facts = resolve_key(facts, raw, keyed[out_id], out_id, how=how, exact=rules.exact, broadcast=False, spelled=spelled.get(out_id))
    else:
        checkpoint_root(flight_records.sparkSession)
        # Spellings that only invalid rows have match no flight, but must not fail a strict load.
        values = role_values(valid if rules.on_missing == "error" else flight_records).checkpoint(eager=True)
        mapping = role_mapping(values, dims, rules).checkpoint(eager=True)
        if rules.on_missing == "error":
            unknown = values.join(mapping.select("role", "value").distinct(), ["role", "value"], "left_anti")
            _fail_on_unknown(unknown, "code")
        fits = small_enough(mapping)
        for role, raw, _, out_id in FLIGHT_ROLES:
            side = mapping.where(F.col("role") == F.lit(role)).select(F.col("value").alias(raw), F.col("id").alias(out_id))
            facts = facts.join(F.broadcast(side) if fits else side, raw, how).drop(raw)
    if not with_ids:
        return facts.select(*[c for c in FLIGHT_COLUMNS if c != "flight_id"], "file_name")
    facts = facts.withColumn("flight_id", F.monotonically_increasing_id() + F.lit(id_offset))
    return facts.select(*FLIGHT_COLUMNS, "file_name")


# ---------------------------------------------------------------- cases


def case_failure_reason():
    """First failing column of a raw case report, NULL when the row is valid."""
    return first_failing(
        [
            ("date", parse_day(F.col("date"), allow_slashes=False).isNotNull()),
            ("cases", blank_or_number(F.col("cases"))),
            ("deaths", blank_or_number(F.col("deaths"))),
        ]
    )


def quarantine_cases(county_reports: DataFrame) -> DataFrame:
    """Raw case rows that fail validation, unchanged, with the failing column as reason."""
    return county_reports.select(*COUNTY_REPORT_COLUMNS, case_failure_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_county_reports(county_reports: DataFrame) -> DataFrame:
    return county_reports.where(case_failure_reason().isNull())


def clean_cases(valid: DataFrame) -> DataFrame:
    date = parse_day(F.col("date"), allow_slashes=False, checked=True)
    return valid.select(
        date.alias("date"),
        F.month(date).alias("month"),
        blank_to_zero_int(F.col("cases"), checked=True).alias("cases"),
        blank_to_zero_int(F.col("deaths"), checked=True).alias("deaths"),
        F.col("state").alias("state_text"),
        blank_to_empty(F.col("county")).alias("county_text"),
    )


def unknown_case_states(valid: DataFrame, state_dim: DataFrame) -> DataFrame:
    """(role, value, rows): valid case rows whose state name matches no state row."""
    keyed = keyed_dimension(state_dim, "name", "state_id", "state_id").select("_k_state_id").distinct()
    values = valid.groupBy(F.col("state").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    unmatched = values.withColumn("_k_state_id", match_key(F.col("value"))).join(
        sized_broadcast(keyed), "_k_state_id", "left_anti"
    )
    return unmatched.select(F.lit("state").alias("role"), "value", "rows")


def _spelling_map(texts: DataFrame, text_col: str, keyed: DataFrame, out_id: str) -> DataFrame:
    """(text_col, out_id) for each distinct spelling in ``texts`` that matches ``keyed``.

    The collation is evaluated over distinct spellings only; the result is
    stored in the checkpoint folder so the fact join reads a fixed, small side.
    """
    spellings = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    key = f"_k_{out_id}"
    matched = spellings.withColumn(key, match_key(F.col(text_col))).join(sized_broadcast(keyed), key)
    return matched.select(text_col, out_id).checkpoint(eager=True)


def build_case_records(
    county_reports: DataFrame,
    state_dim: DataFrame,
    county_dim: DataFrame,
    strict: bool = False,
    id_offset: int = 0,
) -> DataFrame:
    """Case fact rows (CASE_RECORD_COLUMNS) from raw county reports.

    Default: one record per matching state row; unknown states drop the row.
    Strict: an unknown state raises :class:`UnknownKeyError` first, and each
    row takes the lowest matching state id. State and county spellings are
    matched once each and the records join the resulting small mappings on
    the raw text (a streaming input joins the collated keys directly).
    """
    valid = valid_county_reports(county_reports)
    if strict:
        _fail_on_unknown(unknown_case_states(valid, state_dim), "name")
    facts = clean_cases(valid)
    states = keyed_dimension(state_dim, "name", "state_id", "state_id")
    if strict:
        states = lowest_id_per_key(states, "state_id")
    counties = keyed_dimension(county_dim, "name", "county_id", "county_id")
    if county_reports.isStreaming:
        facts = resolve_key(facts, "state_text", states, "state_id")
        facts = resolve_key(facts, "county_text", counties, "county_id")
    else:
        checkpoint_root(county_reports.sparkSession)
        # One pass over the two text columns; spellings that only invalid rows have match no record.
        texts = county_reports.select(F.col("state").alias("state_text"), blank_to_empty(F.col("county")).alias("county_text"))
        texts = texts.distinct().checkpoint(eager=True)
        for text_col, keyed, out_id in (("state_text", states, "state_id"), ("county_text", counties, "county_id")):
            mapping = _spelling_map(texts, text_col, keyed, out_id)
            facts = facts.join(sized_broadcast(mapping), text_col)
    facts = facts.withColumn("record_id", F.monotonically_increasing_id() + F.lit(id_offset))
    return facts.select(*CASE_RECORD_COLUMNS)


__all__ = [
    "DIMENSIONS",
    "FLIGHT_ROLES",
    "FlightRules",
    "LOOKUP_TABLES",
    "STRICT_FLIGHT_RULES",
    "UnknownKeyError",
    "build_case_records",
    "build_county_dim",
    "build_flights",
    "build_lookup_dim",
    "build_lookup_dims",
    "clean_cases",
    "clean_flights",
    "county_names",
    "extend_county_dim",
    "lookup_by_code",
    "lookup_dims_union",
    "new_counties",
    "quarantine_cases",
    "quarantine_flights",
    "unknown_case_states",
    "unknown_flight_keys",
    "valid_county_reports",
    "valid_flight_records",
]
