"""Fixed schemas of the raw inputs and of the warehouse tables.

Raw inputs are read with explicit all-text schemas, never inferred, so a field
is always bound by name and position. The warehouse schemas and the rules the
audit enforces (non-null columns, lengths, keys) are kept here as data.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOOKUP_COLUMNS = ["code", "description"]

FLIGHT_RECORD_COLUMNS = [
    "fl_date",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "tail_num",
    "origin",
    "origin_city_name",
    "origin_state_abr",
    "dest",
    "dest_city_name",
    "dest_state_abr",
    "cancelled",
    "dup",
    "air_time",
    "distance",
    "file_name",
]

COUNTY_REPORT_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths"]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


LOOKUP_SCHEMA = text_schema(LOOKUP_COLUMNS)
FLIGHT_RECORD_SCHEMA = text_schema(FLIGHT_RECORD_COLUMNS)
COUNTY_REPORT_SCHEMA = text_schema(COUNTY_REPORT_COLUMNS)

# CSV flight files carry a trailing comma, so they have one more, unnamed field.
FLIGHT_CSV_SCHEMA = text_schema(FLIGHT_RECORD_COLUMNS[:-1] + ["placeholder"])

DIMENSION_SCHEMAS = {
    "airline": T.StructType(
        [
            T.StructField("airline_id", T.IntegerType(), False),
            T.StructField("code", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
    "airport": T.StructType(
        [
            T.StructField("airport_id", T.IntegerType(), False),
            T.StructField("code", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
    "state": T.StructType(
        [
            T.StructField("state_id", T.IntegerType(), False),
            T.StructField("code", T.StringType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
    "county": T.StructType(
        [
            T.StructField("county_id", T.IntegerType(), False),
            T.StructField("name", T.StringType(), False),
        ]
    ),
}

FLIGHT_COLUMNS = [
    "flight_id",
    "date",
    "month",
    "flight_number",
    "tail_number",
    "cancelled",
    "duplicate",
    "distance",
    "air_time",
    "airline_id",
    "origin_airport_id",
    "origin_state_id",
    "destination_airport_id",
    "destination_state_id",
]

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("flight_number", T.IntegerType(), False),
        T.StructField("tail_number", T.StringType(), False),
        T.StructField("cancelled", T.BooleanType(), True),
        T.StructField("duplicate", T.BooleanType(), True),
        T.StructField("distance", T.IntegerType(), True),
        T.StructField("air_time", T.IntegerType(), True),
        T.StructField("airline_id", T.IntegerType(), False),
        T.StructField("origin_airport_id", T.IntegerType(), False),
        T.StructField("origin_state_id", T.IntegerType(), False),
        T.StructField("destination_airport_id", T.IntegerType(), False),
        T.StructField("destination_state_id", T.IntegerType(), False),
    ]
)

CASE_RECORD_COLUMNS = ["record_id", "date", "month", "cases", "deaths", "state_id", "county_id"]

CASE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("cases", T.IntegerType(), False),
        T.StructField("deaths", T.IntegerType(), False),
        T.StructField("state_id", T.IntegerType(), False),
        T.StructField("county_id", T.IntegerType(), False),
    ]
)

# Partition column that records which load wrote a fact row, so a rerun of the
# same load replaces exactly its own rows.
LOAD_BATCH = "load_batch"

TABLE_KEYS = {
    "airline": "airline_id",
    "airport": "airport_id",
    "state": "state_id",
    "county": "county_id",
    "flight": "flight_id",
    "case_record": "record_id",
}

# Declared nullable columns; every other declared column is NOT NULL.
NULLABLE_COLUMNS = {
    "flight": {"cancelled", "duplicate", "distance", "air_time"},
}

DECLARED_COLUMNS = {
    "airline": ["airline_id", "code", "name"],
    "airport": ["airport_id", "code", "name"],
    "state": ["state_id", "code", "name"],
    "county": ["county_id", "name"],
    "flight": [c for c in FLIGHT_COLUMNS if c != "month"],
    "case_record": [c for c in CASE_RECORD_COLUMNS if c != "month"],
}

# Maximum character lengths of declared VARCHAR columns.
LENGTH_LIMITS = {
    "airline": {"code": 255, "name": 255},
    "airport": {"code": 255, "name": 255},
    "state": {"code": 255, "name": 255},
    "county": {"name": 255},
    "flight": {"tail_number": 10},
}

# Foreign keys: (table, column) -> (dimension table, dimension key).
FOREIGN_KEYS = {
    ("flight", "airline_id"): ("airline", "airline_id"),
    ("flight", "origin_airport_id"): ("airport", "airport_id"),
    ("flight", "origin_state_id"): ("state", "state_id"),
    ("flight", "destination_airport_id"): ("airport", "airport_id"),
    ("flight", "destination_state_id"): ("state", "state_id"),
    ("case_record", "state_id"): ("state", "state_id"),
    ("case_record", "county_id"): ("county", "county_id"),
}

WAREHOUSE_TABLES = ["airline", "airport", "state", "county", "flight", "case_record"]
