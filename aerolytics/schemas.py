"""Fixed schemas of the flight inputs.

The flights file is bound by position to 31 typed columns; nothing is ever
inferred.  Departure-side clock and delay fields arrive as text and stay text
until a job parses them on purpose.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The 31 flights columns in source order, with their declared types.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY", "int"),
    ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "string"),
    ("DEPARTURE_TIME", "string"),
    ("DEPARTURE_DELAY", "string"),
    ("TAXI_OUT", "string"),
    ("WHEELS_OFF", "string"),
    ("SCHEDULED_TIME", "int"),
    ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "int"),
    ("DISTANCE", "int"),
    ("WHEELS_ON", "int"),
    ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"),
    ("ARRIVAL_TIME", "int"),
    ("ARRIVAL_DELAY", "int"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "int"),
    ("SECURITY_DELAY", "int"),
    ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"),
    ("WEATHER_DELAY", "int"),
]

FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
INT_FLIGHT_COLUMNS: list[str] = [name for name, kind in FLIGHT_COLUMNS if kind == "int"]

_TYPES = {"int": IntegerType(), "string": StringType()}

FLIGHTS_SCHEMA = StructType([StructField(n, _TYPES[k], True) for n, k in FLIGHT_COLUMNS])

# Dimension files: only the first two columns are read; later fields are dropped.
AIRLINES_SCHEMA = StructType(
    [StructField("IATA_CODE_AIRLINES", StringType(), True), StructField("AIRLINE_NAME", StringType(), True)]
)
AIRPORTS_SCHEMA = StructType(
    [StructField("IATA_CODE_AIRPORTS", StringType(), True), StructField("AIRPORT_NAME", StringType(), True)]
)

# The airports table as stored in Parquet: code and name, then location.
AIRPORTS_TABLE_SCHEMA = StructType(
    AIRPORTS_SCHEMA.fields
    + [StructField(n, StringType(), True) for n in ("CITY", "STATE", "COUNTRY")]
    + [StructField(n, DoubleType(), True) for n in ("LATITUDE", "LONGITUDE")]
)

# Known schemas of the stored input tables; reading with them skips schema
# inference from file footers.
TABLE_SCHEMAS = {"flights": FLIGHTS_SCHEMA, "airlines": AIRLINES_SCHEMA, "airports": AIRPORTS_TABLE_SCHEMA}

# The five delay-cause columns, in source order.
DELAY_CAUSES: list[str] = [
    "AIR_SYSTEM_DELAY",
    "SECURITY_DELAY",
    "AIRLINE_DELAY",
    "LATE_AIRCRAFT_DELAY",
    "WEATHER_DELAY",
]

# Columns of the prepared flights table: the fact without its airport codes,
# then the three looked-up names and the flight date.
PREPARED_COLUMNS: list[str] = [
    c for c in FLIGHT_COLUMN_NAMES if c not in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
] + ["AIRPORT_NAME_ORIGIN", "AIRPORT_NAME_DESTINATION", "AIRLINE_NAME", "DATE"]
