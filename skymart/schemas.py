"""Column names, types, length limits and table schemas of the flight warehouse.

The staging layer keeps one table per kind of source list (carriers, airports)
and one for flights, all partitioned by ``SourceYear``.  The warehouse is a star
schema of three dimensions and one fact table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source years the warehouse is built from, in load order (first year wins).
SOURCE_YEARS = (2015, 2022, 2023)

# Text values that the loader reads as a missing value (the pandas CSV
# defaults): compared exactly, case-sensitive and untrimmed.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Delivery columns every raw table starts with.
DELIVERY_COLUMNS = ("src_file", "line_no", "source_year", "received_at")

# The thirteen flight fields the loader needs, in staging order.
FLIGHT_FIELDS = (
    "YEAR", "MONTH", "DAY", "AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
    "DEPARTURE_TIME", "CANCELLED", "CANCELLATION_REASON",
)

CARRIER_FIELDS = ("IATA_CODE", "AIRLINE")
AIRPORT_FIELDS = ("IATA_CODE", "AIRPORT", "CITY", "STATE")

# Maximum lengths (Unicode characters) of the staging text columns.
CARRIER_LIMITS = {"IATA_CODE": 10, "AIRLINE": 100}
AIRPORT_LIMITS = {"IATA_CODE": 10, "AIRPORT": 100, "CITY": 50, "STATE": 50}
FLIGHT_LIMITS = {
    "AIRLINE": 10,
    "ORIGIN_AIRPORT": 10,
    "DESTINATION_AIRPORT": 10,
    "TAIL_NUMBER": 20,
    "CANCELLATION_REASON": 50,
}

# Flight fields whose over-long text rejects the line (codes are checked
# against the lists instead).
FLIGHT_REJECT_LIMITS = {"TAIL_NUMBER": 20, "CANCELLATION_REASON": 50}

# Integer flight fields and the order in which parse failures are reported.
DATE_PARTS = ("YEAR", "MONTH", "DAY")
NUMBER_FIELDS = ("YEAR", "MONTH", "DAY", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY")
PARSE_ORDER = (
    "YEAR", "MONTH", "DAY", "DISTANCE", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
    "CANCELLED", "TAIL_NUMBER", "CANCELLATION_REASON",
)

STAGED_FLIGHT = T.StructType([
    T.StructField("SourceYear", T.IntegerType()),
    T.StructField("FLIGHT_ID", T.LongType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("TAIL_NUMBER", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("ARRIVAL_DELAY", T.IntegerType()),
    T.StructField("DEPARTURE_DELAY", T.IntegerType()),
    T.StructField("CANCELLED", T.BooleanType()),
    T.StructField("DEPARTURE_TIME", T.StringType()),
    T.StructField("CANCELLATION_REASON", T.StringType()),
])
STAGED_FLIGHT_COLUMNS = tuple(f.name for f in STAGED_FLIGHT.fields)

STAGED_CARRIER = T.StructType([
    T.StructField("SourceYear", T.IntegerType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRLINE", T.StringType()),
])

STAGED_AIRPORT = T.StructType([
    T.StructField("SourceYear", T.IntegerType()),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("DateKey", T.IntegerType(), False),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("SourceYear", T.IntegerType()),
])

DIM_AIRLINE = T.StructType([
    T.StructField("AirlineKey", T.IntegerType(), False),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("Airline", T.StringType()),
    T.StructField("SourceYear", T.IntegerType()),
])

DIM_AIRPORT = T.StructType([
    T.StructField("AirportKey", T.IntegerType(), False),
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("Airport", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("SourceYear", T.IntegerType()),
])

FACT_FLIGHT = T.StructType([
    T.StructField("FlightID", T.LongType(), False),
    T.StructField("SourceYear", T.IntegerType()),
    T.StructField("DateKey", T.IntegerType()),
    T.StructField("AirlineKey", T.IntegerType()),
    T.StructField("OriginAirportKey", T.IntegerType()),
    T.StructField("DestAirportKey", T.IntegerType()),
    T.StructField("Distance", T.IntegerType()),
    T.StructField("ArrivalDelay", T.IntegerType()),
    T.StructField("DepartureDelay", T.IntegerType()),
    T.StructField("CancelledFlag", T.BooleanType()),
    T.StructField("DepartureTime", T.StringType()),
    T.StructField("CancelReason", T.StringType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_FLIGHT.fields)

# Warehouse table names and schemas, in write order (dimensions before facts).
WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_airline": DIM_AIRLINE,
    "dim_airport": DIM_AIRPORT,
    "fact_flight": FACT_FLIGHT,
}
