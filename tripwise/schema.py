"""Declared schemas of the raw inputs and the canonical trip table.

Feeds are read with these schemas instead of inferred ones. Location ids are
declared ``long`` so that files storing them as int32 or int64 read as one table;
they are narrowed to ``int`` once, when a feed is mapped to the trip schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampNTZType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Yellow file layout, in file order.
YELLOW_SCHEMA = _struct([
    ("VendorID", I), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", L), ("trip_distance", D), ("RatecodeID", L),
    ("store_and_fwd_flag", S), ("PULocationID", L), ("DOLocationID", L),
    ("payment_type", L), ("fare_amount", D), ("extra", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("total_amount", D), ("congestion_surcharge", D), ("Airport_fee", D),
    ("cbd_congestion_fee", D), ("source_file", S),
])

# Green file layout, in file order (ids are int32 on disk; declared long here).
GREEN_SCHEMA = _struct([
    ("VendorID", I), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("RatecodeID", L), ("PULocationID", L),
    ("DOLocationID", L), ("passenger_count", L), ("trip_distance", D),
    ("fare_amount", D), ("extra", D), ("mta_tax", D), ("tip_amount", D),
    ("tolls_amount", D), ("ehail_fee", D), ("improvement_surcharge", D),
    ("total_amount", D), ("payment_type", L), ("trip_type", L),
    ("congestion_surcharge", D), ("cbd_congestion_fee", D), ("source_file", S),
])


@dataclass(frozen=True)
class Fleet:
    """How one fleet's feed names the columns of the canonical trip."""

    key: str          # lower-case fleet name used in file names
    label: str        # value of taxi_type
    pickup: str
    dropoff: str
    schema: T.StructType


YELLOW = Fleet("yellow", "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", YELLOW_SCHEMA)
GREEN = Fleet("green", "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_SCHEMA)
FLEETS = {f.key: f for f in (YELLOW, GREEN)}

# Canonical trip columns, in output order.
TRIP_COLUMNS = [
    "taxi_type", "pickup_time", "dropoff_time", "pickup_loc", "dropoff_loc",
    "trip_distance", "fare", "tip_amount", "total_amount", "congestion_surcharge",
]
TRIP_SCHEMA = _struct([
    ("taxi_type", S), ("pickup_time", TS), ("dropoff_time", TS), ("pickup_loc", I),
    ("dropoff_loc", I), ("trip_distance", D), ("fare", D), ("tip_amount", D),
    ("total_amount", D), ("congestion_surcharge", D),
])
METRIC_COLUMNS = ["duration_minutes", "avg_speed_mph"]
CLEAN_COLUMNS = TRIP_COLUMNS + METRIC_COLUMNS

ZONE_LOOKUP_SCHEMA = _struct([
    ("LocationID", I), ("Borough", S), ("Zone", S), ("service_zone", S),
])

FARE_RATES_SCHEMA = _struct([
    ("rate_id", L), ("RatecodeID", L), ("valid_from", TS), ("valid_to", TS),
    ("base_fare", D), ("per_mile", D), ("per_minute", D),
])

# Stored weather responses, download index pages and the landing-folder listing.
WEATHER_RESPONSES_SCHEMA = _struct([("fetch_id", L), ("fetched_at", TS), ("payload", S)])
INDEX_PAGES_SCHEMA = _struct([("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)])
LANDED_FILES_SCHEMA = _struct([("path", S), ("file_name", S), ("size_bytes", L), ("landed_at", TS)])

# Shape of a stored weather response: two parallel daily arrays. The extra string
# field receives the raw text of responses that are not valid JSON.
CORRUPT_FIELD = "_corrupt_payload"
WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(S)),
        T.StructField("precipitation_sum", T.ArrayType(D)),
    ])),
    T.StructField(CORRUPT_FIELD, S),
])
