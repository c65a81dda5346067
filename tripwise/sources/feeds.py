"""Trip feeds: reading monthly files and mapping each fleet to one trip schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.schema import FLEETS, TRIP_COLUMNS, Fleet

# Declared schema of the fleet-neutral file reader: pickup and dropoff columns are
# renamed per fleet after the read, ids are widened to long.
TRIP_FILE_COLUMNS = [
    "fleet", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_distance", "fare_amount", "tip_amount", "total_amount", "congestion_surcharge",
    "source_file",
]
_VALUE_FIELDS = [
    ("PULocationID", T.LongType()), ("DOLocationID", T.LongType()),
    ("trip_distance", T.DoubleType()), ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()), ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]


def _file_schema(fleet: Fleet) -> T.StructType:
    fields = [T.StructField(fleet.pickup, T.TimestampNTZType()),
              T.StructField(fleet.dropoff, T.TimestampNTZType())]
    fields += [T.StructField(n, t) for n, t in _VALUE_FIELDS]
    return T.StructType(fields)


def read_trip_files(spark: SparkSession, paths_by_fleet: dict[str, list[str] | str]) -> DataFrame:
    """Read many monthly trip files of several fleets as one table.

    ``paths_by_fleet`` maps a fleet key ("yellow", "green") to paths or globs of
    its Parquet files. Each fleet is read with a declared schema (ids as long, so
    int32 and int64 files mix), tagged with the fleet and its file name, and the
    fleets are stacked. Undeclared columns are never read; a declared column a
    file lacks reads as null.
    """
    parts = []
    for key, paths in paths_by_fleet.items():
        fleet = FLEETS[key]
        paths = [paths] if isinstance(paths, str) else list(paths)
        raw = spark.read.schema(_file_schema(fleet)).parquet(*paths)
        parts.append(raw.select(
            F.lit(fleet.key).alias("fleet"),
            F.col(fleet.pickup).alias("pickup_datetime"),
            F.col(fleet.dropoff).alias("dropoff_datetime"),
            *[F.col(n) for n, _ in _VALUE_FIELDS],
            F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("source_file"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts).select(*TRIP_FILE_COLUMNS)


def normalize_feed(raw: DataFrame, fleet: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map one fleet's raw rows to the canonical trip columns and tag the fleet.

    Every row is kept, nulls stay null; ids are narrowed to int. ``keep`` names
    extra source columns to carry along unchanged (for example ``source_file``).
    """
    f = FLEETS[fleet]
    return raw.select(
        F.lit(f.label).alias("taxi_type"),
        F.col(f.pickup).alias("pickup_time"),
        F.col(f.dropoff).alias("dropoff_time"),
        F.col("PULocationID").cast("int").alias("pickup_loc"),
        F.col("DOLocationID").cast("int").alias("dropoff_loc"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
        *[F.col(c) for c in keep],
    )


def unify_trips(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of normalised feeds by column name; repeated rows survive."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def unified_trips(yellow: DataFrame, green: DataFrame, keep: tuple[str, ...] = (),
                  where: Column | None = None) -> DataFrame:
    """Both fleets mapped and stacked. ``where`` (on canonical columns) is applied per
    feed before the union, so a time filter reaches each feed's Parquet scan."""
    parts = []
    for raw, key in ((yellow, "yellow"), (green, "green")):
        part = normalize_feed(raw, key, keep)
        parts.append(part if where is None else part.where(where))
    return unify_trips(*parts)


def file_month(source_file: str | Column = "source_file") -> Column:
    """The YYYY-MM tag inside a monthly file name, or null when it has none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    tag = F.regexp_extract(c, r"(\d{4}-\d{2})", 1)
    return F.when(tag != "", tag)


__all__ = ["TRIP_COLUMNS", "TRIP_FILE_COLUMNS", "read_trip_files", "normalize_feed",
           "unify_trips", "unified_trips", "file_month"]
