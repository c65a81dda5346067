"""Feed files as streams: each newly landed file in a folder is new data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripwise.schema import FLEETS
from tripwise.sources.feeds import normalize_feed


def feed_stream(spark: SparkSession, path: str, fleet: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one fleet's Parquet files under ``path`` with its declared schema."""
    reader = spark.readStream.schema(FLEETS[fleet].schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def unified_stream(spark: SparkSession, paths: dict[str, str], keep: tuple[str, ...] = (),
                   files_per_trigger: int | None = None) -> DataFrame:
    """Both fleets' arriving rows mapped to the trip schema and stacked (a streaming union)."""
    parts = [normalize_feed(feed_stream(spark, p, fleet, files_per_trigger), fleet, keep)
             for fleet, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
