"""Weather responses: JSON documents with parallel daily arrays, flattened to dates."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.schema import CORRUPT_FIELD, WEATHER_PAYLOAD_SCHEMA


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def _strict_json(text) -> bool:
    if not isinstance(text, str):
        return False
    try:
        json.loads(text, parse_constant=_reject_constant)
        return True
    except ValueError:
        return False


@F.pandas_udf(T.BooleanType())
def _is_json(payloads: pd.Series) -> pd.Series:
    """Whether each text is one complete JSON document (nothing after it, no NaN)."""
    return payloads.map(_strict_json).astype(bool)


def weather_readings(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One row per (response, listed date): ``fetch_id, fetched_at, pos, trip_date, precipitation``.

    A response counts only when its text parses as JSON and holds both
    ``daily.time`` and ``daily.precipitation_sum`` arrays; cut-off documents,
    documents followed by other text, and error objects contribute nothing.
    Spark's JSON readers stop after the first complete value, so completeness is
    checked with the standard library's strict parser, in Arrow batches over the
    (small, fixed) table of stored responses; the fields are then read by
    ``from_json``. The arrays are paired by position (``pos``);
    a null reading stays null and a position without a date is dropped.
    """
    parsed = payloads.select(
        "fetch_id", "fetched_at", _is_json(F.col(payload_col)).alias("valid"),
        F.from_json(F.col(payload_col), WEATHER_PAYLOAD_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}).alias("j"),
    )
    counting = parsed.where(
        F.col("valid") & F.col(f"j.{CORRUPT_FIELD}").isNull()
        & F.col("j.daily.time").isNotNull()
        & F.col("j.daily.precipitation_sum").isNotNull()
    )
    pairs = counting.select(
        "fetch_id", "fetched_at",
        F.posexplode(F.arrays_zip(F.col("j.daily.time").alias("day"),
                                  F.col("j.daily.precipitation_sum").alias("precipitation"))).alias("pos", "r"),
    )
    return (pairs.where(F.col("r.day").isNotNull())
            .select("fetch_id", "fetched_at", "pos", F.col("r.day").try_cast("date").alias("trip_date"),
                    F.col("r.precipitation").cast("double").alias("precipitation"))
            .where(F.col("trip_date").isNotNull()))


def flatten_weather(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One precipitation reading per date: the latest fetch listing the date wins.

    "Latest" orders by ``fetched_at``, then ``fetch_id``, then position (a date
    listed twice in one response takes its later entry); the winner's reading is
    kept even when it is null. This is a plain aggregation (max of a struct whose
    leading fields are the ordering), so it combines map-side with no sort.
    """
    readings = weather_readings(payloads, payload_col)
    latest = F.max(F.struct("fetched_at", "fetch_id", "pos", "precipitation"))
    return (readings.groupBy("trip_date")
            .agg(latest.alias("w"))
            .select("trip_date", F.col("w.precipitation").alias("precipitation")))


def weather_revisions(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Dates whose readings differ between counting responses, null counted as a value.

    ``responses`` counts responses listing the date, ``distinct_values`` the distinct
    readings. ``first_value`` comes from the earliest fetch and ``last_value`` from
    the latest; in both, equal fetch times go to the larger ``fetch_id``, and within
    one response the earlier entry is first and the later one last.
    """
    readings = weather_readings(payloads, payload_col)
    first = F.struct("fetched_at", (-F.col("fetch_id")).alias("neg_id"), "pos", "precipitation")
    last = F.struct("fetched_at", "fetch_id", "pos", "precipitation")
    # Distinct readings with null as its own value: count distinct non-null plus one if any null.
    agg = readings.groupBy("trip_date").agg(
        F.countDistinct("fetch_id").alias("responses"),
        (F.countDistinct("precipitation")
         + F.max(F.col("precipitation").isNull().cast("int"))).alias("distinct_values"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
    )
    return (agg.where((F.col("responses") >= 2) & (F.col("distinct_values") >= 2))
            .select("trip_date", "responses", F.col("distinct_values").cast("long").alias("distinct_values"),
                    F.col("first.precipitation").alias("first_value"),
                    F.col("last.precipitation").alias("last_value")))
