"""How many taxis carry passengers in the priced zone at one moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.functions import exprs as X
from tripwise.operators.zones import with_zone_flags


def _hour(ts: str) -> Column:
    """First moment of the wall-clock hour. ``date_trunc`` would go through the session's time zone."""
    return F.col(ts).cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def peak_under_way(trips: DataFrame) -> DataFrame:
    """Per clock hour in which a trip begins: ``hour_start, started`` and the ``peak`` of trips under way at once.

    A trip is under way from its pickup until just before its drop-off; it must take time.
    It adds one at its pickup, and again at the start of every later hour that it reaches,
    and takes one off at its drop-off. Each hour's running total thus starts from nothing,
    so hours are summed apart from each other, in parallel, and a trip of several days still
    counts in all its hours. Changes at the same moment are added up before the hours are
    put in order.
    """
    first, last = F.col("first_hour"), F.col("last_hour")
    hour = F.expr("interval 1 hour")

    def event(hour_start: Column, at: Column, by: int, started: int) -> Column:
        return F.struct(hour_start.alias("hour_start"), at.alias("at"), F.lit(by).alias("change"),
                        F.lit(started).alias("started"))

    # at a drop-off on the hour, the trip no longer reaches that hour
    reached = F.filter(F.when(last > first, F.sequence(first + hour, last, hour)).otherwise(F.array()),
                       lambda h: h < F.col("dropoff_time"))
    events = F.concat(
        F.array(event(first, F.col("pickup_time"), 1, 1)), F.transform(reached, lambda h: event(h, h, 1, 0)),
        F.when(F.col("dropoff_time") > last, F.array(event(last, F.col("dropoff_time"), -1, 0))).otherwise(F.array()))
    moments = (trips.select("pickup_time", "dropoff_time", _hour("pickup_time").alias("first_hour"),
                            _hour("dropoff_time").alias("last_hour"))
               .select(F.inline(events)).groupBy("hour_start", "at")
               .agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    so_far = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return (moments.withColumn("under_way", so_far).groupBy("hour_start")
            .agg(F.sum("started").alias("started"), F.max("under_way").alias("peak")).where("started > 0"))


def peak_taxis_under_way(clean: DataFrame, zone: DataFrame) -> DataFrame:
    """:func:`peak_under_way` of the clean trips that start or end in the zone."""
    touching = with_zone_flags(clean.where(X.trip_seconds() > 0), zone).where("pickup_in_zone or dropoff_in_zone")
    return peak_under_way(touching)
