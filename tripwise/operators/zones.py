"""The priced zone, the border ring, and trip membership tests against them.

Zone sets are id lists derived from the lookup, so they are bounded by the
lookup's size; joins against them are broadcast semi and anti joins after a
row-count check, and trip rows never shuffle for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.joins import bounded_broadcast, broadcast_subset


def congestion_zone(lookup: DataFrame, borough: str = "Manhattan",
                    exclude=("Harlem", "Inwood", "Washington Heights")) -> DataFrame:
    """Ids in ``borough`` whose zone name is present and contains none of ``exclude``.

    Matching is literal and case-sensitive, with no trimming. Output: ``LocationID int``.
    """
    cond = (F.col("Borough") == F.lit(borough)) & F.col("Zone").isNotNull()
    for s in exclude:
        cond = cond & ~F.col("Zone").contains(s)
    return lookup.where(cond).select(F.col("LocationID").cast("int").alias("LocationID"))


def border_zones(lookup: DataFrame, zone: DataFrame, borough: str = "Manhattan") -> DataFrame:
    """Ids in ``borough`` that are not in the zone (a null zone name makes a border zone)."""
    ids = lookup.where(F.col("Borough") == F.lit(borough)).select(
        F.col("LocationID").cast("int").alias("LocationID"))
    return ids.join(bounded_broadcast(zone), "LocationID", "left_anti")


def _ids(zone: DataFrame, name: str) -> DataFrame:
    return bounded_broadcast(zone).select(F.col("LocationID").alias(name))


def entering_zone(trips: DataFrame, zone: DataFrame) -> DataFrame:
    """Trips that end inside the zone and start outside it.

    A null or unknown pickup id counts as outside (anti join keeps it); a null
    dropoff id is never inside (semi join drops it). Semi joins never multiply rows.
    """
    zone = bounded_broadcast(zone)
    out = trips.join(_ids(zone, "pickup_loc"), "pickup_loc", "left_anti")
    out = out.join(_ids(zone, "dropoff_loc"), "dropoff_loc", "left_semi")
    return out.select(*trips.columns)


def zone_pickups(trips: DataFrame, zone: DataFrame) -> DataFrame:
    """Trips picked up inside the zone, wherever they end."""
    return trips.join(_ids(zone, "pickup_loc"), "pickup_loc", "left_semi").select(*trips.columns)


def border_dropoffs(trips: DataFrame, border: DataFrame) -> DataFrame:
    """Trips ending in a border zone."""
    return trips.join(_ids(border, "dropoff_loc"), "dropoff_loc", "left_semi").select(*trips.columns)


def with_zone_flags(trips: DataFrame, zone: DataFrame) -> DataFrame:
    """Add ``pickup_in_zone`` and ``dropoff_in_zone`` booleans (false for null or unknown ids).

    Left joins against the distinct zone ids, so no trip row is repeated even if
    the zone table lists an id twice. Lets one pass compute statistics of
    entering and non-entering trips together.
    """
    checked = bounded_broadcast(zone)
    ids = broadcast_subset(checked, checked.select("LocationID").distinct())
    pu = ids.select(F.col("LocationID").alias("pickup_loc"), F.lit(True).alias("pickup_in_zone"))
    do = ids.select(F.col("LocationID").alias("dropoff_loc"), F.lit(True).alias("dropoff_in_zone"))
    out = trips.join(pu, "pickup_loc", "left").join(do, "dropoff_loc", "left")
    return out.select(*trips.columns,
                      F.coalesce(F.col("pickup_in_zone"), F.lit(False)).alias("pickup_in_zone"),
                      F.coalesce(F.col("dropoff_in_zone"), F.lit(False)).alias("dropoff_in_zone"))


def entering_flag():
    """Starts outside the zone and ends inside it (needs :func:`with_zone_flags`)."""
    return ~F.col("pickup_in_zone") & F.col("dropoff_in_zone")
