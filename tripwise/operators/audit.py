"""Surcharge compliance of trips entering the priced zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast



def paid():
    """The trip paid a positive congestion surcharge."""
    return F.col("congestion_surcharge") > 0


def leaking():
    """The trip paid no positive surcharge: null, zero or negative."""
    return F.col("congestion_surcharge").isNull() | (F.col("congestion_surcharge") <= 0)


def leakage_trips(entering: DataFrame) -> DataFrame:
    """Entering trips whose surcharge is null, zero or negative."""
    return entering.where(leaking())


def entries_by_pickup(entering: DataFrame) -> DataFrame:
    """Per pickup location: entering trips and how many of them paid.

    The compliance counts and the top leaking locations both follow from this small table.
    """
    return (entering.groupBy("pickup_loc")
            .agg(F.count(F.lit(1)).alias("entering"), X.count_if(paid()).alias("compliant")))


def compliance_from_pickups(counts: DataFrame) -> DataFrame:
    """:func:`compliance_stats` from :func:`entries_by_pickup`."""
    return counts.agg(F.coalesce(F.sum("entering"), F.lit(0)).alias("total_entering"),
                      F.sum("compliant").alias("compliant_trips"))


def compliance_stats(entering: DataFrame) -> DataFrame:
    """One row: entering trips, and those that paid (null when there are none)."""
    return entering.agg(
        F.count(F.lit(1)).alias("total_entering"),
        F.sum(F.when(paid(), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("compliant_trips"),
    )


def top_leakage_pickups(leakage: DataFrame, k: int = 3) -> DataFrame:
    """Pickup locations with the most leaking trips; ties by id, null last."""
    return _most_leaking(leakage.groupBy("pickup_loc").agg(F.count(F.lit(1)).alias("leakage_count")), k)


def top_leakage_from_pickups(counts: DataFrame, k: int = 3) -> DataFrame:
    """The same from the counts of :func:`entries_by_pickup`, without another pass over the trips."""
    leaks = (F.col("entering") - F.col("compliant")).alias("leakage_count")
    return _most_leaking(counts.select("pickup_loc", leaks).where(F.col("leakage_count") > 0), k)


def _most_leaking(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(F.desc("leakage_count"), F.asc_nulls_last("pickup_loc")).limit(k)


def monthly_leakage(leakage: DataFrame) -> DataFrame:
    """Per pickup month: leaking trips and what they paid in total (not the missed surcharge)."""
    return (leakage.groupBy(X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("leakage_trips"),
                 F.sum("total_amount").alias("leakage_revenue")))


def monthly_compliance_rate(entering: DataFrame) -> DataFrame:
    """Per pickup month and fleet: entering, compliant, leaking and the compliance rate."""
    return (entering.groupBy(X.month_start().alias("month"), "taxi_type")
            .agg(F.count(F.lit(1)).alias("entering"), X.count_if(paid()).alias("compliant"))
            .select("month", "taxi_type", "entering", "compliant",
                    (F.col("entering") - F.col("compliant")).alias("leaking"),
                    (F.col("compliant") / F.col("entering")).alias("compliance_rate")))


def leakage_rate_by_pickup(entering: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per pickup location: entering, leaking, leakage rate, with borough and zone name."""
    counts = (entering.groupBy("pickup_loc")
              .agg(F.count(F.lit(1)).alias("entering"), X.count_if(leaking()).alias("leaking")))
    names = bounded_broadcast(lookup.select(F.col("LocationID").cast("int").alias("pickup_loc"),
                                            F.col("Borough").alias("borough"), F.col("Zone").alias("zone")))
    return (counts.join(names, "pickup_loc", "left")
            .select("pickup_loc", "borough", "zone", "entering", "leaking",
                    (F.col("leaking") / F.col("entering")).alias("leakage_rate")))


def top_leakage_routes(leakage: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (pickup, dropoff) pairs with the most leaking trips, ranked from 1."""
    top = (leakage.groupBy("pickup_loc", "dropoff_loc")
           .agg(F.count(F.lit(1)).alias("leakage_count"), F.sum("total_amount").alias("leakage_total"))
           .orderBy(F.desc("leakage_count"), F.asc_nulls_last("pickup_loc"), F.asc_nulls_last("dropoff_loc"))
           .limit(k))
    w = Window.orderBy(F.desc("leakage_count"), F.asc_nulls_last("pickup_loc"), F.asc_nulls_last("dropoff_loc"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "pickup_loc", "dropoff_loc", "leakage_count", "leakage_total")


def hourly_zone_entries(entering: DataFrame) -> DataFrame:
    """Entries and paid entries by pickup year, weekday (Sunday = 0) and hour."""
    return (entering.groupBy(F.year("pickup_time").alias("year"),
                             X.weekday_sunday0().alias("weekday"),
                             F.hour("pickup_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("entries"), X.count_if(paid()).alias("paid")))


def cbd_fee_coverage(entering: DataFrame, fee_col: str = "cbd_congestion_fee") -> DataFrame:
    """Per pickup month: entering trips by the sign of the feed's own zone-fee column."""
    fee = F.col(fee_col)
    return (entering.groupBy(X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("entering"),
                 X.count_if(fee > 0).alias("fee_positive"),
                 X.count_if(fee <= 0).alias("fee_zero_or_less"),
                 X.count_if(fee.isNull()).alias("fee_null")))


def leakage_by_dropoff(entering: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per drop-off location inside the zone: entering trips, unpaid ones, their share, and the zone name."""
    counts = (entering.groupBy("dropoff_loc")
              .agg(F.count(F.lit(1)).alias("entering"), X.count_if(leaking()).alias("leaking")))
    names = bounded_broadcast(lookup.select(F.col("LocationID").cast("int").alias("dropoff_loc"),
                                            F.col("Zone").alias("zone")))
    return (counts.join(names, "dropoff_loc", "left")
            .select("dropoff_loc", "zone", "entering", "leaking",
                    (F.col("leaking") / F.col("entering")).alias("leakage_rate")))


def uncollected_surcharge(entering: DataFrame) -> DataFrame:
    """Per pickup month and fleet: the surcharge money lost to leaking entries.

    A leaking trip is priced at its fleet's usual surcharge of the pickup year: the positive
    amount on most entering trips, the smaller one on ties. Without any positive amount the
    loss is unknown (null). Trips are first counted per month and amount, so the rest of the
    work is on a few rows.
    """
    amounts = (entering.groupBy(X.month_start().alias("month"), "taxi_type",
                                F.when(paid(), F.col("congestion_surcharge")).alias("amount"))
               .agg(F.count(F.lit(1)).alias("trips")))
    usual = (amounts.where(F.col("amount").isNotNull())
             .groupBy("taxi_type", F.year("month").alias("year"), "amount").agg(F.sum("trips").alias("trips"))
             .groupBy("taxi_type", "year")
             .agg(F.max_by("amount", F.struct("trips", (-F.col("amount")).alias("less"))).alias("usual_surcharge")))
    months = (amounts.groupBy("month", "taxi_type")
              .agg(F.coalesce(F.sum(F.when(F.col("amount").isNull(), F.col("trips"))), F.lit(0)).alias("leaking"),
                   F.coalesce(F.sum(F.col("amount") * F.col("trips")), F.lit(0.0)).alias("collected"))
              .withColumn("year", F.year("month")))
    lost = F.col("leaking") * F.col("usual_surcharge")
    return (months.join(usual, ["taxi_type", "year"], "left")
            .select("month", "taxi_type", "leaking", "usual_surcharge", lost.alias("uncollected"), "collected",
                    F.try_divide(lost, lost + F.col("collected")).alias("lost_share")))


PROFILE_ATTRIBUTES = ("taxi_type", "VendorID", "payment_type", "RatecodeID", "store_and_fwd_flag")


def leakage_profile(entering: DataFrame, attributes: tuple[str, ...] = PROFILE_ATTRIBUTES) -> DataFrame:
    """Per value of each attribute: entering trips, those without a surcharge on record and those
    with none paid, the leaking rate, and the value's share of all leaking trips.

    Trips are counted once per combination of all attributes, then each combination is
    unfolded into its values, so trips are not multiplied.
    """
    combined = entering.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("entering"),
        X.count_if(F.col("congestion_surcharge").isNull()).alias("unreported"),
        X.count_if(F.col("congestion_surcharge") <= 0).alias("unpaid"))
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    sums = ["entering", "unreported", "unpaid"]
    counts = combined.select(F.inline(values), *sums).groupBy("attribute", "value").agg(*[F.sum(c).alias(c) for c in sums])
    leaks = F.col("unreported") + F.col("unpaid")
    return counts.select("attribute", "value", *sums, (leaks / F.col("entering")).alias("leakage_rate"),
                         F.try_divide(leaks, F.sum(leaks).over(Window.partitionBy("attribute"))).alias("leakage_share"))
