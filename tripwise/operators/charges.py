"""What trips were charged: against the published rate card, and against their own itemised charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast

#: The charges that both fleets itemise. Each fleet has one more, named here as ``fleet_fee``.
CHARGES = ("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "cbd_congestion_fee")
FLEET_FEES = {"yellow": "Airport_fee", "green": "ehail_fee"}
#: Totals and charges are whole cents, so a smaller gap is rounding.
HALF_A_CENT = 0.005


def rate_periods(rates: DataFrame) -> DataFrame:
    """The rate card as periods of one code that do not overlap: ``rate_code, starts, ends`` and the three rates.

    Where rows of a code overlap, the latest ``valid_from`` applies, then the larger
    ``rate_id``. ``ends`` is null for a period without end. Because at most one period holds
    any moment, joining trips to it never repeats a trip.
    """
    by_code = Window.partitionBy("RatecodeID").orderBy("starts")
    edges = rates.select("RatecodeID", F.explode(F.array("valid_from", "valid_to")).alias("starts")).where(
        F.col("starts").isNotNull()).distinct().withColumn("ends", F.lead("starts").over(by_code))
    held = edges.join(rates, "RatecodeID").where(
        (F.col("valid_from") <= F.col("starts")) & (F.col("valid_to").isNull() | (F.col("starts") < F.col("valid_to"))))
    rate = F.struct("valid_from", "rate_id", "base_fare", "per_mile", "per_minute")
    return held.groupBy(F.col("RatecodeID").alias("rate_code"), "starts", "ends").agg(F.max(rate).alias("rate")).select(
        "rate_code", "starts", "ends", "rate.base_fare", "rate.per_mile", "rate.per_minute")


def fare_tariff_audit(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Per pickup month and rate code: charged fares and what the rate in force at pickup would have charged.

    ``clean`` carries the feeds' ``RatecodeID``. Only trips with a positive fare and
    duration count. Trips without a rate, or with a null amount in it, are unpriced.
    """
    secs = X.trip_seconds()
    trips = clean.where((F.col("fare") > 0) & (secs > 0)).withColumnRenamed("RatecodeID", "rate_code")
    periods = bounded_broadcast(rate_periods(rates))
    inside = (F.col("pickup_time") >= F.col("starts")) & (F.col("ends").isNull() | (F.col("pickup_time") < F.col("ends")))
    priced = trips.alias("t").join(periods.alias("p"), (F.col("t.rate_code") == F.col("p.rate_code")) & inside, "left")
    tariff = F.col("base_fare") + F.col("per_mile") * F.col("trip_distance") + F.col("per_minute") * secs / 60
    over = F.col("fare") - F.col("tariff")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return (priced.select(X.month_start().alias("month"), "t.rate_code", "fare", tariff.alias("tariff"))
            .groupBy("month", "rate_code")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("tariff").alias("priced"),
                 total(F.when(F.col("tariff").isNotNull(), F.col("fare"))).alias("charged"),
                 total(F.col("tariff")).alias("tariff"),
                 total(F.when(over > 0, over)).alias("overcharged"), total(F.when(over < 0, -over)).alias("undercharged")))


def charge_reconciliation(clean: DataFrame) -> DataFrame:
    """Per pickup month, fleet and payment type: trips whose total is above or below their itemised charges.

    ``clean`` carries the columns of ``CHARGES``, ``fleet_fee`` and ``payment_type``. A null
    charge counts as 0; trips without a total are left out.
    """
    items = ("fare", "tip_amount", "congestion_surcharge", *CHARGES, "fleet_fee")
    gap = F.col("total_amount") - sum((F.coalesce(F.col(c), F.lit(0.0)) for c in items), F.lit(0.0))
    above, below = F.col("gap") >= HALF_A_CENT, F.col("gap") <= -HALF_A_CENT
    return (clean.where("total_amount is not null")
            .select(X.month_start().alias("month"), "taxi_type", "payment_type", gap.alias("gap"),
                    F.col("congestion_surcharge").isNull().alias("unreported"))
            .groupBy("month", "taxi_type", "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), X.count_if(~above & ~below).alias("balanced"),
                 X.count_if(above).alias("above"), X.count_if(below).alias("below"),
                 F.coalesce(F.sum(F.when(above, F.col("gap"))), F.lit(0.0)).alias("excess"),
                 F.coalesce(F.sum(F.when(below, -F.col("gap"))), F.lit(0.0)).alias("shortfall"),
                 X.count_if(above & F.col("unreported")).alias("unreported_above")))
