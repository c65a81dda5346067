"""Policy-impact analyses: fleet entries, border displacement, speeds, tipping, rain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators.zones import border_dropoffs, entering_zone, with_zone_flags, zone_pickups
from tripwise.schema import FLEETS
from tripwise.sources.feeds import file_month, unify_trips


def in_periods(trips: DataFrame, years=(2024, 2025), months=None) -> DataFrame:
    """Pickups in the listed years (and months), with the pickup ``year`` added."""
    return (trips.where(X.in_year_months("pickup_time", years, months))
            .withColumn("year", F.year("pickup_time")))


def fleet_quarter_comparison(unified: DataFrame, zone: DataFrame, years=(2024, 2025),
                             months=(1, 2, 3)) -> DataFrame:
    """Zone entries per fleet and pickup year over the listed months, from uncleaned trips."""
    entries = entering_zone(unified.where(X.in_year_months("pickup_time", years, months)), zone)
    return (entries.groupBy("taxi_type", F.year("pickup_time").alias("year"))
            .agg(F.count(F.lit(1)).alias("trips")))


def border_counts(clean: DataFrame, border: DataFrame, years=(2024, 2025)) -> DataFrame:
    """Clean trips ending in each border location, per pickup year."""
    dropoffs = border_dropoffs(clean.where(X.in_year_months("pickup_time", years)), border)
    return (dropoffs.groupBy("dropoff_loc", F.year("pickup_time").alias("year"))
            .agg(F.count(F.lit(1)).alias("trips")))


def border_effect(counts: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per location: trips in each year (0 when absent) and the percent change.

    One grouped pass with conditional sums replaces a full outer self-join.
    """
    b = F.coalesce(F.sum(F.when(F.col("year") == before, F.col("trips"))), F.lit(0)).cast("long")
    a = F.coalesce(F.sum(F.when(F.col("year") == after, F.col("trips"))), F.lit(0)).cast("long")
    return (counts.where(F.col("year").isin(before, after))
            .groupBy("dropoff_loc").agg(b.alias(f"trips_{before}"), a.alias(f"trips_{after}"))
            .withColumn("percent_change", X.percent_change(F.col(f"trips_{before}"), F.col(f"trips_{after}"))))


def border_effect_by_month(clean: DataFrame, border: DataFrame, before: int = 2024,
                           after: int = 2025) -> DataFrame:
    """The border effect per drop-off location and calendar month of pickup."""
    dropoffs = border_dropoffs(clean.where(X.in_year_months("pickup_time", (before, after))), border)
    y = F.year("pickup_time")
    b = X.count_if(y == before).alias(f"trips_{before}")
    a = X.count_if(y == after).alias(f"trips_{after}")
    return (dropoffs.groupBy("dropoff_loc", F.month("pickup_time").alias("month_of_year"))
            .agg(b, a)
            .withColumn("percent_change", X.percent_change(F.col(f"trips_{before}"), F.col(f"trips_{after}"))))


def speed_features(trips: DataFrame) -> DataFrame:
    """``hour``, ``weekday`` (Sunday = 0) and ``speed_mph`` (null unless the trip took time)."""
    return trips.select(
        F.hour("pickup_time").alias("hour"),
        X.weekday_sunday0().alias("weekday"),
        X.trip_speed(F.col("trip_distance"), X.trip_seconds()).alias("speed_mph"),
    )


def zone_speeds(clean: DataFrame, zone: DataFrame) -> DataFrame:
    """Per-trip speeds of clean trips picked up in the zone, null speeds dropped."""
    return speed_features(zone_pickups(clean, zone)).where(F.col("speed_mph").isNotNull())


def velocity_heatmap(clean: DataFrame, zone: DataFrame) -> DataFrame:
    """Mean per-trip speed by weekday and hour for trips picked up in the zone."""
    return (zone_speeds(clean, zone).groupBy("weekday", "hour")
            .agg(F.avg("speed_mph").alias("avg_speed")))


def zone_speed_change(clean: DataFrame, zone: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per zone pickup location: trips and mean speed in each year, and the change."""
    trips = zone_pickups(clean.where(X.in_year_months("pickup_time", (before, after))), zone)
    speed = X.trip_speed(F.col("trip_distance"), X.trip_seconds())
    t = trips.select("pickup_loc", F.year("pickup_time").alias("year"), speed.alias("speed")) \
        .where(F.col("speed").isNotNull())
    out = t.groupBy("pickup_loc").agg(
        X.count_if(F.col("year") == before).alias("trips_before"),
        X.count_if(F.col("year") == after).alias("trips_after"),
        F.avg(F.when(F.col("year") == before, F.col("speed"))).alias("avg_speed_before"),
        F.avg(F.when(F.col("year") == after, F.col("speed"))).alias("avg_speed_after"),
    )
    return out.withColumn("speed_change", F.col("avg_speed_after") - F.col("avg_speed_before"))


def tip_ratios(trips: DataFrame) -> DataFrame:
    """``month``, ``congestion_surcharge`` and ``tip_ratio`` (tip / fare when fare > 0)."""
    return trips.select(
        X.month_start().alias("month"), "congestion_surcharge",
        F.when(F.col("fare") > 0, F.col("tip_amount") / F.col("fare")).alias("tip_ratio"),
    )


def tipping_summary(clean: DataFrame) -> DataFrame:
    """Per month: mean surcharge and mean tip ratio over trips that have a ratio."""
    return (tip_ratios(clean).where(F.col("tip_ratio").isNotNull())
            .groupBy("month")
            .agg(F.avg("congestion_surcharge").alias("avg_surcharge"),
                 F.avg("tip_ratio").alias("avg_tip_ratio")))


def tip_ratio_by_surcharge(clean: DataFrame) -> DataFrame:
    """Per month and whether a surcharge was paid (null when unknown): tipping of fares > 0."""
    paid = F.when(F.col("congestion_surcharge").isNotNull(), F.col("congestion_surcharge") > 0)
    t = clean.where(F.col("fare") > 0)
    return (t.groupBy(X.month_start().alias("month"), paid.alias("surcharge_paid"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 X.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.avg(F.col("tip_amount") / F.col("fare")).alias("avg_tip_ratio")))


def surcharge_revenue_by_dropoff(clean: DataFrame) -> DataFrame:
    """Per month and drop-off location: trips, paying trips and surcharge revenue."""
    return (clean.groupBy(X.month_start().alias("month"), "dropoff_loc")
            .agg(F.count(F.lit(1)).alias("trips"),
                 X.count_if(F.col("congestion_surcharge") > 0).alias("paid_trips"),
                 F.sum("congestion_surcharge").alias("congestion_revenue")))


def daily_trips(clean: DataFrame) -> DataFrame:
    """Trips per pickup date."""
    return (clean.groupBy(F.col("pickup_time").cast("date").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def weather_in_range(weather: DataFrame, start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    """Daily weather restricted to the requested date range."""
    return weather.where((F.col("trip_date") >= F.lit(start).cast("date"))
                         & (F.col("trip_date") <= F.lit(end).cast("date")))


def rain_demand(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily counts labelled rainy (precipitation > 0) or dry; missing weather is dry.

    Counts are aggregated before the join, and the weather side holds one row per
    date, so it is broadcast after a size check.
    """
    w = bounded_broadcast(weather.select("trip_date", "precipitation"))
    return (daily.join(w, "trip_date", "left")
            .select("trip_date",
                    F.when(F.coalesce(F.col("precipitation"), F.lit(0.0)) > 0, F.lit(1))
                    .otherwise(F.lit(0)).alias("rainy"),
                    "trip_count"))


def rain_demand_effect(rain: DataFrame) -> DataFrame:
    """Per year and rainy flag: days, mean daily trips and total trips."""
    return (rain.groupBy(F.year("trip_date").alias("year"), "rainy")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("trip_count").alias("avg_trips"),
                 F.sum("trip_count").alias("total_trips")))


def zone_flow_matrix(clean: DataFrame) -> DataFrame:
    """Per month, pickup and drop-off location: trips, revenue and mean duration."""
    return (clean.groupBy(X.month_start().alias("month"), "pickup_loc", "dropoff_loc")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg(X.duration_minutes(X.trip_seconds())).alias("avg_duration_minutes")))


def tipping_by_payment(clean: DataFrame) -> DataFrame:
    """Per pickup month and payment type: trips with a positive fare, tipped trips and mean tip ratio.

    Card tips are recorded and cash tips are not, so the payment mix moves the
    mean tip ratio independently of any surcharge effect.
    """
    t = clean.where(F.col("fare") > 0)
    return (t.groupBy(X.month_start().alias("month"), "payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 X.count_if(F.col("tip_amount") > 0).alias("tipped"),
                 F.avg(F.col("tip_amount") / F.col("fare")).alias("avg_tip_ratio")))


def airport_fee_coverage(trips: DataFrame, lookup: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Per pickup month: trips starting or ending in an airport zone, by the sign of ``Airport_fee``."""
    airports = bounded_broadcast(lookup.where(F.col("service_zone") == service_zone)
                                 .select(F.col("LocationID").cast("int").alias("_id")))
    at_pickup = trips.join(airports.select(F.col("_id").alias("pickup_loc")), "pickup_loc", "left_semi")
    at_dropoff = (trips.join(airports.select(F.col("_id").alias("pickup_loc")), "pickup_loc", "left_anti")
                  .join(airports.select(F.col("_id").alias("dropoff_loc")), "dropoff_loc", "left_semi"))
    fee = F.col("Airport_fee")
    return (at_pickup.unionByName(at_dropoff)
            .groupBy(X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("airport_trips"),
                 X.count_if(fee > 0).alias("fee_positive"),
                 X.count_if(fee <= 0).alias("fee_zero_or_less"),
                 X.count_if(fee.isNull()).alias("fee_null")))


def payment_mix_by_pickup(clean: DataFrame, card: int = 1, cash: int = 2) -> DataFrame:
    """Per pickup location and month: trips, card and cash trips, and the cash share.

    Tips paid in cash are not recorded, so a location's cash share tells how far
    its tip ratios understate tipping.
    """
    p = F.col("payment_type")
    return (clean.groupBy("pickup_loc", X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), X.count_if(p == card).alias("card_trips"),
                 X.count_if(p == cash).alias("cash_trips"))
            .withColumn("cash_share", F.col("cash_trips") / F.col("trips")))


def files_of_both_years(yellow: DataFrame, green: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """``taxi_type, file_month`` of the feed files whose fleet also delivered that calendar month in the other year."""
    files = unify_trips(*(raw.select(F.lit(FLEETS[key].label).alias("taxi_type"), "source_file").distinct()
                          for raw, key in ((yellow, "yellow"), (green, "green"))))
    tags = files.select("taxi_type", file_month().alias("file_month")).distinct().where(
        F.substring("file_month", 1, 4).isin(str(before), str(after)))
    pairs = tags.groupBy("taxi_type", F.substring("file_month", 6, 2)).agg(F.collect_list("file_month").alias("months"))
    return pairs.where(F.size("months") == 2).select("taxi_type", F.explode("months").alias("file_month"))


def pricing_impact(clean: DataFrame, compared: DataFrame, zone: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """What changed on trips within, into and out of the zone, net of the change on trips that never touch it.

    ``clean`` carries ``source_file``, whose month dates a trip; ``compared`` names the files
    that count (:func:`files_of_both_years`). The change outside the zone stands for what
    would have happened without pricing: trips are compared by their ratio, speeds by their
    difference. An effect is null where a part of it is missing.
    """
    start, end = F.col("pickup_in_zone"), F.col("dropoff_in_zone")
    flow = F.when(start & end, "within").when(end, "entering").when(start, "leaving").otherwise("outside")
    speed = X.trip_speed(F.col("trip_distance"), X.trip_seconds())
    trips = with_zone_flags(clean.withColumn("file_month", file_month()), zone)
    # one small table per file, so that the list of files is joined after the trips are counted
    files = trips.groupBy("taxi_type", "file_month", flow.alias("flow")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(speed).alias("speed"), F.count(speed).alias("timed"))
    old, new = (F.substring("file_month", 1, 4) == str(year) for year in (before, after))

    def total(column: str, year: Column) -> Column:
        return F.sum(F.when(year, F.col(column)))

    flows = files.join(compared, ["taxi_type", "file_month"], "left_semi").groupBy("flow").agg(
        F.coalesce(total("n", old), F.lit(0)).alias("trips_before"), F.coalesce(total("n", new), F.lit(0)).alias("trips_after"),
        F.try_divide(total("speed", old), total("timed", old)).alias("speed_before"),
        F.try_divide(total("speed", new), total("timed", new)).alias("speed_after"))
    ratio, gain = F.try_divide("trips_after", "trips_before"), F.col("speed_after") - F.col("speed_before")
    all_flows = Window.partitionBy(F.lit(1))  # four rows at most

    def outside(value: Column) -> Column:
        return F.max(F.when(F.col("flow") == "outside", value)).over(all_flows)

    touching = F.col("flow") != "outside"
    return flows.select("*", F.when(touching, 100 * (F.try_divide(ratio, outside(ratio)) - 1)).alias("trips_effect_pct"),
                        F.when(touching, gain - outside(gain)).alias("speed_effect"))
