"""Approximate and sampled statistics with stated error bounds.

Quantiles use Spark's mergeable percentile sketch and distinct counts use
HyperLogLog++; both combine map-side, so a hot key costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.functions.keys import null_safe_hash
from tripwise.operators.impact import zone_speeds

# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY (1e-4 of the group).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def speed_quantiles(clean: DataFrame, zone: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per weekday and hour of zone pickups: exact trips, estimated median and 90th percentile speed."""
    q = F.percentile_approx("speed_mph", [0.5, 0.9], accuracy)
    return (zone_speeds(clean, zone).groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("weekday", "hour", "trips", F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p90_speed")))


def fare_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup month and fleet: exact count of fares and their 10/50/90/99th percentiles."""
    q = F.percentile_approx("fare", [0.1, 0.5, 0.9, 0.99], accuracy)
    return (clean.where(F.col("fare").isNotNull())
            .groupBy(X.month_start().alias("month"), "taxi_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("month", "taxi_type", "trips", *[F.col("q")[i].alias(n) for i, n in
                                                      enumerate(["p10_fare", "p50_fare", "p90_fare", "p99_fare"])]))


def distinct_routes(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup month: exact trips and the estimated number of distinct (pickup, dropoff) pairs."""
    key = null_safe_hash("pickup_loc", "dropoff_loc")
    return (clean.groupBy(X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(key, rsd).alias("distinct_routes")))


def heavy_routes(route_counts: DataFrame, total: int, support: float = 0.001) -> DataFrame:
    """Routes holding at least ``support`` of ``total`` trips, with their counts.

    ``route_counts`` holds one row per route with its exact count ``n``; the
    counts come from a map-side-combined aggregation, so memory per task is
    bounded by the routes it sees, and the reported counts have no error.
    """
    return (route_counts.where(F.col("n") >= F.lit(support * total))
            .select("pickup_loc", "dropoff_loc", F.col("n").alias("est_count")))


def route_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_loc", "dropoff_loc").agg(F.count(F.lit(1)).alias("n"))


def sampled_monthly_kpis(clean: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Monthly KPIs estimated from a Bernoulli sample of trips.

    Counts and sums are scaled by 1 / ``fraction``; means are sample means.
    ``sample_trips`` says how many trips each estimate rests on.
    """
    s = clean.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = F.lit(1.0 / fraction)
    return (s.groupBy(X.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("sample_trips"),
                 F.sum("total_amount").alias("s_rev"), F.sum("congestion_surcharge").alias("s_sur"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg(X.duration_minutes(X.trip_seconds())).alias("avg_duration_minutes"))
            .select("month", "sample_trips",
                    (F.col("sample_trips") * scale).alias("est_total_trips"),
                    (F.col("s_rev") * scale).alias("est_total_revenue"),
                    (F.col("s_sur") * scale).alias("est_congestion_revenue"),
                    "avg_distance", "avg_duration_minutes",
                    F.lit(fraction).alias("fraction")))
