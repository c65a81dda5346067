"""Approximate statistics against exact answers, within their stated bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.operators import approx, impact
from tripwise.plans import common as C
from tripwise.plans import jobs


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_speed_quantiles_within_rank_error(spark, data_dir):
    inp = C.inputs(spark, f"{data_dir}/sf0.01")
    clean, zone = C.clean(inp), C.zone(inp)
    exact = {}
    for r in impact.zone_speeds(clean, zone).collect():
        exact.setdefault((r.weekday, r.hour), []).append(r.speed_mph)
    for r in approx.speed_quantiles(clean, zone).collect():
        speeds = exact[(r.weekday, r.hour)]
        assert r.trips == len(speeds)
        assert _within_rank(speeds, 0.5, r.p50_speed) and _within_rank(speeds, 0.9, r.p90_speed)


def test_fare_quantiles_within_rank_error(spark, data_dir):
    clean = C.clean(C.inputs(spark, f"{data_dir}/odd"))
    exact = {}
    for r in clean.where(F.col("fare").isNotNull()).select(X.month_start().alias("m"), "taxi_type", "fare").collect():
        exact.setdefault((r.m, r.taxi_type), []).append(r.fare)
    for r in approx.fare_quantiles(clean).collect():
        fares = exact[(r.month, r.taxi_type)]
        assert r.trips == len(fares)
        for q, v in ((0.1, r.p10_fare), (0.5, r.p50_fare), (0.9, r.p90_fare), (0.99, r.p99_fare)):
            assert _within_rank(fares, q, v)


def test_distinct_routes_within_five_percent(spark, data_dir):
    clean = C.clean(C.inputs(spark, f"{data_dir}/odd"))
    exact = {r.m: r.n for r in clean.groupBy(X.month_start().alias("m"))
             .agg(F.countDistinct(F.struct(F.coalesce("pickup_loc", F.lit(-999)), F.col("pickup_loc").isNull(),
                                           F.coalesce("dropoff_loc", F.lit(-999)), F.col("dropoff_loc").isNull()))
                  .alias("n")).collect()}
    for r in approx.distinct_routes(clean).collect():
        assert abs(r.distinct_routes - exact[r.month]) <= 0.05 * exact[r.month]


def test_null_locations_are_distinct_route_values(spark):
    df = spark.createDataFrame([(None, 5), (5, None), (None, None), (1, 2), (1, 2)],
                               "pickup_loc int, dropoff_loc int").withColumn(
        "pickup_time", F.lit("2025-01-01 08:00:00").cast("timestamp_ntz"))
    assert approx.distinct_routes(df).first().distinct_routes == 4


def test_heavy_routes_meet_the_bounds(spark):
    rows = [(1, 2)] * 60 + [(3, 4)] * 5 + [(None, 4)] * 30 + [(i, i) for i in range(905)]
    df = spark.createDataFrame(rows, "pickup_loc int, dropoff_loc int")
    total = len(rows)
    got = {(r.pickup_loc, r.dropoff_loc): r.est_count
           for r in approx.heavy_routes(approx.route_counts(df), total, 0.005).collect()}
    assert got == {(1, 2): 60, (3, 4): 5, (None, 4): 30}


def test_sampled_kpis(spark, data_dir):
    clean = C.clean(C.inputs(spark, f"{data_dir}/sf0.01"))
    full = {r.month: r.est_total_trips for r in approx.sampled_monthly_kpis(clean, 1.0).collect()}
    exact = {r.m: r["count"] for r in clean.groupBy(X.month_start().alias("m")).count().collect()}
    assert full == {m: float(n) for m, n in exact.items()}
    half = approx.sampled_monthly_kpis(clean, 0.5).agg(F.sum("est_total_trips")).first()[0]
    assert abs(half - sum(exact.values())) <= 0.05 * sum(exact.values())


def test_every_busy_route_of_the_job_is_returned(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    routes = [(r.pickup_loc, r.dropoff_loc) for r in C.clean(C.inputs(spark, root)).select("pickup_loc", "dropoff_loc").collect()]
    counts = {route: n for route, n in Counter(routes).items() if n >= 0.001 * len(routes)}
    assert counts
    assert {(r.pickup_loc, r.dropoff_loc): r.est_count for r in jobs.approx_top_routes(spark, root).collect()} == counts
