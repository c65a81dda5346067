"""Semantics that are easy to get wrong: time zones, three-valued rules, invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.operators import audit, quality, zones
from tripwise.plans import common as C


def test_duration_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 50), dt.datetime(2025, 3, 9, 3, 10))],
                               "p timestamp_ntz, d timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(X.trip_seconds("p", "d").alias("s"), X.month_start("p").alias("m"),
                          X.weekday_sunday0("p").alias("w")).first()
            assert (r.s, r.m, r.w) == (1200.0, dt.date(2025, 3, 1), 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_clean_counts_equal_under_two_time_zones(spark, data_dir):
    inp = C.inputs(spark, f"{data_dir}/sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            counts.append(C.clean(inp).groupBy(X.month_start().alias("m")).count().orderBy("m").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert counts[0] == counts[1]


def test_thresholds_are_strict(spark):
    rows = [  # made-up boundary trips: exactly 60 s with fare 25, 30 s with fare exactly 20
        (dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 8, 1), 0.5, 25.0),
        (dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 9, 0, 30), 0.1, 20.0),
    ]
    df = spark.createDataFrame(rows, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, "
                                     "trip_distance double, fare double")
    assert quality.clean_trips(quality.with_trip_metrics(df)).count() == 2


def test_null_dropoff_is_clean_or_undecided(spark):
    rows = [(dt.datetime(2025, 1, 1, 8), None, 2.0, 10.0), (dt.datetime(2025, 1, 1, 8), None, 2.0, 25.0)]
    df = quality.with_trip_metrics(spark.createDataFrame(
        rows, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, trip_distance double, fare double"))
    assert quality.clean_trips(df).collect()[0].fare == 10.0
    assert quality.clean_trips(df).count() == 1 and quality.ghost_trips(df).count() == 0


def test_split_invariants(spark, data_dir):
    inp = C.inputs(spark, f"{data_dir}/sf0.001")
    prepared = C.prepared(inp)
    n = prepared.count()
    assert C.ghosts(inp).count() + C.clean(inp).count() + prepared.where(quality.is_ghost().isNull()).count() == n
    entering = C.entering(inp)
    stats = audit.compliance_stats(entering).first()
    assert stats.compliant_trips + audit.leakage_trips(entering).count() == stats.total_entering


def test_zone_and_border_partition_the_borough(spark, data_dir):
    inp = C.inputs(spark, f"{data_dir}/odd")
    zone = {r.LocationID for r in C.zone(inp).collect()}
    border = {r.LocationID for r in C.border(inp).collect()}
    borough = {r.LocationID for r in inp.zone_lookup.where(F.col("Borough") == "Manhattan").collect()}
    assert zone.isdisjoint(border) and zone | border == borough


def test_null_pickup_counts_as_outside(spark):
    zone = spark.createDataFrame([(1,)], "LocationID int")
    trips = spark.createDataFrame([(None, 1), (2, 1), (1, 1), (2, None)], "pickup_loc int, dropoff_loc int")
    got = sorted((r.pickup_loc is None, r.pickup_loc) for r in zones.entering_zone(trips, zone).collect())
    assert got == [(False, 2), (True, None)]


def test_semi_joins_never_multiply_rows(spark):
    zone = spark.createDataFrame([(1,), (1,)], "LocationID int")
    trips = spark.createDataFrame([(2, 1)], "pickup_loc int, dropoff_loc int")
    assert zones.entering_zone(trips, zone).count() == 1


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partitions(spark, data_dir, partitions):
    from tripwise.plans import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = sorted(tuple(r) for r in jobs.monthly_compliance_rate(spark, f"{data_dir}/sf0.001").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ref = sorted(tuple(r) for r in jobs.monthly_compliance_rate(spark, f"{data_dir}/sf0.001").collect())
    assert got == ref


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_pass_series_equals_joined_summaries(spark, data_dir, folder):
    from tripwise.operators import impact, reports
    inp = C.inputs(spark, f"{data_dir}/{folder}")
    clean, zone = C.clean(inp), C.zone(inp)
    joined = reports.trend_series(reports.monthly_kpis(clean),
                                  audit.monthly_leakage(audit.leakage_trips(C.entering(inp))),
                                  impact.tipping_summary(clean))
    one = reports.monthly_series(clean, zone)
    a = sorted(tuple(r) for r in joined.collect())
    b = sorted(tuple(r) for r in one.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[5] == y[5]
        for u, v in zip(x[3:], y[3:]):
            assert (u is None and v is None) or u == pytest.approx(v)


def test_report_series_orders_and_projects(spark):
    from tripwise.operators import reports
    df = spark.createDataFrame([(3, 10, "x"), (1, 30, "y"), (2, 30, None), (None, 5, "z")],
                               "pickup_loc int, trip_count long, other string")
    down = [tuple(r) for r in reports.report_series(df, ["pickup_loc", "trip_count"], "trip_count", True).collect()]
    assert down == [(1, 30), (2, 30), (3, 10), (None, 5)]
    up = [r.pickup_loc for r in reports.report_series(df, ["pickup_loc"], "pickup_loc").collect()]
    assert up == [1, 2, 3, None]
