"""Properties that hold for any trips: generated with Hypothesis, including nulls and edge values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwise.functions import exprs as X
from tripwise.operators import audit, quality, reports, zones

EDGE_NUMBERS = st.one_of(st.none(), st.sampled_from([0.0, -5.0, 1.0, 20.0, 65.0, 0.25]),
                         st.floats(min_value=-50, max_value=500, allow_nan=False, width=32))
SECONDS = st.one_of(st.none(), st.sampled_from([0, -120, 30, 60, 3600]), st.integers(-600, 20000))
LOCATION = st.one_of(st.none(), st.integers(0, 8))


@st.composite
def trip(draw):
    pickup = draw(st.datetimes(min_value=dt.datetime(2022, 11, 1), max_value=dt.datetime(2026, 2, 1)))
    secs = draw(SECONDS)
    dropoff = None if secs is None else pickup + dt.timedelta(seconds=secs)
    return (draw(st.sampled_from(["Yellow", "Green"])), pickup, dropoff, draw(LOCATION), draw(LOCATION),
            draw(EDGE_NUMBERS), draw(EDGE_NUMBERS), draw(EDGE_NUMBERS), draw(EDGE_NUMBERS), draw(EDGE_NUMBERS))


DDL = ("taxi_type string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_loc int, dropoff_loc int, "
       "trip_distance double, fare double, tip_amount double, total_amount double, congestion_surcharge double")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip(), min_size=0, max_size=40))
def test_split_and_audit_invariants(spark, rows):
    trips = spark.createDataFrame(rows, DDL)
    prepared = quality.prepared_trips(trips, 2023)
    n = prepared.count()
    ghosts = quality.ghost_trips(prepared).count()
    clean = quality.clean_trips(prepared)
    undecided = prepared.where(quality.is_ghost().isNull()).count()
    assert ghosts + clean.count() + undecided == n

    zone = spark.createDataFrame([(1,), (2,)], "LocationID int")
    entering = zones.entering_zone(quality.since_year(clean, 2024), zone)
    stats = audit.compliance_stats(entering).first()
    leaks = audit.leakage_trips(entering).count()
    if stats.total_entering == 0:
        assert stats.compliant_trips is None
    else:
        assert stats.compliant_trips + leaks == stats.total_entering

    monthly = reports.monthly_kpis(clean).agg(F.coalesce(F.sum("total_trips"), F.lit(0))).first()[0]
    by_loc = reports.zone_trip_counts(clean).agg(F.coalesce(F.sum("trip_count"), F.lit(0))).first()[0]
    assert monthly == by_loc == clean.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trip(), min_size=1, max_size=30))
def test_wall_clock_metrics_match_python(spark, rows):
    trips = spark.createDataFrame(rows, DDL)
    got = trips.select("pickup_time", "dropoff_time", X.trip_seconds().alias("s"),
                       X.month_start().alias("m"), X.weekday_sunday0().alias("w")).collect()
    for r in got:
        expected = None if r.dropoff_time is None else (r.dropoff_time - r.pickup_time).total_seconds()
        assert r.s == expected
        assert r.m == r.pickup_time.date().replace(day=1)
        assert r.w == (r.pickup_time.weekday() + 1) % 7
