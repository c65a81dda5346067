"""Tariffs, charges, traffic and the effect of pricing on rows worked out by hand. All rows are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from tripwise.operators import charges, impact, traffic

T = dt.datetime.fromisoformat
RATES = "rate_id long, RatecodeID long, valid_from timestamp_ntz, valid_to timestamp_ntz, base_fare double, " \
        "per_mile double, per_minute double"


def trips_frame(spark, rows, extra):
    """Trips of (pickup, minutes, from, to, miles, fare, ...) as clean trips with the columns of ``extra``."""
    names = "taxi_type string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_loc int, dropoff_loc int, " \
            "trip_distance double, fare double"
    data = [(kind, T(start), T(start) + dt.timedelta(minutes=minutes), a, b, miles, fare, *rest)
            for kind, start, minutes, a, b, miles, fare, *rest in rows]
    return spark.createDataFrame(data, f"{names}, {extra}")


def test_rates_that_overlap_end_or_lack_amounts(spark):
    rates = spark.createDataFrame([
        (1, 1, T("2024-01-01"), None, 3.0, 1.0, 0.5),            # never closed
        (2, 1, T("2024-06-01"), T("2024-09-01"), 4.0, 1.0, 0.5),  # replaces it for three months
        (3, 1, T("2024-06-01"), T("2024-07-01"), 5.0, 1.0, 0.5),  # reissued from the same day
        (4, 2, T("2024-01-01"), T("2024-02-01"), 70.0, 0.0, 0.0),
        (5, 5, T("2024-01-01"), None, None, None, None)], RATES)
    at = ["2023-12-31T23:59:59", "2024-01-01", "2024-06-01", "2024-07-01", "2024-09-01"]
    rows = [("Yellow", start, 10, 1, 2, 2.0, 11.0, 1) for start in at]
    rows += [("Yellow", "2024-01-31T23:59:59", 10, 1, 2, 2.0, 71.0, 2), ("Yellow", "2024-02-01", 10, 1, 2, 2.0, 70.0, 2),
             ("Green", "2024-01-01", 10, 1, 2, 2.0, 70.0, 5), ("Green", "2024-01-01", 10, 1, 2, 2.0, 70.0, None),
             ("Green", "2024-01-01", 0, 1, 2, 2.0, 70.0, 1), ("Green", "2024-01-01", 10, 1, 2, 2.0, 0.0, 1)]
    found = charges.fare_tariff_audit(trips_frame(spark, rows, "RatecodeID long"), rates).collect()
    assert sorted((r.month.isoformat()[:7], r.rate_code or 0, *r[2:]) for r in found) == [
        ("2023-12", 1, 1, 0, 0, 0, 0, 0), ("2024-01", 0, 1, 0, 0, 0, 0, 0), ("2024-01", 1, 1, 1, 11, 10, 1, 0),
        ("2024-01", 2, 1, 1, 71, 70, 1, 0), ("2024-01", 5, 1, 0, 0, 0, 0, 0), ("2024-02", 2, 1, 0, 0, 0, 0, 0),
        ("2024-06", 1, 1, 1, 11, 12, 0, 1), ("2024-07", 1, 1, 1, 11, 11, 0, 0), ("2024-09", 1, 1, 1, 11, 10, 1, 0)]


def test_gaps_of_a_cent_count_and_rounding_does_not(spark):
    items = ", ".join(f"{c} double" for c in ("total_amount", "tip_amount", "congestion_surcharge", *charges.CHARGES, "fleet_fee"))
    row = lambda total, surcharge, fee: ("Yellow", "2025-01-05", 10, 1, 2, 2.0, 10.1, total, 0.2, surcharge, None, 0.5,
                                         None, 1.0, None, fee, 1)
    rows = [row(11.8, None, None), row(11.81, None, None), row(14.3, 2.5, 1.75), row(14.3, None, None), row(None, 1.0, 1.0)]
    found = charges.charge_reconciliation(trips_frame(spark, rows, items + ", payment_type long")).first()
    assert tuple(found[3:7]) == (4, 1, 2, 1) and found.unreported_above == 2
    assert (round(found.excess, 6), round(found.shortfall, 6)) == (2.51, 1.75)


def test_peaks_equal_brute_force_for_trips_of_seconds_and_of_days(spark):
    rng = random.Random(6)
    base = T("2025-03-08T22:00:00")  # a night in which some zones skip an hour
    spans = [(base + dt.timedelta(seconds=rng.randrange(0, 40000, 300)), rng.choice([1, 300, 1500, 3600, 9000, 200000]))
             for _ in range(120)]
    spans = [(a, a + dt.timedelta(seconds=s)) for a, s in spans]
    spans += [(base, base + dt.timedelta(hours=1)), (base + dt.timedelta(hours=1), base + dt.timedelta(hours=2))] * 3
    expected = {}
    for start, _ in spans:
        hour = start.replace(minute=0, second=0)
        moments = [t for t in [hour, *(a for a, _ in spans)] if t.replace(minute=0, second=0) == hour]
        expected[hour] = (sum(a.replace(minute=0, second=0) == hour for a, _ in spans),
                          max(sum(a <= t < b for a, b in spans) for t in moments))
    frame = spark.createDataFrame(spans, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    assert {r.hour_start: (r.started, r.peak) for r in traffic.peak_under_way(frame).collect()} == expected


def test_pricing_impact_leaves_out_months_that_one_year_lacks(spark):
    name = "{}_tripdata_{}.parquet".format
    feeds = {"yellow": ["2024-01", "2025-01", "2024-02"], "green": ["2024-01", "2025-02", "2024-02"]}
    raw = [spark.createDataFrame([(name(k, m),) for m in months], "source_file string") for k, months in feeds.items()]
    compared = impact.files_of_both_years(*raw)
    assert sorted(map(tuple, compared.collect())) == [
        ("Green", "2024-02"), ("Green", "2025-02"), ("Yellow", "2024-01"), ("Yellow", "2025-01")]
    trip = lambda month, a, b, miles, kind="yellow": (kind.title(), "2024-05-05", 60, a, b, miles, 5.0, name(kind, month))
    rows = [trip("2024-01", 9, 9, 10.0)] * 4 + [trip("2025-01", 9, None, 12.0)] * 2  # outside: half as many, 2 mph faster
    rows += [trip("2024-01", 9, 1, 10.0)] * 2 + [trip("2025-01", 9, 1, 15.0)] * 2    # entering: as many, 5 mph faster
    rows += [trip("2025-01", 1, 1, 9.0), trip("2024-02", 1, 9, 9.0), trip("2025-01", 1, 9, 9.0, "green")]
    zone = spark.createDataFrame([(1,)], "LocationID int")
    found = impact.pricing_impact(trips_frame(spark, rows, "source_file string"), compared, zone)
    assert {r.flow: tuple(r[1:]) for r in found.collect()} == {
        "outside": (4, 2, 10.0, 12.0, None, None), "entering": (2, 2, 10.0, 15.0, 100.0, 3.0),
        "within": (0, 1, None, 9.0, None, None)}
