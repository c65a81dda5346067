"""Demand breaks, intervals and the priced set against brute force, on made-up counts and trips."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tripwise.operators import demand

TRIP = "taxi_type string, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_loc int, dropoff_loc int, " \
       "trip_distance double, total_amount double, congestion_surcharge double, source_file string"


def brute_force_spans(counts, penalty, min_days):
    best = None
    for k in range(max(1, len(counts) // min_days)):
        for cuts in combinations(range(1, len(counts)), k):
            spans = list(zip((0, *cuts), (*cuts, len(counts))))
            if k == 0 or min(b - a for a, b in spans) >= min_days:
                sums = [(sum(counts[a:b]), b - a) for a, b in spans]
                score = sum(s * np.log(s / n) for s, n in sums if s) - penalty * k
                if best is None or score > best[0] + 1e-9:  # fewer and earlier cuts come first
                    best = score, [0, *cuts, len(counts)]
    return best[1]


@pytest.mark.parametrize("seed", range(40))
def test_spans_equal_brute_force(seed):
    rng = random.Random(seed)
    rate = [rng.choice([0, 1, 4, 9]) for _ in range(3)]
    counts = [rng.randint(0, 2 * rate[i * 3 // 14]) for i in range(rng.randint(1, 14))]
    if seed % 4 == 0:
        counts = counts + counts[::-1]  # mirrored series have equal best cuts
        counts = counts[:14]
    assert demand.best_spans(np.array(counts), 2.0, 3) == brute_force_spans(counts, 2.0, 3)


def test_series_searched_together_keep_their_own_spans(monkeypatch):
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.choice([0, 1, 9], size=(50, 3)).repeat(4, axis=1))
    monkeypatch.setattr(demand, "SERIES", 7)
    found = demand.all_best_spans(counts, 2.0, 3)
    assert found == [brute_force_spans(row.tolist(), 2.0, 3) for row in counts]
    assert len({len(spans) for spans in found}) > 2


def trip(day, a, b, surcharge=0.0, fleet="Yellow", month=None, minutes=10, amount=20.0):
    start = dt.datetime.combine(day, dt.time(9))
    month = month or day.isoformat()[:7]
    return (fleet, start, start + dt.timedelta(minutes=minutes), a, b, 2.0, amount, surcharge,
            f"{fleet.lower()}_tripdata_{month}.parquet")


def test_planted_breaks_are_found_and_steady_routes_have_one_row(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(182)]  # January to June
    days = [d for d in days if d.month != 4 and d.month < 7]   # no file for April
    rows = [trip(d, 1, 2) for d in days for _ in range(2 if d < dt.date(2024, 3, 5) else 9)]
    rows += [trip(d, 3, None) for d in days for _ in range(5)] + [trip(days[0], 7, 7), trip(days[9], 7, 7, month="2024-02")]
    months = {"Yellow": ["2024-01", "2024-02", "2024-03", "2024-05", "2024-06"], "Green": []}
    found = demand.route_demand_breaks(spark.createDataFrame(rows, TRIP), months).collect()
    last, steps = dt.date(2024, 6, 30), 64
    assert sorted((r.pickup_loc, r.dropoff_loc or 0, r.first_day, r.last_day, r.trips) for r in found) == [
        (1, 2, first, dt.date(2024, 3, 4), 2 * steps), (1, 2, dt.date(2024, 3, 5), last, 9 * (len(days) - steps)),
        (3, 0, first, last, 5 * len(days)), (7, 7, first, last, 1)]


def test_intervals_equal_a_bootstrap_of_days(spark):
    rng = np.random.default_rng(5)
    rows, daily = [], {}
    for year in (2024, 2025):
        for day in range(1, 32):
            n = int(rng.integers(0, 12)) if day % 7 else 0
            daily[year, day] = n
            rows += [trip(dt.date(year, 1, day), 1, 2, minutes=10 + day % 3, amount=float(day))] * n
    rows += [trip(dt.date(2025, 2, 1), 1, 2)] * 50  # a month that only one year has
    compared = spark.createDataFrame([("Yellow", "2024-01"), ("Yellow", "2025-01")], "taxi_type string, file_month string")
    found = {r.measure: r for r in demand.kpi_change_intervals(spark.createDataFrame(rows, TRIP), compared).collect()}
    assert set(found) == {"trips", "revenue", "congestion_revenue", "distance", "duration"}
    totals = {year: np.array([daily[year, d] for d in range(1, 32)]) for year in (2024, 2025)}
    before, after = (totals[y][rng.integers(0, 31, (40_000, 31))].sum(axis=1) for y in (2024, 2025))
    low, high = np.quantile(100 * (after - before) / before, [0.025, 0.975])
    trips = found["trips"]
    assert (trips.value_before, trips.value_after) == (totals[2024].sum(), totals[2025].sum())
    assert abs(trips.low - low) < (high - low) / 10 and abs(trips.high - high) < (high - low) / 10
    assert found["congestion_revenue"].change_pct is None  # nothing was paid before
    assert (found["distance"].low, found["distance"].high) == (0, 0)


def test_priced_set_equals_brute_force_steps(spark):
    rng = random.Random(1)
    priced = {2, 3, 5}
    rows = []
    for _ in range(900):
        a, b = rng.randint(1, 8), rng.randint(1, 8)
        paid = (a in priced or b in priced) != (rng.random() < 0.1)
        rows.append((a, b, paid))

    def against(chosen):
        return sum(paid != (a in chosen or b in chosen) for a, b, paid in rows)

    chosen = set()
    while True:
        best = min(range(1, 10), key=lambda x: (against(chosen ^ {x}), x))
        if against(chosen ^ {best}) >= against(chosen):
            break
        chosen ^= {best}
    day = dt.date(2025, 1, 5)
    trips = [trip(day, a, b, 2.5 if paid else 0.0) for a, b, paid in rows]
    trips += [trip(day, None, 2, 2.5), trip(day, 9, 9, None), trip(day, 9, 9, -2.5)]
    lookup = spark.createDataFrame([(i,) for i in range(2, 10)], "LocationID int")
    found = demand.priced_zone_from_payments(spark.createDataFrame(trips, TRIP), lookup, lookup.where("LocationID = 2"))
    assert {r.LocationID: tuple(r[1:]) for r in found.collect()} == {
        i: (i in chosen, i == 2, sum(i in (a, b) for a, b, _ in rows), against(chosen ^ {i}) - against(chosen))
        for i in range(1, 10)}
