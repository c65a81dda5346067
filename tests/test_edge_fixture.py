"""Cleaning, audit and report operators on the hand-checked 21-trip fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture_data import LOOKUP, TRIP_DDL, WEATHER_JSON, trip_rows
from tripwise.operators import audit, impact, imputation, quality, reports, zones
from tripwise.sources import weather


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(trip_rows(), TRIP_DDL)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "LocationID int, Borough string, Zone string, service_zone string")


@pytest.fixture(scope="module")
def zone(lookup):
    return zones.congestion_zone(lookup)


@pytest.fixture(scope="module")
def prepared(trips):
    return quality.prepared_trips(trips, 2023)


@pytest.fixture(scope="module")
def clean(prepared):
    return quality.clean_trips(prepared)


@pytest.fixture(scope="module")
def entering(clean, zone):
    return zones.entering_zone(quality.since_year(clean, 2024), zone)


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def D(y, m, d=1):
    return dt.date(y, m, d)


def test_zone_and_border(lookup, zone):
    assert sorted(r.LocationID for r in zone.collect()) == [1, 2]
    border = zones.border_zones(lookup, zone)
    assert sorted(r.LocationID for r in border.collect()) == [3, 4, 5, 6]


def test_ghosts_clean_and_neither(trips, prepared, clean):
    assert 13 not in ids(prepared)
    assert ids(quality.ghost_trips(prepared)) == [8, 9, 10]
    assert ids(clean) == [i for i in range(1, 22) if i not in (8, 9, 10, 12, 13)]


def test_cleaning_metrics(clean):
    rows = {r.id: r for r in clean.collect()}
    assert rows[11].duration_minutes == pytest.approx(-2.0)
    assert rows[11].avg_speed_mph == 0.0
    assert rows[7].avg_speed_mph == pytest.approx(65.0)


def test_entering_and_compliance(entering):
    assert ids(entering) == [1, 2, 3, 4, 5, 20]
    stats = audit.compliance_stats(entering).first()
    assert (stats.total_entering, stats.compliant_trips) == (6, 1)
    assert ids(audit.leakage_trips(entering)) == [2, 3, 4, 5, 20]


def test_compliance_on_no_rows(entering):
    stats = audit.compliance_stats(entering.where(F.lit(False))).first()
    assert (stats.total_entering, stats.compliant_trips) == (0, None)


def test_top_leakage_pickups_breaks_ties_by_id_null_last(entering):
    top = audit.top_leakage_pickups(audit.leakage_trips(entering), 3).collect()
    assert [tuple(r) for r in top] == [(7, 2), (8, 1), (99, 1)]


def test_monthly_leakage(entering):
    got = {r.month: (r.leakage_trips, r.leakage_revenue)
           for r in audit.monthly_leakage(audit.leakage_trips(entering)).collect()}
    assert got == {D(2025, 1): (2, 33.0), D(2025, 2): (3, 11.5)}


def test_zone_trip_counts(clean):
    got = {r.pickup_loc: (r.trip_count, r.revenue) for r in reports.zone_trip_counts(clean).collect()}
    assert got == {7: (9, 126.0), 1: (4, 201.5), 8: (1, 15.0), 99: (1, -12.5), None: (1, 8.0)}


def test_quarter_comparison_reads_uncleaned_trips(trips, zone):
    got = {(r.taxi_type, r.year): r.trips for r in impact.fleet_quarter_comparison(trips, zone).collect()}
    assert got == {("Yellow", 2024): 1, ("Yellow", 2025): 4, ("Green", 2025): 2}


def test_border_effect(lookup, zone, clean):
    border = zones.border_zones(lookup, zone)
    got = {r.dropoff_loc: (r.trips_2024, r.trips_2025, r.percent_change)
           for r in impact.border_effect(impact.border_counts(clean, border)).collect()}
    assert got == {3: (1, 1, 0.0), 4: (1, 0, -100.0), 6: (0, 1, None)}


def test_velocity_heatmap(clean, zone):
    got = {(r.weekday, r.hour): r.avg_speed for r in impact.velocity_heatmap(clean, zone).collect()}
    assert got == {(0, 1): pytest.approx(5.0), (1, 12): pytest.approx(37.5)}


def test_velocity_matrix_has_all_hours(clean, zone):
    grid = reports.velocity_matrix(impact.velocity_heatmap(clean, zone))
    assert grid.columns == ["weekday"] + [f"h{h:02d}" for h in range(24)]
    rows = {r.weekday: r for r in grid.collect()}
    assert rows[0].h01 == pytest.approx(5.0) and rows[0].h00 is None
    assert rows[1].h12 == pytest.approx(37.5)


def test_rain_demand(spark, clean):
    payloads = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), WEATHER_JSON)],
                                     "fetch_id long, fetched_at timestamp_ntz, payload string")
    w = impact.weather_in_range(weather.flatten_weather(payloads))
    rain = {r.trip_date: (r.rainy, r.trip_count) for r in impact.rain_demand(impact.daily_trips(clean), w).collect()}
    assert len(rain) == 9
    assert {d for d, (wet, _) in rain.items() if wet} == {D(2024, 1, 7), D(2025, 1, 5)}
    assert rain[D(2024, 1, 7)] == (1, 1) and rain[D(2025, 1, 5)] == (1, 2)


def test_imputation_blends_donor_files(spark, trips):
    values = trips.select(
        F.format_string("%s_tripdata_%s.parquet", F.lower("taxi_type"), F.date_format("pickup_time", "yyyy-MM"))
        .alias("source_file"),
        "trip_distance", F.col("fare").alias("fare_amount"), "total_amount", "congestion_surcharge")
    r = imputation.impute_period(values).first()
    assert r.trips == pytest.approx(1.7)
    assert r.avg_distance == pytest.approx(4.0)
    assert r.avg_fare == pytest.approx(13.5)
    assert r.avg_total == pytest.approx(15.375)
    assert r.avg_surcharge == pytest.approx(1.75)


def test_imputation_null_when_a_donor_statistic_is_null(spark, trips):
    values = trips.select(
        F.format_string("%s_tripdata_%s.parquet", F.lower("taxi_type"), F.date_format("pickup_time", "yyyy-MM"))
        .alias("source_file"),
        "trip_distance", F.col("fare").alias("fare_amount"), "total_amount",
        F.when(F.col("pickup_time") < F.lit("2024-01-01").cast("timestamp_ntz"), F.col("congestion_surcharge"))
        .alias("congestion_surcharge"))
    assert imputation.impute_period(values).first().avg_surcharge is None


EXPECTED_MONTHLY = {
    D(2023, 12): (1, 11.0, 0.0, 4.0, 20.0, 0.0, 0.1),
    D(2024, 1): (3, 74.0, 5.0, 5.0, 30.0, 1.666667, 0.15),
    D(2024, 12): (2, 34.5, 2.5, 4.0, 20.0, 2.5, 0.05),
    D(2025, 1): (6, 156.5, 2.5, 13.333333, 22.166667, 0.833333, 0.14375),
    D(2025, 2): (3, 11.5, -2.5, 2.333333, 13.333333, 0.0, 0.0),
    D(2025, 3): (1, 50.5, 2.5, 10.0, 120.0, 2.5, 0.2),
}


def test_monthly_kpis_and_tipping(clean):
    kpis = {r.month: r for r in reports.monthly_kpis(clean).collect()}
    tips = {r.month: r for r in impact.tipping_summary(clean).collect()}
    assert set(kpis) == set(EXPECTED_MONTHLY) == set(tips)
    for m, e in EXPECTED_MONTHLY.items():
        k, t = kpis[m], tips[m]
        got = (k.total_trips, k.total_revenue, k.congestion_revenue, k.avg_distance, k.avg_duration_minutes,
               t.avg_surcharge, t.avg_tip_ratio)
        assert got == pytest.approx(e, abs=1e-6), m


def test_yearly_and_before_after(clean):
    monthly = reports.monthly_kpis(clean)
    y = reports.yearly_kpis(monthly, 2025).first()
    assert (y.total_trips, y.total_revenue, y.congestion_revenue) == (10, 218.5, 2.5)
    assert y.avg_distance == pytest.approx(8.555556, abs=1e-6)
    ba = reports.before_after(monthly).first()
    assert ba.after_trips == 10 and ba.trips_change_pct == pytest.approx(100.0)
    assert ba.after_revenue == pytest.approx(218.5)
    assert ba.revenue_change_pct == pytest.approx(101.382488, abs=1e-6)
    assert ba.after_avg_duration == pytest.approx(51.833333, abs=1e-6)
    assert ba.duration_change == pytest.approx(26.833333, abs=1e-6)


def test_yearly_and_before_after_for_a_year_without_rows(clean):
    monthly = reports.monthly_kpis(clean)
    y = reports.yearly_kpis(monthly, 2030).first()
    assert (y.total_trips, y.total_revenue, y.congestion_revenue, y.avg_distance) == (0, 0.0, 0.0, None)
    assert reports.before_after(monthly, 2024, 2030).count() == 0


def test_repeated_rows_are_kept(spark, trips):
    doubled = trips.unionByName(trips.where("id = 1"))
    clean = quality.clean_trips(quality.prepared_trips(doubled, 2023))
    assert ids(clean).count(1) == 2
