"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job opens the raw inputs under ``root`` (``yellow_feed``, ``green_feed``,
``zone_lookup``, ``weather_payloads``, ``index_pages``, ``landed_files``),
composes the lazy operators, writes the tables its stage stores (under
:func:`tripwise.session.job_dir`, replaced on every run) and returns its result
as a DataFrame. Jobs that store their result return the stored table read back,
which cuts the lineage; the others return the lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators import approx, audit, charges, demand, impact, imputation, models, quality, reports, traffic
from tripwise.plans import build, incremental, revisions
from tripwise.plans import common as C
from tripwise.schema import CLEAN_COLUMNS, TRIP_COLUMNS
from tripwise.session import ensure_checkpoint_dir, job_dir
from tripwise.sources import links, weather
from tripwise.sources.feeds import normalize_feed, unified_trips
from tripwise.sources.outputs import read_output, read_split, write_output, write_split


def _store(spark: SparkSession, job: str, name: str, df: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    root = job_dir(spark, job)
    write_output(df, root, name, partition_by)
    return read_output(spark, root, name, df.schema)


def _store_trips(spark: SparkSession, job: str, name: str, trips: DataFrame, columns) -> DataFrame:
    """Store a trip-level table partitioned by pickup month; return it with ``columns``."""
    stored = _store(spark, job, name, trips.withColumn("month", X.month_start()), ["month"])
    return stored.select(*columns)


# ---------------------------------------------------------------- unification and cleaning

def unify_trip_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Map both fleets' feeds to the trip schema, stack them and store the unified trips."""
    inp = C.inputs(spark, root)
    return _store_trips(spark, "unify_trip_feeds", "unified_trips", C.unified(inp), TRIP_COLUMNS)


def ghost_trip_filter(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Split trips since the cleaning year: store the ghost audit log and the clean trips.

    One scan labels every row and one write stores both tables, as
    ``trips/verdict=audit_log`` and ``trips/verdict=clean_trips`` under the job's
    folder, each partitioned by pickup month. A row whose rule is null lands in
    neither table. Returns the audit log.
    """
    out = job_dir(spark, "ghost_trip_filter")
    labelled = quality.with_verdict(C.prepared(C.inputs(spark, root), cfg), cfg.max_mph, cfg.min_minutes,
                                    cfg.short_fare).withColumn("month", X.month_start())
    write_split(labelled, out, "trips", "verdict", ["month"])
    schema = labelled.drop("verdict").schema
    return read_split(spark, out, "trips", "verdict", "audit_log", schema).select(*CLEAN_COLUMNS)


def clean_trips(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Trips since the cleaning year whose ghost rule is false, with duration and speed."""
    return C.clean(C.inputs(spark, root), cfg)


def ghost_rule_breakdown(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month and fleet, how many trips each ghost rule flags."""
    return quality.ghost_rule_breakdown(C.prepared(C.inputs(spark, root), cfg),
                                        cfg.max_mph, cfg.min_minutes, cfg.short_fare)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed file: rows failing each basic plausibility check."""
    inp = C.inputs(spark, root)
    return quality.feed_quality(inp.yellow, "yellow", inp.zone_lookup).unionByName(
        quality.feed_quality(inp.green, "green", inp.zone_lookup))


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed file: verbatim repeated rows (groups and surplus copies)."""
    inp = C.inputs(spark, root)
    return quality.duplicate_rows(inp.yellow, "yellow").unionByName(
        quality.duplicate_rows(inp.green, "green"))


def misdated_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file and month offset: trips whose pickup lies outside the file's month."""
    inp = C.inputs(spark, root)
    return quality.misdated_trips(inp.yellow, "yellow").unionByName(
        quality.misdated_trips(inp.green, "green"))


# ---------------------------------------------------------------- zones and the audit

def build_congestion_zone(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Derive and store the priced zone's location ids."""
    return _store(spark, "build_congestion_zone", "congestion_zone", C.zone(C.inputs(spark, root), cfg))


def border_zones(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Ids of the borough outside the priced zone."""
    return C.border(C.inputs(spark, root), cfg)


def entering_zone_trips(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean trips from the audit year on that start outside the zone and end inside."""
    return C.entering(C.inputs(spark, root), cfg)


def leakage_trips(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Entering trips that paid no positive surcharge."""
    return audit.leakage_trips(C.entering(C.inputs(spark, root), cfg))


def compliance_stats(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Entering trips and how many paid a positive surcharge."""
    return audit.compliance_stats(C.entering(C.inputs(spark, root), cfg))


def congestion_leakage_audit(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Store leaking trips and compliance counts; return the top leaking pickup locations.

    Of the entering trips only the leaking ones are stored. The other two tables come from
    one small count per pickup location.
    """
    job = "congestion_leakage_audit"
    entering = C.entering(C.inputs(spark, root), cfg)
    _store_trips(spark, job, "leakage_trips", audit.leakage_trips(entering), CLEAN_COLUMNS)
    entries = _store(spark, job, "entries_by_pickup", audit.entries_by_pickup(entering))
    _store(spark, job, "compliance_stats", audit.compliance_from_pickups(entries))
    return _store(spark, job, "top_leakage_pickups", audit.top_leakage_from_pickups(entries, cfg.top_leakage_k)) \
        .orderBy(F.desc("leakage_count"), F.asc_nulls_last("pickup_loc"))


def monthly_leakage(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month: leaking entries and what they paid in total."""
    return audit.monthly_leakage(audit.leakage_trips(C.entering(C.inputs(spark, root), cfg)))


def monthly_compliance_rate(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month and fleet: entering, compliant, leaking and the compliance rate."""
    return audit.monthly_compliance_rate(C.entering(C.inputs(spark, root), cfg))


def leakage_rate_by_pickup(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per pickup location: share of zone entries that paid no surcharge."""
    inp = C.inputs(spark, root)
    return audit.leakage_rate_by_pickup(C.entering(inp, cfg), inp.zone_lookup)


def top_leakage_routes(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The pickup/drop-off pairs with the most unpaid zone entries."""
    return audit.top_leakage_routes(audit.leakage_trips(C.entering(C.inputs(spark, root), cfg)),
                                    cfg.top_routes_k)


def hourly_zone_entries(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Zone entries by pickup year, weekday and hour."""
    return audit.hourly_zone_entries(C.entering(C.inputs(spark, root), cfg))


def cbd_fee_coverage(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month: entering trips by the sign of the feeds' own zone-fee column."""
    return audit.cbd_fee_coverage(C.entering(C.inputs(spark, root), cfg, keep=("cbd_congestion_fee",)))


# ---------------------------------------------------------------- impact analyses

def yellow_green_decline(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """First-quarter zone entries per fleet and year, on uncleaned trips; stored."""
    inp = C.inputs(spark, root)
    counts = impact.fleet_quarter_comparison(C.unified(inp), C.zone(inp, cfg),
                                             (cfg.before_year, cfg.after_year), cfg.quarter_months)
    return _store(spark, "yellow_green_decline", "q1_yellow_green", counts)


def border_dropoff_counts(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean trips ending in each border location, per pickup year."""
    inp = C.inputs(spark, root)
    return impact.border_counts(C.clean(inp, cfg), C.border(inp, cfg), (cfg.before_year, cfg.after_year))


def border_effect_analysis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per border location: drop-offs in both years and the percent change; stored."""
    inp = C.inputs(spark, root)
    counts = impact.border_counts(C.clean(inp, cfg), C.border(inp, cfg), (cfg.before_year, cfg.after_year))
    effect = impact.border_effect(counts, cfg.before_year, cfg.after_year)
    return _store(spark, "border_effect_analysis", "border_effect", effect)


def border_effect_by_month(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The border effect per location and calendar month."""
    inp = C.inputs(spark, root)
    return impact.border_effect_by_month(C.clean(inp, cfg), C.border(inp, cfg), cfg.before_year, cfg.after_year)


def congestion_velocity_heatmap(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Mean per-trip speed of zone pickups by weekday and hour; stored."""
    inp = C.inputs(spark, root)
    heat = impact.velocity_heatmap(C.clean(inp, cfg), C.zone(inp, cfg))
    return _store(spark, "congestion_velocity_heatmap", "velocity_heatmap", heat)


def zone_speed_change(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per zone pickup location: mean speed before and after."""
    inp = C.inputs(spark, root)
    return impact.zone_speed_change(C.clean(inp, cfg), C.zone(inp, cfg), cfg.before_year, cfg.after_year)


def crowding_out_analysis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly mean surcharge and mean tip ratio; stored."""
    summary = impact.tipping_summary(C.clean(C.inputs(spark, root), cfg))
    return _store(spark, "crowding_out_analysis", "crowding_out", summary).orderBy("month")


def tip_ratio_by_surcharge(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly tipping split by whether a surcharge was paid."""
    return impact.tip_ratio_by_surcharge(C.clean(C.inputs(spark, root), cfg))


def surcharge_revenue_by_dropoff(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly surcharge revenue and paying trips per drop-off location."""
    return impact.surcharge_revenue_by_dropoff(C.clean(C.inputs(spark, root), cfg))


def zone_flow_matrix(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly origin-destination counts of clean trips."""
    return impact.zone_flow_matrix(C.clean(C.inputs(spark, root), cfg))


def flatten_weather(spark: SparkSession, root: str) -> DataFrame:
    """One precipitation reading per date from the stored weather responses."""
    return weather.flatten_weather(C.inputs(spark, root).weather_payloads)


def weather_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Dates whose precipitation differs between stored responses."""
    return weather.weather_revisions(C.inputs(spark, root).weather_payloads)


def _daily_weather(inp, cfg: JobConfig) -> DataFrame:
    return impact.weather_in_range(weather.flatten_weather(inp.weather_payloads), cfg.weather_start, cfg.weather_end)


def _rain_days(spark: SparkSession, inp, cfg: JobConfig, job: str | None = None,
               daily_weather: DataFrame | None = None) -> DataFrame:
    daily = impact.daily_trips(C.clean(inp, cfg))
    w = _daily_weather(inp, cfg) if daily_weather is None else daily_weather
    if job is not None:
        w = _store(spark, job, "weather_daily", w)
    return impact.rain_demand(daily, w)


def rain_tax_analysis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Daily clean-trip demand labelled rainy or dry; stores the weather cache and the result."""
    job = "rain_tax_analysis"
    return _store(spark, job, "rain_tax", _rain_days(spark, C.inputs(spark, root), cfg, job))


def rain_demand_effect(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Mean daily clean trips on rainy versus dry days, per year."""
    return impact.rain_demand_effect(_rain_days(spark, C.inputs(spark, root), cfg))


# ---------------------------------------------------------------- KPIs and reports

def _monthly(inp, cfg: JobConfig) -> DataFrame:
    return reports.monthly_kpis(C.clean(inp, cfg))


def compute_monthly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly headline figures over clean trips; stored."""
    kpis = _monthly(C.inputs(spark, root), cfg)
    return _store(spark, "compute_monthly_kpis", "monthly_kpis", kpis).orderBy("month")


def fleet_monthly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly headline figures per fleet."""
    return reports.fleet_monthly_kpis(C.clean(C.inputs(spark, root), cfg))


def borough_monthly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly volume and revenue per pickup borough."""
    inp = C.inputs(spark, root)
    return reports.borough_monthly_kpis(C.clean(inp, cfg), inp.zone_lookup)


def prepare_dashboard_datasets(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Store the pickup-location summary and the monthly leakage summary; return the former."""
    job = "prepare_dashboard_datasets"
    inp = C.inputs(spark, root)
    # One scan: a small stored location-by-month rollup feeds both summaries.
    rollup = _store(spark, job, "location_months",
                    reports.location_month_rollup(C.clean(inp, cfg), C.zone(inp, cfg), cfg.audit_since_year))
    _store(spark, job, "dashboard_leakage", reports.monthly_leakage_from_rollup(rollup))
    return _store(spark, job, "dashboard_zone_counts", reports.zone_counts_from_rollup(rollup))


def top_revenue_zones(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The pickup locations whose clean trips brought the most revenue."""
    counts = reports.zone_trip_counts(C.clean(C.inputs(spark, root), cfg))
    return reports.top_revenue_zones(counts, cfg.top_revenue_k)


def yearly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Headline totals of the after year from the monthly KPIs."""
    return reports.yearly_kpis(_monthly(C.inputs(spark, root), cfg), cfg.after_year)


def before_after_change(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """After-year trips, revenue and duration with their changes against the before year."""
    return reports.before_after(_monthly(C.inputs(spark, root), cfg), cfg.before_year, cfg.after_year)


def monthly_year_over_year(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Month-by-month trips and revenue in the before and after years."""
    return reports.monthly_year_over_year(_monthly(C.inputs(spark, root), cfg), cfg.before_year, cfg.after_year)


def velocity_matrix(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The speed heatmap as a weekday by hour grid."""
    inp = C.inputs(spark, root)
    return reports.velocity_matrix(impact.velocity_heatmap(C.clean(inp, cfg), C.zone(inp, cfg)))


def monthly_trend_series(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """One ordered monthly series of KPIs, leakage and tipping."""
    inp = C.inputs(spark, root)
    return reports.monthly_series(C.clean(inp, cfg), C.zone(inp, cfg), cfg.audit_since_year)


# ---------------------------------------------------------------- index pages and the landing folder

def scrape_feed_links(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Links to the wanted monthly trip files found in the stored index pages."""
    return links.extract_links(C.inputs(spark, root).index_pages, cfg.link_all_of, cfg.link_any_of)


def plan_feed_downloads(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Wanted links whose files have not landed yet: the resumable download list."""
    inp = C.inputs(spark, root)
    wanted = links.extract_links(inp.index_pages, cfg.link_all_of, cfg.link_any_of)
    return links.missing_files(wanted, inp.landed_files)


def missing_months(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Requested months with no landed file at all."""
    return links.missing_periods(C.inputs(spark, root).landed_files, (cfg.target_period,))


def published_feed_months(spark: SparkSession, root: str) -> DataFrame:
    """Fleet and month files the index pages publish, and whether each has landed."""
    inp = C.inputs(spark, root)
    return links.published_feed_months(inp.index_pages, inp.landed_files)


# ---------------------------------------------------------------- landed months and imputation

def donor_month_stats(spark: SparkSession, root: str) -> DataFrame:
    """Uncleaned statistics per file month, both fleets pooled: the imputation donors."""
    inp = C.inputs(spark, root)
    return imputation.period_stats(imputation.feed_values(inp.yellow, inp.green))


def impute_missing_december(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """If the target month has not landed, blend its statistics from the donor months; stored.

    Checks the landing listing first: when the month is present the stored table
    is empty; when a donor file is absent the job fails before computing anything.
    """
    inp = C.inputs(spark, root)
    missing = build.check_imputation(inp, cfg)
    result = imputation.impute_period(imputation.feed_values(inp.yellow, inp.green), cfg.donor_weights)
    if not missing:
        result = result.where(F.lit(False))
    return _store(spark, "impute_missing_december", "imputed_december_2025", result)


def missing_month_forecast(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Forecast each requested month that has not landed from the monthly history."""
    inp = C.inputs(spark, root)
    stats = imputation.period_stats(imputation.feed_values(inp.yellow, inp.green))
    forecast = imputation.forecast_period(stats, cfg.target_period)
    gone = links.missing_periods(inp.landed_files, (cfg.target_period,))
    return forecast.join(gone, "period", "left_semi")


def feed_gap_report(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per fleet and month: landed copies, smallest landed size and rows delivered."""
    inp = C.inputs(spark, root)
    rows = (inp.yellow.select(F.lit("yellow").alias("fleet"), "source_file")
            .unionByName(inp.green.select(F.lit("green").alias("fleet"), "source_file")))
    return imputation.feed_gap(inp.landed_files, rows, cfg.gap_first_month, cfg.gap_last_month)


# ---------------------------------------------------------------- stored tables and incremental runs

def overwrite_clean_trips(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Store clean trips partitioned by pickup month, replacing the last run; read them back."""
    inp = C.inputs(spark, root)
    out = job_dir(spark, "overwrite_clean_trips")
    clean = C.clean(inp, cfg).withColumn("month", X.month_start())
    write_output(clean, out, "clean_trips", ["month"])
    return read_output(spark, out, "clean_trips", clean.schema).select(*CLEAN_COLUMNS, "month")


def incremental_feed_ingest(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Append landed feed files to the unified table, a batch at a time, resumably."""
    inp = C.inputs(spark, root)
    table = f"{job_dir(spark, 'incremental_feed_ingest')}/{incremental.state_name(root)}"
    return incremental.ingest_feed_files(spark, inp.yellow, inp.green, inp.landed_files, table,
                                         cfg.ingest_batch_files)


def upsert_monthly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Keep the monthly KPI table current by merging the months each batch of files touches."""
    inp = C.inputs(spark, root)
    table = f"{job_dir(spark, 'upsert_monthly_kpis')}/{incremental.state_name(root)}"
    return incremental.upsert_monthly_kpis(spark, inp.yellow, inp.green, inp.landed_files, table, cfg,
                                           cfg.ingest_batch_files)


def build_all_outputs(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Run the whole job to the sixteen stored tables; one row per table with its row count."""
    return build.build_outputs(spark, C.inputs(spark, root), job_dir(spark, "build_all_outputs"), cfg)


# ---------------------------------------------------------------- estimates and models

def approx_speed_quantiles(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Median and 90th percentile speed of zone pickups by weekday and hour (sketch)."""
    inp = C.inputs(spark, root)
    return approx.speed_quantiles(C.clean(inp, cfg), C.zone(inp, cfg))


def approx_fare_quantiles(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Fare percentiles per month and fleet (sketch)."""
    return approx.fare_quantiles(C.clean(C.inputs(spark, root), cfg))


def approx_distinct_routes(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct pickup/drop-off pairs per month (HyperLogLog++)."""
    return approx.distinct_routes(C.clean(C.inputs(spark, root), cfg))


def approx_top_routes(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Routes carrying at least ``cfg.route_support`` of all clean trips, with their counts.

    Route counts are aggregated once and checkpointed to the shared folder; the
    total is read from that small table and the threshold applied to it.
    """
    ensure_checkpoint_dir(spark)
    counts = approx.route_counts(C.clean(C.inputs(spark, root), cfg)).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return approx.heavy_routes(counts, total, cfg.route_support)


def sampled_monthly_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly KPIs estimated from a random sample of clean trips."""
    return approx.sampled_monthly_kpis(C.clean(C.inputs(spark, root), cfg), cfg.sample_fraction, cfg.sample_seed)


def rain_demand_regression(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Least-squares rain effect on daily clean trips, controlling for weekday."""
    return models.rain_regression(_rain_days(spark, C.inputs(spark, root), cfg))


def daily_demand_forecast(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Daily trip forecasts for the days after the last observed day, from all days with weather."""
    inp = C.inputs(spark, root)
    readings = weather.flatten_weather(inp.weather_payloads).where(F.col("precipitation").isNotNull())
    w = bounded_broadcast(_store(spark, "daily_demand_forecast", "weather_daily", readings))
    days = _rain_days(spark, inp, cfg, daily_weather=w).join(w, "trip_date", "left_semi")
    return models.demand_forecast(days, w, cfg.forecast_days)


def fare_outlier_model(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean trips whose fare departs far from the fare their distance, duration, zones and time predict."""
    inp = C.inputs(spark, root)
    return models.fare_outliers(C.clean(inp, cfg), inp.zone_lookup)


def dashboard_refresh(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Every dashboard figure from the stored summaries, which are built first when files have landed since."""
    out = f"{job_dir(spark, 'dashboard_refresh')}/{incremental.state_name(root)}"
    build.build_if_changed(spark, C.inputs(spark, root), out, cfg)

    def load(name):
        return read_output(spark, out, name)

    return reports.dashboard_figures(load("monthly_kpis"), load("dashboard_zone_counts"), load("dashboard_leakage"),
                                     load("velocity_heatmap"), load("border_effect"), load("crowding_out"),
                                     load("rain_tax"), cfg.after_year, cfg.before_year, cfg.after_year,
                                     cfg.top_revenue_k)


# ---------------------------------------------------------------- further audit views

def leakage_by_dropoff_zone(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per drop-off location inside the zone: how many entries paid no surcharge."""
    inp = C.inputs(spark, root)
    return audit.leakage_by_dropoff(C.entering(inp, cfg), inp.zone_lookup)


def payment_tipping_split(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly tipping of clean trips by payment type."""
    return impact.tipping_by_payment(C.clean(C.inputs(spark, root), cfg, keep=("payment_type",)))


def airport_fee_coverage(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly clean yellow trips at airport zones by whether they carry an airport fee.

    Only the yellow feed has an ``Airport_fee`` column.
    """
    inp = C.inputs(spark, root)
    yellow = normalize_feed(inp.yellow, "yellow", keep=("Airport_fee",))
    prepared = quality.with_trip_metrics(quality.since_year(yellow, cfg.clean_since_year))
    clean = quality.clean_trips(prepared, cfg.max_mph, cfg.min_minutes, cfg.short_fare)
    return impact.airport_fee_coverage(clean, inp.zone_lookup)


def refund_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed feed file: refund rows (negative totals), their share and amount."""
    inp = C.inputs(spark, root)
    return quality.refund_rows(inp.yellow, "yellow").unionByName(quality.refund_rows(inp.green, "green"))


def cash_share_by_zone(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per pickup location and month: the share of clean trips paid in cash."""
    return impact.payment_mix_by_pickup(C.clean(C.inputs(spark, root), cfg, keep=("payment_type",)))


def trip_duration_outliers(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Clean trips much longer or shorter than usual for their route and time of day."""
    return models.duration_outliers(C.clean(C.inputs(spark, root), cfg))


def uncollected_surcharge(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month and fleet: the surcharge money lost to unpaid zone entries."""
    return audit.uncollected_surcharge(C.entering(C.inputs(spark, root), cfg))


def leakage_profile(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """What unpaid zone entries have in common: leakage by vendor, payment, rate code, fleet and stored-trip flag."""
    return audit.leakage_profile(C.entering(C.inputs(spark, root), cfg, keep=audit.PROFILE_ATTRIBUTES[1:]))


def whole_year_kpis(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The after year month by month with totals to date; months that never landed are estimated."""
    inp = C.inputs(spark, root)
    return reports.whole_year_kpis(_monthly(inp, cfg), inp.landed_files, cfg.after_year)


# ---------------------------------------------------------------- charges, traffic and the effect of pricing

def fare_tariff_audit(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month and rate code: how far charged fares depart from the published rate card."""
    inp = C.inputs(spark, root)
    return charges.fare_tariff_audit(C.clean(inp, cfg, keep=("RatecodeID",)), inp.fare_rates)


def charge_reconciliation(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Per month, fleet and payment type: trips whose total differs from their itemised charges."""
    inp = C.inputs(spark, root)
    feeds = [raw.withColumn("fleet_fee", F.col(charges.FLEET_FEES[key]))
             for raw, key in ((inp.yellow, "yellow"), (inp.green, "green"))]
    trips = unified_trips(*feeds, keep=(*charges.CHARGES, "fleet_fee", "payment_type"),
                          where=X.since_year("pickup_time", cfg.clean_since_year))
    return charges.charge_reconciliation(
        quality.clean_trips(quality.with_trip_metrics(trips), cfg.max_mph, cfg.min_minutes, cfg.short_fare))


def peak_taxis_under_way(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Hour by hour, the most taxis under way at one moment to, from or within the zone."""
    inp = C.inputs(spark, root)
    return traffic.peak_taxis_under_way(C.clean(inp, cfg), C.zone(inp, cfg))


def pricing_impact_estimate(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """What pricing did to trips and speed in the zone, net of the change on trips that never touch it."""
    inp = C.inputs(spark, root)
    compared = impact.files_of_both_years(inp.yellow, inp.green, cfg.before_year, cfg.after_year)
    return impact.pricing_impact(C.clean(inp, cfg, keep=("source_file",)), compared, C.zone(inp, cfg),
                                 cfg.before_year, cfg.after_year)


def surcharge_tip_regression(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Whether the surcharge crowds out tips, holding fare and fleet constant, and how certain that is."""
    return models.surcharge_tip_regression(C.clean(C.inputs(spark, root), cfg, keep=("payment_type",)))


def kpi_version_history(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Every version of the monthly KPIs with the time it applied, stored."""
    inp = C.inputs(spark, root)
    versions = revisions.kpi_versions(C.clean(inp, cfg, keep=("source_file",)), inp.landed_files)
    return _store(spark, "kpi_version_history", "kpi_versions", versions)


# ---------------------------------------------------------------- demand

def route_demand_breaks(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """When demand on each route shifted lastingly."""
    inp = C.inputs(spark, root)
    return demand.route_demand_breaks(C.clean(inp, cfg, keep=("source_file",)),
                                      demand.delivered_months(inp.yellow, inp.green))


def kpi_change_intervals(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """How certain the before and after changes are, given the ordinary variation from day to day."""
    inp = C.inputs(spark, root)
    compared = impact.files_of_both_years(inp.yellow, inp.green, cfg.before_year, cfg.after_year)
    return demand.kpi_change_intervals(C.clean(inp, cfg, keep=("source_file",)), compared, cfg.before_year, cfg.after_year)


def priced_zone_from_payments(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Which locations the surcharges paid show to be priced, against the zone derived from names."""
    inp = C.inputs(spark, root)
    return demand.priced_zone_from_payments(C.clean(inp, cfg), inp.zone_lookup, C.zone(inp, cfg))
