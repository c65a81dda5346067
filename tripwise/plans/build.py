"""The whole job: landed inputs to the sixteen stored output tables in one run.

Stages exchange tables through storage, as a data team's pipeline does: the
unified trips and the clean trips are each computed once, written partitioned by
pickup month, and every later stage reads the stored copy. Small dimension
tables (zone ids, daily weather) are written too and read back. Every output is
replaced on each run, so a second run gives the same tables.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions import exprs as X
from tripwise.operators import audit, impact, imputation, quality, reports, zones
from tripwise.schema import CLEAN_COLUMNS, TRIP_COLUMNS
from tripwise.sources import links, weather
from tripwise.sources.feeds import unified_trips
from tripwise.sources.outputs import output_path, read_if_stored, read_output, write_output
from tripwise.sources.tables import Inputs

OUTPUT_NAMES = [
    "imputed_december_2025", "unified_trips", "audit_log", "clean_trips", "congestion_zone",
    "leakage_trips", "top_leakage_pickups", "compliance_stats", "monthly_kpis",
    "dashboard_zone_counts", "dashboard_leakage", "q1_yellow_green", "border_effect",
    "velocity_heatmap", "crowding_out", "rain_tax",
]
# Stored partitioned by pickup month.
TRIP_TABLES = {"unified_trips", "audit_log", "clean_trips", "leakage_trips"}


class MissingDonorError(RuntimeError):
    """A donor file needed to impute a missing month has not landed."""


def check_imputation(inp: Inputs, cfg: JobConfig = DEFAULT) -> bool:
    """Whether the target month is missing; raises when it is and a donor file is absent."""
    spark = inp.landed_files.sparkSession
    missing = links.missing_periods(inp.landed_files, (cfg.target_period,)).count() > 0
    if missing:
        wanted = imputation.donor_files([p for p, _ in cfg.donor_weights])
        names = spark.createDataFrame([(f,) for f in wanted], "file_name string")
        absent = [r.file_name for r in names.join(inp.landed_files, "file_name", "left_anti").collect()]
        if absent:
            raise MissingDonorError(f"donor files not landed: {sorted(absent)}")
    return missing


def build_outputs(spark: SparkSession, inp: Inputs, out: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Write all sixteen tables and the weather cache under ``out``; return their row counts."""
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        by = ["month"] if name in TRIP_TABLES else None
        df = df.withColumn("month", X.month_start()) if by else df
        write_output(df, out, name, by)
        stored[name] = read_output(spark, out, name, df.schema)
        return stored[name].drop("month") if by else stored[name]

    missing = check_imputation(inp, cfg)
    imputed = imputation.impute_period(imputation.feed_values(inp.yellow, inp.green), cfg.donor_weights)
    store("imputed_december_2025", imputed if missing else imputed.where(F.lit(False)))

    unified = store("unified_trips", unify(inp)).select(*TRIP_COLUMNS)
    prepared = quality.with_trip_metrics(quality.since_year(unified, cfg.clean_since_year))
    rule = cfg.max_mph, cfg.min_minutes, cfg.short_fare
    store("audit_log", quality.ghost_trips(prepared, *rule))
    clean = store("clean_trips", quality.clean_trips(prepared, *rule)).select(*CLEAN_COLUMNS)

    zone = store("congestion_zone", zones.congestion_zone(inp.zone_lookup, cfg.zone_borough, cfg.zone_exclude))
    entering = zones.entering_zone(quality.since_year(clean, cfg.audit_since_year), zone)
    leaks = store("leakage_trips", audit.leakage_trips(entering)).select(*CLEAN_COLUMNS)
    entries = audit.entries_by_pickup(entering)
    store("top_leakage_pickups", audit.top_leakage_from_pickups(entries, cfg.top_leakage_k))
    store("compliance_stats", audit.compliance_from_pickups(entries))

    store("monthly_kpis", reports.monthly_kpis(clean))
    store("dashboard_zone_counts", reports.zone_trip_counts(clean))
    store("dashboard_leakage", audit.monthly_leakage(leaks))
    store("q1_yellow_green", impact.fleet_quarter_comparison(
        unified, zone, (cfg.before_year, cfg.after_year), cfg.quarter_months))
    border = zones.border_zones(inp.zone_lookup, zone, cfg.zone_borough)
    store("border_effect", impact.border_effect(
        impact.border_counts(clean, border, (cfg.before_year, cfg.after_year)), cfg.before_year, cfg.after_year))
    store("velocity_heatmap", impact.velocity_heatmap(clean, zone))
    store("crowding_out", impact.tipping_summary(clean))

    daily_weather = impact.weather_in_range(weather.flatten_weather(inp.weather_payloads),
                                            cfg.weather_start, cfg.weather_end)
    write_output(daily_weather, out, "weather_daily")
    store("rain_tax", impact.rain_demand(impact.daily_trips(clean), read_output(spark, out, "weather_daily")))

    counts = [(name, stored[name].count()) for name in OUTPUT_NAMES]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def build_if_changed(spark: SparkSession, inp: Inputs, out: str, cfg: JobConfig = DEFAULT) -> None:
    """Run :func:`build_outputs` unless ``out`` holds its tables for the same input files and settings.

    Files are compared by name, size and time of change, so one that is replaced in place counts as new.
    """
    tables = inp.yellow, inp.green, inp.zone_lookup, inp.weather_payloads, inp.landed_files
    facts = [table.select("_metadata.file_path", "_metadata.file_size",
                          F.unix_micros("_metadata.file_modification_time").alias("changed")) for table in tables]
    files = sorted(map(str, map(tuple, reduce(DataFrame.unionAll, facts).distinct().collect())))
    source = hashlib.sha1("\n".join([repr(cfg), *files]).encode()).hexdigest()

    def note(text: str) -> None:
        write_output(spark.createDataFrame([(text,)], "source string"), out, "built_from")

    if read_if_stored(spark, output_path(out, "built_from"), "source string").where(F.col("source") == source).isEmpty():
        note("unfinished")
        build_outputs(spark, inp, out, cfg)
        note(source)


def unify(inp: Inputs) -> DataFrame:
    return unified_trips(inp.yellow, inp.green)
