"""Shared building blocks of the runnable jobs: inputs, unified and clean trips, zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.config import DEFAULT, JobConfig
from tripwise.functions import exprs as X
from tripwise.functions.joins import bounded_broadcast
from tripwise.operators import quality, zones
from tripwise.sources.feeds import unified_trips
from tripwise.sources.tables import Inputs, load_inputs


def inputs(spark: SparkSession, root: str) -> Inputs:
    return load_inputs(spark, root)


def unified(inp: Inputs, keep: tuple[str, ...] = (), since: int | None = None) -> DataFrame:
    """Unified trips; with ``since`` the pickup range filter is applied to each feed's scan."""
    where = None if since is None else X.since_year("pickup_time", since)
    return unified_trips(inp.yellow, inp.green, keep=keep, where=where)


def prepared(inp: Inputs, cfg: JobConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unified trips since the cleaning year, with duration and speed."""
    return quality.with_trip_metrics(unified(inp, keep, since=cfg.clean_since_year))


def clean(inp: Inputs, cfg: JobConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    return quality.clean_trips(prepared(inp, cfg, keep), cfg.max_mph, cfg.min_minutes, cfg.short_fare)


def ghosts(inp: Inputs, cfg: JobConfig = DEFAULT) -> DataFrame:
    return quality.ghost_trips(prepared(inp, cfg), cfg.max_mph, cfg.min_minutes, cfg.short_fare)


def zone(inp: Inputs, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The zone ids, size-checked once for broadcasting."""
    return bounded_broadcast(zones.congestion_zone(inp.zone_lookup, cfg.zone_borough, cfg.zone_exclude))


def border(inp: Inputs, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The border ids, size-checked once for broadcasting."""
    return bounded_broadcast(zones.border_zones(inp.zone_lookup, zone(inp, cfg), cfg.zone_borough))


def entering(inp: Inputs, cfg: JobConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips from the audit year on that enter the zone."""
    trips = quality.since_year(clean(inp, cfg, keep), cfg.audit_since_year)
    return zones.entering_zone(trips, zone(inp, cfg))
