"""Job parameters, gathered in one frozen object.

Every operator takes these values as keyword arguments with the same defaults;
the composed jobs pass a ``JobConfig`` so one object describes a whole run.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobConfig:
    # Cleaning: trips before this year are out of scope; ghost thresholds are strict.
    clean_since_year: int = 2023
    max_mph: float = 65.0
    min_minutes: float = 1.0
    short_fare: float = 20.0
    # The surcharge audit starts with the year the pricing applies.
    audit_since_year: int = 2024
    # Priced zone: one borough minus the zones whose names carry these strings.
    zone_borough: str = "Manhattan"
    zone_exclude: tuple[str, ...] = ("Harlem", "Inwood", "Washington Heights")
    # Policy comparison years.
    before_year: int = 2024
    after_year: int = 2025
    quarter_months: tuple[int, ...] = (1, 2, 3)
    # Imputation of a missing month from weighted donor months.
    target_period: str = "2025-12"
    donor_weights: tuple[tuple[str, float], ...] = (("2023-12", 0.3), ("2024-12", 0.7))
    # Weather range requested for the rain analysis.
    weather_start: str = "2024-01-01"
    weather_end: str = "2025-12-31"
    # Report sizes.
    top_leakage_k: int = 3
    top_revenue_k: int = 10
    top_routes_k: int = 20
    # Link scraping tokens: every all_of token and at least one any_of token.
    link_all_of: tuple[str, ...] = ("2025", "parquet")
    link_any_of: tuple[str, ...] = ("yellow", "green")
    # Feed-gap report range (inclusive months).
    gap_first_month: str = "2023-01"
    gap_last_month: str = "2025-12"
    # Estimates: heavy-route support (share of clean trips), sample fraction and seed,
    # forecast horizon in days.
    route_support: float = 0.001
    sample_fraction: float = 0.1
    sample_seed: int = 17
    forecast_days: int = 14
    # Incremental jobs: feed files per batch.
    ingest_batch_files: int = 8


DEFAULT = JobConfig()
