"""The default settings reproduce the standard run."""

from tripwise.config import JobConfig


def test_defaults_of_the_standard_run():
    c = JobConfig()
    assert (c.clean_since_year, c.max_mph, c.min_minutes, c.short_fare) == (2023, 65.0, 1.0, 20.0)
    assert (c.audit_since_year, c.zone_borough) == (2024, "Manhattan")
    assert c.zone_exclude == ("Harlem", "Inwood", "Washington Heights")
    assert (c.before_year, c.after_year, c.quarter_months) == (2024, 2025, (1, 2, 3))
    assert (c.target_period, c.donor_weights) == ("2025-12", (("2023-12", 0.3), ("2024-12", 0.7)))
    assert (c.weather_start, c.weather_end) == ("2024-01-01", "2025-12-31")
    assert (c.top_leakage_k, c.top_revenue_k, c.top_routes_k) == (3, 10, 20)
    assert (c.link_all_of, c.link_any_of) == (("2025", "parquet"), ("yellow", "green"))
    assert (c.gap_first_month, c.gap_last_month) == ("2023-01", "2025-12")
    assert c.route_support == 0.001
