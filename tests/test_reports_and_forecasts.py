"""Queries without an SQL statement, against brute-force computations."""

import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from html_anchors import anchors, wanted_links
from tripwise.config import JobConfig
from tripwise.operators import imputation
from tripwise.plans import build
from tripwise.plans import common as C
from tripwise.plans import jobs


def test_month_forecast_matches_pandas(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    inp = C.inputs(spark, root)
    stats = imputation.period_stats(imputation.feed_values(inp.yellow, inp.green))
    got = imputation.forecast_period(stats, "2025-12").first()
    h = stats.toPandas().dropna(subset=["period"]).set_index("period")
    names = ["trips", "avg_distance", "avg_fare", "avg_total", "avg_surcharge"]
    months = pd.period_range("2020-01", "2025-11", freq="M")
    pairs = [(str(m), str(m - 12)) for m in months if str(m) in h.index and str(m - 12) in h.index]
    assert got.basis_months == len(pairs)
    for n in names:
        ratio = sum(h.loc[a, n] for a, _ in pairs) / sum(h.loc[b, n] for _, b in pairs)
        assert getattr(got, n) == pytest.approx(h.loc["2024-12", n] * ratio, rel=1e-9)


def test_dashboard_figures_equal_the_component_queries(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    figs = {(r.panel, r.item, r.metric): r.value for r in jobs.dashboard_refresh(spark, root).collect()}
    y = jobs.yearly_kpis(spark, root).first()
    assert figs[("kpis", "2025", "total_trips")] == y.total_trips
    assert figs[("kpis", "2025", "total_revenue")] == pytest.approx(y.total_revenue)
    ba = jobs.before_after_change(spark, root).first()
    assert figs[("before_after", "2024-2025", "trips_change_pct")] == pytest.approx(ba.trips_change_pct)
    top = jobs.top_revenue_zones(spark, root).collect()
    for r in top:
        assert figs[("top_revenue_zones", str(r.pickup_loc), "rank")] == r.rank
    months = {k[1] for k in figs if k[0] == "trend"}
    assert len(months) == jobs.compute_monthly_kpis(spark, root).count()


def test_dashboard_reads_summaries_that_are_stored(spark, data_dir, monkeypatch):
    cfg = JobConfig(before_year=2023)
    first = jobs.dashboard_refresh(spark, f"{data_dir}/sf0.001", cfg).count()
    monkeypatch.delattr(build, "build_outputs")
    assert jobs.dashboard_refresh(spark, f"{data_dir}/sf0.001", cfg).count() == first > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_download_plan_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = pq.read_table(f"{root}/index_pages.parquet").to_pylist()
    landed = {r["file_name"] for r in pq.read_table(f"{root}/landed_files.parquet").to_pylist()}
    wanted = {h for _, _, h in wanted_links([(p["page_id"], p["html"]) for p in pages])}
    expected = sorted((u, u.split("/")[-1]) for u in wanted if u.split("/")[-1] not in landed)
    got = sorted(tuple(r) for r in jobs.plan_feed_downloads(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_months_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = pq.read_table(f"{root}/index_pages.parquet").to_pylist()
    landed = {r["file_name"] for r in pq.read_table(f"{root}/landed_files.parquet").to_pylist()}
    pat = re.compile(r"^([a-z]+)_tripdata_(\d{4}-\d{2})\.parquet$")
    seen = {}
    for p in pages:
        if p["html"] is None:
            continue
        for h in anchors(p["html"]):
            if not h:
                continue
            m = pat.match(h.split("/")[-1].split("?")[0])
            if m:
                pg, n = seen.setdefault(m.groups(), (set(), 0))
                pg.add(p["page_id"])
                seen[m.groups()] = (pg, n + 1)
    expected = sorted((f, mo, len(pg), n, f"{f}_tripdata_{mo}.parquet" in landed) for (f, mo), (pg, n) in seen.items())
    got = sorted(tuple(r) for r in jobs.published_feed_months(spark, root).collect())
    assert got == expected
