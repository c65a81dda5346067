"""The command-line runner lists and runs jobs."""

from tripwise import cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("congestion_leakage_audit", "build_all_outputs", "scrape_feed_links"):
        assert name in out


def test_runs_a_job_and_writes_its_result(spark, data_dir, tmp_path):
    target = str(tmp_path / "zone")
    assert cli.main(["build_congestion_zone", f"{data_dir}/sf0.001", "--write", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_settings_override_the_job_config():
    cfg = cli.parse_settings(["before_year=2023", "max_mph=70", "zone_exclude=Harlem,Inwood",
                              "donor_weights=2023-12:0.5,2024-12:0.5"])
    assert (cfg.before_year, cfg.max_mph) == (2023, 70.0)
    assert cfg.zone_exclude == ("Harlem", "Inwood")
    assert cfg.donor_weights == (("2023-12", 0.5), ("2024-12", 0.5))


def test_settings_reach_the_job(spark, data_dir, tmp_path):
    target = str(tmp_path / "zone")
    assert cli.main(["build_congestion_zone", f"{data_dir}/sf0.001", "--write", target,
                     "--set", "zone_exclude="]) == 0
    with_all = spark.read.parquet(target).count()
    cli.main(["build_congestion_zone", f"{data_dir}/sf0.001", "--write", target])
    assert with_all > spark.read.parquet(target).count()


def test_heavy_route_support_is_a_setting(spark, data_dir, tmp_path):
    target = str(tmp_path / "routes")
    assert cli.main(["approx_top_routes", f"{data_dir}/sf0.01", "--write", target,
                     "--set", "route_support=0.002"]) == 0
    routes = spark.read.parquet(target).collect()
    assert routes and all(r.est_count > 0 for r in routes)
