"""Results follow the landed files, and unusual inputs do not fail a job."""

import shutil

import pytest
from pyspark.sql import functions as F

from tripwise.plans import build, jobs
from tripwise.plans import common as C
from tripwise.sources import weather
from tripwise.sources.outputs import read_output, write_output

TABLES = ("yellow_feed", "green_feed", "zone_lookup")


def test_rerun_counts_files_that_landed_meanwhile(spark, data_dir, tmp_path):
    for table in TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copyfile(f"{data_dir}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet" / "a.parquet")
    root = str(tmp_path)
    trips = jobs.prepare_dashboard_datasets(spark, root).agg(F.sum("trip_count")).first()[0]
    surplus = jobs.duplicate_trip_rows(spark, root).agg(F.sum("surplus_rows")).first()[0] or 0
    shutil.copyfile(tmp_path / "yellow_feed.parquet" / "a.parquet", tmp_path / "yellow_feed.parquet" / "b.parquet")
    again = jobs.prepare_dashboard_datasets(spark, root).agg(F.sum("trip_count")).first()[0]
    assert again == jobs.clean_trips(spark, root).count() > trips
    assert jobs.duplicate_trip_rows(spark, root).agg(F.sum("surplus_rows")).first()[0] > surplus


def test_summaries_are_built_anew_after_a_file_is_replaced_in_place(spark, data_dir, tmp_path, monkeypatch):
    root, built = tmp_path / "in", []
    root.mkdir()
    for table in (*TABLES, "weather_payloads", "landed_files"):
        shutil.copyfile(f"{data_dir}/sf0.001/{table}.parquet", root / f"{table}.parquet")
    monkeypatch.setattr(build, "build_outputs", lambda spark, inp, *_: built.append(inp.yellow.count()))
    refresh = lambda: build.build_if_changed(spark, C.inputs(spark, str(root)), str(tmp_path / "out"))
    refresh()
    refresh()
    yellow = spark.read.parquet(f"{data_dir}/sf0.001/yellow_feed.parquet")
    yellow.unionAll(yellow).coalesce(1).write.parquet(str(tmp_path / "larger"))
    shutil.copyfile(next((tmp_path / "larger").glob("*.parquet")), root / "yellow_feed.parquet")
    refresh()
    refresh()
    assert built == [yellow.count(), 2 * yellow.count()]


def test_impossible_dates_are_left_out(spark):
    payload = '{"daily": {"time": ["2025-02-30", "2025-03-01"], "precipitation_sum": [1.0, 2.0]}}'
    stored = spark.createDataFrame([(1, payload)], "fetch_id long, payload string").withColumn(
        "fetched_at", F.lit("2025-04-01 00:00:00").cast("timestamp_ntz"))
    assert [str(r.trip_date) for r in weather.flatten_weather(stored).collect()] == ["2025-03-01"]


def test_partitioned_table_without_rows_reads_back(spark, tmp_path):
    none = spark.createDataFrame([], "a long, month date")
    write_output(none, str(tmp_path), "none", ["month"])
    assert read_output(spark, str(tmp_path), "none", none.schema).count() == 0
