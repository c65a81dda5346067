"""Stored tables: write and read back exactly; a second full build gives the same tables."""

import datetime as dt

from tripwise.plans import build
from tripwise.plans import common as C
from tripwise.sources.outputs import read_output, write_output


def test_partitioned_output_round_trips_and_replaces(spark, tmp_path):
    rows = [(1, dt.date(2025, 1, 1), None), (2, dt.date(2025, 2, 1), 2.5), (2, dt.date(2025, 2, 1), 2.5)]
    df = spark.createDataFrame(rows, "id int, month date, v double")
    write_output(df, str(tmp_path), "t", ["month"])
    back = read_output(spark, str(tmp_path), "t").select("id", "month", "v")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    write_output(df.limit(1), str(tmp_path), "t", ["month"])
    assert read_output(spark, str(tmp_path), "t").count() == 1


def test_second_build_gives_the_same_tables(spark, data_dir, tmp_path):
    inp = C.inputs(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "build")
    first = {r.output_name: r.row_count for r in build.build_outputs(spark, inp, out).collect()}
    monthly = sorted(tuple(r) for r in read_output(spark, out, "monthly_kpis").collect())
    second = {r.output_name: r.row_count for r in build.build_outputs(spark, inp, out).collect()}
    assert first == second and len(first) == 16
    assert sorted(tuple(r) for r in read_output(spark, out, "monthly_kpis").collect()) == monthly


def test_inputs_read_plain_folders(spark, data_dir, tmp_path):
    src = spark.read.parquet(f"{data_dir}/sf0.001/zone_lookup.parquet")
    src.write.parquet(str(tmp_path / "zone_lookup"))
    assert C.inputs(spark, str(tmp_path)).zone_lookup.count() == src.count()
