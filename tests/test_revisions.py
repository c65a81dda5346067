"""Republished feed files replace their rows, whenever a run stops. The corrections are made up for the tests."""

from oracle import duckdb_rows, same_rows
from tripwise.plans import common as C
from tripwise.plans import revisions as R


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def matches(frame, root, sql):
    ok, message = same_rows(rows(frame), duckdb_rows(root, sql)[1])
    assert ok, message


def test_a_file_republished_without_rows_loses_them_all(spark, data_dir, tmp_path):
    inp, table = C.inputs(spark, f"{data_dir}/odd"), str(tmp_path / "trips")
    some = inp.yellow.where("source_file like '%2025-0%'")
    files = [r[0] for r in some.select("source_file").distinct().collect()]
    R.apply_files(spark, some, inp.green.limit(0), files, table, 1)
    assert R.stored_kpis(spark, table).count()
    report = R.apply_files(spark, some.limit(0), inp.green.limit(0), files, table, 2)
    assert (report.count(), R.stored_trips(spark, table).count(), R.stored_kpis(spark, table).count()) == (0, 0, 0)
