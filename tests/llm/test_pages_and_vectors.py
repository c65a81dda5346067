"""Web archives by round trip, and embedding near-duplicates against all pairs."""

import base64
import gzip
import hashlib

import numpy as np
import pyarrow.fs as pafs

from tripwise.llm.embedding_dedup import closest_lattice_points, near_duplicate_vectors
from tripwise.llm.storage import Workspace
from tripwise.llm.warc import normalise_archives, read_archives, write_archives


def test_archives_return_what_was_written(spark, tmp_path):
    # pages made up for the test: a payload that looks like a record end, repeats, nulls
    made = [(3, "http://a/x y", "<p>é\r\n\r\nWARC/1.1\r\n\r\n</p>"), (1, None, "<p>same</p>"), (2, "http://b", "<p>same</p>"),
            (2, "http://b", "<p>same</p>"), (5, "http://c", None), (None, "http://d", ""), (7, "http://e", "x" * 3_000_000)]
    spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1).write.parquet(str(tmp_path / "pages"))
    work = Workspace(spark, "test")
    folder = write_archives(spark.read.parquet(str(tmp_path / "pages")), work)
    archives = normalise_archives(spark, folder, work)
    found = read_archives(archives).collect()
    page = lambda uri: uri and uri.split(":")[2]
    got = sorted((page(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, str(page(r.refers_to))) for r in found)
    first = {"<p>same</p>": "1", "": "5"}
    seen, expected = set(), []
    for i, _, html in sorted(made, key=lambda x: (x[0] is None, x[0] or 0)):
        data = (html or "").encode()
        again = data in seen
        seen.add(data)
        expected.append((str(i or ""), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if again else "response", first[html or ""] if again else "None"))
    assert got == sorted(expected)
    for path in [r.path for r in archives.collect()]:  # each indexed member inflates alone to a whole record
        files, name = pafs.FileSystem.from_uri(path)
        data = files.open_input_stream(name, compression=None).read()
        for line in files.open_input_stream(f"{name}.index", compression=None).read().splitlines():
            at, size = map(int, line.split())
            assert gzip.decompress(data[at : at + size]).startswith(b"WARC/1.1\r\n")


def test_lattice_points_are_the_closest():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    point = closest_lattice_points(x)
    assert np.all(point.sum(axis=1) % 2 == 0) and np.all(np.isin(np.abs(2 * point - np.rint(2 * point)), 0))
    assert ((x - point) ** 2).sum(axis=1).max() <= 1 + 1e-9  # the lattice's covering radius is 1


def test_vectors_link_as_by_comparing_all(spark, tmp_path):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    rows = [v + rng.normal(scale=s, size=32) for v in base for s in (0, 0.1, 0.25, 0.4)] + [base[0], base[0] * 3, base[1]]
    made = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] + [1.0] * 31), (None, made[0][1]), made[5]]
    spark.createDataFrame(made + odd, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    found = near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v")), Workspace(spark, "test")).collect()
    usable = made + odd[-2:]
    unit = np.array([v for _, v in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    linked = {}
    for (i, _), n in zip(usable, near.sum(axis=1) - 1):
        linked.setdefault(i, int(n))
    assert len(found) == len(made) + len(odd)
    got = {r.vec_id: r.n_links for r in found}
    assert all(got[i] <= n for i, n in linked.items())
    assert sum(got[i] for i in linked) >= 0.95 * sum(linked.values())
    assert all(r.n_links == 0 and r.kept and r.component_id == r.vec_id for r in found if r.vec_id and r.vec_id >= 900)
    assert {r.component_id for r in found if r.vec_id in (0, 160, 161)} == {0}


def test_vectors_of_one_group_meet_across_batches_and_nothing_is_broadcast(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 16))
    made = [(i, [float(x) for x in base[i % 6] + rng.normal(scale=0.01, size=16)]) for i in range(60)]
    spark.createDataFrame(made, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "v"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        found = near_duplicate_vectors(spark.read.parquet(str(tmp_path / "v")), Workspace(spark, "test"))
        assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(i, 9, i % 6) for i in range(60)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # a table with a row for each vector would pass through the driver's memory
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
