"""Hard negatives against a brute-force version, on small rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.llm import hard_negatives as module
from tripwise.llm.hard_negatives import hard_negatives, packed_products
from tripwise.llm.storage import Workspace

SCHEMA = "vec_id long, label int, embedding array<double>, score string, row string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        others = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable
                        if j != i and len(w) == len(v))
        for p, j, _ in [x for x in others if x[2] == label][:5]:
            near = [x for x in others if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out += [(i, j, rank, n, -p, -q) for rank, (q, n, _) in enumerate(near, 1)]
    return sorted(out)


def made_up_vectors(count, scale=0.3):
    rng = random.Random(3)
    centres = [[rng.gauss(0, scale) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, scale / 3) for x in rng.choice(centres)], "s", "r")
            for i in range(count)]
    rows += [(count + i, i % 2, rows[5][2], "s", "r") for i in range(40)]  # equal vectors: ties
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6, [1.0, 2.0], [1.0, 1.5], [0.9, 2.0]]
    return rows + [(1000 + i, i % 2, v, None, None) for i, v in enumerate(odd)] + [
        (2000, None, rows[0][2], "s", "r"), (None, 1, rows[0][2], "s", "r")]


@pytest.mark.parametrize("scale", [0.3, 1e5])
def test_equals_brute_force(spark, scale, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_COMPONENTS", 100)  # several blocks of anchors
    monkeypatch.setattr(module, "SCORES", 700)
    rows = made_up_vectors(150, scale)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0,
                           Workspace(spark, "test"))
    assert found.columns == COLUMNS
    expected = brute_force(rows, 10)
    assert expected
    assert sorted(map(tuple, found.collect())) == expected


def test_scores_beyond_a_long_are_all_alike(spark):
    rows = [(i, i % 2, [1e300 * (1 + i), 1.0], None, None) for i in range(30)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, Workspace(spark, "test"))
    assert found.count() == 0


def test_repeated_rows_count_once_and_empty_tables_stay_empty(spark):
    rows = made_up_vectors(60)
    table = spark.createDataFrame(rows + rows, SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, Workspace(spark, "test"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0, Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 10**6, 10**9])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-largest, largest + 1, (7, 9)), rng.integers(-largest, largest + 1, (23, 9))
    expected = a.astype(object) @ b.astype(object).T
    assert (packed_products(a.astype(float), b.astype(float)) == np.clip(expected, -(2**62), 2**62)).all()
