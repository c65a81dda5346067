"""Hard negatives for contrastive training: close vectors of another label.

Scores are inner products of whole numbers, so that every machine ranks alike and ties
are real. They come from Kronecker-packed products: a bias makes all components
non-negative, the same component of several candidates goes into separate fields of one
wide integer, and one multiplication with an anchor's component serves all of them. The
fields are wide enough for the whole sum, so none spills into the next, and the exact
scores are read from them after taking the biases off. The wide integers stay below
2**53 and are held in doubles, which hardware multiplies exactly and fastest; larger
vectors use integers of any size.

The anchors are a stated query set. They are sent to all rows in blocks of bounded size,
and each task keeps only the best rows it has met for every anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive's score.
PERCENT = (50, 95)
#: Vector components in a broadcast block of anchors, and scores worked on at once.
BLOCK_COMPONENTS = 1 << 22
SCORES = 1 << 22
#: Scores end here.
_LEAST, _MOST = -(1 << 62), 1 << 62


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)``, exactly: as doubles, or as Python integers where doubles end."""
    if not x.size or np.abs(x).max() < (1 << 52) / SCALE:
        return np.floor(x * SCALE)
    exact = [int(v) * SCALE if abs(v) >= 1 << 52 else math.floor(v * SCALE) for v in x.ravel().tolist()]
    return np.array(exact, dtype=object).reshape(x.shape)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor (whole numbers, one per line) with each row, as 64-bit integers.

    A score beyond 2**62, or below its negative, becomes that.
    """
    bias = max(int(np.abs(anchors).max()), int(np.abs(rows).max()))
    size = anchors.shape[1]
    width = max(1, (4 * size * bias * bias).bit_length())
    fields = max(1, 53 // width)
    if width > 53:
        anchors, rows = (np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape) for x in (anchors, rows))
    padded = np.concatenate((rows + bias, np.zeros((-len(rows) % fields, size), dtype=rows.dtype)))
    wide = sum(padded[field::fields] * (1 << width * field) for field in range(fields))
    total = (anchors + bias) @ wide.T
    shift = bias * anchors.sum(axis=1)[:, None] + (bias * rows.sum(axis=1) + size * bias * bias)[None]
    if width > 53:
        return np.clip(total - shift, _LEAST, _MOST).astype(np.int64)
    total = total.astype(np.int64)
    out = np.empty((len(anchors), len(padded)), dtype=np.int64)
    for field in range(fields):
        out[:, field::fields] = total >> width * field & (1 << width) - 1
    return out[:, : len(rows)] - shift.astype(np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(slot: np.ndarray, score: np.ndarray, other: np.ndarray, keep: int) -> np.ndarray:
    """Positions of each slot's first ``keep`` entries: higher scores first, then smaller ids."""
    order = np.lexsort((other, -score, slot))
    first = np.flatnonzero(np.diff(slot[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < keep]


class _Search:
    """The best rows so far for some anchors of equal vector length, each with score windows."""

    def __init__(self, table: pa.Table, same_label: bool, keep: int):
        self.same_label, self.keep = same_label, keep
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = whole_numbers(_vectors(table["embedding"].combine_chunks()))
        windows = table["windows"].to_pylist()
        self.slots = max(map(len, windows))
        self.low, self.high = np.full((2, len(windows), self.slots), _MOST)
        self.high[:] = _LEAST
        self.keys = np.zeros_like(self.low)
        for i, row in enumerate(windows):
            for j, window in enumerate(row):
                self.keys[i, j], self.low[i, j], self.high[i, j] = window["key"], window["low"], window["high"]
        self.found = np.zeros((3, 0), dtype=np.int64)  # slot, score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, SCORES // len(ids))
        found = [self.found]
        for a in range(0, len(self.ids), step):
            part = slice(a, a + step)
            scores = packed_products(self.vectors[part], vectors)
            fits = (self.labels[part, None] == labels) == self.same_label
            fits &= self.ids[part, None] != ids
            fits &= (scores >= self.low[part].min(axis=1)[:, None]) & (scores <= self.high[part].max(axis=1)[:, None])
            anchor, row = np.nonzero(fits)
            score = scores[anchor, row]
            for j in range(self.slots):
                inside = (score >= self.low[a + anchor, j]) & (score <= self.high[a + anchor, j])
                entries = np.stack(((a + anchor[inside]) * self.slots + j, score[inside], ids[row[inside]]))
                found.append(entries[:, _best(*entries, self.keep)])
        found = np.concatenate(found, axis=1)
        self.found = found[:, _best(*found, self.keep)]
        # rows below the last of a full list need not be looked at again
        slot, count = np.unique(self.found[0], return_counts=True)
        full = count == self.keep
        last = self.found[1, np.cumsum(count)[full] - 1]
        self.low.reshape(-1)[slot[full]] = last

    def result(self) -> list[np.ndarray]:
        slot, score, other = self.found
        return [self.ids[slot // self.slots], self.keys.reshape(-1)[slot], other, score]


def _best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """For each anchor and window, the first ``keep`` rows of the same or of another label:
    ``anchor_id, key, other_id, score, place``.

    ``anchors`` has ``vec_id, label, embedding`` and ``windows``, an array of ``key, low, high``.
    """
    context = rows.sparkSession.sparkContext
    schema = "anchor_id long, key long, other_id long, score long"
    components = anchors.agg(F.sum(F.size("embedding"))).first()[0] or 0
    blocks = -(-components // BLOCK_COMPONENTS) or 1
    parts = []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = context.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table = shared.value
            sizes = np.array([len(x) for x in table["embedding"]], dtype=np.int64)
            searches = {n: _Search(table.filter(pa.array(sizes == n)), same_label, keep) for n in set(sizes.tolist())}
            for batch in batches:
                size = np.diff(batch.column("embedding").offsets.to_numpy())
                for n in set(size.tolist()) & searches.keys():
                    part = batch.filter(pa.array(size == n))
                    searches[n].add(part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                                    whole_numbers(_vectors(part.column("embedding"))))
            for search in searches.values():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in search.result()],
                                                 ["anchor_id", "key", "other_id", "score"])

        parts.append(rows.mapInArrow(run, schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    place = F.expr("row_number() over (partition by anchor_id, key order by score desc, other_id)")
    return found.withColumn("place", place).where(F.col("place") <= keep)


def _percent(score: Column, percent: int) -> Column:
    """``floor(score * percent / 100)`` without leaving the range of a long."""
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * percent + F.floor(rest * percent / 100)


def hard_negatives(vectors: DataFrame, is_anchor: Column, work: Workspace, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, percent: tuple[int, int] = PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label that are not too close.

    ``vectors`` has ``vec_id, label`` and ``embedding``; other columns are ignored. An
    anchor's positives are the first ``positives`` other rows of its label, by score and
    then by smaller id. A negative scores at least ``percent[0]`` and at most ``percent[1]``
    percent of the positive's score: closer ones are probably mislabelled. Returns
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows with a null id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part. Rows that repeat an id count once, as the one with
    the smallest label, then vector. Vectors of different lengths are never compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = work.save(usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                     .select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(_LEAST).cast("long").alias("low"),
                             F.lit(_MOST).cast("long").alias("high")))
    near = work.save(_best_rows(rows, anchors.withColumn("windows", whole), True, positives), "positives")
    score = F.col("score")
    window = F.struct(F.col("other_id").alias("key"), (-_percent(-score, percent[0])).alias("low"),
                      _percent(score, percent[1]).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    far = _best_rows(rows, anchors.join(windows, "vec_id"), False, negatives)
    scores = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.withColumnRenamed("key", "positive_id").join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
