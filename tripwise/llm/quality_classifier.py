"""Score documents for quality by co-training two classifiers.

Few documents have labels. Two logistic models look at a document from different sides:
the text model sees which words it contains, the page model its language, source, size
and layout. In each round, each model labels the unlabelled documents of which it is sure,
and the other learns from these labels as well. In the end both are calibrated and combined
on labelled documents that neither has learnt from, and score every document.

All unlabelled documents take part in every round: Spark's tasks label them and sum, for
each feature, how the other model should change. Between rounds, one task fits both models
on a bounded sample of the labelled documents for some seconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.decontamination import WORD_BYTES
from tripwise.llm.storage import Workspace, read
from tripwise.llm.words import BLANK_SEPARATED, Texts, byte_table, map_texts, mix, pieces

#: The most labelled documents to fit on.
MAX_LABELLED = 16_000
ROUNDS = 3
#: A model passes on the labels that are right with at least this chance.
SURE = 0.98
#: Documents with at least this chance of being good are accepted.
MIN_SCORE = 0.7
_TEXT_BITS, _PAGE_BITS = 18, 12
_EPOCHS = 10
#: Bytes of a word's beginning.
_BEGINNINGS = (4, 5)


class Examples(NamedTuple):
    """Binary features of some documents: ``index`` holds all of them, ``first`` where each one's begin."""

    index: np.ndarray
    first: np.ndarray

    def take(self, which: np.ndarray) -> Examples:
        size = np.diff(self.first)[which]
        first = np.concatenate(([0], np.cumsum(size)))
        return Examples(self.index[np.arange(first[-1]) + np.repeat(self.first[which] - first[:-1], size)], first)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0.0], np.cumsum(weights[self.index], dtype=np.float64)))[self.first])

    def scores(self, weights: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Log odds of some documents, a few at a time."""
        parts = np.array_split(which, len(which) // 256 + 1)
        return np.concatenate([self.take(part).sums(weights) for part in parts]) + weights[-1]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Plain sorting takes a tenth of the time of ``np.unique``, which hashes first."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _text_features(buffer: np.ndarray, offsets: np.ndarray) -> Examples:
    """The distinct words of each text and their beginnings, which inflected forms share."""
    texts = Texts(buffer, offsets, WORD_BYTES, lower=True)
    text = texts.text_of_word() << _TEXT_BITS
    both = _distinct(np.concatenate([text | (texts.hashes(part) >> np.uint64(64 - _TEXT_BITS)).astype(np.int64)
                                     for part in (None, *_BEGINNINGS)]))
    first = np.searchsorted(both >> _TEXT_BITS, np.arange(len(offsets)))
    return Examples((both & ((1 << _TEXT_BITS) - 1)).astype(np.int32), first)


_CAPITALS, _DIGITS = ~byte_table(range(65, 91)), ~byte_table(range(48, 58))
_SYMBOLS = ~byte_table(bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"))


def _page_features(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> Examples:
    """Language, source, size and layout, each as one of some classes."""

    def total(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))

    texts = Texts(buffer, offsets, BLANK_SEPARATED, lower=True)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(texts.counts, 1)
    word = texts.hashes() >> np.uint64(32)
    distinct = _distinct(texts.text_of_word().astype(np.uint64) << np.uint64(32) | word) >> np.uint64(32)
    distinct = np.bincount(distinct.astype(np.int64), minlength=len(size))
    lines = total(buffer == 10) + 1
    steps = [np.log2(size), 2 * np.log2(words / lines), 20 * total(_CAPITALS[buffer]) / size, 20 * total(_DIGITS[buffer]) / size,
             40 * total(_SYMBOLS[buffer]) / size, size / words, 3 * np.log2(words / np.maximum(distinct, 1))]
    columns = [s.astype(np.int64) for s in steps]
    for name in ("lang", "source"):
        values = rows.column(rows.schema.get_field_index(name)).dictionary_encode()
        known = np.array([int.from_bytes((v or "").encode()[:7], "little") for v in values.dictionary.to_pylist()] + [-1])
        columns.append(known[values.indices.fill_null(len(known) - 1).to_numpy()])
    salted = np.stack(columns, axis=1).astype(np.uint64) + (np.arange(len(columns), dtype=np.uint64) << np.uint64(56))
    index = (mix(salted) >> np.uint64(64 - _PAGE_BITS)).astype(np.int32)
    return Examples(index.ravel(), np.arange(len(size) + 1) * index.shape[1])


def _fit(examples: Examples, which: np.ndarray, good: np.ndarray, weights: np.ndarray, epochs: int) -> np.ndarray:
    """Weights of a logistic model of the documents ``which`` (the last weight is the constant), by adaptive
    gradient steps from ``weights``."""
    weights, seen = weights.copy(), np.full(len(weights), 1e-6)
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(good)), len(good) // 256 + 1):
            part = examples.take(which[batch])
            size = np.diff(part.first)
            error = 1 / (1 + np.exp(-np.clip(part.sums(weights) + weights[-1], -30, 30))) - good[batch]
            slope = np.bincount(part.index, np.repeat(error / len(batch), size), len(weights))
            slope[-1] = error.mean()
            used = np.flatnonzero(slope)
            slope = slope[used] + 1e-6 * weights[used]
            seen[used] += slope**2
            weights[used] -= 0.1 * slope / np.sqrt(seen[used])
    return weights


def _calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights (the last is the constant) that turn rows of scores into log odds, by Newton steps."""
    x = np.column_stack((scores, np.ones(len(good))))
    w = np.zeros(x.shape[1])
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(len(w)), x.T @ (p - target) + 1e-3 * w)
    return w


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class QualityModel(NamedTuple):
    """Weights of both models, of what turns each one's scores into log odds (``alone``), and of both ``combined``."""

    text: np.ndarray
    page: np.ndarray
    alone: np.ndarray
    combined: np.ndarray

    def chances(self, text: Examples, page: Examples) -> np.ndarray:
        scores = np.column_stack((text.sums(self.text) + self.text[-1], page.sums(self.page) + self.page[-1]))
        return 1 / (1 + np.exp(-np.clip(scores @ self.combined[:-1] + self.combined[-1], -30, 30)))


def fit_labelled(text: Examples, page: Examples, good: np.ndarray, start: QualityModel | None = None) -> QualityModel:
    """Fit both models on labelled documents, from the weights of ``start`` if there are any; each fifth is held out
    to calibrate them."""
    views, every = (text, page), np.arange(len(good))
    held, learnt = every[::5], every[every % 5 > 0]
    models = start[:2] if start else (np.zeros((1 << _TEXT_BITS) + 1), np.zeros((1 << _PAGE_BITS) + 1))
    models = [_fit(view, learnt, good[learnt], m, 2 if start else _EPOCHS) for view, m in zip(views, models)]
    scores = np.column_stack([view.scores(m, held) for view, m in zip(views, models)])
    alone = np.concatenate([_calibrate(scores[:, i : i + 1], good[held]) for i in range(2)])
    return QualityModel(*models, alone, _calibrate(scores, good[held]))


def lessons(model: QualityModel, text: Examples, page: Examples, sure: float = SURE) -> list[np.ndarray]:
    """What each model can learn from the labels of which the other is sure.

    For the text model and then for the page model: per weight, the sum of errors of the documents with that
    feature, and the sum of these documents' sizes, which bounds how far the weight may move.
    """
    views = text, page
    scores = [view.sums(m) + m[-1] for view, m in zip(views, model)]
    found = []
    for i, view in enumerate(views):
        other = _chance(scores[1 - i] * model.alone[2 - 2 * i] + model.alone[3 - 2 * i])
        told = np.flatnonzero((other >= sure) | (other <= 1 - sure))
        part, error = view.take(told), _chance(scores[i][told]) - (other[told] > 0.5)
        size = np.diff(part.first)
        for value in (error, size + 1.0):
            found.append(np.bincount(part.index, np.repeat(value, size), len(model[i])).astype(float))
            found[-1][-1] = value.sum()
    return found


def learn_from_unlabelled(docs: DataFrame, model: QualityModel) -> QualityModel:
    """Move both models one step towards the labels that the other gives to ``docs``.

    The step minimises an upper bound of the loss over all these documents, in which every weight stands
    alone, so sums per weight are enough and the loss never grows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, buffer, offsets in pieces(batch):
                new = lessons(shared.value, _text_features(buffer, offsets), _page_features(rows, buffer, offsets))
                total = new if total is None else [np.add(a, b, out=a) for a, b in zip(total, new)]
        for i in range(2 if total else 0):
            error, size = total[2 * i : 2 * i + 2]
            used = np.flatnonzero(size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), i)), pa.array(used), pa.array(error[used]),
                                              pa.array(size[used])], ["model", "weight", "error", "size"])

    # at most a row per weight comes to the driver
    steps = (docs.mapInArrow(run, "model long, weight long, error double, size double").groupBy("model", "weight")
             .agg((4 * F.sum("error") / F.sum("size")).alias("step")).toArrow())
    which, weight, step = (steps[c].to_numpy() for c in ("model", "weight", "step"))
    moved = [m.copy() for m in model[:2]]
    for i, m in enumerate(moved):
        m[weight[which == i]] -= step[which == i]
    return model._replace(text=moved[0], page=moved[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, rounds: int = ROUNDS) -> QualityModel:
    """Co-train on ``docs`` (``doc_id, text, lang, source``) and ``labels`` (``doc_id, quality, toxic``).

    A document is good if its quality is 1 and it is not toxic. Labels that are null or
    lack a document count for nothing; of repeated labels the worst holds. Labelled documents
    beyond ``max_labelled`` take part as unlabelled ones.
    """
    good = F.min(F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")))
    known = labels.groupBy("doc_id").agg(good.alias("label")).where("label is not null")
    sample = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(max_labelled)

    def work(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        views = _text_features(buffer, offsets), _page_features(rows, buffer, offsets)
        return [pa.ListArray.from_arrays(pa.array(v.first.astype(np.int32)), pa.array(v.index)) for v in views]

    # the sample's bound bounds the broadcasts
    docs = docs.select("doc_id", "text", "lang", "source")
    examples = map_texts(docs.join(F.broadcast(sample), "doc_id"), "words array<int>, page array<int>", work)
    examples = Workspace(docs.sparkSession, "quality").save(examples.select("doc_id", "label", "words", "page"), "examples")
    unlabelled = docs.join(F.broadcast(examples.select("doc_id").distinct()), "doc_id", "left_anti")

    def fitted(start: QualityModel | None) -> QualityModel | None:
        shared = docs.sparkSession.sparkContext.broadcast(start)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            found = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks()
            views = []
            for name in ("words", "page"):
                lists = pa.concat_arrays(found[name].chunks or [pa.array([], pa.list_(pa.int32()))])
                views.append(Examples(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(np.diff(lists.offsets.to_numpy()))))))
            model = fit_labelled(*views, found["label"].to_numpy().astype(float), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([weights]) for weights in model], QualityModel._fields)

        # only the weights come to the driver
        schema = ", ".join(f"{name} array<double>" for name in QualityModel._fields)
        models = examples.repartition(1).mapInArrow(fit, schema).toArrow()
        return QualityModel(*[models[name][0].values.to_numpy() for name in QualityModel._fields]) if len(models) else None

    model = fitted(None)
    if model is None:  # nothing to learn from: every document is as good as any
        return QualityModel(np.zeros((1 << _TEXT_BITS) + 1), np.zeros((1 << _PAGE_BITS) + 1), np.zeros(4), np.array([0.0, 0.0, 30.0]))
    for _ in range(rounds):
        model = fitted(learn_from_unlabelled(unlabelled, model))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``quality_score``, the chance that the document is good, and ``accepted``
    (columns of ``docs`` with these names are replaced).

    ``docs`` has ``doc_id, text, lang, source``. A null text is scored as an empty one;
    null languages and sources are values of their own. Without any label all are accepted.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    def work(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        chance = model.value.chances(_text_features(buffer, offsets), _page_features(rows, buffer, offsets))
        return [chance, chance >= min_score]

    own = [c for c in docs.columns if c not in ("quality_score", "accepted")]
    scored = map_texts(docs.select(F.struct(*own).alias("_doc"), "text", "lang", "source"),
                       "quality_score double, accepted boolean", work)
    return scored.select("_doc.*", "quality_score", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return score_quality(docs, read(spark, root, "labels")).select("doc_id", "lang", "source", "quality_score", "accepted")
