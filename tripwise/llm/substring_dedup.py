"""Remove passages that already occur earlier in a corpus: seed and extend.

Seeds are winnowed anchors. Each window of ``length`` words selects, by smallest
hash, one of the short word runs in it. Equal windows select the same run, so a
passage long enough to matter always shares a seed with its copies, while only one
run in seven is a seed. Documents meet where they share seeds; seeds that occur
once, nearly all, end there.

Around each shared seed the match is extended to both sides: window by window, as
long as the seed is the window's anchor, the ``length`` words are compared with
those around the other occurrences. Comparing them by hash with the earliest
occurrence, instead of occurrence with occurrence, keeps a passage that a million
documents share at a million comparisons. Overlapping repeated windows are one
maximal repeat, and its words are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace, numbered, read
from tripwise.llm.words import BLANK_SEPARATED, Texts, joined_words, map_texts, stretch_hashes

REPEAT_WORDS = 20
SEED_WORDS = 8


def _window_seeds(texts: Texts, hashes: np.ndarray, length: int, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first words of all windows, the seed each selects (its first word), and the runs' hashes."""
    reach = length - seed_words + 1
    last = len(hashes) - length + 1
    if last <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64)
    runs = stretch_hashes(hashes, np.arange(len(hashes) - seed_words + 1), seed_words)
    # the upper half orders by hash, the lower half holds the place: ties go to the left
    least = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    starts = np.arange(last)
    inside = starts + length <= np.repeat(texts.first[1:], texts.counts)[:last]
    return starts[inside], (least[:last] & np.uint64(0xFFFFFFFF)).astype(np.int64)[inside], runs


def seeds_of(docs: DataFrame, length: int, seed_words: int) -> DataFrame:
    """Per document (``row``) its ``seeds``: hash, first window that selects it, number of such windows."""

    def work(_rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        texts = Texts(buffer, offsets, BLANK_SEPARATED, lower=False)
        starts, seed, runs = _window_seeds(texts, texts.hashes(), length, seed_words)
        new = np.flatnonzero(np.diff(seed, prepend=-1))
        text = np.searchsorted(texts.first, starts[new], side="right") - 1
        bounds = pa.array(np.searchsorted(text, np.arange(len(texts.first))).astype(np.int32))
        parts = (runs[seed[new]].view(np.int64), (starts[new] - texts.first[text]).astype(np.int32),
                 np.diff(np.append(new, len(starts))).astype(np.int32))
        return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in parts]

    return map_texts(docs, "seed array<long>, first array<int>, windows array<int>", work)


def extended_windows(docs: DataFrame, length: int) -> DataFrame:
    """The windows around shared seeds: ``windows`` (hashes) and ``starts`` of each document,
    and in ``again`` the starts of those that occur further up in the same document.

    ``docs`` has ``text`` and ``shared``, an array of ``first, windows``.
    """

    def work(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        texts = Texts(buffer, offsets, BLANK_SEPARATED, lower=False)
        shared = rows.column(rows.schema.get_field_index("shared"))
        of = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
        flat = shared.flatten()
        first, count = flat.field("first").to_numpy().astype(np.int64), flat.field("windows").to_numpy().astype(np.int64)
        starts = np.repeat(texts.first[of] + first - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        starts.sort()
        hashes = stretch_hashes(texts.hashes(), starts, length).view(np.int64)
        text = np.searchsorted(texts.first, starts, side="right") - 1
        local = (starts - texts.first[text]).astype(np.int32)
        order = np.lexsort((local, hashes, text))
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])

        def listed(values: np.ndarray, of: np.ndarray) -> pa.Array:
            bounds = np.searchsorted(of, np.arange(len(texts.first))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

        return [listed(hashes[~again], text[~again]), listed(local[~again], text[~again]),
                listed(local[again], text[again])]

    return map_texts(docs, "windows array<long>, starts array<int>, again array<int>", work).drop("shared")


def _without_windows(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` (``text`` and ``repeats``, an array of window starts) with ``n_words, n_removed, kept_text``."""

    def work(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        texts = Texts(buffer, offsets, BLANK_SEPARATED, lower=False)
        repeats = rows.column(rows.schema.get_field_index("repeats"))
        starts = repeats.flatten().to_numpy() + np.repeat(texts.first[:-1], np.diff(repeats.offsets.to_numpy()))
        depth = np.zeros(len(texts.start) + 1, dtype=np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + length, -1)
        keep = np.cumsum(depth)[:-1] == 0
        joined, place = joined_words(texts, keep)
        kept = np.concatenate(([0], np.cumsum(keep)))[texts.first]
        data = joined.tobytes()
        text = [data[place[i] : place[j] - 1].decode() if j > i else "" for i, j in zip(kept, kept[1:])]
        return [texts.counts, texts.counts - np.diff(kept), pa.array(text, pa.string())]

    return map_texts(docs, "n_words long, n_removed long, kept_text string", work).drop("repeats")


def remove_repeats(docs: DataFrame, work: Workspace, length: int = REPEAT_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Each document without the words of windows that occur earlier: ``doc_id, n_words, n_removed, kept_text``.

    ``docs`` is a stored table with ``doc_id`` and ``text`` (it is scanned more than
    once, and rows are told apart by their place in it). Words are runs of anything
    but blanks, compared as they are. A window is ``length`` words of one document; it
    is repeated if the same words also start earlier, in a smaller ``doc_id`` or
    further up in the same document. Kept words are joined by one blank.

    Rows with equal ids count in the order of the table, null ids come last. A null
    or empty text has no words; shorter texts than a window keep all theirs.
    """
    texts = numbered(docs.select("doc_id", "text"), "row")
    order = work.save(texts.select("row", "doc_id").orderBy(F.col("doc_id").asc_nulls_last(), "row")
                      .select("row", F.monotonically_increasing_id().alias("place")), "order")

    seeds = work.save(seeds_of(texts.drop("doc_id"), length, seed_words), "seeds")
    seeds = seeds.select("row", F.explode(F.arrays_zip("seed", "first", "windows")).alias("s")).select("row", "s.*")
    several = seeds.groupBy("seed").count().where("count > 1").select("seed")
    shared = (seeds.join(several, "seed", "left_semi").groupBy("row")
              .agg(F.collect_list(F.struct("first", "windows")).alias("shared")))
    shared = work.save(shared.join(order, "row"), "shared")
    work.drop("seeds")

    windows = work.save(extended_windows(texts.drop("doc_id").join(shared, "row"), length), "windows")
    each = windows.select("row", "place", F.explode(F.arrays_zip("windows", "starts")).alias("w")).select(
        "row", "place", F.col("w.windows").alias("window"), F.col("w.starts").alias("start"))
    earliest = each.groupBy("window").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = (each.join(earliest.select("window", "earliest"), "window").where("place > earliest")
             .groupBy("row").agg(F.collect_list("start").alias("starts")))
    inside = windows.where(F.size("again") > 0).select("row", F.col("again").alias("starts"))
    repeats = later.unionByName(inside).groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("repeats"))
    repeats = work.save(repeats, "repeats")
    work.drop("windows")

    none = F.array().cast("array<int>")
    return _without_windows(texts.join(repeats, "row", "left").withColumn("repeats", F.coalesce("repeats", none)),
                            length).drop("row")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and digest of the kept text of every document."""
    kept = remove_repeats(read(spark, root, "documents").select("doc_id", "text"), Workspace(spark, "substrings"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
