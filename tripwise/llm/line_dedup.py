"""Delete repeated runs of lines with a suffix array over line ids.

Each document is a sequence of line ids. Prefix doubling ranks the suffixes of all
sequences: ranks of one line are known, and the rank over 2n lines follows from those
over n lines at a position and n lines further on. Ranks keep the suffixes' order, so
equal ranks are an interval of the suffix array with a common prefix of that length.
Suffixes whose rank no other one shares cannot begin a repeated run and drop out, so
each step works on repeated text only.

A repeated run counts when it holds enough words. For each line, the shortest run
from it and the shortest run up to it with that many words depend on the text alone;
together these runs cover every maximal repeated run. Where such a run also stands
earlier in the corpus, its lines are deleted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace, numbered, read
from tripwise.llm.words import BLANK_SEPARATED, Texts, byte_table, map_texts

MIN_WORDS = 20
_LINES = byte_table(b"\n")


def _lines(buffer: np.ndarray, offsets: np.ndarray) -> tuple[Texts, np.ndarray, np.ndarray]:
    """The lines with words in them, their word counts, and each text's first such line."""
    lines = Texts(buffer, offsets, _LINES, lower=False)
    words = Texts(buffer, offsets, BLANK_SEPARATED, lower=False)
    count = np.searchsorted(words.start, lines.end) - np.searchsorted(words.start, lines.start)
    first = np.concatenate(([0], np.cumsum(count > 0)))[lines.first]
    lines.start, lines.end = lines.start[count > 0], lines.end[count > 0]
    return lines, count[count > 0], first


def line_sequences(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with, instead of ``text``, one entry per line with words in it: its hash ``line`` and
    the number of lines in the shortest run ``ahead`` from it, and ``back`` to it, with
    ``min_words`` words (0 if there is none)."""

    def work(_rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        lines, count, first = _lines(buffer, offsets)
        upto = np.concatenate(([0], np.cumsum(count)))
        size = np.diff(first)
        end = np.searchsorted(upto, upto[:-1] + min_words)
        begin = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
        place = np.arange(len(count))
        ahead = np.where(end <= np.repeat(first[1:], size), end - place, 0)
        back = np.where(begin >= np.repeat(first[:-1], size), place + 1 - begin, 0)
        bounds = pa.array(first.astype(np.int32))
        return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in
                (lines.hashes().view(np.int64), ahead.astype(np.int32), back.astype(np.int32))]

    return map_texts(docs, "line array<long>, ahead array<int>, back array<int>", work)


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share ``keys`` with others, with ``rank``, which has the order of the keys."""
    groups = (suffixes.groupBy(*keys).count().where("count > 1").orderBy(*keys)
              .select(*keys, F.monotonically_increasing_id().alias("rank")))
    return suffixes.join(groups, keys).select("row", "at", "rank")


def repeated_runs(sequences: DataFrame, work: Workspace, min_words: int) -> DataFrame:
    """Runs of lines that also stand earlier: ``row, at, size``; ``sequences`` has ``row, place`` and the
    arrays of :func:`line_sequences`. Earlier is a smaller ``place``, or further up in the same text."""
    lines = sequences.select("row", "place", F.posexplode(F.arrays_zip("line", "ahead", "back")).alias("at", "l"))
    lines = lines.select("row", "place", "at", "l.*")
    ranks = work.save(_ranked(lines, ["line"]), "ranks-1")
    runs = work.save(lines.join(ranks, ["row", "at"], "left_semi").select(
        "row", "place", F.explode(F.array(
            F.struct("at", F.col("ahead").alias("size")),
            F.struct((F.col("at") + 1 - F.col("back")).alias("at"), F.col("back").alias("size")))).alias("r"))
        .select("row", "place", "r.*").where("size > 0").distinct(), "runs")

    repeats, size = None, 1
    while size <= min_words:  # a line has a word at least, so no shortest run has more lines
        # a run of up to twice the size is known by the ranks of its first and its last lines
        later = ranks.select("row", F.col("at").alias("last_at"), F.col("rank").alias("last"))
        named = (runs.where((F.col("size") >= size) & (F.col("size") < 2 * size))
                 .join(ranks, ["row", "at"]).withColumn("last_at", F.col("at") + F.col("size") - size)
                 .join(later, ["row", "last_at"]).drop("last_at"))
        key = ["size", "rank", "last"]
        first = named.groupBy(*key).agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1")
        again = named.join(first, key)
        # within the earliest document, all but the topmost are repeats too
        top = (again.where("place = first_place").groupBy(*key).agg(F.min("at").alias("top")))
        # stored size by size, so that the joins of only one are under way at a time
        found = work.save(again.join(top, key).where("place > first_place or at > top").select("row", "at", "size"),
                          f"repeats-{size}")
        repeats = found if repeats is None else repeats.unionByName(found)
        ahead = ranks.select("row", (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
        pairs = ranks.withColumnRenamed("rank", "this").join(ahead, ["row", "at"])
        size *= 2
        if size <= min_words:
            ranks = work.save(_ranked(pairs, ["this", "next"]), f"ranks-{size}")
    return repeats


def remove_repeated_lines(docs: DataFrame, work: Workspace, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``n_lines`` and
    ``n_deleted`` (columns of ``docs`` with these names are replaced).

    ``docs`` is a stored table with ``doc_id`` and ``text``; rows are told apart by their
    place in it. A run is some consecutive lines of one document, blank lines aside, with
    ``min_words`` words or more; it is a copy if the same lines also stand in a smaller
    ``doc_id`` or further up. Lines are equal if their bytes are. Blank lines stay.

    Rows with equal ids count in the order of the table and null ids come last. A null text
    stays null, an empty one empty; a text all of whose lines are copies becomes empty.
    """
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_deleted")]
    texts = numbered(docs.select(F.struct(*own).alias("doc"), "text"), "row")
    order = work.save(texts.select("row", "doc.doc_id").orderBy(F.col("doc_id").asc_nulls_last(), "row")
                      .select("row", F.monotonically_increasing_id().alias("place")), "order")
    sequences = work.save(line_sequences(texts.drop("doc"), min_words).join(order, "row"), "sequences")
    runs = repeated_runs(sequences, work, min_words).groupBy("row").agg(
        F.collect_set(F.struct("at", "size")).alias("runs"))
    runs = work.save(runs, "repeats")
    work.drop("sequences")

    def cut(rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        lines, _, first = _lines(buffer, offsets)
        runs = rows.column(rows.schema.get_field_index("runs"))
        flat = runs.flatten()
        at = flat.field("at").to_numpy() + np.repeat(first[:-1], np.diff(runs.offsets.to_numpy()))
        depth = np.zeros(len(lines.start) + 1, dtype=np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + flat.field("size").to_numpy(), -1)
        gone = np.cumsum(depth)[:-1] > 0
        deleted = np.diff(np.concatenate(([0], np.cumsum(gone)))[first])
        null = rows.column(rows.schema.get_field_index("is_null")).to_numpy(zero_copy_only=False)
        kept: list[str | None] = []
        for i in range(len(deleted)):
            text = buffer[offsets[i] : offsets[i + 1]].tobytes()
            if deleted[i]:
                copies = iter(gone[first[i] : first[i + 1]].tolist())
                text = b"\n".join(line for line in text.split(b"\n") if not (line.strip() and next(copies)))
            kept.append(None if null[i] else text.decode())
        return [pa.array(kept, pa.string()), np.diff(first), deleted]

    none = F.array().cast("array<struct<at:int,size:int>>")
    # the runs grow with the corpus, so they are never broadcast
    joined = texts.join(runs.hint("merge"), "row", "left").select(
        "doc", "text", F.col("text").isNull().alias("is_null"), F.coalesce("runs", none).alias("runs"))
    return map_texts(joined, "kept string, n_lines long, n_deleted long", cut).select(
        *[F.col("doc")[c].alias(c) if c != "text" else F.col("kept").alias("text")
          for c in docs.columns if c not in ("n_lines", "n_deleted")], "n_lines", "n_deleted")


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return remove_repeated_lines(read(spark, root, "documents"), Workspace(spark, "lines"))
