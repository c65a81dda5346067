"""SimHash near-duplicates through a Gray-order hierarchical index.

A fingerprint has one bit per position of its shingles' 64-bit hashes: the
majority. Documents link when few fingerprint bits differ. To find all links:

* Equal fingerprints are one entry, however many documents have them.
* The 64 bits are cut into six blocks. Fingerprints that differ in at most four
  bits agree in at least two blocks, so each entry goes to one group per pair of
  blocks, and groups are searched independently. No link is missed.
* In a group, fingerprints are sorted by Gray rank, which puts codes that differ
  in few bits side by side. Runs of them form nodes; a node holds the bits its
  members share as a mask and a pattern, and upper nodes hold what the nodes below
  share. A search descends from the top, adds up the differences to the patterns
  and leaves a whole node as soon as they exceed the limit.

Only links that join separate parts of a group are kept, at most one per entry,
and the components of these links are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.graph import connected_components, local_forest
from tripwise.llm.storage import Workspace, numbered, read
from tripwise.llm.words import BLANK_SEPARATED, Texts, joined_words, map_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Entries per lowest node of the index, and nodes per node above.
FANOUT = 8
#: Comparisons held in memory at once.
FRONTIER = 1 << 20


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the bits set in more than half of its hashes; ``first`` bounds each text's hashes.

    Eight bits are counted at once, each in a byte of its own, over runs of at most 255 hashes.
    """
    out = np.zeros(len(first) - 1, dtype=np.uint64)
    count = np.diff(first)
    some = np.flatnonzero(count)
    if not len(some):
        return out
    runs = -(-count[some] // 255)
    run_first = np.cumsum(runs) - runs
    begin = np.repeat(first[some] - 255 * run_first, runs) + 255 * np.arange(int(runs.sum()))
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        ones = np.add.reduceat(np.add.reduceat(lanes, begin).astype("<u8").view(np.uint8).reshape(-1, 8),
                               run_first, axis=0, dtype=np.int64)
        for byte in range(8):
            out[some] |= (2 * ones[:, byte] > count[some]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints_of(texts: Texts, shingle_words: int) -> np.ndarray:
    """SimHash fingerprints of lower-cased texts."""
    joined, place = joined_words(texts)  # a shingle is one slice of it
    counts = texts.counts
    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(shingles)))
    begin = np.arange(first[-1]) + np.repeat(texts.first[:-1] - first[:-1], shingles)
    end = np.minimum(begin + shingle_words, np.repeat(texts.first[1:], shingles))
    data, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[i:j], 42) for i, j in zip(place[begin].tolist(), (place[end] - 1).tolist())),
                         dtype=np.uint64, count=len(begin))
    return _majority(hashes, first)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (any columns, with ``text``) reduced to its other columns and ``fingerprint`` (long)."""

    def work(_rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        return [fingerprints_of(Texts(buffer, offsets, BLANK_SEPARATED, lower=True), shingle_words).view(np.int64)]

    return map_texts(docs, "fingerprint long", work)


def _bit_blocks(blocks: int) -> list[int]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of several groups, sorted by group and Gray rank, under levels of masked patterns.

    ``levels[0]`` are the fingerprints; a node of a higher level covers the nodes
    ``child[i]`` to ``child[i + 1]`` below it and never two groups. ``mask`` has the
    bits that all it covers share and no node above it has taken yet.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        order = np.lexsort((_gray_rank(codes), group))
        self.order, self.group, self.codes = order, group[order], codes[order]
        shared, pattern, of = np.full(len(codes), ~np.uint64(0)), self.codes, self.group
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray | None]] = []
        child = None
        while True:
            self.levels.append((shared, pattern, child))
            new = np.concatenate(([True], of[1:] != of[:-1])) if len(of) else np.zeros(0, bool)
            if new.all():
                break
            begin = np.flatnonzero(new)
            inside = np.arange(len(of)) - np.repeat(begin, np.diff(np.append(begin, len(of))))
            start = np.flatnonzero(inside % FANOUT == 0)
            child = np.append(start, len(of))
            differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[start], np.diff(child)), start)
            shared = np.bitwise_and.reduceat(shared, start) & ~differ
            pattern, of = pattern[start], of[start]
        self.top = of

    def links(self, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in sorted order of pairs of one group that differ in at most ``limit`` bits."""
        top_of = np.searchsorted(self.top, self.group)
        for begin in range(0, len(self.codes), FRONTIER // 64):
            query = np.arange(begin, min(begin + FRONTIER // 64, len(self.codes)))
            yield from self._descend(query, top_of[query], np.zeros(len(query), np.int64), len(self.levels) - 1,
                                     np.zeros(len(query), np.uint64), limit)

    def _descend(self, query, node, so_far, level, taken, limit) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shared, pattern, child = self.levels[level]
        so_far = so_far + np.bitwise_count((self.codes[query] ^ pattern[node]) & shared[node] & ~taken)
        near = so_far <= limit
        query, node, so_far = query[near], node[near], so_far[near]
        if level == 0:
            later = node > query
            yield query[later], node[later]
            return
        width = child[node + 1] - child[node]
        for part in np.array_split(np.arange(len(query)), max(1, int(width.sum()) // FRONTIER + 1)):
            if len(part):
                w = width[part]
                below = np.arange(int(w.sum())) - np.repeat(np.cumsum(w) - w, w) + np.repeat(child[node[part]], w)
                yield from self._descend(np.repeat(query[part], w), below, np.repeat(so_far[part], w), level - 1,
                                         np.repeat(shared[node[part]], w), limit)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all pairs within ``max_bits`` bits."""
    blocks = _bit_blocks(max_bits + 2)
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("pair", "bits"))
    grouped = keyed.repartition("pair", "bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        codes = table["fingerprint"].to_numpy().view(np.uint64)
        pair, bits = table["pair"].to_numpy().astype(np.int64), table["bits"].to_numpy()
        order = np.lexsort((bits, pair))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (pair[order][1:] != pair[order][:-1]) | (bits[order][1:] != bits[order][:-1])
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        index = GrayIndex(group[shared], codes[shared])
        for a, b in index.links(max_bits):
            x, y = index.codes[a].view(np.int64), index.codes[b].view(np.int64)
            keep = local_forest(x, y)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]), pa.array(y[keep])], ["a", "b"])

    return grouped.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, work: Workspace, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of ``docs`` without its text, with ``fingerprint`` (long), ``component_id`` and
    ``component``, a number of the group (columns of ``docs`` with these names are replaced).

    ``docs`` has ``doc_id`` and ``text``. Texts are lower-cased (A-Z) and split at
    blanks; a text of fewer words than a shingle is one shingle. Null and blank texts
    have fingerprint zero and link like any other. ``component_id`` is the smallest
    non-null ``doc_id`` reachable over links; rows with repeated or null ids take part
    like all others.
    """
    docs = docs.drop("fingerprint", "component", "component_id")
    prints = work.save(with_fingerprints(docs, shingle_words), "fingerprints")
    entries = work.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "entries")
    parts = connected_components(fingerprint_links(entries, max_bits), work)
    member = entries.join(parts, entries.fingerprint == parts.node, "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    member = work.save(member, "members")
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(member.join(least, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def one_per_group(docs: DataFrame, work: Workspace, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the row with the smallest ``doc_id`` stays.

    ``docs`` is a stored table; of rows with equal ids, or where no row has one, the topmost stays.
    """
    placed = numbered(docs, "_row")
    found = work.save(near_duplicates(placed.select("_row", "doc_id", "text"), work, shingle_words, max_bits)
                      .select("_row", "component", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("place")), "groups")
    first = found.groupBy("component").agg(F.min("place").alias("first"))
    copies = work.save(found.join(first, "component").where("place > first").select("_row"), "copies")
    return placed.join(copies, "_row", "left_anti").drop("_row")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents").select("doc_id", "text"), Workspace(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
