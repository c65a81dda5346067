"""Align the tokens of two tokenizers and count which pairs go together.

To move what was learnt with one tokenizer to another, it helps to know which tokens of
the one cover the same bytes as which of the other, and how often. Both tokenizers cut a
text's bytes; where both cut at the same byte, a group ends, and every token of the one in
a group is linked with every token of the other.

The distinct linked pairs are numbered without gaps by a minimal perfect hash function.
It takes about three bits a pair, is built slice by slice in tasks, and turns corpus counts
into plain vectors: tasks add up dense vectors indexed by hash, and the vectors are summed
in a tree. The pairs themselves are kept at their hashes, so every lookup is verified. A
second pass looks up the counts of each document's pairs, which are kept from its alignment. Pairs are
handled in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.llm.storage import BATCH_BYTES, Workspace, read, setting
from tripwise.llm.words import mix, pieces

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs in a slice of the hash function, on average, and slices in memory at once.
SLICE_PAIRS = 1 << 13
BLOCK_SLICES = 1 << 8
#: Count vectors of one slice that are summed together first.
FAN_IN = 64
#: Links worked on at once, and distinct texts between blanks whose tokens a task remembers.
LINKS = 1 << 18
REMEMBERED = 1 << 18
#: Such texts that are encoded together.
TOGETHER = 1 << 8
#: Bytes of texts or tokens that Spark hands to a task's Python worker at once; both sides hold such a batch in memory.
BYTES_AT_ONCE = 4 << 20
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"


# --- tokens ---


#: How byte-level tokenizers part a text before they merge bytes: short endings, words, numbers, signs and blanks.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_entries(model: bytes) -> list[bytes]:
    """The bytes of each entry of a byte-level tokenizer's file, by id.

    Printable Latin characters stand for their own byte, those from U+0100 on for the other bytes.
    """
    settings = json.loads(model)
    if settings["model"]["type"] != "BPE" or settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    vocabulary = settings["model"]["vocab"]
    merged = [vocabulary["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in settings["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges are not in the order of ids")
    special = {entry["content"] for entry in settings["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    entries = {i: bytes(byte_of[c] for c in entry) for entry, i in vocabulary.items() if entry not in special}
    return [entries.get(i, b"") for i in range(max(entries) + 1)]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``length`` of them, one range after the other."""
    return np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)


class Vocabularies:
    """Byte lengths of both tokenizers' entries; a pair of ids is one number, its ``key``."""

    def __init__(self, a_bytes: list[bytes], b_bytes: list[bytes]):
        self.lengths = self.a_length, self.b_length = tuple(np.array([*map(len, x)]) for x in (a_bytes, b_bytes))

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where groups begin among the tokens ``a`` and ``b`` of the same bytes, with the ends of both."""
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        return tuple(np.concatenate(([0], np.searchsorted(x, ends, side="right"))) for x in (a_end, b_end))

    def links(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All links of a batch, as rows and keys, in order of rows and at most about ``LINKS`` at a time."""
        size = np.cumsum(batch.column("a").value_lengths().to_numpy())
        start = 0
        while start < len(batch):  # as many rows at once as have so many tokens, or one
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + LINKS // 2, side="right")))
            yield from self._links(start, batch.column("a").slice(start, end - start), batch.column("b").slice(start, end - start))
            start = end

    def _links(self, start: int, a: pa.ListArray, b: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row = start + np.repeat(np.arange(len(a)), a.value_lengths().to_numpy())
        a, b = (x.flatten().to_numpy().astype(np.int64) for x in (a, b))
        a_cut, b_cut = self.cuts(a, b)
        group = np.repeat(np.arange(len(a_cut) - 1), np.diff(a_cut))
        first, width = b_cut[group], np.diff(b_cut)[group]
        total = np.concatenate(([0], np.cumsum(width)))
        i = 0
        while i < len(a):
            k = max(i + 1, int(np.searchsorted(total, total[i] + LINKS, side="right")) - 1)
            part = np.repeat(np.arange(i, k), width[i:k])
            yield row[part], a[part] * len(self.b_length) + b[_ranges(first[i:k], width[i:k])]
            i = k

    def pairs(self, batch: pa.RecordBatch) -> list[pa.ListArray]:
        """The keys in each row of a batch, once a row and in order, and how many links each has there."""
        size = len(self.a_length) * len(self.b_length)
        found = [(np.zeros(0, dtype=np.int64),) * 2]  # rows and keys as one number, and links
        for row, key in self.links(batch):
            # the last row may go on in the next part
            codes, counts = map(np.concatenate, zip(found.pop(), np.unique(row * size + key, return_counts=True)))
            order = np.argsort(codes, kind="stable")
            codes, counts = codes[order], counts[order]
            new = np.flatnonzero(np.diff(codes, prepend=-1))
            codes, counts = codes[new], np.add.reduceat(counts, new)
            done = np.searchsorted(codes, row[-1] * size)
            found += (codes[:done], counts[:done]), (codes[done:], counts[done:])
        codes, counts = map(np.concatenate, zip(*found))
        first = pa.array(np.searchsorted(codes, np.arange(len(batch) + 1) * size).astype(np.int32))
        return [pa.ListArray.from_arrays(first, pa.array(x)) for x in (codes % size, counts)]


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) that see the same text, which begins with a blank."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken

        entries = byte_level_entries(byte_level)
        ranks = {entry: i for i, entry in enumerate(entries) if entry}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes = entries, [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.b.vocab_size()) for piece in [self.b.id_to_piece(i)]]
        self.vocabularies = Vocabularies(*self.bytes)
        # no entry runs on from a printable character over a blank, so texts can be cut there without changing a token
        spanning = re.compile(rb"[!-~] ")
        self._cut = None if any(map(spanning.search, chain(*self.bytes))) else re.compile("(?s)(?<=[!-~])(?= .)")
        self._forget()
        # each id as text, with what follows it in a list of groups
        self._texts = [f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;"]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # parts of texts, as places in the tokens below
        self._same = np.zeros(0, dtype=bool)  # whether their tokens' bytes are theirs
        self._tokens = [(np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)) for _ in range(2)]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """The tokens of each text, which begins with a blank, and whether the bytes of both are the text's."""
        encoded = [*map(self.a.encode_ordinary, texts)], self.b.encode([text[1:] for text in texts], num_threads=1)
        a, b = (x.__getitem__ for x in self.bytes)
        return *encoded, [b"".join(map(a, x)) == b"".join(map(b, y)) == text.encode() for x, y, text in zip(*encoded, texts)]

    def _learn(self, parts: list[str]) -> None:
        # where texts can be cut, parts can be joined: many are encoded as one text, unless its tokens are not its bytes
        joined, alone = [], []
        for part in parts:
            (joined if self._cut and len(part) > 1 and "!" <= part[-1] <= "~" else alone).append(part)
        blocks = [joined[i : i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        learnt, new = [], [([flat], [first]) for flat, first in self._tokens]
        for block, *found, same in zip(blocks, *self._encode([*map("".join, blocks)])):
            if not same:
                alone += block
                continue
            learnt += block
            part_ends = np.cumsum([len(part.encode()) for part in block])
            for ids, length, (flat, first) in zip(found, self.vocabularies.lengths, new):
                flat.append(np.array(ids, dtype=np.int32))
                first.append(first[-1][-1] + np.searchsorted(np.cumsum(length[flat[-1]]), part_ends, side="right"))
        *found, same = self._encode(alone)
        for rows, (flat, first) in zip(found, new):
            flat.append(np.fromiter(chain.from_iterable(rows), dtype=np.int32))
            first.append(first[-1][-1] + np.cumsum([*map(len, rows)], dtype=np.int64))
        self._same = np.concatenate((self._same, np.ones(len(learnt), dtype=bool), np.array(same, dtype=bool)))
        self._known.update(zip(learnt + alone, range(len(self._known), len(self._known) + len(parts))))
        self._tokens = [(np.concatenate(flat), np.concatenate(first)) for flat, first in new]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, the tokens of all texts and where each text's begin, with the end.

        A text that is empty or that is not the bytes of its tokens has none.
        """
        parts = [self._cut.split(" " + text) if self._cut else [" " + text] for text in texts]
        if len(self._known) > REMEMBERED:
            self._forget()
        if new := list(set(chain.from_iterable(parts)) - self._known.keys()):
            self._learn(new)
        bounds = np.concatenate(([0], np.cumsum([*map(len, parts)])))
        at = np.fromiter(map(self._known.__getitem__, chain.from_iterable(parts)), dtype=np.int64, count=bounds[-1])
        changed = np.concatenate(([0], np.cumsum(~self._same[at])))[bounds]
        same = (np.diff(changed) == 0) & np.array([bool(text) for text in texts])
        found = []
        for flat, first in self._tokens:
            length = (first[at + 1] - first[at]) * np.repeat(same, np.diff(bounds))
            found.append((flat[_ranges(first[at], length)], np.concatenate(([0], np.cumsum(length)))[bounds]))
        return found

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text its pairs of linked tokens (lists of keys and of links), and the columns ``COUNTS``."""
        (a, a_first), (b, b_first) = self.encode(texts)
        a_cut, b_cut = self.vocabularies.cuts(a, b)
        a_size, b_size = np.diff(a_cut), np.diff(b_cut)
        # the tokens of A, then of B, group by group; a group ends with the last ones
        merged = np.empty(len(a) + len(b), dtype=np.int64)
        merged[_ranges(a_cut[:-1] + b_cut[:-1], a_size)] = 3 * a.astype(np.int64)
        merged[_ranges(a_cut[1:] + b_cut[:-1], b_size)] = 3 * b.astype(np.int64)
        merged[a_cut[1:] + b_cut[:-1] - 1] += 1
        merged[a_cut[1:] + b_cut[1:] - 1] += 2
        first_group = np.searchsorted(a_cut, a_first)
        links = np.concatenate(([0], np.cumsum(a_size * b_size)))[first_group]
        both, digests = a_first + b_first, []
        for i, k in zip(both[:-1].tolist(), both[1:].tolist()):
            groups = "".join(map(self._texts.__getitem__, merged[i:k].tolist()))[:-1]
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                 for ids, first in ((a, a_first), (b, b_first))]
        lists = self.vocabularies.pairs(pa.RecordBatch.from_arrays(lists, ["a", "b"]))
        return lists + [pa.array(np.diff(x)) for x in (a_first, b_first, first_group, links)] + [pa.array(digests, pa.string())]


def read_models(byte_level: str, piece_model: str) -> list[bytes]:
    models = []
    for path in (byte_level, piece_model):
        with open(path, "rb") as file:
            models.append(file.read())
    return models


def tokenized(docs: DataFrame, models: list[bytes]) -> DataFrame:
    """``docs`` as ``doc`` (its columns but ``text``), with its pairs of linked tokens and what the alignment counts.

    ``pairs`` holds each linked pair's key once, ``links`` how many links it has in the text.
    ``groups`` is the SHA-256 of the groups in text form, or empty without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    other = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(other.alias("doc"), "text")
    schema = StructType([rows.schema["doc"], *StructType.fromDDL(f"pairs array<long>, links array<long>, {COUNTS}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = None
        for batch in batches:
            both = both or Tokenizers(*shared.value)
            for part, _, _ in pieces(batch):
                found = both.align([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc"), *found], schema.names)

    return rows.mapInArrow(run, schema)


# --- the minimal perfect hash function ---


def _level_size(level: int) -> int:
    """Bits of a slice's level: twice the pairs that are expected to be left."""
    return max(64, int(2 * SLICE_PAIRS * 0.42**level))


def _level_place(keys: np.ndarray, level: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level + 1 << 40)) % np.uint64(_level_size(level))).astype(np.int64)


def _slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(slices)).astype(np.int64)


def hash_slice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash function of distinct keys: its bits, and the keys in the order of their hashes.

    A key that is alone at its place in a level sets the bit there; the others go on to the
    next level. A key's hash is the number of bits set before its own.
    """
    bits, placed, level = [np.zeros(0, dtype=bool)], [keys[:0]], 0
    while len(keys):
        place = _level_place(keys, level)
        taken = np.bincount(place, minlength=_level_size(level))
        alone = taken[place] == 1
        bits.append(taken == 1)
        placed.append(keys[alone][np.argsort(place[alone])])
        keys, level = keys[~alone], level + 1
    return np.concatenate(bits), np.concatenate(placed)


class PairIndex:
    """Consecutive slices of the hash function, with the pairs at their hashes."""

    def __init__(self, first: int, slices: int, bits: list[np.ndarray], keys: list[np.ndarray]):
        self.first, self.slices = first, slices
        self.start = np.concatenate(([0], np.cumsum([*map(len, bits)])))
        self.key_start = np.concatenate(([0], np.cumsum([*map(len, keys)])))
        joined = np.concatenate([*bits, np.zeros(64 - self.start[-1] % 64, dtype=bool)])
        self.words = np.packbits(joined, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.keys = np.concatenate(keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The hash of each key, or -1 for one that is not in these slices."""
        found = np.full(len(keys), -1)
        own = _slice_of(keys, self.slices) - self.first
        left = np.flatnonzero((own >= 0) & (own < len(self.start) - 1))
        at, end = self.start[own[left]], self.start[own[left] + 1]
        level = 0
        while len(left):
            bit = at + _level_place(keys[left], level)
            at = at + _level_size(level)
            known = at <= end
            left, bit, at, end = left[known], bit[known], at[known], end[known]
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[left[hit]] = (self.before[bit >> 6] + np.bitwise_count(below))[hit]
            left, at, end = left[~hit], at[~hit], end[~hit]
            level += 1
        found[(found >= 0) & (self.keys[found] != keys)] = -1
        return found


# --- corpus counts ---


def _build_slices(pairs: DataFrame, slices: int) -> DataFrame:
    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        bits, placed = hash_slice(keys)
        return pa.table({"slice": [int(_slice_of(keys[:1], slices)[0])], "bits": [np.packbits(bits).tobytes()],
                         "n_bits": [len(bits)], "keys": [placed.tobytes()]})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(_slice_of(batch.column("key").to_numpy(), slices))],
                                             ["key", "slice"])

    return pairs.mapInArrow(place, "key long, slice long").groupBy("slice").applyInArrow(
        build, "slice long, bits binary, n_bits long, keys binary")


def _load(rows: pa.Table, first: int, slices: int) -> PairIndex:
    """The index of the slices from ``first`` on; one without pairs is not among the rows."""
    empty = {"bits": b"", "n_bits": 0, "keys": b""}
    of_slice = {row["slice"]: row for row in rows.to_pylist()}
    of_slice = [of_slice.get(i, empty) for i in range(first, min(first + BLOCK_SLICES, slices))]
    return PairIndex(first, slices,
                     [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n_bits"]).astype(bool) for r in of_slice],
                     [np.frombuffer(r["keys"], np.int64) for r in of_slice])


def _summed(vectors: DataFrame) -> DataFrame:
    """The sum of each slice's count vectors, as a tree: some tasks' vectors first, then their sums."""
    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()], axis=0)
        return pa.table({"slice": table["slice"][:1], "branch": table["branch"][:1], "counts": [total.tobytes()]})

    schema = "slice long, branch long, counts binary"
    some = vectors.groupBy("slice", "branch").applyInArrow(add, schema)
    return some.groupBy("slice").applyInArrow(add, schema).drop("branch")


def align_documents(docs: DataFrame, byte_level: str, piece_model: str, work: Workspace) -> DataFrame:
    """``docs`` without ``text``, with their alignment and the corpus counts of their linked token pairs.

    ``byte_level`` names the ``tokenizers`` file of a byte-level model (A), ``piece_model`` a
    ``sentencepiece`` model that puts a blank before a text (B). Strings that spell special
    tokens are ordinary text. The count of a pair is the number of documents that
    link it. Adds ``n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose pair has
    the highest count of its A token, ties included), ``count_sum`` (over links) and
    ``groups``, a SHA-256 of the groups. Added columns replace those of the same name.

    A text that is null or empty, or that a tokenizer does not give back byte for byte, has
    no tokens: zeros and an empty ``groups``. Repeated rows count as documents of their own.
    """
    with setting(docs.sparkSession, BATCH_BYTES, BYTES_AT_ONCE):
        return _align(docs, read_models(byte_level, piece_model), work)


def _align(docs: DataFrame, models: list[bytes], work: Workspace) -> DataFrame:
    spark = docs.sparkSession
    tokens = work.save(tokenized(docs, models), "tokens")
    vocabularies = spark.sparkContext.broadcast(Tokenizers(*models).vocabularies)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = last = np.array([np.iinfo(np.int64).max])  # in order; no pair is that large
        for batch in batches:
            new = np.unique(batch.column("pairs").flatten().to_numpy())
            new = new[seen[np.searchsorted(seen, new)] != new]
            yield pa.RecordBatch.from_arrays([pa.array(new)], ["key"])
            seen = seen if len(seen) < SLICE_PAIRS * BLOCK_SLICES else last
            seen = np.insert(seen, np.searchsorted(seen, new), new)

    pairs = work.save(tokens.select("pairs").mapInArrow(distinct, "key long").distinct(), "pairs")
    slices = -(-pairs.count() // SLICE_PAIRS)
    index = work.save(_build_slices(pairs, slices), "index")
    blocks = range(0, slices, BLOCK_SLICES)

    def block(table: DataFrame, first: int) -> pa.Table:
        return table.where(F.col("slice").between(first, first + BLOCK_SLICES - 1)).toArrow()

    for first in blocks:
        shared = spark.sparkContext.broadcast(_load(block(index, first), first, slices))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            counts = np.zeros(len(known.keys), dtype=np.int64)
            for batch in batches:
                found = known.find(batch.column("pairs").flatten().to_numpy())
                counts += np.bincount(found[found >= 0], minlength=len(counts))
            for i, (a, b) in enumerate(zip(known.key_start[:-1].tolist(), known.key_start[1:].tolist())):
                if counts[a:b].any():
                    yield pa.RecordBatch.from_arrays([pa.array([known.first + i]), pa.array([counts[a:b].tobytes()])],
                                                     ["slice", "counts"])

        vectors = tokens.select("pairs").mapInArrow(count, "slice long, counts binary").withColumn(
            "branch", F.floor(F.spark_partition_id() / FAN_IN))
        _summed(vectors).write.mode("append").parquet(work.path("counts"))
        shared.unpersist()
    counted = index.join(spark.read.schema("slice long, counts binary").parquet(work.path("counts")), "slice") \
        if len(blocks) else index.withColumn("counts", F.lit(b""))
    counted = work.save(counted, "counted")
    best = spark.sparkContext.broadcast(_highest(counted, vocabularies))

    kept = [c for c in tokens.schema["doc"].dataType.names
            if c.lower() not in {"n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"}]
    scored = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for first in blocks:
        rows = block(counted, first)
        values = [np.frombuffer(x, np.int64) for x in rows.sort_by("slice")["counts"].to_pylist()]
        shared = spark.sparkContext.broadcast((_load(rows, first, slices), np.concatenate([*values, [0]])))
        last = first == blocks[-1]
        schema = StructType([f for f in scored.schema.fields if not (last and f.name in ("pairs", "links"))])
        scored = work.save(scored.mapInArrow(_adder(shared, vocabularies, best, schema.names), schema), f"scored-{first}")
        shared.unpersist()
    return scored.select(*[F.col(f"doc.`{c}`") for c in kept], "n_a", "n_b", "n_groups", "n_links", "n_best",
                         "count_sum", "groups")


def _highest(counted: DataFrame, vocabularies) -> np.ndarray:
    """The highest count among the pairs of each A token; as long as A's vocabulary."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(vocabularies.value.a_length), dtype=np.int64)
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                np.maximum.at(most, np.frombuffer(keys, np.int64) // len(vocabularies.value.b_length),
                              np.frombuffer(counts, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(most)), pa.array(most[most > 0])], ["a", "most"])

    found = counted.select("keys", "counts").mapInArrow(highest, "a long, most long").groupBy("a").agg(F.max("most")).toArrow()
    most = np.zeros(len(vocabularies.value.a_length), dtype=np.int64)
    most[found[0].to_numpy()] = found[1].to_numpy()
    return most


def _adder(shared, vocabularies, best, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the counts of one block of pairs to ``n_best`` and ``count_sum``; returns the columns ``names``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        size = len(vocabularies.value.b_length)
        for batch in batches:
            sums = [batch.column("n_best").to_numpy().copy(), batch.column("count_sum").to_numpy().copy()]
            key, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
            row = np.repeat(np.arange(len(batch)), batch.column("pairs").value_lengths().to_numpy())
            value = counts[known.find(key)]  # the last one, 0, where the pair is in another block
            np.add.at(sums[0], row, links * ((value > 0) & (value == best.value[key // size])))
            np.add.at(sums[1], row, links * value)
            columns = dict(zip(batch.schema.names, batch.columns)) | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    return run


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document align, and how common its token pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_documents(read(spark, root, "documents").select("doc_id", "text"), os.path.join(folder, BYTE_LEVEL),
                            os.path.join(folder, PIECES), Workspace(spark, "alignment"))
    return found.withColumnRenamed("groups", "groups_sha256")
