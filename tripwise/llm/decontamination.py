"""Find benchmark passages in training documents with a suffix automaton.

The test items' words form one generalised suffix automaton: every run of words
that occurs in an item is a path in it. Reading a document, the automaton keeps the
longest run of last words that occurs in some item. Once that run is as long as a
window, the window's words are hit. Items shorter than a window count as a whole.

A document's words are first compared, all at once, with the items' vocabulary.
Only unbroken runs of known words that are long enough to hold a window are read
by the automaton, which is exact and skips nearly all training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import read
from tripwise.llm.words import Texts, byte_table, map_texts

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many is hit.
ONE_IN = 20
#: Item words per automaton. More items make more automata, read one after the other.
BLOCK_WORDS = 200_000
#: Words are runs of letters, digits and anything beyond ASCII.
WORD_BYTES = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_SLOTS = 20


class ItemAutomaton:
    """A generalised suffix automaton of items, each a list of words, and the windows in it."""

    def __init__(self, window: int):
        self.window, self.least = window, window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[tuple[int | None, list[bytes]]] = []

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """A state for the runs of ``target`` that are no longer than those of ``at`` with ``word``."""
        short = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def add(self, item_id: int | None, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if (known := self.next[last].get(word)) is not None:
                last = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
                continue
            at, new = last, self._state(self.length[last] + 1, {}, 0)
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
            last = new
        if words:
            self.items.append((item_id, words))
            self.least = min(self.least, len(words))

    def finish(self) -> ItemAutomaton:
        """Note at each state the windows that end its runs: their lengths and items."""
        self.ends: dict[int, dict[int, set]] = {}
        for item_id, words in self.items:
            size = min(self.window, len(words))
            for _, state, length in self._read(words):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(item_id)
        vocabulary = list({word for _, words in self.items for word in words})
        joined = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(w) for w in vocabulary]))).astype(np.int64)
        self.slots = np.zeros(1 << _SLOTS, dtype=bool)
        if vocabulary:
            self.slots[Texts(joined, offsets, WORD_BYTES, lower=True).hashes() >> np.uint64(64 - _SLOTS)] = True
        self.items = []
        return self

    def _read(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each word, its position, the state and length of the longest run that ends there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield i, state, length

    def windows(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """The windows that occur in ``words``: first word, last word + 1 and the items."""
        for i, state, length in self._read(words):
            while state > 0:
                for size, items in self.ends.get(state, {}).items():
                    if size <= length:
                        yield i + 1 - size, i + 1, items
                state = self.link[state]
                length = self.length[state]

    def hits(self, texts: Texts, hashes: np.ndarray, hit: np.ndarray, found: list[set]) -> None:
        """Mark the words of ``texts`` inside windows in ``hit``; add the items to each text's set."""
        known = np.concatenate((self.slots[hashes >> np.uint64(64 - _SLOTS)], [False]))
        text = texts.text_of_word()
        edge = np.flatnonzero(known[1:] != known[:-1]) + 1
        edge = np.union1d(np.concatenate(([0], edge)), texts.first)
        begin, end = edge[:-1], edge[1:]
        long = known[begin] & (end - begin >= self.least)
        for a, b in zip(begin[long].tolist(), end[long].tolist()):
            words = [texts.buffer[i:j].tobytes() for i, j in zip(texts.start[a:b].tolist(), texts.end[a:b].tolist())]
            for i, j, items in self.windows(words):
                hit[a + i : a + j] = True
                found[text[a]] |= items


def item_automata(items: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over ``items`` (``item_id, text``), each of at most about ``block_words`` words."""
    block, size = ItemAutomaton(window), 0
    for row in items.select("item_id", "text").toLocalIterator():
        text = np.frombuffer((row.text or "").encode(), dtype=np.uint8)
        found = Texts(text, np.array([0, len(text)]), WORD_BYTES, lower=True)
        block.add(row.item_id, [found.buffer[i:j].tobytes() for i, j in zip(found.start.tolist(), found.end.tolist())])
        size += len(found.start)
        if size >= block_words:
            yield block.finish()
            block, size = ItemAutomaton(window), 0
    if size:
        yield block.finish()


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, one_in: int = ONE_IN,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """What of each document occurs in test items.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``. Returns the other
    columns of ``docs`` with ``n_words, n_hit``, ``item_ids`` (of items with an
    occurring window), ``contaminated`` and ``rest``, the text without the hit
    passages (null where there are none).

    A null or wordless document has no hits; a wordless item has no window. Items
    that repeat an id count as one; items without an id mark words but are not in
    ``item_ids``. The items are read in blocks, so each broadcast is bounded by
    ``block_words`` however many there are.
    """
    context = docs.sparkSession.sparkContext
    automata = [context.broadcast(x) for x in item_automata(items, window, block_words)]

    def work(_rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        texts = Texts(buffer, offsets, WORD_BYTES, lower=True)
        hashes = texts.hashes()
        hit, found = np.zeros(len(texts.start), dtype=bool), [set() for _ in texts.counts]
        for automaton in automata:
            automaton.value.hits(texts, hashes, hit, found)
        hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[texts.first])
        rest: list[str | None] = [None] * len(hits)
        for i in np.flatnonzero(hits).tolist():
            a, b = texts.first[i], texts.first[i + 1]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].astype(np.int8), [0]))))
            passages = zip(texts.start[a + edges[::2]].tolist(), texts.end[a + edges[1::2] - 1].tolist())
            parts, at = [], int(offsets[i])
            for start, end in passages:
                parts.append(buffer[at:start].tobytes())
                at = end
            rest[i] = b"".join([*parts, buffer[at : offsets[i + 1]].tobytes()]).decode()
        ids = pa.array([sorted(x - {None}) for x in found], pa.list_(pa.int64()))
        return [texts.counts, hits, ids, (hits > 0) & (one_in * hits >= texts.counts), pa.array(rest, pa.string())]

    return map_texts(docs, "n_words long, n_hit long, item_ids array<long>, contaminated boolean, rest string", work)


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, one_in: int = ONE_IN) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_hits` finds contaminated; the others stay as they are."""
    found = benchmark_hits(docs.select(F.struct(*docs.columns).alias("_doc"), "text"), items, window, one_in)
    return found.where("not contaminated").select("_doc.*")


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Hit words and test items of every document, and whether it is contaminated."""
    found = benchmark_hits(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
