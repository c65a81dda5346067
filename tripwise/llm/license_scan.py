"""Find licence notices in texts through an index of their rarest words.

Each template is a notice with mandatory key phrases. The index knows at which position
of which template a word stands. How rare the licence words are is counted over the whole
corpus first. A text is then read only at its occurrences of the rarest word of some key
phrase: the word's place in the template tells where a copy would begin, the next
rarest words must stand at the same relative positions, and what is left is verified word
for word. Nothing that holds a key phrase can be missed, because it holds the phrase's
rarest word too; common words such as "license" or "the" are never looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import read
from tripwise.llm.words import Texts, byte_table, map_texts, pieces

#: Words are runs of letters, digits and anything beyond ASCII.
WORD_BYTES = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: The rarest words of a key phrase whose relative positions are compared before it is verified.
RARE_WORDS = 3
_SLOTS = 16


@dataclass(frozen=True)
class Template:
    """A licence notice, in lower case and single blanks, and the parts of it that no copy lacks."""

    label: str
    notice: str
    phrases: tuple[str, ...]


#: Names of licences as texts mention them, with the short notice that usually surrounds them.
NAMED = (
    Template("gpl", "this work is licensed under the gnu general public license", ("gnu general public license",)),
    Template("apache", "licensed under the apache license", ("apache license",)),
    Template("cc-by", "licensed under cc by", ("cc by",)),
    Template("mit", "released under the mit license", ("mit license",)),
)
#: Versions and variants, and the grants of licences that texts quote without a name.
NOTICES = (
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("gpl-2.0", "this work is licensed under the gnu general public license version 2",
             ("gnu general public license version 2",)),
    Template("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("agpl", "licensed under the gnu affero general public license", ("gnu affero general public license",)),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license v 2 0",)),
    Template("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met",
             ("redistribution and use in source and binary forms", "the following conditions are met")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("permission to use copy modify and or distribute this software",)),
)
PLACES = "array<struct<label string, first_word long, coverage double>>"


def _hashes(words: list[str]) -> np.ndarray:
    """The hashes that :class:`Texts` gives these words."""
    joined = " ".join(words).encode()
    return Texts(np.frombuffer(joined, dtype=np.uint8), np.array([0, len(joined)]), WORD_BYTES, lower=True).hashes()


class _Lookup:
    """Finds the words of a small set among the words of many texts."""

    def __init__(self, words: list[str]):
        hashes = _hashes(words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.slots = np.zeros(1 << _SLOTS, dtype=bool)
        self.slots[hashes >> np.uint64(64 - _SLOTS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold one of the words, and which."""
        at = np.flatnonzero(self.slots[hashes >> np.uint64(64 - _SLOTS)])
        near = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[near] == hashes[at]
        return at[same], self.order[near[same]]


def word_rarity(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """The inverse document frequency of each template word over all ``docs``: more than 0, rare words most."""
    words = sorted({word for template in templates for word in template.notice.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, holding = _Lookup(words), np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            holding[-1] += len(batch)
            for _, buffer, offsets in pieces(batch):
                texts = Texts(buffer, offsets, WORD_BYTES, lower=True)
                at, word = lookup.find(texts.hashes())
                pairs = np.unique((np.searchsorted(texts.first, at, side="right") - 1) * len(words) + word)
                holding[:-1] += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(holding))), pa.array(holding)], ["word", "docs"])

    counted = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    holding = dict(counted.collect())
    every = holding.get(len(words), 0) + 1
    return {word: 1 + math.log(every / (holding.get(i, 0) + 1)) for i, word in enumerate(words)}


class _Posting:
    """One template in the index: where its words stand, and which of them to look up first."""

    def __init__(self, template: Template, rarity: dict[str, float]):
        words = template.notice.split()
        self.label, self.hashes = template.label, _hashes(words)
        weight = np.array([rarity[word] for word in words])
        self.weight = weight / weight.sum()
        self.phrases = []
        for phrase in template.phrases:
            size = len(phrase.split())
            start = next(i for i in range(len(words)) if words[i : i + size] == phrase.split())
            self.phrases.append((start, [word.encode() for word in phrase.split()]))
        start, phrase = self.phrases[0]
        self.rare = sorted(range(start, start + len(phrase)), key=lambda i: (-weight[i], i))[:RARE_WORDS]
        self.key = words[self.rare[0]]

    def places(self, texts: Texts, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the first key phrase stands, given the places ``at`` of its rarest word, and the notice's coverage."""
        text = np.searchsorted(texts.first, at, side="right") - 1
        low, high = texts.first[text], texts.first[text + 1]
        begin = at - self.rare[0]
        keep = np.ones(len(at), dtype=bool)
        for start, phrase in self.phrases:
            keep &= (begin + start >= low) & (begin + start + len(phrase) <= high)
        begin, low, high = begin[keep], low[keep], high[keep]
        for i in self.rare[1:]:
            same = hashes[begin + i] == self.hashes[i]
            begin, low, high = begin[same], low[same], high[same]
        keep = np.array([all(self._is(texts, b + start, phrase) for start, phrase in self.phrases)
                         for b in begin.tolist()], dtype=bool)
        begin, low, high = begin[keep], low[keep], high[keep]
        stands = begin[:, None] + np.arange(len(self.hashes))
        inside = (stands >= low[:, None]) & (stands < high[:, None])
        found = inside & (hashes[np.where(inside, stands, 0)] == self.hashes) if len(begin) else inside
        return begin + self.phrases[0][0], np.minimum(found @ self.weight, 1)

    @staticmethod
    def _is(texts: Texts, first: int, phrase: list[bytes]) -> bool:
        words = slice(first, first + len(phrase))
        return all(texts.buffer[a:b].tobytes() == word
                   for a, b, word in zip(texts.start[words].tolist(), texts.end[words].tolist(), phrase))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMED + NOTICES) -> DataFrame:
    """The licence notices in each text.

    Returns ``docs`` without ``text`` but with ``n_words`` and ``places``: for each place
    where all key phrases of a template stand, its label, the first word of its first
    phrase (counted from 0) and the share of the notice's words, weighted by rarity,
    that stand around it. Places are in the order of ``templates``, then of words.

    Case matters not for A-Z. A null or empty text has no words and no places. Repeated rows
    are rows of their own. Columns of ``docs`` named like an added one are replaced.
    """
    rarity = word_rarity(docs, templates)
    postings = [_Posting(template, rarity) for template in templates]
    keys = sorted({posting.key for posting in postings})

    def work(_rows: pa.RecordBatch, buffer: np.ndarray, offsets: np.ndarray) -> list:
        texts = Texts(buffer, offsets, WORD_BYTES, lower=True)
        hashes = texts.hashes()
        at, key = _Lookup(keys).find(hashes)
        places: list[list[dict]] = [[] for _ in texts.counts]
        for posting in postings:
            first, coverage = posting.places(texts, hashes, at[key == keys.index(posting.key)])
            text = np.searchsorted(texts.first, first, side="right") - 1
            for i, word, share in zip(text.tolist(), (first - texts.first[text]).tolist(), coverage.tolist()):
                places[i].append({"label": posting.label, "first_word": word, "coverage": share})
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("coverage", pa.float64())]))
        return [texts.counts, pa.array(places, kind)]

    return map_texts(docs, f"n_words long, places {PLACES}", work)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes.

    ``n_base``, ``first_word`` and ``last_word`` tell of the places that name a licence;
    ``score`` is how much of a notice stands at the best place, 0 without any.
    """
    found = find_licenses(read(spark, root, "documents").select("doc_id", "text"))
    named = F.filter("places", lambda x: x.label.isin([template.label for template in NAMED]))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x.label))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        labels("named").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("places.coverage"), F.lit(0.0)).alias("score"))
