"""Words of many texts at once, as numpy arrays over their shared UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer. Finding and hashing words
with array operations on that buffer costs nanoseconds per byte, where a Python
loop over words costs a hundred times more. Buffers are cut into pieces of
bounded size between texts, so memory does not depend on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text handled together; one longer text is still handled whole. Arrays for
#: a megabyte of text stay in the processor's cache and the allocator reuses them.
PIECE_BYTES = 1 << 20


def byte_table(excluded: str | bytes | range) -> np.ndarray:
    """Which of the 256 byte values belong to words: all but ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded.encode() if isinstance(excluded, str) else excluded)] = False
    return table


#: Words are runs of anything but blanks and the control characters tab to carriage return.
BLANK_SEPARATED = byte_table(b" \t\n\x0b\x0c\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Polynomial:
    """Hashes of any stretch of a sequence from its running sums, modulo 2**64."""

    def __init__(self, base: int):
        self._base, self._inverse, self._size = base, pow(base, -1, 1 << 64), 0

    def _grow(self, n: int) -> None:
        if n > self._size:
            self._size = max(n, 1 << 20)
            steps = np.ones(self._size + 1, dtype=np.uint64)
            steps[1:] = self._base
            self._powers = np.cumprod(steps)
            steps[1:] = self._inverse
            self._inverses = np.cumprod(steps)

    def sums(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values))
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=out[1:])
        return out

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self._inverses[start])


_BYTES, _SEQUENCE = _Polynomial(0x9E3779B97F4A7C15), _Polynomial(0xD1342543DE82EF95)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Texts:
    """The words of some texts: ``start`` and ``end`` bytes in ``buffer``, and for each text
    its first word's index (``first``, with the total at the end)."""

    def __init__(self, buffer: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool):
        self.buffer = _LOWER[buffer] if lower else buffer
        inside = word_bytes[self.buffer]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(buffer))]
        before[edges], after[edges - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first ``longest`` bytes."""
        if not hasattr(self, "_sums"):
            self._sums = _BYTES.sums(_BYTE_VALUES[self.buffer])
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return _BYTES.stretch(self._sums, self.start, end)


def stretch_hashes(word_hashes: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the word sequences of ``length`` words that begin at ``start``."""
    return _SEQUENCE.stretch(_SEQUENCE.sums(word_hashes), start, start + length)


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with bounded text; each with its bytes and text offsets.

    A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    buffer = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE_BYTES, side="right")) - 1)
        yield batch.slice(i, j - i), buffer[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def joined_words(texts: Texts, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All words (or those where ``keep``) with one blank after each, and where each begins."""
    start, length = texts.start, texts.end - texts.start
    if keep is not None:
        start, length = start[keep], length[keep]
    place = np.concatenate(([0], np.cumsum(length + 1)))
    out = np.full(place[-1], 32, dtype=np.uint8)
    before = np.cumsum(length) - length
    within = np.arange(int(length.sum()))
    out[within + np.repeat(np.arange(len(length)), length)] = texts.buffer[within + np.repeat(start - before, length)]
    return out, place


def map_texts(docs: DataFrame, added: str, work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list]) -> DataFrame:
    """``docs`` with its column ``text`` replaced by the columns of ``added`` (DDL).

    A column of ``docs`` that bears the name of an added one, in any case, gives way to it.
    ``work`` gets pieces of the table with their texts' bytes and offsets and
    returns the added columns' arrays.
    """
    new = StructType.fromDDL(added).fields
    replaced = {"text", *(f.name.lower() for f in new)}
    kept = [f for f in docs.schema.fields if f.name.lower() not in replaced]
    schema = StructType([*kept, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, buffer, offsets in pieces(batch):
                columns = [rows.column(f.name) for f in kept] + [pa.array(x) for x in work(rows, buffer, offsets)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)
