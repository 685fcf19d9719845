"""Words of many texts as numpy arrays, for operators that run on Arrow batches.

A batch of texts is handled as one byte buffer: word borders, word hashes and
hashes of word windows are computed for all its texts at once.  Batches are cut
into pieces of a few megabytes first, so a task's memory does not depend on
how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A") : ord("Z") + 1] += 32
#: Masks that keep the lowest 0 to 8 bytes of a 64-bit number.
KEEP_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finalizer), one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class WordArrays:
    """Words of several texts: text ``i`` has the words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def rolling(self, size: int, factor: np.uint64 = ODD) -> np.ndarray:
        """Hashes of all runs of ``size`` words, also of those that go beyond a text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * factor + self.hashes[k : n + k]
        return mix(total)

    def starts_of(self, size: int) -> np.ndarray:
        """Numbers of the words at which a window of ``size`` words of one text starts."""
        room = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(len(room)) + size <= room)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words that lie in one text, and the numbers of their first words."""
        starts = self.starts_of(size)
        return self.rolling(size)[starts], starts

    def bytes_between(self, first: int, last: int) -> bytes:
        """The text from the start of word ``first`` to the end of word ``last``."""
        return self.data[self.starts[first] : self.ends[last]].tobytes()


def word_arrays(texts: pa.Array, lower: bool = False) -> WordArrays:
    """Words of ``texts``; NULL and blank texts have none.  ``lower`` puts A-Z into lower case."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)  # eight more bytes, so that any word can be read in steps of eight
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = TO_LOWER[data]
    offsets = offsets - offsets[0]

    word = ~IS_BLANK[data[:size]]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = word[edges]
    stops[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return WordArrays(data, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends - starts))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, read eight bytes at a time."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix((eights[starts] & KEEP_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * ODD)
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        rest = lengths[longer] - done
        hashes[longer] = mix(hashes[longer] * ODD + (eights[starts[longer] + done] & KEEP_BYTES[np.minimum(rest, 8)]))
        done += 8
        longer = longer[rest > 8]
    return hashes


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a piece have at most ``most_bytes``, or are a single text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
