"""Minimal perfect hash tables over byte strings, built and looked up with numpy.

A table gives each of its n keys a slot of its own from 0 to n - 1.  Keys fall into
small buckets, and each bucket has one number that sends its keys to free slots.  The
keys are stored in slot order; a looked-up string counts as found only if it is equal to
the key in its slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from listinglens.llm.word_arrays import KEEP_BYTES, ODD, hash_spans, mix

#: Numbers tried at once for a bucket.
TRIES = 64


def padded(data: bytes) -> np.ndarray:
    """The bytes with eight more, so that any string can be read in steps of eight."""
    return np.frombuffer(data + bytes(8), np.uint8)


def slots_of(hashes: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
    """Slots that a bucket's ``numbers`` send keys with these hashes to."""
    return (mix(hashes + numbers.astype(np.uint64) * ODD) % np.uint64(n)).astype(np.int64)


@dataclass
class PerfectHash:
    """``numbers`` has one number per bucket, and key ``i`` is ``data[ends[i - 1]:ends[i]]``.

    A negative number -1 - s sends the only key of its bucket to slot s.
    """

    numbers: np.ndarray
    data: bytes
    ends: np.ndarray

    def __post_init__(self) -> None:
        self.bytes = padded(self.data)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.lengths = self.ends - self.starts

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        """A table of distinct ``keys``."""
        n, lengths = len(keys), np.array([len(key) for key in keys], np.int64)
        hashes = hash_spans(padded(b"".join(keys)), np.cumsum(lengths) - lengths, lengths)
        bucket = (hashes % np.uint64(n)).astype(np.int64)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=n)
        firsts, numbers, owner = np.cumsum(sizes) - sizes, np.zeros(n, np.int64), np.full(n, -1, np.int64)
        for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            members = order[firsts[b] : firsts[b] + sizes[b]]
            start = 0
            while True:
                tried = slots_of(hashes[members][:, None], np.arange(start, start + TRIES)[None, :], n)
                spread = np.sort(tried, axis=0)
                free = (owner[tried] < 0).all(axis=0) & (spread[1:] != spread[:-1]).all(axis=0)
                if free.any():
                    numbers[b] = start + free.argmax()
                    owner[tried[:, free.argmax()]] = members
                    break
                start += TRIES
        alone = np.flatnonzero(sizes == 1)
        rest = np.flatnonzero(owner < 0)
        numbers[alone], owner[rest] = -1 - rest, order[firsts[alone]]
        return cls(numbers.astype(np.int32), b"".join([keys[i] for i in owner]), np.cumsum(lengths[owner]))

    def keys(self) -> list[bytes]:
        """All keys in the order of their slots."""
        return [self.data[a:b] for a, b in zip(self.starts, self.ends, strict=True)]

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The slots of the strings at ``starts`` in padded ``data``, -1 for those that are no keys."""
        n = len(self.ends)
        numbers = self.numbers[(hashes % np.uint64(n)).astype(np.int64)].astype(np.int64)
        slots = np.where(numbers < 0, -1 - numbers, slots_of(hashes, np.maximum(numbers, 0), n))
        slots[lengths != self.lengths[slots]] = -1
        left, done = np.flatnonzero(slots >= 0), 0
        texts, keys = (np.ndarray((len(x) - 7,), "<u8", x, strides=(1,)) for x in (data, self.bytes))
        while len(left):
            mask = KEEP_BYTES[np.minimum(lengths[left] - done, 8)]
            equal = ((texts[starts[left] + done] ^ keys[self.starts[slots[left]] + done]) & mask) == 0
            slots[left[~equal]] = -1
            done += 8
            left = left[equal & (lengths[left] > done)]
        return slots
