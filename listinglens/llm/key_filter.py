"""Rows of a large table that have one of some wanted keys, found where they lie.

A join would shuffle the whole table to find a few of its rows.  A bitmap of the wanted
keys, of bounded size, goes to every task instead, so only rows that pass it travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per wanted key, and the most bits that a bitmap has (32 MB).
BITS_PER_KEY = 32
MOST_BITS = 1 << 28
#: Bits that Spark's bitmap functions put into one value.
BITS_AT_A_TIME = 1 << 15


class KeyFilter:
    """Passes every row whose key is in the only column of ``wanted``, and about one in 32 of the others.

    With more than eight million wanted keys, more of the others pass.  Join the rows
    with the keys where only wanted ones may remain.  ``wanted`` is read twice; stage it first.
    """

    def __init__(self, wanted: DataFrame):
        self.size = min(MOST_BITS, max(BITS_AT_A_TIME, 1 << (BITS_PER_KEY * wanted.count()).bit_length()))
        marks = wanted.select(self.mark(wanted.columns[0]))
        part, bit = F.bitmap_bucket_number("mark").alias("part"), F.bitmap_bit_position("mark")
        bitmap = np.zeros((self.size // BITS_AT_A_TIME, BITS_AT_A_TIME // 8), np.uint8)
        for number, bits in marks.groupBy(part).agg(F.bitmap_construct_agg(bit)).collect():
            bitmap[number - 1] = np.frombuffer(bits, np.uint8)
        self.bitmap = bitmap.ravel()

    def mark(self, key: str) -> Column:
        """The column ``mark`` that :meth:`keep` tells rows by."""
        return (1 + F.pmod(F.xxhash64(key), F.lit(self.size))).alias("mark")

    def keep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that pass, for use within ``mapInArrow``; ``mark`` is their last column and is dropped."""
        for batch in batches:
            at = batch.column("mark").to_numpy() - 1
            is_marked = (self.bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(is_marked.astype(bool)))
