"""Word and shingle columns built from Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def words(text: Column) -> Column:
    """Words between runs of blanks, unchanged; an empty array for NULL, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def shingle_hashes(word_array: Column, size: int = 5) -> Column:
    """Distinct 64-bit hashes of all ``size``-word shingles.

    A shorter text has one shingle, its whole word sequence; a text without
    words has none.  ``word_array`` should come from ``let``, as it is used per shingle.
    """
    whole = F.array(F.xxhash64(F.array_join(word_array, " ")))
    starts = F.slice(word_array, 1, F.greatest(F.size(word_array) - (size - 1), F.lit(0)))
    windows = F.transform(
        starts, lambda first, i: F.xxhash64(first, *[F.get(word_array, i + k) for k in range(1, size)])
    )
    return (
        F.when(F.size(word_array) == 0, F.array().cast("array<bigint>"))
        .when(F.size(word_array) < size, whole)
        .otherwise(F.array_distinct(windows))
    )
