"""Remove passages that occur more than once in a corpus, by super-k-mer partitioning.

Every window of words has a minimiser: the least hash among its short word
runs.  Equal windows have equal minimisers, and neighbouring windows mostly
share theirs, so a stretch of windows with one minimiser travels as one packed
string to the minimiser's bucket.  There all windows are sorted, and equal ones
stand side by side.

A window can only be repeated if its minimiser is, so minimisers are counted
first and only strings with a repeated one are packed.  A minimiser with more
occurrences than a bucket holds is dealt over several buckets; each of them
reports its distinct windows, and these are counted once more across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.word_arrays import ODD, WordArrays, pieces, word_arrays
from listinglens.session import StagingArea, stage

#: Words of the runs that minimisers are chosen from.
RUN = 8
#: Strings that one bucket holds.
BUCKET_STRINGS = 20_000
#: Strings of a bucket that are compared at a time, or all of one minimiser.
STRINGS_AT_A_TIME = 4_000
#: Word numbers fit into so many bits beside the leading bits of a hash.
PLACE_BITS = np.uint64(28)
OTHER_ODD = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Stretches:
    """Stretches of neighbouring windows of one text that share a minimiser."""

    minimiser: np.ndarray
    text: np.ndarray
    first: np.ndarray  # number of the first window's first word
    last: np.ndarray  # number of the last window's first word
    places: np.ndarray  # different places of the minimiser in the stretch


def stretches(found: WordArrays, window: int) -> Stretches:
    """All windows of ``window`` words, in stretches."""
    starts = found.starts_of(window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Stretches(none.astype(np.uint64), none, none, none, none)
    runs = found.rolling(RUN)
    # The order is by leading hash bits, then by place, so that each window knows where its minimiser is.
    least = (runs >> PLACE_BITS << PLACE_BITS) | np.arange(len(runs), dtype=np.uint64)
    width, span = window - RUN + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[starts], least[starts + width - span])
    place = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    minimiser, text = runs[place], found.text_of[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (minimiser[1:] != minimiser[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    moved = np.ones(len(starts), np.int64)
    moved[1:] = place[1:] != place[:-1]
    moved[heads] = 1
    ends = np.append(heads[1:], len(starts)) - 1
    return Stretches(minimiser[heads], text[heads], starts[heads], starts[ends], np.add.reduceat(moved, heads))


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def by_minimiser(strings: pa.Table, at_a_time: int = STRINGS_AT_A_TIME) -> Iterator[pa.Table]:
    """``strings`` in parts of about ``at_a_time`` rows, with all rows of a minimiser in one part."""
    strings = strings.sort_by("minimiser")
    minimiser = strings.column("minimiser").to_numpy()
    borders = np.append(np.flatnonzero(minimiser[1:] != minimiser[:-1]) + 1, len(minimiser))
    wanted = np.searchsorted(borders, np.arange(at_a_time, len(minimiser), at_a_time))
    for start, stop in pairwise(np.unique([0, *borders[wanted], len(minimiser)]).tolist()):
        yield strings.slice(start, stop - start)


def repeated_ranges(docs: DataFrame, window: int, area: StagingArea) -> DataFrame:
    """Ranges of words covered by repeated windows: ``row``, ``first`` and ``after`` (word numbers from 0).

    ``docs`` has ``row``, a long that tells different texts apart, and ``text``.
    The result reads tables staged in ``area``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            s = stretches(word_arrays(batch.column("text")), window)
            yield pa.RecordBatch.from_arrays([signed(s.minimiser), batch.column("row").take(pa.array(s.text)), pa.array(s.places)], ["minimiser", "row", "n"])

    found = docs.mapInArrow(find, "minimiser bigint, row bigint, n bigint").groupBy("minimiser", "row").agg(F.sum("n").alias("n"))
    found = area.stage(found, "minimisers")
    shared = area.stage(found.groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1"), "shared-minimisers")
    buckets = 1 + int(shared.agg(F.sum("n")).first()[0] or 0) // BUCKET_STRINGS
    parts = (F.col("n") / BUCKET_STRINGS).cast("long") + 1
    wanted = found.select("minimiser", "row").join(shared.select("minimiser", parts.alias("parts")), "minimiser")
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("minimiser", "parts")).alias("wanted"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = word_arrays(batch.column("text"))
            s = stretches(words, window)
            lists = batch.column("wanted")
            asked = lists.flatten()
            minimiser = asked.field("minimiser").to_numpy().view(np.uint64)
            order = np.argsort(minimiser)
            minimiser, parts = minimiser[order], asked.field("parts").to_numpy()[order]
            at = np.minimum(np.searchsorted(minimiser, s.minimiser), len(minimiser) - 1)
            keep = np.flatnonzero(minimiser[at] == s.minimiser) if len(minimiser) else np.zeros(0, np.int64)
            parts = parts[at[keep]]
            first, last, text = s.first[keep], s.last[keep], s.text[keep]
            # Copies of a text spread over the parts of their minimiser by row.
            rows = batch.column("row").take(pa.array(text))
            part = (rows.to_numpy().view(np.uint64) % parts.astype(np.uint64)).astype(np.int64)
            buffer = words.data.tobytes()
            a, b = words.starts[first].tolist(), words.ends[last + window - 1].tolist()
            strings = pa.array([buffer[i:j] for i, j in zip(a, b, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [signed(s.minimiser[keep]), pa.array(part), pa.array(parts > 1), rows, pa.array(first - words.first[text]), strings],
                ["minimiser", "part", "is_split", "row", "first", "words"],
            )

    packed = docs.join(wanted, "row").mapInArrow(pack, "minimiser bigint, part bigint, is_split boolean, row bigint, first bigint, words string")
    bucket = F.pmod(F.xxhash64("minimiser", "part"), F.lit(buckets)).alias("bucket")

    def count(strings: pa.Table) -> pa.Table:
        words = word_arrays(strings.column("words").combine_chunks())
        starts = words.starts_of(window)
        one, other = words.rolling(window)[starts], words.rolling(window, OTHER_ODD)[starts]
        order = np.lexsort((other, one))
        same = (one[order][1:] == one[order][:-1]) & (other[order][1:] == other[order][:-1])
        twin = np.zeros(len(order), bool)
        twin[order[1:][same]] = True
        is_later = twin.copy()
        twin[order[:-1][same]] = True
        text = words.text_of[starts]
        rows, firsts = strings.column("row").to_numpy(), strings.column("first").to_numpy()
        place = starts - words.first[text] + firsts[text]

        hits = np.flatnonzero(twin)
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (np.diff(text[hits]) != 0)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(hits)) - 1 if len(hits) else heads
        # Each distinct window of a split minimiser is compared with the other buckets.
        open_ = np.flatnonzero(strings.column("is_split").to_numpy()[text] & ~is_later)
        picked = np.concatenate([hits[heads], open_])
        after = np.concatenate([place[hits[tails]], place[open_]]) + window
        none = pa.nulls(len(heads), pa.int64())
        return pa.table(
            {
                "row": rows[text[picked]],
                "first": place[picked],
                "after": after,
                "one": pa.concat_arrays([none, signed(one[open_])]),
                "other": pa.concat_arrays([none, signed(other[open_])]),
            }
        )

    def count_all(strings: pa.Table) -> pa.Table:
        return pa.concat_tables(map(count, by_minimiser(strings)))

    ranges = packed.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(count_all, "row bigint, first bigint, after bigint, one bigint, other bigint")
    ranges = area.stage(ranges, "repeated-ranges")
    across = ranges.where("one IS NOT NULL")
    twice = across.groupBy("one", "other").count().where("count > 1").drop("count")
    return ranges.where("one IS NULL").select("row", "first", "after").unionByName(across.join(twice, ["one", "other"]).select("row", "first", "after"))


def remove_repeats(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``dedup``: ``n_words``, ``n_removed`` and ``kept``, the remaining words.

    A word goes if a window of ``window`` words around it starts anywhere else
    in the corpus too, in the same text included; all occurrences go, the first
    as well.  Windows are judged on the input.  ``kept`` has one space between words.  Repeated
    rows remove each other.  NULL and blank texts have no words.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    texts = docs.select(key.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    with StagingArea(docs.sparkSession, "repeats") as area:
        ranges = repeated_ranges(texts, window, area).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "after"))).alias("_ranges"))
        ranges = stage(ranges, "ranges-by-row")
    joined = docs.withColumn("_row", key).join(ranges.withColumnRenamed("row", "_row"), "_row", "left")
    without = F.arrow_udf(cut, "n_words bigint, n_removed bigint, kept string")
    return joined.withColumn("dedup", without(F.col(text), F.col("_ranges"))).drop("_row", "_ranges")


def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Texts without the words in ``ranges``, which are sorted and may overlap."""
    counts, removed, kept = [], [], []
    for text, cuts in zip(texts.cast(pa.binary()), ranges, strict=True):
        words = (text.as_py() or b"").split()
        counts.append(len(words))
        rest, done = [], 0
        for span in cuts.as_py() or ():
            rest += words[done : span["first"]]
            done = max(done, span["after"])
        rest += words[done:]
        removed.append(len(words) - len(rest))
        kept.append(b" ".join(rest))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"]
    )
