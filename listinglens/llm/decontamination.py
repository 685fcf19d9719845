"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items are partitioned by the size of their shingle sets, and each partition
keeps as many of an item's smallest shingle hashes as its containment threshold
calls for.  An item with at least that share of its shingles in a document
then shares at least one of the kept hashes with it, so the search misses none.
The candidates are verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import let, shingle_hashes, words
from listinglens.session import stage


def window_hashes(word_array: Column, lengths: Sequence[int]) -> Column:
    """Hashes of all runs of so many words, each as ``shingle_hashes`` gives for a text that is no longer."""

    def runs(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_array) - (length - 1))
        hashes = F.transform(starts, lambda start: F.xxhash64(F.array_join(F.slice(word_array, start, F.lit(length)), " ")))
        return F.when(F.size(word_array) >= length, hashes).otherwise(F.array().cast("array<bigint>"))

    return F.concat(*[runs(length) for length in lengths])


def find_contained(
    items: DataFrame,
    docs: DataFrame,
    percent: int = 75,
    size: int = 5,
    item_id: str = "item_id",
    doc_id: str = "doc_id",
    text: str = "text",
    short_inside: bool = True,
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` where the document holds ``percent`` % or more of the item's shingles.

    ``n_shared`` and ``n_shingles`` (of the item) give the exact containment.
    Shingles are ``size`` lower-case words; an item with fewer words is one shingle,
    found wherever these words follow each other, or only as the whole text of a
    document if ``short_inside`` is false.  NULL and blank texts match nothing, and
    repeated rows of an id give one pair with the highest containment.  The
    search table is broadcast only where it is below Spark's broadcast threshold.
    """

    n_words = F.size(words(F.col(text))).alias("n_words")
    short = items.select(n_words).where(F.col("n_words").between(1, size - 1)).distinct().collect() if short_inside else []
    lengths = sorted(row["n_words"] for row in short)

    def shingled(table: DataFrame, key: str, lengths: Sequence[int] = ()) -> DataFrame:
        def hashed(w: Column) -> Column:
            return F.array_union(shingle_hashes(w, size), window_hashes(w, lengths)) if lengths else shingle_hashes(w, size)

        hashes = let(words(F.lower(F.col(text))), hashed)
        return table.select(F.col(key).alias(key), hashes.alias("shingles"))

    sets = shingled(items, item_id).select(F.col(item_id).alias("item_id"), "shingles").where(F.size("shingles") > 0)
    n = F.size("shingles")
    # All sets with the same number of binary digits in their size form a partition.
    largest = F.call_function("shiftleft", F.lit(1), F.floor(F.log2(n)).cast("int") + F.lit(1)) - F.lit(1)
    kept = largest - F.ceil(largest * F.lit(percent) / 100).cast("int") + F.lit(1)
    sketched = stage(sets.withColumn("sketch", F.slice(F.sort_array("shingles"), F.lit(1), kept)), "item-sketches")

    search = stage(sketched.select(F.explode("sketch").alias("hash"), "item_id").distinct(), "item-search")
    seen = shingled(docs, doc_id, lengths).select(F.col(doc_id).alias("doc_id"), F.explode("shingles").alias("hash"))
    candidates = stage(seen.join(search, "hash").select("doc_id", "item_id").distinct(), "item-candidates")

    found = shingled(docs.join(candidates.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_semi"), doc_id, lengths)
    pairs = found.select(F.col(doc_id).alias("doc_id"), F.col("shingles").alias("doc_shingles")).join(candidates, "doc_id").join(sketched, "item_id")
    shared = F.size(F.array_intersect("doc_shingles", "shingles"))
    return (
        pairs.select("doc_id", "item_id", shared.cast("long").alias("n_shared"), n.cast("long").alias("n_shingles"))
        .where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.n_shingles")
    )
