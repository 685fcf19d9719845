"""Choose documents that resemble good ones by importance resampling.

Two generative models over hashed words and word pairs are estimated: one from
texts labelled good, one from all texts.  A document's importance is the ratio
of its probabilities under the two.  Adding Gumbel noise to the logarithm of
the ratio and keeping the highest sums samples documents without replacement
in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.word_arrays import WordArrays, pieces, word_arrays
from listinglens.operators.quantiles import Quantile, exact_quantiles
from listinglens.session import stage

#: Hash buckets of the n-gram models.
BUCKETS = 1 << 15


def ngram_buckets(found: WordArrays) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and word pair."""
    text_of = found.text_of
    hashes, firsts = zip(*(found.windows(size) for size in (1, 2)), strict=True)
    return (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64), text_of[np.concatenate(firsts)]


def log_ratios(docs: DataFrame, good_ids: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its probability among the good texts over that among all texts.

    Each task sends one count per bucket, so what is gathered is bounded by the buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, every = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches):
            buckets, text_of = ngram_buckets(word_arrays(batch.column("text"), lower=True))
            is_good = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), good_ids)
            every += np.bincount(buckets, minlength=BUCKETS)
            good += np.bincount(buckets[is_good[text_of]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(good), pa.array(every)], ["bucket", "good", "every"])

    sums = docs.mapInArrow(count, "bucket bigint, good bigint, every bigint").groupBy("bucket").agg(F.sum("good"), F.sum("every"))
    counts = np.ones((BUCKETS, 2))
    for bucket, good, every in sums.collect():
        counts[bucket] += good, every
    shares = counts / counts.sum(axis=0)
    return np.log(shares[:, 0] / shares[:, 1])


def good_share(labels: DataFrame) -> float:
    """Share of good texts among the ``labels`` (``doc_id``, ``is_good``), repeated rows counted once; 1 where nothing is labelled."""
    share = labels.distinct().agg(F.avg(F.col("is_good").cast("double"))).first()[0]
    return 1.0 if share is None else share


def resample(
    docs: DataFrame,
    good: DataFrame,
    share: float = 1.0,
    most_labelled: int = 50_000,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The sampled documents: ``doc_id``, ``importance`` (log ratio) and ``priority`` (with noise).

    ``good`` holds the ids of texts labelled good; the target model learns from at
    most ``most_labelled`` of them, chosen by hash.  ``share`` of the texts with words are
    kept, and all that tie with the last; ``good_share`` estimates how many are good.  Texts without
    words, NULL included, are never sampled.  Equal input gives equal samples; an empty table gives none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chosen = good.select(F.col(doc_id).cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most_labelled)
    ratios = log_ratios(rows, np.array([row["doc_id"] for row in chosen.collect()], np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            buckets, text_of = ngram_buckets(word_arrays(batch.column("text"), lower=True))
            sums = np.bincount(text_of, ratios[buckets], minlength=batch.num_rows)
            has_words = pa.array(np.bincount(text_of, minlength=batch.num_rows) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(has_words), pa.array(sums).filter(has_words)], ["doc_id", "importance"])

    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, importance double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    scored = stage(scored.withColumn("priority", F.col("importance") - F.log(-F.log(uniform))), "importance")
    # From the highest priority down, so that a whole share keeps no text too many.
    last = exact_quantiles(scored.select((-F.col("priority")).alias("place")), [Quantile("last", "place", share)])["last"]
    return scored.where(-F.col("priority") <= F.lit(last))
