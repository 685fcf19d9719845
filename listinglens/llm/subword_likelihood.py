"""Document probability under a subword lattice.

A word can be cut into vocabulary pieces in many ways.  A forward recursion in
log space sums the probabilities of all of them, so a word's probability does
not hang on one segmentation.  The vocabulary is that of a public tokenizer;
the weights of its pieces come from the training texts.  Words of the training
texts also run through the lattice as one edge, weighted by their discounted count.

Each distinct word is scored once.  The most frequent words, whose number is
bounded, are looked up in the tasks that read the texts; all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from listinglens.llm.word_arrays import pieces, word_arrays
from listinglens.session import stage

WORD_START = "▁"
#: Share of a count that whole words give up to the pieces.
DISCOUNT = 0.5
#: Words that make up at least this share of the training tokens are looked up where texts are read.
#: There can be no more of them than its reciprocal, whatever the size of the corpus.
FREQUENT_SHARE = 1 / (1 << 20)


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


class Lattice:
    """All segmentations of a word into pieces with the given log probabilities."""

    def __init__(self, weights: dict[str, float], byte_weight: float):
        self.edges: dict[str, float | None] = {}
        for piece in weights:
            for end in range(1, len(piece)):
                self.edges.setdefault(piece[:end], None)  # a prefix, so that longer pieces are tried
        self.edges.update(weights)
        self.byte_weight = byte_weight

    def log_probability(self, word: str) -> float:
        """Log of the summed probability of all segmentations; characters without a piece go by bytes."""
        text, edges = WORD_START + word, self.edges
        n = len(text)
        reached = [-math.inf] * (n + 1)
        reached[0] = 0.0
        for start in range(n):
            so_far = reached[start]
            if so_far == -math.inf:
                continue
            if edges.get(text[start]) is None:
                self.extend(reached, start + 1, so_far + self.byte_weight * len(text[start].encode()))
            for end in range(start + 1, n + 1):
                piece = text[start:end]
                if piece not in edges:
                    break
                if (weight := edges[piece]) is not None:
                    self.extend(reached, end, so_far + weight)
        return reached[n]

    @staticmethod
    def extend(reached: list[float], at: int, value: float) -> None:
        old = reached[at]
        high, low = (value, old) if value > old else (old, value)
        reached[at] = high if low == -math.inf else high + math.log1p(math.exp(low - high))


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct words of ``texts`` (``text``, ``trains``): ``hash``, ``word`` and ``n``, its count in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=8_000_000):
            found = word_arrays(batch.column("text"), lower=True)
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)
            hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            counts = np.bincount(which, trains[found.text_of], minlength=len(hashes)).astype(np.int64)
            buffer = found.data.tobytes()
            words = [buffer[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], ["hash", "word", "n"]
            )

    return texts.mapInArrow(count, "hash bigint, word string, n bigint").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def piece_weights(words: DataFrame, model_file: str) -> np.ndarray:
    """Log probability of every vocabulary piece, from the tokenizer's segmentation of the training words.

    Each distinct word counts once: frequent words have edges of their own, and
    what is left to the pieces are new words, which resemble rare ones.
    """
    size = vocabulary(model_file).get_piece_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = vocabulary(model_file), np.zeros(size)
        for batch in batches:
            encoded = model.encode(batch.column("word").to_pylist(), num_threads=1)
            sums += np.bincount(np.fromiter((piece for word in encoded for piece in word), np.int64), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(sums)], ["piece", "n"])

    counts = np.full(size, 0.5)
    for piece, n in words.where("n > 0").select("word").mapInArrow(count, "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    return np.log(counts / counts.sum())


def score_words(words: DataFrame, weights: np.ndarray, model_file: str, n_tokens: int, n_distinct: int) -> DataFrame:
    """``hash``, ``n``, ``base`` and ``score``: log10 probability of each word by its count alone and by the lattice."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(model_file)
        named = {model.id_to_piece(i): float(weights[i]) for i in range(len(weights)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        by_byte = float(np.mean([weights[i] for i in range(len(weights)) if model.is_byte(i)] or [weights.min()]))
        lattice = Lattice(named, by_byte)
        left_over = math.log(DISCOUNT * n_distinct / n_tokens)
        for batch in batches:
            n = batch.column("n").to_numpy()
            by_pieces = np.array([lattice.log_probability(word) for word in batch.column("word").to_pylist()]) + left_over
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(n - DISCOUNT, 0) / n_tokens)
            base = np.log10((n + 1) / (n_tokens + n_distinct + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), batch.column("n"), pa.array(base), pa.array(np.logaddexp(whole, by_pieces) / math.log(10))],
                ["hash", "n", "base", "score"],
            )

    return words.select("hash", "word", "n").mapInArrow(score, "hash bigint, n bigint, base double, score double")


def score_documents(docs: DataFrame, trains: Column, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each document under a model learned from the rows where ``trains`` holds.

    Tokens are lower-case words and one end per document.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word counts with one added) and ``score`` (the lattice).
    NULL and blank texts are the end token alone.  Ids are taken to be unique:
    rows that share one are scored as one document.  ``model_file`` is a
    sentencepiece model at a path that every executor can read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    counted = stage(count_words(rows.select("text", "trains")), "lm-words")
    ends = rows.where("trains").count()
    sums = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    n_tokens, n_distinct = sums["n"] + ends, sums["distinct"] + int(ends > 0)
    weights = piece_weights(counted, model_file)
    scored = stage(score_words(counted, weights, model_file, max(1, n_tokens), max(1, n_distinct)), "lm-scores")

    top = scored.where(F.col("n") >= max(1.0, n_tokens * FREQUENT_SHARE)).toPandas().sort_values("hash")
    known, n, base, score = (top[c].to_numpy() for c in ("hash", "n", "base", "score"))
    end_base = math.log10((ends + 1) / (n_tokens + n_distinct + 1))
    end_score = math.log10((ends + 1) / (n_tokens + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = word_arrays(batch.column("text"), lower=True)
            hashes, text_of, rows = found.hashes.view(np.int64), found.text_of, batch.num_rows
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            sums = [np.bincount(text_of[hit], values[at[hit]], minlength=rows) for values in (base, score, (n > 0).astype(float))]
            ids = batch.column("doc_id")
            rare = np.flatnonzero(~hit)
            # One row per document with its sums, then one per rare word.
            none = np.zeros(len(rare))
            columns = [
                pa.concat_arrays([ids, ids.take(pa.array(text_of[rare]))]),
                pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(hashes[rare])]),
                pa.array(np.concatenate([np.diff(found.first), none.astype(np.int64)])),
                *[pa.array(np.concatenate([values, none])) for values in sums],
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "words", "base", "score", "known"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    parts = rows.select("doc_id", "text").mapInArrow(look_up, f"doc_id {id_type}, hash bigint, words bigint, base double, score double, known double")
    rare = parts.where("hash IS NOT NULL").select("doc_id", "hash").join(scored, "hash")
    rare = rare.select("doc_id", F.lit(0).cast("long").alias("words"), "base", "score", (F.col("n") > 0).cast("double").alias("known"))
    return (
        parts.where("hash IS NULL").drop("hash").unionByName(rare)
        .groupBy("doc_id")
        .agg(*[F.sum(c).alias(c) for c in ("words", "base", "score", "known")])
        .select(
            "doc_id",
            (F.col("words") + 1).alias("n_tokens"),
            (F.col("known").cast("long") + int(ends > 0)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + end_base).alias("base_score"),
            (F.col("score") + end_score).alias("score"),
        )
    )
