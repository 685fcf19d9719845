"""One function per corpus query, each taking (spark, data folder) and returning a DataFrame.

A data folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.best_fit import pack_documents
from listinglens.llm.centroids import cluster_vectors
from listinglens.llm.columns import words
from listinglens.llm.decontamination import find_contained
from listinglens.llm.html_text import extract_text
from listinglens.llm.importance import good_share, resample
from listinglens.llm.mixing import mix_sources
from listinglens.llm.ngram_jaccard import group_similar
from listinglens.llm.quality_rules import apply_rules
from listinglens.llm.source_divergence import compare_sources
from listinglens.llm.substring_dedup import remove_repeats
from listinglens.llm.subword_likelihood import score_documents
from listinglens.llm.token_counts import count_tokens
from listinglens.llm.url_reputation import host_of, host_reputation, judge_urls


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages that occur elsewhere too, and a digest of the other words."""
    cut = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "dedup.n_words", "dedup.n_removed", F.sha2("dedup.kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return group_similar(read(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sample_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled by their likeness to those labelled good and not toxic, as large a share as these have of the labels."""
    labels = read(spark, folder, "labels").select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("is_good"))
    return resample(read(spark, folder, "documents"), labels.where("is_good").select("doc_id"), good_share(labels))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(docs, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_contained(read(spark, folder, "benchmark"), read(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counted = count_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def judge_pages_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the URL rule that fits and the verdict.

    A page counts as bad where its label says low quality or toxic; labels are matched by id.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    )
    outcomes = pages.join(labels, "page_id").select(host_of(F.col("url")).alias("host"), "is_bad")
    return judge_urls(pages, host_reputation(outcomes)).select("page_id", "judged.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    mixed = mix_sources(read(spark, folder, "documents"), F.size(words(F.col("text"))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, failed rules and the verdict of the quality rules for every document."""
    judged = apply_rules(read(spark, folder, "documents").select("doc_id", "text"))
    q = F.col("quality")
    too_short_or_repetitive = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return judged.select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        too_short_or_repetitive.alias("base_failed"),
        (q["kept"] & ~too_short_or_repetitive).alias("kept"),
        q["failed"].alias("failed"),
    )


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every source is from the others of its language, and the terms that mark it."""
    return compare_sources(read(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its squared distance, and a digest of the cluster's centroid."""
    clustered = cluster_vectors(read(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document, or piece of a longer one, stands in packed sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")
