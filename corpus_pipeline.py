"""Turn a table of raw documents into a training mix.

``STAGES`` lists the steps in their order.  Each takes (spark, docs, data
folder) and returns the documents that go on, with the columns of ``docs``; the
last one adds how much of each document the mix takes.  ``run`` writes every
step's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.columns import words
from listinglens.llm.decontamination import find_contained
from listinglens.llm.mixing import mix_sources
from listinglens.llm.ngram_jaccard import group_similar
from listinglens.llm.quality_rules import apply_rules
from listinglens.llm.substring_dedup import remove_repeats
from listinglens.session import stage


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, ``row``, so that none clashes with a column that an operator adds."""
    return F.struct(*docs.columns).alias("row")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return apply_rules(docs.select("text", whole_row(docs))).where("quality.kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the least id; of rows that share this id, the least one."""
    firsts = group_similar(docs).where("doc_id = component_id").select("doc_id")
    row = F.struct(*[c for c in docs.columns if c != "doc_id"])
    return docs.join(firsts, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row")).select("doc_id", "row.*").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that other documents hold too; those with nothing else go."""
    cut = remove_repeats(docs.select("doc_id", "text", whole_row(docs.drop("doc_id", "text"))))
    text = F.when(F.col("dedup.n_removed") > 0, F.col("dedup.kept")).otherwise(F.col("text")).alias("text")
    changed = cut.where("dedup.n_removed < dedup.n_words OR dedup.n_words = 0").select("doc_id", text, "row.*")
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; one of under five words, which any text may hold, counts only as a whole document."""
    leaks = find_contained(spark.read.parquet(f"{folder}/benchmark.parquet"), docs, short_inside=False).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, with ``n_words`` and ``taken``, the words it takes of each, repeats counted.

    Earlier columns of these two names are replaced.
    """
    mixed = mix_sources(docs, F.size(words(F.col("text")))).where("taken > 0")
    return docs.drop("n_words", "taken").join(mixed.select("doc_id", F.col("size").alias("n_words"), "taken"), "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
