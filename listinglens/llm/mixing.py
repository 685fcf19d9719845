"""Mix sources to target weights by Sainte-Laguë apportionment.

The words of the mix are divided into blocks of equal size.  Sources receive
blocks by highest quotients ``target / (2 k + 1)``, and each source hands its
blocks on to its shards the same way, so every shard has a whole number of
blocks to deliver.  Within a shard the documents stand in a seeded order, end
to end in a ring, and the shard delivers that many blocks from a seeded start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.session import stage

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3) -> DataFrame:
    """Target words per source: ``sizes`` (``source``, ``source_size``) with ``target``.

    Targets are proportional to the weights, share out the sum of all sizes and
    stop at ``most`` times the source's size; what a full source cannot take is
    shared by weight among the others.  Sources fill up in the order of
    capacity per weight, so running sums give the common level of the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
    room = F.col("source_size") * F.lit(float(most))
    fill = Window.orderBy(room / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    order = room / F.col("_weight")
    leveled = weighted.withColumn("_open", F.when(order >= level, F.struct(order.alias("order"), level.alias("level"))))
    rest = F.min("_open").over(everything)["level"]
    target = F.least(room, F.coalesce(rest * F.col("_weight"), room))
    return leveled.withColumn("target", target).select("source", "source_size", "target")


def apportion(cells: DataFrame, group: Sequence[str], key: str, votes: str, seats: str) -> DataFrame:
    """``cells`` with ``blocks``: the whole ``seats`` of each group shared by highest quotients of ``votes``.

    No cell can differ from its exact share by more than half a block plus half
    its share of the number of cells.  Only the quotients within that distance
    are ranked; those above it are won in any case.  Ties go to the lower ``key``.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(whole)), F.lit(0.0))
    slack = F.ceil(share * F.count(F.lit(1)).over(whole) / 2) + 1
    sure = F.greatest(F.lit(0), F.floor(share * F.col(seats)) - slack)
    ranges = cells.withColumns({"_sure": sure.cast("long"), "_slack": slack.cast("long")})
    left = F.col(seats) - F.sum("_sure").over(whole)
    quotients = ranges.withColumn("_left", left).withColumn("_k", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 2 * F.col("_slack") + 1)))
    ranked = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), F.col(key).asc_nulls_last(), "_k")
    won = quotients.withColumn("_won", (F.row_number().over(ranked) <= F.col("_left")) & (F.col(votes) > 0))
    return won.groupBy(*cells.columns).agg((F.first("_sure") + F.sum(F.col("_won").cast("long"))).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = WEIGHTS,
    most: int = 3,
    block: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` gives a document's words and ``taken`` how many of them the mix
    takes, repeats counted, at most ``most`` times the size.  A source's sum of
    ``taken`` is within half a ``block`` per shard of its target.  Shards hold about
    ``shard_words`` words, so a source of any size is ordered in parallel.  Equal
    input gives equal results.  NULL sources count as one source, documents
    without words take nothing, and an empty table gives an empty mix.
    """
    sized = stage(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.cast("long").alias("size")), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    sources = sources.withColumn("_all", F.lit(0)).withColumn("_seats", F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long"))
    sources = apportion(sources, ["_all"], "source", "target", "_seats").withColumnRenamed("blocks", "source_blocks")
    sources = stage(sources.select(F.col("source").alias("_source"), "source_size", "target", "source_blocks"), "mix-sources")

    shards = F.ceil(F.col("source_size") / shard_words).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumns({"_order": order, "shard": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest(shards, F.lit(1)))})

    cells = dealt.groupBy("source", "shard", "source_blocks").agg(F.sum("size").cast("double").alias("shard_size"))
    quotas = apportion(cells, ["source"], "shard", "shard_size", "source_blocks").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "blocks"
    )

    ring = Window.partitionBy("source", "shard").orderBy("_order", "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    length = F.col("shard_size").cast("long")
    wanted = F.least(F.col("blocks") * block, length * most)
    rounds = F.coalesce(F.try_divide(wanted, length).cast("long"), F.lit(0))
    begin = F.coalesce(F.try_mod(F.abs(F.xxhash64(F.lit(seed + 2), "source", "shard") % (1 << 40)), length), F.lit(0))
    joined = joined.withColumns({"_length": length, "_rounds": rounds, "_begin": begin}).withColumn("_stop", F.col("_begin") + wanted - F.col("_rounds") * length)

    def overlap(shift: Column) -> Column:
        low = F.greatest(F.col("_end") - F.col("size") + shift, F.col("_begin"))
        return F.greatest(F.lit(0), F.least(F.col("_end") + shift, F.col("_stop")) - low)

    taken = F.col("_rounds") * F.col("size") + overlap(F.lit(0)) + overlap(F.col("_length"))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
