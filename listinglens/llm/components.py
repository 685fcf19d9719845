"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.session import StagingArea, stage

#: Links that one task contracts at a time.
LINKS_AT_A_TIME = 1 << 20


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node of these to the least node that they connect it with; the least ones have none."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (differ := root[a] != root[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a partition, contracted piece by piece."""
    held: list[pa.RecordBatch] = []

    def release() -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(end) for end in contracted(links["a"].to_numpy(), links["b"].to_numpy())], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS_AT_A_TIME:
            yield release()
    if held:
        yield release()


def connected_components(edges: DataFrame, links_per_task: int = LINKS_AT_A_TIME // 4) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node of ``edges`` (``a``, ``b``, both ``bigint``).

    Each round links every node's neighbours to the least of them, first the
    greater ones, then the smaller ones (the large-star and small-star steps of
    Kiveris et al., 2014), until each node is linked to its component alone.
    Every task also contracts the links that it holds, about ``links_per_task``, so that
    most components need one round.  Rounds grow with the logarithm of the graph, and no
    neighbourhood is collected.
    """
    with StagingArea(edges.sparkSession, "components") as area:
        links = area.stage(edges.where("a <> b").select("a", "b").mapInArrow(contract, "a bigint, b bigint"), "links")
        while True:
            ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
            nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least_up"))
            n_links, n_open = nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.count_if(F.expr("up > 1 OR up = 1 AND least_up = 0"))).first()
            n_tasks = 1 + n_links // links_per_task
            if not n_open:
                break
            both = links.union(links.select("b", "a"))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            least = large.groupBy("a").agg(F.min("b").alias("least"))
            small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
            links = area.stage(small.distinct().coalesce(n_tasks).mapInArrow(contract, "a bigint, b bigint"), "links")
        found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        return stage(found.coalesce(n_tasks), "components")
