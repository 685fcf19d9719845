"""Exact k-means in which most vectors keep their cluster without a look at all centroids.

Each vector carries an upper bound on the distance to its own centroid and a lower
bound on the distance to any other.  After the centroids have moved, the upper
bound grows by the way of the own centroid.  The lower bound would have to shrink
by the longest way that another centroid went, but all vectors of a cluster lie in
a sphere around its old centroid, and seen from there most centroids move sideways
or away.  The plane through the old centroid and the two positions of another one
tells how much nearer that one can have come to any point of the sphere; the lower
bound shrinks by that alone.  Where the bounds overlap, the vector is compared with all
centroids.  All distances that decide are exact integers.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.session import StagingArea, stage

#: Greatest absolute value of a component; with more, squared distances could exceed 64 bits.
LARGEST = 1 << 27
#: Relative room for rounding in bounds, which are kept as doubles.
SLACK = 1e-9


def approach(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer the move from ``old`` to ``new`` can bring a centroid to any point of a sphere.

    From a point x, the distance falls by at most the way times the cosine of the angle
    between the way and the line from its middle to x.  In the plane of the three positions the
    sphere is a disc, which covers an angle around its centre; the point at its near edge has the
    greatest cosine.  Nothing is gained where even that point lies behind the moving centroid.
    """
    way, to_center = new - old, center - (old + new) / 2
    length, distance = float(np.linalg.norm(way)), float(np.linalg.norm(to_center))
    if length == 0 or distance <= radius:
        return length
    angle = np.arccos(np.clip(way @ to_center / (length * distance), -1, 1))
    return length * max(0.0, float(np.cos(max(0.0, angle - np.arcsin(radius / distance)))))


@dataclass
class Move:
    """Centroids as whole numbers, and how far the bounds of each cluster loosen on the way to them."""

    centroids: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> Move:
        """The move from ``old`` to ``new`` centroids, with each cluster's vectors within ``radii`` of its old one."""
        a, b, others = old.astype(float), new.astype(float), range(len(old))
        lower = [max((approach(a[i], radii[i], a[j], b[j]) for j in others if j != i), default=0.0) for i in others]
        return cls(new, np.linalg.norm(b - a, axis=1) * (1 + SLACK), np.array(lower) * (1 + SLACK) + SLACK)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    return np.stack([np.square(vectors - c).sum(axis=1) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, move: Move) -> int:
    """Bring ``cluster`` and the bounds up to date after a move; returns how many vectors were compared with all centroids."""
    upper += move.upper[cluster]
    lower -= move.lower[cluster]

    def unsure(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + SLACK) + SLACK >= lower[rows]]

    # The exact distance to the own centroid often settles it.
    near = unsure(np.arange(len(vectors)))
    upper[near] = np.sqrt(np.square(vectors[near] - move.centroids[cluster[near]]).sum(axis=1))
    near = unsure(near)
    distances = squared_distances(vectors[near], move.centroids)
    cluster[near] = distances.argmin(axis=1)
    upper[near] = np.sqrt(distances.min(axis=1))
    lower[near] = np.sqrt(np.partition(distances, 1, axis=1)[:, 1]) if len(move.centroids) > 1 else np.inf
    return len(near)


#: Columns of a vector on its way through the rounds; the last three are those of a task's sums.
STATE = "vector binary, cluster int, upper double, lower double, total array<bigint>, size bigint, radius double"


def whole_vectors(rows: DataFrame, components: int) -> DataFrame:
    """``key`` and ``vector``, 32-bit integers floor(1024 x), of the vectors that can be clustered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), components))
            x = batch.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, components)
            usable = (np.abs(x) <= LARGEST / 1024).all(axis=1)  # NaN, which stands for NULL too, is not
            packed = [v.tobytes() for v in np.floor(1024 * x[usable]).astype("<i4")]
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(usable)), pa.array(packed, pa.binary())], ["key", "vector"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, vector binary")


def unpack(packed: pa.Array, components: int) -> np.ndarray:
    """The integers of packed vectors, one row each."""
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, components).astype(np.int64)


def assign(rows: DataFrame, components: int, move: Move) -> DataFrame:
    """``rows`` assigned to the centroids that ``move`` leads to, with new bounds.

    Each task adds one row per cluster with the sum of its vectors (``total``), their
    number (``size``) and their greatest upper bound (``radius``), so the next
    centroids need no second look at the vectors.
    """
    k = len(move.centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes, radii, key_type = np.zeros((k, components), np.int64), np.zeros(k, np.int64), np.zeros(k), None
        for batch in batches:
            n, key_type = len(batch), batch.column("key").type
            vectors = unpack(batch.column("vector"), components)
            cluster, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            reassign(vectors, cluster, upper, lower, move)
            for i in range(k):
                totals[i] += vectors[cluster == i].sum(axis=0)
            sizes += np.bincount(cluster, minlength=k)
            np.maximum.at(radii, cluster, upper)
            bounds = map(pa.array, (cluster, upper, lower))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *bounds, *(pa.nulls(n, t) for t in types[5:])], names)
        if key_type is not None:
            sums = pa.array(list(totals), types[5]), pa.array(sizes), pa.array(radii)
            number = pa.array(np.arange(k, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.nulls(k, key_type), pa.nulls(k, types[1]), number, *(pa.nulls(k, t) for t in types[3:5]), *sums], names)

    names = ["key", *(field.split()[0] for field in STATE.split(", "))]
    types = [None, pa.binary(), pa.int32(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.int64(), pa.float64()]
    return rows.select(names[:5]).mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {STATE}")


def next_centroids(state: DataFrame, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Floored means of the clusters, empty ones unmoved, and the radius of each cluster around its old centroid."""
    sums = state.where("size > 0")
    radii, new = np.zeros(len(old)), old.copy()
    for row in sums.groupBy("cluster").agg(F.max("radius").alias("radius")).collect():
        radii[row["cluster"]] = row["radius"]
    parts = sums.select("cluster", "size", F.posexplode("total").alias("component", "value"))
    parts = parts.groupBy("cluster", "component").agg(F.sum(F.col("value").cast("decimal(28, 0)")).alias("value"), F.sum("size").alias("size"))
    for row in parts.collect():
        new[row["cluster"], row["component"]] = int(row["value"]) // row["size"]
    return new, radii


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, components: int = 64, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per clustered vector: ``vec_id``, ``cluster``, its squared ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``.

    A vector's components x count as the integers floor(1024 x).  Vectors of another length than
    ``components``, with NULL, NaN or infinite components, or beyond 131,072 are left out.  The first
    centroids are the ``k`` vectors with the least SHA-256 of ``seed:vec_id``; with fewer vectors
    there are fewer clusters.  Each round assigns every vector to the nearest centroid, the lower
    number on ties, and moves the centroids to the floored means of their vectors; an empty cluster stays.
    Repeated rows count each; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    with contextlib.ExitStack() as areas:
        before = areas.enter_context(StagingArea(spark, "cluster-vectors"))
        rows = before.stage(whole_vectors(vectors.select(F.col(vec_id).alias("key"), F.col(vector).alias("vector")), components), "vectors")
        order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
        first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").toArrow().column("vector")
        centroids = unpack(first, components)

        # Bounds that settle nothing, so that the first round compares every vector with all centroids.
        state = rows.selectExpr("key", "vector", "0 AS cluster", "double('inf') AS upper", "0D AS lower")
        move = Move(centroids, np.zeros(len(centroids)), np.zeros(len(centroids)))
        for _ in range(rounds if len(centroids) else 0):
            area = areas.enter_context(StagingArea(spark, "cluster-round"))
            state = area.stage(assign(state.where("vector IS NOT NULL"), components, move), "assigned")
            before.close()
            before = area
            centroids, radii = next_centroids(state, move.centroids)
            if np.array_equal(centroids, move.centroids):
                break
            move = Move.between(move.centroids, centroids, radii)
        named = stage(distances(state.where("vector IS NOT NULL"), components, move), "clusters")

    sums = {row["cluster"]: row["distance"] for row in named.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    table = [(i, sums[i], sum(sums.values()), c.tolist()) for i, c in enumerate(centroids) if i in sums]
    clusters = spark.createDataFrame(table, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return named.join(F.broadcast(clusters), "cluster").select(F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def distances(state: DataFrame, components: int, move: Move) -> DataFrame:
    """The last assignment: ``key``, ``cluster`` and the exact squared ``distance`` to its centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpack(batch.column("vector"), components)
            cluster, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            reassign(vectors, cluster, upper, lower, move)
            distance = np.square(vectors - move.centroids[cluster]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster), pa.array(distance)], ["key", "cluster", "distance"])

    columns = state.select("key", "vector", "cluster", "upper", "lower")
    return columns.mapInArrow(run, f"key {state.schema['key'].dataType.simpleString()}, cluster int, distance bigint")
