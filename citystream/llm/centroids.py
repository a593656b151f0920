"""Exact k-means on integer vectors, with bounds that spare most distance computations.

Every vector keeps its two nearest centroids, an upper bound of the distance to
the nearest one and a lower bound of that to all others. When centroids move, the
bounds move with them, and as long as they stay apart the vector keeps its
cluster unseen. Otherwise the search starts from the closer of the two remembered
centroids and goes through its neighbours in the order of their distance. None
beyond the sum of the start's distance and the second-best one so far can matter,
so each better find shrinks the ball that is left to search. Bounds are floating
point with a margin; whatever survives them is compared in exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.scratch import settle

#: Larger components would not keep squared distances within 64-bit integers.
LARGEST = 1 << 27
#: Relative margin by which floating-point bounds must be apart.
MARGIN = 1e-9
STATE = "vec_id long, vector array<long>, cluster int, second int, upper double, lower double"


class Centroids:
    """The centroids of one round: their mutual distances and each one's neighbours, nearest first."""

    def __init__(self, vectors: np.ndarray, before: np.ndarray | None = None):
        self.vectors = vectors
        apart = vectors[:, None, :] - vectors[None, :, :]
        self.apart = np.sqrt((apart * apart).sum(axis=2).astype(np.float64))
        self.near = np.argsort(self.apart, axis=1, kind="stable")
        moved = np.zeros(len(vectors)) if before is None else np.sqrt(((vectors - before) ** 2).sum(axis=1).astype(np.float64))
        self.moved = moved
        order = np.argsort(moved)
        self.most_moved, self.most = moved[order[-1]], order[-1]
        self.next_moved = moved[order[-2]] if len(vectors) > 1 else 0.0

    def squares(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The exact squared distance of each vector to one centroid."""
        gap = vectors - self.vectors[which]
        return np.einsum("ij,ij->i", gap, gap)

    def search(self, vectors: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
        """(nearest, second nearest, their distances) of every vector; equal distances go to the smaller number.

        ``one`` and ``two`` are guesses of where each vector belongs.
        """
        first, second = self.squares(vectors, one), self.squares(vectors, two)
        swap = (second < first) | ((second == first) & (two < one))
        start = np.where(swap, two, one)
        best, other = start.copy(), np.where(swap, one, two)
        best_square, other_square = np.where(swap, second, first), np.where(swap, first, second)
        other_square = np.where(best == other, np.iinfo(np.int64).max, other_square)
        reach = np.sqrt(best_square.astype(np.float64))
        alive = np.arange(len(vectors))
        for rank in range(len(self.vectors)):
            candidate = self.near[start[alive], rank]
            ball = (reach[alive] + np.sqrt(other_square[alive].astype(np.float64))) * (1 + MARGIN)
            inside = self.apart[start[alive], candidate] <= ball
            alive, candidate = alive[inside], candidate[inside]
            if not len(alive):
                break
            new = (candidate != best[alive]) & (candidate != other[alive])
            at, candidate = alive[new], candidate[new]
            square = self.squares(vectors[at], candidate)
            wins = (square < best_square[at]) | ((square == best_square[at]) & (candidate < best[at]))
            up = at[wins]
            other[up], other_square[up] = best[up], best_square[up]
            best[up], best_square[up] = candidate[wins], square[wins]
            closer = ~wins & (square < other_square[at])
            other[at[closer]], other_square[at[closer]] = candidate[closer], square[closer]
        return best, other, np.sqrt(best_square.astype(np.float64)), np.sqrt(other_square.astype(np.float64))

    def assign(self, vectors, cluster, second, upper, lower) -> tuple[np.ndarray, ...]:
        """The state of every vector under these centroids, given the one under those before."""
        upper = (upper + self.moved[cluster]) * (1 + MARGIN)
        lower = (lower - np.where(cluster == self.most, self.next_moved, self.most_moved)) * (1 - MARGIN)
        half = self.apart[np.arange(len(self.vectors)), self.near[:, 1]] / 2 if len(self.vectors) > 1 else np.array([np.inf])
        # A duplicate of a centroid lies at distance 0, which no bound gets below.
        safe = np.maximum(lower, half[cluster] * (1 - MARGIN))
        unsure = np.flatnonzero(~(upper < safe))
        upper[unsure] = np.sqrt(self.squares(vectors[unsure], cluster[unsure]).astype(np.float64)) * (1 + MARGIN)
        unsure = unsure[~(upper[unsure] < safe[unsure])]
        cluster, second = cluster.copy(), second.copy()
        cluster[unsure], second[unsure], upper[unsure], lower[unsure] = self.search(vectors[unsure], cluster[unsure], second[unsure])
        return cluster, second, upper, lower


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _assigned(centroids: Centroids):
    def run(batches):
        for batch in batches:
            vectors = _matrix(batch.column(1), centroids.vectors.shape[1])
            state = [column.to_numpy(zero_copy_only=False).copy() for column in batch.columns[2:]]
            columns = [pa.array(x, t) for x, t in zip(centroids.assign(vectors, *state), (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["vec_id", "vector", "cluster", "second", "upper", "lower"])

    return run


def _sums(count: int, dimensions: int):
    """One row per cluster and task: how many vectors it has there, and their sum."""

    def run(batches):
        sums, sizes = np.zeros((count, dimensions), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            cluster = batch.column(1).to_numpy()
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(_matrix(batch.column(0), dimensions)[order], first, axis=0)
                sizes += np.bincount(cluster, minlength=count)
        rows = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(sizes[rows]), pa.array(list(sums[rows]), pa.list_(pa.int64()))], names=["cluster", "size", "sums"])

    return run


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    count, dimensions = centroids.shape
    parts = state.select("vector", "cluster").mapInArrow(_sums(count, dimensions), "cluster int, size long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    moved = centroids.copy()
    # One row per cluster, whatever the number of vectors.
    for cluster, size, *sums in parts.groupBy("cluster").agg(F.sum("size"), *totals).collect():
        moved[cluster] = [int(x) // size for x in sums]
    return moved


def cluster_vectors(vectors: DataFrame, starts: DataFrame, rounds: int = 5) -> DataFrame:
    """Assign every vector to one of the centroids that grow out of ``starts``.

    ``vectors`` has ``vec_id`` and ``vector`` (integers, all of one length, none
    null); ``starts`` has the first centroids as ``vector``, numbered in the order of ``number``,
    and fits into memory. Each round assigns all vectors to their nearest centroid
    (the smaller number of equally near ones) and moves every centroid to the
    floor of their mean; then they are assigned once more.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``. Repeated rows count each time. Vectors with a component of
    2^27 or more either way raise an error, as their distances would not fit.
    """
    centroids = np.array([row.vector for row in starts.orderBy("number").collect()], dtype=np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("a vector has a component of 2^27 or more")).cast("array<long>"))
    unknown = F.lit(float("inf"))
    state = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), checked.alias("vector"), F.lit(0).alias("cluster"), F.lit(min(1, len(centroids) - 1)).alias("second"), unknown.alias("upper"), F.lit(0.0).alias("lower")
    )
    now = Centroids(centroids)
    for _ in range(rounds):
        state = settle(state.mapInArrow(_assigned(now), STATE), "centroids")
        moved = _moved(state, now.vectors)
        now = Centroids(moved, now.vectors)
    placed = settle(state.mapInArrow(_assigned(now), STATE).mapInArrow(_distances(now), "vec_id long, cluster int, distance long"), "centroids")
    sums = {cluster: int(total) for cluster, total in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digest = lambda row: hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()
    facts = [(cluster, total, sum(sums.values()), digest(now.vectors[cluster])) for cluster, total in sums.items()]
    table = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _distances(centroids: Centroids):
    def run(batches):
        for batch in batches:
            cluster = batch.column(2).to_numpy()
            square = centroids.squares(_matrix(batch.column(1), centroids.vectors.shape[1]), cluster)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(square)], names=["vec_id", "cluster", "distance"])

    return run
