"""Exact search for the largest inner products with M-trees.

The vectors are dealt to blocks of bounded size, and each block becomes an M-tree:
pages of objects around a pivot, with the distance to the pivot stored for each
object and a covering radius for each page. Queries visit pages together, each its most
promising ones first. The triangle inequality on the stored distances rules out pages and
objects without computing their distance, until no page can hold a better one.

Inner products follow from distances once every vector gets one more component
that brings it to the block's greatest length: with m that length,
``distance^2 = |query|^2 + m^2 - 2 * product``.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 64
FANOUT = 16
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 4096


class Best:
    """The ``k`` best ``(score, id)`` found so far for each of many queries, ties to the smaller id."""

    def __init__(self, count: int, k: int):
        # Free places have the least score and the largest id, so that all others come before them.
        self.scores = np.full((count, k), np.iinfo(np.int64).min)
        self.ids = np.full((count, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Take in new pairs, each for the query of that number, and return which queries have any."""
        changed = np.unique(queries)
        k = self.ids.shape[1]
        queries = np.r_[np.repeat(changed, k), queries]
        scores = np.r_[self.scores[changed].ravel(), scores]
        ids = np.r_[self.ids[changed].ravel(), ids]
        # The complement sorts falling scores, and unlike the negative it cannot overflow.
        order = np.lexsort((ids, ~scores, queries))
        top = order[np.searchsorted(queries[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top], ids[top]
        return changed

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the queries, with ids and scores."""
        free = (self.scores == np.iinfo(np.int64).min) & (self.ids == np.iinfo(np.int64).max)
        return np.nonzero(~free)[0], self.ids[~free], self.scores[~free]


class Tree:
    """A bulk-loaded M-tree; pages hold ``(pivot, distance to the parent's pivot, radius, content)``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.square = float(squares.max())
        points = np.c_[vectors, np.sqrt(np.maximum(self.square - squares, 0))]
        self.root = self._page(points, np.arange(len(ids)), points.mean(axis=0), None, np.random.default_rng(0))

    def _page(self, points, rows, pivot, above, random):
        away = np.linalg.norm(points[rows] - pivot, axis=1)
        to_parent = 0.0 if above is None else float(np.linalg.norm(pivot - above))
        if len(rows) <= PAGE:
            return pivot, to_parent, float(away.max()), (rows, away)
        pivots = points[random.choice(rows, FANOUT, replace=False)]
        squares = (pivots**2).sum(axis=1) - 2 * points[rows] @ pivots.T
        nearest = squares.argmin(axis=1)
        parts = [rows[nearest == k] for k in range(FANOUT)]
        if max(map(len, parts)) == len(rows):
            parts = np.array_split(rows, FANOUT)
        pages = [self._page(points, part, points[part].mean(axis=0), pivot, random) for part in parts if len(part)]
        table = [np.array([page[i] for page in pages]) for i in range(3)]
        return pivot, to_parent, float(away.max()), (pages, *table)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of queries, with id and score of the ``k`` best for each, ties to the smaller id; a query's own id is left out.

        The queries that need a page visit it together, so that one matrix product
        gives all their scores.
        """
        points = np.c_[queries.astype(np.float64), np.zeros(len(queries))]
        squares = (points**2).sum(axis=1)
        both = squares + self.square
        # No sum of products is above the product of both lengths. Up to 2^53 floats hold it exactly.
        exact = np.float64 if max(self.square, squares.max()) < 2**53 else np.int64
        vectors, queries = self.vectors.astype(exact), queries.astype(exact)
        best = Best(len(queries), k)

        def radius(asked):
            """How far from these queries a better one can be, with some room for rounding."""
            return np.sqrt(np.maximum(0.0, both[asked] - 2.0 * best.scores[asked, -1])) + 1e-6 * (1 + np.sqrt(both[asked]))

        reach = radius(np.arange(len(queries)))

        def visit(page, asked, away):
            if len(page[3]) == 2:
                rows, stored = page[3]
                rows = rows[(stored >= (away - reach[asked]).min()) & (stored <= (away + reach[asked]).max())]
                scores = queries[asked] @ vectors[rows].T
                query, row = np.nonzero(scores >= best.scores[asked, -1][:, None])
                scores, query, ids = scores[query, row].astype(np.int64), asked[query], self.ids[rows[row]]
                better = (ids != query_ids[query]) & ((scores > best.scores[query, -1]) | (ids < best.ids[query, -1]))
                changed = best.add(query[better], scores[better], ids[better])
                reach[changed] = radius(changed)
                return
            pages, pivots, to_parent, radii = page[3]
            near = np.flatnonzero((np.abs(away[:, None] - to_parent) - radii <= reach[asked][:, None]).any(axis=0))
            if not len(near):
                return
            squared = squares[asked][:, None] + (pivots[near] ** 2).sum(axis=1) - 2 * points[asked] @ pivots[near].T
            distances = np.sqrt(np.maximum(0.0, squared))
            bounds = distances - radii[near]
            # Every query first visits its most promising page, which rules out more of the others.
            promising = bounds.argmin(axis=1)[:, None] == np.arange(len(near))
            for turn in (promising, ~promising):
                for i, number in enumerate(near):
                    some = np.flatnonzero(turn[:, i] & (bounds[:, i] <= reach[asked]))
                    if len(some):
                        visit(pages[number], asked[some], distances[some, i])

        visit(self.root, np.arange(len(queries)), np.linalg.norm(points - self.root[0], axis=1))
        query, ids, scores = best.found()
        return query_ids[query], ids, scores


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` other vectors of the largest inner product.

    Both tables hold ``vec_id`` (integer) and ``vector`` (array of integers whose
    products fit 64 bits). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller id; all others of the same length, if they are
    fewer than ``k``. Null vectors, vectors with nulls, empty ones and rows without id
    take no part. Rows that repeat an id and vector count once.
    """
    usable = "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(usable).distinct()
    vectors = clean(vectors).withColumn("length", F.size("vector"))
    queries = clean(queries).withColumn("length", F.size("vector"))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    packs = -(-queries.count() // QUERIES_AT_ONCE) or 1

    def build(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        tree = Tree(table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length))
        return pa.table({"length": pa.array([length], pa.int32()), "block": [table["block"][0].as_py()], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def pack(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return pa.table(
            {"length": pa.array([length], pa.int32()), "ids": [table["vec_id"].to_numpy().tobytes()], "queries": [flat.tobytes()]},
        )

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tree = pickle.loads(row["tree"])
                ids = np.frombuffer(row["ids"], np.int64)
                found = tree.search(ids, np.frombuffer(row["queries"], np.int64).reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["query_id", "vec_id", "score"])

    deal = lambda df, n: df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    trees = deal(vectors, blocks).groupBy("length", "block").applyInArrow(build, "length int, block long, tree binary")
    asked = (
        deal(queries, packs).groupBy("length", "block").applyInArrow(pack, "length int, ids binary, queries binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    # Size estimates see neither the trees nor how often the queries are repeated, so the join is told to sort.
    found = trees.join(asked.hint("merge"), ["length", "block"]).select("tree", "ids", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
