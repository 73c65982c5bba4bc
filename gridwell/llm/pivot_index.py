"""Exact top-k search by inner product through a pivot-distance index.

One more component gives all vectors the same length, so that the largest inner
product is the smallest distance.  Each vector is then kept by its nearest pivot
and its distance from it, in rings around the pivot.  By the triangle inequality
a ring can hold nothing nearer to a query than the gap between the ring and the
query's own distance from the pivot, so a query visits its own ring first and
afterwards only the rings that its k-th distance still reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.llm.vector_packs import Best, finite_vectors, matrix, own_rows, packed, ranked, search
from gridwell.session import configure, scratch_dir


class PivotIndex:
    """Pivots and the ring edges around each, fitted on a sample; every row gets a cell (pivot and ring)."""

    def __init__(self, sample: np.ndarray, longest: float, pivots: int, rings: int, seed: int):
        self.longest = longest  # squared length that all vectors are brought to
        points = self.lifted(sample)
        rng = np.random.default_rng(seed)
        chosen = [points[rng.integers(len(points))]] if len(points) else [np.zeros(sample.shape[1] + 1)]
        gap = self._distances(points, np.array(chosen))[:, 0]
        while len(chosen) < pivots and len(points) and gap.sum() > 0:
            chosen.append(points[rng.choice(len(points), p=gap ** 2 / (gap ** 2).sum())])
            gap = np.minimum(gap, self._distances(points, np.array(chosen[-1:]))[:, 0])
        self.pivots, self.rings = np.array(chosen), rings
        d = self._distances(points, self.pivots)
        nearest = d.argmin(axis=1) if len(points) else np.zeros(0, int)
        share = np.arange(1, rings) / rings
        self.edges = np.array([np.quantile(d[nearest == p, p], share) if (nearest == p).any() else np.zeros(rings - 1)
                               for p in range(len(self.pivots))])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, self.longest - np.square(vectors).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(rest)])

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        squares = np.square(a).sum(1)[:, None] + np.square(b).sum(1)[None] - 2 * a @ b.T
        return np.sqrt(np.maximum(0, squares))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector and its distance from that cell's pivot."""
        d = self._distances(self.lifted(vectors), self.pivots)
        nearest = d.argmin(axis=1)
        own = d[np.arange(len(d)), nearest]
        ring = (own[:, None] >= self.edges[nearest]).sum(axis=1) if self.rings > 1 else np.zeros(len(d), int)
        return nearest * self.rings + ring, own

    def reachable(self, queries: np.ndarray, kth: np.ndarray, extent: dict[int, tuple[float, float]]) -> list[int]:
        """Cells that may hold a row scoring at least ``kth`` for any of the queries.

        ``extent`` has each cell's smallest and largest distance from its
        pivot.  A query's distance to a row is sqrt(|q|^2 + longest - 2 score).
        """
        q = np.column_stack([queries, np.zeros(len(queries))])
        from_pivots = self._distances(q, self.pivots)
        limit = np.sqrt(np.maximum(0, np.square(queries).sum(1) + self.longest - 2 * np.where(np.isfinite(kth), kth, -1e300)))
        slack = 1e-6 * (1 + np.sqrt(self.longest) + np.abs(queries).max(initial=0))  # rounding of the distances
        out = []
        for cell, (near, far) in extent.items():
            d = from_pivots[:, cell // self.rings]
            if (np.maximum(near - d, d - far) <= limit + slack).any():
                out.append(cell)
        return out


def score_products(dimensions: int):
    def score(query_data: bytes, row_data: bytes, row_ids: np.ndarray, best: Best) -> None:
        queries = np.frombuffer(query_data, np.float64).reshape(-1, dimensions)
        rows = np.frombuffer(row_data, np.float64).reshape(-1, dimensions)
        products = queries @ rows.T  # whole numbers below 2 ** 53, so exact
        products[own_rows(best.queries, queries, row_ids, rows)] = -np.inf
        best.offer(row_ids, products)
    return score


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, pivots: int = 16, rings: int = 4,
                sample_rows: int = 10_000, pack_rows: int = 4096, query_rows: int = 512, seed: int = 23) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner products of whole-number vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x becomes
    floor(``scale`` * x).  Returns ``query_id, rank, vec_id, score``, ties to
    the smaller id, all candidates where there are fewer than ``k``.  Vectors
    that are null or hold null or non-finite components take no part; an exact
    repeat of a row counts once, while other rows with the query's id are
    candidates like any; shorter vectors are filled up with zeros.
    Scores are exact up to 2 ** 53.  The pivots come from at most about
    ``sample_rows`` rows; the index holds every row.
    """
    spark = configure(vectors.sparkSession)
    rows = finite_vectors(vectors).select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"))
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    count, dimensions, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max(squares)).first()
    dimensions = dimensions or 1
    slots = 1 << 30
    chosen = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(slots)) < int(slots * min(1.0, sample_rows / max(count, 1))))
    sample = np.zeros((0, dimensions))
    if found := chosen.orderBy("vec_id").select("v").collect():
        sample = np.array([[*r.v, *[0.0] * (dimensions - len(r.v))] for r in found])
    index = PivotIndex(sample, longest or 0.0, pivots, rings, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, distance = index.place(matrix(batch["v"], dimensions))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(cells.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "v", "cell", "distance"])

    path = scratch_dir(spark, "pivot-index")
    rows.mapInArrow(place, "vec_id long, v array<double>, cell int, distance double").write.parquet(path)
    placed = spark.read.parquet(path)
    # One entry per cell: pivots * rings at most.
    extent = {r.cell: (r.near, r.far) for r in placed.groupBy("cell").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far")).collect()}
    partitions = max(1, -(-count // (4 * pack_rows)))
    data = packed(placed.select("vec_id", "v", "cell"), F.col("cell"), dimensions, pack_rows, partitions)
    queries = packed(placed.where(is_query).select("vec_id", "v", "cell"), F.col("cell"), dimensions, query_rows,
                     max(1, partitions // 16))
    score = score_products(dimensions)
    first = search(queries.withColumn("cells", F.array("cell")), data, k, score)

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for data_, scores in zip(batch["data"], batch["best_scores"]):
                q = np.frombuffer(data_.as_buffer(), np.float64).reshape(-1, dimensions)
                kth = np.frombuffer(scores.as_buffer(), np.float64).reshape(len(q), k)[:, -1]
                cells.append(index.reachable(q, kth, extent))
            yield pa.RecordBatch.from_arrays([batch["pack"], batch["ids"], batch["data"], pa.array(cells, pa.list_(pa.int32()))],
                                             names=["pack", "ids", "data", "cells"])

    wider = (queries.join(first.select("pack", "best_scores"), "pack").select("pack", "ids", "data", "best_scores")
             .mapInArrow(widen, "pack long, ids binary, data binary, cells array<int>"))
    return ranked(search(wider, data, k, score), "long")
