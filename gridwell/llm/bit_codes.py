"""Approximate nearest neighbours by randomly rotated one-bit codes.

Every vector is rotated by one random rotation and kept as the signs of its
components, with its length and the inner product between its direction and its
code.  From these an inner product with a query is estimated with a known error
bound, and only vectors that could still be among the nearest are compared
exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.llm.vector_packs import Best, finite_vectors, own_rows, packed, ranked, search
from gridwell.session import configure


def rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class BitCodes:
    """Codes of a block of vectors: packed signs, lengths and correction scalars, beside the vectors."""

    def __init__(self, dimensions: int, seed: int, spread: float):
        self.dimensions, self.spread, self.turn = dimensions, spread, rotation(dimensions, seed)

    def encode(self, vectors: np.ndarray) -> bytes:
        turned = vectors @ self.turn
        length = np.linalg.norm(vectors, axis=1)
        fit = np.abs(turned).sum(axis=1) / (length * np.sqrt(self.dimensions))
        return b"".join([np.packbits(turned > 0, axis=1).tobytes(), length.tobytes(), fit.tobytes(), vectors.tobytes()])

    def decode(self, data: bytes, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        width = -(-self.dimensions // 8)
        bits = np.frombuffer(data, np.uint8, rows * width).reshape(rows, width)
        signs = np.unpackbits(bits, axis=1, count=self.dimensions).astype(np.float32) * 2 - 1
        rest = np.frombuffer(data[rows * width:], np.float64)
        return signs, rest[:rows], rest[rows:2 * rows], rest[2 * rows:].reshape(rows, self.dimensions)

    def bounds(self, queries: np.ndarray, signs: np.ndarray, length: np.ndarray,
               fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of queries and coded vectors, and how far off they may be."""
        turned = (queries @ self.turn).astype(np.float32)
        estimate = (turned @ signs.T) * (length / (fit * np.sqrt(self.dimensions))).astype(np.float32)
        error = self.spread * np.sqrt(np.maximum(0, 1 - fit ** 2)) / (fit * np.sqrt(max(1, self.dimensions - 1)))
        return estimate, np.linalg.norm(queries, axis=1)[:, None] * (length * error)[None]

    def score(self, query_data: bytes, row_data: bytes, row_ids: np.ndarray, best: Best) -> None:
        """Offer exact inner products of those vectors whose upper bound reaches the k-th best so far."""
        k = best.ids.shape[1]
        queries = np.frombuffer(query_data, np.float64).reshape(len(best.queries), self.dimensions)
        signs, length, fit, vectors = self.decode(row_data, len(row_ids))
        estimate, error = self.bounds(queries, signs, length, fit)
        own = own_rows(best.queries, queries, row_ids, vectors)
        floor = best.scores[:, -1]
        if len(row_ids) > k + 1:
            low = np.where(own, -np.inf, estimate - error)
            floor = np.maximum(floor, -np.partition(-low, k - 1, axis=1)[:, k - 1])
        chosen = (estimate + error >= floor[:, None]) & ~own
        width = int(chosen.sum(axis=1).max(initial=0))
        if not width:
            return
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        exact = np.full(order.shape, -np.inf)
        for row, (picked, keep) in enumerate(zip(order, np.take_along_axis(chosen, order, 1))):
            exact[row, keep] = vectors[picked[keep]] @ queries[row]
        best.offer(row_ids[order], exact)


def nearest_by_bit_codes(vectors: DataFrame, is_query: Column, k: int = 20, spread: float = 2.5, pack_rows: int = 4096,
                         query_rows: int = 512, seed: int = 17) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner products found.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, nearest first, ties to the smaller id, all candidates
    where there are fewer than ``k``.  Vectors that are null, zero or hold null
    or non-finite components take no part; an exact repeat of a row counts
    once, while other rows with the query's id are candidates like any; shorter vectors are filled up with zeros.  ``spread`` scales the error
    bound: larger values compare more vectors exactly.
    """
    spark = configure(vectors.sparkSession)
    rows = finite_vectors(vectors).where(F.exists("v", lambda x: x != 0))
    count, dimensions = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    codes = BitCodes(dimensions or 1, seed, spread)
    partitions = max(1, -(-count // pack_rows))
    data = packed(rows, F.pmod(F.xxhash64("vec_id"), F.lit(partitions)), codes.dimensions, pack_rows, partitions,
                  codes.encode)
    queries = packed(rows.where(is_query), F.lit(0), codes.dimensions, query_rows, max(1, partitions // 16)).withColumn(
        "cells", F.sequence(F.lit(0), F.lit(partitions - 1)))
    return ranked(search(queries, data, k, codes.score), "double")
