"""Search of stated query vectors against all rows, matrix by matrix.

Vectors are packed into rows that hold a few thousand of them as one matrix, and
so are the queries.  Query packs meet the data packs of the cells they have to
visit through an equi-join, each meeting is one matrix product, and only the
best ``k`` of each query travel on.  No pair of rows is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACK = "cell int, pack long, ids binary, data binary"
BEST = "pack long, query_ids binary, best_ids binary, best_scores binary"
NONE = np.iinfo(np.int64).max  # stands for a missing neighbour; sorts last among equal scores


def finite_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Distinct ``vec_id, v`` of rows whose vector has neither null nor non-finite components."""
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(F.col("vec_id").isNotNull() & v.isNotNull() & ~bad).select("vec_id", v.alias("v")).distinct()


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == dimensions).all():
        return flat.reshape(-1, dimensions)
    out = np.zeros((len(sizes), dimensions))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes])] = flat
    return out


def packed(rows: DataFrame, cell: Column, dimensions: int, size: int, partitions: int,
           encode: Callable[[np.ndarray], bytes] = lambda m: m.tobytes()) -> DataFrame:
    """Pack ``vec_id, v`` rows of the same cell together, ``size`` at most, with ids in ascending order.

    A cell of any size may span many packs and partitions.  Packs are numbered
    by partition, so that rows sharing an id can't mix them up, and the same
    rows always make the same packs.
    """
    dealt = rows.withColumn("cell", cell.cast("int")).withColumn("deal", F.pmod(F.xxhash64("vec_id"), F.lit(partitions)))
    ordered = dealt.repartition(partitions, "deal").sortWithinPartitions("cell", "vec_id", "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, parts, held = None, [], [], 0
        number = TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            nonlocal number
            number += 1
            all_ids = np.concatenate(ids).astype(np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array([cell], pa.int32()), pa.array([number], pa.int64()),
                pa.array([all_ids.tobytes()], pa.binary()), pa.array([encode(np.concatenate(parts))], pa.binary()),
            ], names=["cell", "pack", "ids", "data"])

        for batch in batches:
            cells, m = batch["cell"].to_numpy(), matrix(batch["v"], dimensions)
            row_ids = batch["vec_id"].to_numpy()
            at = 0
            while at < len(cells):
                if held and (cells[at] != cell or held == size):
                    yield close()
                    ids, parts, held = [], [], 0
                cell = int(cells[at])
                end = min(int(np.searchsorted(cells, cell, side="right")), at + size - held)
                ids.append(row_ids[at:end])
                parts.append(m[at:end])
                held, at = held + end - at, end
        if held:
            yield close()

    return ordered.select("cell", "vec_id", "v").mapInArrow(run, PACK)


def own_rows(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which rows (across) are which queries (down) themselves: the id and the vector agree."""
    own = row_ids[None] == query_ids[:, None]
    q, r = np.nonzero(own)
    own[q, r] = (queries[q] == rows[r]).all(axis=1)
    return own


class Best:
    """The best ``k`` rows so far of each query in a pack, by score, then smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries = queries
        self.ids = np.full((len(queries), k), NONE)
        self.scores = np.full((len(queries), k), -np.inf)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidates, ``ids`` and ``scores`` by query and rank in any order; -inf leaves one out."""
        k = self.ids.shape[1]
        worth = scores.max(axis=1) >= self.scores[:, -1]
        if not worth.any():
            return
        if scores.shape[1] > 4 * k:  # keep what reaches the k-th score, ties included, before sorting
            kth = -np.partition(-scores[worth], k - 1, axis=1)[:, k - 1:k]
            reach = scores[worth] >= np.maximum(kth, self.scores[worth][:, -1:])
            width = max(1, int(reach.sum(axis=1).max()))
            if width < scores.shape[1]:
                order = np.argsort(~reach, axis=1, kind="stable")[:, :width]
                kept = np.where(np.take_along_axis(reach, order, 1), np.take_along_axis(scores[worth], order, 1), -np.inf)
                ids, scores_ = np.take_along_axis(np.broadcast_to(ids, scores.shape)[worth], order, 1), kept
            else:
                ids, scores_ = np.broadcast_to(ids, scores.shape)[worth], scores[worth]
        else:
            ids, scores_ = np.broadcast_to(ids, scores.shape)[worth], scores[worth]
        all_ids = np.concatenate([self.ids[worth], np.where(scores_ == -np.inf, NONE, ids)], axis=1)
        all_scores = np.concatenate([self.scores[worth], scores_], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.ids[worth] = np.take_along_axis(all_ids, order, 1)
        self.scores[worth] = np.take_along_axis(all_scores, order, 1)

    def row(self, pack: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pack], pa.int64())] + [
            pa.array([a.tobytes()], pa.binary()) for a in (self.queries, self.ids, self.scores)],
            names=["pack", "query_ids", "best_ids", "best_scores"])


def search(queries: DataFrame, data: DataFrame, k: int, score: Callable[[bytes, bytes, np.ndarray, Best], None],
           held: int = 64) -> DataFrame:
    """Best rows of each query pack over the data packs of its ``cells``; one row per query pack.

    ``queries`` are packs with a column ``cells`` (array of the cells to visit)
    and ``score(query_data, row_data, row_ids, best)`` offers one meeting's
    candidates to ``best``.
    """
    visits = queries.select("pack", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
                            F.explode("cells").alias("cell"))
    met = visits.join(data.select("cell", "ids", "data"), "cell").select("pack", "query_ids", "query_data", "ids", "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[int, Best] = {}
        for batch in batches:
            for pack, q_ids, q_data, ids, rows in zip(*(batch[n] for n in batch.schema.names)):
                key = pack.as_py()
                if key not in open_:
                    if len(open_) >= held:
                        first = next(iter(open_))
                        yield open_.pop(first).row(first)
                    open_[key] = Best(np.frombuffer(q_ids.as_buffer(), np.int64), k)
                score(q_data.as_buffer(), rows.as_buffer(), np.frombuffer(ids.as_buffer(), np.int64), open_[key])
        for key, best in open_.items():
            yield best.row(key)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, best = None, None
        for batch in batches:
            for pack, q_ids, ids, scores in zip(*(batch[n] for n in batch.schema.names)):
                if pack.as_py() != key:
                    if best is not None:
                        yield best.row(key)
                    key, best = pack.as_py(), Best(np.frombuffer(q_ids.as_buffer(), np.int64), k)
                best.offer(np.frombuffer(ids.as_buffer(), np.int64).reshape(-1, k),
                           np.frombuffer(scores.as_buffer(), np.float64).reshape(-1, k))
        if best is not None:
            yield best.row(key)

    return met.mapInArrow(run, BEST).repartition("pack").sortWithinPartitions("pack").mapInArrow(merge, BEST)


def ranked(best: DataFrame, score_type: str) -> DataFrame:
    """One row per query and neighbour: ``query_id, rank, vec_id, score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, ids, scores in zip(batch["query_ids"], batch["best_ids"], batch["best_scores"]):
                queries = np.frombuffer(q_ids.as_buffer(), np.int64)
                ids_ = np.frombuffer(ids.as_buffer(), np.int64).reshape(len(queries), -1)
                found = ids_ != NONE
                values = np.frombuffer(scores.as_buffer(), np.float64).reshape(ids_.shape)[found]
                rank = np.broadcast_to(np.arange(1, ids_.shape[1] + 1, dtype=np.int32), ids_.shape)[found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(queries, found.sum(axis=1))), pa.array(rank), pa.array(ids_[found]),
                    pa.array(values.astype(np.int64) if score_type == "long" else values),
                ], names=["query_id", "rank", "vec_id", "score"])

    return best.mapInArrow(run, f"query_id long, rank int, vec_id long, score {score_type}")
