"""Ranked lexical search: the best documents for each query text, with exact scores, by the NRA method.

The documents are indexed in shards, each holding the postings of some tens of
thousands of documents.  A search reads every query term's postings from the
highest contribution down.  Each document's score then lies in an interval: from
what was read of it, up to that and the next contribution of every list in which
it hasn't turned up.  Reading goes on until the intervals settle which documents
are best, in which order, and with which scores.  A shard's best documents are
exact, so the best of all shards' are those of the whole table.

Scores are BM25 with k1 = 0.8 and b = 0.75 in whole numbers, so that they are equal
on every machine.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwell.session import configure, scratch_dir

SHARD_DOCUMENTS, SHARD_WORDS = 1 << 15, 1 << 21
FIRST_READ = 1 << 10  # postings of each list that are read at first; every further read doubles them
QUERY_BLOCK = 5_000  # queries that are answered in one pass over the index
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last among equals

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("terms", pa.list_(pa.binary())),
                   ("holders", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary())])
INDEX_TYPE = ("doc_ids array<bigint>, lengths binary, terms array<binary>, holders binary, owners binary, "
              "counts binary, documents bigint, words bigint")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def index_shards(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs``, one row for each shard, written to the shared folder and read back.

    ``terms`` lists a shard's terms and ``holders`` in how many documents each
    occurs.  ``owners`` and ``counts`` hold the postings term by term: the
    document's place in ``doc_ids`` and how often it has the term.  A shard is
    closed when it is full, whatever the texts, so memory stays bounded; only a
    single text longer than a shard exceeds it.
    """
    spark = configure(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        parts: list[np.ndarray] = []
        words, numbers = 0, defaultdict(int)
        numbers.default_factory = numbers.__len__

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(p) for p in parts], np.int64)
            keys = np.concatenate(parts) << 32 | np.repeat(np.arange(len(parts)), lengths)
            keys, counts = np.unique(keys, return_counts=True)
            holders = np.bincount(keys >> 32, minlength=len(numbers))
            row = [ids, lengths.astype("<u4").tobytes(), list(numbers), holders.astype("<u4").tobytes(),
                   (keys & 0xFFFFFFFF).astype("<u2").tobytes(), counts.astype("<u4").tobytes()]
            arrays = [pa.array([v], f.type) for v, f in zip(row, INDEX)]
            totals = [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())])]
            return pa.RecordBatch.from_arrays(arrays + totals, names=[*INDEX.names, "documents", "words"])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms_of(text.as_py())
                ids.append(doc)
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                words += len(found)
                if len(ids) == SHARD_DOCUMENTS or words >= SHARD_WORDS:
                    yield shard()
                    ids, parts, words = [], [], 0
                    numbers.clear()
        if ids:
            yield shard()

    path = scratch_dir(spark, "postings")
    docs.select("doc_id", "text").mapInArrow(run, INDEX_TYPE).write.parquet(path)
    return spark.read.parquet(path)


def document_frequencies(index: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given terms occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = pa.array(wanted.value, pa.binary())
        total = np.zeros(len(asked), np.int64)
        for batch in batches:
            for known, holders in zip(batch["terms"], batch["holders"]):
                place = pc.index_in(asked, value_set=known.values)
                there = place.is_valid().to_numpy(zero_copy_only=False)
                total[there] += np.frombuffer(holders.as_buffer(), "<u4")[place.drop_null().to_numpy()]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "documents"])

    rows = (index.select("terms", "holders").mapInArrow(run, "term long, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents")).collect())
    return {terms[r.term]: r.documents for r in rows}


def best_of_shard(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, floor: int) -> np.ndarray:
    """Scores of the ``k`` best documents, and their places, among those scoring ``floor`` or more (``floor`` > 0).

    ``lists`` holds per term the documents in falling order of what they gain by it, and these gains.
    """
    low = np.zeros(len(ids), np.int64)
    depth, upto = 0, FIRST_READ
    while True:
        for owners, gains in lists:
            low[owners[depth:upto]] += gains[depth:upto]
        depth, upto = upto, 2 * upto
        ahead = [int(gains[depth]) if depth < len(gains) else 0 for _, gains in lists]
        high = low + sum(ahead)
        for (owners, _), gain in zip(lists, ahead):
            if gain:
                high[owners[:depth]] -= gain
        rivals = np.flatnonzero(high >= floor)
        if len(rivals) > k:  # those that could still be among the best k
            bound = max(floor, int(np.partition(low[rivals], len(rivals) - k)[len(rivals) - k]))
            rivals = rivals[high[rivals] >= bound]
        if np.array_equal(low[rivals], high[rivals]):
            order = np.lexsort((ids[rivals], -low[rivals]))[:k]
            return np.stack([low[rivals][order], rivals[order]])


def search_shards(index: DataFrame, queries: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    """``item_id, query, doc_id, score``: at least the ``k`` best documents of every query over all shards."""
    spark = index.sparkSession
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    documents, words = totals.documents or 0, totals.words or 0
    holders = document_frequencies(index, sorted(set().union(*(q for _, q in queries))))
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holders.items()}
    sent = spark.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = sent.value
        terms = pa.array(list(weight), pa.binary())
        best: list[list[tuple[int, int]]] = [[] for _ in asked]  # of the shards so far, as (-score, doc_id)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row] for name in INDEX.names}
                ids = pc.fill_null(shard["doc_ids"].values, NO_ID).to_numpy()
                length = np.frombuffer(shard["lengths"].as_buffer(), "<u4").astype(np.int64)
                damping = 8 * (25 + 75 * length * documents // max(words, 1))
                ends = np.cumsum(np.frombuffer(shard["holders"].as_buffer(), "<u4"), dtype=np.int64)
                owners = np.frombuffer(shard["owners"].as_buffer(), "<u2")
                counts = np.frombuffer(shard["counts"].as_buffer(), "<u4")
                lists = {}
                for term, at in zip(weight, pc.index_in(terms, value_set=shard["terms"].values).to_pylist()):
                    if at is not None and weight[term]:
                        span = slice(ends[at - 1] if at else 0, ends[at])
                        often = counts[span].astype(np.int64)
                        gains = weight[term] * (1_000_000_000 * often // (1000 * often + damping[owners[span]]))
                        order = np.argsort(-gains, kind="stable")
                        lists[term] = owners[span][order], gains[order]
                for q, (_, query) in enumerate(asked):
                    read = [(lists[t][0], lists[t][1] * n) for t, n in query.items() if t in lists]
                    if read:
                        floor = -best[q][-1][0] if len(best[q]) == k else 1
                        scores, places = best_of_shard(read, ids, k, floor)
                        best[q] = sorted(best[q] + list(zip((-scores).tolist(), ids[places].tolist())))[:k]
        rows = [(asked[q][0], q, None if doc == NO_ID else doc, -score) for q, b in enumerate(best) for score, doc in b]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                         names=["item_id", "query", "doc_id", "score"])

    return index.select(*INDEX.names).mapInArrow(run, "item_id long, query long, doc_id long, score long")


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for each item's text, equal scores by ``doc_id``.

    Only documents that share a term of some weight with the item are returned, so a null
    or empty item has none, and null, empty and unmatched documents never come
    up.  Rows with one ``doc_id`` are documents of their own, and a null
    ``doc_id`` comes last among equals.  Items that are equal in id and text are
    answered once; different texts under one id are ranked each for itself.  The
    items pass through the driver in blocks of about 5,000.
    """
    spark = configure(docs.sparkSession)
    index = index_shards(docs)
    asked = items.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "item_id long, query long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = [(r.item_id, terms) for r in rows if (terms := Counter(terms_of(r.text)))]
        if queries:
            found = found.unionByName(search_shards(index, queries, k).withColumn(
                "query", F.col("query") * blocks + block))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
