"""Near-duplicate classes by consistent weighted sampling over TF-IDF word shingles.

A document is the set of its five-word shingles, the n-th occurrence of a
shingle counting as an item of its own, each weighted by how rare it is in the
corpus.  Improved consistent weighted sampling draws samples that two documents
share with a probability equal to their weighted Jaccard similarity.  Documents
that share a band of four samples are compared exactly, and links of at least
the threshold join them into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwell.session import configure, scratch_dir

SAMPLES, ROWS, BANDS = 32, 4, 24
SHINGLE_WORDS = 5
RAREST = 1000  # shingles in fewer than one of so many documents all count as equally rare
GROUP_BITS = 20  # items are first counted in so many groups, as a power of two
SLICE_BYTES = 1 << 20
BLOCK = 200  # texts of one bucket that are compared as one matrix

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(41)
BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODE[ord("A"):ord("Z") + 1] = BYTE_CODE[ord("a"):ord("z") + 1]
PLACE = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
BAND_ROWS = np.array([np.sort(_rng.choice(SAMPLES, ROWS, replace=False)) for _ in range(BANDS)])
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def shingle_items(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Items of all texts, one text after the other, and where each text's items start (and the last ends).

    Words are split at white space and ASCII letters compared in lower case.  A
    text of fewer than five words is one shingle.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends_of = np.cumsum([len(t) + 1 for t in texts])
    white = WHITE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], white]).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), dtype=np.uint64)])
    words = mixed((prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    first = np.concatenate([[0], np.searchsorted(starts, ends_of)])
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingle = np.zeros(len(words) + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle += padded[k:k + len(shingle)] * PLACE[k]
    sizes = np.maximum(1, counts - SHINGLE_WORDS + 1)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(bounds[-1]) - bounds[text_of] + first[text_of]
    items = shingle[at]
    for k in np.flatnonzero(counts < SHINGLE_WORDS):
        items[bounds[k]] = (words[first[k]:first[k + 1]] * PLACE[:counts[k]]).sum(dtype=np.uint64)
    keyed = np.sort(text_of.astype(np.uint64) << np.uint64(32) | mixed(items) >> np.uint64(32))
    new = np.concatenate([[True], keyed[1:] != keyed[:-1]])
    position = np.arange(len(keyed))
    occurrence = position - np.maximum.accumulate(np.where(new, position, 0))
    again = np.flatnonzero(occurrence)
    out = keyed.astype(np.uint32)
    out[again] = (mixed(out[again].astype(np.uint64) + (occurrence[again].astype(np.uint64) << np.uint64(32)))
                  >> np.uint64(32)).astype(np.uint32)
    return out, bounds


def gamma_quantiles(steps: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middle of ``steps`` equal shares, by bisection."""
    share = (np.arange(steps) + 0.5) / steps
    low, high = np.zeros(steps), np.full(steps, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return ((low + high) / 2).astype(np.float32)


GAMMA = gamma_quantiles(1 << 16)
LOG_GAMMA = np.log(GAMMA)


def consistent_samples(items: np.ndarray, log_weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples of each set, as numbers that are equal for equal samples.

    For sample k each item draws r, c (Gamma) and beta (uniform) from its own
    hash; with t = floor(ln w / r + beta) and ln a = ln c - r (t - beta + 1) the
    item of the smallest a is drawn, together with its t.
    """
    low16, base = np.uint64(0xFFFF), items.astype(np.uint64)
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint64)
    for k in range(SAMPLES):
        x = mixed(base + np.uint64((k + 1) << 33))
        r = GAMMA[x & low16]
        beta = ((x >> np.uint64(32)) & low16).astype(np.float32) * np.float32(2.0 ** -16)
        t = np.floor(log_weights / r + beta)
        log_a = LOG_GAMMA[(x >> np.uint64(16)) & low16] - r * (t - beta + 1)
        # Float order as integer order, so that one minimum finds the smallest a and what was drawn.
        bits = log_a.view(np.uint32)
        order = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        drawn = (items * np.uint32(0x85EBCA6B)) ^ (t.astype(np.int32).view(np.uint32) * np.uint32(0xC2B2AE35))
        out[:, k] = np.minimum.reduceat(order << np.uint64(32) | drawn, bounds[:-1]) & np.uint64(0xFFFFFFFF)
    return out


class Rarity:
    """Weights of items: 1 for an item in every document up to 1.25 for the rarest.

    The narrow range keeps the similarity of two texts close to the share of
    shingles they have in common, also where thousands of copies make the
    common ones frequent.
    """

    def __init__(self, items: np.ndarray, counts: np.ndarray, documents: int):
        self.items = items
        share = np.log(np.maximum(1.0, documents / np.maximum(1, counts))) / np.log(RAREST)
        self.weights = np.append(1 + np.minimum(1, share) / 4, 1.25).astype(np.float32)

    def of(self, items: np.ndarray) -> np.ndarray:
        if not len(self.items):
            return np.full(len(items), 1.25, np.float32)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        return self.weights[np.where(self.items[at] == items, at, len(self.items))]


def item_chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, int]]:
    """The stored items of many documents at a time, with the number of documents."""
    held, size = [], 0
    for batch in batches:
        for value in batch["items"]:
            held.append(np.frombuffer(value.as_buffer(), np.uint32))
            size += len(held[-1])
            if size >= most:
                yield np.concatenate(held), len(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held), len(held)


def crowded_groups(sets: DataFrame, documents: int) -> np.ndarray:
    """For each group of items with the same first ``GROUP_BITS`` bits, whether it is large enough to hold a frequent item."""
    # Small partitions are read together, since every task returns a count for each group.
    parts = sets.select("items").coalesce(max(1, documents // (20 * RAREST)))
    size = 1 << (GROUP_BITS - 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << GROUP_BITS, np.int64)
        for items, _ in item_chunks(batches, 1 << 20):
            total += np.bincount(items >> np.uint32(32 - GROUP_BITS), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in total.reshape(64, size)])],
                                         names=["part", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch["part"].to_pylist(), batch["n"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(n.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [(n >= documents / RAREST).tobytes() for n in sums.values()], pa.binary())], names=["part", "crowded"])

    out = np.zeros((64, size), bool)
    for r in parts.mapInArrow(count, "part int, n binary").repartition("part").mapInArrow(add, "part int, crowded binary").collect():
        out[r.part] = np.frombuffer(r.crowded, bool)
    return out.ravel()


def fit_rarity(sets: DataFrame) -> Rarity:
    """Document frequencies, exact and over all documents, of the items in at least one of ``RAREST``.

    A first pass counts groups of items, so that the second need not count
    items whose whole group is rare.  The others are counted and filtered in
    Spark, and only frequent ones reach the driver: at most ``RAREST`` times the
    mean document size, however large the corpus.
    """
    documents = sets.count()
    shared = sets.sparkSession.sparkContext.broadcast(crowded_groups(sets, documents))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, _ in item_chunks(batches, 1 << 22):
            found, counts = np.unique(items[shared.value[items >> np.uint32(32 - GROUP_BITS)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["item", "n"])

    rows = (sets.select("items").mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= documents / RAREST).collect())
    rows.sort()
    return Rarity(np.array([r.item for r in rows], np.int64).astype(np.uint32), np.array([r.n for r in rows], float), documents)


def text_key(text: Column) -> Column:
    """A key that equal texts share; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def item_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, items`` of every document, stored in the shared folder; equal texts share a key."""
    held = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), text_key(F.col("text")).alias("text_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch["text"].to_pylist(), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= SLICE_BYTES):
                    size, end = size + len(texts[end]), end + 1
                items, bounds = shingle_items(texts[at:end])
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_key"],
                    pa.array([items[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["doc_id", "text_key", "items"])
                at = end

    path = scratch_dir(docs.sparkSession, "shingles")
    (held.mapInArrow(run, "doc_id long, text_key binary, items binary")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def band_keys(sets: DataFrame, rarity: Rarity) -> DataFrame:
    """``text_key, bands``: a key for each band of samples."""
    shared = sets.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at = [np.frombuffer(v.as_buffer(), np.uint32) for v in batch["items"]], 0
            keys = []
            while at < len(values):
                end, size = at, 0
                while end < len(values) and (end == at or size + len(values[end]) <= 1 << 16):
                    size, end = size + len(values[end]), end + 1
                items = np.concatenate(values[at:end])
                bounds = np.concatenate([[0], np.cumsum([len(v) for v in values[at:end]])])
                samples = mixed(consistent_samples(items, np.log(shared.value.of(items)), bounds))
                band = np.zeros((end - at, BANDS), np.uint64)
                for k in range(ROWS):
                    band = mixed(band + samples[:, BAND_ROWS[:, k]])
                keys.append((band + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                at = end
            flat = np.concatenate(keys) if keys else np.zeros((0, BANDS), np.int64)
            offsets = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))],
                                             names=["text_key", "bands"])

    return sets.select("text_key", "items").mapInArrow(run, "text_key binary, bands array<long>")


def linked(values: list[np.ndarray], rarity: Rarity, threshold: float) -> np.ndarray:
    """For each set, the first set it is joined to by links of at least ``threshold`` similarity."""
    weights = [rarity.of(v) for v in values]
    total = np.array([w.sum(dtype=np.float64) for w in weights])
    items, column = np.unique(np.concatenate(values), return_inverse=True)
    row = np.repeat(np.arange(len(values)), [len(v) for v in values])
    common = np.zeros((len(values), len(values)))
    held = np.bincount(column)
    place = np.cumsum(held > 1) - 1  # items of one set alone add nothing
    keep = held[column] > 1
    row, column, weight = row[keep], place[column[keep]], np.concatenate(weights)[keep]
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], column[order], weight[order]
    for begin in range(0, int(place[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        part = np.zeros((len(values), 4096), np.float32)
        part[row[a:b], column[a:b] - begin] = np.sqrt(weight[a:b])
        common += part @ part.T
    near = common >= threshold * (total[:, None] + total[None] - common) - 1e-4
    np.fill_diagonal(near, True)
    first = np.arange(len(values))
    while True:
        lower = np.where(near, first[None], len(values)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def bucket_links(sets: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """``a, b``: text keys joined within a bucket, every other text of a bucket's class tied to its first.

    Every two texts that share a bucket are compared.  Buckets with the same
    members are taken once.  A large bucket is dealt into blocks and each two
    blocks meet in a task of their own, so no task or row count follows the
    square of a bucket's size.
    """
    spark = sets.sparkSession
    texts = sets.groupBy("text_key").agg(F.first("items").alias("items"))
    path = scratch_dir(spark, "bands")
    band_keys(texts, rarity).select("text_key", F.explode("bands").alias("bucket")).write.parquet(path)
    members = spark.read.parquet(path)
    code = F.xxhash64("text_key")
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(code).alias("x"),
                                             F.sum(F.shiftright(code, 20)).alias("s"))
               .where("n > 1").groupBy("n", "x", "s").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.shiftright(code, 7), blocks).cast("int")
    met = (members.join(buckets.select("bucket", "n"), "bucket")
           .select("text_key", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
           .select("text_key", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))
    shared = spark.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: list[bytes], values: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
            return [(keys[i], keys[j]) for i, j in enumerate(linked(values, shared.value, threshold)) if i != j]

        meeting, keys, values, found = None, [], [], []
        for batch in batches:
            for m, key, items in zip(batch["meeting"].to_pylist(), batch["text_key"].to_pylist(), batch["items"]):
                if m != meeting:
                    if len(keys) > 1:
                        found += links(keys, values)
                    meeting, keys, values = m, [], []
                keys.append(key)
                values.append(np.frombuffer(items.as_buffer(), np.uint32).copy())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], names=["a", "b"])
                found = []
        if len(keys) > 1 and (found := links(keys, values)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], names=["a", "b"])

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (met.join(texts, "text_key").repartition(partitions, "meeting").sortWithinPartitions("meeting")
            .select("meeting", "text_key", "items").mapInArrow(compare, "a binary, b binary"))


def connected(links: DataFrame) -> DataFrame:
    """``a, root``: for every linked key but the smallest of its component, that smallest key.

    Each round ties the larger neighbours of every key to its smallest one, then
    its smaller neighbours, until nothing changes; rounds are stored in the
    shared folder.
    """
    spark = links.sparkSession

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_dir(spark, "links")
        pairs.where("a <> b").distinct().write.parquet(path)
        table = spark.read.parquet(path)
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first())

    pairs, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        before = state
        pairs, state = stored(smaller)
        if state == before:
            break
    return pairs.select("a", F.col("b").alias("root"))


def text_classes(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The stored item sets, and for each distinct text its class: ``text_key, root, class_id, class_size``."""
    spark = configure(docs.sparkSession)
    sets = item_sets(docs)
    roots = connected(bucket_links(sets, fit_rarity(sets), threshold))
    texts = sets.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    rooted = texts.join(roots.withColumnRenamed("a", "text_key"), "text_key", "left").withColumn(
        "root", F.coalesce("root", "text_key"))
    classes = rooted.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    path = scratch_dir(spark, "classes")
    rooted.join(classes, "root").select("text_key", "root", "class_id", "class_size").write.parquet(path)
    return sets, spark.read.parquet(path)


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size`` of every document; a class is named by its smallest doc_id.

    Documents are in one class if a chain of links joins them: equal texts, or
    a weighted Jaccard similarity of at least ``threshold``.  Null and empty
    texts count as equal.  Rows that repeat a doc_id keep a row each; null ids
    get the class of their text.  Two texts at the threshold share a bucket
    with a probability of about 0.997, closer ones almost surely.
    """
    sets, classes = text_classes(docs, threshold)
    return sets.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id", "class_size")


def first_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that of the smallest doc_id, any one if it repeats."""
    _, classes = text_classes(docs, threshold)
    held = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", text_key(F.col("text")).alias("text_key"))
    return (held.join(classes.select("text_key", "root", "class_id"), "text_key")
            .where(F.col("doc_id").eqNullSafe(F.col("class_id"))).dropDuplicates(["root"]).select("document.*"))
