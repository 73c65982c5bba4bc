"""Packing of documents into fixed-length training sequences, similar documents side by side.

Each document's token ids are hashed into a vector, which a random projection
brings down to a few dimensions.  The documents are range-sorted by their place
on a Hilbert curve through that space, so that neighbours in a sequence are
alike, and are laid end to end into sequences.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridwell.session import configure, scratch_dir

DIMENSIONS, BITS = 4, 12
BUCKETS = 1 << 12
CACHED_WORDS = 250_000
PARTITION_BYTES = 1 << 27  # token ids that one task lays out
SLICE_BYTES = 4_000_000  # text that is tokenized together; a longer text is taken alone

# Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
_printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _printable)}


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(set_, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


class WordTokenizer:
    """Whole-text tokenization by a ``tokenizers`` model that drops white space, with a word cache.

    Such a model never joins characters across white space, so a text's ids
    are those of its words, one after the other.
    """

    def __init__(self, model: bytes, end_id: int, seed: int = 3):
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.end = np.uint32(end_id)
        self.words: dict[bytes, bytes] = {}  # filled up, it becomes the older one, so that frequent words stay
        self.older: dict[bytes, bytes] = {}
        self.size = self.tokenizer.get_vocab_size()
        probe = "naïveté"
        self.direct = self.letters(probe) == self.tokenizer.encode(probe, add_special_tokens=False).ids
        spread = np.arange(self.size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.bucket = (spread >> np.uint64(64 - 12)).astype(np.int64)
        self.rays = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)

    def letters(self, word: str) -> list[int]:
        """Ids of a word of lower-case letters, which the tokenizer's normalizing and splitting would not change."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(written)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, followed by the end id; a null text has only that.

        Arrow splits the texts and numbers their distinct words, so that Python
        looks each of these up once, however often it occurs.
        """
        texts = pc.fill_null(texts, "")
        # A special token might be written in capitals, so such texts are left to the tokenizer's own lower-casing.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # A mark after a letter begins a token of its own; cut off here, it makes no new word of the one before it.
        texts = pc.replace_substring_regex(texts, r"([a-z])([,.!?;:])", r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_pylist()
        found = list(map(self.words.get, words))
        if None in found:
            self.learn({w for w, ids in zip(words, found) if ids is None})
            found = list(map(self.words.__getitem__, words))
            if len(self.words) > CACHED_WORDS:
                self.words, self.older = {}, self.words
        table = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        ids = table[np.repeat(starts[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [np.append(ids[i:j], self.end) for i, j in zip(bounds, bounds[1:])]

    def learn(self, words: set[bytes]) -> None:
        """Tokenize words that the cache lacks."""
        rest = []
        for word in words:
            if word in self.older:
                self.words[word] = self.older[word]
                continue
            text = word.decode()
            if self.direct and text.isalpha() and text.islower() and (text.isascii() or is_normalized("NFC", text)):
                self.words[word] = array("I", self.letters(text)).tobytes()
            else:
                rest.append((word, text))
        for (word, _), e in zip(rest, self.tokenizer.encode_batch([text for _, text in rest], add_special_tokens=False)):
            self.words[word] = array("I", e.ids).tobytes()

    def curve_key(self, ids: np.ndarray) -> np.ndarray:
        """The Hilbert key of a document: its hashed token counts, projected and scaled to unit spread."""
        weight = np.sqrt(np.bincount(self.bucket[ids], minlength=BUCKETS).astype(np.float32))
        point = weight @ self.rays / np.sqrt(np.square(weight).sum())
        place = 1 / (1 + np.exp(-1.7 * point))  # close to the normal distribution's quantile
        return np.minimum(place * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


_tokenizers: dict[bytes, WordTokenizer] = {}


def tokenizer_of(model: bytes, end_id: int) -> WordTokenizer:
    """The tokenizer of a model, built once per Python process so that its word cache serves later tasks too."""
    key = hashlib.sha256(model).digest() + end_id.to_bytes(4, "little")
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(model, end_id)
    return _tokenizers[key]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most ``SLICE_BYTES`` in ``column``, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def curve_ordered_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """``doc_id, curve, row, size, ids`` of every document, written to the shared folder and read back.

    ``ids`` holds the token ids as little-endian 16-bit numbers (32-bit for
    vocabularies beyond 65,536) ``size`` is their length in bytes and ``row`` numbers the rows.  The stored table
    spares the range sort, which reads its input twice, a second tokenization.
    """
    spark = configure(docs.sparkSession)
    with open(tokenizer_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(model.value, end_id)
        kind = id_type(tokenizer.size)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = tokenizer.encode(part["text"])
                keys = hilbert_keys(np.array([tokenizer.curve_key(i) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(keys), pa.array([i.astype(kind).tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "curve", "ids"])

    path = scratch_dir(spark, "tokens")
    (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, curve long, ids binary")
     .withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.octet_length("ids")).write.parquet(path))
    return spark.read.parquet(path)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens, in the order of the curve.

    Returns a row for each piece: ``doc_id``, ``start`` and ``length`` of the
    piece in its document's ids, ``ids_crc32`` over them as unsigned 32-bit
    little-endian numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    that sequence.  Every document ends with ``end_id``; documents are cut
    where a sequence is full.  What is left at the end of a partition goes into
    sequences whose lengths are powers of two, so nothing is ever padded.
    Null and empty texts hold only the end id.  Rows with equal ids or texts
    are packed each for itself, and neighbours with equal keys are kept apart
    by their row number, so a large group of copies spreads over partitions.
    """
    with open(tokenizer_path, "rb") as f:
        kind = id_type(Tokenizer.from_str(f.read().decode()).get_vocab_size())
    tokens = curve_ordered_tokens(docs, tokenizer_path, end_id)
    total = tokens.agg(F.sum("size")).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_BYTES))
    ordered = tokens.repartitionByRange(partitions, "curve", "row").sortWithinPartitions("curve", "row")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        # The sequence being filled: per piece its document, start, ids and the document's length.
        open_pieces: list[tuple[int | None, int, np.ndarray, int]] = []
        filled = 0

        def close(pieces: list[tuple[int | None, int, np.ndarray, int]]) -> list[tuple]:
            nonlocal sequence
            rows, offset = [], 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            return rows

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        for batch in batches:
            rows: list[tuple] = []
            for doc, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(data.as_buffer(), kind)
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    open_pieces.append((doc, start, piece.copy(), len(ids)))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        rows += close(open_pieces)
                        open_pieces, filled = [], 0
            if rows:
                yield table(rows)
        rows = []
        while filled:
            size = 1 << (filled.bit_length() - 1)
            taken, room = [], size
            while room:
                doc, start, ids, total = open_pieces.pop(0)
                taken.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    open_pieces.insert(0, (doc, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            rows += close(taken)
            filled -= size
        if rows:
            yield table(rows)

    return ordered.select("doc_id", "ids").mapInArrow(run, ", ".join(f"{n} long" for n in names))
