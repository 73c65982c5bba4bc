"""Byte-level BPE encoding and decoding as a tree reduction, equal to merging by rank.

A sequence of tokens is what merging by rank yields for a string exactly if every
two neighbours are settled: merging their joint bytes again yields the same two
tokens.  So two halves of a string can be encoded apart and then joined: only a
window around the seam is encoded again, and it grows until its ends are settled
with the tokens outside, which therefore cannot change.  Decoding concatenates
the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwell.session import configure

# How rank files of this kind split a text; every match is encoded for itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF = 24  # bytes that are merged directly instead of being halved
DECODED_LEAF = 1 << 12  # ids that are decoded in one go
CACHED_WORDS, CACHED_LENGTH = 400_000, 48
CACHED_PAIRS = 2_000_000


class ByteCodec:
    """Encoder and decoder of one rank file, given as its bytes: lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.surface = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.surface[rank] = token
        # The pattern's \s means Unicode white space, which leaves out the separators 1C to 1F.
        self.matches = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                                     .replace(r"\s", r"\p{White_Space}")).findall
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # filled up, it becomes the older one, so that frequent words stay
        self.older: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """Tokens of ``data`` by merging the pair of lowest rank, the leftmost of equals, until none is left."""
        ranks = self.ranks
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        if len(parts) <= LEAF:
            offers = [ranks.get(data[i:i + 2], 1 << 31) for i in range(len(data) - 1)]
            while offers and (best := min(offers)) < 1 << 31:
                i = offers.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del offers[i]
                if i < len(offers):
                    offers[i] = ranks.get(parts[i] + parts[i + 1], 1 << 31)
                if i:
                    offers[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 31)
            return [ranks[p] for p in parts]
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(ranks[data[i:i + 2]], i, 2) for i in range(end - 1) if data[i:i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, length = heapq.heappop(queue)
            gone = after[i]
            if parts[i] is None or gone == end or len(parts[i]) + len(parts[gone]) != length:
                continue
            parts[i], parts[gone] = parts[i] + parts[gone], None
            after[i] = after[gone]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (rank := ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(queue, (rank, a, len(parts[a]) + len(parts[b])))
        return [ranks[p] for p in parts if p is not None]

    def settled(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens yields them again; the answer is kept."""
        key = left << 32 | right
        answer = self.pairs.get(key)
        if answer is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            answer = self.pairs[key] = self.merged(self.surface[left] + self.surface[right]) == [left, right]
        return answer

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the joint string of two encoded strings.

        The window doubles on each side whose end is not settled, so a seam
        that changes everything costs no more than a few encodings of the whole.
        """
        if self.settled(left[-1], right[0]):
            return left + right
        a = b = 1  # tokens of the window on either side of the seam
        while True:
            window = self.merged(b"".join(map(self.surface.__getitem__, left[-a:] + right[:b])))
            begins = a >= len(left) or self.settled(left[-a - 1], window[0])
            ends = b >= len(right) or self.settled(window[-1], right[b])
            if begins and ends:
                return left[:-a] + window + right[b:]
            a, b = a if begins else 2 * a, b if ends else 2 * b

    def reduced(self, data: bytes) -> list[int]:
        """Tokens of ``data``: those of its halves, joined."""
        if len(data) <= LEAF:
            return self.merged(data)
        half = len(data) // 2
        return self.joined(self.reduced(data[:half]), self.reduced(data[half:]))

    def encode_word(self, word: str) -> bytes:
        """Ids of one match of the split pattern as little-endian 32-bit numbers; kept for the next time if it is short."""
        ids = self.older.get(word)
        if ids is None:
            data = word.encode()
            whole = self.ranks.get(data)
            ids = np.array(self.reduced(data) if whole is None else [whole], "<u4").tobytes()
        if len(word) <= CACHED_LENGTH:
            self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        words = self.matches(text or "")
        parts = list(map(self.words.get, words))
        if None in parts:
            for k, ids in enumerate(parts):
                if ids is None:
                    parts[k] = self.words.get(words[k]) or self.encode_word(words[k])
            if len(self.words) > CACHED_WORDS:
                self.words, self.older = {}, self.words
        return np.frombuffer(b"".join(parts), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of ids stands for: those of its halves, one after the other."""
        if len(ids) <= DECODED_LEAF:
            return b"".join(map(self.surface.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_codecs: dict[bytes, ByteCodec] = {}


def byte_codec_of(ranks: bytes) -> ByteCodec:
    """The codec of a rank file, built once per Python process so that its word cache serves later tasks too."""
    key = hashlib.sha256(ranks).digest()
    if key not in _codecs:
        _codecs[key] = ByteCodec(ranks)
    return _codecs[key]


def with_codec(rows: DataFrame, rank_file: str, source: str, carried: list[Column | str], added: pa.Schema, schema: str,
               make: Callable[[ByteCodec, object], tuple]) -> DataFrame:
    """The ``carried`` columns and those that ``make(codec, value)`` derives from each value of column ``source``."""
    spark = configure(rows.sparkSession)
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    held = rows.select(*carried, F.col(source).alias("source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec_of(ranks.value)
        for batch in batches:
            made = [make(codec, value) for value in batch.columns[-1].to_pylist()]
            arrays = [pa.array([m[k] for m in made], f.type) for k, f in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays],
                                             names=[*batch.schema.names[:-1], *added.names])

    fields = T.StructType.fromDDL(schema).fields
    return held.mapInArrow(run, T.StructType(held.schema.fields[:-1] + fields))


def encode_texts(docs: DataFrame, rank_file: str, carried: list[Column | str], text: str = "text") -> DataFrame:
    """The ``carried`` columns and ``ids`` of every whole text.  Null and empty texts have no ids."""
    return with_codec(docs, rank_file, text, carried, pa.schema([("ids", pa.list_(pa.int32()))]), "ids array<int>",
                      lambda codec, value: (codec.encode(value).astype(np.int32),))


def decode_ids(rows: DataFrame, rank_file: str, carried: list[Column | str], ids: str = "ids") -> DataFrame:
    """The ``carried`` columns and ``decoded``, the bytes that each row's ids stand for (null: none).

    They are bytes since ids that were cut out of a text may begin or end
    within a character.
    """
    return with_codec(rows, rank_file, ids, carried, pa.schema([("decoded", pa.binary())]), "decoded binary",
                      lambda codec, value: (codec.decode(np.array(value or [], np.int64)),))


def byte_pair_digests(docs: DataFrame, rank_file: str, carried: list[Column | str], text: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids and return the number of ids and SHA-256 digests of both.

    Equal digests in two runs show that a new rank file, library or text
    changed nothing, without any ids being stored.  The ids are digested as
    little-endian 32-bit numbers.  Null and empty texts have no ids, so their
    digests are those of no bytes.  Repeated rows each get a result.
    """

    def digest(codec: ByteCodec, value: object) -> tuple[int, str, str]:
        ids = codec.encode(value)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return with_codec(docs, rank_file, text, carried,
                      pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]),
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)
