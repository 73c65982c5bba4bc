"""SentencePiece encoding and decoding for merge-type (BPE) models, exact and in near-linear time.

Merging pairs by score gives one result for a text, and that result is the only
sequence of pieces in which every two neighbours are compatible: merging their
joint text again yields the same two pieces.  So the encoder walks over the
text, tries the longest piece first (found by an Aho-Corasick automaton), keeps
it if it is compatible with the piece before, else tries shorter ones, and
steps back where none fits.  A bitfield remembers the positions that failed.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwell.session import configure

SPACE = "▁"  # how pieces write a space
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_WORDS, CACHED_LENGTH = 400_000, 48

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self.pieces = [table.id_to_piece(i) for i in ids]
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        self.rank: dict[str, tuple[float, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in zip(ids, self.pieces):
            if table.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif table.is_control(i):
                self.surface.append(b"")
            elif table.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                self.rank[piece] = (-table.get_score(i), i)
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # Pieces that join the end of one word to the next would forbid encoding word by word.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.rank)
        self.lengths = list(map(len, self.pieces))
        self.prefix = [self._shorter(p) for p in self.pieces]  # the next shorter piece that begins each piece, or -1
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # filled up, it becomes the older one, so that frequent words stay
        self.older: dict[str, bytes] = {}
        # Marks that no piece joins to a letter before them: a word's end that can be encoded apart.
        self.marks = {m: array("i", [self.rank[m][1]]).tobytes() for m in ",.!?;:" if m in self.rank
                      and not any(a.isalpha() and b == m for p in self.rank if m in p for a, b in zip(p, p[1:]))}
        self.written = [str(i) for i in ids]

    def _shorter(self, piece: str) -> int:
        return next((self.rank[piece[:n]][1] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.rank), -1)

    def merged(self, text: str) -> list[int]:
        """Pieces of ``text`` by merging the best-scored pair, the leftmost of equals, until none is left."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(parts):
                joint = parts[i] + parts[after[i]]
                if joint in self.rank:
                    heapq.heappush(queue, (self.rank[joint][0], i, joint))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, joint = heapq.heappop(queue)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != joint:
                continue
            gone = after[i]
            parts[i], parts[gone] = joint, None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        out: list[int] = []
        for p in parts:
            if p is not None:
                out += [self.rank[p][1]] if p in self.rank else self.as_bytes(p)
        return out

    def as_bytes(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode("utf-8", "replace")]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two pieces yields them again; the answer is kept."""
        text, rank = self.pieces[left] + self.pieces[right], self.rank
        parts = list(text)
        while len(parts) > 1:
            joints = [a + b for a, b in zip(parts, parts[1:])]
            ranks = [rank[j][0] if j in rank else math.inf for j in joints]
            best = min(ranks)
            if best == math.inf:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [joints[i]]
        answer = parts == [self.pieces[left], self.pieces[right]]
        self.pairs[left << 20 | right] = answer
        return answer

    def encode_chunk(self, text: str) -> list[int]:
        """Pieces of a stretch of text, longest first with steps back; unknown characters become byte pieces."""
        if text.startswith(SPACE * 2) or not self.by_word:
            return self.merged(text)  # pieces of several spaces share one score, so order decides
        longest = [-1] * len(text)
        for end, (length, piece) in self.automaton.iter(text):
            longest[end - length + 1] = piece  # matches come by their end, so the longest is the last
        lengths, prefix, pairs = self.lengths, self.prefix, self.pairs
        out: list[int] = []
        position = failed = first = 0  # first: where the pieces since the last unknown character begin in out
        while position < len(text):
            piece = longest[position]
            if piece < 0:
                out += self.as_bytes(text[position])
                position, first = position + 1, len(out)
                continue
            while True:
                end = position + lengths[piece]
                if not failed >> end & 1:
                    if len(out) == first:
                        break
                    fits = pairs.get(out[-1] << 20 | piece)
                    if fits or fits is None and self.compatible(out[-1], piece):
                        break
                piece = prefix[piece]
                while piece < 0:
                    failed |= 1 << position
                    last = out.pop()
                    position -= lengths[last]
                    piece = prefix[last]
            out.append(piece)
            position = end
        return out

    def encode_word(self, word: str) -> bytes:
        """Ids, as bytes, of a word with the space before it; kept for the next time if the word is short."""
        known = self.words.get(word) or self.older.get(word)
        if known is None:
            if len(word) > 1 and word[-1] in self.marks and word[-2].isalpha():
                return self.encode_word(word[:-1]) + self.marks[word[-1]]
            known = array("i", self.encode_chunk(SPACE + word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            self.words[word] = known
        return known

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin or end ids; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return np.array(self.encode_chunk(SPACE + text.replace(" ", SPACE)), np.int32)
        words = text.split(" ") if "  " not in text and text[0] != " " else [
            c[1:] for c in CHUNK.findall(SPACE + text.replace(" ", SPACE))]
        parts = list(map(self.words.get, words))
        if None in parts:
            for k, word in enumerate(words):
                if parts[k] is None:
                    parts[k] = self.encode_word(word)
            if len(self.words) > CACHED_WORDS:
                self.words, self.older = {}, self.words
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return text[1:] if text.startswith(" ") and self.pieces[ids[0]].startswith(SPACE) else text


_codecs: dict[bytes, PieceCodec] = {}


def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python process so that its word cache serves later tasks too."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _with_codec(docs: DataFrame, source: str, model_path: str, carried: list[Column | str], make, columns: str) -> DataFrame:
    """The ``carried`` columns with ``columns``, which ``make(codec, values)`` derives from column ``source``."""
    configure(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    held = docs.select(*carried, F.col(source).alias("source"))
    names = held.columns[:-1]
    added = pa.schema([])
    schema = T.StructType(held.schema.fields[:-1])
    for part in columns.split(", "):
        name, kind = part.split(" ")
        schema = schema.add(name, T.ArrayType(T.IntegerType()) if kind == "array<int>" else kind)
        added = added.append(pa.field(name, {"string": pa.string(), "long": pa.int64(),
                                             "array<int>": pa.list_(pa.int32())}[kind]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model.value)
        for batch in batches:
            made = [make(codec, value) for value in batch.columns[-1].to_pylist()]
            arrays = [pa.array([m[k] for m in made], f.type) for k, f in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=[*names, *added.names])

    return held.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model_path: str, carried: list[Column | str], text: str = "text") -> DataFrame:
    """The ``carried`` columns and ``ids`` of every whole text (null: no ids)."""
    return _with_codec(docs, text, model_path, carried, lambda c, t: (c.encode(t),), "ids array<int>")


def decode_ids(rows: DataFrame, model_path: str, carried: list[Column | str], ids: str = "ids") -> DataFrame:
    """The ``carried`` columns and ``decoded``, the text that each row's ids stand for."""
    return _with_codec(rows, ids, model_path, carried,
                       lambda c, v: (c.decode(np.array(v or [], np.int32)),), "decoded string")


def round_trip_digests(docs: DataFrame, model_path: str, carried: list[Column | str], text: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids and return the number of ids and SHA-256 digests of both.

    Comparing these with an earlier run's shows whether a change of model,
    library or text altered any document, without storing ids.  The ids are
    digested as decimal numbers joined by commas.
    """

    def digest(codec: PieceCodec, value: str | None) -> tuple[int, str, str]:
        ids = codec.encode(value)
        written = ",".join(map(codec.written.__getitem__, ids.tolist())).encode()
        return (len(ids), hashlib.sha256(written).hexdigest(),
                hashlib.sha256(codec.decode(ids).encode()).hexdigest())

    return _with_codec(docs, text, model_path, carried, digest,
                       "n_tokens long, ids_sha256 string, decoded_sha256 string")
