"""Toxicity scores that see through leetspeak, spaced letters and stretched words.

A disguised word is read as a noisy channel: each written character could stand
for several letters, a gap between spaced letters may or may not end a word,
and a stretched letter may be one or two.  These choices form a lattice, and a
Viterbi search finds the reading that a character language model likes best.
The restored text is then scored with words learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridwell.llm.labelled import fit_logistic, logistic, sample_labelled
from gridwell.session import configure

# Letters that a digit or sign is commonly written for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
SIGNS = re.escape("".join(LOOKALIKES))

# Symbols of the language model: 0 a word's edge, 1-26 the letters a-z, 27 any other letter.
SYMBOLS = 28
BYTE_SYMBOL = np.zeros(256, dtype=np.uint8)
BYTE_SYMBOL[ord("a"):ord("z") + 1] = BYTE_SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
BYTE_SYMBOL[0xC3:] = 27

SPACED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[{SIGNS}])(?:[ .\-_*][^\W_]|[ .\-_*][{SIGNS}]){{3,}}(?![^\W_])")
STRETCHED = re.compile(r"(?<!\w)\w*([^\W\d_])(?i:\1\1)\w*")
LEET = re.compile(rf"(?<![\w{SIGNS}])[\w{SIGNS}]*(?:[{SIGNS}](?=[^\W\d_])|(?<=[^\W\d_])[0-9])[\w{SIGNS}]*")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
REPEATS = re.compile(r"(.)\1+")
LETTERS = re.compile(r"[^\W\d_]")
DIGIT_EDGE = re.compile(r"(?<=\d)(?=[^\W\d_])|(?<=[^\W\d_])(?=\d)")
GAPS = re.compile(r"[ .\-_*]")
NOT_WORD = re.compile(r"[\W_]+")
LONGEST_READING = 64
MARKED_TOGETHER = 256  # texts whose characters are held as numbers at a time
COUNTED_TOGETHER = 1 << 20  # letters counted at a time, which bounds a task's memory


def symbol(ch: str) -> int:
    return ord(ch) - 96 if "a" <= ch <= "z" else 27 if ch.isalpha() else 0


def lattice(span: str) -> list[list[tuple[str, float]]]:
    """Per written character, the strings it may stand for, each with its cost in nats."""
    spaced = bool(SPACED.fullmatch(span))
    chars = GAPS.split(span) if spaced else [span]
    steps: list[list[tuple[str, float]]] = []
    for k, part in enumerate(chars):
        if k:
            steps.append([("", 0.5), (" ", 1.5)])
        i = 0
        while i < len(part):
            ch, run = part[i], 1
            while i + run < len(part) and part[i + run] == ch:
                run += 1
            readings = [(x, 0.5) for x in LOOKALIKES.get(ch, "")]
            if run > 2 and ch.isalpha():
                steps.append([(ch, 0.5), (ch * 2, 0.7)])
            else:
                plain = [(ch, 0.0 if ch.isalpha() else 1.0 if ch in "!(+|" else 4.0)]
                if run > 2:
                    steps.append(plain + [(x * n, 0.5 * n) for x, _ in readings for n in (1, 2)])
                else:
                    steps += [plain + readings] * run
            i += run
    return steps


class CharModel:
    """Trigram model of letters; ``cost[a, b, c]`` is the price in nats of ``c`` after ``a, b``."""

    def __init__(self, corpus: np.ndarray, words: dict[str, float], word_share: float = 0.5):
        self.cost = -np.log((1 - word_share) * self._shares(corpus) + word_share * self._shares(self._count(words)))
        self.rows = None

    @staticmethod
    def _shares(counts: np.ndarray) -> np.ndarray:
        c = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        base = (c.sum((0, 1)) + 1) / (c.sum() + SYMBOLS)
        pair = c.sum(0)
        pair = (pair + 5 * base) / (pair.sum(1, keepdims=True) + 5)
        return (c + 5 * pair[None]) / (c.sum(2, keepdims=True) + 5)

    @staticmethod
    def _count(words: dict[str, float]) -> np.ndarray:
        counts = np.zeros((SYMBOLS,) * 3)
        for word, weight in words.items():
            s = [0, 0, *map(symbol, word), 0]
            for a, b, c in zip(s, s[1:], s[2:]):
                counts[a, b, c] += weight
        return counts

    def __getstate__(self):
        return {**self.__dict__, "rows": None}

    def read(self, span: str) -> str:
        """The cheapest reading of a disguised span, by Viterbi search over its lattice."""
        if self.rows is None:
            self.rows = self.cost.tolist()
        cost = self.rows
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for step in [*lattice(span.lower()), [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (price, text) in best.items():
                for out, channel in step:
                    p, x, y = price + channel, a, b
                    for ch in out:
                        s = symbol(ch)
                        p, x, y = p + cost[x][y][s], y, s
                    if (x, y) not in after or (p, text + out) < after[x, y]:
                        after[x, y] = (p, text + out)
            best = after
        return min(best.values())[1].strip()


SIGNED, STRETCH, SPACING = 1, 2, 4

# What a lower-cased character may be in a disguise, by code point; beyond ASCII all but lookalikes count as letters.
LETTER, DIGIT, SIGN, GAP = 1, 2, 4, 8
KIND = np.full(0x110000, LETTER, dtype=np.uint8)
KIND[:128] = 0
KIND[ord("a"):ord("z") + 1] = LETTER
KIND[[ord(x) for x in LOOKALIKES]] = SIGN
KIND[ord("0"):ord("9") + 1] |= DIGIT
KIND[[ord(x) for x in " .-_*"]] = GAP


def disguise_marks(texts: list[str]) -> np.ndarray:
    """Per lower-cased text, which disguises may occur: signs among letters, a tripled letter, four spaced characters."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    kind = KIND[chars]
    letter, sign, digit, gap = ((kind & k) > 0 for k in (LETTER, SIGN, DIGIT, GAP))
    signed = (sign[:-1] & letter[1:]) | (letter[:-1] & digit[1:])
    same = chars[1:] == chars[:-1]
    triple = letter[2:] & same[1:] & same[:-1]
    spaced = gap[1:-5] & gap[3:-3] & gap[5:-1] & ~(gap[:-6] | gap[2:-4] | gap[4:-2] | gap[6:])
    marks = np.zeros(len(texts), np.uint8)
    for mark, hits in ((SIGNED, signed), (STRETCH, triple), (SPACING, spaced)):
        marks[np.unique(np.searchsorted(ends, np.flatnonzero(hits), side="right"))] |= mark
    return marks


class ToxicityScorer:
    """Restores disguised words and scores a text by the toxic words it then holds."""

    def __init__(self, words: dict[str, float], letters: CharModel, weights: np.ndarray | None = None):
        self.words, self.letters, self.weights = words, letters, weights
        self._vocabulary, self._read = frozenset(words), {}
        self._longest = max(map(len, words), default=0)

    def __getstate__(self):
        return {**self.__dict__, "_read": {}}

    def restored(self, text: str) -> str:
        """``text`` with every disguised span replaced by its reading."""
        for pattern in (SPACED, LEET, STRETCHED):
            text = pattern.sub(self._reading, text)
        return text

    def _reading(self, match: re.Match) -> str:
        span = match.group()
        if match.re is SPACED:
            if not LETTERS.search(span):
                return span  # a row of numbers
        elif len(span) > LONGEST_READING and len(REPEATS.sub(r"\1", span.lower())) > LONGEST_READING:
            return span  # keys and hashes: longer than any word
        if span not in self._read:
            if len(self._read) > 100_000:
                self._read.clear()
            self._read[span] = self._spaced_reading(span) if match.re is SPACED else self.letters.read(span)
        return self._read[span]

    def _spaced_reading(self, span: str) -> str:
        """The reading of spaced characters, whose first signs are letters only if a learned word begins there."""
        letter = LETTERS.search(span).start()
        for start in range(max(0, letter - 2 * self._longest), letter + 1, 2):
            # Digits that stay digits are not part of the word beside them.
            reading = DIGIT_EDGE.sub(" ", self.letters.read(span[start:]))
            if not self._vocabulary.isdisjoint(NOT_WORD.sub(" ", reading).split()):
                break
        return span[:start] + reading

    def toxic_words_in(self, text: str, marks: int) -> set[str]:
        """The learned words that a lower-cased text holds, as written or restored; ``marks`` says which disguises to look for."""
        tokens = set(text.split())
        if marks & SPACING:
            tokens.update(SPACED.sub(self._reading, text).split())
        odd = [w for w in tokens if not w.isalpha()]
        read = [LEET.sub(self._reading, w) for w in odd] if marks & (SIGNED | SPACING) else []
        # Signs can stand for the letters of a stretched word, so what was read is looked at again.
        stretched = [w for w in (*(tokens if marks & (STRETCH | SPACING) else ()), *read) if TRIPLE.search(w)]
        pieces = [*odd, *read, *(STRETCHED.sub(self._reading, w) for w in stretched)]
        return self._vocabulary.intersection(tokens) | self._vocabulary.intersection(NOT_WORD.sub(" ", " ".join(pieces)).split())

    def features(self, array: pa.Array) -> np.ndarray:
        """Per text: summed weight of its distinct toxic words, and their number."""
        out = np.zeros((len(array), 2))
        for begin in range(0, len(array), MARKED_TOGETHER):
            texts = [(t or "").lower() for t in array[begin:begin + MARKED_TOGETHER].to_pylist()]
            for k, (text, marks) in enumerate(zip(texts, disguise_marks(texts).tolist()), begin):
                if found := self.toxic_words_in(text, marks):
                    out[k] = sum(sorted(self.words[w] for w in found)) / 10, min(len(found), 5)
        return out

    def scores(self, array: pa.Array) -> np.ndarray:
        """Probability that a text is toxic.  Null and empty texts score like any text without toxic words."""
        return logistic(self.features(array), self.weights)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each pair of letters, over the whole texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            array = batch["text"]
            ends = np.frombuffer(array.buffers()[1], np.int32, len(array) + 1, array.offset * 4)
            if ends[0] == ends[-1]:
                continue
            b = np.frombuffer(array.buffers()[2], np.uint8, ends[-1] - ends[0], ends[0])
            symbols = BYTE_SYMBOL[b[(b & 0xC0) != 0x80]]
            for begin in range(0, len(symbols), COUNTED_TOGETHER):
                s = symbols[begin:begin + COUNTED_TOGETHER + 2].astype(np.int32)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["code", "n"])

    counts = np.zeros(SYMBOLS ** 3)
    rows = (docs.where(F.col("text").isNotNull()).select("text").mapInArrow(count, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())  # one row per letter triple, 21,952 at most
    for r in rows:
        counts[r.code] = r.n
    return counts


def toxic_words(sample: DataFrame, max_words: int, min_contexts: int) -> dict[str, float]:
    """Words that mark toxic texts, with their log-odds.

    Evidence is counted in distinct contexts (the word before), not in
    documents, since copies of one text repeat its words in the same places.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = NOT_WORD.sub(" ", text.lower()).split()
                seen.update({(w, hash_text(p), label) for p, w in zip(["", *words], words)})
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()),
                                              pa.array([k[1] for k in seen], pa.int32()),
                                              pa.array([k[2] for k in seen], pa.int32())], names=["w", "p", "label"])

    pairs = sample.mapInArrow(contexts, "w string, p int, label int").distinct()
    counts = pairs.groupBy("w").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    n = sample.groupBy("label").count().collect()
    size = {r.label: r["count"] for r in n}
    odds = F.log((F.col("toxic") + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    best = (counts.withColumn("odds", odds).where((F.col("toxic") >= min_contexts) & (F.col("odds") > 2.5))
            .orderBy(F.desc(F.col("toxic") * F.col("odds")), "w").limit(max_words).collect())
    return {r.w: r.odds for r in best}


def hash_text(word: str) -> int:
    """A small hash that does not depend on the Python process."""
    h = 7
    for ch in word[:12]:
        h = (h * 31 + ord(ch)) & 0x7FFFFFFF
    return h


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 6000,
                 max_words: int = 5000, min_contexts: int = 4, seed: int = 5) -> ToxicityScorer:
    """Learn toxic words from labelled documents and the letter model from all of ``docs``.

    ``labels`` holds doc_id and a 0/1 column of the rows that may be learned
    from; at most about ``max_rows`` documents of each class are used, two
    thirds to find the words and the rest to calibrate the score.
    """
    configure(docs.sparkSession)
    chosen = sample_labelled(docs, labels, label, max_rows, seed).withColumn(
        "part", F.pmod(F.xxhash64("text"), F.lit(3))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        words = toxic_words(chosen.where("part < 2").select("text", "label"), max_words, min_contexts)
        scorer = ToxicityScorer(words, CharModel(letter_counts(docs), dict.fromkeys(words, 1.0)))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = scorer.features(batch["text"])
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch["label"]],
                                                 names=["x", "label"])

        rows = sorted(chosen.where("part = 2").select("text", "label").mapInArrow(
            measure, "x array<double>, label int").collect())
        x = np.array([r.x for r in rows], dtype=float).reshape(len(rows), 2)
        scorer.weights = fit_logistic(x, np.array([r.label for r in rows], dtype=float))
        return scorer
    finally:
        chosen.unpersist()


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer, carried: list[Column | str]) -> DataFrame:
    """The ``carried`` columns of every document and ``score``, the probability that its text is toxic."""
    held = docs.select(*carried, F.col("text"))
    names = held.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scorer.scores(batch.columns[-1]))],
                                             names=[*names, "score"])

    return held.mapInArrow(run, StructType(held.schema.fields[:-1]).add("score", "double"))
