"""Quality scores from compression: text resembles whichever corpus compresses it better.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  Every document is cut into blocks and each block is
compressed with either dictionary, so that the dictionaries matter all along a
long text.  The normalised difference of the two sizes, together with how well
the text compresses at all, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridwell.llm.labelled import fit_logistic, logistic, sample_labelled
from gridwell.session import configure

BLOCK_BYTES = 1024
LEVEL = 3


def blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    if sum(map(len, samples)) >= 10 * size and len(samples) >= 100:
        return zstandard.train_dictionary(size, samples).as_bytes()
    return b"".join(samples)[-size:] or b"\x00" * 8


class CompressionScorer:
    """Compressed sizes under the two dictionaries, and the calibrated score once ``weights`` are set."""

    def __init__(self, bad: bytes, good: bytes, weights: np.ndarray | None = None):
        self.dictionaries, self.weights, self._pair = (bad, good), weights, None

    def __getstate__(self):
        return {**self.__dict__, "_pair": None}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: size difference, its square, log of the size per byte, its square, and log length."""
        if self._pair is None:
            self._pair = []
            for data in self.dictionaries:
                d = zstandard.ZstdCompressionDict(data)
                d.precompute_compress(level=LEVEL)
                self._pair.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
        bad, good = (c.compress for c in self._pair)
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts):
            data = (text or "").encode("utf-8", "replace")
            parts = blocks(data)
            if not parts:
                continue
            b, g = sum(len(bad(p)) for p in parts), sum(len(good(p)) for p in parts)
            difference, density = (b - g) / (b + g), np.log((b + g) / (2 * len(data)))
            row[:] = 10 * difference, (10 * difference) ** 2, density, density ** 2, np.log(len(data)) / 10
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1.  Null and empty texts, which hold nothing of worth, score 0."""
        out = logistic(self.features(texts), self.weights)
        out[[not t for t in texts]] = 0.0
        return out


def fit_scorer(docs: DataFrame, labels: DataFrame, label: str = "quality", dictionary_rows: int = 2000,
               calibration_rows: int = 6000, dictionary_bytes: int = 65536, seed: int = 11) -> CompressionScorer:
    """Learn from the documents that ``labels`` (doc_id and a 0/1 column) names.

    At most about ``dictionary_rows`` documents of each class fill the
    dictionaries, each giving up to eight blocks from all over its text, and
    ``calibration_rows`` others of each class calibrate the score.
    """
    configure(docs.sparkSession)
    parts = 1 + calibration_rows // dictionary_rows
    chosen = sample_labelled(docs, labels, label, dictionary_rows * parts, seed).withColumn(
        "fits", F.pmod(F.xxhash64("text"), F.lit(parts)) == 0).persist(StorageLevel.MEMORY_AND_DISK)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found = blocks(text.encode("utf-8", "replace"))
                rows += [(p, y) for p in found[::max(1, -(-len(found) // 8))]]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.binary()),
                                              pa.array([y for _, y in rows], pa.int32())], names=["part", "label"])

    try:
        samples: dict[int, list[bytes]] = {0: [], 1: []}
        for r in sorted(chosen.where("fits").mapInArrow(cut, "part binary, label int").collect()):
            samples[r.label].append(bytes(r.part))
        scorer = CompressionScorer(*(build_dictionary(samples[y], dictionary_bytes) for y in (0, 1)))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = scorer.features(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch["label"]],
                                                 names=["x", "label"])

        rows = sorted(chosen.where("NOT fits").mapInArrow(measure, "x array<double>, label int").collect())
        x = np.array([r.x for r in rows], dtype=float).reshape(len(rows), 5)
        scorer.weights = fit_logistic(x, np.array([r.label for r in rows], dtype=float))
        return scorer
    finally:
        chosen.unpersist()


def score_quality(docs: DataFrame, scorer: CompressionScorer, carried: list[Column | str]) -> DataFrame:
    """The ``carried`` columns of every document and ``score``, the probability that its text is good."""
    held = docs.select(*carried, F.col("text"))
    names = held.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer.scores(batch.columns[-1].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*names, "score"])

    schema = StructType(held.schema.fields[:-1]).add("score", "double")
    return held.mapInArrow(run, schema)
