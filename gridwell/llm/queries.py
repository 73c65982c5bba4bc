"""The corpus jobs over a folder of tables, with their production settings.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` and works on whole tables.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.bit_codes import nearest_by_bit_codes
from gridwell.llm.byte_pairs import byte_pair_digests
from gridwell.llm.compression_quality import fit_scorer, score_quality
from gridwell.llm.labelled import id_fold
from gridwell.llm.merkle_manifest import prove_rows, row_digest
from gridwell.llm.near_duplicates import duplicate_classes
from gridwell.llm.packing import pack_documents
from gridwell.llm.pieces import round_trip_digests
from gridwell.llm.pivot_index import exact_top_k
from gridwell.llm.ranked_search import best_documents
from gridwell.llm.surrogates import replace_private
from gridwell.llm.toxicity import fit_toxicity, score_toxicity
from gridwell.llm.url_filter import Rule, judge_urls
from gridwell.llm.warc import read_archives, write_archives
from gridwell.session import scratch_dir
from gridwell.sources.tables import read_table

QUALITY_FOLDS, QUALITY_HELD_OUT, QUALITY_CUT = 4, 2, 0.7
TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXICITY_CUT = 5, 0, 0.5
QUERY_STEP = 20
TAMPERED_STEP = 7

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def surrogate_key() -> str:
    """The secret behind the surrogates; runs that are to agree must share it in ``SURROGATE_KEY``.

    Without it each process draws a key of its own, which nobody can guess.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: size and digest of every payload, and which page holds it."""
    path = scratch_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "whole")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT, F.lit(False))
    scorer = fit_scorer(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, scorer, ["doc_id", held_out.alias("held_out")]).withColumn(
        "predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, similar ones together."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest whole-number inner products of every twentieth vector with all others."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT, F.lit(False))
    scorer = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, scorer, ["doc_id", held_out.alias("held_out")]).withColumn(
        "predicted", (F.col("score") >= TOXICITY_CUT).cast("int"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by one-bit codes."""
    return nearest_by_bit_codes(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by keyed surrogates."""
    return replace_private(read_table(spark, folder, "documents"), surrogate_key())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's URL, by the rules or else by trees learned from what they decide."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    return round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see how much of the benchmark the corpus holds."""
    return best_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level ids, and the digest of the bytes they decode to."""
    return byte_pair_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), ["doc_id"])


def tampering_found(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether it exposes a changed ``n_chars`` in about every seventh document."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = row_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns))
    picked = F.crc32(F.col("doc_id").cast("string")) % TAMPERED_STEP == 0
    return prove_rows(read_table(spark, folder, "documents"), columns, "lang", "doc_id", F.when(picked, changed))
