"""The corpus pipeline: drop poor and toxic documents and near copies, replace private data, pack what is left.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept and the folder of tables; all but the last return
documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.llm.compression_quality import fit_scorer, score_quality
from gridwell.llm.near_duplicates import first_of_each_class
from gridwell.llm.packing import pack_documents
from gridwell.llm.queries import QUALITY_CUT, TOXICITY_CUT, surrogate_key, tokenizer_file
from gridwell.llm.surrogates import replace_private
from gridwell.llm.toxicity import fit_toxicity, score_toxicity
from gridwell.session import scratch_dir
from gridwell.sources.tables import read_table


def whole(docs: DataFrame) -> Column:
    """All columns of a document in one, so that no name can clash with what a stage adds."""
    return F.struct(*docs.columns).alias("document")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text compresses like good text."""
    scorer = fit_scorer(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, scorer, [whole(docs)]).where(F.col("score") >= QUALITY_CUT).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no toxic words, disguised ones included."""
    scorer = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, scorer, [whole(docs)]).where(F.col("score") < TOXICITY_CUT).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return first_of_each_class(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    return replace_private(docs, surrogate_key())


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each),
    ("private data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored and read back by the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
