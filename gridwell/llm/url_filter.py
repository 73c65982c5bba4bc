"""URL filter: prefix rules first, gradient-boosted trees on lexical features for the rest.

Rules name a host and a path prefix.  URLs that a rule decides also serve as
the labelled examples from which the trees learn; the trees then judge the
URLs no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["length", "host_length", "host_labels", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "has_fragment", "suffix_block_share", "suffix_seen"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null URL or one without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls.  ``rules`` is a short, hand-kept list."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = F.concat(F.lit("."), host).endswith("." + r.host) & path.startswith(r.path)
        text, verdict = F.when(fits, r.text).otherwise(text), F.when(fits, r.verdict).otherwise(verdict)
    return text, verdict


def lexical_features(df: DataFrame, url: str = "url", host: str = "host", path: str = "path") -> DataFrame:
    """Add the lexical features of each URL and ``suffix``, the last label of its host."""
    u = F.coalesce(F.col(url), F.lit(""))
    n = F.length(u)
    chars = F.array_distinct(F.split(u, ""))

    def weight(c: Column) -> Column:
        share = (n - F.length(F.replace(u, c, F.lit("")))) / n
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    query = F.regexp_extract(u, r"\?([^#]*)", 1)
    return df.withColumns({
        "length": n.cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(F.col(host), r"\.")).cast("double"),
        "depth": F.size(F.filter(F.split(F.col(path), "/"), lambda s: s != "")).cast("double"),
        "digit_ratio": F.when(n > 0, F.regexp_count(u, F.lit("[0-9]")) / n).otherwise(0.0),
        "entropy": F.when(n > 0, F.aggregate(chars, F.lit(0.0), lambda a, c: a + weight(c))).otherwise(0.0),
        "parameters": F.when(query != "", F.size(F.split(query, "&"))).otherwise(0).cast("double"),
        "hyphens": F.regexp_count(u, F.lit("-")).cast("double"),
        "has_fragment": F.contains(u, F.lit("#")).cast("double"),
        "suffix": F.element_at(F.split(F.col(host), r"\."), -1),
    })


class UrlModel:
    """Fitted trees with the block share of each common host suffix."""

    def __init__(self, trees: PipelineModel | None, suffixes: dict[str, float], prior: float):
        self.trees, self.suffixes, self.prior = trees, suffixes, prior

    def with_suffix_statistics(self, df: DataFrame) -> DataFrame:
        share = F.lit(None).cast("double")
        if self.suffixes:
            table = F.create_map(*[F.lit(x) for kv in self.suffixes.items() for x in kv])
            share = F.try_element_at(table, F.col("suffix"))
        return df.withColumns({"suffix_block_share": F.coalesce(share, F.lit(self.prior)),
                               "suffix_seen": share.isNotNull().cast("double")})

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add ``blocked`` (boolean) to rows that carry the lexical features."""
        if self.trees is None:
            return df.withColumn("blocked", F.lit(self.prior > 0.5))
        out = self.trees.transform(self.with_suffix_statistics(df))
        return out.withColumn("blocked", F.col("tree_vote") == 1.0)


def fit_url_model(labelled: DataFrame, label: str = "label", max_rows: int = 20_000, trees: int = 10,
                  depth: int = 3, min_suffix_share: float = 0.001, seed: int = 7) -> UrlModel:
    """Learn from URLs with lexical features and a 0/1 ``label`` (1: block).

    At most about ``max_rows`` rows are used, chosen by a hash of the URL.
    Host suffixes that make up under ``min_suffix_share`` of them share the
    overall block share, so that the table has at most ``1 / min_suffix_share``
    entries.  With only one kind of label, or none, the model is a constant.
    """
    total = labelled.count()
    if total > max_rows:
        slots = 1 << 30
        labelled = labelled.where(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(slots)) < int(slots * max_rows / total))
    sample = labelled.select("suffix", F.col(label).cast("double").alias("label"),
                             *[f for f in FEATURES if not f.startswith("suffix_")]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, blocked = sample.agg(F.count("*"), F.sum("label")).first()
        blocked = blocked or 0.0
        if blocked in (0.0, float(n)):
            return UrlModel(None, {}, 1.0 if n and blocked == n else 0.0)
        prior = blocked / n
        common = (sample.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("b"))
                  .where(F.col("n") >= min_suffix_share * n).collect())
        model = UrlModel(None, {r.suffix: (r.b + prior) / (r.n + 1.0) for r in common}, prior)
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="url_features")
        grower = GBTClassifier(featuresCol="url_features", labelCol="label", predictionCol="tree_vote",
                               maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)
        fitted = grower.fit(assembler.transform(model.with_suffix_statistics(sample)))
        model.trees = PipelineModel([assembler, fitted])
        return model
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: list[Rule], max_rows: int = 20_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (column ``url``).

    ``rule`` is the longest fitting rule, null if none fits; ``verdict`` is that
    rule's, else the trees'.  Null URLs and URLs without ``://`` have an empty
    host and path, fit no rule and are judged by the trees.  Repeated rows get
    equal verdicts; other columns of ``pages`` are left out, but for ``page_id``.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    text, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    ruled = lexical_features(split.withColumns({"rule": text, "ruling": verdict}))
    labelled = ruled.where(F.col("ruling").isNotNull()).withColumn("label", (F.col("ruling") == "block").cast("double"))
    model = fit_url_model(labelled, max_rows=max_rows)
    judged = model.blocked(ruled)
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruling", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
