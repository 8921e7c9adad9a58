"""Allow and block decisions for web addresses: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a small table of labelled
addresses. Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.sampling import bounded_sample

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matched_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, null if none fits. ``rules`` is a short hand-kept list."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def character_grams(host: Column, path: Column) -> Column:
    """All runs of 2 to 4 characters of the host, its ends marked, and of the path, told apart by a first letter."""
    def grams(mark: str, text: Column) -> list[Column]:
        return [
            F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - n + 1)), lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
            for n in (2, 3, 4)
        ]
    return F.array_distinct(F.concat(*grams("h", F.concat(F.lit("^"), host, F.lit("$"))), *grams("p", path)))


def fit_url_model(labelled: DataFrame, max_rows: int = 5_000, buckets: int = 1 << 14) -> PipelineModel | None:
    """Learn from ``labelled`` (host, path, verdict), of which at most ``max_rows`` distinct addresses are used.

    Without examples of both verdicts there is nothing to learn and the result is None.
    """
    rows = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select("host", "path", "verdict").distinct()
    rows = bounded_sample(rows.withColumn("key", F.concat_ws("/", "host", "path")), "key", max_rows)
    rows = rows.select(character_grams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    features = hashing.transform(rows).select("features", "label")
    return PipelineModel([hashing, LogisticRegression(regParam=0.01, maxIter=50).fit(features)])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame | None = None, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: key, ``host``, ``path``, the ``rule`` that decides or null, ``verdict`` and ``block_score``.

    Pages without a rule get the model's verdict: block from a probability of one half on. The model learns from
    ``labelled`` (host, path, verdict), by default from the pages that the rules decide. Without examples of both
    verdicts such pages are allowed. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rule, verdict = matched_rule(rules, F.col("host"), F.col("path"))
    decided = parts.select("*", rule.alias("rule"), verdict.alias("verdict"))
    model = fit_url_model(decided.filter("rule is not null") if labelled is None else labelled)
    if model is None:
        scored = decided.withColumn("block_score", F.lit(0.0))
    else:
        grams = decided.withColumn("grams", character_grams(F.col("host"), F.col("path")))
        scored = model.transform(grams).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "block_score")
