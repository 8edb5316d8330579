"""URL filter: host and path rules, and a logistic regression for all other URLs.

The regression reads hashed character n-grams of host and path.  It is trained
from a small labelled URL table, so it carries the taste of hand-made
decisions over to hosts and paths that no rule names.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.labelled_urls import ALLOW, BLOCK

#: The classifier is fitted on at most this many distinct labelled URLs, chosen by hash.
MAX_LABELLED = 20_000
NGRAM_LENGTHS = (3, 4)
FEATURES = 1 << 13
#: URLs get this verdict where the labelled table holds no example of one of the two verdicts.
DEFAULT_VERDICT = "allow"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that start with the rule's path."""

    verdict: str
    pattern: str


#: Curated decisions on sites and their language sections.
SITE_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://`` or for a null URL."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = F.translate(part(r"(?s)^.*?://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return host, part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        site, _, start = rule.pattern.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def character_ngrams(host: Column, path: Column) -> Column:
    """All n-grams of the marked-off host and path, told apart by a prefix."""
    def grams(prefix: str, value: Column, n: int) -> Column:
        marked = F.concat(F.lit("^"), value, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(n))))

    return F.concat(*(grams(prefix, value, n) for prefix, value in (("h", host), ("p", path)) for n in NGRAM_LENGTHS))


def fit_verdicts(labelled: DataFrame, most: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the classifier on ``host``, ``path`` and ``verdict`` rows; None if a verdict has no example."""
    sample = labelled.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "verdict").limit(most)
    blocked = F.col("verdict") == "block"
    if sample.select(blocked.alias("b")).distinct().count() < 2:
        return None
    hashing = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_blocked", probabilityCol="_chance",
        rawPredictionCol="_score", regParam=1e-4, maxIter=60, standardization=False,
    )
    rows = hashing.transform(sample.select(
        character_ngrams(F.col("host"), F.col("path")).alias("_ngrams"), blocked.cast("double").alias("_label")
    ))
    return PipelineModel([hashing, regression.fit(rows)])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The URLs labelled by hand that come with the library: ``host``, ``path`` and ``verdict``."""
    rows = F.array(*(F.struct(F.lit(f"x://{url}").alias("url"), F.lit(verdict).alias("verdict"))
                     for verdict, urls in (("allow", ALLOW), ("block", BLOCK)) for url in urls))
    host, path = host_and_path(F.col("url"))
    return spark.range(1).select(F.inline(rows)).select(host.alias("host"), path.alias("path"), "verdict")


def judge_urls(urls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and the classifier's ``learned`` verdict."""
    if model is None:
        return urls.withColumn("learned", F.lit(DEFAULT_VERDICT))
    scored = model.transform(urls.withColumn("_ngrams", character_ngrams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return scored.withColumn("learned", learned).drop("_ngrams", "_features", "_blocked", "_chance", "_score")


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, labelled: DataFrame | None = None
) -> DataFrame:
    """One row per page: ``page_id``, host, path, the rule that fits, and the verdict.

    A rule's verdict comes first, the classifier's is for URLs without a rule.
    It learns from ``labelled`` with ``host``, ``path`` and ``verdict``, by default
    the URLs labelled by hand that come with the library.  Pages without a usable URL have
    an empty host and path and are judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    model = fit_verdicts(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    return judge_urls(judged, model).select(
        "page_id", "host", "path", "_found.rule", F.coalesce("_found.verdict", "learned").alias("verdict")
    )
