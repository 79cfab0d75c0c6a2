"""Decides which web pages to keep from their URLs alone.

Curated rules come first: a rule names a host and the start of a path, fits that
host and its subdomains, and the longest fitting rule decides. All other URLs are
judged by a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs (``url_labels.csv`` beside this
module holds a general one).

A NULL URL or one without ``://`` has an empty host and path. It fits no rule and
is judged like any other.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from importlib import resources

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
HASHED_FEATURES = 1 << 15


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path, such as ``example.org/news/``."""

    prefix: str
    allow: bool


PAGE_RULES = (Rule("net/", False), Rule("example.net/en/", True), Rule("example.com/de/", False), Rule("org/fr/", True))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The prefix of the longest rule that fits, or NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        name, slash, start = rule.prefix.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rule.prefix)).otherwise(out)
    return out


def _grams(text: Column) -> Column:
    """All character n-grams, each once; all digits count as the same."""
    text = F.translate(text, "123456789", "000000000")
    parts = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in GRAM_SIZES
    ]
    return F.array_distinct(F.concat(*parts))


def with_url_parts(df: DataFrame, url: str) -> DataFrame:
    """``df`` with ``host``, ``path`` and their n-grams; columns of these names are replaced."""
    df = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return df.withColumn("grams", F.concat(_grams(F.concat(F.lit("^"), "host", F.lit("$"))), _grams(F.concat(F.lit("/"), "path"))))


def general_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library (``url``, ``blocked``)."""
    with resources.files(__package__).joinpath("url_labels.csv").open(encoding="utf-8") as file:
        rows = [(r["url"], float(r["blocked"])) for r in csv.DictReader(file)]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def train(labels: DataFrame) -> PipelineModel:
    """The classifier fitted on a small table with ``url`` and ``blocked`` (0 or 1)."""
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=60, predictionCol="blocked_pred", probabilityCol="p"),
    ]
    return Pipeline(stages=steps).fit(with_url_parts(labels, "url").cache())


def judge_urls(df: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = (), url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (NULL where none fits) and ``verdict`` (``allow`` or ``block``)."""
    kept = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = with_url_parts(df.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(kept)]), f"in_{kept.index(url)}")
    scored = model.transform(parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)))
    allowed = [r.prefix for r in rules if r.allow]
    by_rule = F.when(F.col("rule").isin(allowed), "allow").otherwise("block")
    by_model = F.when(F.col("blocked_pred") == 1, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_model)
    return scored.select(
        *[F.col(f"in_{i}").alias(c) for i, c in enumerate(kept)], "host", "path", "rule", verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, judged by their URLs."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, train(general_labels(spark)), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
