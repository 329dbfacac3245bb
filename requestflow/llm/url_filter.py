"""URL filter: rules for hosts and paths, and a classifier for the URLs that no rule fits.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained from a small table of labelled URLs and applied as a
plain column, so scoring a table of URLs is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestflow.llm.logistic import sigmoid

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Text and verdict of the longest rule that fits, or null. Meant for rule lists of up to some hundred entries."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def gram_buckets(host: Column, path: Column) -> Column:
    """Hash buckets of the distinct n-grams of a host with marked ends, and of its path."""

    def grams(text: Column, n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))

    texts = [F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit("|"), path)]
    return F.array_distinct(F.concat(*(grams(t, n) for t in texts for n in GRAMS)))


@dataclass(frozen=True)
class UrlModel:
    """A weight for every bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, host: Column, path: Column) -> Column:
        """Probability that a URL is unwanted."""
        weights = F.split(F.lit(" ".join(f"{w:.6g}" for w in self.weights)), " ").cast("array<double>")
        found = gram_buckets(host, path)
        total = F.aggregate(found, F.lit(0.0), lambda s, b: s + F.get(weights, b))
        return 1 / (1 + F.exp(-(total / F.sqrt(F.greatest(F.size(found), F.lit(1))) + self.bias)))


def train_url_model(labelled: DataFrame, most: int = 2000, ridge: float = 0.0003, steps: int = 600) -> UrlModel:
    """Fits the model to ``most`` rows at most of ``url`` and ``unwanted`` (0 or 1); the same ones on every run.

    Rows without a label are left out. With no labelled row or only one label,
    the weights are 0 and every URL scores that label's smoothed share.
    """
    url = F.col("url")
    rows = labelled.filter("unwanted is not null").select(
        gram_buckets(url_host(url), url_path(url)).alias("buckets"), F.col("unwanted").cast("int").alias("y"), F.xxhash64("url").alias("at")
    )
    sample = rows.orderBy("at", "y").limit(most).collect()
    y = np.array([r.y for r in sample], float)
    share = (y.sum() + 1) / (len(y) + 2)
    weights, bias = np.zeros(BUCKETS), float(np.log(share / (1 - share)))
    if len(set(y)) < 2:
        return UrlModel(weights, bias)
    x = np.zeros((len(sample), BUCKETS))
    for row, r in zip(x, sample):
        row[r.buckets] = 1 / np.sqrt(len(r.buckets))
    for _ in range(steps):  # rows have length 1, so steps of this size go downhill
        miss = y - sigmoid(x @ weights + bias)
        weights += 4 * (x.T @ miss / len(y) - ridge * weights)
        bias += miss.mean()
    return UrlModel(weights, bias)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block), in place of columns of these names.

    The longest rule that fits decides; ``rule`` is null where the model does,
    which blocks URLs with a score of 0.5 or more. Null URLs and those without
    ``://`` have an empty host and path and are judged by the model too.
    """
    parsed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    host, path = F.col("host"), F.col("path")
    judged = parsed.withColumns({"_found": longest_rule(rules, host, path), "score": model.score(host, path)})
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce(F.col("_found")["verdict"], by_model)
    return judged.withColumns({"rule": F.col("_found")["rule"], "verdict": verdict}).drop("_found")
