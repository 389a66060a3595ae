"""Allowing and blocking URLs: hand-written rules first, a trained model for all others.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs. Its weights become one constant array of a Spark expression,
so judging URLs needs neither Python nor a shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
SIZES = (3, 4, 5)
REGULARISATION = 0.01
# A wanted page that is blocked is lost, so the model has to be surer than even.
LEAST_PROBABILITY = 0.8
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """What to do with a host, its subdomains and all paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, ASCII letters lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest rule that fits, else NULL."""
    fitting = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def ngram_buckets(host: Column, path: Column) -> Column:
    """The distinct buckets of the character n-grams of host and path; their ends count as characters."""
    def grams(chars: Column, part: int, size: int) -> Column:
        last = F.size(chars) - size
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.pmod(
            F.xxhash64(F.lit(part), *[F.get(chars, i + k) for k in range(size)]), F.lit(BUCKETS)).cast("int"))

    def every(text: Column, part: int) -> Column:
        chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        return F.transform(F.array(chars), lambda c: F.concat(*[grams(c, part, size) for size in SIZES]))[0]

    return F.array_distinct(F.concat(every(host, 0), every(path, 1)))


class UrlModel(NamedTuple):
    """A weight for each bucket."""
    weights: tuple[float, ...]
    intercept: float

    def probability(self, host: Column, path: Column) -> Column:
        """How likely a URL is to be an unwanted one."""
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        margin = F.aggregate(ngram_buckets(host, path), F.lit(self.intercept), lambda total, b: total + F.get(weights, b))
        return 1 / (1 + F.exp(-margin))


def _verdict(host: Column, path: Column, rule: Column, model: UrlModel | None) -> Column:
    if model is None:
        return F.coalesce(rule["verdict"], F.lit(ALLOW))
    return F.coalesce(rule["verdict"], F.when(model.probability(host, path) >= LEAST_PROBABILITY, BLOCK).otherwise(ALLOW))


def train_url_model(labelled: DataFrame, regularisation: float = REGULARISATION) -> UrlModel | None:
    """Fit the model on ``url`` and ``verdict`` (allow or block); None unless both verdicts occur.

    Rows without a URL or with another verdict are left out. Only the weights reach the driver.
    """
    rows = (labelled.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
                    .select((F.col("verdict") == BLOCK).cast("double").alias("label"),
                            ngram_buckets(host_of(F.col("url")), path_of(F.col("url"))).cast("array<string>").alias("buckets")))
    if rows.select("label").distinct().count() < 2:
        return None
    counter = CountVectorizerModel.from_vocabulary([str(b) for b in range(BUCKETS)], "buckets", "features")
    fitted = LogisticRegression(regParam=regularisation).fit(counter.transform(rows))
    return UrlModel(tuple(float(w) for w in fitted.coefficients), float(fitted.intercept))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each ``url``.

    The longest fitting rule decides, or else the model; without a model such URLs are allowed.
    NULL and texts without ``://`` have an empty host and path, which no rule fits. Every row
    and all other columns stay; columns named like the four are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = F.col("host"), F.col("path")
    return (pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
                 .withColumn("_rule", longest_rule(host, path, rules))
                 .select(*kept, "host", "path", F.col("_rule.rule").alias("rule"),
                         _verdict(host, path, F.col("_rule"), model).alias("verdict")))


def allowed_pages(pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None) -> DataFrame:
    """The rows of ``pages`` whose URL is allowed, with unchanged columns."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return pages.where(_verdict(host, path, longest_rule(host, path, rules), model) == ALLOW)
