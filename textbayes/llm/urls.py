"""URL filter: explicit rules, and a logistic regression for what they leave open.

The regression reads hashed character n-grams of host and path and is trained
on a small table of labelled URLs. A rule names a host (its subdomains included)
and the start of a path; the longest fitting rule decides, else the model does.

Odd input: a URL that is null or has no ``://`` has an empty host and path, fits
no rule and is left to the model; without labelled URLs of both verdicts the
model allows everything; repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.text import lower_ascii

# (verdict, host, start of path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 15
# The labelled table is small, and every step of the fit visits each of its partitions.
TRAINING_PARTITIONS = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    slash = F.locate("/", rest)
    host = F.when(slash > 0, F.substring(rest, F.lit(1), slash - 1)).otherwise(rest)
    path = F.when(slash > 0, F.substring(rest, slash, F.length(rest))).otherwise("")
    return lower_ascii(host), path


def _grams(text: Column, prefix: str) -> Column:
    """Character n-grams of ``text`` between two markers, each with a prefix."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.length(whole) - n + 1), lambda i: F.concat(F.lit(prefix), F.substring(whole, i, F.lit(n))))
        return F.when(F.length(whole) >= n, cut).otherwise(F.array().cast("array<string>"))

    return F.concat(*map(of_size, GRAM_SIZES))


def _features(urls: DataFrame) -> DataFrame:
    """Add host, path and the codes of their n-grams, each a string of 16 hexadecimal digits."""
    host, path = host_and_path(F.col("url"))
    grams = F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))
    codes = F.transform(grams, lambda gram: F.lpad(F.hex(F.xxhash64(gram)), 16, "0"))
    return urls.withColumn("host", host).withColumn("path", path).withColumn("_grams", codes)


def _evidence(grams: Column, weights: Sequence[float], intercept: float) -> Column:
    """Log odds of a block: the weights of the distinct features of all n-grams, as a plain expression.

    SQL's ``hash`` puts a string whose bytes are a multiple of four into the same
    feature as HashingTF does.
    """
    known = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    features = F.array_distinct(F.transform(grams, lambda gram: F.pmod(F.hash(gram), F.lit(FEATURES))))
    return F.aggregate(features, F.lit(intercept), lambda total, feature: total + F.get(known, feature))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        best = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(best)
    return best


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page's ``url``.

    ``labelled`` has (url, blocked boolean).
    """
    prepared = _features(pages.select("page_id", "url"))
    training = _features(labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))).coalesce(TRAINING_PARTITIONS)
    evidence = F.lit(-1.0)
    if training.select("label").distinct().count() == 2:
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
        model = LogisticRegression(regParam=0.01, maxIter=50, featuresCol="_features").fit(hashing.transform(training))
        evidence = _evidence(F.col("_grams"), model.coefficients.toArray().tolist(), model.intercept)
    found = prepared.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    guess = F.when(evidence > 0, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", guess).alias("verdict"))
