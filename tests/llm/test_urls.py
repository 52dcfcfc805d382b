"""URL rules against a plain reading, and the model's verdict on unseen made-up URLs."""

import re

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from textbayes.llm import urls

URLS = [
    None, "", "no scheme", "http://", "http://A.Org/x", "https://example.org/es/1?x=/de/", "http://www.example.org/en/17", "http://example.org/en/2#f",
    "http://notexample.org/es/", "http://shop.com/fr/", "http://shop.com/de/", "http://shop.com/DE/", "http://org", "http://org/", "x://y://org/",
    "http://b.com?q=/fr/", "http://b.com/fr/\nx", "http://É.com/de/ü",
]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), rest.split("/")[0])
    path = rest[len(rest.split("/")[0]) :]
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_model(spark):
    known = [(f"http://{kind}{i}.net/p{i}", kind == "gamble") for i in range(60) for kind in ("gamble", "garden")]
    pages = [*enumerate(URLS), (100, "http://my-gamble.net/a"), (101, "http://my-garden.net/a"), (101, "http://my-garden.net/a")]
    labelled = spark.createDataFrame(known, "url string, blocked boolean")
    found = urls.judge(spark.createDataFrame(pages, "page_id bigint, url string"), labelled).collect()
    assert len(found) == len(pages)
    for r in found:
        host, path, rule, verdict = expected(dict(pages)[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), r
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert [r.verdict for r in found if r.page_id >= 100] == ["block", "allow", "allow"]


def test_no_labelled_urls(spark):
    none = spark.createDataFrame([], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.com/de/")], "page_id bigint, url string")
    assert {r.page_id: r.verdict for r in urls.judge(pages, none).collect()} == {1: "allow", 2: "block"}
    assert urls.judge(pages.limit(0), none).count() == 0


def test_evidence_adds_the_weights_of_the_hashed_features(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string")
    hashing = HashingTF(numFeatures=urls.FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    weights = [((i * 7919) % 1000 - 500) / 1000 for i in range(urls.FEATURES)]
    rows = hashing.transform(urls._features(pages)).select("_features", urls._evidence(F.col("_grams"), weights, 0.25).alias("evidence")).collect()
    assert len(rows) == len(URLS)
    for r in rows:
        assert r.evidence == pytest.approx(0.25 + sum(weights[i] for i in r._features.indices))
