"""Ranked search against scoring every pair of item and document."""

import re
from math import floor, log

import numpy as np
import pytest

from textbayes.llm import ranking

ITEMS = "item_id bigint, text string, doc_id string"


def terms_of(text):
    letters = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [t.translate(letters) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(documents, items, k):
    held = [(doc_id, terms_of(text)) for doc_id, text in documents]
    n_documents, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    found = []
    for item_id, terms in wanted.items():
        weights = {t: floor(1000 * log((2 * n_documents + 2) / (2 * sum(t in set(d) for _, d in held) + 1))) for t in terms}
        scores = []
        for doc_id, d in held:
            length = 100 - 50 + 50 * len(d) * n_documents // n_terms if n_terms else 0
            score = sum(w * (1_000_000_000 * d.count(t) // (1000 * d.count(t) + 20 * length)) for t, w in weights.items() if t in d)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return found


@pytest.fixture(scope="module")
def rows(texts):
    return [*enumerate(texts), *((1000 + i, text) for i, text in enumerate(texts[:30])), (5, texts[5]), (None, texts[6]), (None, texts[7])]


@pytest.fixture(scope="module")
def items(texts):
    whole = [(i, text) for i, text in enumerate(texts[:40])]
    return [*whole, (3, texts[50]), (100, None), (101, "..."), (102, "unheard-of"), (None, texts[9]), (103, texts[-1]), (104, texts[-1])]


@pytest.mark.parametrize(("k", "cells", "block"), [(5, 1 << 22, 1 << 24), (50, 1 << 14, 1 << 24), (1000, 1 << 22, 1 << 24), (5, 1 << 22, 20_000)])
def test_same_as_scoring_all_pairs(spark, rows, items, k, cells, block, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(ranking, "CELLS", cells)
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, item_id string").repartition(3)
    found = ranking.best_documents(documents, spark.createDataFrame([(*item, "x") for item in items], ITEMS), k).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_search(rows, items, k), key=repr)


def test_long_lists_are_pruned_rightly(spark, rows, items):
    many = [(i, text) for i in range(0, 4000, len(rows)) for i, (_, text) in enumerate(rows, i)]
    documents = spark.createDataFrame(many, "doc_id bigint, text string").repartition(2)
    found = ranking.best_documents(documents, spark.createDataFrame([(*item, "x") for item in items[:12]], ITEMS), 7).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_search(many, items[:12], 7), key=repr)


def test_one_block_with_repeated_and_missing_ids():
    """Every pair of a block is scored exactly; a document without id comes last among equals."""
    rng = np.random.default_rng(5)
    parts = rng.integers(0, 4, (90, 12)).astype(np.float64)
    ids, missing = np.arange(90) // 2, np.arange(90) % 9 == 0
    terms = [np.array([0, 3, 11]), np.array([5]), np.arange(12)]
    items = ranking.Items([1, 2, 3], terms, rng.integers(1, 9, 12), 90, 900)
    best = ranking.Best(np.ones(3, np.int64), 10)
    ranking.search_block(items, best, ids, missing, parts)
    for wanted, found in zip(items.terms, best.found):
        scores = (parts[:, wanted] @ items.weights[wanted]).astype(int).tolist()
        expected = sorted((-score, bool(m), int(i)) for score, m, i in zip(scores, missing, ids) if score)[:10]
        assert [(-score, bool(m), int(i)) for i, m, score in zip(*found)] == expected


def test_empty_tables(spark, no_documents, documents):
    nothing = spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "w1 w2", "x")], ITEMS)
    assert ranking.best_documents(documents, nothing).count() == 0
    assert ranking.best_documents(no_documents, some).count() == 0
