"""Model scores against counts and a walk written out word by word."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textbayes.llm import scoring


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


@pytest.mark.parametrize("block_chars", [1 << 30, 20_000])
def test_scores_match_a_walk(documents, texts, block_chars):
    rows = scoring.score(documents.withColumn("training", F.col("doc_id") % 3 != 1), block_chars).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    trained = [tokens(t) for i, t in enumerate(texts) if i % 3 != 1]
    words = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([0, *t], t))
    n, k = sum(words.values()), scoring.STRENGTH
    for r in rows:
        text = tokens(texts[r.doc_id])
        base = score = 0.0
        state, seen = 0, len(trained)
        for w in text:
            single = (words[w] + 0.5) / (n + 0.5 * (len(words) + 1))
            base += math.log10(single)
            # The failure arc's weight times the word's own probability, plus the arc's share if there is one.
            score += math.log10(k / (seen + k) * single + pairs[state, w] / (seen + k))
            state, seen = w, words[w]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(words[w] > 0 for w in text), n)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_empty_table_and_no_training(documents, no_documents):
    assert scoring.score(no_documents.withColumn("training", F.lit(True))).count() == 0
    rows = scoring.score(documents.withColumn("training", F.lit(False))).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
