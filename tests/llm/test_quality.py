"""Quality counts against a plain reading of their definitions."""

import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from textbayes.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def plainly_kept(text):
    n_words, chars, symbols, dup_lines, _, failed = expected(text)
    text = text or ""
    return not (
        failed or symbols > 0.3 * n_words or (dup_lines >= 5 and dup_lines > 0.3 * len(text.split("\n")))
        or not 2 * n_words <= chars <= 20 * n_words or text.count("\ufffd") > 0.1 * n_words
        or not any(unicodedata.category(c)[0] == "L" for c in text)
    )


def test_counts_match_definitions(documents, texts):
    rows = quality.judge(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(texts[r.doc_id]), r.doc_id
        assert r.kept == plainly_kept(texts[r.doc_id]), r.doc_id


def test_each_rule_of_the_cascade_rejects(spark):
    words = [f"word{i}" for i in range(40)]
    rows = [
        " ".join(words), " ".join(w + " #" for w in words), "\n".join(words[:12] * 2),
        " ".join("abcdefgh"), " ".join(w * 8 for w in words), " ".join(w + "\ufffd" for w in words), " ".join(str(i * 1001) for i in range(40)),
        "\n".join(w for i in range(12) for w in (f"some {i} other {i} words {i}", "menu")),
    ]
    found = quality.judge(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.kept for r in found} == {i: plainly_kept(text) for i, text in enumerate(rows)}
    assert [r.doc_id for r in found if r.kept] == [0]


def test_a_slow_rule_comes_after_a_fast_one_that_rejects_as_much(documents):
    slow = F.length(F.regexp_replace(F.repeat("text", 20), "[aeiou]+", "-")) >= 0
    rules = {"slow": slow, "fast": F.length("text") >= 0}
    assert quality.order_rules(quality.measure(documents).persist(), rules) == ["fast", "slow"]


def test_order_of_rules_does_not_change_verdicts(documents, monkeypatch):
    rules = quality.default_rules()
    verdicts = []
    for order in (sorted(rules), sorted(rules, reverse=True)):
        monkeypatch.setattr(quality, "order_rules", lambda sample, rules, order=order: order)
        verdicts.append({r.doc_id: r.kept for r in quality.judge(documents).collect()})
    assert verdicts[0] == verdicts[1]
    assert {True, False} == set(verdicts[0].values())


def test_rules_are_ordered_by_rejection(documents):
    rules = {"never": F.lit(False), "always": F.lit(True)}
    assert quality.order_rules(quality.measure(documents), rules) == ["always", "never"]


def test_empty_table_and_null_id(spark, no_documents):
    assert quality.judge(no_documents).count() == 0
    row = quality.judge(spark.createDataFrame([(None, None, 1)], "doc_id bigint, text string, n_words int")).first()
    assert (row.doc_id, row.n_words, row.kept) == (None, 0, False)
