"""Benchmark hits against a plain search for word windows."""

import re

from textbayes.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        ws = words(item_text)
        n = min(len(ws), 10)
        windows = {tuple(ws[i : i + n]) for i in range(len(ws) - n + 1)} if ws else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_match_a_plain_search(spark, documents, texts):
    passages = [" ".join(texts[i].split()[3:30]) for i in (5, 6, 60, 64)]
    items = [(2, passages[0].upper()), (10, passages[1]), (11, passages[1]), (12, passages[2]), (12, passages[3]), (4, "w1 w2"), (5, "A"), (6, None), (7, "...")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_passages(documents, benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], items), r.doc_id
        assert r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"])
    assert sum(r.contaminated for r in rows) > 4


def test_same_hits_without_broadcast(spark, documents, texts, monkeypatch):
    benchmark = spark.createDataFrame([(1, " ".join(texts[5].split()[:40]))], "item_id bigint, text string")
    before = sorted(decontamination.find_passages(documents, benchmark).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", -1)
    assert sorted(decontamination.find_passages(documents, benchmark).collect()) == before


def test_removal_keeps_clean_documents_and_columns(spark, documents, texts):
    benchmark = spark.createDataFrame([(1, " ".join(texts[64].split()[100:140]), 5)], "item_id bigint, text string, doc_id int")
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    gone = {i for i, t in enumerate(texts) if expected(t, [(1, " ".join(texts[64].split()[100:140]))])[1]}
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - gone and gone


def test_removal_keeps_clean_documents_that_share_an_id(spark):
    rows = [(None, "one two three"), (None, "four five six"), (1, "x one two three"), (1, "seven"), (None, None)]
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    kept = decontamination.remove_contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_empty_tables(spark, documents, no_documents, texts):
    none = spark.createDataFrame([], "item_id bigint, text string")
    rows = decontamination.find_passages(documents, none).collect()
    assert len(rows) == len(texts) and not any(r.contaminated for r in rows)
    assert decontamination.find_passages(no_documents, none).count() == 0
