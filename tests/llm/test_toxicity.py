"""Toxicity grades on made-up texts with made-up insults."""

import random

from tests.llm.conftest import sentence
from textbayes.llm import toxicity

INSULTS = ["blorg", "snarf", "zwick", "grumpf", "klotz", "murks"]


def test_held_out_documents_are_graded(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words, toxic = sentence(rng, rng.randint(20, 200)).split(), int(i % 5 == 0)
        for insult in rng.sample(INSULTS, rng.randint(1, 6)) if toxic else []:
            words.insert(rng.randrange(len(words)), insult.upper() + ",")
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    labels += [(None, 1), (3, None)]
    documents = spark.createDataFrame([*rows, (5000, None), (None, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(documents, labels.where("doc_id < 600")))
    assert list(model.thresholds) == sorted(model.thresholds)
    found = toxicity.score(documents, model).collect()
    assert len(found) == 902
    for r in found:
        if r.doc_id is not None and 600 <= r.doc_id < 900:
            assert r.toxic == (r.doc_id % 5 == 0), r
        assert 0 <= r.severity <= toxicity.GRADES
    many = [r.severity for r in found if r.toxic and sum(w.upper() in rows[r.doc_id][1] for w in INSULTS) >= 4]
    one = [r.severity for r in found if r.toxic and sum(w.upper() in rows[r.doc_id][1] for w in INSULTS) == 1]
    assert min(many) > max(one)


def test_one_class_or_no_rows(documents, no_documents, spark):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(documents, labels))
    assert {r.severity for r in toxicity.score(documents, model).collect()} == {0.0}
    assert toxicity.score(no_documents, model).count() == 0
