"""A five-document model with exact fractions, in both totals modes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textbayes.operators import metrics
from textbayes.operators import model as nb

TRAIN = [
    (1, "spam", "win cash now"),
    (2, "spam", "win win prize"),
    (3, "ham", "team meeting now"),
    (4, "ham", "meeting notes"),
    (5, "ham", "team lunch"),
]
TEST = [
    (6, "spam", "win prize"),
    (7, "spam", "now"),
    (8, "spam", "zzz"),
    (9, "ham", "win lunch"),
    (10, "ham", "team meeting"),
    (11, "ham", "lunch lunch"),
    (12, "ham", ""),
]
# Expected log-odds per test document for totals='tokens' and 'distinct'.
LOG_ODDS = {
    "tokens": {6: 1.776563, 7: -0.354172, 8: -0.405465, 9: 0.390269, 10: -2.500103, 11: -1.689173, 12: -0.405465},
    "distinct": {6: 1.822192, 7: -0.331357, 8: -0.405465, 9: 0.435898, 10: -2.454474, 11: -1.643544, 12: -0.405465},
}
SCHEMA = "doc_id bigint, label string, text string"


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def test_priors_and_likelihoods_by_tokens(frames):
    train, _ = frames
    m = nb.train(train)
    classes = {r["label"]: r for r in m.classes.collect()}
    assert classes["spam"]["prior"] == pytest.approx(2 / 5)
    assert classes["ham"]["prior"] == pytest.approx(3 / 5)
    assert classes["spam"]["n_tokens"] == 6 and classes["ham"]["n_tokens"] == 7
    win = m.vocab.filter(F.col("word") == "win").first()
    assert (win["cnt_spam"], win["cnt_ham"]) == (3, 0)
    assert win["p_spam"] == pytest.approx(4 / 19)
    assert win["p_ham"] == pytest.approx(1 / 20)


def test_likelihoods_by_vocab(frames):
    train, _ = frames
    m = nb.train(train, totals="distinct")
    classes = {r["label"]: r for r in m.classes.collect()}
    assert classes["spam"]["n_distinct"] == 4 and classes["ham"]["n_distinct"] == 5
    win = m.vocab.filter(F.col("word") == "win").first()
    assert win["p_spam"] == pytest.approx(4 / 13)
    assert win["p_ham"] == pytest.approx(1 / 14)


@pytest.mark.parametrize("totals", ["tokens", "distinct"])
def test_log_odds(frames, totals):
    train, test = frames
    m = nb.train(train, totals=totals)
    scored = {r["doc_id"]: r for r in nb.score(m, test, ["doc_id"]).collect()}
    assert set(scored) == set(LOG_ODDS[totals])
    for doc_id, want in LOG_ODDS[totals].items():
        assert scored[doc_id]["log_odds"] == pytest.approx(want, abs=1e-6)


def test_scores_are_logs_of_the_exact_products(frames):
    train, test = frames
    m = nb.train(train)
    r = {x["doc_id"]: x for x in nb.score(m, test, ["doc_id"]).collect()}
    assert r[6]["score_spam"] == pytest.approx(math.log(16 / 1805))
    assert r[6]["score_ham"] == pytest.approx(math.log(3 / 2000))
    assert r[12]["score_spam"] == pytest.approx(math.log(2 / 5))


def test_report_uses_standard_cells(frames):
    """Missed spam is a false negative, not a false positive."""
    train, test = frames
    m = nb.train(train)
    predicted = nb.predict(m, nb.score(m, test, ["doc_id"]))
    row = metrics.evaluation_report(m, predicted).first()
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (1, 1, 2, 3)
    assert row["n_train"] == 5 and row["n_test"] == 7
    assert (row["n_train_spam"], row["n_train_ham"]) == (2, 3)
    assert row["accuracy"] == pytest.approx(4 / 7)
    assert row["precision"] == pytest.approx(1 / 2)
    assert row["recall"] == pytest.approx(1 / 3)


def test_unknown_token_changes_nothing(frames):
    train, _ = frames
    m = nb.train(train)
    docs = train.sparkSession.createDataFrame(
        [(1, "spam", "win prize"), (2, "spam", "win prize qqqq")], SCHEMA
    )
    a, b = (r["log_odds"] for r in nb.score(m, docs, ["doc_id"]).orderBy("doc_id").collect())
    assert a == pytest.approx(b)


def test_empty_class_fails_clearly(spark):
    train = spark.createDataFrame([(1, "spam", "win"), (2, "ham", "")], SCHEMA)
    with pytest.raises(nb.EmptyClassError, match="'ham' has no training token"):
        nb.train(train)


def test_null_metrics_when_undefined(spark):
    """Nothing predicted spam and no spam in the test set: precision and recall are null."""
    train = spark.createDataFrame(TRAIN, SCHEMA)
    m = nb.train(train)
    test = spark.createDataFrame([(20, "ham", "team meeting")], SCHEMA)
    row = metrics.evaluation_report(m, nb.predict(m, nb.score(m, test, ["doc_id"]))).first()
    assert row["precision"] is None and row["recall"] is None
    assert row["accuracy"] == 1.0


def test_tie_goes_to_the_negative_class(spark):
    train = spark.createDataFrame([(1, "spam", "a"), (2, "ham", "b")], SCHEMA)
    m = nb.train(train)
    test = spark.createDataFrame([(3, "spam", "zzz")], SCHEMA)
    row = nb.predict(m, nb.score(m, test, ["doc_id"])).first()
    assert row["log_odds"] == pytest.approx(0.0)
    assert row["prediction"] == "ham"


def test_models_per_group_match_separate_models(frames):
    """Training with a grouping column equals training each group alone."""
    train, test = frames
    doubled = train.withColumn("g", F.explode(F.array(F.lit(1), F.lit(2))))
    grouped = nb.train(doubled, by=("g",))
    single = nb.train(train)
    a = {r["word"]: r["p_spam"] for r in grouped.vocab.filter("g = 2").collect()}
    b = {r["word"]: r["p_spam"] for r in single.vocab.collect()}
    assert a == pytest.approx(b)
    tests = test.withColumn("g", F.explode(F.array(F.lit(1), F.lit(2))))
    scored = nb.score(grouped, tests, ["doc_id"]).filter("g = 1")
    got = {r["doc_id"]: r["log_odds"] for r in scored.collect()}
    for doc_id, want in LOG_ODDS["tokens"].items():
        assert got[doc_id] == pytest.approx(want, abs=1e-6)


def test_save_and_load_keep_the_tokenizer(frames, scratch):
    train, test = frames
    m = nb.train(train, tokenizer=nb.Tokenizer(strip_commas=True), totals="distinct")
    nb.save(m, scratch + "/model")
    loaded = nb.load(train.sparkSession, scratch + "/model")
    assert loaded.tokenizer.strip_commas and loaded.totals == "distinct"
    a = sorted(r["log_odds"] for r in nb.score(m, test, ["doc_id"]).collect())
    b = sorted(r["log_odds"] for r in nb.score(loaded, test, ["doc_id"]).collect())
    assert a == pytest.approx(b)


def test_scores_when_the_vocabulary_is_not_broadcast(frames):
    """With broadcasts disabled the salted shuffle join gives the same scores."""
    train, test = frames
    spark = train.sparkSession
    m = nb.train(train)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = nb.score(m, test, ["doc_id"])
        plan = scored._jdf.queryExecution().executedPlan().toString()
        got = {r["doc_id"]: r["log_odds"] for r in scored.collect()}
        assert "_frequent" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for doc_id, want in LOG_ODDS["tokens"].items():
        assert got[doc_id] == pytest.approx(want, abs=1e-6)


def test_long_texts_do_not_underflow(frames):
    """A product of hundreds of small likelihoods is far below the smallest
    double; the log sum stays finite and decides the class."""
    train, _ = frames
    m = nb.train(train)
    long_spam = " ".join(["win"] * 400 + ["prize"] * 400)
    docs = train.sparkSession.createDataFrame([(1, "spam", long_spam)], SCHEMA)
    row = nb.predict(m, nb.score(m, docs, ["doc_id"])).first()
    assert math.isfinite(row["score_spam"]) and row["score_spam"] < -1000
    assert row["prediction"] == "spam"
    assert row["log_odds"] == pytest.approx(
        math.log(2 / 3) + 400 * (math.log(4 / 19) - math.log(1 / 20)) + 400 * (math.log(2 / 19) - math.log(1 / 20))
    )
