"""Laws that hold whatever the data: splits, ranks, priors and counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textbayes.functions.hashing import line_key
from textbayes.functions.text import Tokenizer
from textbayes.operators import counts, sampling
from textbayes.plans import lines as L


def test_random_split_is_disjoint_complete_and_partition_free(spark, sf0001):
    usable = L.usable_rows(spark, sf0001)
    a = sampling.split_random(usable, line_key()).select("file", "line_no", "split")
    b = sampling.split_random(usable.repartition(7), line_key()).select("file", "line_no", "split")
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    assert len(rows_a) == usable.count()
    assert {r["split"] for r in rows_a} <= {"train", "test"}


def test_exact_split_ranks_without_gaps(spark, sf0001):
    usable = L.usable_rows(spark, sf0001)
    n = usable.count()
    ranked = sampling.split_exact(usable.repartition(5), line_key())
    positions = sorted(r["position"] for r in ranked.select("position").collect())
    assert positions == list(range(1, n + 1))
    assert ranked.filter(F.col("split") == "train").count() == n * 70 // 100


def test_hash_rank_with_one_digit_buckets_agrees(spark, sf0001):
    """Fewer, larger buckets give the same ranks."""
    usable = L.usable_rows(spark, sf0001).select("file", "line_no")
    a = sampling.hash_rank(usable, line_key(), digits=1).collect()
    b = sampling.hash_rank(usable, line_key(), digits=4).collect()
    assert sorted(a) == sorted(b)


def test_sorted_rank_is_a_global_order(spark):
    rows = [(f"p{i % 13:02d}", f"s{(i * 7) % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "path string, subject string, ord int").repartition(6)
    ranked = sampling.sorted_rank(df, ["path", "subject", "ord"]).orderBy("position").collect()
    assert [r["position"] for r in ranked] == list(range(1, 201))
    keys = [(r["path"], r["subject"], r["ord"]) for r in ranked]
    assert keys == sorted(keys)


def test_split_sizes_show_both_splits_even_when_empty(spark):
    df = spark.createDataFrame([("train",)], "split string")
    got = {r["split"]: r["n"] for r in sampling.split_sizes(df).collect()}
    assert got == {"train": 1, "test": 0}


def test_priors_sum_to_one(spark, sf0001):
    priors = L.class_priors(spark, sf0001).collect()
    assert sum(r["prior"] for r in priors) == pytest.approx(1.0)


def test_cells_sum_to_test_rows(spark, sf0001):
    cells = L.confusion_matrix(spark, sf0001).first()
    n_test = L.test_rows(spark, sf0001).count()
    assert cells["tp"] + cells["fp"] + cells["fn"] + cells["tn"] == n_test


def test_join_and_aggregate_forms_of_the_merge_agree(spark, sf0001):
    train = L.train_rows(spark, sf0001)
    tok = Tokenizer()
    per_class = counts.class_word_counts(train, tok)
    spam = per_class.filter(F.col("label") == "spam").select("word", "cnt")
    ham = per_class.filter(F.col("label") == "ham").select("word", "cnt")
    joined = counts.merge_count_tables(spam, ham, "spam", "ham")
    aggregated = counts.merge_class_counts(train, tok, "spam", "ham")
    assert sorted(joined.collect()) == sorted(aggregated.collect())


def test_token_totals_equal_the_class_word_counts(spark, sf0001):
    totals = {r["label"]: r["total_tokens"] for r in L.class_token_totals(spark, sf0001).collect()}
    sums = L.class_word_counts(spark, sf0001).groupBy("label").agg(F.sum("cnt").alias("s")).collect()
    assert {r["label"]: r["s"] for r in sums} == totals


def test_misclassified_rows_are_the_off_diagonal_cells(spark, sf0001):
    cells = L.confusion_matrix(spark, sf0001).first()
    assert L.misclassified_documents(spark, sf0001).count() == cells["fp"] + cells["fn"]


def test_approximate_distinct_words_within_five_percent(spark, sf0001):
    exact = {r["label"]: r["n_distinct"] for r in L.class_vocab_sizes(spark, sf0001).collect()}
    approx = {r["label"]: r["est_distinct"] for r in L.approx_class_vocab_sizes(spark, sf0001).collect()}
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.05 * n


def test_approximate_top_words_respect_the_band(spark, sf0001):
    true = {r["word"]: r["cnt"] for r in L.word_counts(spark, sf0001).collect()}
    top = L.approx_top_words(spark, sf0001).collect()
    assert len(top) <= 100
    c100 = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    chosen = {r["word"]: r["est_cnt"] for r in top}
    for w, est in chosen.items():
        assert abs(est - true[w]) <= 0.01 * true[w]
        assert true[w] >= 0.98 * c100
    for w, c in true.items():
        if c > 1.02 * c100:
            assert w in chosen


def test_cutoff_split_equals_the_ranked_split(spark, sf0001):
    usable = L.usable_rows(spark, sf0001)
    ranked = sampling.split_exact(usable, line_key()).select("file", "line_no", "split")
    cut = sampling.split_exact_by_cutoff(usable, line_key()).select("file", "line_no", "split")
    assert sorted(ranked.collect()) == sorted(cut.collect())
    for pct in (0, 1, 100):
        a = sampling.split_exact(usable, line_key(), pct=pct).select("file", "line_no", "split")
        b = sampling.split_exact_by_cutoff(usable, line_key(), pct=pct).select("file", "line_no", "split")
        assert sorted(a.collect()) == sorted(b.collect())


def test_cutoff_search_refines_large_buckets(spark, sf0001):
    """Forcing the bucket refinement (one hex digit, tiny rank limit) changes nothing."""
    usable = L.usable_rows(spark, sf0001)
    ranked = sampling.split_exact(usable, line_key()).select("file", "line_no", "split")
    refined = sampling.split_exact_by_cutoff(usable, line_key(), digits=1)
    assert sorted(ranked.collect()) == sorted(refined.select("file", "line_no", "split").collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_of_a_large_lookup_agrees_with_a_broadcast(spark, how):
    """A hot key (a third of the facts), unknown keys and null keys give the same rows either way."""
    from textbayes.operators.joins import lookup_join

    keys = [None if i % 50 == 1 else "hot" if i % 3 == 0 else f"k{i % 9}" for i in range(300)]
    facts = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup = spark.createDataFrame([("hot", 1, 100)] + [(f"k{j}", None, j) for j in range(7)], "key string, v int, n int")
    broadcast = lookup_join(facts, lookup, ["key"], how)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for frequent in (0, 1, 100):
            joined = lookup_join(facts, lookup, ["key"], how, weight="n", frequent=frequent)
            assert joined.columns == broadcast.columns
            assert "_place" in joined._jdf.queryExecution().executedPlan().toString()
            assert sorted(map(repr, joined.collect())) == sorted(map(repr, broadcast.collect()))
            twice = lookup_join(facts, lookup, ["key"], how, weight="n", frequent=frequent, read_twice=True)
            assert twice.columns == broadcast.columns
            assert sorted(map(repr, twice.collect())) == sorted(map(repr, broadcast.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_words_of_a_large_vocabulary(spark):
    """Steep frequencies are found by the sketch; flat ones need a full count."""
    from textbayes.operators import counts

    steep = spark.range(300).selectExpr("explode(sequence(1, cast(30000 / (id + 1) as int))) AS n", "concat('w', id) AS word")
    rare = spark.range(200_000).selectExpr("1 AS n", "concat('rare', id) AS word")
    words = steep.unionByName(rare).select("word").repartition(4)
    true = {f"w{i}": 30000 // (i + 1) for i in range(300)}
    for tracked in (100_000, 5_000, 200):
        found = {r["word"]: r["est_cnt"] for r in counts.approx_top_words(words, 50, tracked).collect()}
        assert len(found) == 50 and all(true[word] == n for word, n in found.items())
        assert min(found.values()) == sorted(true.values())[-50]
    nothing = words.where("false")
    assert counts.approx_top_words(nothing, 50).count() == 0
    few = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "word string")
    assert {tuple(r) for r in counts.approx_top_words(few, 50).collect()} == {("a", 2.0), ("b", 1.0)}


def test_cutoff_row_is_found_beyond_a_top_k(spark, sf0001):
    usable = L.usable_rows(spark, sf0001)
    ranked = sampling.split_exact(usable, line_key(), pct=37).select("file", "line_no", "split")
    for digits in (1, 4):
        cut = sampling.split_exact_by_cutoff(usable, line_key(), pct=37, digits=digits, nearby=0)
        assert sorted(ranked.collect()) == sorted(cut.select("file", "line_no", "split").collect())


def test_set_aside_lines_are_counted_during_training(spark, sf0001):
    from textbayes.operators import corpus
    from textbayes.operators import model as nb
    from textbayes.plans import jobs

    raw, observation = jobs.observe_set_aside(L.lines(spark, sf0001))
    usable = sampling.split_random(corpus.filter_known_labels(raw), line_key())
    nb.train(usable.filter(F.col("split") == "train"))
    got = observation.get
    want = {r["reason"]: r["count"] for r in
            jobs.quarantine_labelled_lines(spark, sf0001).groupBy("reason").count().collect()}
    assert {k: v for k, v in got.items() if v} == want
