"""Text files with unusual lines, and rankings with exact ties."""

from __future__ import annotations

import glob
import os
import random
from fractions import Fraction

import pytest

from textbayes.plans import jobs
from textbayes.streaming import jobs as streams


def test_exported_lines_are_in_the_order_of_their_positions(spark, sf0001, scratch):
    result = jobs.prepare_subject_corpus(spark, sf0001, f"{scratch}/out").orderBy("position").collect()
    written = []
    for name in sorted(glob.glob(f"{scratch}/out/part-*")):
        with open(name, encoding="utf-8", newline="") as lines:
            written += lines.read().split("\n")[:-1]
    assert written == [r.line for r in result] and [r.position for r in result] == list(range(1, len(result) + 1))


def test_equal_ratios_are_ranked_by_word(spark, sf0001):
    vocabulary = [(r.word, r.cnt_spam, r.cnt_ham) for r in jobs.train_model(spark, sf0001).collect()]
    found = jobs.top_indicative_words(spark, sf0001).collect()
    for label, sign in (("spam", -1), ("ham", 1)):
        exact = sorted((sign * Fraction(1 + spam, 1 + ham), word) for word, spam, ham in vocabulary)[:20]
        ranked = [r.word for r in sorted((r for r in found if r.label == label), key=lambda r: r["rank"])]
        assert ranked == [word for _, word in exact]


def test_unfinished_batches_are_not_compacted(spark, scratch):
    schema = "word string, cnt bigint"
    for batch, count in ((0, 1), (1, 5)):
        spark.createDataFrame([("w", count)], schema).write.parquet(f"{scratch}/counts/batch_id={batch}")
    spark.createDataFrame([("w", 9)], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/counts/batch_id=2"
    )
    assert streams.compact_counts(spark, f"{scratch}/counts", f"{scratch}/snapshots", ["word"], schema) == 1
    with pytest.raises(ValueError):
        streams.compact_counts(spark, f"{scratch}/none", f"{scratch}/snapshots", ["word"], schema)
