"""Physical plans: no Python in the hot path, no single-task windows over
corpus rows, pruned scans, and partial aggregation before shuffles."""

from __future__ import annotations

from textbayes.plans import jobs, lines, mail


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_aggregates_partially(spark, sf0001):
    plan = plan_of(lines.score_documents(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_exact_split_windows_are_partitioned(spark, sf0001):
    """Row numbers run per digest bucket; the only unpartitioned window runs
    over the bucket counts (at most 65,536 rows), not over corpus rows."""
    plan = plan_of(lines.split_exact(spark, sf0001))
    row_number_windows = [ln for ln in plan.splitlines() if "Window [row_number()" in ln]
    assert row_number_windows
    assert all("[_bucket#" in ln for ln in row_number_windows)
    assert "BroadcastExchange" in plan


def test_exact_holdout_does_not_shuffle_the_corpus_for_its_split(spark, sf0001):
    """The cutoff split is a per-row comparison: no window in the training input."""
    from textbayes.functions.hashing import line_key
    from textbayes.operators import sampling

    usable = lines.usable_rows(spark, sf0001)
    split = sampling.split_exact_by_cutoff(usable, line_key())
    plan = plan_of(split)
    assert "Window" not in plan and "Sort " not in plan


def test_mail_folder_map_is_broadcast(spark, sf0001):
    plan = plan_of(mail.scan_mail_folders(spark, sf0001))
    assert "BroadcastExchange" in plan


def test_flagship_has_no_python(spark, sf0001):
    plan = plan_of(jobs.train_evaluate_documents(spark, sf0001))
    assert "EvalPython" not in plan


def test_only_scans_with_few_splits_are_spread(spark, sf0001):
    from textbayes.sources import tables

    one_split = tables.documents(spark, sf0001)
    assert "RoundRobinPartitioning" in plan_of(one_split)
    assert tables.spread(one_split) is one_split


def test_scoring_with_text_sorts_no_tokens(spark, sf0001):
    from textbayes.plans import lines

    assert "SortAggregate" not in plan_of(lines.misclassified_documents(spark, sf0001))


def test_cross_validation_looks_up_its_tokens_once(spark, sf0001):
    """Both kinds of totals are scored from one lookup, whose tokens are stored."""
    scans = [ln for ln in plan_of(jobs.cross_validate_settings(spark, sf0001)).splitlines() if "FileScan" in ln]
    assert sum("word#" in ln for ln in scans) == 1
    assert sum(",tokens#" in ln for ln in scans) == 1
    assert not any("text#" in ln for ln in scans)


def test_exact_holdout_looks_up_its_tokens_once(spark, sf0001):
    plan = plan_of(jobs.exact_split_evidence(spark, sf0001))
    assert plan.count("FileScan parquet [word#") == 1
