"""Every query with reference SQL, compared row for row with DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.duckdb_compare import assert_same
from textbayes.plans import jobs, lines, mail, mail_sql
from textbayes.plans import lines_sql as S

CASES = {
    "parse_labelled_lines": (lines.parse_labelled_lines, S.PARSE_LABELLED_LINES),
    "filter_known_labels": (lines.filter_known_labels, S.FILTER_KNOWN_LABELS),
    "filter_spam": (lines.filter_spam, S.FILTER_SPAM),
    "filter_ham": (lines.filter_ham, S.FILTER_HAM),
    "strip_label": (lines.strip_label, S.STRIP_LABEL),
    "filter_well_formed": (lines.filter_well_formed, S.FILTER_WELL_FORMED),
    "encode_label": (lines.encode_label, S.ENCODE_LABEL),
    "clean_text": (lines.clean_text, S.CLEAN_TEXT),
    "split_random": (lines.split_random, S.SPLIT_RANDOM),
    "split_sizes": (lines.split_sizes, S.SPLIT_SIZES),
    "shuffle_rows": (lines.shuffle_rows, S.SHUFFLE_ROWS),
    "split_exact": (lines.split_exact, S.SPLIT_EXACT),
    "tokenize_spaces": (lines.tokenize_spaces, S.TOKENIZE_SPACES),
    "drop_blank_tokens": (lines.drop_blank_tokens, S.DROP_BLANK_TOKENS),
    "normalize_tokens": (lines.normalize_tokens, S.NORMALIZE_TOKENS),
    "tokenize_fields": (lines.tokenize_fields, S.TOKENIZE_FIELDS),
    "label_and_tokens": (lines.label_and_tokens, S.LABEL_AND_TOKENS),
    "explode_tokens": (lines.explode_tokens, S.EXPLODE_TOKENS),
    "word_counts": (lines.word_counts, S.WORD_COUNTS),
    "class_word_counts": (lines.class_word_counts, S.CLASS_WORD_COUNTS),
    "class_doc_counts": (lines.class_doc_counts, S.CLASS_DOC_COUNTS),
    "class_token_totals": (lines.class_token_totals, S.CLASS_TOKEN_TOTALS),
    "class_vocab_sizes": (lines.class_vocab_sizes, S.CLASS_VOCAB_SIZES),
    "merge_class_counts": (lines.merge_class_counts, S.MERGE_CLASS_COUNTS),
    "attach_class_totals": (lines.attach_class_totals, S.ATTACH_CLASS_TOTALS),
    "class_priors": (lines.class_priors, S.CLASS_PRIORS),
    "likelihoods_by_tokens": (lines.likelihoods_by_tokens, S.LIKELIHOODS_BY_TOKENS),
    "likelihoods_by_vocab": (lines.likelihoods_by_vocab, S.LIKELIHOODS_BY_VOCAB),
    "lookup_tokens": (lines.lookup_tokens, S.LOOKUP_TOKENS),
    "explain_tokens": (lines.explain_tokens, S.EXPLAIN_TOKENS),
    "score_documents": (lines.score_documents, S.SCORE_DOCUMENTS),
    "predict": (lines.predict, S.PREDICT),
    "confusion_matrix": (lines.confusion_matrix, S.CONFUSION_MATRIX),
    "accuracy": (lines.accuracy, S.ACCURACY),
    "precision": (lines.precision, S.PRECISION),
    "recall": (lines.recall, S.RECALL),
    "evaluation_report": (lines.evaluation_report, S.EVALUATION_REPORT),
    "misclassified_documents": (lines.misclassified_documents, S.MISCLASSIFIED_DOCUMENTS),
    "quarantine_labelled_lines": (jobs.quarantine_labelled_lines, S.QUARANTINE_LABELLED_LINES),
    "write_word_counts": (jobs.write_word_counts, S.WRITE_WORD_COUNTS),
    "count_words_job": (jobs.count_words_job, S.COUNT_WORDS_JOB),
    "train_evaluate_random_split": (jobs.train_evaluate_random_split, S.TRAIN_EVALUATE_RANDOM_SPLIT),
    "train_evaluate_strict": (jobs.train_evaluate_strict, S.TRAIN_EVALUATE_STRICT),
    "train_evaluate_distinct_totals": (jobs.train_evaluate_distinct_totals, S.TRAIN_EVALUATE_DISTINCT_TOTALS),
    "train_evaluate_custom_labels": (jobs.train_evaluate_custom_labels, S.TRAIN_EVALUATE_CUSTOM_LABELS),
    "train_evaluate_exact_split": (jobs.train_evaluate_exact_split, S.TRAIN_EVALUATE_EXACT_SPLIT),
    "exact_split_evidence": (jobs.exact_split_evidence, S.EXACT_SPLIT_EVIDENCE),
    "train_evaluate_documents": (jobs.train_evaluate_documents, S.TRAIN_EVALUATE_DOCUMENTS),
    "repeated_holdout_by_seed": (jobs.repeated_holdout_by_seed, S.REPEATED_HOLDOUT_BY_SEED),
    "train_model": (jobs.train_model, S.TRAIN_MODEL),
    "top_indicative_words": (jobs.top_indicative_words, S.TOP_INDICATIVE_WORDS),
    "document_word_counts": (jobs.document_word_counts, S.DOCUMENT_WORD_COUNTS),
    "duplicate_deliveries": (mail.duplicate_deliveries, mail_sql.DUPLICATE_DELIVERIES),
}

# The smallest scale and the table copy with nulls and odd values.
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir), sql, tables_dir)


def test_flagship_anchor(spark, sf001):
    """The documented anchor at scale 0.01."""
    row = jobs.train_evaluate_documents(spark, sf001).first()
    assert (row["n_train"], row["n_test"]) == (286, 113)
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (9, 0, 9, 95)
