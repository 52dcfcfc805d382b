"""Queries over the labelled-line table ``subject_lines``.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Usable rows are lines whose label, lower-cased, is one of the
two classes; the split is the seeded 70/30 hash split unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions import text as T
from textbayes.functions.hashing import line_key
from textbayes.operators import corpus, counts, metrics, sampling
from textbayes.operators import model as nb
from textbayes.sources import tables

KEY = ["file", "line_no"]
SEED = sampling.DEFAULT_SEED
PCT = sampling.DEFAULT_PCT


# ---------------------------------------------------------------- building blocks

def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled-line table."""
    return tables.subject_lines(spark, tables_dir)


def usable_rows(
    spark: SparkSession, tables_dir: str, positive: str = POSITIVE, negative: str = NEGATIVE
) -> DataFrame:
    """Lines whose lower-cased label is one of the two classes, with text parsed."""
    return corpus.filter_known_labels(lines(spark, tables_dir), positive, negative)


def split_rows(
    spark: SparkSession,
    tables_dir: str,
    seed: int = SEED,
    pct: int = PCT,
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
) -> DataFrame:
    """Usable rows with their seeded random split."""
    return sampling.split_random(usable_rows(spark, tables_dir, positive, negative), line_key(), seed, pct)


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the training split."""
    return split_rows(spark, tables_dir).filter(F.col("split") == "train")


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the test split."""
    return split_rows(spark, tables_dir).filter(F.col("split") == "test")


def trained_model(spark: SparkSession, tables_dir: str, totals: str = "tokens") -> nb.Model:
    """The model trained on the training split."""
    return nb.train(train_rows(spark, tables_dir), totals=totals)


def predictions(spark: SparkSession, tables_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Scored and predicted test rows, with optional carried columns."""
    m = trained_model(spark, tables_dir)
    scored = nb.score(m, test_rows(spark, tables_dir), KEY, carry)
    return nb.predict(m, scored)


# ---------------------------------------------------------------- parsing and filters

def parse_labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label (as written) and text of every line that has a comma."""
    return corpus.parse_labelled_lines(lines(spark, tables_dir))


def filter_known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with their class."""
    return usable_rows(spark, tables_dir)


def filter_spam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the positive class."""
    return corpus.filter_class(lines(spark, tables_dir), POSITIVE)


def filter_ham(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows of the negative class."""
    return corpus.filter_class(lines(spark, tables_dir), NEGATIVE)


def strip_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with a comma: its label and everything after the first comma."""
    return corpus.strip_label(lines(spark, tables_dir))


def filter_well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line, flagged when it has exactly two fields after trailing commas go."""
    return corpus.flag_well_formed(lines(spark, tables_dir))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with a boolean that is true for the positive class."""
    return corpus.encode_label(usable_rows(spark, tables_dir))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with # ; " ' ! . deleted and lower-cased."""
    return corpus.clean_lines(lines(spark, tables_dir))


def quarantine_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the reason it cannot be used; null for usable lines."""
    return lines(spark, tables_dir).select(*KEY, "line", corpus.quarantine_reason().alias("reason"))


# ---------------------------------------------------------------- splits

def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with their seeded 70/30 split."""
    return split_rows(spark, tables_dir).select(*KEY, "label", "text", "split")


def split_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with their hash rank and exact 70% split."""
    rows = usable_rows(spark, tables_dir)
    return sampling.split_exact(rows, line_key(), SEED, PCT).select(
        *KEY, "label", "text", "position", "split"
    )


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows per split."""
    return sampling.split_sizes(split_rows(spark, tables_dir))


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows in seeded hash order."""
    rows = usable_rows(spark, tables_dir).select(*KEY)
    return sampling.hash_rank(rows, line_key(), SEED).select(*KEY, "position")


# ---------------------------------------------------------------- tokenizers

def tokenize_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of usable rows split at single spaces."""
    return usable_rows(spark, tables_dir).select(*KEY, T.tokenize_spaces("text").alias("tokens"))


def drop_blank_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens without blank ones."""
    return usable_rows(spark, tables_dir).select(
        *KEY, T.drop_blank_tokens(T.tokenize_spaces("text")).alias("tokens")
    )


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens cleaned one by one, blanks dropped."""
    return usable_rows(spark, tables_dir).select(
        *KEY, T.normalize_tokens(T.tokenize_spaces("text")).alias("tokens")
    )


def tokenize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as count-job fields."""
    return lines(spark, tables_dir).select(*KEY, T.tokenize_fields("line").alias("fields"))


def label_and_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's first count-job field and its remaining words."""
    fields = T.tokenize_fields("line")
    return lines(spark, tables_dir).select(
        *KEY, T.fields_label(fields).alias("label"), T.fields_words(fields).alias("words")
    )


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model token occurrence of each usable row."""
    return nb.explode_tokens(usable_rows(spark, tables_dir), KEY, T.Tokenizer()).select(
        *KEY, "label", "pos", "word"
    )


# ---------------------------------------------------------------- counts

def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-job word counts over every line."""
    return counts.word_counts(lines(spark, tables_dir).select(T.count_job_words("line").alias("words")))


def class_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training word counts per class."""
    return counts.class_word_counts(train_rows(spark, tables_dir), T.Tokenizer())


def class_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per class."""
    return counts.class_doc_counts(train_rows(spark, tables_dir), POSITIVE, NEGATIVE)


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training token occurrences per class."""
    return counts.class_token_totals(train_rows(spark, tables_dir), T.Tokenizer(), POSITIVE, NEGATIVE)


def class_vocab_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training words per class."""
    return counts.class_vocab_sizes(train_rows(spark, tables_dir), T.Tokenizer(), POSITIVE, NEGATIVE)


def merge_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training vocabulary with occurrences in each class."""
    return counts.merge_class_counts(train_rows(spark, tables_dir), T.Tokenizer(), POSITIVE, NEGATIVE)


def attach_class_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training vocabulary with both class token totals on every row."""
    merged = counts.merge_class_counts(train_rows(spark, tables_dir), T.Tokenizer(), POSITIVE, NEGATIVE)
    return counts.attach_class_totals(merged)


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsmoothed share of training rows per class."""
    return counts.class_priors(class_doc_counts(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent count-job words."""
    words = lines(spark, tables_dir).select(F.explode(T.count_job_words("line")).alias("word"))
    return counts.approx_top_words(words, 100)


def approx_class_vocab_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct training words per class, estimated by sketches."""
    return counts.approx_class_vocab_sizes(
        train_rows(spark, tables_dir), T.Tokenizer(), POSITIVE, NEGATIVE
    )


# ---------------------------------------------------------------- model and scoring

def likelihoods_by_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary likelihoods with token-total denominators."""
    return trained_model(spark, tables_dir, "tokens").vocab


def likelihoods_by_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary likelihoods with distinct-word denominators."""
    return trained_model(spark, tables_dir, "distinct").vocab


def lookup_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known token occurrences of test rows with their class counts."""
    m = trained_model(spark, tables_dir)
    tokens = nb.explode_tokens(test_rows(spark, tables_dir), KEY, m.tokenizer, keep=[])
    return nb.lookup_tokens(m, tokens).select(*KEY, "pos", "word", "cnt_spam", "cnt_ham")


def explain_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known token occurrences of test rows with counts and likelihoods."""
    m = trained_model(spark, tables_dir)
    return nb.explain_tokens(m, test_rows(spark, tables_dir), KEY)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both class scores and the log-odds of every test row."""
    m = trained_model(spark, tables_dir)
    return nb.score(m, test_rows(spark, tables_dir), KEY)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds and prediction of every test row."""
    return predictions(spark, tables_dir).select(*KEY, "label", "log_odds", "prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four cells of the test set, spam positive."""
    return metrics.confusion_matrix(predictions(spark, tables_dir), POSITIVE)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test rows predicted correctly."""
    return metrics.with_metrics(confusion_matrix(spark, tables_dir)).select("accuracy")


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of spam predictions that are spam."""
    return metrics.with_metrics(confusion_matrix(spark, tables_dir)).select("precision")


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of spam test rows predicted spam."""
    return metrics.with_metrics(confusion_matrix(spark, tables_dir)).select("recall")


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report of rows used, training counts, cells and metrics."""
    m = trained_model(spark, tables_dir)
    scored = nb.predict(m, nb.score(m, test_rows(spark, tables_dir), KEY))
    return metrics.evaluation_report(m, scored)


def misclassified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose prediction differs from their class."""
    p = predictions(spark, tables_dir, carry=["text"])
    return p.filter(F.col("prediction") != F.col("label")).select(
        *KEY, "label", "prediction", "log_odds", "text"
    )


def precision_recall_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the test rows at every spam cutoff, to choose how much wanted mail may be lost."""
    return metrics.cutoff_curve(score_documents(spark, tables_dir), POSITIVE)
