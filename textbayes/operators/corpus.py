"""Labelled-line parsing, class filters and validation.

A labelled line has the headerless CSV form ``label,"text"``. Parsing splits
it at the first comma; the class of a row is its label lower-cased, and only
the two classes of a model are usable. Every function takes and returns a
DataFrame and keeps the row key columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions import text as T

KEY = ["file", "line_no"]


def parse_labelled_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(file, line_no, line) -> (file, line_no, label, text); lines without a comma go.

    ``keep`` names further input columns to pass through.
    """
    return (
        lines.filter(T.first_comma("line") > 0)
        .select(*KEY, T.line_label("line").alias("label"), T.line_text("line").alias("text"), *keep)
    )


def class_of(label: str = "label"):
    """A label's class: the label lower-cased."""
    return F.lower(F.col(label))


def filter_known_labels(
    lines: DataFrame,
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Usable rows: the lower-cased label is exactly one of the two classes."""
    parsed = parse_labelled_lines(lines, keep)
    return (
        parsed.withColumn("label", class_of())
        .filter(F.col("label").isin(positive, negative))
    )


def filter_class(
    lines: DataFrame, cls: str, positive: str = POSITIVE, negative: str = NEGATIVE
) -> DataFrame:
    """Usable rows of one class: (file, line_no, text)."""
    usable = filter_known_labels(lines, positive, negative)
    return usable.filter(F.col("label") == cls).select(*KEY, "text")


def strip_label(lines: DataFrame) -> DataFrame:
    """Label as written and everything after the first comma, unchanged."""
    return (
        lines.filter(T.first_comma("line") > 0)
        .select(*KEY, T.line_label("line").alias("label"), T.line_rest("line").alias("stripped"))
    )


def flag_well_formed(lines: DataFrame) -> DataFrame:
    """Every line with a flag for exactly two comma-separated fields."""
    return lines.select(*KEY, T.well_formed("line").alias("well_formed"))


def encode_label(usable: DataFrame, positive: str = POSITIVE) -> DataFrame:
    """Usable rows with a boolean that is true for the positive class."""
    return usable.select(*KEY, (F.col("label") == positive).alias("is_spam"))


def quarantine_reason(
    line: str = "line", positive: str = POSITIVE, negative: str = NEGATIVE
):
    """Why a line cannot be used for training; null for a usable line."""
    c = F.col(line)
    return (
        F.when(c == "", F.lit("empty"))
        .when(T.first_comma(c) == 0, F.lit("no_comma"))
        .when(~F.lower(T.line_label(c)).isin(positive, negative), F.lit("unknown_label"))
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Every line with the cleaning characters deleted and lower-cased."""
    return lines.select(*KEY, T.clean_text("line").alias("cleaned"))


def union_corpora(mail_subjects: DataFrame, usable_lines: DataFrame) -> DataFrame:
    """Mail-derived subjects and labelled lines in one corpus, duplicates kept."""
    mail = mail_subjects.select(
        F.lit("mail").alias("origin"),
        F.col("path").alias("ref"),
        F.col("ord").cast("bigint").alias("ord"),
        "label",
        F.col("subject").alias("text"),
    )
    lines = usable_lines.select(
        F.lit("lines").alias("origin"),
        F.col("file").alias("ref"),
        F.col("line_no").alias("ord"),
        "label",
        "text",
    )
    return mail.unionByName(lines)


def conflicting_labels(rows: DataFrame, positive: str = POSITIVE, negative: str = NEGATIVE) -> DataFrame:
    """Token sequences that occur in both classes: (words, n_<positive>, n_<negative>).

    Texts without a token are left out. Equal texts are counted inside each task
    first, so one that makes up much of the corpus is no burden.
    """
    n_positive, n_negative = f"n_{positive}", f"n_{negative}"
    words = rows.select("label", T.Tokenizer().tokens("text").alias("tokens")).where(F.size("tokens") > 0)
    return (
        words.groupBy(F.array_join("tokens", " ").alias("words"))
        .agg(F.count_if(F.col("label") == positive).alias(n_positive), F.count_if(F.col("label") == negative).alias(n_negative))
        .where((F.col(n_positive) > 0) & (F.col(n_negative) > 0))
    )
