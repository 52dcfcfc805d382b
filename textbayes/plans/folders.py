"""Whole jobs over text and mail folders, given their paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.operators import mail as M
from textbayes.plans import jobs
from textbayes.sources import files


def train_evaluate(spark: SparkSession, lines_path: str, **settings) -> DataFrame:
    """Train on part of the ``label,"text"`` lines of a file or folder and report on the rest.

    ``settings`` are those of ``jobs.train_evaluate_lines``: seed, pct, totals, labels, tokenizer.
    """
    return jobs.train_evaluate_lines(files.scan_lines(spark, lines_path), **settings)


def count_words(spark: SparkSession, lines_path: str, out_dir: str | None = None) -> DataFrame:
    """Count the words of a file or folder of labelled lines into ``(word,count)`` files."""
    return jobs.count_words(files.scan_lines(spark, lines_path), out_dir)


def export_subjects(
    spark: SparkSession, mail_dir: str, classes: dict[str, str], out_dir: str | None = None, headers_only: bool = False
) -> DataFrame:
    """Write the subjects of mail folders as sorted ``label,"subject"`` lines.

    ``classes`` gives the class of each folder below ``mail_dir``; mail elsewhere is left out.
    """
    folders = spark.createDataFrame(list(classes.items()), "folder string, label string")
    mail = M.scan_mail_folders(files.scan_mail(spark, mail_dir), folders, decode=False)
    return jobs.export_subjects(mail, out_dir, headers_only, tuple(set(classes.values())))
