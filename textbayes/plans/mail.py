"""Queries over raw mail: folder classes, subjects and extraction profiles.

Mail files come from the ``mail_files`` listing (path, arrival time, length,
content) and the small ``mail_folders`` map from folder to class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import corpus, sampling
from textbayes.operators import mail as M
from textbayes.plans import lines as L
from textbayes.sources import tables


def mail_rows(spark: SparkSession, tables_dir: str, decode: bool = True) -> DataFrame:
    """Mail rows with folder and class; decoded ``raw`` text unless ``decode`` is off."""
    return M.scan_mail_folders(
        tables.mail_files(spark, tables_dir), tables.mail_folders(spark, tables_dir), decode
    )


def scan_mail_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mail file with its folder, class and decoded text."""
    return mail_rows(spark, tables_dir)


def extract_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Subject: line of every mail file."""
    return M.extract_subjects(mail_rows(spark, tables_dir, decode=False))


def labelled_subjects(spark: SparkSession, tables_dir: str, headers_only: bool = False) -> DataFrame:
    """Subjects of spam and ham mail (path, label, ord, subject)."""
    return M.labelled_subjects(mail_rows(spark, tables_dir, decode=False), headers_only)


def sorted_subjects(spark: SparkSession, tables_dir: str, headers_only: bool = False) -> DataFrame:
    """Subjects of labelled mail ranked by path, then subject, in binary order."""
    subjects = M.extract_subjects(
        mail_rows(spark, tables_dir, decode=False).filter(F.col("label").isNotNull()), headers_only
    )
    # ord breaks ties between equal (path, subject) rows; their order is free.
    ranked = sampling.sorted_rank(subjects, ["path", "subject", "ord"])
    return ranked.select("position", "path", "label", "subject")


def sort_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects of labelled mail ranked by path, then subject."""
    return sorted_subjects(spark, tables_dir)


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail subjects of spam and ham and usable labelled lines in one table."""
    return corpus.union_corpora(labelled_subjects(spark, tables_dir), L.usable_rows(spark, tables_dir))


def subject_extraction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder: files, subjects, files without or with several, empty, invalid, CR LF."""
    return M.extraction_profile(tables.mail_files(spark, tables_dir), tables.mail_folders(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of messages that arrived more than once, possibly under two classes."""
    return M.duplicate_deliveries(mail_rows(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects filed under both spam and ham in mail or labelled lines, to correct their labels."""
    return corpus.conflicting_labels(union_corpora(spark, tables_dir))
