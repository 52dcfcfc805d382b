"""Parquet table loaders with fixed schemas.

Each loader names its columns and types up front, so a job never infers a
schema from the data and only the named columns are read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.operators.joins import estimated_bytes

SUBJECT_LINES = "file string, line_no bigint, line string"
MAIL_FILES = "path string, modification_time timestamp, length bigint, content binary"
MAIL_FOLDERS = "folder string, label string, description string"
DOCUMENTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"
# Stored bytes of labelled lines for one task: some hundred thousand short lines.
LINES_TASK_BYTES = 4 << 20


def spread(df: DataFrame, key: tuple[str, ...] = (), task_bytes: int | None = None) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has task slots.

    A table stored as one row group is read by a single task; spreading it lets
    tokenizing and extraction use every core. With ``task_bytes`` there is also at
    least one partition for so many stored bytes. A scan that is already split as
    finely is returned unchanged. Rows are dealt by ``key`` if there is one.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if task_bytes:
        tasks = max(tasks, -(-estimated_bytes(df) // task_bytes))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, *key)
    return df


def _table(spark: SparkSession, tables_dir: str, name: str, schema: str, **spreading) -> DataFrame:
    return spread(spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), **spreading)


def subject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled lines: (file, line_no) identifies a row.

    Scoring keeps sums for every line of a task, and once per model when there are
    several, so the lines are dealt to more tasks as the table grows.
    """
    return _table(
        spark, tables_dir, "subject_lines", SUBJECT_LINES, key=("file", "line_no"), task_bytes=LINES_TASK_BYTES
    )


def mail_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of files under the mail root with their whole content."""
    return _table(spark, tables_dir, "mail_files", MAIL_FILES)


def mail_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder-to-class map; a handful of rows that does not grow with the data."""
    return spark.read.schema(MAIL_FOLDERS).parquet(f"{tables_dir.rstrip('/')}/mail_folders.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared documents: id and text (possibly null)."""
    return _table(spark, tables_dir, "documents", DOCUMENTS)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document labels; only ever joined to documents, so read as stored."""
    return spark.read.schema(LABELS).parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
