"""Where jobs keep intermediate and output files.

Jobs that cut lineage or write output need a folder every executor can reach.
That is the folder the cluster names in ``spark.checkpoint.dir``; a job makes a
fresh sub-folder there for each run and never reuses or removes anything it
did not make. Only a local session without that setting gets a fresh
temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's checkpoints and job output."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="textbayes-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared work root."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Plain file-system path for a ``file:`` URI, unchanged otherwise."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the work root and read it back.

    Later actions start from the written files, so they neither recompute the
    plan nor depend on executors that may since have been lost. Unlike an RDD
    checkpoint, the table carries file sizes, so the planner can size joins
    against it, and later reads prune its columns.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
