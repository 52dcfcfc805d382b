"""Text sources and sinks: line splitting, file names and round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from textbayes.sources import tables


def test_labelled_lines_are_dealt_to_more_tasks_as_the_table_grows(spark, scratch):
    lines = spark.range(200_000, numPartitions=1).select(
        F.lit("a.csv").alias("file"), F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 512).alias("line")
    )
    lines.write.parquet(f"{scratch}/subject_lines.parquet")
    per_task = tables.subject_lines(spark, scratch).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert per_task.sum() == 200_000
    assert per_task.max() < 40_000
