"""Token counts of documents in flat token files without an index.

A token file is one long row of 16-bit token ids in which an end-of-document id
follows each document. It is read as blocks of any size; documents run across
their borders. Each block is searched for the separator with one vectorised
comparison, and blocks are stitched by running sums over their summaries:
documents closed so far, and tokens since the last separator.

Odd input: null or empty blocks add nothing; two separators in a row enclose a
document of 0 tokens; tokens behind the last separator are a last, unclosed
document; an empty table gives an empty result. A (file, block) pair must be
unique; blocks may have gaps in their numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes.session import cut_lineage


def separators(blocks: DataFrame, separator: int) -> DataFrame:
    """(file, block, n_tokens, ends): each block's size and the places of its separators."""

    @F.pandas_udf("n_tokens bigint, ends array<int>")
    def search(data: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(x or b"", dtype="<u2") for x in data]
        return pd.DataFrame({"n_tokens": [len(x) for x in found], "ends": [np.flatnonzero(x == separator).astype(np.int32) for x in found]})

    return blocks.select("file", "block", search("tokens").alias("_found")).select("file", "block", "_found.*")


def token_counts(blocks: DataFrame, separator: int) -> DataFrame:
    """(file, document, first_token, n_tokens, closed) of blocks (file, block, tokens).

    ``document`` counts from 0 within the file and ``n_tokens`` excludes the separator.
    """
    found = cut_lineage(separators(blocks, separator).where("n_tokens > 0"), "separators")
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.col("offset") + F.element_at("ends", -1) + 1)
    # One summary row for each block; the separators themselves stay where they are.
    stitched = (
        found.select("file", "block", "n_tokens", F.size("ends").alias("n_ends"), F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"))
        .withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .withColumn("documents", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
        .withColumn("open_from", F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)))
        .withColumn("final", F.lead("block").over(in_file).isNull())
        .select("file", "block", "offset", "documents", "open_from", "final")
    )
    joined = found.join(stitched, ["file", "block"])
    closed = joined.select(
        "file", "documents", "offset", "open_from", "ends", F.posexplode("ends").alias("k", "end")
    ).withColumn("first_token", F.when(F.col("k") == 0, F.col("open_from")).otherwise(F.col("offset") + F.element_at("ends", F.greatest("k", F.lit(1))) + 1))
    tail = F.coalesce(last_end, F.col("open_from"))
    return closed.select(
        "file", (F.col("documents") + F.col("k")).alias("document"), "first_token",
        (F.col("offset") + F.col("end") - F.col("first_token")).alias("n_tokens"), F.lit(True).alias("closed"),
    ).unionByName(
        joined.where(F.col("final") & (tail < F.col("offset") + F.col("n_tokens"))).select(
            "file", (F.col("documents") + F.size("ends")).alias("document"), tail.alias("first_token"),
            (F.col("offset") + F.col("n_tokens") - tail).alias("n_tokens"), F.lit(False).alias("closed"),
        )
    )
