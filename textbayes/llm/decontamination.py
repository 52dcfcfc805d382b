"""Benchmark decontamination: find test passages in training documents.

Every run of ten benchmark words (or a whole item with fewer) is a window.
Whatever window a document holds, one of the document's consecutive five-word
blocks lies inside it. So one scan looks up each block in a hash set of the
benchmark's five-word runs, and around the few that are found every ten-word
window in a hash set of windows; a hit counts only if the words themselves agree.

Each document also carries one marker that always finds its partner, so that
documents without a hit appear in the result without a second scan or a join
back.

Odd input: null texts have no words; an item without words has no window; items
without an id can be hit but are not listed; rows that repeat both id and text
give one result row; empty tables give no rows, or no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import NOT_LETTERS, lower_ascii, split_words, table

WINDOW = 10
# The window table is broadcast up to this many benchmark words (about 100 bytes
# of table per word); beyond it, Spark joins both sides by hash.
BROADCAST_WORDS = 1_000_000


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), NOT_LETTERS)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: (length, code, window words, items that hold it)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return (
        items.withColumn("length", F.least(F.size("words"), F.lit(window)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
        .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set("item").alias("items"))
        .select("length", F.xxhash64("window").alias("code"), "window", "items")
    )


def _passages(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The columns of ``find_passages`` and text_code, the hash of the document's text."""
    spark = documents.sparkSession
    windows = benchmark_windows(benchmark, window)
    sizes = windows.groupBy("length").agg(F.count("*").alias("n")).collect()
    lengths = [r["length"] for r in sizes] or [window]
    # The marker: block and window code 0, at position 0, where no word stands.
    marker = spark.range(1).select(F.lit(0).cast("bigint").alias("code"), F.lit(None).cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))
    known = windows.drop("length").unionByName(marker)
    # A block is half a window, rounded up: two blocks less one word always fit.
    half = F.floor((F.col("length") + 1) / 2).cast("int")
    blocks = (
        windows.select(F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - half + 1), lambda i: F.xxhash64(F.slice("window", i, half)))).alias("block"))
        .unionByName(marker.select(F.col("code").alias("block")))
        .distinct()
    )
    if sum(r["n"] * r["length"] for r in sizes) <= BROADCAST_WORDS * window:
        known, blocks = F.broadcast(known), F.broadcast(blocks)

    n_words, at = F.size("words"), F.col("number") * half - half + 1
    document_blocks = F.when(
        n_words >= F.col("length"),
        F.transform(F.sequence(F.lit(1), n_words - half + 1, half), lambda i: F.xxhash64(F.slice("words", i, half))),
    ).otherwise(F.array().cast("array<bigint>"))
    scanned = (
        documents.select("doc_id", F.xxhash64("text").alias("text_code"), _words(F.col("text")).alias("words"))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .withColumn("blocks", F.concat(F.array(F.lit(0).cast("bigint")), document_blocks))
        .select("doc_id", "text_code", "words", "length", F.posexplode("blocks").alias("number", "block"))
        .withColumn("first", F.greatest(at - F.col("length") + half, F.lit(1)))
        .select(
            "doc_id", "text_code", "length", "number", "block", "first", n_words.alias("n_words"),
            F.slice("words", F.col("first"), at + F.col("length") - F.col("first")).alias("around"),
        )
        .join(blocks, "block", "left_semi")
    )
    starts = F.when(F.col("number") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.size("around") - F.col("length") + 1))
    runs = (
        scanned.withColumn("start", F.explode(starts))
        .withColumn("run", F.when(F.col("start") > 0, F.slice("around", F.greatest("start", F.lit(1)), F.col("length"))))
        .withColumn("code", F.when(F.col("start") > 0, F.xxhash64("run")).otherwise(F.lit(0).cast("bigint")))
    )
    begin = F.col("first") + F.col("start") - 1
    hits = runs.join(known, "code").where(F.col("run").eqNullSafe(F.col("window"))).select(
        "doc_id", "text_code", "n_words", "items",
        F.when(F.col("start") > 0, F.struct(begin.alias("start"), (begin + F.col("length")).alias("end"))).alias("span"),
    )
    # Sorted by start, each span adds the words behind the furthest end so far.
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, s: F.struct(
            F.greatest(done.end, s.end).alias("end"),
            (done.n + F.greatest(F.lit(0), s.end - F.greatest(done.end, s.start))).alias("n"),
        ),
        lambda done: done.n.cast("bigint"),
    )
    return (
        hits.groupBy("doc_id", "text_code")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.collect_set("span").alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(
            "doc_id", "text_code", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), "items",
            (F.size("spans") > 0).alias("contaminated"),
        )
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items (sorted ids) and contaminated."""
    return _passages(documents, benchmark, window).drop("text_code")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without a benchmark passage, with all their columns.

    A document is known by its id and text together, so clean documents stay
    even if their id is null or also that of a contaminated one.
    """
    bad = _passages(documents, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_bad_id"), F.col("text_code").alias("_bad_text"))
    same = documents["doc_id"].eqNullSafe(bad["_bad_id"]) & (F.xxhash64(documents["text"]) == bad["_bad_text"])
    return documents.join(bad, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document; the item ids are given as a SHA-256 digest."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
