"""Mixing sources to target weights by a low-discrepancy schedule.

A source's target is its weight's share of all words, at most three times what
it has; what it cannot take is reshared by weight. The mix is a row of slots of
equal size. Slot ``i`` belongs to the source in whose stretch of the cumulative
targets the ``i``-th van der Corput point falls, so every part of the mix has
nearly the target proportions. The slots of a source are ranked, and slot ``r``
takes the ``r``-th block of the source's shuffled words, which start again from
the first when they run out.

Shuffling and ranking are done in two steps (buckets, then inside buckets), so
that a source holding a third of all documents is spread over many tasks.

Odd input: documents without words are in no slot; a null source is a source of
its own; rows that repeat a document count as further documents; an empty table
gives an empty mix. The documents keep all their columns; where one has the name of
a column that the mix adds, the added one gets ``mix_`` in front. The same input gives the same mix in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes.llm.text import split_words, table
from textbayes.operators.joins import lookup_join
from textbayes.session import cut_lineage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SLOT_WORDS = 2048
BUCKETS = 512
SLOTS_PER_CHUNK = 4096
# Buckets in which points look for their source.
MIN_BUCKETS = 256


def document_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, size in words, shuffle key) of every document."""
    return documents.select(
        "doc_id", "source",
        F.size(split_words(F.col("text"))).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): words each source gives to the mix.

    Sources are taken by rising limit per unit of weight. As long as a source's
    share of what is left exceeds its limit, it is capped; the first that is not
    fixes the share of all that follow. One row per source, so one task does it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * most
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("capped", F.col("share") * F.col("weight") >= limit)
        .withColumn("share", F.max(F.when(~F.col("capped"), F.col("share"))).over(everything))
        .select("source", "source_size", F.when(F.col("capped"), limit).otherwise(F.col("share") * F.col("weight")).cast("double").alias("target"))
    )


def running_total(rows: DataFrame, keys: list[str], bucket: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the key's earlier rows.

    Buckets must follow the order. Totals of buckets are summed first, then the
    rows inside each bucket, so no task sorts a whole key.
    """
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum")).select(
        *keys, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        rows.join(offsets, [*keys, bucket])
        .withColumn("before", (F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))).cast("bigint"))
        .drop("_offset")
    )


def van_der_corput(i: Column) -> Column:
    """The ``i``-th point (from 1) of the base-2 sequence: its binary digits mirrored behind the point."""
    return F.conv(F.reverse(F.bin(i)), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(F.bin(i)))


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """(slot, source_no, rank, block): every slot's source, its rank there and the words per slot.

    ``targets`` holds (source_no, taken). A source that no point meets gets one
    slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("taken")).first()[0] or 0
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = targets.where("taken > 0").withColumn("high", F.sum("taken").over(upto) / F.lit(float(max(total, 1))))
    stretches = stretches.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    n_slots = -(-total // slot_words)
    # A point is looked up among the few sources whose stretch touches its bucket.
    buckets = F.lit(float(max(targets.count(), MIN_BUCKETS)))
    touched = F.sequence(F.floor(F.col("low") * buckets), F.floor(F.col("high") * buckets))
    drawn = (
        spark.range(1, n_slots + 1).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"))
        .withColumn("bucket", F.floor(F.col("point") * buckets))
        .join(stretches.withColumn("bucket", F.explode(touched)), "bucket")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))
    )
    ranked = running_total(drawn, ["source_no"], "chunk", ["slot"], F.lit(1)).select("slot", "source_no", F.col("before").alias("rank"))
    counts = drawn.groupBy("source_no").agg(F.count("*").alias("n"))
    blocks = targets.where("taken > 0").join(counts, "source_no", "left").withColumn("block", F.ceil(F.col("taken") / F.coalesce("n", F.lit(1))))
    missed = blocks.where("n is null").select((F.lit(n_slots + 1) + F.col("source_no")).alias("slot"), "source_no", F.lit(0).cast("bigint").alias("rank"))
    return ranked.unionByName(missed).join(blocks.select("source_no", "block", "taken"), "source_no")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, slot_words: int = SLOT_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix and the measured documents.

    The mix has a row for each piece of a document in a slot: (slot, row_key,
    doc_id, first_word, n_words, whole), words counted from 0. The documents have
    (row_key, doc_id, size, source_size, target).
    """
    sizes = cut_lineage(document_sizes(documents, seed), "document-sizes")
    targets = cut_lineage(
        source_targets(sizes, weights)
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("bigint"))
        .withColumn("taken", F.round("target").cast("bigint")),
        "source-targets",
    )
    measured = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
    # Equal rows get numbers of their own, so that each counts as a document.
    measured = measured.withColumn("copy", F.row_number().over(Window.partitionBy("key", "doc_id").orderBy("size")))
    placed = running_total(
        measured.where("size > 0").withColumn("bucket", F.shiftright("key", 64 - BUCKETS.bit_length() + 1)),
        ["source_no"], "bucket", ["key", "doc_id", "copy"], F.col("size"),
    )
    slots = schedule(targets.select("source_no", "taken"), slot_words)
    # One row per source, written so that its size is known: a large source is not joined in one task.
    per_slot = cut_lineage(slots.groupBy("source_no", "block").agg(F.count("*").alias("slots")), "slots-per-source")
    # A document stands at the same place in each run through its source.
    turns = (
        lookup_join(placed, per_slot, ["source_no"], weight="slots")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("from", F.col("turn") * F.col("source_size") + F.col("before"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("taken")))
        .where(F.col("from") < F.col("to"))
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("from") / F.col("block")), F.floor((F.col("to") - 1) / F.col("block")))))
    )
    start = F.greatest(F.col("from"), F.col("rank") * F.col("block"))
    end = F.least(F.col("to"), (F.col("rank") + 1) * F.col("block"))
    pieces = turns.join(slots.select("slot", "source_no", "rank"), ["source_no", "rank"]).select(
        "slot", "key", "copy", "doc_id", (start - F.col("from")).alias("first_word"), (end - start).alias("n_words"),
        (end - start == F.col("size")).alias("whole"),
    )
    return pieces, measured.select("key", "copy", "doc_id", "size", "source_size", "target")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    pieces, measured = mix(documents, weights, slot_words, seed)
    taken = pieces.groupBy("key", "copy", "doc_id").agg(F.sum("n_words").alias("_taken"))
    same = [measured[c].eqNullSafe(taken[c]) for c in ("key", "copy", "doc_id")]
    return measured.join(taken, same, "left").select(
        measured["doc_id"], "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_texts(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself: the documents' columns for each piece, and its slot, first word and number of words.

    A whole document keeps its text; a part of one has its words joined by single spaces.
    """
    pieces, _ = mix(documents, weights, slot_words, seed)
    pieces = pieces.select("slot", "key", "copy", F.col("first_word").alias("first"), F.col("n_words").alias("n"), "whole")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.select(key.alias("_key"), F.struct("*").alias("_row"))
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    found = rows.join(pieces, (F.col("_key") == F.col("key")) & (F.col("_copy") == F.col("copy")))
    # Words are split only here, so that texts alone are shuffled.
    part = F.array_join(F.slice(split_words(F.col("_row.text")), F.col("first").cast("int") + 1, F.col("n").cast("int")), " ")
    text = F.when(F.col("whole"), F.col("_row.text")).otherwise(part)
    added = {"slot": "slot", "first_word": "first", "n_words": "n"}
    return found.select(
        *(F.col(c).alias(_free(name, documents.columns)) for name, c in added.items()),
        *(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in documents.columns),
    )


def _free(name: str, taken: list[str]) -> str:
    """``name``, with ``mix_`` in front as often as other columns make it necessary."""
    while name in taken:
        name = f"mix_{name}"
    return name


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when all documents are mixed to the default weights."""
    return mixed_documents(table(spark, tables_dir, "documents"))
