"""Word and document counts, overall and per class.

Counts are hash aggregations with a partial (map-side) step, so a very
frequent word is summed inside each task before anything is shuffled. Per-class
results always list both classes, with 0 for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import Tokenizer

# Words that a frequency sketch follows; it misplaces at most SKETCH_ERROR / TRACKED_WORDS of all occurrences.
TRACKED_WORDS = 100_000
SKETCH_ERROR = 3.5


def word_counts(words: DataFrame, column: str = "words") -> DataFrame:
    """(word, cnt) over an array column of words."""
    return (
        words.select(F.explode(column).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _both_classes(one_row: DataFrame, positive: str, negative: str, value: str) -> DataFrame:
    """Turn a one-row (pos, neg) aggregate into two (label, value) rows."""
    return one_row.select(
        F.explode(
            F.array(
                F.struct(F.lit(positive).alias("label"), F.col("_pos").alias(value)),
                F.struct(F.lit(negative).alias("label"), F.col("_neg").alias(value)),
            )
        ).alias("r")
    ).select("r.label", F.col(f"r.{value}").alias(value))


def _tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return rows.select("label", F.explode(tokenizer.tokens("text")).alias("word"))


def class_word_counts(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(label, word, cnt) for every word occurring in a class's rows."""
    return _tokens(rows, tokenizer).groupBy("label", "word").agg(F.count(F.lit(1)).alias("cnt"))


def class_doc_counts(rows: DataFrame, positive: str, negative: str) -> DataFrame:
    """Rows per class; both classes appear, 0 when empty."""
    agg = rows.agg(
        F.count_if(F.col("label") == positive).alias("_pos"),
        F.count_if(F.col("label") == negative).alias("_neg"),
    )
    return _both_classes(agg, positive, negative, "n_docs")


def merge_class_counts(
    rows: DataFrame, tokenizer: Tokenizer, positive: str, negative: str
) -> DataFrame:
    """One row per training word with its occurrences in each class.

    One conditional aggregation replaces two per-class counts and their
    full outer join.
    """
    return _tokens(rows, tokenizer).groupBy("word").agg(
        F.count_if(F.col("label") == positive).alias(f"cnt_{positive}"),
        F.count_if(F.col("label") == negative).alias(f"cnt_{negative}"),
    )


def merge_count_tables(a: DataFrame, b: DataFrame, positive: str, negative: str) -> DataFrame:
    """Full outer join of two existing (word, cnt) tables; a missing side is 0."""
    left = a.select("word", F.col("cnt").alias(f"cnt_{positive}"))
    right = b.select("word", F.col("cnt").alias(f"cnt_{negative}"))
    return left.join(right, "word", "full").fillna(0, [f"cnt_{positive}", f"cnt_{negative}"])


def class_token_totals(
    rows: DataFrame, tokenizer: Tokenizer, positive: str, negative: str
) -> DataFrame:
    """Token occurrences per class; a size per row, summed, with no explode."""
    n = F.size(tokenizer.tokens("text"))
    agg = rows.agg(
        F.coalesce(F.sum(F.when(F.col("label") == positive, n)), F.lit(0)).cast("bigint").alias("_pos"),
        F.coalesce(F.sum(F.when(F.col("label") == negative, n)), F.lit(0)).cast("bigint").alias("_neg"),
    )
    return _both_classes(agg, positive, negative, "total_tokens")


def class_vocab_sizes(
    rows: DataFrame, tokenizer: Tokenizer, positive: str, negative: str
) -> DataFrame:
    """Distinct words per class; both classes appear, 0 when empty."""
    merged = merge_class_counts(rows, tokenizer, positive, negative)
    agg = merged.agg(
        F.count_if(F.col(f"cnt_{positive}") > 0).alias("_pos"),
        F.count_if(F.col(f"cnt_{negative}") > 0).alias("_neg"),
    )
    return _both_classes(agg, positive, negative, "n_distinct")


def attach_class_totals(merged: DataFrame, positive: str = "spam", negative: str = "ham") -> DataFrame:
    """Every vocabulary row with both class token totals (one broadcast row)."""
    cp, cn = f"cnt_{positive}", f"cnt_{negative}"
    totals = merged.agg(
        F.coalesce(F.sum(cp), F.lit(0)).cast("bigint").alias(f"total_{positive}"),
        F.coalesce(F.sum(cn), F.lit(0)).cast("bigint").alias(f"total_{negative}"),
    )
    return merged.crossJoin(F.broadcast(totals)).select(
        "word", cp, cn, f"total_{positive}", f"total_{negative}"
    )


def class_priors(doc_counts: DataFrame) -> DataFrame:
    """Unsmoothed share of rows per class; null when there are no rows."""
    total = doc_counts.agg(F.sum("n_docs").alias("_all"))
    return doc_counts.crossJoin(F.broadcast(total)).select(
        "label",
        "n_docs",
        F.try_divide(F.col("n_docs").cast("double"), F.nullif(F.col("_all"), F.lit(0))).alias("prior"),
    )


def top_words(word_counts_df: DataFrame, k: int) -> DataFrame:
    """The k most frequent words, ties by word; a bounded top-k, not a sort."""
    return word_counts_df.orderBy(F.col("cnt").desc(), F.col("word")).limit(k)


def approx_top_words(words: DataFrame, k: int = 100, tracked: int = TRACKED_WORDS) -> DataFrame:
    """(word, est_cnt) of the k most frequent of ``words``, one row per occurrence, in bounded memory.

    A sketch that follows at most ``tracked`` words in each task names ten times k
    candidates; a second pass counts these alone, so no other word is shuffled or
    kept. Words outside the candidates have at most a known number of occurrences.
    Should the k-th candidate not have more (very many words of similar frequency),
    all words are counted instead.
    """
    spark, asked = words.sparkSession, min(10 * k, tracked)
    sketch = words.agg(F.expr(f"approx_top_k(word, {asked}, {tracked})").alias("top"), F.count("word").alias("n")).first()
    found = sketch["top"] or []
    missed = max(2 * SKETCH_ERROR / tracked * sketch["n"], found[-1]["count"] if len(found) == asked else 0)

    candidates = F.broadcast(spark.createDataFrame([(row["item"],) for row in found], "word string"))
    best = top_words(words.join(candidates, "word").groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), k).collect()
    if (best[-1]["cnt"] if len(best) == k else 1) > missed:
        return spark.createDataFrame([(row["word"], float(row["cnt"])) for row in best], "word string, est_cnt double")
    every = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_words(every, k).select("word", F.col("cnt").cast("double").alias("est_cnt"))


def approx_class_vocab_sizes(
    rows: DataFrame, tokenizer: Tokenizer, positive: str, negative: str, rsd: float = 0.01
) -> DataFrame:
    """Distinct words per class estimated with HyperLogLog++ sketches.

    With a relative standard deviation of 1% the estimate stays well within
    5% of the exact value; each task keeps one small sketch per class.
    """
    tokens = _tokens(rows, tokenizer)
    agg = tokens.agg(
        F.approx_count_distinct(F.when(F.col("label") == positive, F.col("word")), rsd).alias("_p"),
        F.approx_count_distinct(F.when(F.col("label") == negative, F.col("word")), rsd).alias("_n"),
    ).select(F.col("_p").cast("double").alias("_pos"), F.col("_n").cast("double").alias("_neg"))
    return _both_classes(agg, positive, negative, "est_distinct")

