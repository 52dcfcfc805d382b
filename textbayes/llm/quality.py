"""Quality rules as a short-circuit cascade.

Two base rules always hold: a document needs ten words, and at most a fifth of
its words may lie in repeated five-word windows. The further rules form a
cascade: each rule's cost (seconds) and selectivity (share rejected) are
measured on a small random sample of all rows, and the rules are tried by rejection per cost, so
that most bad documents meet only the cheapest tests. The order changes the
time taken, never the verdict: a document is kept if no rule rejects it.

Odd input: a null or empty text has no words and fails; an empty table gives an
empty result; repeated rows are judged one by one; a null id stays null.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import split_words, table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Rows on which cost and selectivity are estimated.
SAMPLE_ROWS = 1000
# How often a rule is evaluated on each of them, so that its own cost outweighs a job's.
REPEATS = 50
SEED = 17


def default_rules() -> dict[str, Column]:
    """Name and rejecting condition of each further rule, over ``text`` and the measured columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return {
        "symbols": F.col("n_symbols") > F.col("n_words") * 0.3,
        "repeated lines": (F.col("n_dup_lines") >= 5) & (F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n"))),
        "word length": ~F.col("word_chars").between(F.col("n_words") * 2, F.col("n_words") * 20),
        "undecodable": F.regexp_count(text, F.lit("�")) > F.col("n_words") * 0.1,
        "no letters": ~F.rlike(text, F.lit(r"\p{L}")),
    }


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside five-word windows that occur twice or more.

    Windows are compared by 64-bit hash, built from the hashes of one, two and
    four words. Only documents with a repeated hash are sorted; windows then
    stand next to their equals.
    """
    by_hash = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    same_as_next = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_windows")), lambda a, b: F.coalesce(a.h == b.h, F.lit(False)))
    repeated = F.zip_with(
        "_sorted",
        F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda after, before: after | before),
        lambda window, hit: F.when(hit, window.i),
    )
    covered = F.aggregate(
        F.zip_with("_starts", F.slice("_starts", 2, F.size("_windows")), lambda a, b: F.least(F.lit(WINDOW), b - a)),
        F.lit(0),
        lambda total, n: total + n,
    )
    def joined(left: str, right: str, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size("_words")), lambda a, b: F.xxhash64(a, b))

    return (
        measured.withColumn("_one", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_two", joined("_one", "_one", 1))
        .withColumn("_four", joined("_two", "_two", 2))
        .withColumn("_windows", F.slice(joined("_four", "_one", 4), 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
        .withColumn("_sorted", by_hash)
        .withColumn("_same", same_as_next)
        .withColumn("_starts", F.sort_array(F.filter(repeated, lambda i: i.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .drop("_one", "_two", "_four", "_windows", "_sorted", "_same", "_starts")
    )


def measure(documents: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, text, carried columns) with word, character, symbol, line and repetition counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = (
        documents.select("doc_id", "text", *carried)
        .withColumn("_words", split_words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
        .drop("_lines")
    )
    return _repeated_words(counted).drop("_words")


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names by share of the sample rejected per second spent, best first.

    A rule's cost is the time it adds to a job that reads the repeated sample.
    """
    if not rules:
        return []
    # A turn's number comes from the rows, so that the rule is evaluated anew in each turn.
    repeated = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def evaluate(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = repeated.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    # The first job also fills the sample's cache; its time counts for nothing.
    evaluate(F.lit(False))
    idle = evaluate(F.lit(False))[1]
    gains = {}
    for name, rejects in rules.items():
        share, seconds = evaluate(rejects)
        gains[name] = share / max(seconds - idle, 1e-3)
    return sorted(gains, key=gains.get, reverse=True)


def judge(documents: DataFrame, *carried: str, rules: Mapping[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``base_failed`` is the verdict of the two base rules. ``kept`` is true if
    neither they nor any rule of the cascade rejects the document.
    """
    rules = default_rules() if rules is None else rules
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = measure(documents.sample(fraction, SEED)).persist()
    order = order_rules(sample, rules)
    sample.unpersist()
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # CASE stops at the first branch that holds, so later rules are not evaluated.
    kept = F.when(F.col("base_failed"), False)
    for name in order:
        kept = kept.when(rules[name], False)
    return (
        measure(documents, *carried)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", kept.otherwise(True))
        .drop("text")
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    judged = judge(documents.withColumn("_row", F.struct("*")), "_row")
    # Spark would move the filter below the measurements and repeat them inside
    # it, many times over; it does not move a filter past a row number.
    return judged.withColumn("_at", F.monotonically_increasing_id()).where("kept and _at >= 0").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(table(spark, tables_dir, "documents"))
