"""Models for every fold of the rows at once, each trained on other folds.

A fold's model is trained either on all other folds (cross-validation) or on the
folds before it (a backtest over time). Words are counted once per fold. What
the fold's model knows of a word is then the word's sum over the other or the
earlier folds, so no row is copied to the folds that train on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes import NEGATIVE, POSITIVE
from textbayes.functions.text import Tokenizer
from textbayes.operators import model as nb
from textbayes.session import cut_lineage

SIDES = ("pos", "neg")


def fold_models(
    rows: DataFrame,
    fold: str,
    totals: str | tuple[str, ...] = "tokens",
    by: tuple[str, ...] = (),
    earlier_only: bool = False,
    tokenizer: Tokenizer = Tokenizer(),
    positive: str = POSITIVE,
    negative: str = NEGATIVE,
) -> tuple[DataFrame, nb.Model]:
    """The folds, and a model grouped by ``by`` and ``fold``, with one or several kinds of ``totals``.

    A model's vocabulary holds the words its own fold uses, which are all that
    scoring the fold can look up. The folds have n_test, n_train and ``trained``,
    false where a class has no training token; the model leaves such folds out.
    """
    group = [*by, fold]
    word = Window.partitionBy(*by, "word")
    before = word.orderBy(fold).rowsBetween(Window.unboundedPreceding, -1)
    counted = nb.word_class_stats(rows, tokenizer, positive, negative, tuple(group))
    for s in SIDES:
        counted = counted.withColumn(f"before_{s}", F.coalesce(F.sum(f"cnt_{s}").over(before), F.lit(0)))
        counted = counted.withColumn(f"all_{s}", F.sum(f"cnt_{s}").over(word))
    counted = cut_lineage(counted, "fold-counts")

    sums = []
    for s in SIDES:
        own, everywhere, earlier = F.col(f"cnt_{s}"), F.col(f"all_{s}"), F.col(f"before_{s}")
        sums += [
            F.sum(f"docs_{s}").alias(f"docs_{s}"),
            F.sum(own).alias(f"tokens_{s}"),
            F.count_if((own > 0) & (earlier == 0)).alias(f"first_{s}"),
            F.count_if((own > 0) & (own == everywhere)).alias(f"only_{s}"),
        ]
    # One row per fold from here on.
    every = Window.partitionBy(*by)
    past = every.orderBy(fold).rowsBetween(Window.unboundedPreceding, -1)

    def trained_on(column: str, without: str):
        if earlier_only:
            return F.coalesce(F.sum(column).over(past), F.lit(0))
        return F.sum(column).over(every) - F.col(without)

    folds = counted.groupBy(*group).agg(*sums)
    folds = folds.select(
        *group,
        (F.col("docs_pos") + F.col("docs_neg")).alias("n_test"),
        *[trained_on(f"docs_{s}", f"docs_{s}").alias(f"n_docs_{s}") for s in SIDES],
        *[trained_on(f"tokens_{s}", f"tokens_{s}").alias(f"n_tokens_{s}") for s in SIDES],
        *[trained_on(f"first_{s}", f"only_{s}").alias(f"n_distinct_{s}") for s in SIDES],
    )
    folds = cut_lineage(
        folds.withColumn("n_train", F.col("n_docs_pos") + F.col("n_docs_neg"))
        .withColumn("trained", (F.col("n_tokens_pos") > 0) & (F.col("n_tokens_neg") > 0)),
        "folds",
    )
    usable = folds.where("trained")

    def one_class(label: str, s: str):
        values = [F.col(f"{c}_{s}").alias(c) for c in ("n_docs", "n_tokens", "n_distinct")]
        prior = (F.col(f"n_docs_{s}") / F.col("n_train")).alias("prior")
        return F.struct(*group, F.lit(label).alias("label"), values[0], prior, *values[1:])

    classes = usable.select(F.inline(F.array(one_class(positive, "pos"), one_class(negative, "neg"))))
    known = counted.where("word is not null")
    for s in SIDES:
        known = known.withColumn(f"known_{s}", F.col(f"before_{s}") if earlier_only else F.col(f"all_{s}") - F.col(f"cnt_{s}"))
    known = known.where("known_pos + known_neg > 0").select(*group, "word", "known_pos", "known_neg").join(usable, group)
    model = nb.Model(known, classes, tokenizer, positive, negative, totals, tuple(group))
    likelihoods = []
    for kind, (p_pos, p_neg) in model.likelihoods.items():
        unit = "n_tokens" if kind == "tokens" else "n_distinct"
        pos, neg = F.col(f"{unit}_pos"), F.col(f"{unit}_neg")
        likelihoods += [
            ((F.col("known_pos") + 1) / (2 * pos + neg)).alias(p_pos),
            ((F.col("known_neg") + 1) / (2 * neg + pos)).alias(p_neg),
        ]
    vocab = known.select(
        *group, "word",
        F.col("known_pos").alias(f"cnt_{positive}"), F.col("known_neg").alias(f"cnt_{negative}"),
        *likelihoods,
    )
    # Written, the vocabulary has a known size, from which its join is chosen.
    model.vocab = cut_lineage(vocab, "fold-vocabulary")
    return folds, model
