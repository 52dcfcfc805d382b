"""Confusion matrix, accuracy, precision, recall and the one-row report.

All four cells come from one aggregation with conditional counts, so empty
cells are 0 rather than missing. A ratio with a zero denominator is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.operators.model import Model
from textbayes.operators.sampling import running_sums


def confusion_matrix(
    predictions: DataFrame, positive: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """tp, fp, fn, tn with ``positive`` as the positive class."""
    actual = F.col("label") == positive
    predicted = F.col("prediction") == positive
    return predictions.groupBy(*by).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )


def ratio(num, den):
    """num / den as a double; null when den is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def with_metrics(cells: DataFrame) -> DataFrame:
    """The cells with accuracy, precision and recall added."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return cells.select(
        "*",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def evaluation_report(model: Model, predictions: DataFrame) -> DataFrame:
    """Rows used per split, training rows per class, cells and metrics."""
    by = list(model.by)
    pos, neg = model.positive, model.negative
    cells = with_metrics(confusion_matrix(predictions, pos, model.by))
    train = model.wide_classes.select(
        *by,
        (F.col("n_docs_pos") + F.col("n_docs_neg")).alias("n_train"),
        F.col("n_docs_pos").alias(f"n_train_{pos}"),
        F.col("n_docs_neg").alias(f"n_train_{neg}"),
    )
    joined = cells.crossJoin(F.broadcast(train)) if not by else cells.join(F.broadcast(train), by)
    return joined.select(
        *by,
        "n_train",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        f"n_train_{pos}", f"n_train_{neg}",
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
    )


def cutoff_curve(scored: DataFrame, positive: str) -> DataFrame:
    """Cells, precision and recall at every score that could serve as a cutoff.

    Rows whose ``log_odds``, rounded to 6 decimals, is at least the cutoff are flagged.
    """
    cutoff = F.round("log_odds", 6).cast("decimal(18,6)").alias("cutoff")
    counts = scored.groupBy(cutoff).agg(
        F.count(F.lit(1)).alias("n_flagged"), F.count_if(F.col("label") == positive).alias("tp")
    )
    curve = running_sums(counts, F.col("cutoff").desc(), ["n_flagged", "tp"])
    positives = curve.agg(F.max("tp").alias("positives"))
    return curve.crossJoin(F.broadcast(positives)).select(
        "cutoff", "n_flagged", "tp",
        (F.col("n_flagged") - F.col("tp")).alias("fp"),
        (F.col("positives") - F.col("tp")).alias("fn"),
        ratio(F.col("tp"), F.col("n_flagged")).alias("precision"),
        ratio(F.col("tp"), F.col("positives")).alias("recall"),
    )
