"""Toxicity grades by cumulative-link ordinal regression.

Every document gets a severity from 0 (harmless) to 3. The model has one weight
for each word and shares the weights across the ordered thresholds between
grades: P(grade > k) = logistic(weights of the words present - threshold k). The
expected severity is the sum of these probabilities.

The model is fitted on a bounded sample of labelled documents
(``SAMPLE_DOCUMENTS`` of each class). Labels say only toxic or not, so toxic
documents are graded by how many different words they hold that hardly occur in
harmless ones: one, a few (2 or more), or many (4 or more).

Odd input: null and empty texts have no words and get the severity of an empty
document; null labels are not learned from; without labelled documents of both
classes every severity is 0; repeated rows are scored one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import table
from textbayes.llm.wordcodes import LETTER_WORDS, pieces, words_of

SAMPLE_DOCUMENTS = 4000
GRADES = 3
# A word becomes a feature if its chi-square against the labels exceeds this.
ASSOCIATION = 15.0
TOXIC_FROM = 0.3


@dataclass
class OrdinalModel:
    """Sorted word codes, their weights, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, evidence: np.ndarray) -> np.ndarray:
        """Expected grade for sums of word weights."""
        return (1 / (1 + np.exp(self.thresholds - evidence[:, None]))).sum(axis=1)


def _distinct(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """(owner, code) of the distinct words of each text."""
    words = words_of(texts, LETTER_WORDS)
    owners = words.owners()
    order = np.lexsort((words.codes, owners))
    owners, codes = owners[order], words.codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], codes[new]


def labelled_sample(documents: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """About ``size`` texts of each class, chosen by a hash of the id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, size / max(counts.get(1, 0), 1)).otherwise(size / max(counts.get(0, 0), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About twice ``size`` ids, whatever the number of labels.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").limit(3 * size).toPandas()


def fit(sample: pd.DataFrame, steps: int = 600) -> OrdinalModel:
    """Fit weights and thresholds to (toxic, text) rows by gradient descent."""
    toxic = sample["toxic"].to_numpy(dtype=bool)
    if not toxic.any() or toxic.all():
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.full(GRADES, np.inf))
    texts, parts = sample["text"].tolist(), []
    for first, last in pieces(texts):
        owners, codes = _distinct(texts[first:last])
        parts.append((owners + first, codes))
    owners, codes = (np.concatenate(part) for part in zip(*parts))
    words, at = np.unique(codes, return_inverse=True)
    bad = np.bincount(at, toxic[owners], len(words))
    seen = np.bincount(at, minlength=len(words)).astype(float)
    share = toxic.mean()
    chi = (bad - seen * share) ** 2 / (seen * share * (1 - share)) * len(toxic) / np.maximum(len(toxic) - seen, 1)
    # Grades: how many words of a toxic text are (nearly) never in harmless ones.
    telling = (chi > ASSOCIATION) & (bad > 0.9 * seen)
    count = np.bincount(owners, telling[at], len(toxic))
    grade = np.where(toxic, 1 + (count >= 2) + (count >= 4), 0)

    feature = np.flatnonzero(chi > ASSOCIATION)
    column = np.full(len(words), -1)
    column[feature] = np.arange(len(feature))
    use = column[at] >= 0
    rows, columns = owners[use], column[at][use]
    above = grade[:, None] > np.arange(GRADES)
    weights, thresholds = np.zeros(len(feature)), np.arange(1.0, GRADES + 1)
    parameters = np.concatenate([weights, thresholds])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, thresholds = parameters[: len(feature)], parameters[len(feature) :]
        evidence = np.bincount(rows, weights[columns], len(toxic))
        error = 1 / (1 + np.exp(thresholds - evidence[:, None])) - above
        gradient = np.concatenate([np.bincount(columns, error.sum(axis=1)[rows], len(feature)) + 0.02 * weights, -error.sum(axis=0)]) / len(toxic)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters[len(feature) :].sort()
    return OrdinalModel(words[feature], parameters[: len(feature)], parameters[len(feature) :])


def score(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, toxic) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        known, values, out = shared.value, texts.tolist(), []
        low = np.zeros(1 << 16, dtype=bool)
        low[known.words & np.uint64(0xFFFF)] = True
        for first, last in pieces(values):
            words = words_of(values[first:last], LETTER_WORDS)
            some = np.flatnonzero(low[words.codes & np.uint64(0xFFFF)])
            evidence = np.zeros(last - first)
            if len(some) and len(known.words):
                at = np.minimum(np.searchsorted(known.words, words.codes[some]), len(known.words) - 1)
                hit = known.words[at] == words.codes[some]
                pairs = np.unique(words.owners()[some][hit] * len(known.words) + at[hit])
                evidence = np.bincount(pairs // len(known.words), known.weights[pairs % len(known.words)], last - first)
            out.append(known.severity(evidence))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    scored = documents.select("doc_id", severity("text").alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    return score(documents, fit(labelled_sample(documents, table(spark, tables_dir, "labels"))))
