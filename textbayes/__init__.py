"""Naive Bayes text classification on Spark DataFrames.

The package turns folders of raw mail or tables of labelled lines into a clean
corpus, counts words overall and per class, makes repeatable train/test
splits, trains a two-class Naive Bayes model, scores and explains each
document, and reports a confusion matrix with accuracy, precision and recall.

Layout:

- ``functions``: column expressions (parsing, cleaning, tokenizing, hashing).
- ``sources``: table loaders with fixed schemas, text-file readers and writers.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: whole jobs that read tables from a folder and return a result.
- ``streaming``: Structured Streaming jobs with checkpointed progress.
"""

POSITIVE = "spam"
NEGATIVE = "ham"
