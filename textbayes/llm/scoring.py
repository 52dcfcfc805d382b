"""Language-model scores from a weighted backoff automaton.

The model is a bigram model with Dirichlet smoothing. As an automaton, each word
is a state; the arc for a known pair ``v w`` leads from ``v`` to ``w`` with

    p(w | v) = (count(v w) + STRENGTH * p(w)) / (count(v) + STRENGTH)

and the failure arc of ``v`` leads to the root with weight STRENGTH / (count(v) +
STRENGTH), from where ``w`` is read with its smoothed single-word probability
p(w). One pass over a text carries the state and adds up the logarithms. A text
starts in the state of its beginning and ends with an end token.

The automaton of a large corpus fits into no machine. Documents therefore form
blocks of bounded size. A block asks for the counts of just the words and pairs
it holds, and so gets the part of the automaton that its texts can reach. Counts
are summed in ranges of word codes. What is exchanged grows with the corpus, and
what one task holds does not.

Odd input: null and empty texts consist of the end token; repeated rows are
scored one by one, and count as often as they occur; an empty table gives an
empty result. Without training rows every token is unknown.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.language import held_out
from textbayes.llm.text import table
from textbayes.llm.wordcodes import cuts_of, mix, pack, pieces, unpack, words_of
from textbayes.session import cut_lineage

STRENGTH = 20.0
ADDED = 0.5
# Characters of text in one block, and ranges of codes for each block.
BLOCK_CHARS = 8_000_000
RANGES = 64

END = np.uint64(1)
BEGIN = np.uint64(2)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens, an end token behind each text, and the tokens of each text."""
    codes, counts = [], []
    for first, last in pieces(texts):
        words = words_of(texts[first:last])
        codes.append(np.insert(words.codes, words.bounds[1:], END))
        counts.append(np.diff(words.bounds) + 1)
    if not codes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(codes), np.concatenate(counts)


def _pairs(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The state before each token, and the code of each pair of state and token."""
    states = np.empty_like(codes)
    states[1:] = codes[:-1]
    states[np.cumsum(counts) - counts] = BEGIN
    return states, mix(states * _PAIR + codes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is much faster here than hashing."""
    return np.unique(values, return_counts=True)[0]


def _training_counts(asked: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How often each asked code occurs in ``codes``."""
    found, n = np.unique(codes, return_counts=True)
    counts = np.zeros(len(asked), dtype=np.uint32)
    counts[np.searchsorted(asked, found)] = n
    return counts


def _ask(ranges: int):
    """Per block: for each kind and range of codes, what it holds and how often in training."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _tokens(block["text"].tolist())
        _, pairs = _pairs(codes, counts)
        training = np.repeat(block["training"].to_numpy(dtype=bool), counts)
        rows = []
        for kind, used in (("word", codes), ("pair", pairs)):
            asked = distinct(used)
            seen, cuts = _training_counts(asked, used[training]), cuts_of(asked, ranges)
            for k in range(ranges):
                part = slice(cuts[k], cuts[k + 1])
                if cuts[k] < cuts[k + 1]:
                    rows.append((block["block"].iloc[0], kind, k, pack(asked[part]), seen[part].tobytes()))
        return pd.DataFrame(rows, columns=["block", "kind", "range", "codes", "counts"])

    return run


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Per kind and range: sum over blocks, and send each block the sums of its codes in its order."""
    codes = [unpack(c) for c in asked["codes"]]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in asked["counts"]])
    distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.bincount(at, counts, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(c) for c in codes])
    answers = [total[part].tobytes() for part in np.split(at, ends[:-1])]
    known = [int((total > 0).sum())] + [0] * (len(asked) - 1)
    tokens = [int(total.sum())] + [0] * (len(asked) - 1)
    return pd.DataFrame({"block": asked["block"], "kind": asked["kind"], "range": asked["range"], "sums": answers, "known": known, "tokens": tokens})


def _walk(total_tokens: int, vocabulary: int, training_texts: int):
    """Per block: read every text once, along arcs or failure arcs."""

    def run(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _tokens(block["text"].tolist())
        starts = np.cumsum(counts) - counts
        answers = answers.sort_values("range")

        def sums(kind: str, used: np.ndarray) -> np.ndarray:
            # Answers stand in the order of the block's sorted distinct codes.
            asked = np.concatenate([np.frombuffer(x, np.int64) for x in answers["sums"][answers["kind"] == kind]])
            return asked[np.unique(used, return_inverse=True)[1]]

        seen = sums("word", codes)
        pair_counts = sums("pair", _pairs(codes, counts)[1])
        state_counts = np.empty_like(seen)
        state_counts[1:] = seen[:-1]
        state_counts[starts] = training_texts
        single = (seen + ADDED) / (total_tokens + ADDED * (vocabulary + 1))
        read = (pair_counts + STRENGTH * single) / (state_counts + STRENGTH)
        return pd.DataFrame({
            "doc_id": block["doc_id"], "training": block["training"], "n_tokens": counts, "n_known": np.add.reduceat(seen > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(single), starts), "score": np.add.reduceat(np.log10(read), starts),
        })

    return run


def score(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score (doc_id, text, training boolean) with a model of the training rows.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (single
    words only) and score (the automaton's log10 probability).
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.length("text")).alias("chars"), F.count(F.when(F.col("training"), 1)).alias("training")).first()
    blocks = max(1, -(-(size["chars"] or 0) // block_chars))
    dealt = documents.select("doc_id", "text", "training", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = dealt.groupBy("block").applyInPandas(_ask(max(RANGES, blocks)), "block bigint, kind string, range int, codes binary, counts binary")
    answers = cut_lineage(
        asked.groupBy("kind", "range").applyInPandas(_answer, "block bigint, kind string, range int, sums binary, known bigint, tokens bigint"), "counts"
    )
    total = answers.where("kind = 'word'").agg(F.sum("known").alias("known"), F.sum("tokens").alias("tokens")).first()
    n_tokens = total["tokens"] or 0
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _walk(n_tokens, total["known"] or 0, size["training"]),
        f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    documents = table(spark, tables_dir, "documents").withColumn("training", ~held_out(folds=5, fold=1))
    return score(documents).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
