"""Ranked lexical search: the documents that score best for each of many items.

Documents and items both form a hierarchy. A node of documents holds, for every
term, the largest weight that the term has in any of them; a node of items holds
the terms of all of them. Their product bounds every score between the two, so a
pair of nodes whose bound is below the k-th best score that each of its items has
already is dropped with everything under it; the others are split on both sides
down to single pairs, which are scored exactly. Every partition of documents is
searched so, starting from k-th scores found among a sixteenth of the documents;
these only save work, since no score below them can be among the best k.

Items are searched in blocks of bounded size, each against all documents. Terms
are runs of 0-9, A-Z, a-z and characters beyond ASCII, with A-Z lower-cased.

Odd input: a null text has no terms; documents and items without terms appear in
no result. Rows of items that share an id are one item with the terms of all.
Repeated documents are ranked one by one; a document without id comes last among
equal scores. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes.llm.text import table
from textbayes.llm.wordcodes import LETTER_WORDS, pieces, words_of
from textbayes.session import cut_lineage

BEST = 50
# Characters of item texts in one block, and one of how many documents sets the first k-th scores.
BLOCK_CHARACTERS = 1 << 24
FIRST_SHARE = 16
# Cells of the table (documents, terms) that is searched at once, and children of a node.
CELLS = 1 << 20
DOCUMENT_FAN, ITEM_FAN, LEVELS = 16, 4, 3
LEAST_SCORE = 1


def term_counts(documents: DataFrame, codes: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): a document's length in terms, and how often it holds which of the sorted ``codes``."""
    shared = documents.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in pieces(texts):
                words = words_of(texts[first:last], LETTER_WORDS)
                at = np.searchsorted(codes[:-1], words.codes)
                held = codes[at] == words.codes
                places, counts = np.unique(words.owners()[held] * len(codes) + at[held], return_counts=True)
                ends = np.searchsorted(places, np.arange(last - first + 1) * len(codes)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[first:last],
                    "n": np.diff(words.bounds),
                    "terms": pa.ListArray.from_arrays(ends, pa.array((places % len(codes)).astype(np.int32))),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
                })

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


@dataclass
class Items:
    """Items of one block, heaviest term first, and the nodes above them."""

    ids: list
    terms: list[np.ndarray]
    weights: np.ndarray
    n_documents: int
    n_terms: int
    levels: list[list[np.ndarray]] = field(default_factory=list)

    def __post_init__(self):
        heaviest = [terms[np.argmax(self.weights[terms])] for terms in self.terms]
        order = np.argsort(heaviest, kind="stable").tolist()
        self.ids, self.terms = [self.ids[i] for i in order], [self.terms[i] for i in order]
        self.levels = [self.terms]
        for _ in range(LEVELS - 1):
            below = self.levels[-1]
            self.levels.append([np.unique(np.concatenate(below[i : i + ITEM_FAN])) for i in range(0, len(below), ITEM_FAN)])

    def parts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What terms of the given counts add to a score for each unit of weight, in documents of ``n`` terms."""
        length = 50 + 50 * n * self.n_documents // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class Best:
    """The best documents so far for each item, and the scores that new ones must reach."""

    def __init__(self, needed: np.ndarray, k: int):
        self.k, self.needed = k, needed.copy()
        self.found = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)) for _ in needed]

    def add(self, item: int, ids: np.ndarray, missing: np.ndarray, scores: np.ndarray) -> None:
        ids, missing, scores = map(np.concatenate, zip(self.found[item], (ids, missing, scores)))
        order = np.lexsort((ids, missing, -scores))[: self.k]
        self.found[item] = ids[order], missing[order], scores[order]
        if len(order) == self.k:
            self.needed[item] = max(self.needed[item], scores[order[-1]])


def search_block(items: Items, best: Best, ids: np.ndarray, missing: np.ndarray, parts: np.ndarray) -> None:
    """Add the documents of one table (document, term) to the best of each item."""
    order = np.argsort(np.argmax(parts * items.weights, axis=1), kind="stable")
    ids, missing, levels = ids[order], missing[order], [parts[order]]
    for _ in range(LEVELS - 1):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), DOCUMENT_FAN), axis=0))
    needed = [best.needed]
    for _ in range(LEVELS - 1):
        needed.append(np.minimum.reduceat(needed[-1], np.arange(0, len(needed[-1]), ITEM_FAN)))

    def descend(level: int, node: int, documents: np.ndarray) -> None:
        terms = items.levels[level][node]
        parts = levels[level].take(documents[:, None] * len(items.weights) + terms)
        bounds = parts @ items.weights[terms].astype(np.float64)
        # Rounding in long sums must not drop a pair.
        reached = bounds * (1 + 1e-9) >= needed[level][node]
        documents = documents[reached]
        if not len(documents):
            return
        if level == 0:
            scores = parts[reached].astype(np.int64) @ items.weights[terms]
            best.add(node, ids[documents], missing[documents], scores)
            return
        below = (documents[:, None] * DOCUMENT_FAN + np.arange(DOCUMENT_FAN)).ravel()
        below = below[below < len(levels[level - 1])]
        for child in range(node * ITEM_FAN, min((node + 1) * ITEM_FAN, len(items.levels[level - 1]))):
            descend(level - 1, child, below)

    for node in range(len(items.levels[-1])):
        descend(LEVELS - 1, node, np.arange(len(levels[-1])))


def search(counted: DataFrame, items: Items, needed: np.ndarray, k: int) -> DataFrame:
    """(item, item_id, doc_id, score, rank) of the k best documents for each item that reach the ``needed`` scores."""
    shared = counted.sparkSession.sparkContext.broadcast((items, needed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, needed = shared.value
        best, width = Best(needed, k), len(items.weights)
        step = max(CELLS // width, 1)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                terms, counts = rows.column("terms"), rows.column("counts")
                owners = np.repeat(np.arange(rows.num_rows), terms.value_lengths().to_numpy())
                parts = np.zeros((rows.num_rows, width))
                parts[owners, terms.flatten().to_numpy()] = items.parts(rows.column("n").to_numpy()[owners], counts.flatten().to_numpy())
                doc_ids = rows.column("doc_id")
                search_block(items, best, doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False), parts)
        for item, (ids, missing, scores) in enumerate(best.found):
            yield pa.record_batch({
                "item": np.full(len(ids), item, np.int32),
                "item_id": pa.array([items.ids[item]] * len(ids), pa.int64()),
                "doc_id": pa.array(ids, mask=missing),
                "score": scores,
            })

    found = counted.where("size(terms) > 0").mapInArrow(run, "item int, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_items(documents: DataFrame, rows: list, k: int) -> DataFrame | None:
    """The k best of all documents for each item of one block of (item_id, text) rows."""
    words = words_of([row.text for row in rows], LETTER_WORDS)
    if not len(words.codes):
        return None
    # One more code, which no term has, ends the table.
    codes, places = np.unique(words.codes, return_inverse=True)
    of_item: dict = {}
    for row, a, b in zip(rows, words.bounds, words.bounds[1:]):
        of_item.setdefault(row.item_id, []).append(places[a:b])
    terms = {item: np.unique(np.concatenate(found)) for item, found in of_item.items()}
    terms = {item: found for item, found in terms.items() if len(found)}

    counted = cut_lineage(term_counts(documents, np.append(codes, np.uint64(0))), "term-counts")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    if not totals.documents:
        return None
    holding = np.zeros(len(codes), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([floor(1000 * log((2 * totals.documents + 2) / (2 * held + 1))) for held in holding.tolist()], dtype=np.int64)
    items = Items(list(terms), list(terms.values()), weights, totals.documents, totals.terms)

    needed = np.full(len(items.ids), LEAST_SCORE, dtype=np.int64)
    first = search(counted.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(FIRST_SHARE)) == 0), items, needed, k)
    for row in first.where(F.col("rank") == k).select("item", "score").collect():
        needed[row.item] = row.score
    return search(counted, items, needed, k).select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the k documents of highest score above 0.

    A term weighs more the fewer documents hold it; its repeats count less and
    less, and count less in long documents. ``documents`` has doc_id and text,
    ``items`` item_id and text.
    """
    items = items.select("item_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(characters / BLOCK_CHARACTERS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    results = [search_items(documents, items.where(block == i).collect(), k) for i in range(blocks)]
    empty = documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for result in filter(None, results):
        empty = empty.unionByName(result) if blocks > 1 else result
    return empty


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
