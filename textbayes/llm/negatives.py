"""Hard negatives: vectors of another class that come close to an anchor, but not as close as its positives.

Anchors are clustered by direction. For a whole cluster, the angle between a
vector and the cluster's centre gives an upper bound of its inner product with
any member; vectors are sorted by that bound once, and every member walks down
the list, scoring as it goes, until the bound proves that nothing behind can be
among its best. Anchors are searched in blocks of bounded size, each against all
vectors where they lie. A search starts from the scores that a sixteenth of the
vectors reach: they only save work, as no worse vector can be in the result.

Components are rounded down to steps of 1/256 and multiplied as integers, so
that scores are exact; they must fit in 64 bits.

Odd input: rows without id, label or vector, or with a null or non-finite
component, take no part. A vector is never its own partner, nor is another row
with its id. Short vectors count as filled up with zeros. Equal scores are taken
by ascending id, so a result does not depend on how rows are stored, and repeated
vectors count one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STEPS = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score is between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95

ANCHORS_IN_BLOCK = 1 << 15
ANCHORS_IN_CLUSTER = 64
MOST_IN_CLUSTER = 256
WALK = 512
FIRST_SHARE = 16
# Angles are off by less than this.
ROUNDING = 1e-7
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def rows_of(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, rounded vectors) of the rows that take part."""
    column = batch.column("embedding")
    vectors = np.zeros((batch.num_rows, width))
    vectors[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    fine = np.isfinite(vectors).all(axis=1)
    return batch.column("vec_id").to_numpy()[fine], batch.column("label").to_numpy()[fine], np.floor(STEPS * vectors[fine])


@dataclass
class Seekers:
    """What is searched for: vectors with the range of scores that their partners may have."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    needed: np.ndarray  # score and id of the k-th best partner known so far
    needed_id: np.ndarray

    def clusters(self) -> list[tuple[np.ndarray, float, np.ndarray]]:
        """(centre, widest angle, members) of groups of similar direction."""
        directions = unit(self.vectors)
        centres = directions[:: ANCHORS_IN_CLUSTER]
        for _ in range(4):
            nearest = np.argmax(directions @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            centres = unit(np.add.reduceat(directions[order], starts))
        groups = [
            (centre, members[i : i + MOST_IN_CLUSTER])
            for centre, members in zip(centres, np.split(order, starts[1:]))
            for i in range(0, len(members), MOST_IN_CLUSTER)
        ]
        return [(centre, angles(directions[members] @ centre).max() + ROUNDING, members) for centre, members in groups]


class Best:
    """The k best partners so far of each member of a cluster."""

    def __init__(self, seekers: Seekers, members: np.ndarray, k: int):
        self.k, self.members = k, members
        self.needed, self.needed_id = seekers.needed[members], seekers.needed_id[members]
        self.who, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        fine = (scores > self.needed[who]) | (ids <= self.needed_id[who])
        who, ids, scores = (np.append(a, b[fine]) for a, b in ((self.who, who), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, who))
        who = who[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        kept = place < self.k
        self.who, self.ids, self.scores = who[kept], ids[order][kept], scores[order][kept]
        last = place[kept] == self.k - 1
        full = self.who[last]
        self.needed[full], self.needed_id[full] = self.scores[last], self.ids[last]


def exact(largest: float) -> type:
    """The fastest number type in which sums of products up to ``largest`` are exact."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def walk(seekers: Seekers, cluster: tuple, best: Best, same_label: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Let each member of a cluster go through vectors from the highest bound down."""
    centre, widest, members = cluster
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(seekers.vectors[members], axis=1)
    bounds = lengths * np.cos(np.clip(angles(vectors @ centre / np.maximum(lengths, 1e-300)) - widest, 0, np.pi))
    order = np.argsort(-bounds, kind="stable")
    kind = exact(lengths.max(initial=0) * reach.max())
    own = seekers.vectors[members].astype(kind)
    for first in range(0, len(order), WALK):
        bound = bounds[order[first]]
        going = np.flatnonzero(reach * bound + ROUNDING * abs(reach * bound) >= np.maximum(best.needed, seekers.low[members]))
        if not len(going):
            return
        listed = order[first : first + WALK]
        scores = (own[going] @ vectors[listed].astype(kind).T).astype(np.int64)
        going_on = members[going]
        fits = (scores >= np.maximum(best.needed[going], seekers.low[going_on])[:, None]) & (scores <= seekers.high[going_on][:, None])
        fits &= (seekers.labels[going_on][:, None] == labels[listed]) == same_label
        who, what = np.nonzero(fits)
        other = seekers.ids[going_on[who]] != ids[listed[what]]
        who, what = who[other], what[other]
        if len(who):
            best.add(going[who], ids[listed[what]], scores[who, what])


def partners(vectors: DataFrame, width: int, seekers: Seekers, k: int, same_label: bool) -> DataFrame:
    """(seeker, vec_id, score, rank) of the k best partners of each seeker that are no worse than needed."""
    shared = vectors.sparkSession.sparkContext.broadcast((seekers, seekers.clusters()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seekers, clusters = shared.value
        found = [Best(seekers, members, k) for _, _, members in clusters]
        for batch in batches:
            rows = rows_of(batch, width)
            if len(rows[0]):
                for cluster, best in zip(clusters, found):
                    walk(seekers, cluster, best, same_label, *rows)
        for best in found:
            yield pa.record_batch({"seeker": best.members[best.who], "vec_id": best.ids, "score": best.scores})

    order = Window.partitionBy("seeker").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(run, "seeker bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_partners(vectors: DataFrame, width: int, seekers: Seekers, k: int, same_label: bool) -> DataFrame:
    """``partners`` of all vectors, after a first search of a part of them."""
    part = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_SHARE)) == 0)
    last = partners(part, width, seekers, k, same_label).where(F.col("rank") == k).toPandas()
    seekers.needed[last["seeker"]], seekers.needed_id[last["seeker"]] = last["score"], last["vec_id"]
    return partners(vectors, width, seekers, k, same_label)


def negatives_of_block(vectors: DataFrame, anchors: DataFrame, width: int) -> DataFrame | None:
    """Hard negatives of a bounded number of anchors."""
    rows = [rows_of(batch, width) for batch in anchors.toArrow().to_batches()]
    if not sum(len(ids) for ids, _, _ in rows):
        return None
    ids, labels, points = map(np.concatenate, zip(*rows))
    every = np.full(len(ids), LOWEST)
    seekers = Seekers(ids, labels, points, every, np.full(len(ids), HIGHEST), every.copy(), np.full(len(ids), HIGHEST))
    positives = best_partners(vectors, width, seekers, POSITIVES, same_label=True).toPandas()
    positives = positives[positives["score"] >= 0]
    if positives.empty:
        return None
    of, score = positives["seeker"].to_numpy(), positives["score"].to_numpy()
    low, high = -(-LEAST_PERCENT * score // 100), MOST_PERCENT * score // 100
    seekers = Seekers(ids[of], labels[of], points[of], low, high, low.copy(), np.full(len(of), HIGHEST))
    pairs = vectors.sparkSession.createDataFrame(
        pa.table({"seeker": np.arange(len(of)), "anchor_id": ids[of], "positive_id": positives["vec_id"], "positive_score": score})
    )
    found = best_partners(vectors, width, seekers, NEGATIVES, same_label=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    # One row for each positive of a block, so its size is bounded.
    return found.join(F.broadcast(pairs), "seeker").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the 5 other vectors of its label with the highest
    scores. For each of them, the result has the 3 vectors of other labels with
    the highest scores between 50 and 95 percent of the positive's. ``vectors``
    has vec_id, embedding and label; ``is_anchor`` tells anchors from its columns.
    """
    known = vectors.where("vec_id is not null and label is not null and embedding is not null")
    anchors = known.where(is_anchor).select("vec_id", F.col("label").cast("long"), "embedding")
    known = known.select("vec_id", F.col("label").cast("long"), "embedding")
    width = known.agg(F.max(F.size("embedding"))).first()[0] or 0
    blocks = ceil(anchors.count() / ANCHORS_IN_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    result = vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for found in filter(None, (negatives_of_block(known, anchors.where(block == i), width) for i in range(blocks))):
        result = result.unionByName(found) if blocks > 1 else found
    return result
