"""Repeatable splits, seeded shuffles and global ranks.

Random split: each row goes to train or test by its own seeded hash, a narrow
per-row expression with no shuffle.

Exact split and seeded shuffle need a rank over all rows by hash. A single
global window would run in one task, so rows are bucketed by the first hex
digits of their digest. Digests are uniform, so buckets are even whatever
the data's skew; the bucket counts form a table of at most 16**digits rows,
whose running totals are broadcast as offsets, and each row's rank is its
bucket's offset plus its row number within the bucket.

When only the split is needed, not every rank, the exact split finds its
cutoff row from a quantile sketch and the few rows near it, and compares each
row with it: no shuffle or sort of the corpus at all.

Ranks by arbitrary columns use one range-partitioned sort and per-partition
offsets instead; a sorted export writes its files from the same sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from textbayes.functions.hashing import seeded_digest, split_of
from textbayes.session import cut_lineage

DEFAULT_SEED = 42
DEFAULT_PCT = 70
# Hex digits of the digest used as rank buckets: at most 65,536 bucket counts.
BUCKET_DIGITS = 4
# A quantile sketch of this size misjudges a rank by less than this share of all rows.
SKETCH_SIZE, SKETCH_ERROR = 4096, 0.002
# Places up to here are found by a top-k.
NEARBY_ROWS = 10_000


def split_random(
    rows: DataFrame, key: Column, seed: int | Column = DEFAULT_SEED, pct: int = DEFAULT_PCT
) -> DataFrame:
    """Add ``split``: 'train' when the seeded hash of ``key`` mod 100 < pct."""
    return rows.withColumn("split", split_of(seed, key, pct))


def _offsets(counts: DataFrame, group: str, n: str) -> DataFrame:
    """Exclusive running totals of ``n`` in ``group`` order, plus the grand total.

    ``counts`` has one row per bucket or partition, so this window over it is
    small by construction.
    """
    ordered = Window.orderBy(group)
    return counts.select(
        group,
        F.coalesce(
            F.sum(n).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum(n).over(Window.partitionBy()).alias("_total"),
        n,
    )


def hash_rank(
    rows: DataFrame,
    key: Column,
    seed: int | Column = DEFAULT_SEED,
    digits: int = BUCKET_DIGITS,
    with_total: bool = False,
) -> DataFrame:
    """Add ``position``: 1-based rank by seeded digest of ``key``, ties by key."""
    tagged = rows.withColumn("_key", key).withColumn("_digest", seeded_digest(seed, F.col("_key")))
    tagged = tagged.withColumn("_bucket", F.substr("_digest", F.lit(1), F.lit(digits)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(_offsets(counts, "_bucket", "_n"))
    within = Window.partitionBy("_bucket").orderBy("_digest", "_key")
    ranked = (
        tagged.withColumn("_rn", F.row_number().over(within))
        .join(offsets, "_bucket")
        .withColumn("position", (F.col("_offset") + F.col("_rn")).cast("bigint"))
    )
    drop = ["_key", "_digest", "_bucket", "_rn", "_offset", "_n"]
    if with_total:
        ranked = ranked.withColumnRenamed("_total", "n_rows")
    else:
        drop.append("_total")
    return ranked.drop(*drop)


def split_exact(
    rows: DataFrame, key: Column, seed: int | Column = DEFAULT_SEED, pct: int = DEFAULT_PCT
) -> DataFrame:
    """Add ``position`` and ``split``: the first floor(n * pct / 100) ranks train."""
    ranked = hash_rank(rows, key, seed, with_total=True)
    cutoff = F.floor(F.col("n_rows") * pct / 100)
    return ranked.withColumn(
        "split", F.when(F.col("position") <= cutoff, F.lit("train")).otherwise(F.lit("test"))
    ).drop("n_rows")


def split_exact_by_cutoff(
    rows: DataFrame, key: Column, seed: int | Column = DEFAULT_SEED, pct: int = DEFAULT_PCT,
    digits: int = BUCKET_DIGITS, nearby: int = NEARBY_ROWS,
) -> DataFrame:
    """Add ``split`` exactly as ``split_exact`` does, without ranking every row.

    Train rows are those at or below the cutoff row, the floor(n * pct / 100)-th
    in hash order. A first scan counts the rows and keeps a quantile sketch of
    their hashes, which gives a narrow range around the cutoff. A second scan
    counts the rows below that range and writes the few inside it, among which the
    cutoff row is selected. The split is then a comparison with that row, so the
    corpus is never shuffled or sorted, whatever its size.
    """
    tagged = rows.withColumn("_key", key).withColumn("_digest", seeded_digest(seed, F.col("_key")))
    number = F.conv(F.substr("_digest", F.lit(1), F.lit(15)), 16, 10).cast("bigint")
    sketch = tagged.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(number, SKETCH_SIZE).alias("sketch"))
    share = pct / 100
    low, high = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(min(max(share + side * SKETCH_ERROR, 0.0), 1.0))) for side in (-1, 1)
    )
    found = sketch.select("n", F.when(F.col("n") > 0, low).alias("low"), F.when(F.col("n") > 0, high).alias("high")).first()
    place = found["n"] * pct // 100
    if not place:
        return rows.withColumn("split", F.lit("test"))

    seen = Observation("near_the_cutoff")
    counted = tagged.select("_digest", "_key", number.alias("_number")).observe(
        seen, F.count_if(F.col("_number") < found["low"]).alias("below"),
        F.count_if(F.col("_number").between(found["low"], found["high"])).alias("inside"),
    )
    near = cut_lineage(counted.where(F.col("_number").between(found["low"], found["high"])), "near-the-cutoff")
    below, inside = seen.get["below"], seen.get["inside"]
    if below < place <= below + inside:
        last = _row_at(near, place - below, digits, nearby)
    else:
        # The sketch was off by more than it nearly ever is.
        last = _row_at(tagged, place, digits, nearby)
    d, k = F.lit(last["_digest"]), F.lit(last["_key"])
    in_train = (F.col("_digest") < d) | ((F.col("_digest") == d) & (F.col("_key") <= k))
    return tagged.withColumn(
        "split", F.when(in_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_key", "_digest")


def _row_at(tagged: DataFrame, place: int, digits: int, nearby: int) -> Row:
    """The ``place``-th row by (_digest, _key).

    Up to ``nearby`` places are a top-k. Beyond, rows are counted by the next
    ``digits`` hex digits of the digest, and the search goes on in the bucket that
    holds the place.
    """
    prefix = ""
    while place > nearby and len(prefix) < 32:
        bucket = F.substr("_digest", F.lit(len(prefix) + 1), F.lit(digits))
        offsets = _offsets(tagged.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")), "_bucket", "_n")
        hit = offsets.filter((F.col("_offset") < place) & (place <= F.col("_offset") + F.col("_n"))).first()
        prefix += hit["_bucket"]
        place -= hit["_offset"]
        tagged = tagged.filter(F.startswith("_digest", F.lit(prefix)))
    return tagged.select("_digest", "_key").orderBy("_digest", "_key").offset(place - 1).first()


def split_sizes(rows: DataFrame) -> DataFrame:
    """Rows per split; both 'train' and 'test' appear, 0 when empty."""
    counts = rows.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("n")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("n")),
            )
        ).alias("s")
    ).select("s.split", "s.n")


@contextmanager
def in_order(rows: DataFrame, order: list[str]) -> Iterator[DataFrame]:
    """``rows`` sorted once by ``order`` (binary order for strings), for several uses inside the block.

    The sorted partitions are kept on the executors' disks; a lost one is sorted again.
    """
    # Range partitioning samples its input first; written rows are not derived twice.
    ordered = cut_lineage(rows).orderBy(*order).persist(StorageLevel.DISK_ONLY)
    try:
        yield ordered
    finally:
        ordered.unpersist()


def with_positions(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based place of each row of a sorted table.

    Partitions are counted (one row each), and each row's place is its index
    inside its partition after the rows of the partitions before.
    """
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    offsets = F.broadcast(_offsets(tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", "_n").drop("_total", "_n"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ranked = tagged.join(offsets, "_part").withColumn(name, (F.col("_offset") + index_in_part + 1).cast("bigint"))
    return cut_lineage(ranked.drop("_part", "_row", "_offset"), "ranked")


def sorted_rank(rows: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based global rank by ``order``, without one task seeing all rows."""
    with in_order(rows, order) as ordered:
        return with_positions(ordered, name)


def running_sums(rows: DataFrame, order: Column, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over the row and all rows before it.

    ``order`` must differ between rows. Rows are dealt to ranges of the order and
    summed inside each; the ranges' totals (one row per range) give the rest.
    """
    ranges = cut_lineage(rows).repartitionByRange(order).select("*", F.spark_partition_id().alias("_part"))
    ranges = cut_lineage(ranges, "ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_part").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]
    )
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = {c: (F.sum(c).over(inside) + F.col(f"_{c}")).cast("bigint") for c in columns}
    return ranges.join(offsets, "_part").withColumns(summed).select(*rows.columns)
