"""Joins of a large, possibly skewed table with a lookup table keyed by the join key.

The lookup side has one row per key (a vocabulary, a per-message summary), but
the other side may hold a third of its rows under one key. The lookup is
broadcast only when Spark's size estimate is within the session's broadcast
threshold. Beyond it, the lookup itself tells which keys are frequent: those of
the largest ``weight`` are few enough to broadcast whatever the lookup's size,
and rows that find their match there are spread evenly over the shuffle that
joins all the others. No row is copied, and no known key piles up in one task.
Facts that are cheap to read twice need not move at all under a frequent key: one
reading takes those and another the rest, which alone is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys broadcast as the frequent ones; any other key has less than this share of all weight.
FREQUENT_KEYS = 10_000
SPREAD = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df``'s optimized plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark) -> int:
    """The session's broadcast-join threshold in bytes (-1 disables broadcasts)."""
    return int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


def _heaviest_first(weight: Column | str) -> Column:
    return F.desc(weight) if isinstance(weight, str) else weight.desc()


def _lookup_in_two_readings(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, weight: Column | str | None, frequent: int
) -> DataFrame:
    # Both readings must agree on the frequent keys, so the keys themselves decide among equal weights.
    order = [*([] if weight is None else [_heaviest_first(weight)]), *on]
    heaviest = lookup.orderBy(*order).limit(frequent)
    # A null key matches nothing, so its facts need not move either.
    no_key = reduce(or_, [F.col(c).isNull() for c in on])
    near = facts.join(F.broadcast(heaviest.withColumn("_known", F.lit(True))), on, how).where(F.col("_known") | no_key)
    far = facts.where(~no_key).join(F.broadcast(heaviest.select(*on)), on, "left_anti")
    return near.drop("_known").unionByName(far.join(lookup, on, how))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    weight: Column | str | None = None,
    frequent: int = FREQUENT_KEYS,
    read_twice: bool = False,
) -> DataFrame:
    """Join ``facts`` with a lookup holding one row per ``on`` key.

    ``how`` is 'inner' or 'left' (facts without a match are kept). ``weight`` is
    an expression over the lookup that grows with a key's share of the facts.
    ``read_twice`` is for facts made by cheap steps from stored rows, the same each time.
    Facts under a frequent key that the lookup lacks are left to Spark's own
    handling of skewed joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if 0 <= estimated_bytes(lookup) <= broadcast_limit(facts.sparkSession):
        return facts.join(F.broadcast(lookup), on, how)
    if read_twice:
        return _lookup_in_two_readings(facts, lookup, on, how, weight, frequent)
    others = [c for c in facts.columns if c not in on]
    values = F.struct(*[c for c in lookup.columns if c not in on])
    heaviest = lookup if weight is None else lookup.orderBy(_heaviest_first(weight))
    known = F.broadcast(heaviest.limit(frequent).select(*on, values.alias("_frequent")))
    place = F.when(F.col("_frequent").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*others), F.lit(SPREAD))).cast("int")
    joined = facts.join(known, on, "left").withColumn("_place", place).join(
        lookup.select(*on, F.lit(0).alias("_place"), values.alias("_found")), [*on, "_place"], "left"
    )
    found = joined.select(*on, *others, F.coalesce("_frequent", "_found").alias("_found"))
    if how == "inner":
        found = found.where(F.col("_found").isNotNull())
    return found.select(*on, *others, "_found.*")
