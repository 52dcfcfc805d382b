"""Seeded, repeatable row hashing for train/test splits and shuffles.

A row's place never depends on partitioning, file order or the run: it comes
from the MD5 digest of ``seed:key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(seed: Column | int | str, key: Column) -> Column:
    """Lower-case MD5 hex digest of the UTF-8 string ``seed || ':' || key``."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key))


def digest_bucket(digest: Column) -> Column:
    """First 8 hex digits of a digest as an unsigned integer."""
    return F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("long")


def split_of(seed: Column | int | str, key: Column, pct: int) -> Column:
    """'train' when the seeded hash mod 100 is below ``pct``, else 'test'."""
    h = digest_bucket(seeded_digest(seed, key))
    return F.when(h % 100 < pct, F.lit("train")).otherwise(F.lit("test"))


def line_key(file: Column | str = "file", line_no: Column | str = "line_no") -> Column:
    """Row key of a labelled line: ``file:line_no``."""
    file = F.col(file) if isinstance(file, str) else file
    line_no = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.concat(file, F.lit(":"), line_no.cast("string"))
