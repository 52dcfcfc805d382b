"""Token counts of flat files against the documents they were made of."""

import random

import numpy as np
import pytest

from textbayes.llm import tokenfiles

SEPARATOR = 9


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_counts_whatever_the_blocks(spark, size):
    rng = random.Random(size)
    rows, expected = [], set()
    for file in ("a", "b", "open"):
        flat, lengths = [], [rng.choice([0, 0, 1, 3, 40]) for _ in range(30)]
        for k, n in enumerate(lengths):
            expected.add((file, k, len(flat), n, True))
            flat += [rng.randrange(9) for _ in range(n)] + [SEPARATOR]
        if file == "open":
            expected.add((file, 30, len(flat), 4, False))
            flat += [1, 2, 3, 4]
        rows += [(file, 2 * b, np.array(flat[i : i + size], "<u2").tobytes()) for b, i in enumerate(range(0, len(flat), size))]
    rows += [("a", 1, None), ("b", 3, b"")]
    blocks = spark.createDataFrame(rows, "file string, block int, tokens binary")
    found = tokenfiles.token_counts(blocks, SEPARATOR).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_empty_table(spark):
    assert tokenfiles.token_counts(spark.createDataFrame([], "file string, block int, tokens binary"), SEPARATOR).count() == 0
