"""Small, invented documents for the operators' tests; every value is made up."""

from __future__ import annotations

import random

import pytest


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts with copies, near copies, repeated lines, odd spaces and letters."""
    rng = random.Random(7)
    plain = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    words = sentence(rng, 150).split(" ")
    near = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in (0, 40, 90, 149)]
    odd = [
        None, "", " ", "\n\n", "a", "A b\tC\x0bd", "x y   z", "ÉCOLE École école " * 8, "İstanbul ΣΑΣ ß " * 5,
        "same line here\n" * 12, "one two three four five six\nother\none two three four five six", "# $ % & | < > * " * 4,
        "😀 smile 😀".encode("utf-16", "surrogatepass").decode("utf-16"), "long" * 5000, sentence(rng, 6000),
    ]
    return plain + near + [" ".join(words)] * 3 + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
