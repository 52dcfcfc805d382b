"""License scan with a positional index of rare words.

Every license notice is a row of words. Its rarest words (highest inverse
document frequency over all scanned documents) are its anchors, indexed with
their places. In a document, each anchor found proposes where the notice would
begin; a notice is a candidate where its anchors agree on one beginning, and it
is reported if its key phrase stands there word for word.

Three short phrases are base rules: every place where they stand is counted.

Odd input: null and empty texts have no words and no license; an empty table
gives an empty result; repeated rows are scanned one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import table
from textbayes.llm.wordcodes import LETTER_WORDS, pieces, words_of

# Phrase -> label of the base rules.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# How source files under the GPL begin; older ones lack "of the license", others "either".
_GPL_FILE = "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"
_GPL_KEY = "gnu general public license as published by the free software foundation"

# Label, notice and the phrase in it that must stand word for word.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-2", f"{_GPL_FILE} either version 2 of the license or at your option any later version", f"{_GPL_KEY} either version 2"),
    ("gpl-2", f"{_GPL_FILE} version 2 of the license", f"{_GPL_KEY} version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-3", f"{_GPL_FILE} either version 3 of the license or at your option any later version", f"{_GPL_KEY} either version 3"),
    ("gpl-3", f"{_GPL_FILE} version 3 of the license", f"{_GPL_KEY} version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
]

ANCHORS = 3


@dataclass
class Notice:
    """Codes of a notice's words, its anchors' places, and where the key phrase lies."""

    label: str
    codes: np.ndarray
    anchors: list[int]
    key: tuple[int, int]
    base: bool


def _codes(text: str) -> np.ndarray:
    return words_of([text], LETTER_WORDS).codes


def _find(codes: np.ndarray, part: np.ndarray) -> int:
    return next(i for i in range(len(codes) - len(part) + 1) if (codes[i : i + len(part)] == part).all())


def document_frequency(documents: DataFrame) -> dict[int, int]:
    """Number of documents that hold each word of the notices and phrases."""
    vocabulary = np.unique(np.concatenate([_codes(t) for t in [*BASE_PHRASES, *(n[1] for n in NOTICES)]]))

    def count(batches):
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in pieces(texts):
                words = words_of(texts[first:last], LETTER_WORDS)
                at = np.minimum(np.searchsorted(vocabulary, words.codes), len(vocabulary) - 1)
                hit = vocabulary[at] == words.codes
                pairs = np.unique(words.owners()[hit] * len(vocabulary) + at[hit])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pd.DataFrame({"word": np.arange(len(vocabulary)), "n": total})

    rows = documents.select("text").mapInPandas(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r["word"]]): r["n"] for r in rows}


def build_index(frequency: dict[int, int]) -> list[Notice]:
    """Notices and base phrases with their rarest words as anchors."""
    found = []
    for label, text, key, base in [*((n[0], n[1], n[2], False) for n in NOTICES), *((label, p, p, True) for p, label in BASE_PHRASES.items())]:
        codes, part = _codes(text), _codes(key)
        at = _find(codes, part)
        # Anchors lie in the key phrase, so no notice that holds it is overlooked.
        by_rarity = sorted(range(at, at + len(part)), key=lambda i: (frequency.get(int(codes[i]), 0), i))
        found.append(Notice(label, codes, by_rarity[: 1 if base else ANCHORS], (at, at + len(part)), base))
    return found


def _places(notice: Notice, codes: np.ndarray, owners: np.ndarray, at: dict[int, np.ndarray]) -> np.ndarray:
    """Word positions where the notice begins and its key phrase stands."""
    proposed = np.concatenate([at[int(notice.codes[a])] - a for a in notice.anchors])
    begins, votes = np.unique(proposed, return_counts=True)
    first, last = notice.key
    # At least two anchors agree, or the only one there is.
    begins = begins[votes >= min(2, len(notice.anchors))]
    begins = begins[(begins + first >= 0) & (begins + last <= len(codes))]
    for k in range(first, last):
        begins = begins[codes[begins + k] == notice.codes[k]]
    return begins[owners[begins + first] == owners[begins + last - 1]]


def _scan(texts: list, index: list[Notice]) -> pd.DataFrame:
    words = words_of(texts, LETTER_WORDS)
    owners = words.owners()
    anchors = np.unique([n.codes[a] for n in index for a in n.anchors])
    # The low bits rule out nearly all words at the price of one table lookup.
    low = np.zeros(1 << 16, dtype=bool)
    low[anchors & np.uint64(0xFFFF)] = True
    some = np.flatnonzero(low[words.codes & np.uint64(0xFFFF)])
    at = {int(a): some[words.codes[some] == a] for a in anchors}
    n = len(texts)
    out = pd.DataFrame({"n_words": np.diff(words.bounds), "n_base": 0, "first_word": None, "last_word": None, "score": 0.0})
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    n_base, score = np.zeros(n, dtype=np.int64), np.zeros(n)
    base_labels: list[set] = [set() for _ in range(n)]
    labels: list[set] = [set() for _ in range(n)]
    for notice in index:
        for begin in _places(notice, words.codes, owners, at).tolist():
            owner = int(owners[begin + notice.key[0]])
            low_end, high_end = max(begin, words.bounds[owner]), min(begin + len(notice.codes), words.bounds[owner + 1])
            same = words.codes[low_end:high_end] == notice.codes[low_end - begin : high_end - begin]
            score[owner] = max(score[owner], same.sum() / len(notice.codes))
            labels[owner].add(notice.label)
            if notice.base:
                place = begin - words.bounds[owner]
                first[owner], last[owner] = min(first[owner], place), max(last[owner], place)
                n_base[owner] += 1
                base_labels[owner].add(notice.label)
    has = n_base > 0
    out["n_base"], out["score"] = n_base, score
    out["first_word"] = pd.array(np.where(has, first, 0), dtype="Int64")
    out["last_word"] = pd.array(np.where(has, last, 0), dtype="Int64")
    out.loc[~has, ["first_word", "last_word"]] = pd.NA
    out["base_labels"] = [",".join(sorted(x)) for x in base_labels]
    out["labels"] = [",".join(sorted(x)) for x in labels]
    return out


RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def scan(documents: DataFrame) -> DataFrame:
    """Licenses of every document: counts and places of base phrases, labels, and how much of the best notice stands."""
    index = build_index(document_frequency(documents))

    def run(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in pieces(texts):
                found = _scan(texts[first:last], index)
                found.insert(0, "doc_id", batch["doc_id"].iloc[first:last].to_numpy())
                yield found

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {RESULT}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan(table(spark, tables_dir, "documents"))
