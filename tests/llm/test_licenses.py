"""License notices: base phrases against a plain search, and notices with small changes."""

import re

from textbayes.llm import licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", "...", "Released under the MIT License.", "under the mit licenses", "UNDER THE\nMIT-License; under the mit license",
    "Apache License, Version 2.0 and CC BY-NC 4.0, then apache license version 2", "apache license", "license version 2",
    "x " * 3000 + "under the mit license", "Licensed under the GNU General Public License, version 3.",
    "foo Permission is hereby granted, free of charge, to any person obtaining a copy of the software", "under the", "mit license",
]


def test_base_phrases_match_a_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string, labels string")).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORDS.findall((text or "").lower())
        places = {(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()}
        r, starts = found[i], sorted(k for k, _ in places)
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert (found[10].labels, found[11].labels) == ("gpl-3", "mit")


HEADER = """/* This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} of the License, or
 * (at your option) any later version.
 */ int main() {{}}"""


def test_headers_of_source_files(spark):
    cases = [
        (HEADER.format(";", "", "; either version 2"), "gpl-2"),
        (HEADER.format(":", "", ", either version 3"), "gpl-3"),
        (HEADER.format(";", "", "; either version 2").replace(" of the License", ""), "gpl-2"),
        (HEADER.format(";", "", "; version 2"), "gpl-2"),
        (HEADER.format(";", "", ", version 3"), "gpl-3"),
        (HEADER.format(";", "Lesser ", "; either version 3"), "lgpl"),
        (HEADER.format(";", "Affero ", ", either version 3"), ""),
    ]
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {i: label for i, (_, label) in enumerate(cases)}


def test_empty_table(no_documents):
    assert licenses.scan(no_documents).count() == 0
