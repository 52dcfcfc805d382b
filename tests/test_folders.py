"""Whole jobs over text and mail folders give what they give over tables."""

from __future__ import annotations

import os

import pytest
from textbayes.plans import folders, jobs
from textbayes.sources import tables


@pytest.fixture(scope="module")
def written(spark, sf0001, tmp_path_factory):
    """The labelled lines and the mail of the smallest tables as files."""
    root = tmp_path_factory.mktemp("folders")
    by_file = {}
    for row in tables.subject_lines(spark, sf0001).orderBy("file", "line_no").collect():
        by_file.setdefault(row.file, []).append(row.line)
    contents = {f"lines/{name}": "\n".join(lines).encode() for name, lines in by_file.items()}
    contents |= {f"mail/{row.path}": bytes(row.content) for row in tables.mail_files(spark, sf0001).collect()}
    for name, content in contents.items():
        os.makedirs(root / os.path.dirname(name), exist_ok=True)
        (root / name).write_bytes(content)
    return root


def test_training_on_a_text_folder(spark, sf0001, written):
    assert folders.train_evaluate(spark, f"{written}/lines").collect() == jobs.train_evaluate(spark, sf0001).collect()
    settings = {"seed": 7, "pct": 50, "totals": "distinct"}
    assert folders.train_evaluate(spark, f"{written}/lines", **settings).collect() == jobs.train_evaluate(spark, sf0001, **settings).collect()
