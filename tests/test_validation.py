"""Backtests, cross-validation, cutoffs and model updates against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_mail import CLEAN, _mail_subjects, _nb_cells, _tables, _tokens, _usable_lines
from textbayes.functions.text import Tokenizer
from textbayes.operators import model as nb
from textbayes.plans import jobs, lines, mail

CELLS = ("tp", "fp", "fn", "tn")


def test_conflicting_labels(spark):
    tables_dir = _tables("sf0.01")
    found = defaultdict(Counter)
    for label, text in [(lab, s) for _, _, lab, s in _mail_subjects(tables_dir)] + _usable_lines(tables_dir):
        if _tokens(text):
            found[" ".join(_tokens(text))][label] += 1
    want = {(w, n["spam"], n["ham"]) for w, n in found.items() if n["spam"] and n["ham"]}
    assert {tuple(r) for r in mail.conflicting_labels(spark, tables_dir).collect()} == want
    assert want


def test_every_cutoff(spark):
    tables_dir = _tables("sf0.01")
    scored = [(round(r["log_odds"], 6), r["label"]) for r in lines.score_documents(spark, tables_dir).collect()]
    curve = sorted(lines.precision_recall_by_cutoff(spark, tables_dir).collect(), key=lambda r: r["cutoff"], reverse=True)
    assert [r["n_flagged"] for r in curve] == sorted({r["n_flagged"] for r in curve})
    assert len(curve) == len({s for s, _ in scored})
    assert (curve[-1]["n_flagged"], curve[-1]["recall"]) == (len(scored), 1.0)
    for r in curve[:: max(1, len(curve) // 50)]:
        flagged = [label for s, label in scored if s >= float(r["cutoff"]) - 1e-9]
        assert (r["n_flagged"], r["tp"]) == (len(flagged), flagged.count("spam"))
        assert r["tp"] + r["fp"] == r["n_flagged"]
        assert r["tp"] + r["fn"] == sum(label == "spam" for _, label in scored)


def test_backtest_by_month(spark):
    tables_dir = _tables("sf0.01")
    arrived = {r["path"]: r["modification_time"] for r in pq.read_table(f"{tables_dir}/mail_files.parquet", columns=["path", "modification_time"]).to_pylist()}
    months = defaultdict(list)
    for path, _, label, subject in _mail_subjects(tables_dir):
        months[arrived[path].date().replace(day=1)].append((label, subject))
    got = {r["month"]: r for r in jobs.backtest_by_month(spark, tables_dir).collect()}
    assert set(got) == set(months)
    past = []
    for month in sorted(months):
        row = got[month]
        assert (row["n_train"], row["n_test"]) == (len(past), len(months[month]))
        if {label for label, text in past if _tokens(text)} == {"spam", "ham"}:
            assert tuple(row[c] for c in CELLS) == _nb_cells(past, months[month])[2:]
        else:
            assert row["tp"] is None and row["accuracy"] is None
        past += months[month]


def _setting_tokens(text: str, strip_commas: bool, keep_empty: bool) -> list[str]:
    text = text.translate(CLEAN).lower()
    pieces = re.split(r"[\x00-\x20]", text.replace(",", "") if strip_commas else text)
    while pieces and not pieces[-1]:
        pieces.pop()
    return pieces if keep_empty else [p for p in pieces if p]


def test_cross_validation_of_all_settings(spark):
    tables_dir = _tables("sf0.001")
    usable = [tuple(r) for r in lines.filter_known_labels(spark, tables_dir).select("file", "line_no", "label", "text").collect()]
    fold = [int(hashlib.md5(f"42:{f}:{n}".encode()).hexdigest()[:8], 16) % 5 for f, n, _, _ in usable]
    got = jobs.cross_validate_settings(spark, tables_dir).collect()
    assert len(got) == 8
    for r in got:
        cells = Counter()
        words = [_setting_tokens(text, r["strip_commas"], r["keep_empty"]) for _, _, _, text in usable]
        for k in range(5):
            count, docs = {"spam": Counter(), "ham": Counter()}, Counter()
            for (_, _, label, _), f, tokens in zip(usable, fold, words):
                if f != k:
                    docs[label] += 1
                    count[label].update(tokens)
            spam, ham = (len(count[c]) if r["totals"] == "distinct" else count[c].total() for c in ("spam", "ham"))
            for (_, _, label, _), f, tokens in zip(usable, fold, words):
                if f == k:
                    odds = math.log(docs["spam"] / docs["ham"])
                    for t in tokens:
                        if count["spam"][t] or count["ham"][t]:
                            odds += math.log((1 + count["spam"][t]) / (2 * spam + ham)) - math.log((1 + count["ham"][t]) / (2 * ham + spam))
                    flagged = round(odds, 9) > 0
                    cells[{(True, True): "tp", (False, True): "fp", (True, False): "fn", (False, False): "tn"}[label == "spam", flagged]] += 1
        assert r["n_scored"] == len(usable)
        assert {c: r[c] for c in CELLS} == {c: cells[c] for c in CELLS}, r


def test_cross_validation_with_a_large_vocabulary(spark, scratch):
    """Made-up lines, some empty, repeated or of unknown words only, give the same report however words are looked up."""
    texts = ["", " ", ",", "hot", "hot  hot, deal", "deal, now", "lunch hot", "lunch", "lunch"]
    rows = [("a.csv", i, f'{"spam" if i % 3 else "ham"},"{texts[i % 9]} {"" if i % 4 else f"w{i}"}"') for i in range(200)]
    rows += [*rows[:20], ("a.csv", 900, ""), ("a.csv", 901, "other,x")]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{scratch}/subject_lines.parquet")
    small = jobs.cross_validate_settings(spark, scratch).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = jobs.cross_validate_settings(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(repr, large)) == sorted(map(repr, small))
    assert {r["n_scored"] for r in small} == {220}


def test_updated_model_equals_one_trained_on_everything(spark, scratch):
    tables_dir = _tables("sf0.001")
    got = jobs.update_model_from_mail(spark, tables_dir, updated_dir=f"{scratch}/updated")
    whole = nb.train(mail.union_corpora(spark, tables_dir))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.vocab.collect()))
    updated = nb.load(spark, f"{scratch}/updated")
    assert sorted(map(tuple, updated.classes.collect())) == sorted(map(tuple, whole.classes.collect()))


def test_empty_tokens_can_count_as_words(spark):
    rows = spark.createDataFrame([(" a  b ",), ("",), ("  ",)], "text string")
    assert [r[0] for r in rows.select(Tokenizer(keep_empty=True).tokens("text")).collect()] == [["", "a", "", "b"], [], []]


def test_classify_a_mail_folder(spark, scratch):
    """Labelled text files and raw mail on disk; all mail here is made up for the test."""
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/a.csv", "w", encoding="utf-8") as fh:
        fh.write('spam,"cheap loans now"\nham,"minutes of the meeting"\nother,"cheap"\nham,"lunch"')
    messages = {
        "inbox/1.a b+c%20": b"From: x\nSubject: cheap loans\n\nbody",
        "inbox/2.ab": b"Subject: the meeting\r\n\r\nSubject: cheap loans",
        "other/deep/3.ab": b"",
        "other/4.ab": b"Subject: lunch \xff\n\n",
        "other/cmds": b"Subject: cheap loans\n\n",
    }
    for path, content in messages.items():
        os.makedirs(os.path.dirname(f"{scratch}/mail/{path}"), exist_ok=True)
        with open(f"{scratch}/mail/{path}", "wb") as fh:
            fh.write(content)
    got = {r["path"]: (r["subject"], r["prediction"]) for r in jobs.classify_mail_folder(spark, f"{scratch}/lines", f"{scratch}/mail").collect()}
    assert got == {
        "inbox/1.a b+c%20": ("cheap loans", "spam"),
        "inbox/2.ab": ("the meeting", "ham"),
        "other/deep/3.ab": ("", "ham"),
        "other/4.ab": ("lunch �", "ham"),
    }
    with open(f"{scratch}/lines/a.csv", "w", encoding="utf-8") as fh:
        fh.write('ham,"lunch"')
    with pytest.raises(nb.EmptyClassError):
        jobs.classify_mail_folder(spark, f"{scratch}/lines", f"{scratch}/mail")
