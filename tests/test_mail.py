"""Mail queries checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from textbayes.plans import jobs, mail


def _tables(name: str):
    return os.path.join(data_root(), name)


def _python_mail(tables_dir: str):
    folders = {r["folder"]: r["label"] for r in pq.read_table(f"{tables_dir}/mail_folders.parquet").to_pylist()}
    out = []
    for r in pq.read_table(f"{tables_dir}/mail_files.parquet").to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        if not name[:1].isdigit() or not name[:1].isascii():
            continue
        folder = r["path"].split("/", 1)[0]
        out.append((r["path"], folder, folders.get(folder), r["content"]))
    return out


def _all_subjects(raw: str):
    found = []
    for line in raw.split("\n"):
        if line.startswith("Subject:"):
            rest = line[len("Subject:"):]
            if rest[:1] in (" ", "\t"):
                rest = rest[1:]
            found.append(rest.split("\r", 1)[0])
    return found


def _header_subjects(raw: str):
    header = []
    for line in raw.split("\n"):
        if (line[:-1] if line.endswith("\r") else line) == "":
            break
        header.append(line)
    joined = []
    for line in header:
        if line[:1] in (" ", "\t") and joined:
            prev = joined[-1]
            joined[-1] = (prev[:-1] if prev.endswith("\r") else prev) + line
        else:
            joined.append(line)
    return _all_subjects("\n".join(joined))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_extract_subjects(spark, dataset):
    tables_dir = _tables(dataset)
    want = []
    for path, _, label, content in _python_mail(tables_dir):
        for i, s in enumerate(_all_subjects(content.decode("utf-8", "replace")), 1):
            want.append((path, label, i, s))
    got = [tuple(r) for r in mail.extract_subjects(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_headers_only_corpus(spark, dataset):
    tables_dir = _tables(dataset)
    want = []
    for path, _, label, content in _python_mail(tables_dir):
        if label in ("spam", "ham"):
            for s in _header_subjects(content.decode("utf-8", "replace")):
                want.append((path, label, s))
    want.sort(key=lambda r: (r[0].encode(), r[2].encode()))
    got = jobs.prepare_subject_corpus_headers_only(spark, tables_dir).orderBy("position").collect()
    assert [(r["path"], r["label"], r["subject"]) for r in got] == want
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    for r in got:
        assert r["line"] == r["label"] + ',"' + r["subject"].replace('"', '""') + '"'


def test_profile_counts(spark):
    tables_dir = _tables("sf0.01")
    rows = {r["folder"]: r for r in mail.subject_extraction_profile(spark, tables_dir).collect()}
    by_folder = {}
    for _, folder, _, content in _python_mail(tables_dir):
        subjects = _all_subjects(content.decode("utf-8", "replace"))
        try:
            content.decode("utf-8")
            invalid = 0
        except UnicodeDecodeError:
            invalid = 1
        f = by_folder.setdefault(folder, [0] * 7)
        for i, v in enumerate([1, len(subjects), len(subjects) == 0, len(subjects) >= 2,
                               subjects.count(""), invalid, b"\r\n" in content]):
            f[i] += int(v)
    for folder, f in by_folder.items():
        r = rows[folder]
        assert [r["n_files"], r["n_subjects"], r["n_without"], r["n_several"], r["n_empty"],
                r["n_invalid"], r["n_crlf"]] == f


def test_sorted_subjects_use_binary_order(spark):
    tables_dir = _tables("sf0.01")
    got = mail.sort_subjects(spark, tables_dir).orderBy("position").collect()
    keys = [(r["path"].encode(), r["subject"].encode()) for r in got]
    assert keys == sorted(keys)
    assert all(r["label"] is not None for r in got)


def test_labelled_csv_round_trip(spark, scratch):
    tables_dir = _tables("sf0.01")
    lines = sorted(r["line"] for r in jobs.write_labelled_csv(spark, tables_dir, scratch + "/csv").collect())
    want = sorted(
        r["label"] + ',"' + r["subject"].replace('"', '""') + '"'
        for r in mail.sort_subjects(spark, tables_dir).collect()
    )
    assert lines == want


def test_inbox_scores_every_inbox_file(spark, scratch):
    tables_dir = _tables("sf0.01")
    model_dir = scratch + "/model"
    jobs.train_model(spark, tables_dir, model_dir)
    scored = jobs.score_inbox_batch(spark, tables_dir, model_dir, scratch + "/pred").collect()
    inbox = [p for p, folder, _, _ in _python_mail(tables_dir) if folder == "inbox"]
    assert sorted(r["path"] for r in scored) == sorted(inbox)
    for r in scored:
        assert r["prediction"] == ("spam" if round(r["log_odds"], 9) > 0 else "ham")


def test_duplicate_deliveries(spark):
    tables_dir = _tables("sf0.01")
    by_digest = {}
    for path, folder, label, _ in _python_mail(tables_dir):
        by_digest.setdefault(path.rsplit(".", 1)[-1], []).append((path, folder, label))
    want = sorted(
        (d, p, f, lab, len(v), len({x[2] or "" for x in v}))
        for d, v in by_digest.items() if len(v) > 1 for p, f, lab in v
    )
    got = sorted(tuple(r) for r in mail.duplicate_deliveries(spark, tables_dir).collect())
    assert got == want


def test_per_folder_cells_add_up(spark):
    tables_dir = _tables("sf0.01")
    folders = jobs.evaluate_by_folder(spark, tables_dir).collect()
    total = jobs.evaluate_on_mail(spark, tables_dir).first()
    for cell in ("tp", "fp", "fn", "tn", "n_test"):
        assert sum(r[cell] for r in folders) == total[cell]


# ---------------------------------------------------------------- brute-force Naive Bayes

CLEAN = str.maketrans("", "", "#;\"'!.")


def _tokens(text: str):
    return [t for t in re.split(r"[\x00-\x20]+", text.translate(CLEAN).lower()) if t]


def _in_train(key: str, seed: int = 42, pct: int = 70) -> bool:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100 < pct


def _nb_cells(train, test):
    """train, test: lists of (label, text). Returns (n_train_spam, n_train_ham, tp, fp, fn, tn)."""
    cnt = {"spam": {}, "ham": {}}
    docs = {"spam": 0, "ham": 0}
    for label, text in train:
        docs[label] += 1
        for t in _tokens(text):
            cnt[label][t] = cnt[label].get(t, 0) + 1
    ts, th = sum(cnt["spam"].values()), sum(cnt["ham"].values())
    vocab = set(cnt["spam"]) | set(cnt["ham"])
    n = docs["spam"] + docs["ham"]
    cells = {"tp": 0, "fp": 0, "fn": 0, "tn": 0}
    for label, text in test:
        lo = math.log(docs["spam"] / n) - math.log(docs["ham"] / n)
        for t in _tokens(text):
            if t in vocab:
                lo += math.log((1 + cnt["spam"].get(t, 0)) / (2 * ts + th))
                lo -= math.log((1 + cnt["ham"].get(t, 0)) / (2 * th + ts))
        pred = "spam" if round(lo, 9) > 0 else "ham"
        cells[{("spam", "spam"): "tp", ("ham", "spam"): "fp", ("spam", "ham"): "fn", ("ham", "ham"): "tn"}[(label, pred)]] += 1
    return docs["spam"], docs["ham"], cells["tp"], cells["fp"], cells["fn"], cells["tn"]


def _mail_subjects(tables_dir):
    out = []
    for path, _, label, content in _python_mail(tables_dir):
        if label in ("spam", "ham"):
            for i, s in enumerate(_all_subjects(content.decode("utf-8", "replace")), 1):
                out.append((path, i, label, s))
    return out


def _report_tuple(row):
    return (row["n_train_spam"], row["n_train_ham"], row["tp"], row["fp"], row["fn"], row["tn"])


def test_train_evaluate_from_mail_brute_force(spark):
    tables_dir = _tables("sf0.01")
    rows = _mail_subjects(tables_dir)
    train = [(lab, s) for p, o, lab, s in rows if _in_train(f"{p}:{o}")]
    test = [(lab, s) for p, o, lab, s in rows if not _in_train(f"{p}:{o}")]
    got = jobs.train_evaluate_from_mail(spark, tables_dir).first()
    assert _report_tuple(got) == _nb_cells(train, test)
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))


def _usable_lines(tables_dir):
    out = []
    for r in pq.read_table(f"{tables_dir}/subject_lines.parquet").to_pylist():
        line = r["line"]
        if "," not in line:
            continue
        label, rest = line.split(",", 1)
        if label.lower() not in ("spam", "ham"):
            continue
        if len(rest) >= 2 and rest.startswith('"') and rest.endswith('"'):
            rest = rest[1:-1]
        out.append((label.lower(), rest))
    return out


def test_evaluate_on_mail_brute_force(spark):
    tables_dir = _tables("sf0.01")
    train = _usable_lines(tables_dir)
    test = [(lab, s) for _, _, lab, s in _mail_subjects(tables_dir)]
    got = jobs.evaluate_on_mail(spark, tables_dir).first()
    assert _report_tuple(got) == _nb_cells(train, test)


def test_scan_mail_folders_brute_force(spark):
    tables_dir = _tables("odd")
    want = sorted((p, f, lab, c.decode("utf-8", "replace")) for p, f, lab, c in _python_mail(tables_dir))
    got = sorted(
        (r["path"], r["folder"], r["label"], r["raw"])
        for r in mail.scan_mail_folders(spark, tables_dir).collect()
    )
    assert got == want


def test_full_corpus_export(spark, scratch):
    tables_dir = _tables("sf0.01")
    want = sorted(
        ((p.encode(), s.encode()), lab) for p, _, lab, s in _mail_subjects(tables_dir)
    )
    got = jobs.prepare_subject_corpus(spark, tables_dir, scratch + "/corpus").orderBy("position").collect()
    assert [((r["path"].encode(), r["subject"].encode()), r["label"]) for r in got] == want
    written = sorted(r["value"] for r in spark.read.text(scratch + "/corpus").collect())
    assert written == sorted(r["line"] for r in got)


def test_unseeded_split_changes_and_keeps_all_rows(spark):
    tables_dir = _tables("sf0.001")
    a = jobs.train_evaluate_unseeded_split(spark, tables_dir).first()
    b = jobs.train_evaluate_unseeded_split(spark, tables_dir).first()
    n = len(_usable_lines(tables_dir))
    assert a["n_train"] + a["n_test"] == n == b["n_train"] + b["n_test"]
    assert a["seed"] != b["seed"]


def test_decoding_only_headers_equals_full_decoding(spark):
    """Cutting the header before decoding finds the same subjects (odd tables:
    invalid UTF-8, CR LF, long files)."""
    from pyspark.sql import functions as F

    from textbayes.operators import mail as M

    tables_dir = _tables("odd")
    rows = mail.mail_rows(spark, tables_dir, decode=False).select(
        "path",
        M.subjects_headers_only(M.decoded("content")).alias("full"),
        M.subjects_headers_only_of_content("content").alias("prefix"),
    )
    assert rows.filter(F.col("full") != F.col("prefix")).count() == 0
    assert rows.count() == len(_python_mail(tables_dir))


def test_subject_lines_of_undecoded_mail(spark):
    """Searching bytes finds what searching the decoded text finds; the mail is made up."""
    from textbayes.operators import mail as M

    contents = [
        b"Subject: one\n two\n\nSubject: quoted", b"Subject:\ttab\r\nsubject: no\r\n", b"x\nSubject:  two spaces\rrest\n", b"",
        b"Subject: \xff\xfe bad \xe2\x82\nSubject:\xc3", b"Subject:Subject: twice\nSubject:\nSubject:", b"\nSubject: x\n" * 50, b"a\xffSubject: no", None,
    ]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "k int, content binary")
    for row in rows.select(
        "k", M.subjects_all_lines_of_content("content").alias("bytes"), M.subjects_all_lines(M.decoded("content")).alias("text")
    ).collect():
        assert row.bytes == row.text, contents[row.k]
