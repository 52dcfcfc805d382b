"""Streaming jobs: stopped and restarted between arrivals, each row counted once."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from textbayes.streaming import jobs as stream

LINES = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _drop(folder: str, name: str, rows) -> None:
    table = pa.Table.from_pylist(
        [{"file": f, "line_no": n, "line": line} for f, n, line in rows], schema=LINES
    )
    pq.write_table(table, os.path.join(folder, name))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_word_counts_survive_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _drop(landing, "a.parquet", [("f", 1, 'spam,"Win win"'), ("f", 2, 'ham,"win lunch"')])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    _drop(landing, "b.parquet", [("f", 3, 'other,"lunch"'), ("f", 4, "")])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    got = {r["word"]: r["cnt"] for r in stream.latest_counts(spark, out, ["word"], "word string, cnt bigint").collect()}
    assert got == {"win": 3, "lunch": 2}


def test_class_word_counts_skip_unusable_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _drop(landing, "a.parquet", [("f", 1, 'SPAM,"Win win"'), ("f", 2, 'spammer,"win"')])
    _run(stream.class_word_count_stream(spark, landing, out, ckpt))
    _drop(landing, "b.parquet", [("f", 3, 'ham,"win"')])
    _run(stream.class_word_count_stream(spark, landing, out, ckpt))
    got = stream.latest_counts(spark, out, ["label", "word"], "label string, word string, cnt bigint")
    assert sorted(tuple(r) for r in got.collect()) == [("ham", "win", 1), ("spam", "win", 2)]


MAIL = pa.schema([
    ("path", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
    ("length", pa.int64()), ("content", pa.binary()),
])


def test_mail_ingest_is_exactly_once(spark, scratch):
    import datetime as dt

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    folders = spark.createDataFrame(
        [("spam_2", "spam", "x"), ("inbox", None, "y")], "folder string, label string, description string"
    )
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def drop(name, rows):
        table = pa.Table.from_pylist(
            [{"path": p, "modification_time": t, "length": len(c), "content": c} for p, t, c in rows],
            schema=MAIL,
        )
        pq.write_table(table, os.path.join(landing, name))

    # Made-up messages for the test; the second arrives late with an older time.
    drop("a.parquet", [("spam_2/00001.aa", t0, b"Subject: one\n\nSubject: two"), ("spam_2/cmds", t0, b"Subject: no")])
    for _ in range(2):
        q = stream.ingest_mail_stream(spark, landing, folders, out, ckpt)
        q.awaitTermination()
    drop("b.parquet", [("spam_2/00002.bb", t0 - dt.timedelta(days=30), b"Subject: late"),
                       ("inbox/00001.cc", t0, b"Subject: unlabelled")])
    stream.ingest_mail_stream(spark, landing, folders, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("path", "ord", "subject").orderBy("path", "ord").collect()
    assert [tuple(r) for r in got] == [
        ("spam_2/00001.aa", 1, "one"), ("spam_2/00001.aa", 2, "two"), ("spam_2/00002.bb", 1, "late")
    ]
    assert spark.read.parquet(out).filter(F.col("label") != "spam").count() == 0


def _forget_last_commit(ckpt: str) -> None:
    """Make the checkpoint look as if the job died after writing its last
    batch's output but before recording that the batch was done."""
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batch_does_not_double_count(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _drop(landing, "a.parquet", [("f", 1, 'spam,"Win win"')])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    _drop(landing, "b.parquet", [("f", 2, 'ham,"win lunch"')])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    _forget_last_commit(ckpt)
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    got = {r["word"]: r["cnt"] for r in stream.latest_counts(spark, out, ["word"], "word string, cnt bigint").collect()}
    assert got == {"win": 3, "lunch": 1}


def test_replayed_ingest_batch_adds_no_rows(spark, scratch):
    import datetime as dt

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    folders = spark.createDataFrame([("spam_2", "spam", "x")], "folder string, label string, description string")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up message for the test.
    table = pa.Table.from_pylist(
        [{"path": "spam_2/00001.aa", "modification_time": t0, "length": 12, "content": b"Subject: one"}],
        schema=MAIL,
    )
    pq.write_table(table, os.path.join(landing, "a.parquet"))
    stream.ingest_mail_stream(spark, landing, folders, out, ckpt).awaitTermination()
    _forget_last_commit(ckpt)
    stream.ingest_mail_stream(spark, landing, folders, out, ckpt).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).select("path", "ord", "subject").collect()] == [
        ("spam_2/00001.aa", 1, "one")
    ]


def test_compacted_counts_equal_the_full_history(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt, snaps = (os.path.join(scratch, x) for x in ("out", "ckpt", "snapshots"))
    schema = "word string, cnt bigint"
    _drop(landing, "a.parquet", [("f", 1, 'spam,"win win"')])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    assert stream.compact_counts(spark, out, snaps, ["word"], schema) == 0
    _drop(landing, "b.parquet", [("f", 2, 'ham,"win lunch"')])
    _run(stream.word_count_stream(spark, landing, out, ckpt))
    full = sorted(tuple(r) for r in stream.latest_counts(spark, out, ["word"], schema).collect())
    with_snapshot = stream.latest_counts(spark, out, ["word"], schema, snaps)
    assert sorted(tuple(r) for r in with_snapshot.collect()) == full == [("lunch", 1), ("win", 3)]
    assert stream.compact_counts(spark, out, snaps, ["word"], schema) == 1
    again = stream.latest_counts(spark, out, ["word"], schema, snaps)
    assert sorted(tuple(r) for r in again.collect()) == full
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "(batch_id#" in plan
