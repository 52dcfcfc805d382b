"""Edge cases of parsing, cleaning, tokenizing and mail extraction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textbayes.functions import text as T
from textbayes.operators import corpus
from textbayes.operators import mail as M

# line, parsed text, cleaned line, well formed, count-job words
EDGE_LINES = [
    ('spam,"Win CASH now!"', "Win CASH now!", "spam,win cash now", True, ["win", "cash", "now!"]),
    ('ham,"Release 7.3 notes"', "Release 7.3 notes", "ham,release 73 notes", True, ["release", "7.3", "notes"]),
    ('spam,"Hi Jo, act now"', "Hi Jo, act now", "spam,hi jo, act now", False, ["hi", "jo", "", "act", "now"]),
    ('spam,""', "", "spam,", True, []),
    ('spam,"to  the top"', "to  the top", "spam,to  the top", True, ["to", "the", "top"]),
    ('ham,"Graham, hello"', "Graham, hello", "ham,graham, hello", False, ["graham", "", "hello"]),
    ('spammer,"x"', "x", "spammer,x", True, ["x"]),
    ("spam", None, "spam", False, []),
    ("", None, "", False, []),
    ('ham,"x",,', '"x",,', "ham,x,,", True, ["x"]),
    ("spam,", "", "spam,", False, []),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [("f", i, r[0]) for i, r in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_parse_clean_and_flags(edge):
    fields = T.tokenize_fields("line")
    out = edge.select(
        "line_no",
        T.line_text("line").alias("text"),
        T.clean_text("line").alias("cleaned"),
        T.well_formed("line").alias("ok"),
        T.fields_words(fields).alias("words"),
        T.count_job_words("line").alias("kept"),
    ).orderBy("line_no").collect()
    for row, (line, text, cleaned, ok, words) in zip(out, EDGE_LINES):
        assert row["text"] == text, line
        assert row["cleaned"] == cleaned, line
        assert row["ok"] == ok, line
        assert [w for w in row["words"] if w.strip()] == [w for w in words if w], line
        assert row["kept"] == [w for w in words if w], line


def test_a_dot_deletes_only_the_dot(edge):
    usable = corpus.filter_known_labels(edge).filter(F.col("line_no") == 1).first()
    assert usable["text"] == "Release 7.3 notes"
    tokens = edge.sparkSession.range(1).select(T.word_tokens(F.lit(usable["text"]))).first()[0]
    assert tokens == ["release", "73", "notes"]


def test_labels_match_exactly_after_lower_casing(spark):
    rows = [("f", i, line) for i, line in enumerate(
        ['SPAM,"a"', 'Ham,"b"', ' ham,"c"', 'spammer,"d"', 'hammy,"e"', 'spam?,"f"', 'pos,"g"']
    )]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {r["line_no"]: r["label"] for r in corpus.filter_known_labels(df).collect()}
    assert got == {0: "spam", 1: "ham"}
    reasons = df.select("line_no", corpus.quarantine_reason().alias("r")).collect()
    assert {r["line_no"]: r["r"] for r in reasons} == {
        0: None, 1: None, 2: "unknown_label", 3: "unknown_label", 4: "unknown_label",
        5: "unknown_label", 6: "unknown_label",
    }


def test_strip_label_keeps_later_label_text(spark):
    df = spark.createDataFrame([("f", 1, 'ham,"graham, hi"')], "file string, line_no bigint, line string")
    row = corpus.strip_label(df).first()
    assert (row["label"], row["stripped"]) == ("ham", '"graham, hi"')


@pytest.mark.parametrize(
    "text, spaces, blanks_dropped, normalized",
    [
        ("to  the top", ["to", "", "the", "top"], ["to", "the", "top"], ["to", "the", "top"]),
        (" a", ["", "a"], ["a"], ["a"]),
        ("   ", [], [], []),
        ("", [], [], []),
        ("Hi Jo, act now", ["Hi", "Jo,", "act", "now"], ["Hi", "Jo,", "act", "now"], ["hi", "jo", "act", "now"]),
        ("\tx ! y", ["\tx", "!", "y"], ["\tx", "!", "y"], ["\tx", "y"]),
    ],
)
def test_space_tokenizers(spark, text, spaces, blanks_dropped, normalized):
    row = spark.range(1).select(
        T.tokenize_spaces(F.lit(text)).alias("a"),
        T.drop_blank_tokens(T.tokenize_spaces(F.lit(text))).alias("b"),
        T.normalize_tokens(T.tokenize_spaces(F.lit(text))).alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (spaces, blanks_dropped, normalized)


def test_unicode_lower_casing(spark):
    row = spark.range(1).select(T.word_tokens(F.lit("İstanbul ΣΟΦΟΣ ﬁnance"))).first()[0]
    assert row == ["i̇stanbul", "σοφος", "ﬁnance"]


def test_count_job_label_and_words(spark):
    row = spark.range(1).select(
        T.fields_label(T.tokenize_fields(F.lit(""))).alias("l"),
        T.fields_words(T.tokenize_fields(F.lit("spam"))).alias("w"),
    ).first()
    assert row["l"] == "" and row["w"] == []


# raw mail, all Subject: lines, header-only subjects
MAIL_CASES = [
    ("Subject: one\n two\nTo: a\n\nSubject: quoted\n", ["one", "quoted"], ["one two"]),
    ("Subject:\ttab\n\nb", ["tab"], ["tab"]),
    ("Subject: \n\nb", [""], [""]),
    ("To: a\n\nb", [], []),
    ("Subject: crlf\r\n\r\nSubject: q", ["crlf", "q"], ["crlf"]),
    ("subject: lower\n\nSubject: body", ["body"], []),
    ('Subject: say "hi"\r\nSubject: again\n', ['say "hi"', "again"], ['say "hi"', "again"]),
    ("\nSubject: after blank", ["after blank"], []),
    ("Subject: folded\r\n\tmore\r\n\r\n", ["folded"], ["folded\tmore"]),
    ("X: a\rSubject: not at line start\n", [], []),
]


@pytest.mark.parametrize("raw, all_lines, headers", MAIL_CASES)
def test_subject_extraction(spark, raw, all_lines, headers):
    row = spark.range(1).select(
        M.subjects_all_lines(F.lit(raw)).alias("a"), M.subjects_headers_only(F.lit(raw)).alias("h")
    ).first()
    assert row["a"] == all_lines
    assert row["h"] == headers


def test_invalid_utf8_is_replaced(spark):
    # Made-up bytes for the test: a stray 0xFF and a truncated three-byte sequence.
    content = b"Subject: caf\xff \xe2\x82 ok\n\nbody"
    df = spark.createDataFrame([("spam_2/1.ab", bytearray(content))], "path string, content binary")
    row = df.select(M.decoded("content").alias("raw")).first()
    assert row["raw"] == content.decode("utf-8", "replace")


def test_labelled_line_round_trip(spark):
    df = spark.createDataFrame([("spam", 'say "hi", ok')], "label string, subject string")
    line = df.select(T.labelled_line("label", "subject")).first()[0]
    assert line == 'spam,"say ""hi"", ok"'
    back = spark.createDataFrame([(line,)], "line string").select(
        T.line_label("line").alias("l"), F.replace(T.line_text("line"), F.lit('""'), F.lit('"')).alias("t")
    ).first()
    assert (back["l"], back["t"]) == ("spam", 'say "hi", ok')


@pytest.mark.parametrize("raw, all_lines, headers", MAIL_CASES)
def test_header_subjects_from_undecoded_content(spark, raw, all_lines, headers):
    df = spark.createDataFrame([(bytearray(raw.encode()),)], "content binary")
    got = df.select(M.subjects_headers_only_of_content("content")).first()[0]
    assert got == headers
