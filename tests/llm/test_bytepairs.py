"""Byte-pair encoding against a public library, on made-up merge tables and on a real one."""

import hashlib
import os
import random

import pytest
import regex
import tiktoken

from textbayes.llm import bytepairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def ranks():
    return bytepairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANKS_FILE))


def made_up_ranks(seed):
    """All bytes and random strings of a and b in random order: many merges lead to lower ranks."""
    rng = random.Random(seed)
    longer = {"".join(rng.choice("ab") for _ in range(rng.randint(2, 6))).encode() for _ in range(60)}
    return {token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *rng.sample(sorted(longer), len(longer))])}


def test_pretokens_are_those_of_the_pattern():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("''  \n\tstmdrevlaé1²٣.\"!\x1c\x85　\0") for _ in range(rng.randint(0, 12)))
        assert bytepairs.pretokens(text) == regex.findall(PATTERN, text)


@pytest.mark.parametrize("seed", range(20))
def test_any_merge_table(seed):
    ranks, rng = made_up_ranks(seed), random.Random(seed)
    texts = ["".join(rng.choice("aaab b") for _ in range(rng.randint(0, 300))) for _ in range(200)]
    encoder, plain = bytepairs.Encoder(ranks), library(ranks)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [plain.encode_ordinary(text) for text in texts]


def test_long_pretokens_and_texts(ranks, monkeypatch):
    monkeypatch.setattr(bytepairs, "PIECE_CHARACTERS", 1000)
    monkeypatch.setattr(bytepairs, "REMEMBERED", 50)
    rng = random.Random(5)
    texts = ["a" * 20_001, "".join(rng.choice("etaonshrdé") for _ in range(50_000)), "one  two's\n\n three " * 2000, " " * 5000 + "x", ""]
    encoder, plain = bytepairs.Encoder(ranks), library(ranks)
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [plain.encode_ordinary(text) for text in texts]


def test_round_trip_through_columns(spark, ranks, texts, monkeypatch):
    monkeypatch.setattr(bytepairs, "TOGETHER", 3000)
    rows = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id bigint, text string, ids int").repartition(3)
    found = bytepairs.decode(bytepairs.encode(rows, ranks, decoded=True), ranks, data="again").collect()
    plain = library(ranks)
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text) and bytes(row.data) == bytes(row.again) == text.encode()


def test_null_ids_have_no_bytes(spark, ranks):
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [bytes(row.data) for row in bytepairs.decode(rows, ranks).collect()] == [b"", b""]


def test_documents(spark, ranks, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    plain = library(ranks)
    expected = set()
    for row in documents.collect():
        ids = plain.encode_ordinary(row.text or "")
        digest = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (row.text or "").encode())]
        expected.add((row.doc_id, len(ids), *digest))
    assert set(map(tuple, bytepairs.document_tokens(spark, str(tmp_path)).collect())) == expected


def test_empty_table(spark, no_documents, ranks):
    assert bytepairs.encode(no_documents, ranks).count() == 0
