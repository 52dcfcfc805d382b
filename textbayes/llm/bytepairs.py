"""Byte-level BPE: texts to token ids and back, by a given table of merge ranks.

A text is cut into pre-tokens (words with the space before them, numbers,
symbols, white space, English contractions). A pre-token that is a token itself
is done; any other is merged pair by pair, lowest rank first and leftmost among
equals. Bytes are a linked list, and pairs wait in a queue of one bucket for each
rank: a bitmap of two levels tells with two find-first-set steps which bucket
comes next, and pairs that a merge has changed since they were queued are
skipped. Words of usual length share one list and one queue, so that one step
merges a pair in all of them; each long pre-token has its own, in which a merge
costs the same among ten million bytes as among a thousand.

Odd input: a null text is an empty text and has no ids; null ids decode to no
bytes; encoding ignores columns other than the id and the text. Texts of any length are encoded whole: they
are cut only in front of white space, where a pre-token always ends.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import table
from textbayes.llm.wordcodes import pieces

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Encoded pre-tokens that a Python worker remembers; when full, it starts anew.
REMEMBERED = 400_000
# Characters of texts that are encoded together.
TOGETHER = 1 << 22
PIECE_CHARACTERS = 1 << 20
# Pre-tokens of more bytes are merged one by one.
LONG = 64

OTHER, LETTER, NUMBER, SPACE = range(4)
NEXT_PIECE = regex.compile(r"(?<=\S)\s")
# What may follow an apostrophe in a pre-token of its own.
CONTRACTED = ("s", "t", "m", "d", "re", "ve", "ll")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point, whether it is a letter, a number, white space or something else."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, characters):
                kinds[first + run.start() : first + run.end()] = kind
    return kinds


def pretokens(text: str) -> list[str]:
    """``text`` cut into pre-tokens.

    A space belongs to the word, number or symbols behind it. Of a longer run of
    white space in front of them only the last character is cut off.
    """
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    kinds = character_kinds()[points]
    spaces = kinds == SPACE
    begins = np.ones(len(points) + 1, dtype=bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    before_word = np.flatnonzero(spaces[:-1] & ~spaces[1:])
    begins[before_word] = True
    begins[before_word[points[before_word] == 0x20] + 1] = False
    for at in np.flatnonzero((points[:-1] == 0x27) & (kinds[1:] == LETTER) & begins[:-2]).tolist():
        tail = next((tail for tail in CONTRACTED if text.startswith(tail, at + 1)), None)
        if tail:
            begins[at + 1 : at + 1 + len(tail)] = False
            begins[at + 1 + len(tail)] = True
    cuts = np.flatnonzero(begins).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def cut(text: str) -> Iterator[str]:
    """``text`` in pieces of about PIECE_CHARACTERS that end where a pre-token does."""
    begin = 0
    while len(text) - begin > PIECE_CHARACTERS and (end := NEXT_PIECE.search(text, begin + PIECE_CHARACTERS)):
        yield text[begin : end.start()]
        begin = end.start()
    yield text[begin:]


class RankQueue:
    """A set of ranks that finds its smallest one by a bitmap of two levels."""

    def __init__(self, ranks: int):
        self.width = isqrt(ranks) + 1
        self.rows = 0  # bit r: row r has a rank
        self.columns = [0] * self.width

    def add(self, rank: int) -> None:
        row, column = divmod(rank, self.width)
        self.columns[row] |= 1 << column
        self.rows |= 1 << row

    def remove(self, rank: int) -> None:
        row, column = divmod(rank, self.width)
        self.columns[row] &= ~(1 << column)
        if not self.columns[row]:
            self.rows &= ~(1 << row)

    def first(self) -> int:
        """The smallest rank, or -1."""
        if not self.rows:
            return -1
        row = (self.rows & -self.rows).bit_length() - 1
        columns = self.columns[row]
        return row * self.width + (columns & -columns).bit_length() - 1


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts by the ranks of the tokens that pairs merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values(), default=0) + 1
        merges = [
            (left * self.size + right, rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None
        ]
        # Pairs of ids that merge, and into what; the last pair matches nothing.
        self.pairs, self.merged = np.array([*sorted(merges), (np.iinfo(np.int64).max, -1)], dtype=np.int64).T.copy()
        self.bytes = np.array([ranks.get(bytes([value]), -1) for value in range(256)], dtype=np.int64)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.ends = Numbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pairs of ids merge into, or -1."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one pre-token, whose buckets are heaps: the leftmost pair comes first."""
        rank_of, size = self.ranks.get, len(word)
        following, before, pair = list(range(1, size + 2)), list(range(-1, size)), [None] * (size + 1)
        queue, buckets = RankQueue(self.size), defaultdict(list)

        def add(at: int) -> None:
            second = following[at]
            pair[at] = rank = rank_of(word[at : following[second]]) if second < size else None
            if rank is not None:
                heappush(buckets[rank], at)
                queue.add(rank)

        for at in range(size - 1):
            add(at)
        while (rank := queue.first()) >= 0:
            at = heappop(buckets[rank])
            if not buckets[rank]:
                queue.remove(rank)
            if pair[at] == rank:
                gone = following[at]
                following[at] = after = following[gone]
                before[after], pair[gone] = at, None
                add(at)
                if before[at] >= 0:
                    add(before[at])
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at : following[at]]])
            at = following[at]
        return ids

    def merge_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of many pre-tokens in one list and one queue."""
        # A place without id ends every word, and one more stands before the first.
        data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", dtype=np.uint8)
        lengths = np.array([len(word) + 1 for word in words])
        owner = np.repeat(np.arange(-1, len(words)), [1, *lengths])
        ids = self.bytes[data]
        ids[np.cumsum([0, *lengths])] = -1
        following, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        pair = np.append(self.rank_of(ids[:-1], ids[1:]), -1)
        queue, buckets = RankQueue(self.size), defaultdict(list)

        def add(places: np.ndarray) -> None:
            ranks = pair[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                buckets[rank].append(places[a:b])
                queue.add(rank)

        add(np.flatnonzero(pair >= 0))
        while (rank := queue.first()) >= 0:
            queue.remove(rank)
            found = buckets.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[pair[at] == rank]
            if len(at) > 1:
                # Only the leftmost pair of each word: merging it may make a pair of lower rank.
                at.sort()
                again = np.append(False, owner[at[1:]] == owner[at[:-1]])
                if again.any():
                    buckets[rank].append(at[again])
                    queue.add(rank)
                    at = at[~again]
            gone = following[at]
            after = following[gone]
            following[at], before[after], pair[gone], ids[at], ids[gone] = after, at, -1, rank, -1
            left = before[at]
            places = np.concatenate([left, at])
            pair[places] = ranks = self.rank_of(ids[places], ids[np.concatenate([at, after])])
            places = places[ranks >= 0]
            if len(places):
                add(places)
        kept = ids >= 0
        return ids[kept], np.bincount(owner[kept], minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode pre-tokens that were not met before, in the order of their numbers."""
        data = [word.encode("utf-8") for word in words]
        whole = np.array([self.ranks.get(word, -1) for word in data], dtype=np.int64)
        found, counts = [], np.ones(len(data), dtype=np.int64)
        long = [i for i in np.flatnonzero(whole < 0).tolist() if len(data[i]) > LONG]
        short = [i for i in np.flatnonzero(whole < 0).tolist() if len(data[i]) <= LONG]
        found.append((np.flatnonzero(whole >= 0), whole[whole >= 0]))
        if short:
            ids, counts[short] = self.merge_short([data[i] for i in short])
            found.append((np.repeat(short, counts[short]), ids))
        for i in long:
            ids = self.merge_long(data[i])
            counts[i] = len(ids)
            found.append((np.full(len(ids), i), np.array(ids)))
        owners, ids = map(np.concatenate, zip(*found))
        self.ids = np.append(self.ids, ids[np.argsort(owners, kind="stable")].astype(np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of whole texts."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        number, known = self.numbers.__getitem__, len(self.numbers)
        used = [
            np.concatenate([np.fromiter(map(number, words), np.int32, len(words)) for words in map(pretokens, cut(text or ""))])
            for text in texts
        ]
        if len(self.numbers) > known:
            self.learn(list(islice(self.numbers, known, None)))
        return [self.ids_of(words) for words in used]

    def ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of numbered pre-tokens, one behind the other."""
        starts, counts = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(counts)
        return self.ids[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]


def encode(documents: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """(doc_id, ids) of documents (doc_id, text): the token ids of every text.

    With ``decoded`` there is a third column ``data``, the bytes that the ids decode
    to, for checks of the round trip in the same pass. ``ranks`` is sent to every
    executor; its size is that of the tokenizer, whatever the data.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        tokens = tokens_of(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            # Ranges stand for the texts, of which only the lengths are needed here.
            for first, last in pieces(list(map(range, sizes)), TOGETHER):
                found = encoder.encode(batch.column("text")[first:last].to_pylist())
                columns = {
                    "doc_id": batch.column("doc_id")[first:last],
                    "ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found)),
                }
                if decoded:
                    columns["data"] = pa.array([bytes_of(ids, tokens) for ids in found], pa.binary())
                yield pa.record_batch(columns)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>" + ", data binary" * decoded)


def tokens_of(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def bytes_of(ids: np.ndarray | None, tokens: dict[int, bytes]) -> bytes:
    """What token ids stand for."""
    return b"".join(map(tokens.__getitem__, () if ids is None else ids.tolist()))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", data: str = "data") -> DataFrame:
    """``tokens`` with the bytes that its array column ``ids`` stands for as a binary column ``data``."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokens_of(ranks))

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([bytes_of(value, shared.value) for value in batch], dtype=object)

    return tokens.withColumn(data, joined(F.col(ids)))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to.

    ``tokenizer_dir`` holds the rank file; the environment variable TOKENIZER_DIR names it by default.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode(table(spark, tables_dir, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
