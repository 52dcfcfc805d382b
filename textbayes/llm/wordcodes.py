"""Words of many texts at once, as 64-bit codes in numpy arrays.

Both word rules of this package can be decided byte by byte in UTF-8, because
every byte of a character beyond ASCII is at least 0x80:

- ``SPACE_WORDS``: runs of anything but space and U+0009 to U+000D;
- ``LETTER_WORDS``: runs of 0-9, a-z and everything beyond ASCII.

A word's code is a polynomial hash of its bytes modulo 2**64 with random byte
values, so two given words share a code with a chance of about 2**-60. Codes
depend on the bytes alone: every task, run and machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE_WORDS = np.ones(256, dtype=bool)
SPACE_WORDS[[0x20, *range(0x09, 0x0E)]] = False
LETTER_WORDS = np.zeros(256, dtype=bool)
LETTER_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Texts are joined into pieces of about this many bytes, so that working memory
# stays bounded; a single longer text is a piece of its own.
PIECE_BYTES = 1 << 21


@dataclass
class Words:
    """Words of some texts: text ``i`` owns ``codes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte offsets in ``data``, the joined lower-cased texts.
    """

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of the hash factor and of its inverse, grown when a longer piece arrives."""

    up = _powers(_FACTOR, 1 << 16)
    down = _powers(_INVERSE, 1 << 16)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_FACTOR, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up, cls.down


def words_of(texts: Sequence[str | None], kind: np.ndarray = SPACE_WORDS, codes: bool = True) -> Words:
    """The lower-cased (A-Z only) words of ``texts``; a null text has none."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = LOWER[np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64)
    if not codes:
        return Words(np.empty(0, np.uint64), bounds, starts, ends, data)
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * down[starts]), bounds, starts, ends, data)


def pieces(texts: Sequence[str | None], most: int = PIECE_BYTES):
    """Index ranges (first, last + 1) of consecutive texts of about ``most`` characters together."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, code) of every run of ``size`` words inside one text, in order.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle.
    """
    counts = np.diff(words.bounds)
    codes = words.codes
    n = max(len(codes) - size + 1, 0)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_FACTOR) + codes[k : k + n]
    owners = words.owners()
    whole = owners[:n] == owners[size - 1 : size - 1 + n]
    found, values = owners[:n][whole], mix(rolled[whole])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] = extra[has] * np.uint64(_FACTOR) + codes[words.bounds[short[has]] + k]
        # The length tells a short sequence from a full shingle.
        extra = mix(extra + counts[short].astype(np.uint64) * _MIX)
        found, values = np.concatenate([found, short]), np.concatenate([values, extra])
        order = np.argsort(found, kind="stable")
        found, values = found[order], values[order]
    return found, values


def pack(values: np.ndarray) -> bytes:
    """Differences of sorted codes with equal bytes side by side, which compress better."""
    steps = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def cuts_of(sorted_codes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of codes begins in a sorted array."""
    step = (1 << 64) // ranges
    return np.append(np.searchsorted(sorted_codes, np.arange(ranges, dtype=np.uint64) * np.uint64(step)), len(sorted_codes))
