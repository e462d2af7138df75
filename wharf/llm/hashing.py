"""Vectorised hashing of texts inside Spark tasks.

Texts are laid end to end in one byte array. One running sum over that array
gives the polynomial hash of any span of bytes in constant time, so words,
q-grams and whole passages are hashed without a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

#: Word bytes: digits, letters and every byte outside ASCII.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


class SpanHasher:
    """Hashes of byte spans of ``data``; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts])

    def grams(self, q: int) -> np.ndarray:
        """The hash of the q bytes from each position on."""
        n = len(self.sums) - q
        return mix((self.sums[q:] - self.sums[:n]) * powers(_INVERSE, n)) if n > 0 else np.zeros(0, np.uint64)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(texts: list[bytes], limit: int = 1 << 20) -> Iterator[slice]:
    """Runs of consecutive texts of about ``limit`` bytes together, so that
    working arrays stay small; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


class Words:
    """The lower-cased words of several texts.

    ``starts`` and ``ends`` are byte positions in the joined texts, ``hashes``
    one value per word, and ``bounds[i]:bounds[i + 1]`` the words of text i,
    which begins at byte ``offsets[i]``.
    """

    def __init__(self, texts: list[bytes]):
        data = LOWER[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(WORD_BYTE[data], prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hasher = SpanHasher(data)
        self.hashes = self.hasher.spans(self.starts, self.ends)
        self.offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n consecutive words, and the bounds of each text's own.
        A text of fewer words, but not none, has one shingle of all of them."""
        counts = np.diff(self.bounds)
        sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], sizes)
        end = np.repeat(self.bounds[1:], sizes)
        total = np.zeros(len(at), np.uint64)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        for j in range(n):
            total = total * np.uint64(_BASE) + np.where(at + j < end, padded[at + j], np.uint64(j + 1))
        return mix(total), bounds


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x
