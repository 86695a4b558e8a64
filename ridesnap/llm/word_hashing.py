"""Vectorised 64-bit hashes of words and of runs of words.

Hashes are polynomials over bytes (or over word hashes) modulo 2**64, taken
from running sums, so a batch of texts costs a few array operations whatever
the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20
_RANDOM = np.random.default_rng(2_000_003)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_RANDOM.integers(1, 1 << 62)) * 2 + 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_POWERS: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK + 1)
        _POWERS[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS[0][:n], _POWERS[1][:n]


def _sums(values: np.ndarray) -> np.ndarray:
    return np.r_[np.uint64(0), np.cumsum(values * _powers(len(values))[0], dtype=np.uint64)]


def _pieces(data: bytes) -> Iterator[np.ndarray]:
    """The bytes of a text in blocks that end between words."""
    codes = np.frombuffer(data, np.uint8)
    at = 0
    while at < len(codes):
        end = at + BLOCK
        while end < len(codes) and not _BLANK[codes[end]]:
            end += 1
        yield codes[at:end]
        at = end


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """Hash of every word of a text, split at spaces and ASCII control blanks."""
    found = []
    for codes in _pieces(text.encode("utf-8", "surrogatepass")):
        inside = np.r_[False, ~_BLANK[codes], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = _sums(_BYTE[_LOWER[codes] if lower else codes])
        found.append(mixed((sums[ends] - sums[starts]) * _powers(len(codes) + 1)[1][starts]
                           + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; none if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _sums(words)
    return mixed((sums[length:] - sums[:n]) * _powers(n)[1] + np.uint64(length))


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased runs of ``length`` words.

    A shorter text is one run; a text without words has none.
    """
    words = word_hashes(text, lower=True)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
