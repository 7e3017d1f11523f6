"""Hashed word shingles of many texts at once.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.  Words
and shingles are 64-bit hashes; all steps are NumPy operations over a whole batch.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from tidyledger.llm.arrow_text import joined_bytes

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * _ODD)


@functools.cache
def _byte_values() -> np.ndarray:
    values = constants(256, 1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)

    def run(b: int) -> np.ndarray:
        out = np.full(n, b, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return run(base), run(inverse)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each text."""
    raw, offsets = joined_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~_WHITE[raw]
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    powers, inverses = _powers(1 << max(19, int(len(raw)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[raw] * powers[: len(raw)])])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all ``width``-word shingles in order, repeats included, and their number per text.

    A text of fewer words has its whole word sequence as its one shingle; one
    without words, or a null, has none.
    """
    words, counts = word_hashes(texts)
    if not len(words):
        return words, counts
    made = np.where(counts > 0, np.maximum(1, counts - width + 1), 0)
    first = np.cumsum(counts) - counts
    own = np.repeat(np.arange(len(counts)), made)
    at = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + first[own]
    end = (first + counts)[own]
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(constants(width, 2)):
        there = at + j < end
        total += np.where(there, words[np.minimum(at + j, len(words) - 1)], np.uint64(0)) * (factor | np.uint64(1))
    return mix(total), made


def distinct_per_text(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and their number per text."""
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[end - n : end]) for end, n in zip(ends.tolist(), counts.tolist())]
    return (np.concatenate(sets) if sets else hashes), np.array([len(s) for s in sets], np.int64)
