"""Words of many texts at once, as 64-bit names computed on byte arrays without a loop."""

from __future__ import annotations

import string
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from eventlake.llm.text_batches import joined

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[list(string.ascii_uppercase.encode())] = list(string.ascii_lowercase.encode())


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240102).integers(0, 1 << 64, 256, np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts, in order."""

    raw: np.ndarray  # the bytes of all texts, A-Z in lower case
    text: np.ndarray  # the number of each word's text
    begin: np.ndarray
    end: np.ndarray
    name: np.ndarray  # equal for equal words, unsigned 64 bits
    first: np.ndarray  # n + 1 positions: where each text's words begin in these arrays


def words_of(texts: pa.Array, gaps: bytes = WHITE_SPACE) -> Words:
    """The runs of bytes that are not in ``gaps``, never across texts; a null text has none."""
    raw, offsets = joined(texts)
    raw = _LOWER[raw]
    is_gap = np.zeros(256, bool)
    is_gap[list(gaps)] = True
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~is_gap[raw]
    edges = np.zeros(len(raw) + 1, bool)
    edges[offsets] = True
    begin = np.flatnonzero(inside[1:] & (edges | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edges | ~inside[1:]))
    size = 1 << max(20, int(len(raw)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values()[raw] * powers[: len(raw)], out=sums[1:])
    name = mixed((sums[end] - sums[begin]) * inverse[begin])
    first = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(raw, text, begin, end, name, first)


def sequence_names(words: Words, length: int, last: np.ndarray) -> np.ndarray:
    """A name for the ``length`` words from each word on, or for those up to ``last`` if fewer.

    ``last`` has, for each word, the position after the last word that its sequence may hold.
    """
    total = np.zeros(len(words.name), np.uint64)
    at = np.arange(len(words.name))
    for step in range(length):
        there = at[: len(at) - step][at[: len(at) - step] + step < last[: len(at) - step]]
        weight = np.uint64(pow(_BASE, 2 * step + 3, 1 << 64))
        total[there] += words.name[there + step] * weight
    return mixed(total)
