"""Words of many texts as numpy arrays, for use inside Arrow-batched tasks.

Texts are joined into one byte array and handled a few megabytes at a time, so
the cost per word is a few vectorised operations and memory stays bounded
however long a text is. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i``, in order."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_mask(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    mask = np.zeros(256, dtype=bool)
    mask[list(chars)] = True
    return mask


#: Separators for tokens that ignore ASCII punctuation.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    if lower:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 2 * _SEGMENT), base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        _powers[base] = table
    return table


def hash_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Hash every maximal run of non-separator bytes of each text."""
    lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    between, values = byte_mask(separators), _byte_values(lower)
    hashes, starts, lo = [], [], 0
    while lo < len(joined):
        hi = min(len(joined), lo + _SEGMENT)
        while hi < len(joined) and not between[joined[hi - 1]]:
            ahead = np.flatnonzero(between[joined[hi: hi + 4096]])
            hi = min(len(joined), hi + (int(ahead[0]) + 1 if len(ahead) else 4096))
        part = joined[lo:hi]
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = ~between[part]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[0::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * _power_table(_BASE, len(part))[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(part))[start]))
        starts.append(start + lo)
        lo = hi
    start = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64), np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words; fewer words give none."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k: k + count]
    return mix(total)


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches so that each slice has a few megabytes of text (or one longer text).

    The texts come as UTF-8 bytes; a null text comes as an empty one.
    """
    for batch in batches:
        column = batch.column(text_col).cast(pa.binary())
        texts, lo, size = [], 0, 0
        for i, text in enumerate(column):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES or i == len(column) - 1:
                yield batch.slice(lo, i + 1 - lo), texts
                texts, lo, size = [], i + 1, 0
