"""Texts of an Arrow batch as numpy arrays of words, for work inside tasks.

A batch may hold megabytes of text, so callers go through it in slices of
bounded size. Words are runs of ASCII digits, letters and of characters
beyond ASCII. Each word is a 64-bit hash of its lower-case bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BYTE = np.array([b if chr(b).isalnum() and b < 128 or b >= 128 else 0 for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(sizes: pa.Array, most: int, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to about ``most`` each, or one larger row. Null counts as nothing."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + most, side="right"))
        stop = max(start + 1, min(stop, start + max_rows))
        yield start, stop
        start = stop


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``max_bytes`` of text each, or one longer text."""
    return ranges(pc.binary_length(texts), max_bytes, max_rows)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts one after the other, and where each text starts, with the end of the last."""
    plain = pc.fill_null(texts, "").cast(pa.large_string())
    joined = b"".join(plain.cast(pa.large_binary()).to_pylist())
    lengths = pc.binary_length(plain).to_numpy(zero_copy_only=False)
    return np.frombuffer(joined, dtype=np.uint8), np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)


def word_hashes(texts: pa.Array, prefixes: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start, with the end of the last.

    With ``prefixes``, there is a row of hashes for whole words and one for each
    length in bytes, of the words' first bytes. Null texts have no words.
    """
    data, offsets = bytes_and_offsets(pc.utf8_lower(texts))
    n = len(data)
    if not n:
        return np.empty((1 + len(prefixes), 0) if prefixes else 0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:-1] = _WORD_BYTE[data] > 0
    first_of_text = np.zeros(n + 1, dtype=bool)
    first_of_text[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (first_of_text[:-1] | ~np.concatenate(([False], inside[: n - 1]))))
    ends = np.flatnonzero(inside[:-1] & (first_of_text[1:] | ~inside[1:])) + 1
    # A word's hash is its part of a polynomial over the whole slice, moved back to the slice's start.
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)[starts]
    at = np.searchsorted(starts, offsets)
    if not prefixes:
        return mix((sums[ends] - sums[starts]) * inverse), at
    rows = [mix((sums[np.minimum(ends, starts + (length or n))] - sums[starts]) * inverse) for length in (0, *prefixes)]
    return np.stack(rows), at


def shingle_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words, and where each text's shingles start, with the end of the last."""
    words, at = word_hashes(texts)
    counts = np.maximum(np.diff(at) - (k - 1), 0)
    starts = np.concatenate(([0], np.cumsum(counts)))
    joined = np.zeros(max(len(words) - k + 1, 0), dtype=np.uint64)
    for j in range(k):
        joined = joined * np.uint64(_BASE) + words[j : j + len(joined)]
    where = np.arange(starts[-1]) - np.repeat(starts[:-1] - at[:-1], counts)
    return mix(joined[where]), starts
