"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last few bytes rolls over the text; where it is small, a piece ends. Each
piece becomes one character, so a change in the text alters the characters of the pieces
that it touches and leaves the others alone. A fingerprint names its block size, the mean
length of a piece, and holds the characters at that size and at twice that. Two
fingerprints are compared by the edit distance of their characters at a block size that
both have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
#: The block size is the smallest power of two that makes at most this many pieces on average.
PIECES = 64
#: Repetitive texts may end a piece at every other byte; beyond so many pieces their block size doubles.
MOST_PIECES = 4 * PIECES
#: A piece ends after so many block sizes at the latest.
LONGEST_PIECE = 4
#: Bytes that are hashed together, which bounds memory for long texts.
PART_BYTES = 1 << 18

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_random = np.random.default_rng(11)
ROLLING, CONTENT = _random.integers(1, 1 << 32, (2, 256), dtype=np.uint32)
PLACES = _random.integers(0, 1 << 31, 256, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint32(0x9E3779B1)
    return (x ^ (x >> np.uint32(15))) * np.uint32(0x85EBCA77)


def _rolled(data: np.ndarray, edges: np.ndarray, a: int, b: int) -> np.ndarray:
    """Hash of the last bytes at each place from a to b; none reaches into the text before."""
    back = min(a, WINDOW - 1)
    each = np.r_[np.zeros(WINDOW - 1 - back, np.uint32), ROLLING[data[a - back : b]]]
    near = edges[np.searchsorted(edges, a - WINDOW) : np.searchsorted(edges, b)]
    total = each[WINDOW - 1 :].copy()
    for j in range(1, WINDOW):
        earlier = each[WINDOW - 1 - j : len(each) - j] << np.uint32(j)
        outside = (near[:, None] + np.arange(j)).ravel() - a
        earlier[outside[(outside >= 0) & (outside < b - a)]] = 0
        total += earlier
    return _mixed(total)


def _cuts(data: np.ndarray, edges: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Where pieces begin, at a block size of 2 ** ``level`` for each text."""
    size = np.diff(edges)
    most = ((1 << (32 - level)) - 1).astype(np.uint32)
    found = [edges[:-1][size > 0]]
    for a in range(0, len(data), PART_BYTES):
        b = min(a + PART_BYTES, len(data))
        first, last = np.searchsorted(edges, a, "right") - 1, np.searchsorted(edges, b)
        here = np.diff(np.clip(edges[first : last + 1], a, b))
        found.append(a + 1 + np.flatnonzero(_rolled(data, edges, a, b) <= np.repeat(most[first:last], here)))
    start = np.unique(np.concatenate(found))
    start = start[start < len(data)]
    longest = LONGEST_PIECE << level[np.searchsorted(edges, start, "right") - 1]
    more = (np.diff(np.r_[start, len(data)]) - 1) // longest
    nth = np.arange(len(start) + int(more.sum())) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    return np.repeat(start, more + 1) + nth * np.repeat(longest, more + 1)


def _characters(data: np.ndarray, start: np.ndarray) -> bytes:
    """One character for the content of each piece."""
    total = np.zeros(len(start), np.uint32)
    for a in range(0, len(data), PART_BYTES):
        b = min(a + PART_BYTES, len(data))
        first, last = np.searchsorted(start, a, "right") - 1, np.searchsorted(start, b)
        here = np.maximum(start[first:last], a) - a
        place = np.arange(a, b) - np.repeat(start[first:last], np.diff(np.r_[here, b - a]))
        total[first:last] += np.add.reduceat(CONTENT[data[a:b]] * PLACES[place & 255], here, dtype=np.uint32)
    return ALPHABET[_mixed(total) >> np.uint32(26)].tobytes()


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text of a string or binary array, as block size, characters, characters at twice that size."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8)[edges[0] : edges[-1]] if content else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    level = np.ceil(np.log2(np.maximum(np.diff(edges) / PIECES, 1))).astype(np.int64)
    while True:
        start = _cuts(data, edges, level)
        bounds = np.searchsorted(start, edges)
        crowded = (np.diff(bounds) > MOST_PIECES) & (level < 31)
        if not crowded.any():
            break
        level = level + crowded
    coarse = _cuts(data, edges, np.minimum(level + 1, 32))
    fine_text, coarse_text = _characters(data, start).decode(), _characters(data, coarse).decode()
    fine_at, coarse_at = bounds.tolist(), np.searchsorted(coarse, edges).tolist()
    return [
        f"{1 << n}:{fine_text[a:b]}:{coarse_text[c:d]}"
        for n, a, b, c, d in zip(level.tolist(), fine_at, fine_at[1:], coarse_at, coarse_at[1:], strict=False)
    ]


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column. A null text counts as empty; equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.string())

    return hashed(F.col(text) if isinstance(text, str) else text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 for equal ones.

    1 less the share of characters that an edit changes. Texts of such different lengths
    that no block size is common have 0. Unrelated long texts come to about 0.1 by chance.
    """
    a, b = (F.split(F.col(x) if isinstance(x, str) else x, ":") for x in (a, b))
    size_a, size_b = a[0].cast("long"), b[0].cast("long")
    alike = lambda x, y: 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))
    return (
        F.when(size_a == size_b, alike(a[1], b[1]))
        .when(size_a == 2 * size_b, alike(a[1], b[2]))
        .when(2 * size_a == size_b, alike(a[2], b[1]))
        .when(size_a.isNotNull() & size_b.isNotNull(), F.lit(0.0))
    )
