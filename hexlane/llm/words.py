"""Words of Arrow batches of texts as NumPy arrays, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text that are looked at together; a longer text is cut at white space.
PART_BYTES = 1 << 18


@dataclass
class Part:
    """Some words of a batch: their bytes, spans, and the batch's row that each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        length = self.ends - self.starts
        at = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        letters = self.data[at + np.repeat(self.starts, length)].astype(np.uint64) + np.uint64(1)
        mixed = letters * POWERS[at % len(POWERS)]
        summed = np.add.reduceat(mixed, np.cumsum(length) - length)
        return (summed ^ (summed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


POWERS = np.random.default_rng(7).integers(1, 1 << 63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _cut(data: np.ndarray, start: int, end: int) -> Iterator[int]:
    """Where parts of a text begin: its start, and white space after each full part."""
    yield start
    at = start + PART_BYTES
    while at < end:
        gaps = np.flatnonzero(IS_SPACE[data[at : min(end, at + PART_BYTES)]])
        if len(gaps):
            yield at + int(gaps[0])
            at += int(gaps[0])
        at += PART_BYTES


def parts(texts: pa.Array) -> Iterator[Part]:
    """All words of a binary or string column; null texts have none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    if content is None or not len(texts):
        return
    edge = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8)
    cuts = [(at, row) for row in range(len(texts)) for at in _cut(data, int(edge[row]), int(edge[row + 1]))]
    start, row = np.array([*cuts, (int(edge[-1]), len(texts))], np.int64).T
    first = 0
    while first < len(start) - 1:
        last = max(first + 1, int(np.searchsorted(start, start[first] + PART_BYTES, "right")) - 1)
        last = min(last, len(start) - 1)
        piece = data[start[first] : start[last]]
        begin = np.zeros(len(piece) + 1, bool)
        begin[start[first:last] - start[first]] = True
        word = np.r_[~IS_SPACE[piece], False]
        before = np.r_[False, word[:-1]] & ~begin
        starts = np.flatnonzero(word & ~before)
        begin[-1] = True
        after = ~word[1:] | begin[1:]
        ends = np.flatnonzero(word[:-1] & after) + 1
        if len(starts):
            owner = row[first:last][np.searchsorted(start[first:last] - start[first], starts, "right") - 1]
            yield Part(piece, starts, ends, owner)
        first = last
