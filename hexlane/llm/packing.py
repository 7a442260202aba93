"""Pack documents into training sequences of several permitted lengths.

Longer documents are cut at the largest length first. Pieces are dealt at random
into groups of a bounded number, and each group is packed by itself, largest pieces
first: a piece goes to the fullest open sequence that holds it. Where none does, a
new one opens at the length that costs least per token it can hope to hold, given
the pieces that are left. At the end every sequence shrinks to the smallest length
that holds its contents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import uniform, word_count
from hexlane.session import ship_package

#: Pieces that are packed together; a few sequences of each group stay part empty.
GROUP_PIECES = 20_000


def sequence_cost(length: np.ndarray, quadratic_from: float) -> np.ndarray:
    """Cost of a sequence: linear work, plus attention that equals it at ``quadratic_from`` tokens."""
    return length * (1 + length / quadratic_from)


def pack_pieces(sizes: np.ndarray, lengths: np.ndarray, quadratic_from: float = 8192.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the final length of each sequence.

    No size may be above the largest of ``lengths``, which are sorted. Ties go by position.
    """
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    tail = np.r_[np.cumsum(falling[::-1])[::-1], 0]  # tokens from a position on
    costs = sequence_cost(lengths.astype(float), quadratic_from)
    room: list[list[int]] = [[] for _ in range(int(lengths[-1]) + 1)]  # open sequences by free space
    open_rooms = 0  # bit r: some sequence has r free
    used: list[int] = []
    full: list[int] = []
    which, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i, (piece, size) in enumerate(zip(order.tolist(), falling.tolist(), strict=True)):
        fits = open_rooms >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            seq = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            spare = lengths - size
            able = spare >= 0
            first_fit = np.maximum(np.searchsorted(-falling, -spare[able], "left"), i + 1)
            hoped = size + np.minimum(spare[able], tail[first_fit])
            free = int(lengths[able][np.argmin(costs[able] / np.maximum(hoped, 1))])
            seq = len(used)
            used.append(0)
            full.append(free)
        which[piece], offset[piece] = seq, used[seq]
        used[seq] += size
        left = free - size
        room[left].append(seq)
        open_rooms |= 1 << left
    return which, offset, lengths[np.searchsorted(lengths, np.array(used, np.int64))]


def pack_documents(
    docs: DataFrame, lengths: tuple[int, ...] = (512, 1024, 2048, 4096), size: Column | None = None, seed: int = 42
) -> DataFrame:
    """One row for each piece of a document: what it is and where it lies.

    doc_id, ``piece`` (from 0), ``first_token`` (of the document) and ``n_tokens`` name
    the piece; ``sequence_id``, ``sequence_length`` and ``offset`` its place. ``size`` is the
    documents' length in tokens, words of ``text`` by default. Every row is packed,
    repeated ones each by itself; null and empty texts are one piece of no tokens.
    """
    ship_package(docs.sparkSession)
    largest = max(lengths)
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", F.coalesce(word_count(F.col("text")) if size is None else size, F.lit(0)).cast("long").alias("_size"))
    last = F.greatest(F.expr(f"(_size - 1) div {largest}"), F.lit(0))
    pieces = measured.select("doc_id", "_size", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "doc_id", "piece", (F.col("piece") * largest).alias("first_token"),
        F.least(F.lit(largest), F.col("_size") - F.col("piece") * largest).alias("n_tokens"))
    n_pieces = measured.agg(F.sum(last + 1)).first()[0] or 0
    n_groups = max(1, math.ceil(n_pieces / GROUP_PIECES))
    # dealt by place as well as id, so that repeated ids or missing ones don't meet in one group
    group = F.floor(uniform(seed, "doc_id", "piece", F.monotonically_increasing_id()) * n_groups).cast("int")
    allowed = np.array(sorted(lengths), np.int64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close(table: pa.Table) -> Iterator[pa.RecordBatch]:
            table = table.combine_chunks()
            which, offset, final = pack_pieces(table["n_tokens"].to_numpy(), allowed)
            base = table["_group"][0].as_py() << 32
            done = table.drop_columns("_group").append_column("sequence_id", pa.array(which + base))
            yield from done.append_column("sequence_length", pa.array(final[which])).append_column("offset", pa.array(offset)).to_batches()

        for batch in batches:
            groups = batch.column("_group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if held and held[0].column("_group")[0].as_py() != groups[a]:
                    yield from close(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield from close(pa.Table.from_batches(held))

    dealt = pieces.withColumn("_group", group).repartition(n_groups, "_group").sortWithinPartitions("_group", F.desc("n_tokens"), "doc_id", "piece")
    return dealt.mapInArrow(
        packed, f"doc_id {kind}, piece long, first_token long, n_tokens long, sequence_id long, sequence_length long, offset long")
