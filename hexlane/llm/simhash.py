"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``. By the pigeonhole principle such a pair agrees on some choice of
blocks: with three blocks more than ``max_bits``, at least three are equal. Equal
fingerprints collapse first. The distinct ones are joined on every choice of three
blocks, and the Hamming distance of those that meet is verified there, emitting one
link per fingerprint instead of all pairs. Linked fingerprints then form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexlane.operators.components import connected_components
from hexlane.session import ship_package, stage

#: Fingerprints that share three blocks are compared in one task up to this many; more are linked by their neighbours.
MOST_TOGETHER = 1 << 14
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, as an unsigned number; 0 without words."""
    words = text.lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = map(slice, starts, ends[min(shingle, len(words)) - 1 :])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def text_key() -> Column:
    """Tells rows with the same doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, key, fp): the fingerprint of every whole text as a signed number; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "key", "fp"])

    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("key"), F.col("text").cast("binary")).mapInArrow(hashed, f"doc_id {kind}, key long, fp long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of every three of ``max_bits`` + 3 blocks, as signed numbers."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b | c for a, b, c in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def nearest_roots(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of some distinct fingerprints, one that stands for all that links within them reach."""
    root = np.arange(len(fps))
    todo = np.ones(len(fps), bool)
    while todo.any():
        first = int(np.argmax(todo))
        todo[first] = False
        front = [first]
        while front:
            near = np.zeros(len(fps), bool)
            open_ = np.flatnonzero(todo)
            for i in range(0, len(front), 256):
                apart = np.bitwise_count(fps[front[i : i + 256], None] ^ fps[open_][None, :])
                near[open_[(apart <= max_bits).any(0)]] = True
            front = np.flatnonzero(near).tolist()
            root[front] = first
            todo[front] = False
    return fps[root]


def _links(together: DataFrame, max_bits: int) -> DataFrame:
    """Verify rows (block, value, fp) that arrive sorted by block and value.

    Gives (u, v) links, and for groups too large to compare in one task their rows
    with ``v`` null and the block.
    """

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["u", "v", "block"]
        kinds = pa.schema([("u", pa.int64()), ("v", pa.int64()), ("block", pa.int32())])
        held = np.empty((3, 0), np.int64)
        large = None  # the key of a group whose rows are being passed on

        def out(u: np.ndarray, v: np.ndarray | None, block: np.ndarray | int) -> pa.RecordBatch:
            other = pa.nulls(len(u), pa.int64()) if v is None else pa.array(v)
            return pa.RecordBatch.from_arrays([pa.array(u), other, pa.array(np.broadcast_to(block, len(u)).astype(np.int32))], schema=kinds)

        def whole(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Links within whole groups."""
            new = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0), True]) if rows.shape[1] else np.zeros(1, int)
            size = np.diff(new)
            pair = new[:-1][size == 2]
            near = np.bitwise_count((rows[2, pair] ^ rows[2, pair + 1]).view(np.uint64)) <= max_bits if len(pair) else np.zeros(0, bool)
            if near.any():
                yield out(rows[2, pair[near]], rows[2, pair[near] + 1], 0)
            for a, b in zip(new[:-1][size > 2], new[1:][size > 2], strict=True):
                if b - a > MOST_TOGETHER:
                    yield out(rows[2, a:b], None, rows[0, a:b])
                    continue
                fps = rows[2, a:b]
                roots = nearest_roots(fps.view(np.uint64), max_bits).view(np.int64)
                linked = fps != roots
                if linked.any():
                    yield out(fps[linked], roots[linked], 0)

        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            if large is not None:
                more = (rows[:2] == large[:, None]).all(0)
                if more.any():
                    yield out(rows[2, more], None, int(large[0]))
                rows = rows[:, ~more]
                if not rows.shape[1]:
                    continue
                large = None
            held = np.concatenate([held, rows], axis=1)
            if not held.shape[1]:
                continue
            last = int(np.argmax((held[:2] == held[:2, -1:]).all(0)))  # where the last, perhaps unfinished group begins
            yield from whole(held[:, :last])
            held = held[:, last:].copy()
            if held.shape[1] > MOST_TOGETHER:
                large = held[:2, 0].copy()
                yield out(held[2], None, held[0])
                held = held[:, :0]
        yield from whole(held)

    return together.mapInArrow(verified, "u long, v long, block int")


def _linked_by_neighbours(large: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links within groups of any size, without comparing pairs.

    Two fingerprints differ in at most ``max_bits`` bits exactly if some number lies
    within half of that from one and within the rest from the other. Each fingerprint
    of a group names all such numbers that keep the shared blocks; those that name the
    same one are linked to a fingerprint of the nearer kind.
    """
    near = max_bits // 2
    rows = []
    for i, mask in enumerate(masks):
        free = [b for b in range(64) if not (mask >> b) & 1]
        for n in range(max_bits - near + 1):
            rows += [(i, sum(1 << b for b in c) - ((1 << 64) if 63 in c else 0), n <= near) for c in combinations(free, n)]
    spark = large.sparkSession
    flips = F.broadcast(spark.createDataFrame(rows, "block int, flip long, near boolean"))  # fixed by max_bits
    named = large.join(flips, "block").select("block", "u", "near", F.col("u").bitwiseXOR(F.col("flip")).alias("hub"))
    centre = named.where("near").groupBy("block", "hub").agg(F.min("u").alias("v"))
    return named.join(centre, ["block", "hub"]).where("u <> v").select("u", "v").distinct()


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect every two of the distinct ``fp`` within ``max_bits``, directly or by a chain."""
    masks = block_masks(max_bits)
    blocks = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
    keyed = distinct.select("fp", blocks.alias("block", "value")).select("block", "value", "fp")
    together = keyed.repartition("block", "value").sortWithinPartitions("block", "value")
    found = stage(_links(together, max_bits), "links")
    links = found.where("v IS NOT NULL").select("u", "v").distinct()
    large = found.where("v IS NULL").select("block", "u")
    return links if large.isEmpty() else links.unionByName(_linked_by_neighbours(large, masks, max_bits))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all documents; and each distinct one with its group and the group's first document.

    The first document is that with the smallest doc_id, then key; those without an id come last.
    """
    hashed = stage(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("least")
    distinct = stage(hashed.groupBy("fp").agg(first), "distinct-fingerprints")
    found = connected_components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = found.join(distinct, "fp")
    least = linked.groupBy("component").agg(F.min("least").alias("first"))
    named = linked.join(least, "component").select("fp", "first")
    alone = distinct.join(found, "fp", "left_anti").select("fp", F.col("least").alias("first"))
    return hashed, named.unionByName(alone)


def mark_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included; it is null only where all of them are. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows share a component.
    """
    hashed, groups = _grouped(docs, shingle, max_bits)
    return hashed.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; all columns kept.

    Rows are told apart by id and text, so an id that several texts share costs none of
    the others. Only rows that repeat both, which are exact copies, stay together.
    """
    hashed, groups = _grouped(docs, shingle, max_bits)
    other = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("key") != F.col("first.key"))
    gone = stage(hashed.join(groups, "fp").where(other).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")), "near-duplicates")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (text_key() == gone["_key"]), "left_anti")
