"""Prefix trie of conversations: what sharing common beginnings saves.

Conversations are sorted by their turns and cut into shards. Each shard writes its trie as
balanced parentheses, one pair for each distinct beginning, in the order of a walk. A tree
of range minima over blocks of the excess (parentheses open so far) finds the closing
parenthesis of every node, which delimits its subtree; cumulative arrays then give its
leaves, members and savings. As the shards are neighbours in one order, only the nodes
along their common edges, the spines, lie in more than one shard; their rows are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexlane.llm.text import word_count
from hexlane.session import ship_package, stage

#: Parentheses in a block of the range-minimum tree.
BLOCK = 64


class Minima:
    """Range minima of an excess sequence, over blocks and ever larger pairs of them."""

    def __init__(self, excess: np.ndarray):
        n_blocks = 1 << max(0, (len(excess) - 1) // BLOCK).bit_length()
        self.excess = np.full(n_blocks * BLOCK, len(excess) + 1, np.int64)
        self.excess[: len(excess)] = excess
        self.levels = [self.excess.reshape(-1, BLOCK).min(1)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].reshape(-1, 2).min(1))

    def _scan(self, at: np.ndarray, below: np.ndarray, found: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Look on within the block of ``at``; returns which of the searches go on beyond it."""
        beyond = []
        while len(which):
            hit = self.excess[at] < below[which]
            found[which[hit]] = at[hit]
            at, which = at[~hit] + 1, which[~hit]
            out = at % BLOCK == 0
            beyond.append(which[out])
            at, which = at[~out], which[~out]
        return np.concatenate(beyond) if beyond else which

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each of those at ``opened``."""
        below, found = self.excess[opened], np.full(len(opened), -1, np.int64)
        inside = (opened + 1) % BLOCK != 0
        which = np.r_[self._scan(opened[inside] + 1, below, found, np.flatnonzero(inside)), np.flatnonzero(~inside)]
        node, level = opened[which] // BLOCK, np.zeros(len(which), np.int64)
        climbing = np.arange(len(which))
        for n, minima in enumerate(self.levels):  # up, until the next node on the right holds a smaller excess
            right = (node[climbing] % 2 == 0) & (node[climbing] + 1 < len(minima))
            ok = right & (minima[np.minimum(node[climbing] + 1, len(minima) - 1)] < below[which[climbing]])
            node[climbing[ok]] += 1
            level[climbing[ok]] = n
            climbing = climbing[~ok]
            node[climbing] //= 2
        for n in range(len(self.levels) - 1, 0, -1):  # down, to the first block that does
            down = np.flatnonzero(level == n)
            left = 2 * node[down]
            node[down] = left + (self.levels[n - 1][left] >= below[which[down]])
            level[down] = n - 1
        self._scan(node * BLOCK, below, found, which)
        return found


def shared_turns(turns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """With how many turns each sequence begins like the one before it."""
    size = np.diff(edges)
    both = np.minimum(size, np.r_[0, size[:-1]])
    step = np.arange(int(both.sum())) - np.repeat(np.cumsum(both) - both, both)
    here, before = np.repeat(edges[:-1], both), np.repeat(np.r_[0, edges[:-2]] if len(size) else size, both)
    unlike = np.flatnonzero((turns[here + step] != turns[before + step]).any(1))
    shared = both.copy()
    np.minimum.at(shared, np.repeat(np.arange(len(size)), both)[unlike], step[unlike])
    return shared


COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", *COUNTS)]
    + [(n, pa.string()) for n in ("ends_sha256", "node", "parent", "ends")] + [("shard", pa.int64())])


def shard_nodes(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, edges: np.ndarray, before: bool, after: bool, shard: int) -> pa.RecordBatch:
    """The trie of one shard's sorted conversations, a row for each node with a member.

    ``turns`` holds the turns' hashes as two numbers each and ``edges`` where each
    conversation's begin. With ``before`` (``after``) the first (last) conversation is the
    neighbouring shard's: it tells which nodes lie in both, but is no member here. Such nodes
    have a ``node`` name, and their children name them in ``parent``. A shared node's
    words and children count in the first of its shards and its leaf in the last.
    """
    size, shared = np.diff(edges), shared_turns(turns, edges)
    own = np.ones(len(ids), bool)
    own[:1] &= not before
    own[len(own) - after :] = False
    new = size - shared
    # the parentheses: for each conversation those that close the rest of the one before, then its own
    runs = np.r_[1, np.stack([np.r_[0, size[:-1]] - shared, new], 1).ravel(), size[-1] + 1]
    opens = np.repeat(np.r_[True, np.tile([False, True], len(size)), False], runs)
    opened = np.flatnonzero(opens)
    closed = Minima(np.cumsum(np.where(opens, 1, -1))).find_close(opened)
    n = len(opened)  # nodes, numbered as they open; the root is 0
    last = np.arange(n) + (closed - opened + 1) // 2  # the first node after each subtree
    end = np.cumsum(new)  # the node at which each conversation ends

    def within(values: np.ndarray) -> np.ndarray:
        """Sums over each subtree."""
        total = np.r_[0, np.cumsum(values)]
        return total[last] - total[:-1]

    depth = np.r_[0, np.arange(n - 1) - np.repeat(end - new, new) + np.repeat(shared, new) + 1]
    weight = np.r_[0, words[np.repeat(edges[:-1], new) + depth[1:] - 1]]
    n_convs = within(np.bincount(end[own], minlength=n))
    kept = np.flatnonzero(n_convs > 0)
    # a node's parent is the last one before it that lies a level higher
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted(depth[by_depth] * n + by_depth, (depth - 1) * n + np.arange(n)) - 1]

    names, earlier, later = np.full(n, None, object), np.zeros(n, bool), np.zeros(n, bool)
    for c, there, shares in ((0, before, earlier), (len(ids) - 1, after, later)):
        if there:
            spine = np.flatnonzero((np.arange(n) <= end[c]) & (last > end[c]))
            shares[spine] = True
            name = hashlib.md5()
            for i, node in enumerate(spine):
                name.update(turns[edges[c] + i - 1].tobytes() if i else b"")
                names[node] = name.hexdigest()

    # the members of a node stand side by side, in the order of their ids where they end there
    members, ending = ids[own], end[own]
    span = np.searchsorted(ending, np.stack([kept, last[kept]], 1))
    least = np.zeros(n, np.int64)
    least[kept] = np.minimum.reduceat(np.r_[members, 0], span.ravel())[::2] if len(kept) else 0
    stop = np.searchsorted(ending, kept, "right").tolist()
    written = list(map(str, members.tolist()))
    ends = [",".join(written[a:b]) for a, b in zip(span[:, 0].tolist(), stop, strict=True)]

    first_here = ~earlier & (n_convs > 0)
    children = np.bincount(parent[1:][first_here[1:]], minlength=n)
    leaves = within((last == np.arange(n) + 1) & ~later & (n_convs > 0))
    saved = within(n_convs * weight - first_here * weight)
    shared_here = (earlier | later)[kept]
    columns = [
        least[kept], depth[kept], pa.array(least[parent[kept]], mask=kept == 0), n_convs[kept], children[kept], leaves[kept], saved[kept],
        [None if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, shared_here, strict=True)],
        names[kept], np.where(kept == 0, None, names[parent[kept]]), [e if s else None for e, s in zip(ends, shared_here, strict=True)],
        np.full(len(kept), shard)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE.types, strict=True)], schema=NODE)


def _sorted_shards(conversations: DataFrame, shard_turns: int) -> DataFrame:
    """Rows (shard, place, path, conv_id, words): sorted conversations, each shard's between those next to it (place 0 and 2)."""
    spark = conversations.sparkSession
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    # the length of the role keeps it apart from the text
    digest = lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(text(t, "role")), text(t, "role"), text(t, "text")).cast("binary")))
    turns = F.coalesce("turns", F.array())
    hashed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("path"),
        F.transform(turns, lambda t: word_count(t["text"])).alias("words"))
    held = stage(hashed, "conversation-paths")
    n_turns = held.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // shard_turns))
    ranged = stage(held.repartitionByRange(n_shards, "path", "conv_id").select(F.spark_partition_id().alias("shard"), "path", "conv_id", "words"), "shards")
    row = F.struct("path", "conv_id", "words")
    edges = ranged.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # one row for each shard
    beside = stage(edges.selectExpr("shard", "lag(last) OVER (ORDER BY shard) AS before", "lead(first) OVER (ORDER BY shard) AS after"), "shard-edges")
    rows = ranged.select("shard", F.lit(1).alias("place"), "path", "conv_id", "words")
    for place, side in ((0, "before"), (2, "after")):
        rows = rows.unionByName(beside.where(F.col(side).isNotNull()).select("shard", F.lit(place).alias("place"), f"{side}.*"))
    return rows.repartition("shard").sortWithinPartitions("shard", "place", "path", "conv_id")


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def close() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        path, place = rows["path"].chunk(0), rows["place"].to_numpy()
        flat = path.flatten().cast(pa.binary(16)) if len(path.flatten()) else None
        turns = np.frombuffer(flat.buffers()[1], np.int64)[2 * flat.offset : 2 * (flat.offset + len(flat))] if flat else np.zeros(0, np.int64)
        edges = np.r_[0, np.cumsum(path.value_lengths().to_numpy())].astype(np.int64)
        return shard_nodes(
            rows["conv_id"].to_numpy(), turns.reshape(-1, 2), rows["words"].chunk(0).flatten().to_numpy(), edges,
            bool(place[0] == 0), bool(place[-1] == 2), rows["shard"][0].as_py())

    for batch in batches:
        shard = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[0]["shard"][0].as_py() != shard[a]:
                yield close()
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield close()


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its lists of ids, which arrive in order; they are never held together."""
    node, digest, started = None, hashlib.sha256(), False
    for batch in batches:
        done: list[tuple[str, str]] = []
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest, started = name, hashlib.sha256(), False
            if ends:
                digest.update(f",{ends}".encode() if started else ends.encode())
                started = True
        yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(conversations: DataFrame, shard_turns: int = 500_000) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations, from the empty one on.

    ``conversations`` holds ``conv_id``, an integer, and ``turns``, an array of structs with
    ``role`` and ``text``; null roles and texts count as empty, null ``turns`` as none. A node
    is named by ``depth``, its number of turns, and ``conv_id``, the smallest of the
    conversations that begin with it. ``parent_conv_id`` is that of the beginning one turn
    shorter. ``n_convs`` counts members, ``n_children`` the nodes one turn longer, ``n_leaves``
    the nodes below (itself included) without any. ``saved_tokens`` is the number of words
    that need not be processed again if each node of the subtree is processed once.
    ``ends_sha256`` is the hash of the sorted ids, joined by commas, of the conversations that
    end there. Rows without an id are left out, repeated ids each count; no rows give no nodes.
    A shard holds about ``shard_turns`` turns, and no conversation is split.
    """
    ship_package(conversations.sparkSession)
    kinds = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in NODE)
    nodes = stage(_sorted_shards(conversations, shard_turns).mapInArrow(_shard_tries, kinds), "trie-nodes")
    shared = nodes.where("node IS NOT NULL")
    pieces = shared.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = pieces.mapInArrow(_joined_ends, "node string, ends_sha256 string")
    merged = shared.groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS])
    spines = stage(merged.join(ends, "node"), "spines")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    parents = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("node IS NULL")
    below = inner.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(spines, allowMissingColumns=True).join(parents, "parent", "left")
    return inner.where("parent IS NULL").select(*columns).unionByName(below.select(*columns))
