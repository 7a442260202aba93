"""Alignment of two tokenizers over the same texts.

The tokens of both tokenizers are intervals of a text's bytes. Sorted by start, with the
running maximum of their ends, they fall into groups: a new one begins where a start
reaches that maximum, which is where tokens of both end. Tokens of a group belong
together. How many documents link two token ids is counted over the whole corpus, which
gives a table for carrying embeddings or logits from one vocabulary to the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexlane.session import ship_package, stage

#: Bytes of text that are tokenized and aligned together.
PART_BYTES = 1 << 20
#: Bytes of text whose links are looked up together.
BLOCK_BYTES = 16 << 20
#: Links that are held at once; a text with more is counted in steps.
MOST_LINKS = 1 << 22


@dataclass(frozen=True)
class Vocabularies:
    """Contents of a byte-level BPE file (JSON) and of a SentencePiece model with byte fallback.

    They travel to the executors with the job, which need not see the files.
    """

    byte_level: str
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, pieces_path: str) -> Vocabularies:
        with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follow from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


#: How a byte-level vocabulary parts a text before it joins bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _tokenizers(v: Vocabularies) -> tuple:
    """Both tokenizers, and the bytes of each of their tokens by id.

    Special tokens are left out of the first one: their strings in a text are ordinary text.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    file, letters = json.loads(v.byte_level), byte_letters()
    special = {x["content"] for x in file.get("added_tokens") or []}
    ids = {bytes(letters[c] for c in name): i for name, i in file["model"]["vocab"].items() if name not in special}
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in file["model"]["merges"]]
    order = [file["model"]["vocab"][name] for name in joined]
    if order != sorted(order):
        raise ValueError("the ids of the byte-level vocabulary aren't in the order of its merges")
    first = Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ids, special_tokens={})
    first_bytes = [b""] * (max(ids.values()) + 1)
    for content, i in ids.items():
        first_bytes[i] = content
    second = SentencePieceProcessor(model_proto=v.pieces)
    second_bytes = []
    for i in range(second.get_piece_size()):
        name = second.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", name)
        second_bytes.append(bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode())
    return first, first_bytes, second, second_bytes


@dataclass
class Tokens:
    """The tokens of some texts under one tokenizer, in order."""

    ids: np.ndarray
    row: np.ndarray  # the text of each token
    starts: np.ndarray  # in the bytes of all texts, laid end to end
    ends: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], contents: list[bytes]) -> Tokens:
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, int(size.sum()))
        ends = np.cumsum(np.fromiter(map(len, contents), np.int64, len(contents))[flat])
        return cls(flat, np.repeat(np.arange(len(ids)), size), np.r_[0, ends[:-1]][: len(ends)], ends)


def coalesce(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each token of ``a`` and of ``b`` belongs to."""
    starts, ends = np.r_[a.starts, b.starts], np.r_[a.ends, b.ends]
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.r_[0, starts[order][1:] >= reached[:-1]]) if len(order) else 0
    return group[: len(a.ids)], group[len(a.ids) :]


def _as_text(a: Tokens, b: Tokens, in_a: np.ndarray, in_b: np.ndarray, rows: int) -> list[str]:
    """The groups of each text, written ``a1,a2|b1;a3|b2,b3``."""
    side = np.r_[np.zeros(len(a.ids), np.int64), np.ones(len(b.ids), np.int64)]
    group, ids, row = np.r_[in_a, in_b], np.r_[a.ids, b.ids], np.r_[a.row, b.row]
    order = np.argsort(2 * group + side, kind="stable")
    new_group, new_side = (np.diff(x[order], prepend=-1) != 0 for x in (group, side))
    mark = np.where(new_group, 2, np.where(new_side, 1, 0))
    written = list(map(MARKED.__getitem__, (3 * ids[order] + mark).tolist()))
    at = np.searchsorted(row[order], np.arange(rows + 1)).tolist()
    return ["".join(written[x:y])[1:] for x, y in zip(at, at[1:], strict=False)]


def _linked_pairs(a: Tokens, in_a: np.ndarray, b: Tokens, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids (the first in the upper half) and number of links, for each pair that a text links."""
    first = np.searchsorted(in_b, in_a)
    linked = np.searchsorted(in_b, in_a, "right") - first
    before = np.r_[0, np.cumsum(linked)]
    found: list[np.ndarray] = []
    at = 0
    while at < len(in_a):
        upto = max(at + 1, int(np.searchsorted(before, before[at] + MOST_LINKS, "right")) - 1)
        n = linked[at:upto]
        other = np.arange(int(n.sum())) + np.repeat(first[at:upto] - before[at:upto] + before[at], n)
        keys = np.stack([np.repeat(a.row[at:upto], n), np.repeat(a.ids[at:upto], n) << 32 | b.ids[other]])
        found.append(_counted(keys, np.ones(keys.shape[1], np.int64)))
        at = upto
    if not found:
        return (np.zeros(0, np.int64),) * 3
    every = np.concatenate(found, axis=1)
    return tuple(_counted(every[:2], every[2]) if len(found) > 1 else every)


def _counted(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Distinct columns of ``keys`` in order, with the sums of ``n`` below them."""
    order = np.lexsort(keys[::-1])
    keys, n = keys[:, order], n[order]
    new = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]) if keys.shape[1] else np.zeros(0, np.int64)
    return np.vstack([keys[:, new], np.add.reduceat(n, new) if len(new) else n])


class _Marked(dict):
    """Ids as text after the mark that parts them from what comes before."""

    def __missing__(self, key: int) -> str:
        self[key] = f"{',|;'[key % 3]}{key // 3}"
        return self[key]


MARKED = _Marked()
RESULT = "n_a long, n_b long, n_groups long, n_links long, alignment string, pairs array<long>, times array<long>, block long"


def _tokenized(texts: list[str | None], v: Vocabularies) -> tuple[Tokens, Tokens]:
    """Tokens of the texts under both vocabularies."""
    first, first_bytes, second, second_bytes = _tokenizers(v)
    ids_a = [first.encode_ordinary(f" {t}") if t else [] for t in texts]
    ids_b = second.encode([t or "" for t in texts], num_threads=1)
    for i, text in enumerate(texts):
        data = f" {text}".encode() if text else b""
        if b"".join(map(first_bytes.__getitem__, ids_a[i])) != data or b"".join(map(second_bytes.__getitem__, ids_b[i])) != data:
            ids_a[i], ids_b[i] = [], []  # a tokenizer has changed the text
    return Tokens.of(ids_a, first_bytes), Tokens.of(ids_b, second_bytes)


def _aligned(texts: list[str | None], v: Vocabularies) -> list[pa.Array]:
    """Columns of RESULT but the last for some texts."""
    a, b = _tokenized(texts, v)
    in_a, in_b = coalesce(a, b)
    n = len(texts)
    row, pairs, times = _linked_pairs(a, in_a, b, in_b)
    lists = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
    groups = np.bincount(a.row[np.diff(in_a, prepend=-1) != 0], minlength=n)
    links = np.diff(np.r_[0, np.cumsum(times)][lists.to_numpy()])
    counts = [np.bincount(a.row, minlength=n), np.bincount(b.row, minlength=n), groups, links]
    return [
        *(pa.array(c.astype(np.int64)) for c in counts), pa.array(_as_text(a, b, in_a, in_b, n), pa.string()),
        pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times))]


def align_texts(docs: DataFrame, v: Vocabularies) -> DataFrame:
    """One row for each document: its ``doc_id`` and how the tokens of both vocabularies meet in its ``text``.

    Each text is read with a space before it. ``alignment`` lists the groups with the ids of
    both sides, as in ``a1,a2|b1;a3|b2,b3``; ``n_links`` counts pairs of tokens in a group,
    ``pairs`` holds the distinct pairs of ids (the first in the upper half of the number) and
    ``times`` how often each is linked. Texts that are null or empty, or that a tokenizer
    changes, have no tokens. ``block`` numbers documents that were read together.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(x.split()[0] for x in RESULT.split(", "))]
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            size = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                before = size[at - 1] if at else 0
                upto = max(at + 1, int(np.searchsorted(size, before + PART_BYTES, "right")))
                part = batch.slice(at, upto - at)
                columns = _aligned(part.column(1).to_pylist(), v)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.repeat(pa.scalar(block, pa.int64()), upto - at)], names)
                held += size[upto - 1] - before
                if held >= BLOCK_BYTES:
                    block, held = block + 1, 0
                at = upto

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    return sized.mapInArrow(aligned, f"doc_id {kind}, {RESULT}")


def link_table(aligned: DataFrame) -> DataFrame:
    """Every pair of ids that some document links: a_id, b_id, the documents that do, and whether no other b_id has more."""
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    ids = counted.select("pair", F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id"), "n_docs")
    return ids.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id")))


def score_alignments(aligned: DataFrame) -> DataFrame:
    """Add to staged ``align_texts`` rows how common their links are in the whole corpus.

    ``n_best`` counts the links whose pair is the most common one of its first id, ties
    included; ``count_sum`` adds up over all links the documents that hold their pair. Each
    block of documents looks up its distinct pairs once, so common ones are never joined
    document by document.
    """
    table = stage(link_table(aligned), "links")
    looked_up = aligned.select(F.col("block").alias("in_block"), F.explode("pairs").alias("pair")).distinct().join(table.select("pair", "n_docs", "best"), "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times", "block")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])

    def scored(rows: pa.Table, links: pa.Table) -> pa.Table:
        links = links.sort_by("pair")
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(links["pair"].to_numpy(), pairs.flatten().to_numpy())
        n = times.flatten().to_numpy()
        edges = np.r_[0, np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False))]
        sums = [np.diff(np.r_[0, np.cumsum(n * links[c].to_numpy()[at])][edges]) for c in ("best", "n_docs")]
        return pa.Table.from_arrays([*(rows[f.name] for f in kept), *map(pa.array, sums)], [*(f.name for f in kept), "n_best", "count_sum"])

    return aligned.groupBy("block").cogroup(looked_up.groupBy("in_block")).applyInArrow(scored, schema)
