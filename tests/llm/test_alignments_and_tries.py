"""Token alignment, piecewise hashing and the prefix trie against plain computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hexlane.llm import piecewise_hash, prefix_trie, queries, token_alignment
from hexlane.session import stage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "one", "Straße, naïve café — ½ €5", "日本語のテキストと絵文字🙂🙂", "a\tb\r\nc\n\n\nd", "x" * 3000,
    "<|endoftext|> is plain text, <s> too", "has the mark ▁ itself", "nul \0 byte", "ab " * 20_000, "===========", "It's they'll we've 12345,678.90",
]


# ---------------------------------------------------------------------------
# token alignment


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Vocabularies.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def plain_groups(text, first, first_bytes, second, second_bytes):
    """Groups of ids, read off two cursors that move on until they meet."""
    if not text:
        return []
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    if any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in ((a, first_bytes), (b, second_bytes))):
        return []
    groups, at_a, at_b, left, right = [], 0, 0, [], []
    a, b = a[::-1], b[::-1]
    while a or b:
        if a and at_a <= at_b:
            left.append(a.pop())
            at_a += len(first_bytes[left[-1]])
        else:
            right.append(b.pop())
            at_b += len(second_bytes[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_of_odd_texts(spark, vocabularies, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[3:6])], "doc_id long, text string, n_a string").repartition(3)
    # the file's own library, not the one that the operator uses
    whole = Tokenizer.from_str(vocabularies.byte_level)
    whole.encode_special_tokens = True
    tools = (whole, *token_alignment._tokenizers(vocabularies)[1:])
    groups = {i: plain_groups(t, *tools) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[3:6])}
    assert not groups[10] and groups[9] and groups[6]  # only the text with the piece mark is changed
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    held = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    aligned = stage(token_alignment.align_texts(docs, vocabularies), "aligned")
    rows = {r.doc_id: r for r in token_alignment.score_alignments(aligned).collect()}
    assert len(rows) == len(groups)
    for i, g in groups.items():
        assert rows[i].alignment == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert (rows[i].n_a, rows[i].n_b, rows[i].n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert rows[i].n_links == sum(links[i].values())
        assert rows[i].count_sum == sum(n * held[p] for p, n in links[i].items())
        assert rows[i].n_best == sum(n for p, n in links[i].items() if held[p] == most[p[0]])
    table = {(r.a_id, r.b_id): (r.n_docs, r.best) for r in token_alignment.link_table(aligned).collect()}
    assert table == {p: (n, n == most[p[0]]) for p, n in held.items()}


def test_links_are_counted_in_steps(monkeypatch, vocabularies):
    whole = token_alignment._aligned(ODD_TEXTS, vocabularies)
    monkeypatch.setattr(token_alignment, "MOST_LINKS", 7)
    assert [c.to_pylist() for c in token_alignment._aligned(ODD_TEXTS[:12], vocabularies)] == [c.to_pylist()[:12] for c in whole]


def test_alignment_of_nothing(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_alignments(stage(token_alignment.align_texts(docs, vocabularies), "aligned")).count() == 0


def test_alignment_query(spark, sf0001):
    found = queries.token_alignments(spark, sf0001)
    assert {"doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"} <= set(found.columns)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty() and found.count() == docs.count()
    assert found.where("n_best > n_links OR n_groups > n_a OR count_sum < n_links OR length(groups_sha256) NOT IN (0, 64)").isEmpty()


# ---------------------------------------------------------------------------
# piecewise hashing


def plain_fingerprint(text):
    """The same rolling hash and pieces, one byte at a time."""
    data, wrap = (text or "").encode(), (1 << 32) - 1

    def mixed(x):
        x = x * 0x9E3779B1 & wrap
        return (x ^ x >> 15) * 0x85EBCA77 & wrap

    def characters(level):
        out, piece = [], []
        for i, byte in enumerate(data):
            piece.append(byte)
            rolled = sum(int(piecewise_hash.ROLLING[data[i - j]]) << j for j in range(min(i + 1, piecewise_hash.WINDOW))) & wrap
            if mixed(rolled) <= (1 << 32 - level) - 1 or len(piece) == piecewise_hash.LONGEST_PIECE << level or i == len(data) - 1:
                total = sum(int(piecewise_hash.CONTENT[b]) * int(piecewise_hash.PLACES[k % 256]) for k, b in enumerate(piece)) & wrap
                out.append(chr(piecewise_hash.ALPHABET[mixed(total) >> 26]))
                piece = []
        return "".join(out)

    level = 0
    while len(data) > piecewise_hash.PIECES << level:
        level += 1
    while len(characters(level)) > piecewise_hash.MOST_PIECES:
        level += 1
    return f"{1 << level}:{characters(level)}:{characters(level + 1)}"


def prose(n, seed):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmé", k=rnd.randint(2, 9))) for _ in range(n))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_fingerprints_equal_a_plain_computation(monkeypatch):
    texts = [t for t in ODD_TEXTS if len(t or "") < 4000] + [prose(n, n) for n in (3, 9, 70, 400, 2000)]
    expected = [plain_fingerprint(t) for t in texts]
    assert piecewise_hash.fingerprints(pa.array(texts)) == expected
    monkeypatch.setattr(piecewise_hash, "PART_BYTES", 50)
    assert piecewise_hash.fingerprints(pa.array(texts)) == expected
    assert piecewise_hash.fingerprints(pa.array(["x", *texts]).slice(1)) == expected
    assert piecewise_hash.fingerprints(pa.array([], pa.string())) == []


def test_likeness(spark):
    base = prose(600, 1)
    words = base.split()
    pairs = {
        "same": (base, base), "empty": ("", None), "none": ("", base), "other": (base, prose(600, 2)), "longer": (base, prose(6000, 3)),
        "third": (base, " ".join(words[:400]) + prose(200, 4)), "inserted": (base, " ".join([*words[:300], "more", "words", *words[300:]])),
        "doubled": (base, f"{base} {prose(500, 5)}"),
    }
    rows = spark.createDataFrame([(k, *v) for k, v in pairs.items()], "k string, a string, b string")
    printed = rows.select("k", piecewise_hash.fingerprint("a").alias("a"), piecewise_hash.fingerprint("b").alias("b"))
    found = {r.k: r for r in printed.withColumn("near", piecewise_hash.likeness("a", "b")).collect()}
    near = {k: r.near for k, r in found.items()}
    assert near["same"] == near["empty"] == 1 and near["none"] == near["longer"] == 0
    assert near["other"] < 0.25 < 0.5 < near["third"] < 0.8 < near["inserted"] < 1
    assert 0.35 < near["doubled"] < 0.75
    a, b = (found["third"][c].split(":") for c in "ab")
    assert a[0] == b[0] and near["third"] == pytest.approx(1 - edit_distance(a[1], b[1]) / max(len(a[1]), len(b[1])))


# ---------------------------------------------------------------------------
# prefix trie


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(m) - 1) * len(WORDS.findall(p[-1][1])) if p else 0
            leaves[p[:d]] += not children[p]
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
CONVERSATIONS = "conv_id long, turns array<struct<role string, text string>>, node string, depth string"


@pytest.mark.parametrize("seed", range(4))
def test_trie_with_many_shared_beginnings(spark, seed):
    rnd = random.Random(seed)
    said = [("user", ""), ("user", "one"), ("", "userone"), ("bot", "two words"), ("bot", "now three words")]
    rows = [(c, rnd.choices(said, k=rnd.choice([0, 1, 2, 3, 6]))) for c in rnd.sample(range(10_000), 150)]
    rows += [(20_000 + c, rows[0][1] if c % 3 else said[:3]) for c in range(120)]  # copies that fill several shards
    rows += [(50_000, said * 40), (50_001, said * 39)]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], CONVERSATIONS), shard_turns=20 * 10 ** (seed % 3))
    assert Counter(map(tuple, found.select(*COLUMNS).collect())) == plain_trie(rows)


def test_trie_of_odd_rows(spark):
    rows = [(1, None), (None, [("user", "lost")]), (2, [(None, None)]), (3, [("", "")]), (3, [("", "")])]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(*r, "x", "y") for r in rows], CONVERSATIONS))
    assert Counter(map(tuple, found.select(*COLUMNS).collect())) == plain_trie([(1, []), (2, [("", "")]), (3, [("", "")]), (3, [("", "")])])
    assert prefix_trie.prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_closing_parentheses():
    rnd = np.random.default_rng(5)
    for n in (1, 5, 31, 32, 33, 64, 1000, 20_000):
        signs, depth = [], 0
        while len(signs) < 2 * n:
            left = 2 * n - len(signs)
            up = depth == 0 or (depth < left and rnd.random() < 0.55)
            signs.append(1 if up else -1)
            depth += signs[-1]
        stack, closes = [], {}
        for i, s in enumerate(signs):
            if s > 0:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opened = np.flatnonzero(np.array(signs) > 0)
        assert prefix_trie.Minima(np.cumsum(signs)).find_close(opened).tolist() == [closes[i] for i in opened.tolist()]
