"""Corpus operators against plain computations on small tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from hexlane.llm import exact_dedup, mixing, packing, quality_rules, sharding, simhash
from hexlane.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, _row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def odd_rows():
    """Nulls, empty and very long texts, copies, near copies and columns named like results."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdefghijé", k=rnd.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([3, 40, 200]))) for _ in range(60)]
    texts += [t.upper() for t in texts[:8]] + [texts[9]] * 30 + [None, "", " \n\t", "Éa", "éa", "one", "ONE one"]
    texts += [" ".join([*texts[1].split(), "tail"]), " ".join(rnd.choices(vocabulary, k=30_000)), "same line\n" * 40]
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 11 == 0 else f"s{i % 5}", i, "x", "y", "z") for i, t in enumerate(texts)]
    return [(None, *r[1:]) if r[0] in (3, 5) else r for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def targets(sizes, weights, rate):
    """Water level by repeated capping."""
    found, capped = {}, set()
    while True:
        free = [s for s in sizes if s not in capped]
        left, total = sum(sizes.values()) - sum(rate * sizes[s] for s in capped), sum(weights[s] for s in free)
        found = {s: rate * sizes[s] if s in capped else left * weights[s] / total for s in sizes}
        over = {s for s in free if found[s] > rate * sizes[s]}
        if not over:
            return found
        capped |= over


def test_mix_targets_and_copies(spark, docs):
    rows = mixing.copy_counts(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in odd_rows():
        sizes[r[3]] += len(WORDS.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for r in rows:
        assert r["size"] == len(WORDS.findall(r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) and r.copies <= 3
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_mix_caps_small_sources_and_comes_near_targets(spark):
    rows = [(i, "w " * (1 + i % 9), None, "tiny" if i < 20 else "big" if i % 3 else "mid", 0, "", "", "") for i in range(6000)]
    out = mixing.copy_counts(spark.createDataFrame(rows, SCHEMA), (1, 1, 500)).collect()
    taken = Counter()
    for r in out:
        taken[r.source] += r["size"] * r.copies
    for r in {r.source: r for r in out}.values():
        assert r.target <= 3 * r.source_size
        assert taken[r.source] == pytest.approx(r.target, rel=0.1)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for r in odd_rows():
        groups[lower_ascii(r[1])].append(r[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.mark_duplicates(docs).collect())) == expected
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(lower_ascii(r.text) for r in left.collect()) == sorted(groups)


def test_repeated_deliveries_leave_one_row(docs):
    twice = docs.unionByName(docs)
    assert exact_dedup.drop_duplicates(twice).count() == len({lower_ascii(r[1]) for r in odd_rows()})


def slow_fingerprint(text, n):
    words = WORDS.findall(lower_ascii(text))
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates(docs):
    rows = {r.doc_id: r for r in simhash.mark_near_duplicates(docs.where("doc_id IS NOT NULL"), 3, 3).collect()}
    prints = {r[0]: slow_fingerprint(r[1] or "", 3) for r in odd_rows() if r[0] is not None and len(r[1] or "") < 5000}
    for i, fp in prints.items():
        assert rows[i].fingerprint == f"{fp:016x}"
    ids = sorted(rows)
    bits = {i: int(rows[i].fingerprint, 16) for i in ids}
    component = {i: i for i in ids}
    for _ in ids:
        component = {i: min(component[j] for j in ids if (bits[i] ^ bits[j]).bit_count() <= 3) for i in ids}
    assert {i: rows[i].component_id for i in ids} == component
    kept = simhash.drop_near_duplicates(docs.where("doc_id IS NOT NULL"), 3, 3)
    assert {r.doc_id for r in kept.collect()} == set(component.values()) and set(kept.columns) == set(docs.columns)


def test_near_copies_are_told_apart_by_id_and_text(spark):
    rnd = random.Random(12)
    words = ["".join(rnd.choices("abcdefgh", k=6)) for _ in range(900)]
    base, near, other, more = " ".join(words[:400]), " ".join([*words[:400], "end"]), " ".join(words[400:700]), " ".join(words[600:])
    rows = [(1, base), (2, near), (2, other), (None, near + " x"), (None, more), (None, more + " y"), (7, None), (7, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert (1, base) in kept and (2, other) in kept and (2, near) not in kept
    assert sum(r.doc_id is None for r in kept) == 1 and sum(r.doc_id == 7 for r in kept) == 2


@pytest.mark.parametrize("together", [1 << 14, 4])
def test_near_links_lose_none(spark, monkeypatch, together):
    """Also where groups are too large to compare in one task."""
    monkeypatch.setattr(simhash, "MOST_TOGETHER", together)
    rnd = random.Random(8)
    prints = set()
    for _ in range(40):
        fp = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 2, 12])):
            prints.add(fp)
            for b in rnd.sample(range(64), rnd.randint(1, 5)):
                fp ^= 1 << b
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(r.u, r.v) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3).collect()]
    far = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()

    def classes(pairs):
        of = {p: {p} for p in signed}
        for u, v in pairs:
            if of[u] is not of[v]:
                of[u] |= of[v]
                for x in of[v]:
                    of[x] = of[u]
        return {frozenset(c) for c in of.values()}

    assert classes(links) == classes((a, b) for a in signed for b in signed if a < b and far(a, b) <= 3)


def test_shards_are_a_permutation(spark, docs):
    path = new_work_dir(spark, "test-shards")
    out = sharding.write_shards(docs, path, 7, bucket_mb=1).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in out) == Counter((r[0], r[1], r[3]) for r in odd_rows())
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = [r.doc_id for r in sorted(out, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert placed != sorted(placed)


def test_rules_match_plain_counts(docs):
    def measures(text):
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    ledger = quality_rules.rule_ledger(docs)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = Counter((r[0], *measures(r[1] or "")) for r in odd_rows())
    assert Counter(map(tuple, ledger.select("doc_id", *columns).collect())) == expected


def test_policies_and_ablations(spark):
    texts = ["too short", "la " * 30, "#### " * 12 + "a b c d e f", " ".join(f"word{i}" for i in range(50)), "OH " + " ".join(f"WORD{i}!" for i in range(50))]
    ledger = quality_rules.rule_ledger(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_policy(ledger, "web-2").collect()}
    assert verdict == {0: (True, False), 1: (True, False), 2: (True, False), 3: (False, True), 4: (False, False)}
    names = list(quality_rules.RULES)
    failed = {r.doc_id: {n for i, n in enumerate(names) if r.failed >> i & 1} for r in ledger.collect()}
    for r in quality_rules.ablations(ledger, "web-2").collect():
        assert r.failed == sum(r.rule in f for f in failed.values())
        assert r.only_failed == sum(f == {r.rule} for f in failed.values())


def test_packing_holds_every_word_once(docs):
    lengths = (16, 64, 256)
    out = packing.pack_documents(docs, lengths).collect()
    tokens = Counter()
    for r in out:
        tokens[r.doc_id] += r.n_tokens
    expected = Counter()
    for r in odd_rows():
        expected[r[0]] += len(WORDS.findall(r[1] or ""))
    assert tokens == expected
    by_sequence = defaultdict(list)
    for r in out:
        by_sequence[r.sequence_id, r.sequence_length].append((r.offset, r.n_tokens))
    assert len({s for s, _ in by_sequence}) == len(by_sequence)
    for (_, length), pieces in by_sequence.items():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]]
        assert length == next(x for x in lengths if x >= ends[-1])


def test_packing_wastes_little():
    sizes = np.random.default_rng(2).integers(1, 900, 5000)
    which, _, lengths = packing.pack_pieces(sizes, np.array([512, 1024, 2048]))
    assert sizes.sum() / lengths.sum() > 0.97 and np.bincount(which, sizes).max() <= 2048


def test_empty_tables(spark, nothing):
    assert mixing.copy_counts(nothing, (5, 2, 1)).count() == mixing.mix_sources(nothing, (5, 2, 1)).count() == 0
    assert exact_dedup.mark_duplicates(nothing).count() == exact_dedup.drop_duplicates(nothing).count() == 0
    assert simhash.mark_near_duplicates(nothing, 3, 3).count() == packing.pack_documents(nothing).count() == 0
    assert sharding.write_shards(nothing, new_work_dir(spark, "test-shards"), 4).count() == 0
    assert quality_rules.rule_ledger(nothing).count() == 0
