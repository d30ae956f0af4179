"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from cellarstar.llm import exact_dedup, simhash_dedup
from cellarstar.llm.components import components

SCHEMA = "doc_id long, text string, n_chars string, digest string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)


def test_coded_gaps_return_the_same_numbers():
    rng = np.random.default_rng(1)
    for size, top in ((1, 1), (1, 1 << 61), (500, 1 << 40), (500, 600)):
        values = np.unique(rng.integers(0, top, size))
        assert exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)).tolist() == values.tolist()


def test_equal_texts_keep_the_longest_then_the_first(spark):
    rows = [(5, "a b"), (3, "ab"), (9, " a  b "), (8, " a  b "), (1, None), (2, ""), (4, " \n"), (7, "Ab"),
            (6, "a b"), (10, "x" * 50_000), (11, "x" * 50_000 + " "), (None, "ab  \t   "), (12, "one")]
    got = {r.doc_id: r for r in exact_dedup.duplicate_classes(documents(spark, rows)).collect()}
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((i is None, -len(text or ""), i))
    for plain, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        for _, _, i in members:
            assert tuple(got[i]) == (i, keep, len(members), i == keep, hashlib.sha256(plain.encode()).hexdigest())


def slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("the cat sat on a warm red mat by my old door".split()) for _ in range(60)] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "One two")]
    for words in base:
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(60)] = "ÄX"
            rows.append((len(rows), " ".join(copy)))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_copies(documents(spark, rows)).collect()}
    prints = {i: slow_print(t) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    group = slow_components(prints, linked)
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_rows_without_id_link_documents(spark):
    rng = random.Random(6)
    text = [str(rng.random()) for _ in range(300)]
    chain = [" ".join(text[:i] + ["new"] + text[i + 1:]) for i in range(300)]
    prints = [simhash_dedup.fingerprint(t) for t in chain]

    def near(i, j):
        return (prints[i] ^ prints[j]).bit_count() <= simhash_dedup.MAX_BITS

    a, b, c = next((a, b, c) for b in range(300) for a in range(300) for c in range(a) if near(a, b) and near(b, c) and not near(a, c))
    frame = spark.createDataFrame([(1, chain[a]), (None, chain[b]), (2, chain[c]), (None, "alone")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in simhash_dedup.near_copies(frame).collect()))
    assert got == [(0, 0), (0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("per_shard", [40, 300])
def test_sharded_search_finds_every_link(per_shard):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    points[300:] = points[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) \
        ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
    tree = simhash_dedup.grow(points, len(points), per_shard, rng)
    found, homes = set(), np.zeros(len(points), int)
    for _, at, home in simhash_dedup.route(tree, points, 2):
        homes[at[home]] += 1
        root = simhash_dedup.link(points[at], home, 2)
        found |= {(int(at[i]), int(at[r])) for i, r in enumerate(root) if i != r}
    assert tree is not None and (homes == 1).all()
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    everything = slow_components(range(600), [(int(a), int(b)) for a, b in zip(*np.nonzero(close))])
    assert slow_components(range(600), found) == everything


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_classes(none).count() == 0
    assert simhash_dedup.near_copies(none).count() == 0
