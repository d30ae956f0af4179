"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; a bit is set if more than half of the text's
shingle hashes have it. Texts link when their fingerprints differ in few
bits, and linked texts form components.

Distinct fingerprints are dealt to shards by a vantage-point tree: every
inner node splits by Hamming distance from its vantage point. A pair within
the allowed distance can lie on two sides of a split only if both are near
it (triangle inequality), so a fingerprint near a split also visits the other
side. Each shard finds its pairs exactly, by a tree of its own, and returns
not the pairs but the smallest member of each fingerprint's group, so that a
large group of near copies costs one row per member. Components over all
shards follow from these links.

A null text counts as empty. Texts without words have the fingerprint zero
and link like any other. Rows that repeat a doc_id link by each of their
texts. Rows without doc_id get the component of the documents they link
to, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import read_table, texts
from cellarstar.llm.components import components
from cellarstar.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints that a shard holds by aim, and that the sample for the tree has at most.
PER_SHARD = 16_384
TREE_SAMPLE = 32_768
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all word shingles, A-Z in lower case."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    starts, ends = starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, n = np.zeros(64, np.int64), len(starts)
    for at in range(0, n, SHINGLES_AT_ONCE):
        pieces = map(joined.__getitem__, map(slice, starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(scan, "doc_id long, fingerprint long")


def grow(points: np.ndarray, rows: float, per_shard: int, rng: np.random.Generator):
    """A vantage-point tree over a sample that stands for ``rows`` fingerprints.

    A node is (vantage point, radius, inner, outer); a leaf is None.
    """
    if rows <= per_shard or len(points) < 16:
        return None
    best = None
    for vantage in rng.choice(points, 4):
        away = np.bitwise_count(points ^ vantage)
        radius = int(np.median(away))
        radius -= int((away <= radius).mean() > 0.75 and radius > away.min())
        near = away <= radius
        even = min(near.sum(), (~near).sum())
        close = (np.abs(away.astype(int) - radius) <= MAX_BITS).sum()
        if even and (best is None or close - even < best[0]):
            best = (close - even, vantage, radius, near)
    if best is None:
        return None
    _, vantage, radius, near = best
    share = near.mean()
    return (vantage, radius, grow(points[near], rows * share, per_shard, rng),
            grow(points[~near], rows * (1 - share), per_shard, rng))


def route(tree, points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shard its number, the positions of ``points`` that reach it, and which are at home."""
    open_, shard = [(tree, np.arange(len(points)), np.ones(len(points), bool))], 0
    while open_:
        node, at, home = open_.pop()
        if node is None:
            yield shard, at, home
            shard += 1
            continue
        vantage, radius, inner, outer = node
        away = np.bitwise_count(points[at] ^ vantage).astype(np.int64)
        for side, reach, own in ((inner, away <= radius + max_bits, away <= radius),
                                 (outer, away > radius - max_bits, away > radius)):
            open_.append((side, at[reach], (home & own)[reach]))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; ``root`` holds the smallest member of every set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(root, a, b)
        while (root[root] != root).any():
            root[:] = root[root]


def link(points: np.ndarray, home: np.ndarray, max_bits: int, seed: int = 0) -> np.ndarray:
    """Smallest position linked to each point by pairs of which one is at home."""
    root, rng = np.arange(len(points)), np.random.default_rng(seed)
    tree = grow(points[home], home.sum(), 512, rng) if home.any() else None
    for _, at, own in route(tree, points, max_bits):
        targets = at[own & home[at]]
        for some in np.array_split(at, len(at) // 2048 + 1) if len(targets) else ():
            for few in np.array_split(targets, len(targets) // 1024 + 1):
                i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[few][None, :]) <= max_bits)
                unite(root, some[i], few[j])
    return root


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    spark = docs.sparkSession
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    n = nodes.count()
    sample = np.array([r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect()],
                      np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(grow(sample, n, PER_SHARD, np.random.default_rng(SEED)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, at, home in route(tree.value, points, max_bits):
                yield batch.iloc[at].assign(shard=shard, home=home)

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        node = np.sort(shard["fingerprint"].to_numpy())
        home = shard.sort_values("fingerprint")["home"].to_numpy()
        low = node[link(node.view(np.uint64), home, max_bits)]
        return pd.DataFrame({"a": node, "b": low})[node != low]

    # Fingerprints are linked, not documents, so that rows without doc_id link others too.
    pairs = (nodes.select("fingerprint").mapInPandas(deal, "fingerprint long, shard int, home boolean")
             .groupBy("shard").applyInPandas(links, "a long, b long"))
    linked = materialize(nodes.join(components(pairs).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .select("fingerprint", "node", F.coalesce("component", "fingerprint").alias("component")), "linked")
    lowest = linked.groupBy("component").agg(F.min("node").alias("component_id"))
    classes = materialize(linked.join(lowest, "component").select("fingerprint", "component_id"), "classes")
    return (prints.join(classes, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_copies(read_table(spark, source_dir, "documents"))
