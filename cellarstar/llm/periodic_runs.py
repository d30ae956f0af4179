"""Stretches of words that repeat with a fixed period, such as stuck generators and copied boilerplate leave them.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least four periods and
six words long, that no neighbouring word extends. Its first period starts a *maximal pair*: the words from
the start on, but for the last period, occur again ``period`` words later, and neither the words before nor
the words after the two places are equal. So runs are read off directly from such pairs, without extending any.

The pairs come from the tree of LCP intervals over the suffixes of a text: suffixes that share their first
words form an interval, and intervals nest. They are visited from the deepest up. Each keeps the places of its
suffixes in text order, with the word left of each place as its class. When two lists meet, places from
both whose distance is at most a third of the shared words, and whose classes differ, are maximal pairs.
Only the nearest places can be that close without showing a multiple of a shorter period, so each place of the
shorter list is compared with its two neighbours in the other and no list is ever paired out.

All texts of a batch are sorted together, by doubling the length of the compared prefixes in numpy. Suffixes
that share under five words with a place of the same text can start no run and never enter the tree.
Memory grows with the longest text, as a text is not cut.

Null and empty texts have no words and no runs. Repeated rows are each reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.common import texts

WORD = re.compile("[^\x20\x09-\x0D]+")
PERIODS = 4  # the least length of a run, in periods and in words
WORDS = 6
SHARED = 5  # words that the two places of any such run share at least
CHARS_AT_ONCE = 4_000_000

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeats_within(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every place, the distance to the nearest one of the same text with the same next SHARED words (0: none).

    The words are compared by a hash, so a distance can be too small, but never too large.
    """
    gap = np.zeros(len(words), np.int64)
    last = len(words) - SHARED + 1
    if last < 2:
        return gap
    mixed = owner[:last].astype(np.uint64)
    for i in range(SHARED):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ words[i:last + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    whole = np.flatnonzero(owner[:last] == owner[SHARED - 1:])
    order = whole[np.argsort(mixed[whole], kind="stable")]
    step = np.where(mixed[order[1:]] == mixed[order[:-1]], np.diff(order), 0)
    gap[order[1:]] = step
    ahead = order[:-1]
    gap[ahead] = np.where((gap[ahead] == 0) | ((step > 0) & (step < gap[ahead])), step, gap[ahead])
    return gap


def suffix_order(words: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, text by text, and the words each shares with the one before.

    ``ends`` holds the end of the text of each place. The end of a text sorts after all words, so that places
    of a run mostly come in text order.
    """
    n = len(words)
    place = np.arange(n)
    levels, width = [], 1
    key = owner * (int(words.max()) + 1) + words
    rank, active = np.zeros(n, np.int64), place
    group = np.zeros(n, np.int64)
    while len(active):
        order = np.lexsort((key, group))
        active, key, group = active[order], key[order], group[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new = new_group | np.append(True, key[1:] != key[:-1])
        index = np.arange(len(active))
        rank[active] = group + np.maximum.accumulate(np.where(new, index, 0)) - np.maximum.accumulate(np.where(new_group, index, 0))
        levels.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)
        active = active[~alone]
        group = rank[active]
        after = active + width
        key = np.where(after < ends[active], rank[np.minimum(after, n - 1)], n)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = place
    one, two, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((one < ends[order[:-1]]) & (two < ends[order[1:]]))
        same = inside[levels[level][one[inside]] == levels[level][two[inside]]]
        for moved in (one, two, shared[1:]):
            moved[same] += 1 << level
    return order, shared


def maximal_pairs(order: np.ndarray, shared: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First place, distance and shared words of the maximal pairs that are runs, from the deepest LCP interval up.

    ``shared`` holds the words that each suffix of ``order`` shares with the one before. A run can come more
    than once, with multiples of its period too.
    """
    stack: list[tuple[int, list[int]]] = []  # shared words and places of the open intervals

    def close(depth: int) -> Iterator[tuple[int, int, int]]:
        """Closes the intervals deeper than ``depth`` and joins each to the one that holds it."""
        while stack and stack[-1][0] > depth:
            places = stack.pop()[1]
            if not stack or stack[-1][0] < depth:
                if depth >= SHARED:
                    stack.append((depth, places))
                return
            within, others = stack[-1]
            few, many = (places, others) if len(places) < len(others) else (others, places)
            reach = within // (PERIODS - 1)
            for at in few:
                i = bisect_left(many, at)
                for other in many[max(i - 1, 0):i + 1]:
                    distance = abs(other - at)
                    if distance <= reach and distance + within >= WORDS and left[other] != left[at]:
                        yield min(at, other), distance, within
            if len(few) == 1:
                insort(many, few[0])
            else:
                many.extend(few)
                many.sort()
            stack[-1] = within, many

    for at, depth in zip(order.tolist(), shared.tolist()):
        yield from close(depth if depth >= SHARED else 0)
        stack.append((1 << 62, [at]))
    yield from close(0)


def find_runs(split: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of all runs of every text, given as words; by start, then period."""
    numbers: dict[str, int] = {}
    sizes = np.array([len(t) for t in split], np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in split for w in t), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(split)), sizes)
    found: list[dict[tuple[int, int], int]] = [{} for _ in split]
    gap = repeats_within(words, owner)
    telling = np.zeros(len(split), bool)
    telling[owner[gap > 0]] = True
    kept = telling[owner]
    if kept.any():
        words, owner, gap = words[kept], owner[kept], gap[kept]
        starts = np.searchsorted(owner, np.arange(len(split)))
        ends = np.searchsorted(owner, owner, side="right")
        # Nothing stands left of a text's first word.
        left = np.where(np.arange(len(words)) == starts[owner], -1, np.append(-1, words[:-1]))
        order, shared = suffix_order(words, owner, ends)
        deepest = np.maximum(shared, np.append(shared[1:], 0))
        useful = np.flatnonzero((gap[order] > 0) & (deepest >= (PERIODS - 1) * gap[order]))
        if len(useful):
            # What two suffixes share is the least that neighbours share on the way between them.
            between = np.minimum.reduceat(shared[:useful[-1] + 1], np.append(0, useful[:-1] + 1))
            for at, period, within in maximal_pairs(order[useful], between, left):
                text = owner[at]
                key = at - int(starts[text]), within + period
                found[text][key] = min(period, found[text].get(key, period))
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by blanks, but for those that a run holds after its first period."""
    if not runs:
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start) and collapsed, the text without repeats, of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            sizes = np.cumsum([len(t.as_py()) for t in column]) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                split = [WORD.findall(t.as_py()) for t in column[a:b]]
                runs = find_runs(split)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], pa.array([len(t) for t in split], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], RUNS),
                    pa.array([without_repeats(t, r) for t, r in zip(split, runs)], pa.string()),
                ], names=["doc_id", "n_words", "runs", "collapsed"])

    return texts(docs).mapInArrow(scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its runs counted and hashed, its most repetitive run, and a hash of the text without repeats.

    The most repetitive run has the most periods; of equal ones the first, then the one of shorter period stands.
    """
    longer = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        ELSE CAST(signum(a.period - b.period) AS int) END)""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs).withColumn("best", F.try_element_at(longer, F.lit(1)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
