"""Finds passages of benchmark items in documents, edited copies included.

Seeds are pairs of neighbouring words of an item; in a document one more word
may stand between them. An item that aligns well enough keeps a certain number
of its pairs, whatever the edits are: a word changed or missing costs 3 points
and breaks two pairs at most. So the rarest pairs of an item are its seeds, by
their counts over all documents, and the most common ones are left out as far
as half of the pairs that must remain are still among the seeds. Where that
many seeds lie close enough together, Smith-Waterman alignment of the words gives the
score: 1 for the whole item word by word, less for changed, missing or added
words. From a lowest score of 0.3 on, the result is the same as if every item
were aligned with every document, so seeds and passes only decide the work.

An item is found if it reaches the lowest score and as many points as five
words in a row (the whole item, if it is shorter). Words are runs of letters
and digits in lower case. Null and empty texts and items match nothing. Equal
items are each reported. Rows that repeat a doc_id or item_id give one row with
the best score. Rows without doc_id are reported with null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import read_table, texts

LEAST_WORDS = 5
MIN_SCORE = 0.5
# Pairs of a seed and an item that are looked at together, which bounds memory.
PAIRS_AT_ONCE = 20_000
# Distinct item words that travel to the tasks at once; larger test sets go in several passes.
WORDS_PER_PASS = 1_000_000

WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def align(passage: Sequence, item: Sequence) -> float:
    """Best local alignment of the words over that of the item with itself.

    A match counts 2; a changed, missing or added word costs 1.
    """
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    row = np.array([number.get(w, -1) for w in passage])
    steps = np.arange(len(row) + 1)
    above, best = np.zeros(len(row) + 1, np.int64), 0
    for w in item:
        now = np.maximum(above - 1, 0)
        now[1:] = np.maximum(now[1:], above[:-1] + np.where(row == number[w], 2, -1))
        above = np.maximum.accumulate(now + steps) - steps  # words added to the passage
        best = max(best, int(above.max()))
    return best / (2 * len(item)) if item else 0.0


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def word_pairs(ids: np.ndarray, gaps: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of known words that stand ``gaps`` apart, and the places of their first words."""
    known, pairs, places = ids > 0, [], []
    for gap in gaps:
        at = np.flatnonzero(known[:max(0, len(ids) - gap)] & known[gap:])
        pairs.append(ids[at] << 32 | ids[at + gap])
        places.append(at)
    return np.concatenate(pairs), np.concatenate(places)


def find_in(pairs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``pairs`` are in the sorted ``wanted``, and where."""
    at = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
    hit = np.flatnonzero(wanted[at] == pairs)
    return hit, at[hit]


def limits(lengths: np.ndarray, min_score: float) -> dict[str, np.ndarray]:
    """Per item the lowest score, the words that a copy spans at most, the pairs it keeps at least and the seeds it must show."""
    least = np.maximum(min_score, np.minimum(lengths, LEAST_WORDS) / lengths)
    lost = np.floor(2 * lengths * (1 - least) + 1e-9).astype(np.int64)
    kept = np.maximum(1, lengths - 1 - 2 * lost // 3)
    return {"least": least, "span": lengths + lost, "kept": kept, "seeds": (kept + 1) // 2}


def seed_index(items: list[np.ndarray], pairs: list[np.ndarray], distinct: np.ndarray, counts: np.ndarray, min_score: float) -> dict:
    """The items' seeds, sorted, and for each the items that have it; arrays only, as it travels to the tasks."""
    index = limits(np.array([len(x) for x in items]), min_score)
    chosen = []
    for number, own in enumerate(pairs):
        place = np.searchsorted(distinct, own)
        n = len(own) - index["kept"][number] + index["seeds"][number]
        rarest = np.unique(own[np.lexsort((own, counts[place]))[:n]])
        chosen.append((rarest, np.full(len(rarest), number)))
    seeds, owner = (np.concatenate(x) for x in zip(*chosen))
    order = np.argsort(seeds, kind="stable")
    grams, first, n = np.unique(seeds[order], return_index=True, return_counts=True)
    return index | {"grams": grams, "first": first, "n": n, "owner": owner[order], "items": items}


def stretches(ids: np.ndarray, index: dict, gaps: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Item, start and end of the stretches of a text that have enough of an item's seeds."""
    pairs, places = word_pairs(ids, gaps)
    hit, gram = find_in(pairs, index["grams"])
    order = np.argsort(places[hit], kind="stable")
    places, gram = places[hit][order], gram[order]
    n, begin = index["n"][gram], 0
    total, widest = np.cumsum(n), int(index["span"].max())
    while begin < len(places):
        # Each part also sees the seeds that one copy can reach beyond its end.
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + PAIRS_AT_ONCE)))
        some = slice(begin, int(np.searchsorted(places, places[end - 1] + widest, "right")))
        begin = end
        at, item = np.repeat(places[some], n[some]), index["owner"][runs(index["first"][gram[some]], n[some])]
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        last = np.arange(len(at)) + index["seeds"][item] - 1
        inside = np.minimum(last, len(at) - 1)
        enough = (last < len(at)) & (item[inside] == item) & (at[inside] - at < index["span"][item])
        at, item = at[enough], item[enough]
        if len(at):
            new = np.flatnonzero((np.diff(item) != 0) | (np.diff(at) > index["span"][item[1:]])) + 1
            first, final = np.concatenate(([0], new)), np.concatenate((new, [len(at)])) - 1
            reach = index["span"][item[first]]
            yield from zip(item[first].tolist(), np.maximum(0, at[first] - reach).tolist(),
                           np.minimum(len(ids), at[final] + reach + 1).tolist())


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                 words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, score, start, passage.

    ``start`` counts the document's words before the passage.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("item"))
    items = items.where("item IS NOT NULL")
    n_words = items.agg(F.sum(F.length("item"))).first()[0] or 0
    passes = 1 + n_words // (2 * words_per_pass)
    found = None
    for number in range(passes):
        part = aligned(texts(docs), items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number), min_score)
        found = part if found is None else found.unionByName(part)
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", (-F.col("start")).alias("back"), "passage")).alias("best"))
            .select("doc_id", "item_id", "best.score", (-F.col("best.back")).alias("start"), "best.passage"))


def aligned(docs: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    """Scores of all stretches that reach the lowest score, for items that fit into the tasks' memory."""
    spark: SparkSession = docs.sparkSession
    numbers: dict[tuple[str, ...], int] = {}
    listed = [(numbers.setdefault(tuple(w), len(numbers)), item_id) for item_id, item in items.toLocalIterator() if (w := words(item))]
    if not listed:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, start long, passage string")
    vocabulary: dict[str, int] = {}
    ids = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in item], np.int64) for item in numbers]
    # An item of a single word pairs it with itself.
    pairs = [word_pairs(x, (min(1, len(x) - 1),))[0] for x in ids]
    gaps = (0, 1, 2) if min(map(len, ids)) == 1 else (1, 2)
    distinct = np.unique(np.concatenate(pairs))
    known = spark.sparkContext.broadcast(vocabulary)
    index = spark.sparkContext.broadcast(seed_index(ids, pairs, distinct, pair_counts(docs, known, distinct, gaps), min_score))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, number = index.value, known.value
        score = lru_cache(4096)(lambda passage, item: align(np.frombuffer(passage, np.int64).tolist(), own["items"][item].tolist()))
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                for item, low, high in stretches(numbered := numbers_of(found, number), own, gaps):
                    reached = score(numbered[low:high].tobytes(), item)
                    if reached >= own["least"][item]:
                        out.append((doc_id, item, reached, low, " ".join(found[low:high])))
            yield pd.DataFrame(out, columns=["doc_id", "item_no", "score", "start", "passage"]).astype({"doc_id": "Int64"})

    scored = docs.mapInPandas(scan, "doc_id long, item_no long, score double, start long, passage string")
    return scored.join(F.broadcast(spark.createDataFrame(listed, "item_no long, item_id long")), "item_no").drop("item_no")


def numbers_of(found: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    """The numbers of the words, 0 for those of no item."""
    return np.fromiter((vocabulary.get(w, 0) for w in found), np.int64, len(found))


def pair_counts(docs: DataFrame, known, distinct: np.ndarray, gaps: Sequence[int]) -> np.ndarray:
    """How often each of the items' word pairs occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(distinct)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for text in batch["text"]:
                pairs, _ = word_pairs(numbers_of(words(text), known.value), gaps)
                np.add.at(counts, find_in(pairs, wanted.value)[1], 1)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": seen, "n": counts[seen]})

    totals = docs.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(distinct), np.int64)
    counts[totals["pair"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    return counts


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
