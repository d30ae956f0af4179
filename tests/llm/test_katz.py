"""The model against plain counting in memory, whose probabilities sum to 1."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarstar.llm import katz


def plain_katz(words, training):
    """Log10 probability of every document, by loops over a bigram model in memory."""
    single = Counter(w for i, ws in words.items() if training(i) for w in ws)
    pairs = Counter(p for i, ws in words.items() if training(i) for p in zip([ws[-1], *ws], ws))
    whole = sum(single.values()) + 0.1 * (len(single) + 1)
    times = Counter(pairs.values())
    factor = katz.discounts(np.array([times[r] for r in range(1, 7)], float))
    kept = {p: c * (factor[c - 1] if c <= 5 else 1) for p, c in pairs.items()}
    after = {}
    for u, w in pairs:
        after.setdefault(u, []).append(w)

    def probability(u, w):
        below = single[u] + 0.1
        if (u, w) in kept:
            return kept[u, w] / below
        free = 1 - sum(kept[u, x] for x in after.get(u, ())) / below
        return free * (single[w] + 0.1) / (whole - sum(single[x] + 0.1 for x in after.get(u, ())))

    for u in [*single, "never seen"]:
        assert sum(probability(u, w) for w in [*single, "never seen"]) == pytest.approx(1)
    return {i: sum(math.log10(probability(u, w)) for u, w in zip([ws[-1], *ws], ws)) for i, ws in words.items()}


@pytest.mark.parametrize("classes", [6, 2048])
def test_scores_equal_plain_counting(spark, classes):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["The", "the", "of", "Äh", "cat", "x y"] + [f"w{k}" for k in range(40)], k=rng.randint(0, 80)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\x1f \t"), (503, "zz " * 30_000), (None, "the cat")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, known string").repartition(3)
    got = {r.doc_id: r for r in katz.score(docs, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False)), classes).collect()}
    words = {i: [w.decode() for w in (t or "").encode().lower().split()] + ["<end>"] for i, t in rows}
    seen = Counter(w for i, ws in words.items() if i is not None and i % 4 for w in ws)
    n, v = sum(seen.values()), len(seen)
    assert len(got) == len(rows)
    expected = plain_katz(words, lambda i: i is not None and i % 4)
    for i, ws in words.items():
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), n)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score == pytest.approx(expected[i], rel=1e-5)


def test_word_order_counts(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 20) for i in range(40)] + [(100, "a b c d a b c d"), (101, "d c b a d c b a")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in katz.score(docs, F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 3


def test_empty_table(spark):
    assert katz.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
