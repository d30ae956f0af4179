"""Held-out accuracy on invented words, and the network's gradient; no text here is real."""

import random

import numpy as np

from cellarstar.llm import toxicity


def rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        text = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(rng.randint(5, 120))]
        if i % 2:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "grobz" + rng.choice(["ka", "lo", "mi"]))
        out.append((i, " ".join(text), i % 2))
    return out


def test_held_out_texts_and_odd_rows(spark):
    network = toxicity.train(spark.createDataFrame(rows(300, 1), "doc_id long, text string, toxic int"))
    odd = [(1000, None, 5), (1001, "", 5), (1002, "?!", 5), (None, "ka lo", 5), (1003, "kalomi " * 20_000 + "grobzka grobzlo grobzmi", 5)]
    docs = spark.createDataFrame(rows(200, 2) + odd, "doc_id long, text string, score int").repartition(3)
    got = {r.doc_id: r.score for r in toxicity.score(docs, network).collect()}
    assert len(got) == 205 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 1) for i in range(200)]) > 0.95
    assert max(got[i] for i in (1000, 1001, 1002, None)) < 0.5 < got[1003]


def test_one_class_and_no_rows(spark):
    frame = spark.createDataFrame(rows(20, 1), "doc_id long, text string, toxic int")
    assert toxicity.train(frame.where("toxic = 1")) == 1.0 and toxicity.train(frame.limit(0)) == 0.0
    assert {r.score for r in toxicity.score(frame, 0.0).collect()} == {0.0}


def test_gradient_of_the_recurrent_layer():
    rng = np.random.default_rng(1)
    x, u, slope = rng.normal(size=(3, 5, 12)), rng.normal(size=(4, 12)), rng.normal(size=(3, 5, 4))
    dx, du = toxicity.recur_back(slope, toxicity.recur(x, u)[1], u)
    for values, found, at in ((x, dx, (1, 2, 7)), (x, dx, (0, 0, 1)), (u, du, (2, 5)), (u, du, (3, 11))):
        sums = []
        for move in (1e-5, -1e-5):
            values[at] += move
            sums.append((toxicity.recur(x, u)[0] * slope).sum())
            values[at] -= move
        assert abs((sums[0] - sums[1]) / 2e-5 - found[at]) < 1e-5
