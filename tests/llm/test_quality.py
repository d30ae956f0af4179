"""The quality classifier: its densities against a direct formula, and accuracy on documents it has not seen."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from cellarstar.llm import quality
from tests.conftest import data_root


def test_scores_follow_the_densities():
    rng = np.random.default_rng(1)
    size, counts = len(quality.STATISTICS), np.array([40.0, 300.0])
    means, roots = rng.normal(size=(2, size)), rng.normal(size=(2, size, size))
    covariances = roots @ roots.transpose(0, 2, 1) / size
    x = rng.normal(size=(20, size))
    density = []
    for n, mean, own in zip(counts, means, covariances):
        mixed = (n * own + quality.PRIOR_ROWS * np.average(covariances, axis=0, weights=counts)) / (n + quality.PRIOR_ROWS)
        mixed = (1 - quality.DIAGONAL) * mixed + quality.DIAGONAL * np.diag(np.diag(mixed)) + quality.LEAST_SPREAD ** 2 * np.eye(size)
        away = x - mean
        density.append(n * np.exp(-0.5 * np.einsum("ri,ij,rj->r", away, np.linalg.inv(mixed), away)) / np.sqrt(np.linalg.det(mixed)))
    assert np.allclose(quality.discriminant(counts, means, covariances).scores(x), density[1] / (density[0] + density[1]))


def prose(rng):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 60))).capitalize() + "."


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng) if i % 3 else prose(rng).replace(" ", "$$$ ").upper(), int(i % 3 > 0), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, length string")
    measured = quality.document_statistics(docs)
    labels = docs.select("doc_id", "quality")
    model = quality.train(measured.where("doc_id < 450").join(labels, "doc_id"))
    held = quality.score(measured.where("doc_id >= 450"), model).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= quality.KEEP_FROM) == (r.quality == 1) for r in held]) > 0.98
    odd = spark.createDataFrame([(None, "one"), (1, None), (1, ""), (2, "\n\n"), (3, "word " * 50_000)], "doc_id long, text string")
    scores = [r.score for r in quality.score(quality.document_statistics(odd), model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    one_class = measured.join(labels, "doc_id").where("quality = 1")
    assert quality.train(one_class) == 1.0 and quality.train(one_class.limit(0)) == 0.0
    assert quality.score(measured.limit(0), model).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
