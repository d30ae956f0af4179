"""Text quality by a regularised quadratic discriminant over document statistics.

A text becomes a dozen statistics: its length, its words' lengths, the shares of letters, capitals, digits and
signs, and how much its words and lines repeat. Shares and counts enter as logarithms, which brings their
distributions close to normal. Each class of labelled documents is described by the mean and the covariance of
its statistics, taken over all its rows by Spark. A covariance is shrunk towards that of both classes together
and towards its own diagonal, the more the fewer rows the class has, so that it can always be inverted and a
statistic that never varies in one class does not decide alone.

The score is the probability of label 1: the logistic curve of the difference between the two log densities,
whose Mahalanobis distances come from the inverted Cholesky factors kept with the model.

Texts are read once; only their statistics are written, joined to the labels and scored. Null texts count as
empty. A text without words scores like other such texts in the labels, or low if there are none. Rows that
share a doc_id each count. With labels of one class only, every score is 0 or 1; without labels it is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import in_fold, read_table, texts
from cellarstar.session import materialize

WORD = re.compile("[^\x20\x09-\x0D]+")
STATISTICS = ["length", "word_length", "word_spread", "capitals", "digits", "stops", "signs", "extra_space",
              "repeated_words", "commonest_word", "stuck_words", "repeated_lines"]
PRIOR_ROWS = 50.0  # a class counts as much for its own covariance as this many rows do for the common one
DIAGONAL = 0.1
LEAST_SPREAD = 0.3
KEEP_FROM = 0.3

# Kinds of bytes in UTF-8. Bytes of letters beyond ASCII belong to none.
KINDS = np.zeros((256, 5))
for kind, members in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~"]):
    KINDS[list(members), kind] = 1
KINDS[[c for c in range(256) if not 0x80 <= c < 0xC0], 4] = 1  # the first byte of every character


def share(part: float, whole: float) -> float:
    """Logarithm of a share, with half a case added so that none is a finite value that depends on the length."""
    return float(np.log((part + 0.5) / (whole + 1.0) + 0.002))


def statistics(text: str) -> list[float]:
    """The STATISTICS of one whole text."""
    words = WORD.findall(text)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    capitals, digits, stops, signs, chars = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256) @ KINDS
    lines = [line for line in text.split("\n") if line.strip()]
    stuck = sum(map(str.__eq__, words, words[1:]))
    n = len(words)
    return [np.log1p(n), np.log1p(lengths.mean()) if n else 0.0, np.log1p(lengths.std()) if n else 0.0,
            share(capitals, chars), share(digits, chars), share(stops, n), share(signs, n), share(max(0, chars - lengths.sum() - n), chars),
            share(n - len(counts), n), share(max(counts.values(), default=0), n), share(stuck, n),
            share(len(lines) - len(set(lines)), len(lines))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column("text")], np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T)], names=["doc_id", *STATISTICS])

    return texts(docs).mapInArrow(scan, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class Discriminant:
    """Mean, inverted Cholesky factor of the covariance and constant part of the log density of labels 0 and 1."""

    means: np.ndarray
    inverted: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        bad, good = (c - 0.5 * (((x - m) @ i.T) ** 2).sum(axis=1) for m, i, c in zip(self.means, self.inverted, self.constants))
        return 0.5 * np.tanh(0.5 * (good - bad)) + 0.5


def discriminant(counts: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> Discriminant:
    """The model of two classes, given their rows, means and covariances (divided by the rows)."""
    common = np.average(covariances, axis=0, weights=counts)
    inverted, constants = [], []
    for n, own in zip(counts, covariances):
        mixed = (n * own + PRIOR_ROWS * common) / (n + PRIOR_ROWS)
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(mixed)) + LEAST_SPREAD ** 2 * np.eye(len(own))
        factor = np.linalg.cholesky(mixed)
        inverted.append(np.linalg.inv(factor))
        constants.append(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(inverted), np.array(constants))


def train(labelled: DataFrame, label: str = "quality") -> Discriminant | float:
    """A model from all rows of STATISTICS with label 0 or 1; the share of label 1 if only one class is there."""
    pairs = [(a, b) for a in range(len(STATISTICS)) for b in range(a + 1)]
    rows = (labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("class"))
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(s) for s in STATISTICS],
                 *[F.covar_pop(STATISTICS[a], STATISTICS[b]) for a, b in pairs]).orderBy("class").collect())
    if len(rows) < 2:
        return float(sum(r["class"] for r in rows))
    covariances = np.zeros((2, len(STATISTICS), len(STATISTICS)))
    for full, row in zip(covariances, rows):
        for (a, b), value in zip(pairs, row[2 + len(STATISTICS):]):
            full[a, b] = full[b, a] = value
    return discriminant(np.array([r["n"] for r in rows], float), np.array([r[2:2 + len(STATISTICS)] for r in rows]), covariances)


def score(measured: DataFrame, model: Discriminant | float) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``document_statistics``."""
    if isinstance(model, float):
        return measured.select("doc_id", F.lit(model).alias("score"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], names=["doc_id", "score"])

    return measured.mapInArrow(scan, "doc_id long, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every document; fold 0 of 5 is held out."""
    measured = materialize(document_statistics(read_table(spark, source_dir, "documents")), "text-statistics")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    model = train(measured.where(~in_fold(5, 0)).join(labels, "doc_id"))
    return score(measured, model).select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
