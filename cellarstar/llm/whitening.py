"""Whitening of embeddings: components of equal variance that do not correlate.

1. Every entry becomes a whole number of 1/1024 steps, so sums over any number of vectors are exact and do not
   depend on the order of rows.
2. Tasks sum the products of centred entries; Spark adds up these scatter matrices, entry by entry. Only the
   matrix of one dimension by another reaches the driver, whatever the number of vectors.
3. A pivoted Cholesky factorisation of the covariance stops at its rank. One-sided Jacobi then turns the columns
   of the triangular factor until they are orthogonal. Their squared lengths are the eigenvalues and their
   directions the components, without ever forming the eigenvalue problem.
4. Vectors are centred, projected on the components and divided by the standard deviation there.

Vectors that are null or hold null or non-finite entries are left out, and so are those with entries beyond
2**52 and those of another length than most (of equally common lengths the greatest counts). Repeated vectors
count as often as they come. Directions without variance give no component: equal vectors, or a single one,
give no rows at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import read_table

STEPS = 1024  # steps to a unit
OFFSET = 100_000  # added to every step count
LARGEST = 2.0 ** 52
COMPONENTS = 8
ENTRIES_AT_ONCE = 1 << 21


def stepped(batch: pa.RecordBatch, size: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries in steps of the usable vectors, in blocks of equal length; only of length ``size`` if given."""
    column = batch.column("vector")
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    for length in np.unique(lengths) if size is None else [size]:
        rows = np.flatnonzero(lengths == length)
        for some in np.array_split(rows, len(rows) * length // ENTRIES_AT_ONCE + 1) if length else []:
            entries = column.take(pa.array(some)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            entries = entries.reshape(len(some), length)
            good = (np.abs(entries) <= LARGEST / STEPS).all(axis=1)
            if good.any():
                yield batch.column("vec_id").take(pa.array(some[good])), np.floor(entries[good] * STEPS).astype(np.int64) + OFFSET


@dataclass
class Centre:
    """Number of vectors and exact sum of each dimension."""

    n: int
    sums: list[int]

    def __post_init__(self) -> None:
        self.middle = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.middle) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(n * x - sums) ** 2`` for every vector."""
        x, rest = x - self.middle, self.rest
        if (int(np.abs(x).max(initial=0)) + 1) * max(int(np.abs(x).max(initial=0)), self.n) * len(rest) >= 1 << 63:
            x, rest = x.astype(object), rest.astype(object)
        constant = sum(r * r for r in self.rest.tolist())
        return [self.n ** 2 * int(a) - 2 * self.n * int(b) + constant for a, b in zip((x * x).sum(axis=1), (x * rest).sum(axis=1))]


def find_centre(vectors: DataFrame) -> Centre | None:
    """Exact sums over all usable vectors of the most common length."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in stepped(batch):
                high = x >> 26  # sums of both halves fit for any batch
                halves = high.sum(axis=0), (x - (high << 26)).sum(axis=0)
                size = x.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (np.full(size, size), np.arange(size), np.full(size, len(x)), *halves)],
                                                 names=["size", "place", "n", "high", "low"])

    parts = vectors.mapInArrow(add_up, "size long, place long, n long, high long, low long")
    total = parts.groupBy("size", "place").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")])
    most = total.where("place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    rows = total.where(F.col("size") == most["size"]).orderBy("place").collect()
    return Centre(int(most["n"]), [(int(r["high"]) << 26) + int(r["low"]) for r in rows])


def mean_products(vectors: DataFrame, centre: Centre, size: int, values) -> np.ndarray:
    """The mean, over all usable vectors, of ``values(x)`` times itself, as a matrix of ``size`` by ``size``."""
    length, upper = len(centre.sums), np.triu_indices(size)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in stepped(batch, length):
                v = values(x)
                total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "total"])

    out = np.zeros((size, size))
    for i, j, total in vectors.mapInArrow(add_up, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = total / centre.n
    return out


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """``l`` with as many columns as ``v`` has rank and ``l @ l.T == v``; triangular but for the order of its rows."""
    rest, columns = np.diag(v).copy(), []
    least = len(v) * np.finfo(float).eps * rest.max(initial=0)
    while len(columns) < len(v):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            break
        column = v[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(v)))
        column /= np.sqrt(rest[pivot])
        rest -= column * column
        rest[pivot] = -np.inf
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(v), 0))


def orthogonal_columns(l: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """The columns of ``l`` turned against each other until all are orthogonal, longest first.

    A sweep meets every pair once, in rounds of separate pairs that turn together.
    """
    l = np.concatenate([l, np.zeros((len(l), l.shape[1] % 2))], axis=1)
    n = l.shape[1]
    seats = np.arange(n)
    for _ in range(sweeps if n else 0):
        largest = 0.0
        for _ in range(n - 1):
            a, b = seats[:n // 2], seats[n // 2:][::-1]
            x, y = l[:, a], l[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            cosine = np.divide(np.abs(xy), size, out=np.zeros_like(xy), where=size > 0)
            largest = max(largest, cosine.max())
            turn = cosine > 1e-16
            ratio = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            t = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            c = 1 / np.hypot(1.0, t)
            l[:, a], l[:, b] = c * x - c * t * y, c * t * x + c * y
            seats[1:] = np.roll(seats[1:], 1)
        if largest < 1e-15:
            break
    return l[:, np.argsort(-(l * l).sum(axis=0), kind="stable")]


@dataclass
class Whitening:
    """Eigenvalues, components as columns, and the share of the whole variance that each explains."""

    centre: Centre
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ (self.components / np.sqrt(self.values))


def renamed(embeddings: DataFrame, vector: str) -> DataFrame:
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))


def fit(embeddings: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> Whitening | None:
    """The strongest components of all usable vectors; None if there is no vector."""
    vectors = renamed(embeddings, vector)
    centre = find_centre(vectors)
    if centre is None:
        return None
    covariance = mean_products(vectors, centre, len(centre.sums), centre.centred)
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned * turned).sum(axis=0)
    kept = np.flatnonzero(values > len(covariance) * np.finfo(float).eps * values.max(initial=0))[:components]
    directions = turned[:, kept] / np.sqrt(values[kept])
    if len(kept):
        directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    return Whitening(centre, values[kept], directions, values[kept] / max(np.trace(covariance), np.finfo(float).tiny))


def identity_error(embeddings: DataFrame, whitening: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, in its worst entry."""
    size = len(whitening.values)
    found = mean_products(renamed(embeddings, vector), whitening.centre, size, whitening.apply)
    return float(np.abs(found - np.eye(size)).max(initial=0))


def whiten(embeddings: DataFrame, whitening: Whitening | None, vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component: vec_id, component (from 1), deviation, whitened and explained.

    ``deviation`` is the exact squared distance of n times the vector, in steps, from the sum of all; null if it
    has over 38 digits.
    """
    size = len(whitening.values) if whitening else 0
    digits = pa.decimal128(38, 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in stepped(batch, len(whitening.centre.sums)) if size else []:
                squares = [Decimal(d) if d < 10 ** 38 else None for d in whitening.centre.deviations(x)]
                row = np.repeat(np.arange(len(x)), size)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(squares, digits).take(pa.array(row)), pa.array(whitening.apply(x).ravel()),
                    pa.array(np.tile(whitening.explained, len(x)))], names=["vec_id", "component", "deviation", "whitened", "explained"])

    return renamed(embeddings, vector).mapInArrow(scan, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All usable vectors of the embeddings table on its eight strongest components, with a measure of the fit.

    ``deviation`` is null where it does not fit a long.
    """
    embeddings = read_table(spark, source_dir, "embeddings")
    whitening = fit(embeddings)
    n, error = (whitening.centre.n, identity_error(embeddings, whitening)) if whitening else (0, 0.0)
    return whiten(embeddings, whitening).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))
