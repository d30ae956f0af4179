"""Toxicity scores by a bidirectional gated recurrent network.

A text is cut into windows of 32 words that overlap by half and cover it whole.
A word enters the network as a learned vector, if it is one of the telling words
of the training sample, and as the sum of the vectors of its letter groups, so
that new forms of a known stem count too. Two
gated recurrent layers read the window in both directions, attention pools
their states, and the strongest window gives the document's score, calibrated
on the training documents.

Training is numpy, on a bounded sample of labelled texts (``TRAIN_DOCS`` per
label). The sample is drawn from the labels, so no other text is read for it. As labels
are given per document, a toxic text is represented by its window with the most
telling words.

Texts without words, null ones too, count as clean. Without
labels of both classes every score is 0, or 1 if all are toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import in_fold, read_table, sample_per_label, texts
from cellarstar.session import materialize

STEP = 16  # a window has two steps
HIDDEN = 8
WORD_SIZE, CHAR_SIZE = 8, 4
VOCABULARY = 4096
GROUP_CHARS = 4
GROUP_BUCKETS = 1 << 17
TRAIN_DOCS = 1000
EPOCHS = 3
CLEAN_LOGIT = -8.0
WINDOWS_AT_ONCE = 1024
CHARS_AT_ONCE = 4_000_000

WORD = re.compile(r"[^\W_]+")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def recur(x: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer over inputs (window, place, 3 gates), and what its gradient needs."""
    size = u.shape[0]
    h, states, kept = np.zeros((len(x), size), x.dtype), [], []
    for t in range(x.shape[1]):
        own = h @ u
        gates = sigmoid(x[:, t, :2 * size] + own[:, :2 * size])
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(x[:, t, 2 * size:] + r * own[:, 2 * size:])
        kept.append((h, z, r, n, own[:, 2 * size:]))
        h = n + z * (h - n)
        states.append(h)
    return np.stack(states, axis=1), kept


def recur_back(slope: np.ndarray, kept: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``recur`` for its inputs and for ``u``."""
    down, du, dh = [], np.zeros_like(u), 0
    for t in reversed(range(slope.shape[1])):
        h, z, r, n, own = kept[t]
        dh = dh + slope[:, t]
        dn = dh * (1 - z) * (1 - n * n)
        dz, dr = dh * (h - n) * z * (1 - z), dn * own * r * (1 - r)
        back = np.concatenate([dz, dr, dn * r], axis=1)
        down.append(np.concatenate([dz, dr, dn], axis=1))
        du += h.T @ back
        dh = dh * z + back @ u.T
    return np.stack(down[::-1], axis=1), du


def letter_groups(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of GROUP_CHARS characters of each word with its edges, and where each word's groups start.

    Groups that would reach over the edge of a word have number 0.
    """
    joined = np.frombuffer((" " + " ".join(distinct) + " " * GROUP_CHARS).encode("utf-32-le"), np.uint32).astype(np.int64)
    code, inside = joined[:1 - GROUP_CHARS].copy(), True
    for i in range(1, GROUP_CHARS):
        code = code * 1_000_003 + joined[i:len(code) + i]
        inside &= (joined[i:len(code) + i] != 32) | (i == GROUP_CHARS - 1)
    groups = np.where(inside, 1 + (code ^ (code >> 29)) % (GROUP_BUCKETS - 1), 0)
    return groups, np.flatnonzero(joined[:len(code)] == 32)[:len(distinct)]


class WindowNetwork:
    """Number 0 stands for a missing word in ``vocabulary`` and for padding in windows."""

    def __init__(self, telling: dict[str, float], telling_groups: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.vocabulary = {w: i for i, w in enumerate(telling, 1)}
        self.p = {"word": start(len(telling) + 1, WORD_SIZE) * 0.1, "group": np.zeros((GROUP_BUCKETS, CHAR_SIZE), np.float32), "attend": start(2 * HIDDEN),
                  "out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        self.p["word"][1:, 0] = np.array(list(telling.values()), np.float32) / 2
        self.p["group"][:, 0] = telling_groups / 4
        for way in "fb":
            self.p |= {way + "x": start(WORD_SIZE + CHAR_SIZE, 3 * HIDDEN), way + "u": start(HIDDEN, 3 * HIDDEN), way + "b": np.zeros(3 * HIDDEN, np.float32)}
        self.scale = (1.0, 0.0)

    def look_up(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of distinct words after one of zeros, with vocabulary numbers, letter groups and their words."""
        known = np.fromiter((self.vocabulary.get(w, 0) for w in distinct), np.int64, len(distinct))
        groups, firsts = letter_groups(distinct)
        vectors = np.zeros((len(distinct) + 1, WORD_SIZE + CHAR_SIZE), np.float32)
        if distinct:
            vectors[1:, :WORD_SIZE] = self.p["word"][known]
            vectors[1:, WORD_SIZE:] = np.add.reduceat(self.p["group"][groups], firsts)
        return vectors, known, groups, np.repeat(np.arange(len(distinct)), np.diff([*firsts, len(groups)]))

    def forward(self, rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of every window; ``rows`` holds positions in ``vectors``."""
        p = self.p
        ahead, kept_f = recur((vectors @ p["fx"] + p["fb"])[rows], p["fu"])
        behind, kept_b = recur((vectors @ p["bx"] + p["bb"])[rows[:, ::-1]], p["bu"])
        states = np.concatenate([ahead, behind[:, ::-1]], axis=2)
        share = np.exp(np.clip(states @ p["attend"], -20, 20)) * (rows > 0)
        share /= share.sum(axis=1, keepdims=True) + 1e-9
        pooled = (share[:, None] @ states)[:, 0]
        return pooled @ p["out"] + p["bias"], (kept_f, kept_b, states, share, pooled)

    def fit(self, rows: np.ndarray, distinct: list[str], target: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> None:
        """Adam over mini-batches of windows."""
        rng, p, step = np.random.default_rng(seed), self.p, 0
        mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(rows)), len(rows) // 256 + 1):
                used, batch = np.unique(np.append(rows[some], 0), return_inverse=True)
                batch = batch[:-1].reshape(len(some), -1)
                vectors, known, groups, owner = self.look_up([distinct[i - 1] for i in used[1:]])
                logit, (kept_f, kept_b, states, share, pooled) = self.forward(batch, vectors)
                error = ((sigmoid(logit) - target[some]) / len(some)).astype(np.float32)
                dpool = error[:, None] * p["out"]
                dshare = (states @ dpool[:, :, None])[:, :, 0]
                dscore = share * (dshare - (share * dshare).sum(axis=1, keepdims=True))
                dstates = share[:, :, None] * dpool[:, None] + dscore[:, :, None] * p["attend"]
                slope = {"out": pooled.T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("bt,bth->h", dscore, states)}
                dvectors = np.zeros_like(vectors)
                for way, kept, own, order in (("f", kept_f, dstates[:, :, :HIDDEN], batch),
                                              ("b", kept_b, dstates[:, ::-1, HIDDEN:], batch[:, ::-1])):
                    dx, slope[way + "u"] = recur_back(own, kept, p[way + "u"])
                    per_word = np.zeros((len(vectors), dx.shape[2]), np.float32)
                    np.add.at(per_word, order, dx)
                    slope[way + "x"], slope[way + "b"] = vectors.T @ per_word, per_word.sum(axis=0)
                    dvectors += per_word @ p[way + "x"].T
                slope["word"], slope["group"] = np.zeros_like(p["word"]), np.zeros_like(p["group"])
                np.add.at(slope["word"], known, dvectors[1:, :WORD_SIZE])
                slope["word"][0] = 0
                np.add.at(slope["group"], groups, dvectors[1:, WORD_SIZE:][owner])
                slope["group"][0] = 0
                step += 1
                for k, s in slope.items():
                    mean[k] += 0.1 * (s - mean[k])
                    square[k] += 0.01 * (s * s - square[k])
                    p[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def logits(self, rows: np.ndarray, distinct: list[str]) -> np.ndarray:
        """Logit of every window; windows without words have that of a clean one."""
        vectors = self.look_up(distinct)[0]
        found = np.concatenate([self.forward(rows[i:i + WINDOWS_AT_ONCE], vectors)[0] for i in range(0, len(rows), WINDOWS_AT_ONCE)])
        return np.where((rows > 0).any(axis=1), found, CLEAN_LOGIT)

    def strongest(self, texts_: list[list[str]]) -> np.ndarray:
        """Logit of the strongest window of every text."""
        rows, firsts, distinct = windows(texts_)
        return np.maximum.reduceat(self.logits(rows, distinct), firsts)

    def scores(self, texts_: list[list[str]]) -> np.ndarray:
        slope, offset = self.scale
        return sigmoid(slope * self.strongest(texts_) + offset).astype(np.float64)


def windows(texts_: list[list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """All overlapping windows as word numbers from 1 (0 fills up), the first of each text, and the distinct words."""
    numbers: dict[str, int] = {}
    steps = [max(2, -(-len(t) // STEP)) for t in texts_]
    flat = np.zeros(sum(steps) * STEP, np.int64)
    at = np.cumsum([0, *steps[:-1]])
    for first, text in zip(at, texts_):
        flat[first * STEP:first * STEP + len(text)] = [numbers.setdefault(w, len(numbers) + 1) for w in text]
    blocks = flat.reshape(-1, STEP)
    inner = np.ones(len(blocks), bool)
    inner[np.cumsum(steps) - 1] = False  # the last step of a text starts no window
    begins = np.flatnonzero(inner)
    return np.concatenate([blocks[begins], blocks[begins + 1]], axis=1), at - np.arange(len(texts_)), list(numbers)


def log_odds(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> np.ndarray:
    """How much likelier something is in a toxic text, drawn to 0 where it is rare in both classes."""
    prior = max(2.0, 0.005 * (n_bad + n_good))
    return np.log((bad + prior) / (n_bad + 2 * prior)) - np.log((good + prior) / (n_good + 2 * prior))


def telling(split: list[list[str]], target: np.ndarray) -> tuple[dict[str, float], np.ndarray]:
    """Log odds of the words that differ most between the classes, and of all letter groups."""
    words_in, groups_in = (Counter(), Counter()), np.zeros((2, GROUP_BUCKETS))
    for text, label in zip(split, target.astype(int)):
        distinct = list(set(text))
        words_in[label].update(distinct)
        groups_in[label][np.unique(letter_groups(distinct)[0])] += 1
    n_good, n_bad = np.bincount(target.astype(int), minlength=2)
    both = sorted(words_in[0] | words_in[1])
    odds = log_odds(*(np.array([words_in[i][w] for w in both]) for i in (1, 0)), n_bad, n_good)
    groups = log_odds(groups_in[1], groups_in[0], n_bad, n_good)
    groups[(groups_in.sum(axis=0) == 0) | (np.arange(GROUP_BUCKETS) == 0)] = 0
    return {both[i]: float(odds[i]) for i in np.argsort(-abs(odds), kind="stable")[:VOCABULARY]}, groups


def train(labelled: DataFrame, per_label: int = TRAIN_DOCS) -> WindowNetwork | float:
    """A network from doc_id, text and toxic (0 or 1); the share of toxic rows if only one class is there."""
    rows = sample_per_label(labelled.where("toxic IN (0, 1) AND text IS NOT NULL"), "toxic", per_label).select("toxic", "text").collect()
    rows.sort()
    target = np.array([r.toxic for r in rows], np.float32)
    if len(set(target)) < 2:
        return float(target.mean()) if len(rows) else 0.0
    split = [words(r.text) for r in rows]
    word_odds, group_odds = telling(split, target)
    network = WindowNetwork(word_odds, group_odds)
    cut, firsts, distinct = windows(split)
    if not distinct:
        return float(target.mean())
    groups, begins = letter_groups(distinct)
    of_word = np.maximum([word_odds.get(w, 0.0) for w in distinct], np.maximum.reduceat(group_odds[groups], begins))
    weight = np.append(0.0, of_word)[cut].max(axis=1)
    owner = np.repeat(np.arange(len(split)), np.diff([*firsts, len(cut)]))
    best = np.lexsort((-weight, owner))[firsts]  # the most telling window of each text
    clear = best[(target == 1) & (weight[best] > 1)] if (weight[best][target == 1] > 1).any() else best[target == 1]
    rng = np.random.default_rng(5)
    clean = np.flatnonzero(target[owner] == 0)
    clean = np.union1d(best[target == 0], rng.choice(clean, min(len(clean), 2 * len(split)), replace=False))
    # Short texts and words never seen are clean: windows cut off after every length, half of them of one unseen word.
    distinct.append("\0\0")
    short = cut[rng.choice(clean, 8 * cut.shape[1])]
    short[::2] = len(distinct)
    short[np.arange(cut.shape[1]) > np.arange(len(short))[:, None] // 8] = 0
    for _ in range(2):  # the second time with the clean windows that the first took for toxic
        chosen = np.concatenate([np.resize(clear, max(len(clear), len(clean) // 3)), clean])
        network.fit(np.concatenate([cut[chosen], short]), distinct, np.append(np.isin(chosen, clear), np.zeros(len(short))).astype(np.float32))
        logits = network.logits(cut, distinct)
        clean = np.union1d(rng.choice(clean, len(clean) // 2, replace=False), np.lexsort((-logits, owner))[firsts][target == 0])
    top = network.strongest(split)
    network.scale = calibrate(top, target)
    return network


def calibrate(logit: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from window logits to document labels."""
    x, w = np.stack([logit, np.ones_like(logit)], axis=1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(50):
        y = sigmoid(x @ w)
        change = np.linalg.solve((x * (y * (1 - y))[:, None]).T @ x + 0.02 * np.eye(2), x.T @ (y - target) + 0.02 * (w - [1, 0]))
        w -= np.clip(change, -0.5, 0.5)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, network: WindowNetwork | float) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text."""
    if isinstance(network, float):
        return texts(docs).select("doc_id", F.lit(network).alias("score"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_py()) for t in batch.column("text")]) // CHARS_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
            found = [network.scores([words(t.as_py()) for t in batch.column("text")[a:b]]) for a, b in zip(cuts, cuts[1:]) if a < b]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.empty(0), *found]))], names=["doc_id", "score"])

    return texts(docs).mapInArrow(scan, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; fold 0 of 5 is held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    chosen = sample_per_label(labels.select("doc_id", "toxic").where("toxic IN (0, 1)").where(~in_fold(5, 0)), "toxic", TRAIN_DOCS)
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    return score(docs, train(labelled)).select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
