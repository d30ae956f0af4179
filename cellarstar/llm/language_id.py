"""Language identification by a byte-level convolutional network.

Texts are cut into windows of fixed length that cover them whole. Filters of
several widths run over the bytes of a window, the strongest response of each
filter is pooled, and a softmax layer gives the languages' probabilities. A
document gets the language with the highest mean over its windows. The
network is trained in numpy on a bounded sample of labelled rows
(``TRAIN_DOCS`` per language, fewer beyond ``TRAIN_DOCS_IN_ALL``, one window of
each).

A text that is null or has no letter is ``und`` with score 0. With no labelled
rows every text is ``und``. Labels need not be equally frequent, and there may be
thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import in_fold, read_table, texts

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAIN_DOCS = 1500
TRAIN_DOCS_IN_ALL = 60_000
EPOCHS = 12
WINDOWS_AT_ONCE = 32
TEXTS_AT_ONCE = 64

# Byte classes: letters in lower case; digits, white space and other signs as one class each.
CLASSES = np.full(256, 1, np.int16)
CLASSES[[0, 9, 10, 11, 12, 13, 32]] = 0
CLASSES[48:58] = 2
CLASSES[97:123] = CLASSES[65:91] = np.arange(3, 29)
CLASSES[128:] = np.arange(29, 157)
N_CLASSES = 157


def windows(data: bytes) -> np.ndarray:
    """Byte classes in rows of WINDOW, the last one filled up with blanks."""
    rows = CLASSES[np.frombuffer(data, np.uint8)]
    return np.pad(rows, (0, -len(rows) % WINDOW)).reshape(-1, WINDOW)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Weights ``filters[offset, class, filter]``, then ``dense`` and ``bias``.

    Filters narrower than the widest one have zeros at the offsets they lack.
    """

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.used = np.arange(max(WIDTHS))[:, None, None] < np.repeat(WIDTHS, FILTERS)
        self.filters = (rng.normal(0, 0.3, (max(WIDTHS), N_CLASSES, FILTERS * len(WIDTHS))) * self.used).astype(np.float32)
        self.dense = rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def pair_tables(self) -> list[np.ndarray]:
        """Summed weights of two neighbouring bytes, so that one look-up serves both."""
        f = self.filters
        return [(f[i][:, None] + f[i + 1][None]).reshape(-1, f.shape[2]) for i in range(0, len(f), 2)]

    @staticmethod
    def responses(rows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Every filter at every place of each window."""
        pairs = rows[:, :-1].astype(np.int64) * N_CLASSES + rows[:, 1:]
        reach = pairs.shape[1] - 2 * (len(tables) - 1)
        out = tables[0].take(pairs[:, :reach], axis=0)
        for i, table in enumerate(tables[1:], 1):
            out += table.take(pairs[:, 2 * i:2 * i + reach], axis=0)
        return out

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        tables = self.pair_tables()
        top = np.concatenate([np.empty((0, len(self.dense)), np.float32),
                              *(self.responses(rows[i:i + WINDOWS_AT_ONCE], tables).max(axis=1)
                                for i in range(0, len(rows), WINDOWS_AT_ONCE))])
        return softmax(np.maximum(top, 0) @ self.dense + self.bias)

    def fit(self, rows: np.ndarray, target: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Adagrad over mini-batches; the gradient of a filter flows to its strongest place."""
        rng = np.random.default_rng(seed)
        weight = (len(target) / np.maximum(np.bincount(target, minlength=len(self.labels)), 1))[target]
        weight = weight / weight.mean()
        past = [np.full_like(v, 0.1) for v in (self.filters, self.dense, self.bias)]

        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(rows)), len(rows) // 64 + 1):
                out = self.responses(rows[some], self.pair_tables())
                at = out.argmax(axis=1)
                top = np.take_along_axis(out, at[:, None], axis=1)[:, 0]
                hidden = np.maximum(top, 0)
                error = softmax(hidden @ self.dense + self.bias)
                error[np.arange(len(some)), target[some]] -= 1
                error *= weight[some, None]
                back = (error @ self.dense.T) * (top > 0)
                slope = np.zeros_like(self.filters)
                for i in range(len(slope)):
                    np.add.at(slope[i], (rows[some][np.arange(len(some))[:, None], at + i], np.arange(at.shape[1])), back)
                for values, seen, change in zip((self.filters, self.dense, self.bias), past,
                                                (slope * self.used, hidden.T @ error, error.sum(axis=0))):
                    seen += change ** 2
                    values -= 0.1 * change / np.sqrt(seen)


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, picked by a hash of doc_id."""
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return labelled
    wanted = max(1, min(per_language, TRAIN_DOCS_IN_ALL // len(counts)))
    spread = 1 << 30
    # One short row for each language, so that this side is always small.
    shares = labelled.sparkSession.createDataFrame([(r["lang"], int(spread * min(1.0, wanted / r["count"]))) for r in counts],
                                                   "lang string, share long")
    return (labelled.join(F.broadcast(shares), "lang")
            .where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(spread)) < F.col("share"))
            .limit(2 * wanted * len(counts)))


def train(labelled: DataFrame, per_language: int = TRAIN_DOCS) -> ByteNetwork | None:
    """A network for the values of ``lang``, from one window of each sampled text."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    rows = (sample(labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'"), per_language)
            .select("lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("text")).collect())
    rows.sort()
    if not rows:
        return None
    labels = sorted({r.lang for r in rows})
    network = ByteNetwork(labels)
    network.fit(np.concatenate([windows(r.text.encode())[:1] for r in rows if r.text]),
                np.searchsorted(labels, [r.lang for r in rows if r.text]))
    return network


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (mean probability over the windows) of every text."""
    rows = texts(docs).withColumn("readable", F.col("text").rlike(r"\p{L}"))
    if network is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = np.array(batch.column("readable").to_pylist(), bool)
            names, scores = np.full(len(readable), UNKNOWN, object), np.zeros(len(readable))
            places, text = np.flatnonzero(readable), batch.column("text")
            for some in (places[i:i + TEXTS_AT_ONCE] for i in range(0, len(places), TEXTS_AT_ONCE)):
                cut = [windows(text[i].as_py().encode()) for i in some.tolist()]
                firsts = np.cumsum([0, *map(len, cut[:-1])])
                mean = np.add.reduceat(network.probabilities(np.concatenate(cut)), firsts) / [[len(x)] for x in cut]
                names[some] = np.array(network.labels, object)[mean.argmax(axis=1)]
                scores[some] = np.minimum(mean.max(axis=1), 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(scan, "doc_id long, lang_pred string, score double")


def labelled_rows(docs: DataFrame) -> DataFrame:
    """Rows to learn from; those of fold 1 of 3 are held out."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col("lang").cast("string").alias("lang"))
    return rows.where(~in_fold(3, 1))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    docs = read_table(spark, source_dir, "documents")
    return predict(docs, train(labelled_rows(docs))).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")
