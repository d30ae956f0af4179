"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts are equal when they are the same after deleting white space. Each
sender (a task's share of the rows) sorts the distinct fingerprints of its
texts and sends every owner of a fingerprint range the Golomb-coded gaps.
The owner answers with a bitmap of the fingerprints that other senders have
too. Only texts behind marked fingerprints, the suspects, are then compared
byte by byte; every other text is known to be unique after a few bits.

Of equal texts the row with the most code points in the original text stays,
then the one with the smallest doc_id. A null text counts as empty, and empty
texts equal each other. Rows that repeat a doc_id count each and share one
fate. A row without doc_id stays only if no equal row has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.common import WHITE_SPACE, blocks, read_table, texts
from cellarstar.session import materialize

# Fingerprints that one owner gathers, and rows that one sender sorts at once.
PER_OWNER = 1 << 20
PER_SENDER = 1 << 20
# Bits beyond log2(rows): about one unique text in a thousand becomes a suspect.
SPARE_BITS = 10
# Stands for a missing doc_id where rows are matched.
NO_ID = -(1 << 63)


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct numbers as gaps: remainder width, unary quotients, remainders."""
    gaps = np.diff(values, prepend=values[:1] * 0).astype(np.int64)
    width = max(0, int(gaps.mean() * 0.69).bit_length() - 1)
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * width).reshape(n, width)
    return np.cumsum((high << width) + low @ (1 << np.arange(width, dtype=np.int64)))


def outboxes(prints: DataFrame, owners: int, bits: int) -> DataFrame:
    """One row per sender and owner: the coded fingerprints, and whose they are."""
    schema = pa.schema([("sender", pa.string()), ("owner", pa.int32()), ("n", pa.int32()), ("width", pa.int32()),
                        ("unary", pa.binary()), ("rest", pa.binary()), ("ids", pa.list_(pa.int64())),
                        ("slots", pa.list_(pa.int32()))])
    span = -(-(1 << bits) // owners)

    def pack(name: str, ids: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        cuts = np.searchsorted(prints, np.arange(owners + 1) * span)
        rows = []
        for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                own, slots = np.unique(prints[a:b] - owner * span, return_inverse=True)
                rows.append((name, owner, len(own), *golomb_encode(own), ids[a:b], slots))
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held, rows, sent = [], 0, 0
        for batch in batches:
            held.append([batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_id", "print")])
            rows += batch.num_rows
            if rows >= PER_SENDER:
                yield pack(f"{TaskContext.get().partitionId()}-{sent}", *map(np.concatenate, zip(*held)))
                held, rows, sent = [], 0, sent + 1
        if rows:
            yield pack(f"{TaskContext.get().partitionId()}-{sent}", *map(np.concatenate, zip(*held)))

    own = prints.select("row_id", F.shiftrightunsigned("print", 64 - bits).alias("print"))
    return own.mapInArrow(send, "sender string, owner int, n int, width int, unary binary, rest binary, "
                                "ids array<long>, slots array<int>")


def answers(sent: DataFrame) -> DataFrame:
    """Per sender and owner a bitmap of the fingerprints that other senders have as well."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*x) for x in zip(rows["n"], rows["width"], rows["unary"], rows["rest"])]
        _, at, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        marks = np.split(count[at] > 1, np.cumsum(rows["n"])[:-1])
        return rows[["sender", "owner"]].assign(marks=[np.packbits(m).tobytes() for m in marks])

    return (sent.select("sender", "owner", "n", "width", "unary", "rest")
            .groupBy("owner").applyInPandas(answer, "sender string, owner int, marks binary"))


def suspects(sent: DataFrame, answered: DataFrame) -> DataFrame:
    """row_id of the rows whose fingerprint another row has, with the sender or elsewhere."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, slots, n, marks in zip(batch["ids"], batch["slots"], batch["n"], batch["marks"]):
                marked = np.unpackbits(np.frombuffer(marks, np.uint8), count=n).astype(bool)
                yield pd.DataFrame({"row_id": ids[(marked | (np.bincount(slots, minlength=n) > 1))[slots]]})

    return sent.join(answered, ["sender", "owner"]).select("ids", "slots", "n", "marks").mapInPandas(read, "row_id long")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = texts(docs)
    plain = F.regexp_replace("text", WHITE_SPACE, "")
    row_id = F.coalesce("doc_id", F.lit(NO_ID))
    prints = materialize(
        rows.withColumn("plain", plain)
        .select("doc_id", F.length("text").alias("n_chars"), F.xxhash64("plain").alias("print"),
                F.unhex(F.sha2("plain", 256)).alias("digest")), "text-prints")
    n = prints.count()
    bits = min(62, max(1, n).bit_length() + SPARE_BITS)
    sent = materialize(outboxes(prints.withColumn("row_id", row_id), blocks(n, PER_OWNER), bits), "outboxes")
    suspect = materialize(suspects(sent, answers(sent)).distinct(), "suspects")

    # Equal bytes meet by the text itself; copies are combined before the shuffle.
    equal = (rows.join(suspect, row_id == F.col("row_id"), "left_semi")
             .groupBy(plain.alias("plain"), F.length("text").alias("n_chars"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
             .select(F.unhex(F.sha2("plain", 256)).alias("digest"), "n_chars", "n", "first_id")
             .groupBy("digest")
             .agg(F.sum("n").alias("group_size"),
                  F.min(F.struct(F.col("first_id").isNull(), -F.col("n_chars"), "first_id"))["first_id"].alias("keep_id"))
             .where("group_size > 1"))
    return (prints.join(materialize(equal, "equal-texts"), "digest", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The duplicate classes of all documents."""
    return duplicate_classes(read_table(spark, source_dir, "documents"))
