"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into overlapping chunks that are pre-tokenised in parallel.
Neighbouring chunks agree on the pre-tokens from the first boundary that
both of them have in their overlap; there the text is cut into pieces, and
the pieces are encoded in parallel. Where an overlap has no common boundary
(one pre-token longer than the overlap), the pieces stay joined. The ids of
a document are those of encoding the text at once. Decoding concatenates
the raw bytes of the ids, so that characters split over several ids return
whole.

A null text counts as empty and has no ids. Rows that share a doc_id, or have
none, each give their own result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarstar.llm.common import read_table, texts

# Contractions, words, numbers, other signs, white space: the published
# split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512

PIECES = "doc_id long, row long, part int, n_tokens long, ids binary, bytes binary"


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


def encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(text: str, low: int, high: int) -> tuple[list[int], list[int]]:
    """Pre-token boundaries of ``text`` before ``low`` and from ``high`` on.

    Only those after a character that is not white space count: a text cut
    there splits into the same pre-tokens as before. Separator control
    characters are left out, as regex libraries class them differently.
    """
    head, tail = [], []
    for m in regex.finditer(SPLIT_PATTERN, text):
        at = m.start()
        if (at < low or at >= high) and at and not text[at - 1].isspace() and not "\x1c" <= text[at] <= "\x1f":
            (head if at < low else tail).append(at)
    return head, tail


def encode(docs: DataFrame, rank_lines: bytes, chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text, in pieces: doc_id, row, part, n_tokens, ids, bytes.

    ``ids`` holds little-endian unsigned 32-bit integers and ``bytes`` what
    they decode to. Texts of up to ``chunk_chars`` characters are one piece
    and are never shuffled. ``row`` is 0 for them and tells the other texts
    apart.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks.value)
        for batch in batches:
            ids = [np.asarray(codec.encode_ordinary(t), "<u4") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row", "part")), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.tobytes() for x in ids], pa.binary()),
                 pa.array([codec.decode_bytes(x.tolist()) for x in ids], pa.binary())],
                names=["doc_id", "row", "part", "n_tokens", "ids", "bytes"])

    def to_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [boundaries(t, overlap_chars, chunk_chars) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([x[i] for x in found], pa.list_(pa.int32())) for i in (0, 1))],
                names=[*batch.schema.names, "head", "tail"])

    rows = texts(docs)
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).select("doc_id", F.lit(0).cast("long").alias("row"), F.lit(0).alias("part"), "text")
    chunks = (rows.where(is_long)
              .withColumn("row", F.monotonically_increasing_id() + 1)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))))
              .select("doc_id", "row", "part",
                      F.expr(f"substring(text, part * {chunk_chars} + 1, {chunk_chars + overlap_chars})").alias("text")))
    marked = chunks.mapInArrow(to_boundaries, "doc_id long, row long, part int, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("doc_id", "row").orderBy("part")

    def first_common(tail, head):
        return F.array_min(F.array_intersect(F.transform(tail, lambda x: x - chunk_chars), head))

    pieces = (marked
              .withColumn("begin", first_common(F.lag("tail").over(order), F.col("head")))
              .withColumn("end", first_common(F.col("tail"), F.lead("head").over(order)))
              .withColumn("is_last", F.lead("part").over(order).isNull())
              .withColumn("piece", F.count("begin").over(order).cast("int"))
              .withColumn("own", F.expr(
                  "substring(text, coalesce(begin, 0) + 1, CASE WHEN is_last THEN length(text) "
                  f"ELSE {chunk_chars} + coalesce(end, 0) END - coalesce(begin, 0))"))
              .groupBy("doc_id", "row", "piece")
              .agg(F.sort_array(F.collect_list(F.struct("part", "own"))).alias("owns"))
              .select("doc_id", "row", F.col("piece").alias("part"), F.array_join("owns.own", "").alias("text")))
    return short.mapInArrow(to_ids, PIECES).unionByName(pieces.mapInArrow(to_ids, PIECES))


def whole(pieces: DataFrame) -> DataFrame:
    """Per document doc_id, n_tokens, ids and bytes, pieces joined in order."""

    def join(rows):
        rows = rows.sort_values("part")
        return rows.iloc[:1][["doc_id"]].assign(n_tokens=rows["n_tokens"].sum(), ids=b"".join(rows["ids"]),
                                                bytes=b"".join(rows["bytes"]))

    return (pieces.where("row = 0").select("doc_id", "n_tokens", "ids", "bytes")
            .unionByName(pieces.where("row > 0").groupBy("doc_id", "row")
                         .applyInPandas(join, "doc_id long, n_tokens long, ids binary, bytes binary")))


def token_digests(docs: DataFrame, rank_lines: bytes, chunk_chars: int = CHUNK_CHARS,
                  overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Per document the number of tokens and SHA-256 of its ids and decoded bytes."""
    return whole(encode(docs, rank_lines, chunk_chars, overlap_chars)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def rank_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return token_digests(read_table(spark, source_dir, "documents"), read_ranks(rank_file(tokenizer_dir)))
