"""Prepares a document corpus for training: filter, deduplicate, clean, tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and all documents that the stage
before it kept. All but the last return the columns of ``documents``;
the last returns token ids. ``sf_dir`` is the folder with the source tables.

* Language ID: documents go if they have no letters or if no language of
  the labelled rows fits them.
* Exact duplicates: the longest original of equal texts stays.
* Near duplicates: the document with the smallest id of each group stays.
* Benchmark decontamination: documents that contain a benchmark item go.
* Byte-level BPE: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and
  the SHA-256 of the bytes that the ids decode to.

Null texts have no language and go with the first stage. Rows that share a
doc_id share their fate; rows without one are never dropped by a later stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm import byte_bpe, decontamination, exact_dedup, language_id, simhash_dedup
from cellarstar.llm.common import read_table
from cellarstar.session import materialize

# No learned language fits a text whose best one is hardly likelier than an even guess: by less than
# this share of the way from there to certainty.
MIN_LANGUAGE_LEAD = 1 / 15


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the documents in ``dropped``, whose ids are written out so that their size is known."""
    ids = materialize(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    network = language_id.train(language_id.labelled_rows(docs))
    guess = 1 / len(network.labels) if network else 0
    found = language_id.predict(docs, network)
    return without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN)
                                     | (F.col("score") < guess + (1 - guess) * MIN_LANGUAGE_LEAD)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, exact_dedup.duplicate_classes(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, simhash_dedup.near_copies(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokens = byte_bpe.whole(byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.rank_file())))
    return tokens.select("doc_id", "n_tokens", "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
