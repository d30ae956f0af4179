"""Helpers that several operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, a null text as the empty text.

    Selecting first keeps extra columns of any name out of an operator.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def in_fold(folds: int, fold: int, key: str = "doc_id") -> Column:
    """True for rows whose CRC-32 of the id's text leaves ``fold`` modulo ``folds``.

    Rows without an id are in no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, picked by a hash of doc_id.

    The sample only fits a classifier; its size does not grow with the
    table. Labels must have few distinct values.
    """
    counts = rows.groupBy(label).count().limit(1000).collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    spread = 1 << 30
    return (rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(spread)) < share * spread)
            .limit(2 * per_label * max(1, len(counts))))


def blocks(rows: int, per_block: int) -> int:
    return max(1, math.ceil(rows / per_block))
