"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.session import materialize


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links``.

    ``links`` has two long columns, ``a`` and ``b``. Large-star and small-star
    steps take turns until nothing changes: each hooks the neighbours of a
    node to the smallest of them. The minima are written out first, so that
    a node with very many links is an ordinary skewed join, which Spark
    splits. Nulls and self-links are left out.
    """
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state, now = None, content(pairs)
    while state != now:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(hook(both, both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))).distinct(), "large-star")
        lows = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "small-minima")
        pairs = materialize(hook(large, lows).unionByName(lows.select("a", F.col("low").alias("b"))).distinct(), "small-star")
        state, now = now, content(pairs)
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def content(pairs: DataFrame) -> tuple:
    """Number and order-free checksum of the links."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def hook(pairs: DataFrame, lows: DataFrame) -> DataFrame:
    """Links from the larger neighbours ``b`` of each node ``a`` to its smallest one."""
    return (pairs.join(materialize(lows, "minima"), "a").where("b > low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")))
