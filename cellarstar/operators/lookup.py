"""Lookup joins: size-checked broadcasts, top-1 per key and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarstar.session import broadcast_limit

# (column name, descending) or (column name, descending, nulls first)
OrderSpec = Sequence[tuple]


def bounded_broadcast(df: DataFrame, max_rows: int | None = None,
                      known_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    ``known_rows`` is a proven upper bound on the frame's size (for example
    the row count of the source it was filtered or aggregated from); when
    it is within the limit no job runs. Otherwise the check runs
    ``limit(max_rows + 1).count()``, which stops reading as soon as the
    bound is exceeded. Above the bound the frame is returned unhinted and
    Spark plans a shuffle join (with AQE skew splitting).
    """
    limit = broadcast_limit(df.sparkSession) if max_rows is None else max_rows
    if limit <= 0:
        return df, False
    if known_rows is not None and known_rows <= limit:
        return F.broadcast(df), True
    rows = df.limit(limit + 1).count()
    if rows <= limit:
        return F.broadcast(df), True
    return df, False


def ordering_struct(order: OrderSpec, payload: Sequence[str] = ()) -> Column:
    """A struct whose natural (min) order is ``order``, NULLs last by default.

    Each order column contributes an is-null flag and the value; a
    descending column is negated, so it must be numeric. A third tuple
    element ``True`` puts that column's NULLs first.
    """
    fields = []
    for i, spec in enumerate(order):
        name, descending = spec[0], spec[1]
        nulls_first = len(spec) > 2 and spec[2]
        value = F.col(name)
        fields.append((value.isNotNull() if nulls_first else value.isNull()).alias(f"_n{i}"))
        fields.append((-value if descending else value).alias(f"_v{i}"))
    fields.extend(F.col(p).alias(p) for p in payload)
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec,
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the first row in ``order`` (NULLs last).

    Implemented as ``min`` over an ordering struct, so Spark aggregates
    partially before the shuffle and a very frequent key never gathers its
    rows in one task.
    """
    best = F.min(ordering_struct(order, payload)).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload]))


def top1_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec,
                   payload: Sequence[str]) -> DataFrame:
    """``TOP 1 ... ORDER BY`` per group; same as :func:`first_per_key`."""
    return first_per_key(df, keys, order, payload)


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left",
                max_rows: int | None = None, known_rows: int | None = None) -> DataFrame:
    """Join a lookup table, broadcasting it when its size is proven small."""
    side, _ = bounded_broadcast(dim, max_rows, known_rows)
    return df.join(side, on=on, how=how)


def lookup_key(df: DataFrame, dim: DataFrame, natural: str, key: str,
               default: int | None = None, dim_natural: str | None = None,
               max_rows: int | None = None) -> DataFrame:
    """Replace a natural key by the dimension's surrogate key.

    ``dim`` must hold one row per natural key. Misses get ``default`` (for
    example -1, the unknown member) or stay NULL when ``default`` is None.
    """
    dim_natural = dim_natural or natural
    lookup = dim.select(F.col(dim_natural).alias("_nk"), F.col(key).alias("_sk"))
    side, _ = bounded_broadcast(lookup, max_rows)
    joined = df.join(side, df[natural] == side["_nk"], "left").drop("_nk")
    value = F.col("_sk") if default is None else F.coalesce(F.col("_sk"), F.lit(default))
    return joined.withColumn(key, value.cast("bigint")).drop("_sk")


def enrich(df: DataFrame, dim: DataFrame, on: str, columns: Sequence[str],
           on_duplicate: str = "fail", max_rows: int | None = None) -> DataFrame:
    """Left-join attribute ``columns`` of ``dim`` by ``on``.

    A lookup with repeated keys would multiply rows. ``on_duplicate='fail'``
    raises if the key repeats, ``'first'`` keeps the smallest attribute
    tuple per key, and ``'expand'`` joins as is (rows may multiply).
    """
    side = dim.select(on, *columns)
    if on_duplicate == "fail":
        dups = side.groupBy(on).count().where("count > 1").limit(1).count()
        if dups:
            raise ValueError(f"lookup key {on!r} is not unique")
    elif on_duplicate == "first":
        side = first_per_key(side, [on], [(c, False) for c in columns], columns)
    elif on_duplicate != "expand":
        raise ValueError(on_duplicate)
    return lookup_join(df, side, on, "left", max_rows)
