"""Temporal operators: validity intervals and as-of / interval joins.

A versioned history (one row per change, start instant only) becomes
half-open intervals ``[valid_from, valid_to)``; facts are matched to the
interval holding their timestamp. Two physical strategies:

* ``broadcast`` - the intervals are small (checked by row count); an
  equi-join on the key plus a range predicate, planned as a broadcast hash
  join, with no shuffle of the fact side and no skew exposure.
* ``bucketed`` - large histories: every interval is repeated once per
  time bucket it overlaps, and facts join on (key, bucket) plus the range
  predicate. A hot key is spread over its buckets instead of one task. All
  bounds come from the intervals, so the facts may be a stream.

The validity intervals of a key never overlap, so a join with them keeps the
number of rows. Other periods may overlap: a row then comes once for each
period that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.operators.lookup import bounded_broadcast

# Bucket of fact rows without a timestamp (they match only open intervals).
UNDATED_BUCKET = "9999-12-01"


def validity_intervals(df: DataFrame, key: str, start: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``valid_to``: the next later distinct start of the same key.

    ``df`` should hold one row per (key, start). The latest interval stays
    open (NULL). A row with a NULL start gets a NULL end and is never
    matched by the joins below.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first())
    nxt = F.lead(F.col(start)).over(w)
    out = df.withColumn(valid_to, F.when(F.col(start).isNotNull(), nxt))
    return out.withColumnRenamed(start, valid_from) if start != valid_from else out


def _range_condition(ts: Column, start: Column, end: Column, undated_open: bool) -> Column:
    dated = (ts >= start) & (end.isNull() | (ts < end))
    cond = start.isNotNull() & dated
    if undated_open:
        cond = start.isNotNull() & (dated | (ts.isNull() & end.isNull()))
    return cond


def interval_join(df: DataFrame, intervals: DataFrame, key: str, ts: str,
                  columns: Sequence[str], valid_from: str = "valid_from",
                  valid_to: str = "valid_to", undated: str = "open",
                  strategy: str = "auto", bucket: str = "month",
                  max_rows: int | None = None, known_rows: int | None = None,
                  how: str = "left") -> DataFrame:
    """Join interval attributes ``columns`` to each row of ``df`` (``how``: left or inner).

    A row matches the interval of its ``key`` with
    ``valid_from <= ts < valid_to`` (NULL ``valid_to`` is open). With
    ``undated='open'`` a row whose ``ts`` is NULL takes the open (latest)
    interval; with ``undated='none'`` it matches nothing. ``strategy``
    ``'broadcast'`` forces the broadcast plan (the caller vouches for the
    size), ``'bucketed'`` the bucketed one, ``'auto'`` checks the size.
    """
    iv = intervals.select(F.col(key).alias("_k"), F.col(valid_from).alias("_from"),
                          F.col(valid_to).alias("_to"), *columns)
    undated_open = undated == "open"
    if strategy in ("auto", "broadcast"):
        if strategy == "broadcast":
            side, small = F.broadcast(iv), True
        else:
            side, small = bounded_broadcast(iv, max_rows, known_rows)
        if small:
            cond = (F.col(key) == side["_k"]) & _range_condition(
                F.col(ts), side["_from"], side["_to"], undated_open)
            return df.join(side, cond, how).drop("_k", "_from", "_to")
    if strategy not in ("auto", "bucketed"):
        raise ValueError(strategy)
    return _bucketed_join(df, iv, key, ts, undated_open, bucket, how)


def _bucketed_join(df: DataFrame, iv: DataFrame, key: str, ts: str, undated_open: bool,
                   bucket: str, how: str) -> DataFrame:
    undated = F.lit(UNDATED_BUCKET).cast("date")
    iv = iv.where(F.col("_from").isNotNull() & (F.col("_to").isNull() | (F.col("_to") > F.col("_from"))))
    # After the latest bound nothing changes: open intervals end in its bucket, and later rows look there.
    latest = iv.agg(F.max(F.to_date(F.greatest("_from", "_to")))).first()[0]
    last = F.trunc(F.lit(latest.isoformat() if latest else "1900-01-01").cast("date"), bucket)
    first = F.trunc(F.to_date(F.col("_from")), bucket)
    end = F.when(F.col("_to").isNull(), last).otherwise(
        F.trunc(F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")), bucket))
    spread = iv.withColumn("_bucket", F.explode(F.sequence(first, end, F.expr(f"INTERVAL 1 {bucket.upper()}"))))
    if undated_open:
        spread = spread.unionByName(iv.where(F.col("_to").isNull()).withColumn("_bucket", undated))
    of_row = F.least(F.trunc(F.to_date(F.col(ts)), bucket), last)
    left = df.withColumn("_fb", F.when(F.col(ts).isNull(), undated).otherwise(of_row))
    cond = ((left[key] == spread["_k"]) & (left["_fb"] == spread["_bucket"])
            & _range_condition(left[ts], spread["_from"], spread["_to"], undated_open))
    return left.join(spread, cond, how).drop("_k", "_from", "_to", "_bucket", "_fb")


def asof_join(df: DataFrame, history: DataFrame, key: str, ts: str, start: str,
              columns: Sequence[str], order: Sequence[tuple] = (), undated: str = "latest",
              known_rows: int | None = None) -> DataFrame:
    """Attributes of the latest history row starting at or before ``ts``.

    ``history`` has one row per change (start only). Rows sharing a start
    are resolved by ``order`` (column, descending[, nulls first]) before
    intervals are formed, so the join never multiplies rows. An undated row
    takes the newest version (``undated='latest'``) or nothing
    (``'null'``).
    """
    from cellarstar.operators.lookup import ordering_struct
    grouped = history.groupBy(key, start).agg(
        F.min(ordering_struct(list(order), list(columns))).alias("_w"))
    flat = grouped.select(key, start, *[F.col(f"_w.{c}").alias(c) for c in columns])
    iv = validity_intervals(flat, key, start, "_vf", "_vt")
    return interval_join(df, iv, key, ts, list(columns), "_vf", "_vt",
                         undated="open" if undated == "latest" else "none",
                         known_rows=known_rows)


def asof_key_lookup(df: DataFrame, dim: DataFrame, key: str, ts: str, start: str,
                    surrogate: str, order: Sequence[tuple] = (),
                    known_rows: int | None = None) -> DataFrame:
    """Surrogate key of the dimension version in force; undated rows get NULL."""
    return asof_join(df, dim, key, ts, start, [surrogate], order, undated="null",
                     known_rows=known_rows)


def all_versions_join(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Join every version of a versioned dimension by id alone (one output
    row per matching version; a row without a match is kept once)."""
    return df.join(dim, on=key, how="left")
