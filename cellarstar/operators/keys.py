"""Dense, repeatable surrogate keys.

Keys are numbered ``start, start + 1, ...`` in a total order of the given
columns (ascending, NULLs first), so a rebuild from the same input gives
the same keys whatever the partitioning. Rows equal in every order column
are interchangeable.

* small inputs (row count proven below a bound) are numbered by
  ``row_number`` over one ordered window;
* large inputs are range-partitioned on the order, sorted within partitions,
  tagged with ``monotonically_increasing_id`` (partition in the high bits,
  position in the low bits) and written once, as a Parquet table in the
  shared checkpoint folder. The counts per partition are read from the tag
  column alone (one small row per partition reaches the driver) and each key
  is computed from the tag, so counting and numbering see the same
  partitions even though sampled range bounds differ from one execution to
  the next. The written table also keeps numbering stable when executors are
  lost. Sampling the ranges repeats only the steps since the last shuffle;
* where the first order column of the same rows is stored already, ranges and
  counts are taken from there. Each row then goes to its range at once and is
  numbered there: nothing is computed twice or written in between. If one
  value is so frequent that its range would not fit a task, the rows are
  numbered as above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.session import materialize, single_task_limit

_LOW_BITS = 33


def _orderings(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]


def assign_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1,
                method: str = "auto", partitions: int | None = None,
                known_rows: int | None = None, leading: DataFrame | None = None) -> DataFrame:
    """Add a dense bigint ``key`` column numbered in ``order``.

    ``method`` is ``'window'``, ``'range'`` or ``'auto'`` (window when the
    row count is below ``spark.cellarstar.singleTaskKeyRows``).
    ``known_rows`` is a proven upper bound that spares the count.
    ``leading`` holds, for the same rows, the first column of ``order``, a
    whole number. It is read several times, so it should be a stored table.
    """
    spark = df.sparkSession
    sort = _orderings(order)
    if method == "auto":
        limit = single_task_limit(spark)
        if known_rows is not None:
            # A proven bound decides without running the upstream plan.
            method = "window" if known_rows <= limit else "range"
        else:
            method = "window" if df.limit(limit + 1).count() <= limit else "range"
    if method == "window":
        numbered = F.row_number().over(Window.orderBy(*sort)) + F.lit(start - 1)
        return df.select(numbered.cast("bigint").alias(key), *df.columns)
    if method != "range":
        raise ValueError(method)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if leading is not None:
        keyed = _number_in_ranges(df, order, key, start, n, leading)
        if keyed is not None:
            return keyed
    tagged = materialize(df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                         .withColumn("_rid", F.monotonically_increasing_id()), "keys_tagged")
    part = F.shiftright(F.col("_rid"), _LOW_BITS).cast("long")
    counts = sorted((r["p"], r["n"]) for r in
                    tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    return _add_offsets(tagged.withColumn("_part", part), counts, key, start, df.columns)


def _add_offsets(tagged: DataFrame, counts: Sequence[tuple[int, int]], key: str, start: int, columns: Sequence[str]) -> DataFrame:
    """Number the rows by their place in ``_rid``, after the rows of all earlier parts."""
    offsets, running = [], start
    for p, n_rows in counts:
        offsets.append((p, running))
        running += n_rows
    # One small row per partition.
    firsts = F.broadcast(tagged.sparkSession.createDataFrame(offsets, "_part long, _first long"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return tagged.join(firsts, "_part").select((F.col("_first") + local).alias(key), *columns)


def _number_in_ranges(df: DataFrame, order: Sequence[str], key: str, start: int, n: int, leading: DataFrame) -> DataFrame | None:
    """Number the rows in ranges of their first order column; None if a range is too large for a task."""
    def placed(rows: DataFrame) -> DataFrame:
        # NULLs come first. As doubles, large numbers may fall together, but never out of order.
        return rows.withColumn("_value", F.coalesce(F.col(order[0]).cast("double"), F.lit(float("-inf"))))

    values = placed(leading)
    found = values.approxQuantile("_value", [i / n for i in range(1, n)], 0.1 / n)
    inner = sorted({v for v in found if v != float("-inf")})
    if not inner:
        return None
    ranges = Bucketizer(splits=[float("-inf"), *inner, float("inf")], inputCol="_value", outputCol="_range")
    part = F.col("_range").cast("int")
    counts = sorted((r["p"], r["n"]) for r in ranges.transform(values).groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    rows = sum(n_rows for _, n_rows in counts)
    if max(n_rows for _, n_rows in counts) > max(4 * rows // n, single_task_limit(df.sparkSession)):
        return None
    tagged = (ranges.transform(placed(df)).withColumn("_part", part).drop("_value", "_range").repartitionById(n, "_part")
              .sortWithinPartitions(*_orderings(order)).withColumn("_rid", F.monotonically_increasing_id()))
    return _add_offsets(tagged, counts, key, start, df.columns)
