"""Combining operators: tagged unions, header-detail joins, consolidation
and group totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all_tagged(sources: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames by column name, tagging each row with its source label.

    Duplicates are kept; narrower numeric types are widened by name.
    """
    frames = [df.withColumn(tag, F.lit(label)) for label, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct_tagged(sources: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Tagged union where identical rows collapse; the tag is part of the
    row, so a row found in two sources stays once per source."""
    return union_all_tagged(sources, tag).distinct()


def exact_sum(amount: Column | str, decimal_scale: int | None = None) -> Column:
    """Sum of a double column, as decimals when ``decimal_scale`` is given."""
    if decimal_scale is None:
        return F.sum(amount)
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(value.cast(f"decimal(38,{decimal_scale})")).cast("double")


def join_header_detail(header: DataFrame, detail: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Inner equi-join of lines to their header: headers without lines and
    lines without a header drop out; repeated lines stay repeated.

    Both sides grow with the data, so the join is a sort-merge join by
    hint: Spark never broadcasts either side on a file-size estimate, and
    AQE can still split a skewed invoice number.

    AQE merges shuffle partitions by their compressed bytes. Narrow lines
    compress so well that one task may then sort many millions of them.
    With ``partitions`` there are at least so many and none are merged, so
    callers who know the row count can bound the rows and memory of a task.
    """
    if partitions:
        header, detail = header.repartition(partitions, key), detail.repartition(partitions, key)
    return detail.join(header.hint("merge"), on=key, how="inner")


def consolidate(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                count_as: str | None = None) -> DataFrame:
    """Merge rows equal on ``keys`` (NULLs group together), summing
    ``measures`` (NULL only if every value is NULL). Partial aggregation
    runs before the shuffle."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def group_total(df: DataFrame, keys: Sequence[str], amount: Column | str, total: str,
                decimal_scale: int | None = None) -> DataFrame:
    """Repeat the group's sum of ``amount`` (NULLs skipped) on every row.

    Same result as ``sum() OVER (PARTITION BY keys)``, but computed as a
    partially aggregated ``groupBy`` joined back null-safely: a window would
    buffer a hot group in one task, while the aggregate combines map-side
    and AQE can split a skewed join partition.

    With ``decimal_scale`` the amounts are summed as decimals rounded to
    that many places and the total cast back to double: the total then does
    not depend on summation order, and totals that are exact in decimal
    arithmetic (two-decimal prices times whole quantities) come out exact,
    which matters when they are compared with thresholds.
    """
    totals = df.groupBy(*keys).agg(exact_sum(amount, decimal_scale).alias(total))
    totals = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys], total)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(totals[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return df.join(totals.hint("merge"), cond, "inner").drop(*[f"_t_{k}" for k in keys])
