"""Data-quality and profiling operators.

Row-level checks return the offending rows; aggregate checks return small
summaries computed with partial aggregation, so a hot value never gathers
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarstar.functions.text import is_blank, whitespace_flags


def duplicate_keys(df: DataFrame, keys: Sequence[str], rows: str = "rows",
                   report_null: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """Key values held by more than one row (NULL grouped as one value).

    With ``report_null`` a NULL key is reported whenever it occurs at all.
    ``extra`` adds more aggregates per key.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows), *extra)
    cond = F.col(rows) > 1
    if report_null:
        any_null = None
        for k in keys:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        cond = cond | any_null
    return grouped.where(cond)


def value_counts(df: DataFrame, col: str, name: str = "count",
                 extra: Sequence[Column] = (), sort: bool = True) -> DataFrame:
    """Rows per value, ascending by value (NULL first, binary order)."""
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias(name), *extra)
    return out.orderBy(F.col(col).asc_nulls_first()) if sort else out


def value_range(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column (text compares in binary order)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def column_profile(tables: Mapping[str, DataFrame], table_column: str = "table_name") -> DataFrame:
    """One row per table and column: rows, null_values and distinct_values (exact, NULL left out)."""
    parts = []
    for table, df in tables.items():
        measures = [F.struct(F.lit(table).alias(table_column), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                             F.count_if(F.col(c).isNull()).alias("null_values"), F.count_distinct(c).alias("distinct_values")) for c in df.columns]
        parts.append(df.agg(F.array(*measures).alias("m")).select(F.inline("m")))
    return reduce(DataFrame.unionByName, parts)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def conformance_count(df: DataFrame, col: str, predicate: Column,
                      passed: str = "passed", total: str = "non_null") -> DataFrame:
    """Non-NULL values passing ``predicate`` against all non-NULL values."""
    return df.agg(F.count(col).alias(total),
                  F.count_if(F.col(col).isNotNull() & predicate).alias(passed))


def reconcile_keys(fact: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Exact distinct key counts on both sides and the keys found on one side only.

    Both sides are reduced to distinct keys, stacked with a side flag and
    grouped once by key; no join is needed.
    """
    f = fact.select(F.col(key).alias("k")).where("k IS NOT NULL").distinct() \
        .select("k", F.lit(True).alias("in_fact"), F.lit(False).alias("in_master"))
    m = master.select(F.col(key).alias("k")).where("k IS NOT NULL").distinct() \
        .select("k", F.lit(False).alias("in_fact"), F.lit(True).alias("in_master"))
    per_key = f.unionByName(m).groupBy("k").agg(F.max("in_fact").alias("f"),
                                                 F.max("in_master").alias("m"))
    return per_key.agg(
        F.count_if(F.col("f")).alias("fact_keys"),
        F.count_if(F.col("m")).alias("master_keys"),
        F.count_if(F.col("f") & ~F.col("m")).alias("fact_only"),
        F.count_if(F.col("m") & ~F.col("f")).alias("master_only"))


def blank_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL or only spaces."""
    cond = None
    for c in cols:
        cond = is_blank(c) if cond is None else cond | is_blank(c)
    return df.where(cond)


def whitespace_issues(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` has a leading, trailing or doubled space, with flags."""
    lead, trail, doubled = whitespace_flags(col)
    out = df.select(*keep, lead.alias("leading"), trail.alias("trailing"),
                    doubled.alias("doubled"))
    return out.where(F.col(col).isNotNull() & (F.col("leading") | F.col("trailing")
                                              | F.col("doubled")))


def pattern_violations(df: DataFrame, col: str, rules: Mapping[str, Column],
                       keep: Sequence[str], issue: str = "issue") -> DataFrame:
    """One row per (row, violated rule); rules map an issue name to a
    predicate that is true on a violation. NULL values are not reported."""
    names = list(rules)
    flagged = F.array(*[F.when(rules[n], F.lit(n)) for n in names])
    return (df.where(F.col(col).isNotNull())
              .select(*keep, F.explode(F.array_compact(flagged)).alias(issue)))


def length_violations(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose trimmed ``col`` is NULL or not exactly ``n`` characters."""
    return df.where(F.col(col).isNull() | (F.length(F.trim(F.col(col))) != n))


def invalid_dates(df: DataFrame, cols: Sequence[str], parser: Callable[[Column], Column],
                  keep: Sequence[str], column_name: str = "date_column",
                  value_name: str = "raw_value") -> DataFrame:
    """One row per (row, column) whose value is NULL or unreadable by ``parser``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"),
                               parser(F.col(c)).isNull().alias("bad")) for c in cols])
    return (df.select(*keep, F.explode(pairs).alias("_p"))
              .where("_p.bad")
              .select(*keep, F.col("_p.c").alias(column_name), F.col("_p.v").alias(value_name)))


def orphan_audit(fact: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key is absent from the master (a NULL key never matches)."""
    ref = master.select(F.col(key).alias("_k")).where("_k IS NOT NULL").distinct()
    return fact.join(ref, fact[key] == ref["_k"], "left_anti")


def check_constraints(tables: Mapping[str, DataFrame], primary: Mapping[str, str],
                      foreign: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Primary- and foreign-key violations, one row per offending value.

    ``primary`` maps table -> key column; a violation is a value held by
    more than one row, or any NULL key. ``foreign`` lists
    (table, column, referenced table, referenced column); a violation is a
    non-NULL value absent from the referenced column. Columns: check_kind,
    table_name, column_name, value (as text), rows.
    """
    used, referenced = [], []
    for table, df in tables.items():
        checks = [("primary_key", primary[table], None)] if table in primary else []
        checks += [("foreign_key", col, f"{ref}.{ref_col}") for t, col, ref, ref_col in foreign if t == table]
        # Each column is counted by itself: columnar tables read it alone, and no row is copied once per column.
        for kind, col, ref in checks:
            counted = df.groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
            suspect = (F.col("rows") > 1) | F.col("_key").isNull() if kind == "primary_key" else F.col("_key").isNotNull()
            used.append(counted.where(suspect).select(
                F.lit(kind).alias("check_kind"), F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(ref).cast("string").alias("_ref"), F.col("_key").cast("string").alias("value"), "rows"))
    for ref, ref_col in dict.fromkeys((r, c) for _, _, r, c in foreign):
        referenced.append(tables[ref].select(F.lit(f"{ref}.{ref_col}").alias("_ref"), F.col(ref_col).cast("string").alias("value")).distinct())
    report = reduce(DataFrame.unionByName, used)
    if referenced:
        report = report.join(reduce(DataFrame.unionByName, referenced), ["_ref", "value"], "left_anti")
    return report.select("check_kind", "table_name", "column_name", "value", "rows")


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order_by`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]) if order_by else df).limit(n)


def lookup_rows(df: DataFrame, key: str, value) -> DataFrame:
    """Equality filter, pushed down to the scans by Catalyst."""
    return df.where(F.col(key) == F.lit(value))
