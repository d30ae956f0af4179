"""Rule and band joins without an equality key.

How a rule or band table is applied depends on its size:

* a short one becomes part of the expression, without a join: a ``CASE``
  chain in generated code or, for more than a few rules, a literal, sorted
  ``array<struct>`` that is filtered per row;
* one that may be broadcast is searched: the tasks get its bounds as sorted
  arrays, find each row's rule or band by binary search, and join the
  attributes by its number;
* a longer one is matched by Spark: bands and values are laid out in one
  order over all partitions, rules by a month-bucketed equi-join with a
  top-1 per row.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.operators.lookup import first_per_key
from cellarstar.session import broadcast_limit, materialize

# Longer tables would make the generated code too large.
RULE_LITERAL_LIMIT = 200
# Up to so many rules are a CASE chain, which is compiled; filtering an array is not and takes several times as long.
RULE_CASE_LIMIT = 32

# The searches run inside tasks; by value, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _literal(value, dtype: str) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, (_dt.datetime, _dt.date)):
        return F.lit(value.isoformat(sep=" ") if isinstance(value, _dt.datetime)
                     else value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_rows(df: DataFrame, limit: int = RULE_LITERAL_LIMIT) -> list:
    """Collect a reference table known to be short; refuse long ones."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise OverflowError(f"reference table has more than {limit} rows")
    return rows


def rule_structs(rules: DataFrame, order: Sequence[Column]) -> list[Column] | None:
    """The rule table as literal structs in ``order``.

    Returns None when the table exceeds the literal limit.
    """
    try:
        rows = literal_rows(rules.orderBy(*order))
    except OverflowError:
        return None
    fields = [(f.name, f.dataType.simpleString()) for f in rules.schema.fields]
    return [F.struct(*[_literal(r[name], t).alias(name) for name, t in fields]) for r in rows]


def best_rule(rules: DataFrame, order: Sequence[Column], predicate) -> Column | None:
    """Column with the first rule (in ``order``) satisfying ``predicate``.

    ``predicate`` maps a rule struct Column to a boolean Column; it may use
    the current row's columns. NULL when no rule qualifies.
    """
    structs = rule_structs(rules, order)
    if structs is None:
        return None
    if not structs:
        return F.lit(None).cast(rules.schema)
    if len(structs) > RULE_CASE_LIMIT:
        return F.try_element_at(F.filter(F.array(*structs), predicate), F.lit(1))
    case = F.when(predicate(structs[0]), structs[0])
    for rule in structs[1:]:
        case = case.when(predicate(rule), rule)
    return case


class RuleSteps:
    """Finds the best rule for a moment and an amount among rules with a validity and a threshold.

    Rules come in order of precedence, best first, and that order must put higher thresholds first. All bounds
    cut time into slots. A rule is listed at the few nodes of a binary tree over the slots that together cover its
    validity, so a moment meets all its rules on the way from its slot to the root. The lists are kept as one
    sorted array of node and rank, in which the best rule within the amount is found by binary search.
    """

    def __init__(self, start: np.ndarray, end: np.ndarray, threshold: np.ndarray):
        """Times are whole numbers, ``end`` exclusive."""
        self.n = n = len(start)
        rank = np.arange(n)[::-1]  # the best rule ranks highest
        self.threshold = threshold[::-1]
        self.bounds = np.unique(np.concatenate([start, end]))
        self.size = size = 1 << max(1, len(self.bounds)).bit_length()
        low = np.searchsorted(self.bounds, start) + size
        high = np.maximum(np.searchsorted(self.bounds, end) + size, low)
        keys = []
        while (low < high).any():
            odd = (low < high) & (low % 2 == 1)
            keys.append(low[odd] * (n + 1) + rank[odd])
            low = low + odd
            odd = (low < high) & (high % 2 == 1)
            high = high - odd
            keys.append(high[odd] * (n + 1) + rank[odd])
            low, high = low >> 1, high >> 1
        self.keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)

    def find(self, moment: np.ndarray, amount: np.ndarray) -> np.ndarray:
        """The place of the best rule for every moment and amount in the order of precedence; -1 if none applies."""
        slot = np.searchsorted(self.bounds, moment, side="right") - 1
        within = np.searchsorted(self.threshold, amount, side="right")
        node, best = slot + self.size, np.full(len(moment), -1)
        while len(self.keys) and node.max(initial=0) > 0:
            at = np.searchsorted(self.keys, node * (self.n + 1) + within) - 1
            key = self.keys[np.maximum(at, 0)]
            hit = (at >= 0) & (key // (self.n + 1) == node)
            best = np.where(hit, np.maximum(best, key % (self.n + 1)), best)
            node = node >> 1
        return np.where((slot >= 0) & (best >= 0), self.n - 1 - best, -1)


def microseconds(ts: Column) -> Column:
    """Microseconds from 1970 to a timestamp_ntz, whatever the session's time zone."""
    second = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000 + second


def best_rule_searched(df: DataFrame, ts: str, amount: str, rules: DataFrame, rule_from: str, rule_until: str,
                       threshold: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame | None:
    """``df`` with the ``payload`` of the first rule in ``order`` that holds at ``ts`` (both ends included) and whose
    threshold ``amount`` reaches; NULLs if none does. ``order`` must start with the threshold, highest first.

    Returns None when there are more rules than may be broadcast.
    """
    limit = broadcast_limit(df.sparkSession)
    ordered = rules.where(F.col(rule_from).isNotNull() & F.col(threshold).isNotNull()).orderBy(*order).select(
        microseconds(F.col(rule_from)).alias("start"), (microseconds(F.col(rule_until)) + 1).alias("end"),
        F.col(threshold).cast("double").alias("least"), *payload)
    rows = ordered.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    steps = RuleSteps(np.array([r["start"] for r in rows], np.int64),
                      np.array([np.iinfo(np.int64).max if r["end"] is None else r["end"] for r in rows], np.int64),
                      np.array([r["least"] for r in rows], np.float64))

    @F.pandas_udf("long")
    def place(moment: pd.Series, value: pd.Series) -> pd.Series:
        known = (moment.notna() & value.notna()).to_numpy()
        out = np.full(len(moment), -1)
        out[known] = steps.find(moment[known].to_numpy(np.int64), value[known].to_numpy(np.float64))
        return pd.Series(out)

    schema = "_rule long, " + ", ".join(f"`{p}` {rules.schema[p].dataType.simpleString()}" for p in payload)
    found = df.sparkSession.createDataFrame([(i, *r[3:]) for i, r in enumerate(rows)], schema)
    return df.withColumn("_rule", place(microseconds(F.col(ts)), F.col(amount).cast("double"))).join(F.broadcast(found), "_rule", "left").drop("_rule")


def best_rule_bucketed(df: DataFrame, row_key: Sequence[str], ts: str, rules: DataFrame,
                       rule_from: str, rule_until: str, condition, order: Sequence[tuple[str, bool]],
                       payload: Sequence[str]) -> DataFrame:
    """Scalable fallback: top-1 rule per row over a month-bucketed equi-join.

    ``condition(left, right)`` is the full qualification predicate; rules
    are spread over the months they cover (open ends stop at the latest
    fact month) and ``order`` (NULLs last) picks the winner per row key.
    """
    latest = df.agg(F.max(F.to_date(F.col(ts))).alias("m")).first()["m"]
    last = F.lit((latest or _dt.date(1900, 1, 1)).isoformat()).cast("date")
    start = F.trunc(F.to_date(F.col(rule_from)), "month")
    end = F.trunc(F.coalesce(F.to_date(F.col(rule_until)), last), "month")
    spread = (rules.where(F.col(rule_from).isNotNull())
                   .withColumn("_m", F.explode(F.sequence(start, F.greatest(start, end),
                                                          F.expr("INTERVAL 1 MONTH")))))
    left = df.withColumn("_m", F.trunc(F.to_date(F.col(ts)), "month"))
    hits = left.join(spread, (left["_m"] == spread["_m"]) & condition(left, spread), "inner")
    hits = hits.select(*[left[k] for k in row_key], *[spread[c] for c in
                                                       {o for o, _ in order} | set(payload)])
    return first_per_key(hits, row_key, order, payload)


def band_case(value: Column, bands: DataFrame, lo: str, hi: str, label: str) -> Column:
    """Label of the inclusive band ``lo <= value <= hi`` as a CASE chain.

    NULL or out-of-range values give NULL. ``bands`` must be a short table.
    """
    rows = literal_rows(bands.orderBy(lo, hi, label))
    dtype = bands.schema[label].dataType.simpleString()
    return band_case_rows(value, [(r[lo], r[hi], r[label]) for r in rows], dtype)


def band_case_rows(value: Column, bands: Sequence[tuple], dtype: str) -> Column:
    """CASE chain over (lo, hi, label) tuples, inclusive at both ends."""
    expr = None
    for lo, hi, label in bands:
        cond = value.between(F.lit(lo), F.lit(hi))
        out = _literal(label, dtype)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr if expr is not None else F.lit(None).cast(dtype)


def band_join(df: DataFrame, value: str, bands: DataFrame, lo: str, hi: str,
              columns: Sequence[str]) -> DataFrame:
    """Left range join to a band table of any length, inclusive at both ends.

    Each row gets the ``columns`` of the first band, by ``lo``, then ``hi``, that
    holds its value, or NULLs. Bands without a bound hold nothing.
    """
    usable = bands.where(F.col(lo) <= F.col(hi)).select(F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), *columns)
    limit = broadcast_limit(df.sparkSession)
    size = usable.limit(limit + 1).count()
    whole = {"tinyint", "smallint", "int", "bigint"}
    kinds = {df.schema[value].dataType.simpleString(), *(f.dataType.simpleString() for f in usable.schema.fields[:2])}
    if size <= RULE_LITERAL_LIMIT:
        rows = usable.orderBy("_lo", "_hi", *columns).collect()
        types = {c: usable.schema[c].dataType.simpleString() for c in columns}
        return df.select("*", *[band_case_rows(F.col(value), [(r["_lo"], r["_hi"], r[c]) for r in rows], types[c]).alias(c) for c in columns])
    if size <= limit and (kinds <= whole or kinds <= {"double", "float"}):
        return _searched_bands(df, value, usable, columns, np.int64 if kinds <= whole else np.float64)
    return _ordered_bands(df, value, usable, columns)


def _searched_bands(df: DataFrame, value: str, bands: DataFrame, columns: Sequence[str], dtype: type) -> DataFrame:
    """Binary search over the highest upper bound so far, which first reaches a value at the first band that can hold it."""
    rows = bands.orderBy("_lo", "_hi", *columns).collect()
    low = np.array([r["_lo"] for r in rows], dtype)
    reach = np.maximum.accumulate(np.array([r["_hi"] for r in rows], dtype))

    @F.pandas_udf("long")
    def place(values: pd.Series) -> pd.Series:
        known = values.notna().to_numpy()
        wanted = values[known].to_numpy(dtype)
        at = np.searchsorted(reach, wanted)
        inside = at < len(reach)
        inside[inside] = low[at[inside]] <= wanted[inside]
        out = np.full(len(values), -1)
        out[known] = np.where(inside, at, -1)
        return pd.Series(out)

    schema = "_band long, " + ", ".join(f"`{c}` {bands.schema[c].dataType.simpleString()}" for c in columns)
    found = df.sparkSession.createDataFrame([(i, *(r[c] for c in columns)) for i, r in enumerate(rows)], schema)
    return df.withColumn("_band", place(F.col(value))).join(F.broadcast(found), "_band", "left").drop("_band")


def _ordered_bands(df: DataFrame, value: str, bands: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values and upper bounds in one order over all partitions; from the top down, the least band so far wins.

    Of the bands that reach up to a value, the first by lower bound holds it if any does.
    """
    band = F.struct("_lo", "_hi", *columns)
    values = df.select(F.col(value).alias("_x")).where("_x IS NOT NULL").distinct()
    mixed = bands.select(F.col("_hi").alias("_x"), band.alias("_band")).unionByName(
        values.withColumn("_band", F.lit(None).cast(bands.select(band).schema[0].dataType)))
    # Written once: ranges are sampled, so they would differ from one run to the next.
    laid = materialize(mixed.repartitionByRange("_x").withColumn("_part", F.spark_partition_id()), "bands")
    # One row per partition: the least band of all partitions above.
    above = laid.groupBy("_part").agg(F.min("_band").alias("_band")).select("_part", F.min("_band").over(
        Window.orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)).alias("_above"))
    down = Window.partitionBy("_part").orderBy(F.desc("_x")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = (laid.withColumn("_best", F.min("_band").over(down)).where("_band IS NULL").join(F.broadcast(above), "_part")
            .withColumn("_best", F.least("_best", "_above")).where("_best._lo <= _x").select("_x", *[f"_best.{c}" for c in columns]))
    return df.join(best, df[value] == best["_x"], "left").drop("_x")
