"""Generic star query: aggregate a fact by any dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarstar.operators.lookup import lookup_join

# How a measure rolls up from the pre-aggregate: sums stay sums, counts become sums.
_ROLLUP = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def star_query(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, Sequence[str]]],
               by: Sequence[str | Column], measures: Mapping[str, tuple[str, str]],
               fact_by: Sequence[str | Column] = (),
               dim_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Group ``fact`` by attributes of its dimensions.

    ``dims`` maps a fact key column to (dimension frame, attribute
    columns); ``measures`` maps an output name to (function, fact column)
    with function in sum, count, min, max. The fact is first aggregated to
    the grain of its dimension keys plus ``fact_by`` (partial aggregation,
    no join yet); only that result is joined to the dimensions (size
    checked broadcasts) and rolled up to ``by``.
    """
    keys = list(dims)
    fine = fact.groupBy(*keys, *fact_by).agg(*[
        (F.count(F.col(c)) if fn == "count" else getattr(F, fn)(F.col(c))).alias(name)
        for name, (fn, c) in measures.items()])
    joined = fine
    for key, (dim, attrs) in dims.items():
        known = (dim_rows or {}).get(key)
        joined = lookup_join(joined, dim.select(key, *attrs), key, "left", known_rows=known)
    return joined.groupBy(*by).agg(*[_ROLLUP[fn](F.col(name)).alias(name)
                                     for name, (fn, _) in measures.items()])
