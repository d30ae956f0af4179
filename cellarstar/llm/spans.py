"""Positions of pattern matches, by DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, kind: str, context: int) -> Column:
    """Leftmost non-overlapping matches as an array of structs.

    ``gap`` is the number of characters since the match before, ``before`` and
    ``after`` are up to ``context`` characters around the match. The same regular
    expression splits and extracts, so both see the same matches.
    """
    both = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))

    def listed(x):
        gaps = x["gaps"]
        return F.zip_with(x["found"], F.sequence(F.lit(0), F.size(gaps) - 1), lambda match, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), F.length(F.get(gaps, i)).alias("gap"), match.alias("match"),
            F.right(F.get(gaps, i), F.lit(context)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(context)).alias("after")))

    # The array of one struct binds what both patterns found, so that a text is searched once and not for every match.
    return F.get(F.transform(both, listed), F.lit(0))


def located(rows: DataFrame, arrays: list[Column]) -> DataFrame:
    """One row per match with ``start`` and ``end``; rows without a match stay, with nulls.

    ``row`` tells the input rows apart. Code points count from 0 and the end is exclusive.
    Positions are running sums over the matches of a text, so that a text with very many of
    them takes time in proportion.
    """
    order = Window.partitionBy("row", "kind").orderBy("place")
    found = (rows.withColumn("row", F.monotonically_increasing_id())
             .select("doc_id", "row", F.explode_outer(F.filter(F.concat(*arrays), lambda m: m["match"].isNotNull())).alias("m"))
             .select("doc_id", "row", "m.*"))
    return (found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(order))
            .withColumn("start", F.col("end") - F.length("match")).drop("gap"))
