"""Exact global ranks without gathering the rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.session import materialize


def rows_below(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_below`` for each measure: the number of rows whose value is strictly smaller.

    ``rows`` gets the number of all rows. Measures are numbers without NULLs;
    each is compared as a double. ``df`` is read several times. Rows are
    counted per value first. The distinct values of all measures are then laid
    out in order over many partitions, where each partition adds up its own
    counts and only their totals, one row per partition and measure, are added
    up across partitions.
    """
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("_m"), F.col(m).cast("double").alias("_v")) for i, m in enumerate(measures)]))
    counted = df.select(value.alias("p")).groupBy("p._m", "p._v").agg(F.count(F.lit(1)).alias("_n"))
    # Written once: ranges are sampled, so they would differ from one run to the next.
    laid = materialize(counted.repartitionByRange("_m", "_v").withColumn("_part", F.spark_partition_id()), "ranked-values")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = laid.groupBy("_m", "_part").agg(F.sum("_n").alias("_t")).select(
        "_m", "_part", F.coalesce(F.sum("_t").over(before.partitionBy("_m").orderBy("_part")), F.lit(0)).alias("_earlier"))
    below = laid.join(F.broadcast(totals), ["_m", "_part"]).select(
        "_m", "_v", (F.col("_earlier") + F.coalesce(F.sum("_n").over(before.partitionBy("_m", "_part").orderBy("_v")), F.lit(0))).alias("_below"))
    for i, m in enumerate(measures):
        of_measure = below.where(F.col("_m") == i).select(F.col("_v").alias("_value"), F.col("_below").alias(f"{m}_below"))
        df = df.join(of_measure, F.col(m).cast("double") == F.col("_value"), "inner").drop("_value")
    n = laid.where("_m = 0").agg(F.sum("_n")).first()[0] or 0
    return df.withColumn("rows", F.lit(n).cast("long"))
