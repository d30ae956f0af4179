"""Dimensional-modelling operators: unknown members, calendars and
snapshots of non-additive measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarstar.operators.lookup import bounded_broadcast, first_per_key, ordering_struct


def add_unknown_member(dim: DataFrame, row: Mapping[str, object]) -> DataFrame:
    """Append one member (for example key -1) with the given values and all
    other columns NULL, typed like the dimension."""
    spark = dim.sparkSession
    schema: StructType = dim.schema
    values = [row.get(f.name) for f in schema.fields]
    nullable = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    member = spark.createDataFrame([tuple(values)], nullable)
    return dim.unionByName(member)


def calendar_days(years: DataFrame, year_col: str, holiday_dates: DataFrame | None = None,
                  date_col: str = "date_key", holiday_rows: int | None = None) -> DataFrame:
    """Every day of each year in ``years`` with calendar attributes.

    Columns: date_key, day, month, quarter, half, year, is_holiday,
    day_name, month_name (English names). ``holiday_dates`` holds one
    column of dates; any day listed there is a holiday.
    """
    start = F.make_date(F.col(year_col), F.lit(1), F.lit(1))
    end = F.make_date(F.col(year_col), F.lit(12), F.lit(31))
    days = years.select(F.explode(F.sequence(start, end)).alias(date_col))
    d = F.col(date_col)
    out = days.select(
        d,
        F.dayofmonth(d).cast("tinyint").alias("day"),
        F.month(d).cast("tinyint").alias("month"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.when(F.month(d) <= 6, 1).otherwise(2).cast("tinyint").alias("half"),
        F.year(d).cast("smallint").alias("year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"))
    if holiday_dates is None:
        flag = out.withColumn("is_holiday", F.lit(False))
    else:
        hol = holiday_dates.select(F.col(holiday_dates.columns[0]).alias("_h")) \
            .where("_h IS NOT NULL").distinct()
        side, _ = bounded_broadcast(hol, known_rows=holiday_rows)
        flag = (out.join(side, out[date_col] == side["_h"], "left")
                   .withColumn("is_holiday", F.col("_h").isNotNull()).drop("_h"))
    return flag.select(date_col, "day", "month", "quarter", "half", "year", "is_holiday",
                       "day_name", "month_name")


def closing_snapshot(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                     value: str, out: str, count_as: str | None = None) -> DataFrame:
    """Value of the last row per group (a balance, never summed over time).

    ``order`` lists (column, descending) with the latest row first; the
    pick is a partial aggregate, so hot groups combine map-side.
    """
    if count_as is None:
        return first_per_key(df, keys, order, [value]).withColumnRenamed(value, out)
    grouped = df.groupBy(*keys).agg(F.min(ordering_struct(order, [value])).alias("_best"),
                                    F.count(F.lit(1)).alias(count_as))
    return grouped.select(*keys, F.col(f"_best.{value}").alias(out), count_as)
