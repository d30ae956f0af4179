"""Stock reports: reading dates, clock anomalies, closing balances and the
row multiplication of a version-blind product join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import clock_minute_or_second_60, clock_seconds, date_prefix
from cellarstar.functions.text import is_blank, trimmed_int
from cellarstar.operators.dimensional import closing_snapshot
from cellarstar.plans.warehouse import build_dim_product, stock_rows
from cellarstar.sources.raw import Sources

# Latest reading first: by day, then clock time, then the larger quantity.
CLOSING_ORDER = [("_day", True), ("_clock", True), ("quantity", True)]


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def stock_reading_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct reading time text, its date, and whether the clock shows 60."""
    s = _src(spark, source_dir).stock_readings.select("reading_time").distinct()
    m60, s60 = clock_minute_or_second_60("reading_time")
    return s.select("reading_time", date_prefix("reading_time").alias("reading_date"),
                    F.when(F.col("reading_time").isNotNull(),
                           F.coalesce(m60 | s60, F.lit(False))).alias("minute_or_second_60"))


def stock_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: readings, clock minute/second 60, blank quantities, exact repeats."""
    s = _src(spark, source_dir).stock_readings
    m60, s60 = clock_minute_or_second_60("reading_time")
    per_row = s.groupBy("product_code", "reading_time", "quantity").agg(
        F.count(F.lit(1)).alias("k"))
    per_row = per_row.select(
        trimmed_int("product_code").alias("product_id"), "k",
        F.coalesce(m60, F.lit(False)).alias("m60"), F.coalesce(s60, F.lit(False)).alias("s60"),
        is_blank("quantity").alias("blank"))
    return per_row.groupBy("product_id").agg(
        F.sum("k").alias("readings"),
        F.sum(F.when(F.col("m60"), F.col("k")).otherwise(0)).alias("minute_60"),
        F.sum(F.when(F.col("s60"), F.col("k")).otherwise(0)).alias("second_60"),
        F.sum(F.when(F.col("blank"), F.col("k")).otherwise(0)).alias("blank_quantity"),
        F.sum(F.col("k") - 1).alias("repeated_rows"))


def _counted_readings(src: Sources) -> DataFrame:
    return (stock_rows(src).where("quantity IS NOT NULL")
            .withColumn("_day", F.datediff("date_key", F.lit("1970-01-01").cast("date")))
            .withColumn("_clock", clock_seconds("reading_time")))


def closing_stock_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity of the last reading per product and month (a balance)."""
    r = _counted_readings(_src(spark, source_dir)).withColumn(
        "month", F.trunc("date_key", "month"))
    return closing_snapshot(r, ["product_id", "month"], CLOSING_ORDER, "quantity",
                            "closing_quantity", count_as="readings")


def stock_version_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a product-id-only join to the versioned product dimension would make.

    Computed from two per-product counts instead of materialising the
    multiplied join.
    """
    src = _src(spark, source_dir)
    readings = stock_rows(src).groupBy("product_id").agg(F.count(F.lit(1)).alias("readings"))
    versions = build_dim_product(src).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"))
    joined = readings.join(versions, readings["product_id"].eqNullSafe(versions["product_id"])
                           & readings["product_id"].isNotNull(), "left") \
        .drop(versions["product_id"])
    v = F.coalesce(F.col("versions"), F.lit(0)).cast("bigint")
    joined_rows = F.col("readings") * F.greatest(v, F.lit(1))
    return joined.select("product_id", "readings", v.alias("versions"),
                         joined_rows.alias("joined_rows"),
                         (joined_rows - F.col("readings")).alias("extra_rows"))


def stock_cover_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing stock against units sold per product and month.

    Both sides are aggregated first (closing balance per product-month from
    the readings, units and lines per product-month from the dated sales
    lines) and only those small results are joined, keeping product-months
    seen on either side. cover_months = closing_quantity / units_sold, NULL
    when nothing was sold.
    """
    from cellarstar.plans.billing import build_unified_lines
    src = _src(spark, source_dir)
    closing = closing_stock_by_month(spark, source_dir).select(
        "product_id", "month", "closing_quantity")
    sold = (build_unified_lines(src).where("sale_time IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("product_id", F.trunc(F.to_date("sale_time"), "month").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.count(F.lit(1)).alias("lines")))
    joined = closing.where("product_id IS NOT NULL AND month IS NOT NULL").join(
        sold, ["product_id", "month"], "full_outer")
    cover = F.when(F.col("units_sold") > 0, F.col("closing_quantity") / F.col("units_sold"))
    return joined.select("product_id", "month", "closing_quantity",
                         F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         cover.alias("cover_months"))


def stock_sales_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing stock beside the units and litres sold, per product and month.

    Months with stock or with sales both appear; each side is added up before they meet, so readings never
    multiply sales.
    """
    from cellarstar.plans.billing import build_priced_lines
    src = _src(spark, source_dir)
    sold = (build_priced_lines(src).where("sale_time IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("product_id", F.trunc(F.to_date("sale_time"), "month").alias("month"))
            .agg(F.sum("quantity").alias("units_sold"), F.sum("litres").alias("litres_sold")))
    closing = closing_stock_by_month(spark, source_dir).where("product_id IS NOT NULL AND month IS NOT NULL")
    return closing.join(sold, ["product_id", "month"], "full_outer").select(
        "product_id", "month", "closing_quantity", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("litres_sold", F.lit(0)).cast("decimal(25,3)").alias("litres_sold"))
