"""Latest stock quantity per product and day as readings arrive in any order.

The closing reading of a day is a maximum over (clock time, quantity), an
order-independent aggregate, so arrival order never changes the result.
Readings with no quantity are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import clock_seconds, date_prefix
from cellarstar.functions.text import trimmed_int
from cellarstar.sources.raw import Sources
from cellarstar.streaming.runner import (
    current_view, run_folders, start_update_stream, stream_table,
)

CLOSING_COLUMNS = ["closing_quantity", "readings"]


def closing_updates(readings: DataFrame) -> DataFrame:
    typed = readings.select(
        trimmed_int("product_code").alias("product_id"),
        date_prefix("reading_time").alias("reading_date"),
        trimmed_int("quantity", "int").alias("quantity"),
        clock_seconds("reading_time").alias("_clock")).where("quantity IS NOT NULL")
    best = F.max(F.struct(F.col("_clock"), F.col("quantity"))).alias("_best")
    return typed.groupBy("product_id", "reading_date").agg(
        best, F.count(F.lit(1)).alias("readings")).select(
        "product_id", "reading_date", F.col("_best.quantity").alias("closing_quantity"),
        "readings")


def run_closing_stock(src: Sources, output: str, checkpoint: str, path: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    readings = stream_table(src, "stock_readings", path, max_files_per_trigger)
    return start_update_stream(closing_updates(readings), output, checkpoint, available_now)


def closing_view(spark: SparkSession, output: str) -> DataFrame:
    return current_view(spark, output, ["product_id", "reading_date"], CLOSING_COLUMNS)


def streaming_stock_closing_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over everything available and return the closing stock."""
    src = Sources(spark, source_dir)
    output, checkpoint = run_folders(spark, "closing_stock")
    run_closing_stock(src, output, checkpoint).awaitTermination()
    return closing_view(spark, output)
