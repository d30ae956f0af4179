"""Running daily gross of current-system invoice lines as detail rows arrive.

Detail rows stream in; invoice headers and the price list are reference
tables joined to each micro-batch (stream-static joins, the price list
broadcast after a size check). State is one aggregate per sale day, a
bounded key space, so no watermark is used and invoices dated long before
their neighbours still count under their own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.operators.temporal import interval_join
from cellarstar.plans.billing import build_price_intervals
from cellarstar.sources.raw import Sources
from cellarstar.streaming.runner import (
    current_view, run_folders, start_update_stream, stream_table,
)

DAILY_COLUMNS = ["lines", "quantity", "gross"]


def daily_gross_updates(detail: DataFrame, headers: DataFrame, intervals: DataFrame,
                        interval_rows: int | None = None) -> DataFrame:
    """Per-day lines, quantity and gross of a (streaming) detail frame."""
    lines = detail.join(headers.select("billing_id", "billing_date"), "billing_id", "inner")
    iv = intervals.select("product_id", "valid_from", "valid_to", F.col("price").alias("_price"))
    priced = interval_join(lines, iv, "product_id", "billing_date", ["_price"],
                           known_rows=interval_rows)
    return priced.groupBy(F.to_date("billing_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity") * F.col("_price")).alias("gross"))


def run_daily_gross(src: Sources, output: str, checkpoint: str, detail_path: str | None = None,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream; returns the StreamingQuery."""
    detail = stream_table(src, "billing_detail", detail_path, max_files_per_trigger)
    updates = daily_gross_updates(detail, src.billing, build_price_intervals(src),
                                  src.rows("prices"))
    return start_update_stream(updates, output, checkpoint, available_now)


def daily_gross_view(spark: SparkSession, output: str) -> DataFrame:
    return current_view(spark, output, ["sale_date"], DAILY_COLUMNS)


def streaming_daily_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream over everything available and return the per-day result."""
    src = Sources(spark, source_dir)
    output, checkpoint = run_folders(spark, "daily_gross")
    run_daily_gross(src, output, checkpoint).awaitTermination()
    return daily_gross_view(spark, output)
