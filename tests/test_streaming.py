"""Streaming jobs: a stop and restart neither loses nor double counts rows,
and arrival order does not change the result."""

from pyspark.sql import functions as F

from cellarstar.operators.temporal import interval_join
from cellarstar.plans.billing import build_header_detail_lines, build_price_intervals
from cellarstar.plans.stock import closing_stock_by_month
from cellarstar.session import BROADCAST_ROWS_KEY
from cellarstar.sources.raw import Sources
from cellarstar.streaming.sales import daily_gross_view, run_daily_gross
from cellarstar.streaming.stock import closing_view, run_closing_stock
from cellarstar.plans.warehouse import stock_rows
from cellarstar.functions.dates import clock_seconds
from tests.helpers import assert_same_rows


def batch_daily_gross(src):
    lines = build_header_detail_lines(src)
    iv = build_price_intervals(src).select("product_id", "valid_from", "valid_to",
                                           F.col("price").alias("_p"))
    priced = interval_join(lines, iv, "product_id", "billing_date", ["_p"])
    return priced.groupBy(F.to_date("billing_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(F.col("quantity") * F.col("_p")).alias("gross")).collect()


def test_daily_gross_survives_restart(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    detail = src.billing_detail
    first = detail.where(F.col("billing_id") % 2 == 0)
    second = detail.where(F.col("billing_id") % 2 == 1)
    incoming = f"{scratch}/incoming"
    first.repartition(3).write.mode("append").parquet(incoming)
    output, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    run_daily_gross(src, output, checkpoint, detail_path=incoming,
                    max_files_per_trigger=1).awaitTermination()
    partial = daily_gross_view(spark, output).agg(F.sum("lines")).first()[0]
    assert partial == build_header_detail_lines(src).where(F.col("billing_id") % 2 == 0).count()
    second.repartition(2).write.mode("append").parquet(incoming)
    run_daily_gross(src, output, checkpoint, detail_path=incoming,
                    max_files_per_trigger=1).awaitTermination()
    assert_same_rows(daily_gross_view(spark, output).collect(), batch_daily_gross(src))


def test_daily_gross_joins_a_price_list_too_long_to_broadcast(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    spark.conf.set(BROADCAST_ROWS_KEY, "5")
    try:
        run_daily_gross(src, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    finally:
        spark.conf.unset(BROADCAST_ROWS_KEY)
    assert_same_rows(daily_gross_view(spark, f"{scratch}/out").collect(), batch_daily_gross(src))


def test_closing_stock_order_independent_and_restartable(spark, small_dir, scratch):
    src = Sources(spark, small_dir)
    readings = src.stock_readings.withColumn("_h", F.abs(F.hash("reading_time", "quantity")) % 2)
    incoming = f"{scratch}/incoming"
    readings.where("_h = 1").drop("_h").repartition(2).write.mode("append").parquet(incoming)
    output, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    run_closing_stock(src, output, checkpoint, path=incoming,
                      max_files_per_trigger=1).awaitTermination()
    readings.where("_h = 0").drop("_h").repartition(3).write.mode("append").parquet(incoming)
    run_closing_stock(src, output, checkpoint, path=incoming,
                      max_files_per_trigger=1).awaitTermination()
    typed = (stock_rows(src).where("quantity IS NOT NULL")
             .withColumn("_c", clock_seconds("reading_time")))
    expected = typed.groupBy("product_id", F.col("date_key").alias("reading_date")).agg(
        F.max(F.struct("_c", "quantity"))["quantity"].alias("closing_quantity"),
        F.count(F.lit(1)).alias("readings")).collect()
    assert_same_rows(closing_view(spark, output).collect(), expected)
    monthly = closing_stock_by_month(spark, small_dir).agg(F.sum("readings")).first()[0]
    assert monthly == typed.count()
