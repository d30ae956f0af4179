"""Reports without an exact reference statement: approximate answers are
checked against exact ones, and row-count properties hold."""

import pytest
from pyspark.sql import functions as F

from cellarstar.plans import sales, star
from cellarstar.plans.billing import build_priced_lines, build_unified_lines
from cellarstar.sources.raw import Sources


def test_approx_distinct_customers_within_tolerance(spark, small_dir):
    got = {r["month"]: (r["lines"], r["approx_customers"]) for r in
           sales.approx_distinct_customers_by_month(spark, small_dir).collect()}
    lines = build_unified_lines(Sources(spark, small_dir)).where("sale_time IS NOT NULL")
    exact = {r["m"]: (r["n"], r["c"]) for r in lines.groupBy(
        F.trunc(F.to_date("sale_time"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()}
    assert got.keys() == exact.keys()
    for month, (n, c) in exact.items():
        assert got[month][0] == n
        assert abs(got[month][1] - c) <= 0.05 * c


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    got = sales.approx_line_gross_quantiles(spark, small_dir).collect()
    priced = build_priced_lines(Sources(spark, small_dir)).where(
        "gross IS NOT NULL AND sale_time IS NOT NULL")
    groups = {}
    for r in priced.select("source_system", F.year("sale_time").alias("y"), "gross").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["source_system"], r["year"])])
        n = len(values)
        assert r["priced_lines"] == n
        for p, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            lo = values[max(0, int((p - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((p + 0.01) * n))]
            assert lo <= v <= hi


def test_fact_rows_equal_unified_lines(spark, odd_dir):
    src = Sources(spark, odd_dir)
    assert star.fact_sales(spark, odd_dir).count() == build_unified_lines(src).count()


def test_invoice_trace_equals_filtering_all_lines(spark, small_dir):
    traced = sales.invoice_trace(spark, small_dir)
    assert traced.count() > 0
    invoice = traced.first()["billing_id"]
    full = sales.enriched_sales_lines(spark, small_dir).where(F.col("billing_id") == invoice)
    assert sorted(map(tuple, traced.collect())) == sorted(map(tuple, full.collect()))
    assert sales.invoice_trace(spark, small_dir, invoice_id=-12345).count() == 0
    spark.conf.set(sales.TRACE_INVOICE_KEY, str(invoice))
    try:
        assert sales.invoice_trace(spark, small_dir).count() == traced.count()
    finally:
        spark.conf.unset(sales.TRACE_INVOICE_KEY)


def test_largest_invoices_ranked(spark, small_dir):
    rows = sales.largest_invoices(spark, small_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    nets = [r["net"] for r in rows]
    assert nets == sorted(nets, reverse=True)


@pytest.mark.parametrize("name", ["warehouse_integrity_report"])
def test_integrity_report_empty(spark, odd_dir, name):
    assert getattr(star, name)(spark, odd_dir).count() == 0
