"""Sales-line reports: unification, pricing, invoices, discounts and audits.

Each report is a function of ``(spark, source_dir)`` returning a lazy
DataFrame over the raw tables in ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarstar.operators.lookup import lookup_join
from cellarstar.operators.quality import orphan_audit, reconcile_keys
from cellarstar.operators.temporal import interval_join
from cellarstar.plans.billing import (
    CURRENT_SYSTEM, LEGACY_SYSTEM, build_enriched_lines, build_header_detail_lines,
    build_invoice_discounts, build_invoice_totals, build_legacy_consolidation, build_line_origins,
    build_price_intervals, build_priced_lines, build_sale_ages, build_unified_lines,
)
from cellarstar.plans.masters import build_customer_master
from cellarstar.plans.warehouse import build_dim_product, dim_versions
from cellarstar.sources.raw import Sources


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _sum_or_null(c: str) -> F.Column:
    return F.sum(c).alias(c)


def unified_billing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines of both billing systems in one table, legacy repeats summed."""
    return build_unified_lines(_src(spark, source_dir))


def header_detail_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-system lines joined to their invoice headers."""
    return build_header_detail_lines(_src(spark, source_dir))


def legacy_line_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy rows repeating one sold line, merged with summed quantity."""
    return build_legacy_consolidation(_src(spark, source_dir)).select(
        "billing_id", "billing_date", "customer_id", "employee_id", "product_id", "region",
        F.col("quantity").cast("bigint").alias("quantity"), "source_rows")


def sale_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer age, employee age, tenure and age band at each sale."""
    return build_sale_ages(_src(spark, source_dir))


def line_price_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit price in force at each sale and the line's gross amount."""
    return build_priced_lines(_src(spark, source_dir)).select(
        "billing_id", "sale_time", "product_id", "quantity", "source_system", "unit_price",
        "gross")


def price_changes(src: Sources) -> DataFrame:
    """Each dated price that differs from the product's price before: product_id, changed_at, old_price, new_price."""
    known = build_price_intervals(src).where("valid_from IS NOT NULL AND price IS NOT NULL")
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return (known.withColumn("old_price", before).where("old_price <> price")
            .select("product_id", F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price")))


def price_change_impact(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Units and gross sold in the ``days`` before and after each price change.

    When changes lie closer together, a line counts for each change whose
    period holds it. Changes without sales stay, with zeros.
    """
    src = _src(spark, source_dir)
    changes = price_changes(src)
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    periods = changes.select("product_id", "changed_at", (F.col("changed_at") - span).alias("_start"), (F.col("changed_at") + span).alias("_end"))
    lines = build_priced_lines(src).where("sale_time IS NOT NULL").select("product_id", "sale_time", "quantity", "gross")
    near = interval_join(lines, periods, "product_id", "sale_time", ["changed_at"], "_start", "_end",
                         undated="none", known_rows=src.rows("prices"), how="inner")
    later = F.col("sale_time") >= F.col("changed_at")
    sold = near.groupBy("product_id", "changed_at").agg(*[
        F.sum(F.when(side, F.col(c))).alias(f"{name}_{when}")
        for c, name in (("quantity", "units"), ("gross", "gross")) for when, side in (("before", ~later), ("after", later))])
    found = changes.join(sold, ["product_id", "changed_at"], "left")
    return found.select("product_id", "changed_at", "old_price", "new_price", *[
        F.coalesce(c, F.lit(0)).cast("bigint" if c.startswith("units") else "double").alias(c)
        for c in ("units_before", "units_after", "gross_before", "gross_after")])


def line_capacity_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Litres per line from the capacity of the product version in force."""
    return build_priced_lines(_src(spark, source_dir)).select(
        "billing_id", "sale_time", "product_id", "quantity", "source_system", "unit_litres",
        "litres")


def line_product_version_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate key of the product version in force at each dated sale."""
    src = _src(spark, source_dir)
    keyed = build_priced_lines(src, "product_key", dim_versions(build_dim_product(src)))
    return keyed.select("billing_id", "sale_time", "product_id", "source_system",
                        F.col("product_key").cast("bigint").alias("product_key"))


def invoice_gross_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross per invoice number over both systems, with line counts."""
    return build_invoice_totals(_src(spark, source_dir))


def invoice_discount_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning discount rule per dated (invoice number, sale time)."""
    return build_invoice_discounts(_src(spark, source_dir))


def enriched_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unified line with price, ages, band, litres, invoice total, discount and net."""
    return build_enriched_lines(_src(spark, source_dir))


def revenue_by_year_and_system(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net revenue per sale year and source system."""
    e = build_enriched_lines(_src(spark, source_dir))
    return e.groupBy(F.year("sale_time").alias("sale_year"), "source_system").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        _sum_or_null("gross"), _sum_or_null("net"))


def billing_customer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers in billing against the master, and the misses each way."""
    src = _src(spark, source_dir)
    r = reconcile_keys(build_unified_lines(src), build_customer_master(src), "customer_id")
    return r.select(F.col("fact_keys").alias("billing_customers"),
                    F.col("master_keys").alias("master_customers"),
                    F.col("fact_only").alias("billing_only"), "master_only")


def billing_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on billing lines that match no master row, with line counts."""
    src = _src(spark, source_dir)
    per_customer = build_unified_lines(src).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("source_system") == CURRENT_SYSTEM).alias("current_lines"),
        F.count_if(F.col("source_system") == LEGACY_SYSTEM).alias("legacy_lines"))
    return orphan_audit(per_customer, build_customer_master(src), "customer_id")


TRACE_INVOICE_KEY = "spark.cellarstar.traceInvoice"


def default_trace_invoice(src: Sources) -> int | None:
    """An invoice number worth tracing: the smallest one used by both systems,
    else the smallest one with lines (one scalar from a distributed aggregate)."""
    lines = build_line_origins(src)
    both = (lines.groupBy("billing_id").agg(F.min("source_system").alias("a"), F.max("source_system").alias("b"))
                 .where("a <> b AND billing_id IS NOT NULL").agg(F.min("billing_id")).first()[0])
    if both is not None:
        return both
    return lines.agg(F.min("billing_id")).first()[0]


def invoice_trace(spark: SparkSession, source_dir: str, invoice_id: int | None = None) -> DataFrame:
    """All enriched lines of one invoice number (both systems).

    The invoice comes from ``invoice_id``, else the session setting
    ``spark.cellarstar.traceInvoice``, else :func:`default_trace_invoice`.
    The lines are selected before their total is summed, so the filter
    reaches every billing scan and only row groups that can hold it are read.
    """
    src = _src(spark, source_dir)
    if invoice_id is None:
        configured = spark.conf.get(TRACE_INVOICE_KEY, None)
        invoice_id = int(configured) if configured else default_trace_invoice(src)
    return build_enriched_lines(src, build_unified_lines(src).where(F.col("billing_id") == F.lit(invoice_id)))


def largest_invoices(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` invoice numbers by net amount after discounts."""
    e = build_enriched_lines(_src(spark, source_dir))
    per_invoice = e.groupBy("billing_id").agg(
        F.sum("net").alias("net"), F.sum("gross").alias("gross"),
        F.count(F.lit(1)).alias("lines")).where("net IS NOT NULL")
    top = per_invoice.orderBy(F.col("net").desc(), F.col("billing_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("net").desc(), F.col("billing_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "billing_id", "net", "gross", "lines")


def discount_rate_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, gross and net per applied discount rate and source system."""
    e = build_enriched_lines(_src(spark, source_dir))
    return e.groupBy("source_system", "discount_rate").agg(
        F.count(F.lit(1)).alias("lines"), _sum_or_null("gross"), _sum_or_null("net"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++)."""
    lines = build_unified_lines(_src(spark, source_dir)).where("sale_time IS NOT NULL")
    return lines.groupBy(F.trunc(F.to_date("sale_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_line_gross_quantiles(spark: SparkSession, source_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line gross per system and year."""
    p = build_priced_lines(_src(spark, source_dir)).where(
        "gross IS NOT NULL AND sale_time IS NOT NULL")
    q = F.percentile_approx("gross", [0.5, 0.9], accuracy)
    return p.groupBy("source_system", F.year("sale_time").alias("year")).agg(
        F.count(F.lit(1)).alias("priced_lines"), q.alias("_q")).select(
        "source_system", "year", "priced_lines", F.col("_q")[0].alias("approx_median"),
        F.col("_q")[1].alias("approx_p90"))


def unpriced_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines without a unit price, counted by source system and first reason:
    no product, product with no price list, sale before the first price, or
    a NULL price in the interval found."""
    src = _src(spark, source_dir)
    per_product = src.prices.groupBy("product_id").agg(
        F.min("price_date").alias("_first"), F.lit(True).alias("_listed"))
    lines = lookup_join(build_priced_lines(src).where("unit_price IS NULL"), per_product,
                        "product_id", "left", known_rows=src.rows("prices"))
    reason = (F.when(F.col("product_id").isNull(), "no_product")
               .when(F.col("_listed").isNull(), "no_price_list")
               .when(F.col("sale_time").isNotNull()
                     & (F.col("_first").isNull() | (F.col("sale_time") < F.col("_first"))),
                     "before_first_price")
               .otherwise("null_price"))
    return lines.groupBy("source_system", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))


def invoice_number_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers used by both billing systems, with lines and first sale per system."""
    lines = build_unified_lines(_src(spark, source_dir))
    cur = F.col("source_system") == CURRENT_SYSTEM
    leg = F.col("source_system") == LEGACY_SYSTEM
    per_invoice = lines.groupBy("billing_id").agg(
        F.count_if(cur).alias("current_lines"), F.count_if(leg).alias("legacy_lines"),
        F.min(F.when(cur, F.col("sale_time"))).alias("current_first_sale"),
        F.min(F.when(leg, F.col("sale_time"))).alias("legacy_first_sale"))
    return per_invoice.where("current_lines > 0 AND legacy_lines > 0")


def legacy_duplicate_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy rows that repeat one sold line, and into how many lines consolidation merges them.

    More than one line means that repeats stay apart, such as a copy stamped a second later.
    """
    sold = ["billing_id", "customer_id", "employee_id", "product_id", "region"]
    merged = _src(spark, source_dir).billing_legacy.groupBy(*sold, "billing_date").agg(
        F.count(F.lit(1)).alias("n"), *[f("quantity").alias(name) for name, f in (("total", F.sum), ("low", F.min), ("high", F.max))])
    return merged.groupBy(*sold).agg(
        F.sum("n").alias("source_rows"), F.count(F.lit(1)).alias("consolidated_lines"), F.sum("total").alias("quantity"),
        F.min("low").alias("min_quantity"), F.max("high").alias("max_quantity"),
        F.min("billing_date").alias("first_time"), F.max("billing_date").alias("last_time")).where("source_rows > 1")
