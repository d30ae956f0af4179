"""Reports on what customers buy: trusted customer records, scores, products bought together, sales compared over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarstar.functions.dates import UNKNOWN_DATE
from cellarstar.functions.text import NO_CITY, NO_STATE, is_blank
from cellarstar.operators.lookup import ordering_struct
from cellarstar.operators.ranks import rows_below
from cellarstar.plans.billing import build_enriched_lines, build_unified_lines
from cellarstar.plans.masters import RETAIL, WHOLESALE, build_customer_master
from cellarstar.plans.star import sales_by_product_line_month
from cellarstar.session import materialize
from cellarstar.sources.raw import Sources

SCORES = 5


def customer_golden_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One trusted record per customer id: the master row with the most usable values.

    Ties go to the first row by type, birth date, name, city, state and ZIP
    code. The pick is a minimum, so a repeated id never gathers in one task.
    """
    master = build_customer_master(Sources(spark, source_dir)).where("customer_id IS NOT NULL")
    usable = [~is_blank("full_name"), F.col("birth_date") != F.lit(UNKNOWN_DATE).cast("date"), ~F.col("city").isin(NO_CITY, ""),
              ~F.col("state").isin(NO_STATE, ""), F.col("zipcode") != "00000"]
    scored = master.withColumn("usable", sum((F.coalesce(c, F.lit(False)).cast("int") for c in usable), F.lit(0)))
    order = ["customer_type", "birth_date", "full_name", "city", "state", "zipcode"]
    best = F.min(ordering_struct([("usable", True), *((c, False) for c in order)], order))
    found = scored.groupBy("customer_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("master_rows"),
        *[F.bool_or(F.col("customer_type") == label).alias(name) for label, name in ((RETAIL, "in_retail"), (WHOLESALE, "in_wholesale"))])
    return found.select("customer_id", *[f"b.{c}" for c in ("full_name", "birth_date", "city", "state", "zipcode", "customer_type")],
                        "master_rows", "in_retail", "in_wholesale")


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and money spent.

    A score is the share of customers that do strictly worse, in fifths.
    """
    lines = build_enriched_lines(Sources(spark, source_dir)).where("sale_time IS NOT NULL AND customer_id IS NOT NULL")
    customers = lines.groupBy("customer_id").agg(
        F.to_date(F.max("sale_time")).alias("last_purchase"), F.count_distinct("billing_id").alias("invoices"),
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("net"))
    measured = materialize(customers.withColumns({
        "recency": F.unix_date("last_purchase"), "frequency": F.col("invoices"), "monetary": F.round("net", 4)}), "customer-measures")
    ranked = rows_below(measured, ["recency", "frequency", "monetary"])
    scores = [F.expr(f"CAST(1 + {SCORES} * {m}_below div rows AS int)").alias(f"{m}_score") for m in ("recency", "frequency", "monetary")]
    return ranked.select("customer_id", "last_purchase", "invoices", "net", *scores)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products found on the same invoice, with their lift over chance.

    Invoices with the same set of products are counted first, and each set is
    paired out once. A set has at most as many products as the catalogue,
    however many lines its invoice has.
    """
    lines = build_unified_lines(Sources(spark, source_dir)).where("billing_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0")
    baskets = materialize(lines.groupBy("billing_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
                          .groupBy("basket").agg(F.count(F.lit(1)).alias("invoices")), "baskets")
    each = baskets.select("basket", "invoices", F.posexplode("basket").alias("i", "product_a"))
    single = each.groupBy(F.col("product_a").alias("product")).agg(F.sum("invoices").alias("n"))
    pairs = (each.select("product_a", "invoices", F.explode(F.expr("slice(basket, i + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("invoices").alias("invoices_both")))
    whole = F.lit(baskets.agg(F.sum("invoices")).first()[0] or 0)
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("invoices_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("invoices_b")), "product_b")
            .select("product_a", "product_b", "invoices_both", "invoices_a", "invoices_b",
                    (F.col("invoices_both") * whole / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift")))


def sales_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net per product category beside year to date, the same month last year and the last twelve months.

    Months in which a category sold nothing are filled in, so that rows and
    months agree. All windows run over monthly totals.
    """
    totals = sales_by_product_line_month(spark, source_dir).where(F.col("month") != F.lit(UNKNOWN_DATE).cast("date"))
    sold = materialize(totals.select("category", "month", "net"), "monthly-net")
    first, last = (F.lit(d).cast("date") for d in sold.agg(F.min("month"), F.max("month")).first())
    every = sold.select("category").distinct().withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    filled = every.join(sold.withColumnRenamed("category", "_c").withColumnRenamed("month", "_m"),
                        F.col("category").eqNullSafe(F.col("_c")) & (F.col("month") == F.col("_m")), "left").withColumn("net", F.coalesce("net", F.lit(0.0)))
    by_month = Window.partitionBy("category").orderBy("month")
    year = Window.partitionBy("category", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "category", "month", "net", F.sum("net").over(year).alias("net_year_to_date"), F.lag("net", 12).over(by_month).alias("net_same_month_last_year"),
        F.when(F.col("month") >= F.add_months(first, 11), F.sum("net").over(by_month.rowsBetween(-11, 0))).alias("net_last_12_months"))


def customer_first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again, and for how much, in each year.

    Lines are first added up per customer and year, so the windows see a few rows of each customer.
    """
    lines = build_enriched_lines(Sources(spark, source_dir)).where("sale_time IS NOT NULL AND customer_id IS NOT NULL")
    yearly = lines.groupBy("customer_id", F.year("sale_time").alias("sale_year")).agg(
        F.min("sale_time").alias("first_sale"), F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net"))
    first = F.min("first_sale").over(Window.partitionBy("customer_id"))
    cohorts = yearly.withColumn("cohort_month", F.trunc(F.to_date(first), "month")).groupBy("cohort_month", "sale_year").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    # All customers of a cohort buy in its first year.
    everyone = F.max(F.when(F.col("sale_year") == F.year("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "sale_year", everyone.alias("customers"), "active_customers", "lines", "net")
