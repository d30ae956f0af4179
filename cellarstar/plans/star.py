"""Star-schema tables and star queries.

Star queries aggregate the fact to the grain of the dimension key first
(partial aggregation, no join yet), then join that much smaller result to
the dimension and roll up to the reported attributes. The fact is never
joined row by row to a dimension it only groups by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.operators.lookup import lookup_join
from cellarstar.operators.quality import check_constraints
from cellarstar.plans.masters import AGE_BANDS
from cellarstar.plans.warehouse import (
    FOREIGN_KEYS, PRIMARY_KEYS, product_version_bound, build_dim_age_band, build_dim_calendar, build_dim_customer,
    build_dim_employee, build_dim_geography, build_dim_product, build_star,
)
from cellarstar.sources.raw import Sources


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ZIP-list row with trimmed values and a dense key from 10."""
    return build_dim_geography(_src(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers with type, birth date, geography key and the unknown member."""
    return build_dim_customer(_src(spark, source_dir))


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed employees with dense keys and the unknown member."""
    return build_dim_employee(_src(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per price version with product attributes and a dense key."""
    return build_dim_product(_src(spark, source_dir))


def dim_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six fixed customer age bands."""
    return build_dim_age_band(_src(spark, source_dir))


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of each year with a dated sale or stock reading, plus the unknown day."""
    return build_dim_calendar(_src(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per unified line with surrogate keys, defaults and measures."""
    return build_star(_src(spark, source_dir)).fact_sales


def fact_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stock reading with its date, product id, version key and quantity."""
    return build_star(_src(spark, source_dir)).fact_stock


# ---------------------------------------------------------------- star queries

def _measures(with_litres: bool = False, with_gross: bool = True) -> list[Column]:
    out = [F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")]
    if with_litres:
        out.append(F.sum("litres").alias("litres"))
    if with_gross:
        out.append(F.sum("gross").alias("gross"))
    out.append(F.sum("net").alias("net"))
    return out


def _rollup(pre: DataFrame, by: Sequence[Column | str], with_litres: bool = False,
            with_gross: bool = True) -> DataFrame:
    """Second-level sums over a pre-aggregated frame."""
    out = [F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")]
    if with_litres:
        out.append(F.sum("litres").cast("decimal(25,3)").alias("litres"))
    if with_gross:
        out.append(F.sum("gross").alias("gross"))
    out.append(F.sum("net").alias("net"))
    return pre.groupBy(*by).agg(*out)


def _customer_bound(star) -> int:
    return star.src.rows("retail_customers", "wholesale_customers") + 1


def _year() -> Column:
    return F.year("date_key").alias("year")


def sales_by_age_band_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by customer age band and sale year."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy("age_band_key", _year()).agg(
        *_measures(), F.sum("customer_age").alias("_ages"))
    bands = star.dim_age_band.select("age_band_key", "label")
    joined = lookup_join(pre, bands, "age_band_key", "left", known_rows=len(AGE_BANDS))
    return joined.select("age_band_key", "label", "year", "lines",
                         F.col("quantity").cast("bigint").alias("quantity"), "gross", "net",
                         (F.col("_ages") / F.col("lines")).alias("avg_customer_age"))


def sales_by_billing_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by invoice region text, month and source system."""
    rows = build_star(_src(spark, source_dir)).fact_sales_rows
    out = rows.groupBy("region", F.trunc("date_key", "month").alias("month"),
                       "source_system").agg(*_measures())
    return out.withColumn("quantity", F.col("quantity").cast("bigint"))


def sales_by_customer_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of retail, wholesale and unknown customers per year."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy("customer_key", _year()).agg(*_measures())
    joined = lookup_join(pre, star.dim_customer.select("customer_key", "customer_type"),
                         "customer_key", "left", known_rows=_customer_bound(star))
    return joined.groupBy("customer_type", "year").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("customers"),
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))


def sales_by_employee_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's lines, invoices and sales per year."""
    star = build_star(_src(spark, source_dir))
    per_invoice = star.fact_sales_rows.groupBy("employee_key", _year(), "invoice_id").agg(
        *_measures())
    pre = per_invoice.groupBy("employee_key", "year").agg(
        F.sum("lines").alias("lines"), F.count("invoice_id").alias("invoices"),
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    people = star.dim_employee.select("employee_key", "employee_id", "name")
    return lookup_join(pre, people, "employee_key", "left",
                       known_rows=star.src.rows("employees") + 1).select(
        "employee_key", "employee_id", "name", "year", "lines", "invoices", "gross", "net")


def sales_by_package_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Litres and units by package type and year, diet and regular apart."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy("product_key", _year()).agg(
        *_measures(with_litres=True, with_gross=False))
    joined = lookup_join(pre, star.dim_product.select("product_key", "package", "is_diet"),
                         "product_key", "left", known_rows=product_version_bound(star.src))
    out = _rollup(joined, ["package", "is_diet", "year"], with_litres=True, with_gross=False)
    return out.select("package", "is_diet", "year", "lines",
                      F.col("quantity").cast("bigint").alias("quantity"), "litres", "net")


def sales_by_product_line_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity, litres, gross and net by product category and month."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy(
        "product_key", F.trunc("date_key", "month").alias("month")).agg(
        *_measures(with_litres=True))
    joined = lookup_join(pre, star.dim_product.select("product_key", "category"),
                         "product_key", "left", known_rows=product_version_bound(star.src))
    out = _rollup(joined, ["category", "month"], with_litres=True)
    return out.select("category", "month", "lines",
                      F.col("quantity").cast("bigint").alias("quantity"), "litres", "gross",
                      "net")


def sales_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by the customer's region and state (through geography) and year."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy("customer_key", _year()).agg(
        *_measures(with_litres=True))
    cust = star.dim_customer.select("customer_key", "geography_key")
    geo = star.dim_geography.select("geography_key", "region", "state")
    joined = lookup_join(lookup_join(pre, cust, "customer_key", "left",
                                     known_rows=_customer_bound(star)),
                         geo, "geography_key", "left", known_rows=star.src.rows("zip_regions"))
    out = _rollup(joined, ["region", "state", "year"], with_litres=True)
    return out.select("region", "state", "year", "lines",
                      F.col("quantity").cast("bigint").alias("quantity"), "litres", "gross",
                      "net")


def sales_by_weekday_and_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by day of week and holiday flag through the calendar."""
    star = build_star(_src(spark, source_dir))
    pre = star.fact_sales_rows.groupBy("date_key").agg(*_measures())
    cal = star.dim_calendar.select("date_key", "day_name", "is_holiday")
    # Both sides are per-day aggregates; AQE picks the join from their runtime sizes.
    joined = pre.join(cal, "date_key", "left")
    return joined.groupBy("day_name", "is_holiday").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("days"),
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))


def unknown_member_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows falling back to unknown members or missing keys, per source system."""
    rows = build_star(_src(spark, source_dir)).fact_sales_rows
    return rows.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_key") == -1).alias("unknown_customer"),
        F.count_if(F.col("employee_key") == -1).alias("unknown_employee"),
        F.count_if(F.col("product_key").isNull()).alias("no_product_key"),
        F.count_if(F.col("date_key") == F.lit("1900-01-01").cast("date")).alias("undated"),
        F.count_if(F.col("age_band_key").isNull()).alias("no_age_band"))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary- and foreign-key violations over the eight star tables."""
    return check_constraints(tables, PRIMARY_KEYS, FOREIGN_KEYS)


def warehouse_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key violations of a star built from ``source_dir`` (empty when correct)."""
    return integrity_report(build_star(_src(spark, source_dir)).tables())
