"""Master data: customers, employees, products and geography.

Builders take a :class:`~cellarstar.sources.raw.Sources` and return lazy
DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import clean_date, parse_date_any
from cellarstar.functions.text import (
    NO_CITY, NO_STATE, classify_keywords, keyword_flag, normalize_code,
    normalize_text, parse_capacity, trimmed_int,
)
from cellarstar.operators.combine import union_all_tagged, union_distinct_tagged
from cellarstar.operators.lookup import lookup_join
from cellarstar.sources.raw import Sources

# Customer type labels, one per customer file.
RETAIL = "Retail"
WHOLESALE = "Wholesale"

# Customer age bands: (key, first age, last age, label), bounds inclusive.
AGE_BANDS: tuple[tuple[int, int, int, str], ...] = (
    (1, 0, 12, "Niño"),
    (2, 13, 19, "Adolescente"),
    (3, 20, 39, "Adulto joven"),
    (4, 40, 65, "Adulto"),
    (5, 66, 66, "consumidores de 66"),
    (6, 67, 120, "Adultos mayores"),
)

CUSTOMER_COLUMNS = ["customer_id", "full_name", "birth_date", "city", "state", "zipcode"]


# ---------------------------------------------------------------- customers

def customer_files(src: Sources) -> dict[str, DataFrame]:
    return {RETAIL: src.retail_customers, WHOLESALE: src.wholesale_customers}


def build_customer_union(src: Sources) -> DataFrame:
    """Both customer files tagged by type; identical rows collapse within a file."""
    return src.memo("customer_union", lambda: union_distinct_tagged(
        customer_files(src), "customer_type").select(*CUSTOMER_COLUMNS, "customer_type"))


def build_customer_raw_rows(src: Sources) -> DataFrame:
    """Both customer files tagged by type, every stored row kept."""
    return union_all_tagged(customer_files(src), "customer_type")


def clean_customers(df: DataFrame) -> DataFrame:
    """Repair birth dates, ZIP codes, cities and states of tagged customers."""
    return df.select(
        "customer_id", "full_name",
        clean_date("birth_date").alias("birth_date"),
        normalize_text("city", NO_CITY).alias("city"),
        normalize_text("state", NO_STATE).alias("state"),
        normalize_code("zipcode").alias("zipcode"),
        "customer_type")


def build_customer_master(src: Sources) -> DataFrame:
    return src.memo("customer_master", lambda: clean_customers(build_customer_union(src)))


# ---------------------------------------------------------------- employees

def build_employee_master(src: Sources) -> DataFrame:
    """Employees with an id: integer id, hire and birth dates read as dates.

    Unreadable dates become NULL here (they are reported, not repaired).
    """
    e = src.employees
    return src.memo("employee_master", lambda: e.where(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").cast("bigint").alias("employee_id"),
        "full_name", "category",
        parse_date_any(F.trim("employment_date")).alias("hire_date"),
        parse_date_any(F.trim("birth_date")).alias("birth_date"),
        "education_level", "gender"))


def employee_date(c) -> "F.Column":
    """Rule used for employee dates: trimmed text read wholly as a known shape."""
    return parse_date_any(F.trim(c))


# ---------------------------------------------------------------- products

def classify_products(products: DataFrame) -> DataFrame:
    """Distinct product rows with id, product line, diet flag and capacity."""
    return products.distinct().select(
        trimmed_int("product_code").alias("product_id"),
        F.trim("product_name").alias("product_name"),
        "volume",
        classify_keywords("product_name").alias("category"),
        keyword_flag("product_name", "diet").alias("is_diet"),
        parse_capacity("volume").alias("capacity_litres"))


def build_product_lines(src: Sources) -> DataFrame:
    return src.memo("product_lines", lambda: classify_products(src.products))


def build_product_attributes(src: Sources) -> DataFrame:
    """One row per product id, so that joins by id never multiply rows.

    Of an id's differing list rows the one with the smallest name counts, then
    the one with the smallest volume text; missing values come last.
    """
    order = [F.col("product_name").isNull(), "product_name", F.col("volume").isNull(), "volume"]
    columns = ["product_name", "volume", "category", "is_diet", "capacity_litres"]
    return src.memo("product_attributes", lambda: build_product_lines(src).where("product_id IS NOT NULL")
                    .groupBy("product_id").agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("a"))
                    .select("product_id", "a.*"))


def build_product_versions(src: Sources) -> DataFrame:
    """Every price row with the attributes of its product (NULL if unlisted)."""
    def build():
        return lookup_join(src.prices, build_product_attributes(src), "product_id", "left",
                           known_rows=src.rows("products")).select(
            "product_id", "price_date", "price", "product_name", "volume", "category",
            "is_diet", "capacity_litres")
    return src.memo("product_versions", build)


# ---------------------------------------------------------------- geography

def build_geography_rows(src: Sources) -> DataFrame:
    """ZIP list with outer spaces trimmed; case kept."""
    z = src.zip_regions
    return z.select(F.trim("zipcode").alias("zipcode"), F.trim("city").alias("city"),
                    F.trim("state").alias("state"), F.trim("region").alias("region"))


def age_band_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(AGE_BANDS),
                                 "age_band_key int, age_from int, age_to int, label string")
