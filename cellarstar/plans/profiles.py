"""Profiling and data-quality reports over the master files.

Each report is a function of ``(spark, source_dir)`` returning a lazy
DataFrame; ``source_dir`` holds the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import clean_date
from cellarstar.functions.text import (
    NO_CITY, NO_STATE, has_digit, keep_chars, normalize_code, normalize_text,
)
from cellarstar.operators.quality import (
    blank_values, duplicate_keys, invalid_dates, length_violations, pattern_violations,
    value_counts, whitespace_issues,
)
from cellarstar.plans.billing import build_price_intervals
from cellarstar.plans.masters import (
    RETAIL, WHOLESALE, build_customer_master, build_customer_raw_rows, build_customer_union,
    build_employee_master, build_product_attributes, build_product_lines, build_product_versions, employee_date,
)
from cellarstar.sources.raw import Sources


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ---------------------------------------------------------------- customers

def customer_union_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both customer files stacked with a type tag; exact repeats collapse per file."""
    return build_customer_union(_src(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customer master: repaired birth dates, ZIP codes, cities and states."""
    return build_customer_master(_src(spark, source_dir))


def _both_files_column(src: Sources, col: str) -> DataFrame:
    return (src.retail_customers.select(F.col(col).alias("raw"))
            .unionByName(src.wholesale_customers.select(F.col(col).alias("raw"))).distinct())


def birth_date_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw birth-date text, its kept characters and repaired date."""
    raw = _both_files_column(_src(spark, source_dir), "birth_date")
    return raw.select(F.col("raw").alias("raw_text"), keep_chars("raw").alias("kept_chars"),
                      clean_date("raw").alias("birth_date"))


def zip_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw customer ZIP, its normalised form and validity."""
    raw = _both_files_column(_src(spark, source_dir), "zipcode")
    valid = F.when(F.col("raw").isNotNull(), F.trim("raw").rlike(r"^[0-9]{5}\z"))
    return raw.select(F.col("raw").alias("raw_zipcode"), normalize_code("raw").alias("zipcode"),
                      valid.alias("is_valid"))


def city_state_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw city and state value with its cleaned form."""
    src = _src(spark, source_dir)
    city = _both_files_column(src, "city").select(
        F.lit("city").alias("field"), F.col("raw").alias("raw_value"),
        normalize_text("raw", NO_CITY).alias("clean_value"))
    state = _both_files_column(src, "state").select(
        F.lit("state").alias("field"), F.col("raw").alias("raw_value"),
        normalize_text("raw", NO_STATE).alias("clean_value"))
    return city.unionByName(state)


def customers_in_both_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in both customer files, with row counts and whether all rows agree."""
    rows = build_customer_raw_rows(_src(spark, source_dir)).where("customer_id IS NOT NULL")
    values = F.struct("full_name", "birth_date", "city", "state", "zipcode")
    per_id = rows.groupBy("customer_id").agg(
        F.count_if(F.col("customer_type") == RETAIL).alias("retail_rows"),
        F.count_if(F.col("customer_type") == WHOLESALE).alias("wholesale_rows"),
        F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return per_id.where("retail_rows > 0 AND wholesale_rows > 0").select(
        "customer_id", "retail_rows", "wholesale_rows",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids held by more than one row of the tagged customer union."""
    u = build_customer_union(_src(spark, source_dir))
    return duplicate_keys(u, ["customer_id"], extra=[
        F.count_if(F.col("customer_type") == RETAIL).alias("retail_rows"),
        F.count_if(F.col("customer_type") == WHOLESALE).alias("wholesale_rows")])


def customer_state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per cleaned state, ascending by state."""
    return value_counts(customer_master(spark, source_dir), "state", "customers")


def customer_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per cleaned city with the number of distinct states, by city."""
    return value_counts(customer_master(spark, source_dir), "city", "customers",
                        extra=[F.count_distinct("state").alias("states")])


def customer_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows and distinct ids per stored full name, by name."""
    return value_counts(customer_master(spark, source_dir), "full_name", "customers",
                        extra=[F.count_distinct("customer_id").alias("ids")])


def birth_date_text_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest raw birth-date text per customer file."""
    rows = build_customer_raw_rows(_src(spark, source_dir))

    def of_file(customer_type: str) -> DataFrame:  # an empty file has its row too
        return rows.where(F.col("customer_type") == customer_type).agg(
            F.lit(customer_type).alias("customer_type"),
            F.min("birth_date").alias("min_text"), F.max("birth_date").alias("max_text"),
            F.count("birth_date").alias("non_null"),
            F.count_if(F.col("birth_date").isNull()).alias("nulls"))

    return of_file("Retail").unionByName(of_file("Wholesale"))


def blank_customer_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tagged customer rows whose city is missing or only spaces."""
    return blank_values(build_customer_union(_src(spark, source_dir)), ["city"])


def customer_name_shape_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names without a comma or with a digit, one row per defect."""
    u = build_customer_union(_src(spark, source_dir))
    rules = {"no_comma": ~F.col("full_name").contains(","), "has_digit": has_digit("full_name")}
    return pattern_violations(u, "full_name", rules,
                              ["customer_id", "full_name", "customer_type"])


def zip_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, non-NULL ZIPs and how many are five characters / five digits."""
    src = _src(spark, source_dir)
    parts = []
    for name in ("zip_regions", "retail_customers", "wholesale_customers"):
        z = F.col("zipcode")
        parts.append(src.table(name).agg(
            F.count(z).alias("non_null"),
            F.count_if(F.length(F.trim(z)) == 5).alias("five_chars"),
            F.count_if(F.trim(z).rlike(r"^[0-9]{5}\z")).alias("five_digits"),
        ).select(F.lit(name).alias("source_table"), "non_null", "five_chars", "five_digits"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- employees

def employee_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with an id, id as an integer, hire and birth dates as dates."""
    return build_employee_master(_src(spark, source_dir))


def duplicate_employee_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee ids entered more than once, plus missing ids."""
    e = _src(spark, source_dir).employees
    return duplicate_keys(e, ["employee_id"], report_null=True,
                          extra=[F.count_distinct("full_name").alias("distinct_names")])


def employee_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw gender text."""
    return value_counts(_src(spark, source_dir).employees, "gender", "employees", sort=False)


def employee_whitespace_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee rows whose name has leading, trailing or doubled spaces."""
    e = _src(spark, source_dir).employees
    return whitespace_issues(e, "full_name", ["employee_id", "full_name"])


def invalid_employee_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee hire or birth dates that are missing or unreadable."""
    e = _src(spark, source_dir).employees
    return invalid_dates(e, ["employment_date", "birth_date"], employee_date,
                         ["employee_id", "full_name"])


# ---------------------------------------------------------------- geography

def geography_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed region, state and city values of the ZIP list, with counts."""
    z = _src(spark, source_dir).zip_regions
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("raw"))
                      for a in ("region", "state", "city")])
    stacked = z.select(F.explode(pairs).alias("p")).select("p.attribute", "p.raw")
    return stacked.groupBy("attribute", F.trim("raw").alias("value")).agg(
        F.count(F.lit(1)).alias("zips"), F.count_distinct("raw").alias("raw_spellings"))


def zip_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP-list rows whose trimmed code is missing or not five characters."""
    return length_violations(_src(spark, source_dir).zip_regions, "zipcode", 5)


# ---------------------------------------------------------------- products

def product_line_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product rows with id, product line, diet flag and capacity."""
    return build_product_lines(_src(spark, source_dir))


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price row with its product's attributes."""
    return build_product_versions(_src(spark, source_dir))


def price_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price history as non-overlapping half-open intervals per product."""
    return build_price_intervals(_src(spark, source_dir))


def price_version_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """(product, start instant) pairs held by more than one price row."""
    p = _src(spark, source_dir).prices
    return duplicate_keys(p, ["product_id", "price_date"], extra=[
        F.count_distinct("price").alias("distinct_prices"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price")])


def current_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest price of every priced product with the previous price and attributes."""
    src = _src(spark, source_dir)
    iv = build_price_intervals(src).where("valid_from IS NOT NULL")
    current = iv.where("valid_to IS NULL").select("product_id", "valid_from", "price")
    previous = iv.select(F.col("product_id").alias("_product"), F.col("valid_to").alias("_next"),
                         F.col("price").alias("previous_price"))
    with_prev = current.join(previous, (F.col("product_id") == F.col("_product"))
                             & (F.col("valid_from") == F.col("_next")), "left").drop("_product", "_next")
    all_products = src.prices.select("product_id").distinct()
    base = all_products.join(with_prev, "product_id", "left")
    attrs = build_product_attributes(src).select("product_id", "product_name", "category", "capacity_litres")
    return base.join(attrs, "product_id", "left").select(
        "product_id", "valid_from", "price", "previous_price", "product_name", "category",
        "capacity_litres")

