"""The star schema: dimensions, unknown members, calendar and both facts.

Dimensions are small next to the facts; their dense keys are numbered in
a fixed column order, so a rebuild gives the same keys. Facts look keys up
through size-checked broadcasts (shuffle joins above the bound) and get
their own dense keys with the range-partitioned numbering of
:func:`~cellarstar.operators.keys.assign_keys`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import UNKNOWN_DATE, date_prefix
from cellarstar.functions.text import trimmed_int
from cellarstar.operators.dimensional import add_unknown_member, calendar_days
from cellarstar.operators.keys import assign_keys
from cellarstar.operators.lookup import first_per_key, lookup_join
from cellarstar.operators.temporal import interval_join
from cellarstar.plans.billing import (
    build_line_origins, build_priced_lines, customer_pick, employee_pick, enrich_lines,
    net_amount, version_intervals,
)
from cellarstar.plans.masters import (
    age_band_frame, build_customer_master, build_employee_master, build_geography_rows,
    build_product_versions,
)
from cellarstar.session import materialize
from cellarstar.sources.raw import Sources

# Raw tables whose row counts bound the star's lookups and key numbering.
STAR_BOUND_TABLES = ("zip_regions", "retail_customers", "wholesale_customers", "employees",
                     "prices", "products", "holidays", "stock_readings", "billing_detail",
                     "billing_legacy")

UNKNOWN_KEY = -1
UNKNOWN_LABEL = "Desconocido"
UNKNOWN_CUSTOMER_NAME = "Cliente Desconocido"
UNKNOWN_EMPLOYEE_NAME = "Empleado Desconocido"

# Column order and Spark SQL types of the eight warehouse tables.
STAR_DDL: dict[str, str] = {
    "dim_geography": "geography_key bigint, zipcode string, city string, state string, region string",
    "dim_customer": ("customer_key bigint, customer_id bigint, geography_key bigint, name string, "
                     "customer_type string, birth_date date"),
    "dim_employee": ("employee_key bigint, employee_id bigint, name string, gender string, "
                     "category string, education string, birth_date date, hire_date date"),
    "dim_age_band": "age_band_key int, age_from int, age_to int, label string",
    "dim_product": ("product_key bigint, product_id bigint, category string, description string, "
                    "package string, litres decimal(4,3), price double, valid_from timestamp_ntz, "
                    "is_diet boolean"),
    "dim_calendar": ("date_key date, day tinyint, month tinyint, quarter tinyint, half tinyint, "
                     "year smallint, is_holiday boolean, day_name string, month_name string"),
    "fact_sales": ("sale_key bigint, invoice_id bigint, employee_key bigint, age_band_key int, "
                   "customer_key bigint, product_key bigint, date_key date, region string, "
                   "source_system string, customer_age int, employee_age int, employee_tenure int, "
                   "litres decimal(15,3), unit_price double, quantity int, gross double, "
                   "discount_rate double, net double"),
    "fact_stock": "stock_key bigint, product_key bigint, date_key date, quantity int, product_id bigint",
}
STAR_TABLES = tuple(STAR_DDL)

PRIMARY_KEYS = {
    "dim_geography": "geography_key", "dim_customer": "customer_key",
    "dim_employee": "employee_key", "dim_age_band": "age_band_key",
    "dim_product": "product_key", "dim_calendar": "date_key",
    "fact_sales": "sale_key", "fact_stock": "stock_key",
}
FOREIGN_KEYS = [
    ("fact_sales", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales", "employee_key", "dim_employee", "employee_key"),
    ("fact_sales", "product_key", "dim_product", "product_key"),
    ("fact_sales", "date_key", "dim_calendar", "date_key"),
    ("fact_sales", "age_band_key", "dim_age_band", "age_band_key"),
    ("fact_stock", "product_key", "dim_product", "product_key"),
    ("fact_stock", "date_key", "dim_calendar", "date_key"),
    ("dim_customer", "geography_key", "dim_geography", "geography_key"),
]


def star_columns(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_ddl(STAR_DDL[table])]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


# ---------------------------------------------------------------- dimensions

def build_dim_geography(src: Sources) -> DataFrame:
    return src.memo("dim_geography", lambda: assign_keys(
        build_geography_rows(src), ["zipcode", "city", "state", "region"], "geography_key", 10,
        known_rows=src.rows("zip_regions")).select(*star_columns("dim_geography")))


def build_dim_customer(src: Sources, geography: DataFrame | None = None) -> DataFrame:
    def build():
        geo = geography if geography is not None else build_dim_geography(src)
        by_zip = first_per_key(geo.where(F.col("zipcode").isNotNull()), ["zipcode"],
                               [("geography_key", False)], ["geography_key"])
        rows = lookup_join(build_customer_master(src), by_zip, "zipcode", "left",
                           known_rows=src.rows("zip_regions")).select(
            "customer_id", "geography_key", F.col("full_name").alias("name"), "customer_type",
            "birth_date")
        keyed = assign_keys(rows, ["customer_id", "customer_type", "name", "birth_date",
                                   "geography_key"], "customer_key", 10,
                            known_rows=src.rows("retail_customers", "wholesale_customers"))
        return add_unknown_member(keyed.select(*star_columns("dim_customer")), {
            "customer_key": UNKNOWN_KEY, "customer_id": UNKNOWN_KEY,
            "name": UNKNOWN_CUSTOMER_NAME, "customer_type": UNKNOWN_LABEL})
    return src.memo("dim_customer", build) if geography is None else build()


def build_dim_employee(src: Sources) -> DataFrame:
    def build():
        rows = build_employee_master(src).select(
            "employee_id", F.col("full_name").alias("name"), "gender", "category",
            F.col("education_level").alias("education"), "birth_date", "hire_date")
        keyed = assign_keys(rows, ["employee_id", "name", "hire_date", "birth_date", "category",
                                   "education", "gender"], "employee_key", 10,
                            known_rows=src.rows("employees"))
        return add_unknown_member(keyed.select(*star_columns("dim_employee")), {
            "employee_key": UNKNOWN_KEY, "employee_id": UNKNOWN_KEY,
            "name": UNKNOWN_EMPLOYEE_NAME})
    return src.memo("dim_employee", build)


def build_dim_product(src: Sources) -> DataFrame:
    def build():
        rows = build_product_versions(src).select(
            "product_id", "category", F.col("product_name").alias("description"),
            F.col("volume").alias("package"), F.col("capacity_litres").alias("litres"), "price",
            F.col("price_date").alias("valid_from"), "is_diet")
        return assign_keys(rows, ["product_id", "valid_from", "price", "description", "package"],
                           "product_key", 10, known_rows=product_version_bound(src)
                           ).select(*star_columns("dim_product"))
    return src.memo("dim_product", build)


def product_version_bound(src: Sources) -> int:
    """Proven bound on product versions: every price row times every product row."""
    return src.rows("prices") * max(1, src.rows("products"))


def build_dim_age_band(src: Sources) -> DataFrame:
    """The six fixed age bands.

    The customer files, whose ages the bands classify, are opened only to
    confirm they exist (opening a missing path fails); the rows never
    depend on their contents.
    """
    for name in ("retail_customers", "wholesale_customers"):
        src.table(name)
    return age_band_frame(src.spark)


def stock_rows(src: Sources) -> DataFrame:
    """Stock readings typed: date from the text's date part, id and quantity as integers."""
    s = src.stock_readings
    return s.select(date_prefix("reading_time").alias("date_key"),
                    trimmed_int("product_code").alias("product_id"),
                    trimmed_int("quantity", "int").alias("quantity"),
                    "reading_time")


def fact_years(src: Sources) -> DataFrame:
    """Distinct years with a dated sale line or stock reading."""
    return dated_years(build_line_origins(src).select(F.to_date("sale_time").alias("date_key")), stock_rows(src))


def dated_years(*facts: DataFrame) -> DataFrame:
    """Distinct years of ``date_key`` over all ``facts``, leaving out the unknown day itself."""
    dates = reduce(DataFrame.unionByName, [f.select("date_key") for f in facts])
    return dates.where(F.col("date_key") != F.lit(UNKNOWN_DATE).cast("date")).select(F.year("date_key").alias("year")).distinct()


def build_dim_calendar(src: Sources, years: DataFrame | None = None) -> DataFrame:
    def build():
        hol = src.holidays.select(F.to_date("holiday_date").alias("d"))
        days = calendar_days(years if years is not None else fact_years(src), "year", hol,
                             holiday_rows=src.rows("holidays"))
        unknown = {"date_key": _date(UNKNOWN_DATE), "day": 1, "month": 1, "year": 1900,
                   "day_name": UNKNOWN_LABEL, "month_name": UNKNOWN_LABEL}
        # In a calendar with the whole year 1900 the unknown member stands for its first day.
        known = days.where(F.col("date_key") != F.lit(UNKNOWN_DATE).cast("date"))
        return add_unknown_member(known.select(*star_columns("dim_calendar")), unknown)
    return src.memo("dim_calendar", build) if years is None else build()


def _date(text: str):
    import datetime as dt
    return dt.date.fromisoformat(text)


# ---------------------------------------------------------------- facts

def dim_versions(dim_product: DataFrame) -> DataFrame:
    """A keyed product dimension in the shape of the product version list."""
    return dim_product.select("product_key", "product_id", F.col("valid_from").alias("price_date"),
                              "price", F.col("litres").alias("capacity_litres"),
                              F.col("description").alias("product_name"),
                              F.col("package").alias("volume"))


def customer_keys(dim_customer: DataFrame) -> DataFrame:
    rows = dim_customer.where(F.col("customer_key") != UNKNOWN_KEY).withColumnRenamed(
        "name", "full_name")
    return customer_pick(rows, "customer_key")


def employee_keys(dim_employee: DataFrame) -> DataFrame:
    rows = dim_employee.where(F.col("employee_key") != UNKNOWN_KEY).withColumnRenamed(
        "name", "full_name")
    return employee_pick(rows, "employee_key")


def build_fact_sales_rows(src: Sources, dim_customer: DataFrame, dim_employee: DataFrame,
                          dim_product: DataFrame, priced: DataFrame | None = None, which: str = "true") -> DataFrame:
    """Every unified line with surrogate keys and defaults; no sale_key yet.

    ``priced`` builds the rows of those stored lines (see :func:`store_priced_lines`) instead. They must hold
    whole invoices, of which only the lines that meet the condition ``which`` are returned.
    """
    if priced is None:
        return fact_sales_columns(build_keyed_lines(src, dim_customer, dim_employee, dim_product))
    keyed = enrich_lines(src, priced, customer_keys(dim_customer), employee_keys(dim_employee), materialize=False)
    return fact_sales_columns(keyed.where(which))


def store_priced_lines(src: Sources, dim_product: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """All unified lines, or only ``lines``, priced with their product keys and written once.

    The sales fact reads them for its rows, for the invoice totals and to lay out its keys.
    """
    priced = build_priced_lines(src, "product_key", dim_versions(dim_product), lines)
    return materialize(priced.drop("gross", "litres"), "priced_lines")


def sale_day() -> Column:
    """The day of a line's sale; undated lines have the unknown day."""
    return F.coalesce(F.to_date("sale_time"), F.lit(UNKNOWN_DATE).cast("date"))


def build_keyed_lines(src: Sources, dim_customer: DataFrame, dim_employee: DataFrame, dim_product: DataFrame,
                      lines: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """Enriched lines that also carry the keys of their customer, employee and product version."""
    priced = build_priced_lines(src, "product_key", dim_versions(dim_product), lines)
    return enrich_lines(src, priced, customer_keys(dim_customer), employee_keys(dim_employee), materialize)


def fact_sales_columns(keyed: DataFrame) -> DataFrame:
    """Keyed lines in the columns of the sales fact, with its defaults."""
    zero = F.lit(0)
    return keyed.select(
        F.col("billing_id").alias("invoice_id"),
        F.coalesce("employee_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("employee_key"),
        F.col("age_band_id").alias("age_band_key"),
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("customer_key"),
        F.col("product_key").cast("bigint").alias("product_key"),
        sale_day().alias("date_key"),
        "region", "source_system",
        F.coalesce("customer_age", zero).alias("customer_age"),
        F.coalesce("employee_age", zero).alias("employee_age"),
        F.coalesce("employee_tenure", zero).alias("employee_tenure"),
        "litres", "unit_price", "quantity", "gross", "discount_rate", "net")


def key_fact_sales(rows: DataFrame, known_rows: int | None = None, lines: DataFrame | None = None, start: int = 1) -> DataFrame:
    """Number the rows in the order of all their columns.

    ``lines`` are the stored lines that the rows come from, one each. They tell the invoice numbers without
    building the rows.

    Gross and net follow from columns that come before them in that order.
    They decide nothing, so they are left out and computed again afterwards.
    """
    kept = [c for c in rows.columns if c not in ("gross", "net")]
    keyed = assign_keys(rows.select(*kept), kept, "sale_key", start, known_rows=known_rows,
                        leading=None if lines is None else lines.select(F.col("billing_id").alias("invoice_id")))
    gross = F.col("quantity") * F.col("unit_price")
    return keyed.withColumn("gross", gross).withColumn("net", net_amount()).select(*star_columns("fact_sales"))


def build_fact_stock(src: Sources, dim_product: DataFrame) -> DataFrame:
    """One row per reading with the product version in force at 00:00 of its day."""
    readings = stock_rows(src).withColumn("_ts", F.col("date_key").cast("timestamp_ntz"))
    iv = version_intervals(dim_versions(dim_product), "product_key").select(
        "product_id", "valid_from", "valid_to", F.col("product_key").alias("_key"))
    joined = interval_join(readings, iv, "product_id", "_ts", ["_key"], undated="none",
                           known_rows=src.rows("prices"))
    rows = joined.select(F.col("_key").cast("bigint").alias("product_key"), "date_key",
                         "quantity", "product_id")
    return assign_keys(rows, ["date_key", "product_id", "product_key", "quantity"],
                       "stock_key", 1, known_rows=src.rows("stock_readings")
                       ).select(*star_columns("fact_stock"))


@dataclass
class Star:
    """The star's tables as lazy DataFrames sharing one set of dimensions.

    Facts are built on first use, so a query that needs only the stock
    fact never materialises the sales lines.
    """
    src: Sources
    dim_geography: DataFrame
    dim_customer: DataFrame
    dim_employee: DataFrame
    dim_age_band: DataFrame
    dim_product: DataFrame
    dim_calendar: DataFrame

    _fact_sales_rows: DataFrame | None = None
    _fact_sales: DataFrame | None = None
    _fact_stock: DataFrame | None = None

    @property
    def fact_sales_rows(self) -> DataFrame:
        if self._fact_sales_rows is None:
            self._fact_sales_rows = build_fact_sales_rows(
                self.src, self.dim_customer, self.dim_employee, self.dim_product)
        return self._fact_sales_rows

    @property
    def fact_sales(self) -> DataFrame:
        if self._fact_sales is None:
            bound = self.src.rows("billing_detail", "billing_legacy")
            self._fact_sales = key_fact_sales(self.fact_sales_rows, bound)
        return self._fact_sales

    @property
    def fact_stock(self) -> DataFrame:
        if self._fact_stock is None:
            self._fact_stock = build_fact_stock(self.src, self.dim_product)
        return self._fact_stock

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star(src: Sources) -> Star:
    """All tables of the star, sharing one set of dimensions."""
    if "_star" not in src._derived:
        src.rows(*STAR_BOUND_TABLES)  # every size bound of the star, in one job
        src._derived["_star"] = Star(
            src, build_dim_geography(src), build_dim_customer(src), build_dim_employee(src),
            build_dim_age_band(src), build_dim_product(src), build_dim_calendar(src))
    return src._derived["_star"]


def empty_star_frame(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], STAR_DDL[table])
