"""Sales lines: unify both billing systems and enrich every line.

Plan shape for the enriched lines (the heart of the sales fact):

1. current lines = detail joined to headers on ``billing_id`` (shuffle
   join of two growing tables); legacy lines = partially aggregated
   ``groupBy`` of repeated rows; the two are stacked with ``unionByName``.
2. price, capacity and (for the fact) product-version key come from ONE
   interval join against the price history, broadcast after a size check.
3. invoice totals are a partially aggregated ``groupBy(billing_id)``
   joined back null-safely (AQE splits a hot invoice number).
4. customer and employee picks are one row per id, joined by a
   size-checked broadcast (else a shuffle join with AQE skew splitting).
5. discount rules are a literal sorted array evaluated per line; age
   bands a CASE chain. Neither needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarstar.functions.dates import elapsed_years
from cellarstar.operators.combine import (
    consolidate, exact_sum, group_total, join_header_detail,
)
from cellarstar.operators.lookup import first_per_key, lookup_join, ordering_struct
from cellarstar.operators.rules import band_case_rows, best_rule, best_rule_bucketed, best_rule_searched
from cellarstar.operators.temporal import interval_join, validity_intervals
from cellarstar.session import materialize as materialize_table
from cellarstar.plans.masters import (
    AGE_BANDS, build_customer_master, build_employee_master, build_product_versions,
)
from cellarstar.sources.raw import Sources

# Source-system labels carried on every sales line.
CURRENT_SYSTEM = "Sis nuevo"
LEGACY_SYSTEM = "Sis antiguo"

LEGACY_LINE_KEYS = ["billing_id", "billing_date", "customer_id", "employee_id", "product_id",
                    "region"]
# Invoice totals are summed as decimals with this many places (see group_total).
INVOICE_TOTAL_SCALE = 9

LINE_COLUMNS = ["billing_id", "sale_time", "customer_id", "employee_id", "product_id",
                "quantity", "region", "source_system"]


# Current-system lines that one task sorts to join them to their headers.
DETAIL_ROWS_PER_TASK = 500_000


# ---------------------------------------------------------------- unify

def build_header_detail_lines(src: Sources) -> DataFrame:
    tasks = src.rows("billing_detail") // DETAIL_ROWS_PER_TASK
    joined = join_header_detail(src.billing, src.billing_detail, "billing_id", tasks + 1 if tasks else None)
    return joined.select("billing_id", "billing_date", "customer_id", "employee_id", "region",
                         "branch_id", "product_id", "quantity")


def build_legacy_consolidation(src: Sources) -> DataFrame:
    """Legacy rows repeating one sold line merged; NULL products included."""
    return src.memo("legacy_consolidation", lambda: consolidate(
        src.billing_legacy, LEGACY_LINE_KEYS, ["quantity"], count_as="source_rows"))


def build_unified_lines(src: Sources) -> DataFrame:
    """Current lines as they are plus consolidated legacy lines with a product."""
    def build():
        current = build_header_detail_lines(src).select(
            "billing_id", F.col("billing_date").alias("sale_time"), "customer_id",
            "employee_id", "product_id", F.col("quantity").cast("int").alias("quantity"),
            "region", F.lit(CURRENT_SYSTEM).alias("source_system"))
        legacy = build_legacy_consolidation(src).where(F.col("product_id").isNotNull()).select(
            "billing_id", F.col("billing_date").alias("sale_time"), "customer_id",
            "employee_id", "product_id", F.col("quantity").cast("int").alias("quantity"),
            "region", F.lit(LEGACY_SYSTEM).alias("source_system"))
        return current.unionByName(legacy)
    return src.memo("unified_lines", build)


def build_line_origins(src: Sources) -> DataFrame:
    """billing_id, sale_time and source_system of the unified lines, repeated legacy rows not merged.

    Merging rows changes none of these values, so questions about which of
    them occur are answered without it.
    """
    def origins(df: DataFrame, label: str) -> DataFrame:
        return df.select("billing_id", F.col("billing_date").alias("sale_time"), F.lit(label).alias("source_system"))
    return origins(build_header_detail_lines(src), CURRENT_SYSTEM).unionByName(
        origins(src.billing_legacy.where(F.col("product_id").isNotNull()), LEGACY_SYSTEM))


# ---------------------------------------------------------------- prices

def build_price_intervals(src: Sources) -> DataFrame:
    """One interval per (product, start instant); the highest price wins a tie."""
    def build():
        per_instant = src.prices.groupBy("product_id", "price_date").agg(
            F.max("price").alias("price"), F.count(F.lit(1)).alias("versions_at_instant"))
        return validity_intervals(per_instant, "product_id", "price_date").select(
            "product_id", "valid_from", "valid_to", "price", "versions_at_instant")
    return src.memo("price_intervals", build)


def version_intervals(versions: DataFrame, key_col: str | None = None) -> DataFrame:
    """Intervals over product versions carrying price, capacity and key.

    Per start instant the winning version has the highest price (NULL
    lowest), then the smallest key; its capacity and key are kept. Without
    keys the tie-break is the key order itself: name, then volume (NULLs
    first), so keyed and key-less lookups pick the same version.
    """
    order = [("price", True)] + ([(key_col, False)] if key_col else
                                 [("product_name", False, True), ("volume", False, True)])
    payload = ["capacity_litres"] + ([key_col] if key_col else [])
    per_instant = versions.groupBy("product_id", "price_date").agg(
        F.max("price").alias("price"),
        F.min(ordering_struct(order, payload)).alias("_w"))
    flat = per_instant.select("product_id", "price_date", "price",
                              *[F.col(f"_w.{p}").alias(p) for p in payload])
    return validity_intervals(flat, "product_id", "price_date")


def attach_versions(lines: DataFrame, intervals: DataFrame, key_col: str | None = None,
                    known_rows: int | None = None) -> DataFrame:
    """Add unit_price, unit_litres (and product_key) from the version in force."""
    renamed = intervals.select("product_id", "valid_from", "valid_to",
                               F.col("price").alias("_price"),
                               F.col("capacity_litres").alias("_cap"),
                               *([F.col(key_col).alias("_key")] if key_col else []))
    joined = interval_join(lines, renamed, "product_id", "sale_time",
                           ["_price", "_cap"] + (["_key"] if key_col else []),
                           known_rows=known_rows)
    out = (joined.withColumn("unit_price", F.col("_price"))
                 .withColumn("unit_litres", F.coalesce(F.col("_cap"),
                                                       F.lit(0).cast("decimal(4,3)"))))
    if key_col:
        out = out.withColumn("product_key",
                             F.when(F.col("sale_time").isNotNull(), F.col("_key")))
    return out.drop("_price", "_cap", "_key")


def line_amounts(df: DataFrame) -> DataFrame:
    """gross = quantity x unit price; litres = quantity x unit litres."""
    return (df.withColumn("gross", F.col("quantity") * F.col("unit_price"))
              .withColumn("litres", (F.col("quantity") * F.col("unit_litres"))
                          .cast("decimal(15,3)")))


def net_amount() -> Column:
    """Gross less the invoice's discount."""
    return F.col("gross") * (F.lit(1.0) - F.col("discount_rate"))


def build_priced_lines(src: Sources, key_col: str | None = None,
                       versions: DataFrame | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """Unified lines with unit price, gross, unit litres and litres.

    With ``key_col`` the intervals come from ``versions`` (a keyed product
    dimension) and the lines also carry ``product_key``. ``lines`` prices
    those unified lines instead of all.
    """
    def build():
        v = versions if versions is not None else build_product_versions(src)
        iv = version_intervals(v, key_col)
        # One interval per distinct (product, instant) of the price list.
        unified = lines if lines is not None else build_unified_lines(src)
        return line_amounts(attach_versions(unified, iv, key_col, known_rows=src.rows("prices")))
    if key_col or lines is not None:
        return build()
    return src.memo("priced_lines", build)


# ---------------------------------------------------------------- invoices

def build_invoice_lines(src: Sources, priced: DataFrame | None = None) -> DataFrame:
    """Priced lines with the gross total of their invoice number."""
    base = priced if priced is not None else build_priced_lines(src)
    return group_total(base, ["billing_id"], "gross", "invoice_gross",
                       decimal_scale=INVOICE_TOTAL_SCALE)


def discount_rule_order() -> list[Column]:
    """Rule precedence: highest threshold, then percentage, then id."""
    return [F.col("total_billing").desc(), F.col("percentage").desc_nulls_last(),
            F.col("discount_id").desc()]


def usable_rules(src: Sources) -> DataFrame:
    return src.discounts.where(F.col("valid_from").isNotNull()
                               & F.col("total_billing").isNotNull())


def rule_applies(ts: Column, amount: Column):
    def predicate(r: Column) -> Column:
        return ((r["valid_from"] <= ts)
                & (r["valid_until"].isNull() | (ts <= r["valid_until"]))
                & (amount >= r["total_billing"]))
    return predicate


def attach_discount(df: DataFrame, src: Sources, ts: str = "sale_time",
                    amount: str = "invoice_gross") -> DataFrame:
    """Add discount_id, percentage and discount_rate of the winning rule."""
    rule = best_rule(usable_rules(src), discount_rule_order(),
                     rule_applies(F.col(ts), F.col(amount)))
    if rule is not None:
        out = (df.withColumn("_rule", rule)
                 .withColumn("discount_id", F.col("_rule.discount_id"))
                 .withColumn("percentage", F.col("_rule.percentage")).drop("_rule"))
    else:
        out = best_rule_searched(df, ts, amount, usable_rules(src), "valid_from", "valid_until", "total_billing",
                                 discount_rule_order(), ["discount_id", "percentage"])
        if out is None:
            out = _attach_discount_bucketed(df, src, ts, amount)
    rate = F.coalesce(F.col("percentage").cast("double") / F.lit(100.0), F.lit(0.0))
    return out.withColumn("discount_rate", rate)


def _attach_discount_bucketed(df: DataFrame, src: Sources, ts: str, amount: str) -> DataFrame:
    keys = (df.select(F.col(ts).alias("_ts"), F.col(amount).alias("_amt"))
              .where("_ts IS NOT NULL AND _amt IS NOT NULL").distinct())
    rules = usable_rules(src).select(
        "discount_id", "valid_from", "valid_until", "total_billing", "percentage",
        (-F.col("total_billing")).alias("_o1"), F.col("percentage").cast("int").alias("_o2"))

    def condition(left, right):
        return rule_applies(left["_ts"], left["_amt"])(right)

    won = best_rule_bucketed(keys, ["_ts", "_amt"], "_ts", rules, "valid_from", "valid_until",
                             condition, [("_o1", False), ("_o2", True), ("discount_id", True)],
                             ["discount_id", "percentage"])
    cond = df[ts].eqNullSafe(won["_ts"]) & df[amount].eqNullSafe(won["_amt"])
    return df.join(won, cond, "left").drop("_ts", "_amt")


def build_invoice_discounts(src: Sources) -> DataFrame:
    """Winning discount rule per distinct (billing_id, sale_time) of dated lines."""
    lines = build_invoice_lines(src).where(F.col("sale_time").isNotNull())
    per_invoice = lines.select("billing_id", "sale_time", "invoice_gross").distinct()
    return attach_discount(per_invoice, src).select(
        "billing_id", "sale_time", "invoice_gross", "discount_id", "percentage",
        "discount_rate")


def build_invoice_totals(src: Sources) -> DataFrame:
    return build_priced_lines(src).groupBy("billing_id").agg(
        exact_sum("gross", INVOICE_TOTAL_SCALE).alias("invoice_gross"),
        F.count(F.lit(1)).alias("lines"),
        F.count("gross").alias("priced_lines"))


# ---------------------------------------------------------------- people

CUSTOMER_PICK_ORDER = [("customer_type", False), ("birth_date", False), ("full_name", False)]
EMPLOYEE_PICK_ORDER = [("birth_date", False), ("hire_date", False), ("full_name", False)]


def customer_pick(customers: DataFrame, key_col: str | None = None) -> DataFrame:
    """One customer row per id: first by type, birth date, name (NULLs last)."""
    order = CUSTOMER_PICK_ORDER + ([(key_col, False)] if key_col else [])
    payload = ["birth_date"] + ([key_col] if key_col else [])
    picked = first_per_key(customers.where(F.col("customer_id").isNotNull()), ["customer_id"],
                           order, payload)
    return picked.withColumnRenamed("birth_date", "customer_birth_date")


def employee_pick(employees: DataFrame, key_col: str | None = None) -> DataFrame:
    """One employee row per id: first by birth date, hire date, name (NULLs last)."""
    order = EMPLOYEE_PICK_ORDER + ([(key_col, False)] if key_col else [])
    payload = ["birth_date", "hire_date"] + ([key_col] if key_col else [])
    picked = first_per_key(employees.where(F.col("employee_id").isNotNull()), ["employee_id"],
                           order, payload)
    return picked.withColumnRenamed("birth_date", "employee_birth_date")


def people_bounds(src: Sources) -> tuple[int, int]:
    """Upper bounds of the customer and employee lookups (source row counts)."""
    return (src.rows("retail_customers", "wholesale_customers") + 1,
            src.rows("employees") + 1)


def age_band(age: Column) -> Column:
    return band_case_rows(age, [(lo, hi, key) for key, lo, hi, _ in AGE_BANDS], "int")


def attach_ages(lines: DataFrame, customers: DataFrame, employees: DataFrame,
                customer_rows: int | None = None, employee_rows: int | None = None) -> DataFrame:
    """Customer age, employee age, tenure (elapsed years) and age band at sale.

    ``customer_rows`` and ``employee_rows`` are proven size bounds of the
    one-row-per-id lookups (their source files' row counts).
    """
    with_c = lookup_join(lines, customers, "customer_id", "left", known_rows=customer_rows)
    with_e = lookup_join(with_c, employees, "employee_id", "left", known_rows=employee_rows)
    sale_day = F.to_date(F.col("sale_time"))
    out = (with_e
           .withColumn("customer_age", elapsed_years("customer_birth_date", sale_day))
           .withColumn("employee_age", elapsed_years("employee_birth_date", sale_day))
           .withColumn("employee_tenure", elapsed_years("hire_date", sale_day)))
    return (out.withColumn("age_band_id", age_band(F.col("customer_age")))
               .drop("customer_birth_date", "employee_birth_date", "hire_date"))


def build_sale_ages(src: Sources) -> DataFrame:
    lines = build_unified_lines(src)
    out = attach_ages(lines, customer_pick(build_customer_master(src)),
                      employee_pick(build_employee_master(src)), *people_bounds(src))
    return out.select("billing_id", "sale_time", "customer_id", "employee_id", "product_id",
                      "source_system", "customer_age", "employee_age", "employee_tenure",
                      "age_band_id")


# ---------------------------------------------------------------- enriched

ENRICHED_COLUMNS = LINE_COLUMNS + ["unit_price", "gross", "customer_age", "employee_age",
                                   "employee_tenure", "age_band_id", "litres", "invoice_gross",
                                   "discount_rate", "net"]


def enrich_lines(src: Sources, priced: DataFrame, customers: DataFrame,
                 employees: DataFrame, materialize: bool = True) -> DataFrame:
    """Ages, invoice total, discount and net on priced lines.

    The priced lines feed two branches (the invoice totals and the lines
    they are joined back to). With ``materialize`` they are written once as
    a Parquet table in the shared checkpoint folder, so the scans, the
    header-detail join and the legacy consolidation run once instead of
    once per branch, and the totals pass reads only two columns.
    Without it the plan stays lazy, which suits a few lines (those of one
    invoice) that were selected before, and lines that are stored already.
    Gross and litres follow from other columns, so they are neither written
    nor shuffled, but computed again where they are needed.
    """
    priced = priced.drop("gross", "litres")
    if materialize:
        priced = materialize_table(priced, "priced_lines")
    with_total = line_amounts(group_total(priced, ["billing_id"], F.col("quantity") * F.col("unit_price"), "invoice_gross",
                                          decimal_scale=INVOICE_TOTAL_SCALE))
    with_ages = attach_ages(with_total, customers, employees, *people_bounds(src))
    discounted = attach_discount(with_ages, src)
    return discounted.withColumn("net", net_amount())


def build_enriched_lines(src: Sources, lines: DataFrame | None = None) -> DataFrame:
    """All unified lines enriched, or only ``lines``, which must hold whole invoices."""
    def build():
        src.rows("prices", "products", "retail_customers", "wholesale_customers", "employees")
        out = enrich_lines(src, build_priced_lines(src, lines=lines),
                           customer_pick(build_customer_master(src)),
                           employee_pick(build_employee_master(src)), materialize=lines is None)
        return out.select(*ENRICHED_COLUMNS)
    return src.memo("enriched_lines", build) if lines is None else build()
