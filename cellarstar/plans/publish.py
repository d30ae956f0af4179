"""Loading jobs: staging, empty star tables, the full warehouse rebuild,
published views and incremental fact loads.

These jobs write tables (side effects) and return a small summary
DataFrame describing what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import UNKNOWN_DATE
from cellarstar.plans.billing import (
    CURRENT_SYSTEM, ENRICHED_COLUMNS, LEGACY_SYSTEM, build_price_intervals, build_unified_lines,
)
from cellarstar.plans.masters import (
    build_customer_master, build_customer_union, build_employee_master, build_product_versions,
)
from cellarstar.plans.star import integrity_report
from cellarstar.plans.warehouse import (
    STAR_BOUND_TABLES, STAR_DDL, STAR_TABLES, build_dim_age_band, build_dim_calendar, build_dim_customer,
    build_dim_employee, build_dim_geography, build_dim_product, build_fact_sales_rows,
    build_fact_stock, build_keyed_lines, dated_years, fact_sales_columns, key_fact_sales, sale_day,
    store_priced_lines,
)
from cellarstar.session import materialize
from cellarstar.sources.raw import RAW_TABLES, Sources
from cellarstar.sources.releases import ReleasedTables
from cellarstar.sources.sinks import TableStore, row_counts

STAGING_DATABASE = "cellarstar_staging"
WAREHOUSE_DATABASE = "cellarstar_dw"
VIEW_DATABASE = "cellarstar_views"

# What tells one invoice from another, in the sales fact and in the ledger of loaded ones.
INVOICE = ["source_system", "invoice_id", "date_key"]
LEDGER_DDL = {
    "loaded_invoices": "source_system string, invoice_id bigint, date_key date, month date",
    "loaded_days": "source_system string, date_key date, invoices bigint, checksum decimal(38,0), last_sale_key bigint",
    "waiting_invoices": "source_system string, invoice_id bigint, date_key date",
}


def stage_sources(src: Sources, store: TableStore, parallel: int = 4) -> DataFrame:
    """Land every raw source unchanged in ``stg_<name>`` (full refresh).

    Each source is read with its declared schema, so a value of another
    type fails the load. Sources are written concurrently. Returns
    staging_table, source_rows and staged_rows.
    """
    frames = {f"stg_{name}": src.table(name) for name in RAW_TABLES}
    store.refresh_many(frames, parallel)
    source = row_counts({f"stg_{n}": src.table(n) for n in RAW_TABLES}, "staging_table",
                        "source_rows")
    staged = row_counts({name: store.table(name) for name in frames}, "staging_table",
                        "staged_rows")
    return source.join(staged, "staging_table", "inner")


def stage_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all twelve raw sources into typed staging tables."""
    return stage_sources(Sources(spark, source_dir), TableStore(spark, database=STAGING_DATABASE))


def warehouse_tables(spark: SparkSession, root: str | None = None, database: str = WAREHOUSE_DATABASE) -> ReleasedTables:
    """The eight warehouse tables, and the ledger of loaded invoices, under one pointer."""
    return ReleasedTables(spark, STAR_DDL | LEDGER_DDL, database, root, internal=list(LEDGER_DDL))


def create_star_tables(warehouse: ReleasedTables) -> DataFrame:
    """Replace the eight warehouse tables by empty ones.

    Returns table_name, position, column_name and data_type.
    """
    listing = []
    for table in STAR_TABLES:
        schema = warehouse.schemas[table]
        warehouse.write(table, warehouse.spark.createDataFrame([], schema))
        listing += [(table, i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    warehouse.publish(replace=STAR_TABLES, keep=False)
    return warehouse.spark.createDataFrame(
        listing, "table_name string, position int, column_name string, data_type string")


def star_schema_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the empty typed star tables after confirming the sources exist."""
    src = Sources(spark, source_dir)
    for name in RAW_TABLES:
        src.table(name)
    return create_star_tables(warehouse_tables(spark))


def rebuild_warehouse(src: Sources, warehouse: ReleasedTables) -> DataFrame:
    """Full rebuild: dimensions with unknown members, calendar, then facts.

    Dimensions are written first and read back, so both facts look up the
    same keys. The integrity report must be empty; then one release makes
    all eight tables current together. If anything fails before, or the
    driver dies, the earlier warehouse stays in place, whole.
    Returns table_name and row_count of the published tables.
    """
    dims = {
        "dim_geography": build_dim_geography(src),
        "dim_employee": build_dim_employee(src),
        "dim_age_band": build_dim_age_band(src),
        "dim_product": build_dim_product(src),
    }
    for name, df in dims.items():
        warehouse.write(name, df)
    warehouse.write("dim_customer", build_dim_customer(src, geography=warehouse.written("dim_geography")))
    priced = store_priced_lines(src, warehouse.written("dim_product"))
    rows = build_fact_sales_rows(src, *(warehouse.written(d) for d in ("dim_customer", "dim_employee", "dim_product")), priced)
    warehouse.write("fact_sales", key_fact_sales(rows, src.rows("billing_detail", "billing_legacy"), priced))
    warehouse.write("fact_stock", build_fact_stock(src, warehouse.written("dim_product")))
    years = dated_years(warehouse.written("fact_sales"), warehouse.written("fact_stock"))
    warehouse.write("dim_calendar", build_dim_calendar(src, years=years))
    tables = {name: warehouse.written(name) for name in STAR_TABLES}
    violations = integrity_report(tables).limit(20).collect()
    if violations:
        raise ValueError(f"warehouse integrity check failed: {violations}")
    warehouse.publish(replace=STAR_TABLES, keep=False)
    return row_counts(tables)


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the whole warehouse from the raw sources."""
    return rebuild_warehouse(Sources(spark, source_dir), warehouse_tables(spark))


def publish_views(src: Sources, store: TableStore) -> DataFrame:
    """Write every layer and publish it as a view of the store's database.

    Each layer is built from the stored copy of the one before it, so sales
    lines are unified, priced and enriched once for all of them. The enriched
    lines are stored with their keys, from which the sales fact is taken;
    their view leaves the keys out.

    The views stay in the catalog, so reporting tools read them from their
    own sessions, and reading one never runs the jobs behind it. Returns
    view_name and row_count.
    """
    names = []

    def publish(name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        store.publish_view(name, store.write(name, df), columns)
        names.append(name)
        return store.read_version(name)

    src.rows(*STAR_BOUND_TABLES)  # every size bound of the star, in one job
    publish("customers_tagged", build_customer_union(src))
    publish("customers_clean", build_customer_master(src))
    publish("employees_clean", build_employee_master(src))
    publish("product_versions", build_product_versions(src))
    publish("price_intervals", build_price_intervals(src))
    geography = publish("dim_geography", build_dim_geography(src))
    customers = publish("dim_customer", build_dim_customer(src, geography=geography))
    employees = publish("dim_employee", build_dim_employee(src))
    publish("dim_age_band", build_dim_age_band(src))
    products = publish("dim_product", build_dim_product(src))
    lines = publish("sales_lines", build_unified_lines(src))
    keyed = build_keyed_lines(src, customers, employees, products, lines, materialize=False)
    keyed = publish("sales_lines_enriched", keyed.select(*ENRICHED_COLUMNS, "customer_key", "employee_key", "product_key"), ENRICHED_COLUMNS)
    sales = publish("fact_sales", key_fact_sales(fact_sales_columns(keyed), src.rows("billing_detail", "billing_legacy"), keyed))
    stock = publish("fact_stock", build_fact_stock(src, products))
    publish("dim_calendar", build_dim_calendar(src, years=dated_years(sales, stock)))
    return row_counts({name: store.table(name) for name in names}, "view_name", "row_count")


def publish_layer_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the cleaned, enriched and warehouse layers as lasting views."""
    return publish_views(Sources(spark, source_dir), TableStore(spark, database=VIEW_DATABASE))


def source_invoices(src: Sources) -> DataFrame:
    """Every invoice of both billing systems: its system, number and day, from the headers alone."""
    day = F.coalesce(F.to_date("billing_date"), F.lit(UNKNOWN_DATE).cast("date")).alias("date_key")
    headers = [(CURRENT_SYSTEM, src.billing), (LEGACY_SYSTEM, src.billing_legacy.where("product_id IS NOT NULL"))]
    frames = [df.select(F.lit(label).alias("source_system"), F.col("billing_id").alias("invoice_id"), day) for label, df in headers]
    return frames[0].unionByName(frames[1]).distinct()


def invoices_by_day(invoices: DataFrame) -> DataFrame:
    """Number of invoices and a sum of their hashes, per system and day: equal only for the same invoices."""
    return invoices.groupBy("source_system", "date_key").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(F.xxhash64("invoice_id").cast("decimal(38,0)")).alias("checksum"))


def open_ledger(warehouse: ReleasedTables) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Loaded invoices, their sums by day, invoices still without lines, and the largest sale_key.

    After a full rebuild there is no ledger yet. Then it is taken once from the sales fact.
    """
    if "loaded_invoices" in warehouse.current()[1]:
        invoices, days, waiting = (warehouse.table(t) for t in LEDGER_DDL)
        return invoices, days, waiting, days.agg(F.max("last_sale_key")).first()[0] or 0
    fact = warehouse.table("fact_sales")
    invoices = materialize(fact.select(*INVOICE).distinct().withColumn("month", F.trunc("date_key", "month")), "loaded-invoices")
    waiting = warehouse.read("waiting_invoices", [])
    return invoices, invoices_by_day(invoices), waiting, fact.agg(F.max("sale_key")).first()[0] or 0


def append_new_sales(src: Sources, warehouse: ReleasedTables) -> DataFrame:
    """Append the invoices that the published sales fact does not hold yet.

    An invoice is a number, a billing system and a day, so late and undated
    ones load too, each once. A ledger kept with the warehouse holds a sum of
    the loaded invoices of each day; only days whose sum differs in the
    sources are looked at, and of the ledger only their months are read.
    Invoices whose lines have not come yet wait and are looked up again.

    Only numbers with something new are enriched, with all their lines, as
    discounts depend on whole invoices. New rows are numbered after the
    largest published sale_key; earlier rows are left as they are. The
    calendar gets the years it lacks, and the published dimensions supply the
    keys. All of it becomes current in one release. Returns the appended rows.
    """
    invoices, days, waiting, last_key = open_ledger(warehouse)
    found = materialize(invoices_by_day(source_invoices(src)), "invoices-by-day")
    changed = found.join(days, same(found, days, [*found.columns]), "left_anti").select("source_system", "date_key")
    # At most one row per system and calendar day.
    months = [r[0] for r in changed.select(F.trunc("date_key", "month")).distinct().collect()]
    known = invoices.where(F.col("month").isin(months))
    candidates = source_invoices(src).join(F.broadcast(changed), ["source_system", "date_key"], "left_semi")
    unseen = candidates.join(known, same(candidates, known, INVOICE), "left_anti").select(*INVOICE)
    new = materialize(unseen.unionByName(waiting).distinct(), "new-invoices")

    published = warehouse.tables()
    priced = store_priced_lines(src, published["dim_product"], lines_of_numbers(build_unified_lines(src), new))
    rows = build_fact_sales_rows(src, published["dim_customer"], published["dim_employee"], published["dim_product"], priced, "is_new")
    added_lines = priced.where("is_new")
    warehouse.write("fact_sales", key_fact_sales(rows, added_lines.count(), added_lines, last_key + 1))
    added = warehouse.written("fact_sales")
    calendar = build_dim_calendar(src, years=dated_years(added))
    warehouse.write("dim_calendar", calendar.join(published["dim_calendar"], "date_key", "left_anti"))

    first = "loaded_invoices" not in warehouse.current()[1]
    ledger = new.join(waiting, same(new, waiting, INVOICE), "left_anti").withColumn("month", F.trunc("date_key", "month"))
    warehouse.write("loaded_invoices", ledger.unionByName(invoices) if first else ledger, ["month"])
    warehouse.write("loaded_days", found.withColumn("last_sale_key", F.lit(added.agg(F.max("sale_key")).first()[0] or last_key)))
    with_lines = added.select(*INVOICE).distinct()
    warehouse.write("waiting_invoices", new.join(with_lines, same(new, with_lines, INVOICE), "left_anti"))
    warehouse.publish(replace=["loaded_days", "waiting_invoices"], add=["fact_sales", "dim_calendar", "loaded_invoices"])
    return added


def lines_of_numbers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """All lines that share a number with ``invoices``; ``is_new`` tells those that belong to one of them."""
    of_number = invoices.groupBy("invoice_id").agg(F.collect_set(F.struct("source_system", "date_key")).alias("_invoices"))
    found = lines.join(of_number, lines["billing_id"].eqNullSafe(of_number["invoice_id"]))
    invoice = F.struct("source_system", sale_day().alias("date_key"))
    return found.withColumn("is_new", F.array_contains("_invoices", invoice)).drop("invoice_id", "_invoices")


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of ``columns``, with NULL equal to NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])
