"""Accounts for every raw billing row on its way to the sales lines.

Rows that cannot become sales are set aside unchanged, with the reason. What is left of each source is compared
with the sales lines that the load really makes, so rows that a load loses or repeats show as a difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.plans.billing import CURRENT_SYSTEM, LEGACY_SYSTEM, build_unified_lines
from cellarstar.sources.raw import RAW_DDL, Sources
from cellarstar.sources.releases import ReleasedTables

QUARANTINE_DATABASE = "cellarstar_quarantine"
LOADED = "loaded"
# The billing tables, and the system whose lines their rows become; headers make no lines by themselves.
LINES_OF = {"billing": None, "billing_detail": CURRENT_SYSTEM, "billing_legacy": LEGACY_SYSTEM}


def quarantine_tables(spark: SparkSession, root: str | None = None, database: str = QUARANTINE_DATABASE) -> ReleasedTables:
    """Rejected rows of each billing table, as they came, and the reason."""
    return ReleasedTables(spark, {name: f"{RAW_DDL[name]}, reason string" for name in LINES_OF}, database, root)


def rejected_rows(src: Sources) -> dict[str, DataFrame]:
    """Rows per billing table that make no sale: headers without lines, lines without header or product."""
    headers, lines = src.billing, src.billing_detail
    return {
        "billing": headers.join(lines.select("billing_id").distinct(), "billing_id", "left_anti").withColumn("reason", F.lit("no lines")),
        "billing_detail": lines.join(headers.select("billing_id").distinct(), "billing_id", "left_anti").withColumn("reason", F.lit("no header")),
        "billing_legacy": src.billing_legacy.where("product_id IS NULL").withColumn("reason", F.lit("no product")),
    }


def totals(rows: DataFrame, table: str, *by: str) -> DataFrame:
    """source_table, rows, known quantities and their sum."""
    quantity = F.col("quantity") if "quantity" in rows.columns else F.lit(None).cast("int")
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count(quantity).alias("known"), F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias("units")
    ).withColumn("source_table", F.lit(table))


def reconcile_load(src: Sources, quarantine: ReleasedTables) -> DataFrame:
    """Publish the rejected rows in ``quarantine`` and account for all rows per table and outcome."""
    for name, rows in rejected_rows(src).items():
        quarantine.write(name, rows)
    quarantine.publish(replace=list(LINES_OF))
    rejected = reduce(DataFrame.unionByName, [totals(quarantine.table(name), name, "reason") for name in LINES_OF])
    # What was not set aside has to arrive: all rows less the rejected ones.
    read = reduce(DataFrame.unionByName, [totals(src.table(name), name) for name in LINES_OF]).withColumn("reason", F.lit(LOADED))
    less = rejected.select("source_table", *[(-F.col(c)).alias(c) for c in ("n", "known", "units")], F.lit(LOADED).alias("reason"))
    source = (read.unionByName(less).unionByName(rejected).groupBy("source_table", F.col("reason").alias("outcome"))
              .agg(*[F.sum(c).alias(c) for c in ("n", "known", "units")]).where("n > 0"))

    table_of = F.when(F.col("source_system") == CURRENT_SYSTEM, "billing_detail").otherwise("billing_legacy")
    made = build_unified_lines(src).groupBy(table_of.alias("source_table")).agg(
        F.count(F.lit(1)).alias("made_rows"), F.sum("quantity").cast("bigint").alias("made_quantity")).withColumn("outcome", F.lit(LOADED))
    return source.join(made, ["source_table", "outcome"], "left").select(
        "source_table", "outcome", F.col("n").alias("source_rows"), F.when(F.col("known") > 0, F.col("units")).alias("source_quantity"),
        F.when(F.col("source_table") != "billing", F.coalesce("made_rows", F.lit(0))).alias("fact_rows"), F.col("made_quantity").alias("fact_quantity"))


def billing_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw billing rows per table and outcome beside the sales lines they became."""
    return reconcile_load(Sources(spark, source_dir), quarantine_tables(spark))
