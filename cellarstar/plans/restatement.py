"""Published monthly sales that late invoices restate.

After a load, the lines and net sales of every month are stored. When invoices arrive later, only they and earlier
lines that share a number with them are enriched, since a late invoice can raise the total, and so the discount, of
its number. What they change is added to the stored totals of their months, as a new version; all other months keep
theirs. The versions stay readable, so a report can show what a month said before.

Net sales are stored as decimals with nine places: adding up changes gives exactly what a full rebuild gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.functions.dates import UNKNOWN_DATE
from cellarstar.plans.billing import INVOICE_TOTAL_SCALE, build_enriched_lines, build_line_origins, build_unified_lines
from cellarstar.plans.publish import INVOICE, same, source_invoices
from cellarstar.session import materialize
from cellarstar.sources.raw import Sources
from cellarstar.sources.releases import ReleasedTables

REPORT_DATABASE = "cellarstar_reports"
REPORT_DDL = {
    "monthly_sales": f"month date, version bigint, lines bigint, net decimal(38,{INVOICE_TOTAL_SCALE})",
    "reported_invoices": "source_system string, invoice_id bigint, date_key date",
}


def report_tables(spark: SparkSession, root: str | None = None, database: str = REPORT_DATABASE) -> ReleasedTables:
    """Monthly sales in all their versions, and the invoices that they include."""
    return ReleasedTables(spark, REPORT_DDL, database, root, internal=["reported_invoices"])


def by_month(enriched: DataFrame, sign: int = 1) -> DataFrame:
    """month (NULL: undated), lines and net of enriched lines, times ``sign``."""
    net = F.sum(F.col("net").cast(f"decimal(38,{INVOICE_TOTAL_SCALE})"))
    return enriched.groupBy(F.trunc(F.to_date("sale_time"), "month").alias("month")).agg(
        (F.count(F.lit(1)) * sign).alias("lines"), (F.coalesce(net, F.lit(0)) * sign).cast(f"decimal(38,{INVOICE_TOTAL_SCALE})").alias("net"))


def latest(versions: DataFrame) -> DataFrame:
    """The last version of every month."""
    return versions.groupBy("month").agg(F.max(F.struct("version", "lines", "net")).alias("v")).select("month", "v.*")


def invoices_of(lines: DataFrame) -> DataFrame:
    """The invoices that lines belong to."""
    day = F.coalesce(F.to_date("sale_time"), F.lit(UNKNOWN_DATE).cast("date"))
    return lines.select("source_system", F.col("billing_id").alias("invoice_id"), day.alias("date_key")).distinct()


def report_months(src: Sources, reports: ReleasedTables) -> DataFrame:
    """Store the totals of all months anew, as version 1, replacing earlier ones. Returns them."""
    reports.write("monthly_sales", by_month(build_enriched_lines(src)).withColumn("version", F.lit(1)))
    reports.write("reported_invoices", invoices_of(build_line_origins(src)))
    reports.publish(replace=list(REPORT_DDL))
    return reports.table("monthly_sales")


def restate_months(src: Sources, reports: ReleasedTables) -> DataFrame:
    """Take in the invoices that the stored totals lack, and store a new version of the months that they change.

    A month changes if it gets a line or holds an earlier line whose discount changed. Invoices whose lines have
    not come yet are taken in with their lines. Without new lines nothing is stored. Returns the new versions.
    """
    found, known = source_invoices(src), reports.table("reported_invoices")
    new = materialize(found.join(known, same(found, known, INVOICE), "left_anti"), "late-invoices")
    numbers = new.select("invoice_id").distinct()
    lines = build_unified_lines(src)
    lines = materialize(lines.join(numbers, lines["billing_id"].eqNullSafe(numbers["invoice_id"]), "left_semi"), "late-lines")
    arrived = invoices_of(lines)
    arrived = materialize(arrived.join(new, same(arrived, new, INVOICE), "left_semi"), "arrived-invoices")
    if arrived.isEmpty():
        return reports.read("monthly_sales", [])
    day = F.coalesce(F.to_date(lines["sale_time"]), F.lit(UNKNOWN_DATE).cast("date"))
    is_new = (lines["source_system"] == new["source_system"]) & lines["billing_id"].eqNullSafe(new["invoice_id"]) & (day == new["date_key"])
    after = materialize(build_enriched_lines(src, lines), "late-lines-after")
    before = materialize(build_enriched_lines(src, lines.join(new, is_new, "left_anti")), "late-lines-before")

    changes = by_month(after).unionByName(by_month(before, -1)).groupBy("month").agg(F.sum("lines").alias("more_lines"), F.sum("net").alias("more_net"))
    rates = [df.select("billing_id", "sale_time", "source_system", "discount_rate").distinct() for df in (before, after)]
    kept = same(*rates, ["billing_id", "sale_time", "source_system", "discount_rate"])
    discounted = rates[0].join(rates[1], kept, "left_anti").select(F.trunc(F.to_date("sale_time"), "month").alias("of_month")).distinct().withColumn("other_rate", F.lit(True))
    changes = changes.join(F.broadcast(discounted), F.col("month").eqNullSafe(F.col("of_month")), "left").where("more_lines > 0 OR other_rate")

    stored = latest(reports.table("monthly_sales")).withColumnRenamed("month", "stored_month")
    version = (reports.table("monthly_sales").agg(F.max("version")).first()[0] or 0) + 1
    reports.write("monthly_sales", changes.join(stored, F.col("month").eqNullSafe(F.col("stored_month")), "left").select(
        "month", F.lit(version).alias("version"), (F.coalesce("lines", F.lit(0)) + F.col("more_lines")).alias("lines"),
        (F.coalesce("net", F.lit(0)) + F.col("more_net")).alias("net")))
    reports.write("reported_invoices", arrived)
    written = reports.written("monthly_sales")
    reports.publish(add=list(REPORT_DDL))
    return written


def restatement_report(reports: ReleasedTables) -> DataFrame:
    """Every month's totals before and after the last restatement, and whether that changed them."""
    versions = reports.table("monthly_sales")
    last = versions.agg(F.max("version")).first()[0] or 0
    now = latest(versions)
    earlier = latest(versions.where(F.col("version") < max(last, 2))).select(
        F.col("month").alias("_month"), F.col("lines").alias("_lines"), F.col("net").alias("_net"))
    return now.join(earlier, now["month"].eqNullSafe(earlier["_month"]), "left").select(
        "month", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines_before"), F.col("lines").alias("lines_after"),
        F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("net_before"), F.col("net").cast("double").alias("net_after"),
        ((F.col("version") == last) & (F.lit(last) > 1)).alias("restated"))
